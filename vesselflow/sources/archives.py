"""Validate, land and load downloaded zip archives, each expected to contain a single CSV file."""

import hashlib
import io
import logging
from collections.abc import Iterator
from typing import NamedTuple
from zipfile import BadZipFile, ZipFile, ZipInfo

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vesselflow.schemas import LONG, STRING, column
from vesselflow.session import materialize
from vesselflow.sources.csv_feed import parse_lines
from vesselflow.sources.landing import LandingWriter, delivered_name, stored_name
from vesselflow.storage.folders import Folder

log = logging.getLogger(__name__)

CSV_SUFFIX = ".csv"
CHUNK_BYTES = 2**20

_ARCHIVE_NAME = column("archive_name", STRING, "Name of the archive.")

MANIFEST = StructType(
    [
        _ARCHIVE_NAME,
        column(
            "outcome", STRING, "landed, or why not: corrupt, member_count or empty."
        ),
        column("member_name", STRING, "Path of the CSV file inside the archive."),
        column("csv_bytes", LONG, "Size of the landed file."),
        column("csv_sha256", STRING, "SHA-256 of the landed file."),
    ]
)

_UNPACKED_SCHEMA = StructType(
    [
        _ARCHIVE_NAME,
        column("outcome", STRING, "Why the archive is unusable; null if it is sound."),
        column("text", STRING, "A block of whole lines from below the header."),
    ]
)


class PeriodLoad(NamedTuple):
    """Result of loading a set of archives: the messages, their row count and the unusable archives."""

    messages: DataFrame
    n_rows: int
    unusable: DataFrame


class _UnusableArchiveError(Exception):
    """Raised when an archive fails validation. The message is the manifest's ``outcome`` value."""


def read_archive_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read the zip files in a folder, or those matching a glob, as (archive_name, zip_bytes)."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").load(path)
    return files.select(
        delivered_name().alias("archive_name"), F.col("content").alias("zip_bytes")
    )


def land_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Extract each valid archive's CSV file to ``<archive_name>.csv`` and return the manifest.

    Executors extract the archives in chunks. Files that already exist with the declared size are
    not rewritten, so a retried task or restarted job writes only the remaining files.
    """
    folder_uri = Folder(archives.sparkSession, folder).create().uri
    arrow_schema = to_arrow_schema(MANIFEST)

    def land_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = LandingWriter(folder_uri)
        for batch in batches:
            entries = [
                {"archive_name": name, **_land_archive(name, data, writer)}
                for name, data in _iter_archives(batch)
            ]
            yield pa.RecordBatch.from_pylist(entries, arrow_schema)

    return materialize(
        archives.select("archive_name", "zip_bytes").mapInArrow(
            land_partition, MANIFEST
        )
    )


def load_period(archives: DataFrame) -> PeriodLoad:
    """Load messages from all valid archives, without validating rows or landing files.

    Decompressed text blocks are rebalanced across the cluster before parsing, so a very large
    archive is limited to a single task only during decompression.
    """
    arrow_schema = to_arrow_schema(_UNPACKED_SCHEMA)

    def unpack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, data in _iter_archives(batch):
                for block in _iter_text_blocks(data):
                    yield pa.RecordBatch.from_pylist(
                        [{"archive_name": name, **block}], arrow_schema
                    )

    blocks = archives.select("archive_name", "zip_bytes").mapInArrow(
        unpack_partition, _UNPACKED_SCHEMA
    )
    materialized_blocks = materialize(blocks.hint("rebalance"))
    lines = materialized_blocks.select(
        "archive_name", F.explode(F.split("text", r"\r?\n")).alias("line")
    )
    messages = parse_lines(lines.where(F.col("line").rlike(r"\S")))
    result = PeriodLoad(
        messages, messages.count(), report_unusable(materialized_blocks)
    )
    log.info("loaded %d messages", result.n_rows)
    return result


def report_unusable(outcomes: DataFrame) -> DataFrame:
    """Return the archives that are corrupt or do not contain exactly one CSV file, and log their counts."""
    unusable = outcomes.where("outcome IN ('corrupt', 'member_count')").select(
        "archive_name", "outcome"
    )
    summary = unusable.groupBy("outcome").agg(F.count("*"), F.min("archive_name"))
    for outcome, n_archives, example in summary.collect():
        log.warning(
            "%d archives are unusable (%s), among them %s", n_archives, outcome, example
        )
    return unusable


def _iter_archives(batch: pa.RecordBatch) -> Iterator[tuple[str, bytes]]:
    for name, data in zip(*batch.columns):
        yield name.as_py(), data.as_py() or b""


def _land_archive(archive_name: str, data: bytes, writer: LandingWriter) -> dict:
    try:
        archive, member, sha256 = _validate_archive(data)
    except _UnusableArchiveError as exc:
        return {"outcome": str(exc)}
    if member.file_size == 0:
        return {"outcome": "empty"}
    file_name = stored_name(archive_name + CSV_SUFFIX)
    if writer.size(file_name) != member.file_size:
        writer.publish(file_name, _iter_chunks(archive, member))
    return {
        "outcome": "landed",
        "member_name": member.filename,
        "csv_bytes": member.file_size,
        "csv_sha256": sha256,
    }


def _iter_text_blocks(data: bytes) -> Iterator[dict]:
    try:
        archive, member, _ = _validate_archive(data)
    except _UnusableArchiveError as exc:
        yield {"outcome": str(exc)}
        return
    with archive.open(member) as stream:
        stream.readline()
        while block := stream.read(CHUNK_BYTES) + stream.readline():
            yield {"text": block.decode(errors="replace")}


def _validate_archive(data: bytes) -> tuple[ZipFile, ZipInfo, str]:
    """Verify every member and return the archive, its single CSV member and that member's SHA-256."""
    try:
        archive = ZipFile(io.BytesIO(data))
        digests = {
            member: _verify_and_hash_member(archive, member)
            for member in archive.infolist()
        }
    except MemoryError:
        raise
    except Exception as exc:
        # Corrupt archives raise many different exception types, depending on the compression method.
        raise _UnusableArchiveError("corrupt") from exc
    csv_members = [member for member in digests if _is_csv(member.filename)]
    if len(csv_members) != 1:
        raise _UnusableArchiveError("member_count")
    return archive, csv_members[0], digests[csv_members[0]]


def _is_csv(member_name: str) -> bool:
    return member_name.lower().endswith(
        CSV_SUFFIX
    ) and "__MACOSX" not in member_name.split("/")


def _iter_chunks(archive: ZipFile, member: ZipInfo) -> Iterator[bytes]:
    with archive.open(member) as stream:
        while chunk := stream.read(CHUNK_BYTES):
            yield chunk


def _verify_and_hash_member(archive: ZipFile, member: ZipInfo) -> str:
    """Verify a member's size and return its SHA-256. Reading it to the end also checks its CRC."""
    digest, size = hashlib.sha256(), 0
    for chunk in _iter_chunks(archive, member):
        digest.update(chunk)
        size += len(chunk)
    if size != member.file_size:
        raise BadZipFile(f"{member.filename} does not have its declared size")
    return digest.hexdigest()
