"""Replay a recorded feed to rebuild a lake or test a change against real traffic."""

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vesselflow.operators.skew import broadcast_if_small
from vesselflow.schemas import RECEIVED_MESSAGE
from vesselflow.session import bulk_write_settings, scratch_folder
from vesselflow.sources.csv_feed import HEADER
from vesselflow.sources.landing import LandingWriter, batch_folder, stored_name
from vesselflow.sources.recording import Recording
from vesselflow.storage.folders import Folder
from vesselflow.storage.table import build_file_stream_reader

# Recorded files are split into parts of this many lines to limit memory use per task.
LINES_PER_PART = 250_000


def is_backlog(rows: DataFrame) -> Column:
    """Return a predicate matching all batches before the latest batch in ``rows``."""
    (latest_batch_no,) = rows.agg(F.max("batch_no")).first()
    return F.col("batch_no") < F.lit(latest_batch_no)


def backlog_and_newest(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a recording into the backlog of earlier batches and the latest batch.

    Replaying the two in order simulates a backfill followed by an incremental run.
    """
    in_backlog = is_backlog(rows)
    return rows.filter(in_backlog), rows.filter(~in_backlog)


def split_into_batches(rows: DataFrame) -> list[DataFrame]:
    """Split a recording into one DataFrame per batch, ordered by batch number."""
    batch_numbers = sorted(rows.select("batch_no").distinct().collect())
    return [rows.filter(F.col("batch_no") == batch_no) for (batch_no,) in batch_numbers]


def replay_as_stream(recording: Recording) -> Iterator[DataFrame]:
    """Yield the same raw message stream twice: with only the backlog, then with the latest batch added.

    The backlog is read in place, so only the latest batch is copied.
    """
    spark = recording.spark
    in_backlog = is_backlog(recording.messages)
    staging_folder = Folder(spark, scratch_folder(spark)).create()
    incremental_stream = build_file_stream_reader(spark, RECEIVED_MESSAGE).parquet(
        staging_folder.path
    )
    stream = to_raw_messages(
        recording.message_stream.filter(in_backlog).unionByName(incremental_stream)
    )
    yield stream
    recording.messages.filter(~in_backlog).write.mode("append").parquet(
        staging_folder.path
    )
    yield stream


def to_raw_messages(messages: DataFrame) -> DataFrame:
    """Add an ingestion timestamp to recorded messages to match the raw table's schema."""
    return messages.withColumn("ingested_at", F.current_timestamp())


def land_messages(messages: DataFrame, landing_path: str) -> None:
    """Write typed messages to the landing zone as Parquet, partitioned by batch."""
    df = messages.select(*RECEIVED_MESSAGE.names)
    with bulk_write_settings(messages.sparkSession):
        df.write.mode("append").partitionBy("batch_no").parquet(landing_path)


def land_csv_batches(lines: DataFrame, landing_path: str) -> None:
    """Write recorded CSV files to the landing zone, one folder per batch."""
    landing_uri = Folder(lines.sparkSession, landing_path).create().uri
    _write_files(lines, lambda batch_no: batch_folder(landing_uri, batch_no))


def restore_csv_folder(lines: DataFrame, folder: str) -> None:
    """Restore the folder's final state by writing the latest version of each file."""
    folder_uri = Folder(lines.sparkSession, folder).create().uri
    latest_versions = broadcast_if_small(
        lines.groupBy("file_name").agg(F.max("batch_no").alias("batch_no"))
    )
    _write_files(
        lines.join(latest_versions, ["file_name", "batch_no"], "semi"),
        lambda _: folder_uri,
    )


def _write_files(lines: DataFrame, get_folder_uri: Callable[[int], str]) -> None:
    def write_part(key: tuple, table: pa.Table) -> pa.Table:
        file_name, batch_no, part_no = (value.as_py() for value in key)
        data_lines = (
            table.filter(pc.field("line_no") != 1)
            .sort_by("line_no")["line_text"]
            .to_pylist()
        )
        content = "\n".join([HEADER, *data_lines, ""]).encode()
        LandingWriter(get_folder_uri(batch_no)).publish(
            stored_name(file_name, part_no), [content]
        )
        return pa.table({"n_lines": [len(data_lines)]})

    group_cols = ["file_name", "batch_no", "part_no"]
    parts_df = lines.withColumn(
        "part_no", F.floor((F.col("line_no") - 1) / LINES_PER_PART)
    )
    line_counts = (
        parts_df.repartition(*group_cols)
        .groupBy(group_cols)
        .applyInArrow(write_part, "n_lines long")
    )
    line_counts.write.format("noop").mode("append").save()
