"""Identify licences by the digest of their canonical text.

Canonicalization removes insignificant differences: case, punctuation, spacing, line breaks,
list numbers, copyright lines and spelling variants. Digests of entire texts are then
hash-joined to those of known licences. A licence that was reworded, or is only mentioned within a
sentence, has a different digest and is not reported. Everything runs in the JVM, in a single scan.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vesselflow.llm.frames import doc_key, text
from vesselflow.llm.license_texts import LONG_TEXT_DIGESTS, iter_known_texts
from vesselflow.operators.skew import broadcast_if_small
from vesselflow.session import create_local_df

# Equivalent spellings from the SPDX matching guidelines, without spaces, mapped to their canonical form.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "centre": "center",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "fulfill": "fulfil",
    "https": "http",
    "judgement": "judgment",
    "licenc": "licens",
    "organis": "organiz",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
}

_LINE_START = r"(?md)^[^\p{L}\p{N}\n©]*+"
_COPYRIGHT_LINE = r"(?:copyright\h*+(?:\(c\)|[©\d<\[{])|c\)\h*+\d{4}|©).*"
_LIST_NUMBER = r"(?<![a-z0-9.])(?:\d{1,2}(?=[.)]\s)|[a-z](?=\)\s))"

# Results for duplicate input rows are replicated in chunks of this size.
COPIES_PER_RUN = 100_000


def canonicalize_lines(text_col: Column) -> Column:
    """Normalize text to its significant lower-case letters and digits, preserving line breaks.

    Possible list numbers are enclosed in the markers L and R, even mid-line, because rewrapping
    the text moves them. ``_canonical_digest`` decides whether to remove them.
    """
    without_copyright = F.regexp_replace(
        F.lower(text_col), _LINE_START + _COPYRIGHT_LINE, ""
    )
    marked = F.regexp_replace(without_copyright, _LIST_NUMBER, "L$0R")
    compacted = F.replace(F.replace(marked, F.lit("&"), F.lit("and")), F.lit(" "))
    return F.regexp_replace(compacted, r"[^a-z\n\p{L}\p{N}]+", "")


def catalogue(spark: SparkSession) -> DataFrame:
    """Return the built-in ``license_id`` and ``text`` pairs."""
    rows = (
        {"license_id": license_id, "text": license_text}
        for license_id, license_text in iter_known_texts()
    )
    return create_local_df(
        spark, rows, StructType().add("license_id", "string").add("text", "string")
    )


def read_catalogue(spark: SparkSession, path: str) -> DataFrame:
    """Read ``license_id`` and ``text`` pairs from a directory with one licence per file, such as ``MIT.txt``."""
    filename = F.url_decode(
        F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
    )
    files = spark.read.text(path, wholetext=True)
    return files.select(
        F.regexp_replace(filename, r"\.txt$", "").alias("license_id"),
        F.col("value").alias("text"),
    )


def compute_license_digests(licenses: DataFrame) -> DataFrame:
    """Return the ``license_id`` and canonical ``digest`` of each entry, skipping null ids and blank texts."""
    return (
        licenses.select(
            "license_id",
            F.replace(canonicalize_lines(text()), F.lit("\n")).alias("unit"),
        )
        .filter((F.col("unit") != "") & F.col("license_id").isNotNull())
        .select("license_id", _canonical_digest("unit").alias("digest"))
    )


def scan(docs: DataFrame, licenses: DataFrame | None = None) -> DataFrame:
    """Match each whole document, paragraph and line against known licences.

    ``licenses`` has ``license_id`` and ``text`` columns; by default, ``catalogue`` and the digests of
    common long licences are used. Returns one row per input row, with ``doc_id``, the ``digest`` of its
    canonical text, the ``whole_license`` matching the entire document (the lowest id if several match,
    null if none do), a sorted array of all ``licenses`` found, and a ``reserves_rights`` flag. Text
    that is null or empty after canonicalization matches nothing.
    """
    digests = (
        _built_in_digests(docs.sparkSession)
        if licenses is None
        else compute_license_digests(licenses)
    )
    ids_by_digest = digests.groupBy("digest").agg(
        F.collect_set("license_id").alias("ids")
    )
    reserves_rights = (
        text().rlike("(?:All|all|ALL) (?i:rights reserved)").alias("reserves_rights")
    )
    lines = F.col("lines")
    paragraphs = F.when(lines.contains("\n\n"), F.split(lines, "\n\n")).otherwise(
        F.array()
    )
    units = F.posexplode_outer(
        F.concat(F.array(lines), paragraphs, F.split(lines, "\n"))
    )
    is_whole_doc = F.col("unit_no") == 0
    return (
        docs.select(
            doc_key(), reserves_rights, canonicalize_lines(text()).alias("lines")
        )
        .select("doc", "reserves_rights", units.alias("unit_no", "unit"))
        .withColumn("unit", F.replace("unit", F.lit("\n")))
        .select(
            "doc",
            "reserves_rights",
            "unit_no",
            _canonical_digest("unit").alias("digest"),
        )
        .join(broadcast_if_small(ids_by_digest), "digest", "left")
        .filter(is_whole_doc | F.col("ids").isNotNull())
        .groupBy("doc", "reserves_rights")
        .agg(
            F.count_if(is_whole_doc).alias("n_rows"),
            F.max(F.when(is_whole_doc, F.col("digest"))).alias("digest"),
            F.min(F.when(is_whole_doc, F.array_min("ids"))).alias("whole_license"),
            F.sort_array(F.array_distinct(F.flatten(F.collect_set("ids")))).alias(
                "licenses"
            ),
        )
        .withColumn(
            "first", F.explode(F.sequence(F.lit(1), "n_rows", F.lit(COPIES_PER_RUN)))
        )
        .withColumn(
            "row_no",
            F.explode(
                F.sequence(
                    "first", F.least(F.col("first") + COPIES_PER_RUN - 1, "n_rows")
                )
            ),
        )
        .select("doc.doc_id", "digest", "whole_license", "licenses", "reserves_rights")
    )


def _built_in_digests(spark: SparkSession) -> DataFrame:
    catalogue_digests = compute_license_digests(catalogue(spark))
    rows = (
        {"license_id": license_id, "digest": digest}
        for license_id, digest in LONG_TEXT_DIGESTS
    )
    return catalogue_digests.unionByName(
        create_local_df(spark, rows, catalogue_digests.schema)
    )


def _canonical_digest(unit: str) -> Column:
    """Return the SHA-256 of single-line canonical text, after removing list numbers and normalizing spelling.

    A trailing number, as in "version 3.", is kept because it does not start a list item. "All rights
    reserved" is treated as part of a copyright notice and removed wherever it appears.
    """
    unnumbered = F.regexp_replace(unit, "L[^R]*R(?!$)|[LR]", "")
    body = F.replace(
        F.when(F.col(unit).contains("L"), unnumbered).otherwise(F.col(unit)),
        F.lit("allrightsreserved"),
    )
    normalized = reduce(
        lambda acc, pair: F.replace(acc, *map(F.lit, pair)),
        EQUIVALENT_SPELLINGS.items(),
        body,
    )
    return F.sha2(normalized, 256)
