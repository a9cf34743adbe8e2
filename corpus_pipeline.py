"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and
processes the full output of the previous stage. All stages except the last preserve the columns of
``docs``, including any extra ones. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vesselflow.llm import (
    decontamination,
    packing,
    quality,
    secret_scan,
    simhash,
    tokens,
)
from vesselflow.llm.queries import read_table
from vesselflow.session import scratch_folder
from vesselflow.storage.folders import Folder
from vesselflow.storage.working import write_and_reload


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that fail the quality rules, including null and empty texts. Duplicate rows get the same result."""
    model = quality.train(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return quality.filter_by_quality(docs, model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash group, keeping the smallest id (nulls last). Texts with no words form one group."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain at least half of a benchmark item. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars`` if present. No rows are dropped, and null texts stay null."""
    redacted_df = secret_scan.redact(
        docs, secret_scan.SecretLedger(spark, scratch_folder(spark))
    )
    return (
        redacted_df.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else redacted_df
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's pieces with token ids and sequence positions. A null or empty text yields one token."""
    return packing.pack_documents(docs, tokens.default_tokenizer_path()).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("quality_rules", keep_good_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scans", redact_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result to Parquet and reading it back.

    Each stage's output is deleted once the next stage completes, so at most two exist at a time.
    """
    docs = read_table(spark, sf_dir, "documents")
    work_dir = Folder(spark, scratch_folder(spark))
    previous_stage_dir = None
    for name, stage in STAGES:
        docs = write_and_reload(stage(spark, docs, sf_dir), (work_dir / name).path)
        if previous_stage_dir:
            previous_stage_dir.discard()
        previous_stage_dir = work_dir / name
    return docs
