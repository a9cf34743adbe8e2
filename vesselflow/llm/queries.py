"""Queries that run the corpus operators with production parameters on a directory of Parquet tables.

The directory contains ``documents`` (doc_id, text), ``labels`` (doc_id, quality, toxic), ``benchmark``
(item_id, text) and ``pages`` (page_id, url, html). Texts in the results are reduced to digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vesselflow.llm import (
    decontamination,
    html_text,
    licenses,
    packing,
    quality,
    secret_scan,
    sharding,
    simhash,
    substring_dedup,
    tokens,
    toxicity,
)
from vesselflow.llm.frames import raw_text
from vesselflow.session import scratch_folder
from vesselflow.storage.working import write_and_reload

N_SHARDS = 16
TOXICITY_THRESHOLD = 0.7


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of base-rule findings, plus the spans found by all rules.

    A base rule's span covers its full match, so an assignment's span starts at the variable name.
    """
    ledger = secret_scan.SecretLedger(spark, scratch_folder(spark))
    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def to_span(finding: Column) -> Column:
        start = F.when(
            finding["kind"].isin(base_kinds), finding["match_start"]
        ).otherwise(finding["start"])
        rank = F.array_position(
            F.lit([rule.kind for rule in secret_scan.RULES]), finding["kind"]
        )
        return F.struct(
            start.alias("start"),
            rank.alias("rank"),
            finding["kind"].alias("kind"),
            finding["end"].alias("end"),
        )

    def format_spans(findings: Column) -> Column:
        sorted_spans = F.sort_array(F.transform(findings, to_span))
        spans = F.transform(
            sorted_spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(spans, ",")

    return ledger.scan(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed sequences and a checksum of its token ids."""
    chunks = tokens.tokenize_documents(
        read_table(spark, data_dir, "documents"),
        tokens.default_tokenizer_path(),
        packing.SEQUENCE_LENGTH,
    )
    return packing.pack(
        write_and_reload(chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains at least half of a benchmark item, and its best-covered item."""
    docs = read_table(spark, data_dir, "documents")
    overlaps = decontamination.find_overlaps(
        docs, read_table(spark, data_dir, "benchmark")
    )
    return decontamination.build_contamination_report(docs, overlaps)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    texts = html_text.extract(read_table(spark, data_dir, "pages"))
    return texts.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a third of the labels from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 3 == 1).alias("held_out")
    model = toxicity.train(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return toxicity.score(docs, model).select("doc_id", held_out, "score", predicted)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 50-word spans seen in an earlier document, and hash the remaining text."""
    deduplicated = substring_dedup.remove_duplicate_substrings(
        read_table(spark, data_dir, "documents")
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle the documents into 16 shards balanced by row count, and return metadata for each written row."""
    shards = sharding.write_shards(
        read_table(spark, data_dir, "documents"), scratch_folder(spark), N_SHARDS
    )
    return shards.select(
        "doc_id",
        (F.octet_length(raw_text()).cast("long") + 1).alias("size"),
        F.crc32(raw_text()).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's canonical digest and the known licenses it matches or contains, comma-separated."""
    scan_results = licenses.scan(read_table(spark, data_dir, "documents"))
    return scan_results.withColumn("licenses", F.array_join("licenses", ","))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base statistics and whether it passes the base rules and the quality model."""
    docs = read_table(spark, data_dir, "documents")
    assessments = quality.assess_quality(
        docs, quality.train(docs, read_table(spark, data_dir, "labels"))
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return assessments.select("doc_id", *count_columns, "base_failed", "kept", "score")
