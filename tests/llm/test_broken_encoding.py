"""Test that invalid UTF-8 bytes are decoded as U+FFFD. The corrupted texts and the password are synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import recorded
from tests.support import assert_same_rows, collect_sorted_tuples
from vesselflow.llm import queries, secret_scan, sharding

INVALID_UTF8 = b" \x80\xff caf\xe9 \xe2\x82 password=made-up-1 \xf0"

TEXT_COLUMNS = {"documents": "text", "benchmark": "text", "pages": "html"}


@pytest.fixture(scope="module")
def folders(tmp_path_factory):
    """Write the recorded tables twice: with invalid UTF-8 inside every text, and with replacement characters."""
    corrupted_dir = tmp_path_factory.mktemp("broken")
    repaired_dir = tmp_path_factory.mktemp("repaired")
    for name, column in TEXT_COLUMNS.items():
        table = pa.Table.from_pylist(recorded(name))
        encoded = [text.encode() for text in table[column].to_pylist()]
        corrupted = [
            data[: len(data) // 2] + INVALID_UTF8 + data[len(data) // 2 :]
            for data in encoded
        ]
        texts_by_dir = {
            corrupted_dir: pa.array(corrupted).view(pa.string()),
            repaired_dir: pa.array(
                [data.decode(errors="replace") for data in corrupted]
            ),
        }
        for output_dir, texts in texts_by_dir.items():
            pq.write_table(
                table.drop_columns(column).append_column(column, texts),
                output_dir / f"{name}.parquet",
            )
    for output_dir in (corrupted_dir, repaired_dir):
        pq.write_table(
            pa.Table.from_pylist(recorded("labels")), output_dir / "labels.parquet"
        )
    return str(corrupted_dir), str(repaired_dir)


@pytest.fixture
def damaged_row(spark):
    return spark.range(1).select(
        F.col("id").alias("doc_id"), F.lit(INVALID_UTF8).cast("string").alias("text")
    )


def collect_text_bytes(docs) -> list[tuple[bytes]]:
    return collect_sorted_tuples(
        docs.withColumn("text", F.col("text").cast("binary")), "text"
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.secret_spans,
        queries.packed_pieces,
        queries.benchmark_contamination,
        queries.page_texts,
        queries.toxicity_scores,
        queries.repeated_passages,
        queries.near_duplicates,
        queries.document_licenses,
        queries.quality_verdicts,
    ],
    ids=lambda query: query.__name__,
)
def test_invalid_utf8_is_read_as_replacement_characters(spark, folders, query):
    assert_same_rows(*(query(spark, input_dir) for input_dir in folders))


def test_secret_after_invalid_utf8_is_fully_redacted(spark, damaged_row, tmp_path):
    redacted_df = secret_scan.redact(
        damaged_row, secret_scan.SecretLedger(spark, str(tmp_path))
    )
    assert collect_text_bytes(redacted_df) == [
        (
            INVALID_UTF8.decode(errors="replace")
            .replace("made-up-1", "[REDACTED]")
            .encode(),
        )
    ]


def test_sharding_preserves_invalid_utf8_bytes(damaged_row, tmp_path):
    assert collect_text_bytes(
        sharding.write_shards(damaged_row, str(tmp_path / "shards"), 2)
    ) == [(INVALID_UTF8,)]
