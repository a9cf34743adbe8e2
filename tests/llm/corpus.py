"""Sample documents and helpers for the corpus operator tests. All text is synthetic."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import get_test_data_dir

Rows = list[tuple[int | None, str | None]]

# Names that the operators use for their intermediate or output columns.
CLASHING_COLUMNS = (
    "doc row salt copy place blob_id findings size draw record bucket item bin node fingerprint group "
    "verdict score anchor origin spans seed unit lines digest a.b"
).split()


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    syllables = [
        "ka",
        "lo",
        "mi",
        "ne",
        "su",
        "tré",
        "vo",
        "wü",
        "xi",
        "ya",
        "ph",
        "gre",
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


EDGE_CASE_ROWS: Rows = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\v\f "),
    (9004, "one"),
    (9005, "Two joined WORDS  É 😀 \x00 \x1c \x85"),
    (None, generate_text(1, 70)),
    (None, generate_text(2, 70)),
    (None, None),
    (9006, generate_text(3, 60)),
    (9006, generate_text(3, 60)),
    (9006, generate_text(4, 60)),
    (-(2**63), generate_text(5, 55)),
    (2**63 - 1, generate_text(5, 55)),
    (9007, generate_text(6, 200_000)),
    (9008, "x€" * 150_000),
    (9009, "la " * 5_000),
    (9010, "la " * 60),
]


def create_docs_df(
    spark: SparkSession, rows: Rows, column_names: tuple[str, str] = ("doc_id", "text")
) -> DataFrame:
    """Create a three-partition DataFrame with extra columns whose names collide with the operators' own."""
    ids, texts = zip(*rows) if rows else ((), ())
    table = pa.table(
        [pa.array(ids, pa.int64()), pa.array(texts, pa.string())],
        names=list(column_names),
    )
    extra_columns = [F.lit("extra").alias(name) for name in CLASHING_COLUMNS]
    return spark.createDataFrame(table).repartition(3).select("*", *extra_columns)


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def recorded(table_name: str, scale: str = "sf0.001") -> list[dict]:
    return pq.read_table(f"{get_test_data_dir(scale)}/{table_name}.parquet").to_pylist()


def load_recorded_rows(scale: str = "sf0.001") -> Rows:
    return [(row["doc_id"], row["text"]) for row in recorded("documents", scale)]


def sort_rows(rows) -> list[tuple]:
    """Sort rows with nulls first, matching ``tests.support.collect_sorted_tuples``."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
