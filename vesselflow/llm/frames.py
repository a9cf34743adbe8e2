"""DataFrame helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vesselflow.storage.working import write_and_reload

# Maximum number of tasks that rows with the same join key are spread across.
N_SALT_BUCKETS = 1024


def raw_text() -> Column:
    """Return the ``text`` column with its bytes unchanged and nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def text() -> Column:
    """Return ``raw_text`` with invalid UTF-8, which Spark allows in strings, replaced by U+FFFD."""
    return F.make_valid_utf8(raw_text())


def doc_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def doc_key() -> Column:
    """Return a non-null join key that distinguishes documents with duplicate ids by their text hash."""
    return F.struct(doc_id(), F.xxhash64(raw_text()).alias("version")).alias("doc")


def columns_except(df: DataFrame, *excluded: str) -> list[Column]:
    """Return all columns except ``excluded``, quoting names to allow special characters."""
    return [
        F.col(_quote_identifier(name))
        for name in df.columns
        if name.lower() not in excluded
    ]


def lookup(
    df: DataFrame, lookup_df: DataFrame, key: str, spread_by: str, how: str = "inner"
) -> DataFrame:
    """Join a materialized ``df`` to ``lookup_df``, using salting to handle skew in ``key``.

    The salt is a hash of ``spread_by``. Each lookup row is replicated only to the salts that its key
    uses, so a rare key costs one copy and a hot key is split ``N_SALT_BUCKETS`` ways.
    """
    salted = df.withColumn("salt", F.pmod(F.hash(spread_by), F.lit(N_SALT_BUCKETS)))
    salts_by_key = salted.groupBy(key).agg(F.collect_set("salt").alias("salt"))
    replicated = salts_by_key.join(lookup_df, key).withColumn("salt", F.explode("salt"))
    return salted.join(replicated, [key, "salt"], how).drop("salt")


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_key`` is not in the ``doc`` column of ``excluded``."""
    keyed = docs.select(doc_key(), F.struct("*").alias("row"))
    return keyed.join(
        write_and_reload(excluded.select("doc").distinct()), "doc", "left_anti"
    ).select("row.*")


def stratified_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, max_per_class: int
) -> DataFrame:
    """Sample up to ``max_per_class`` documents for each of the labels 0 and 1, by a hash of their ids.

    Returns ``doc_id``, ``text``, ``label`` and a ``weight`` that restores the class proportions.
    Null labels are skipped. If an id has several labels or texts, the maximum is used.
    """
    doc_labels = labels.select(
        doc_id(), F.col(label_col).cast("int").alias("label")
    ).dropna()
    doc_labels = write_and_reload(
        doc_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    )
    class_counts = dict(
        doc_labels.filter(F.col("label").isin(0, 1)).groupBy("label").count().collect()
    )
    negative, positive = (
        doc_labels.filter(F.col("label") == label)
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_per_class)
        .withColumn(
            "weight", F.lit(max(1.0, class_counts.get(label, 0) / max_per_class))
        )
        for label in (0, 1)
    )
    sampled = docs.select(doc_id(), text().alias("text")).join(
        F.broadcast(negative.union(positive)), "doc_id"
    )
    return sampled.groupBy("doc_id", "label", "weight").agg(F.max("text").alias("text"))


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
