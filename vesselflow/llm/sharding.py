"""A seeded global shuffle into shards, implemented as a two-pass external shuffle.

The first pass partitions records by a seeded hash into buckets that fit in memory. The second
shuffles each bucket with Fisher-Yates and writes it. The concatenated buckets form a uniformly
random permutation of all records, split into shards whose row counts differ by at most one.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from vesselflow.llm.frames import doc_id, columns_except, raw_text
from vesselflow.operators.totals import union_by_name
from vesselflow.storage.working import working_tables

BUCKET_BYTES = 16 << 20

# Once every core has a few tasks, each task processes up to this many buckets sequentially. This
# reduces the number of shuffle blocks and output files without using more memory.
BUCKETS_PER_TASK = 64
TASKS_PER_CORE = 4

# Per-record memory overhead, excluding the text.
RECORD_BYTES = 128

# Prefix sums of bucket sizes are computed within blocks of this many buckets, then across blocks.
BUCKETS_PER_BLOCK = 4096

# Duplicate rows are collapsed to a count, then exploded in batches of this size.
COPIES_PER_RUN = 100_000


def write_shards(
    docs: DataFrame,
    path: str,
    n_shards: int,
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Shuffle ``docs`` into new Parquet partitions ``path/shard=N`` and return the written rows.

    Every row is preserved, including nulls and duplicates, and gains a ``shard`` and a ``slot``, its
    contiguous 0-based index in that shard. The order depends only on the rows and the parameters.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    spark = docs.sparkSession
    records = docs.select(
        F.xxhash64(F.lit(seed), doc_id(), raw_text()).alias("draw"),
        (F.octet_length(raw_text()) + RECORD_BYTES).alias("size"),
        F.struct(*columns_except(docs, "shard", "slot")).alias("record"),
    )
    with working_tables(spark) as materialize:
        shuffle_keys = materialize(
            records.groupBy("draw").agg(
                F.count("*").alias("n"), F.sum("size").alias("size")
            )
        )
        n_records, n_bytes = (
            total or 0 for total in shuffle_keys.agg(F.sum("n"), F.sum("size")).first()
        )
        n_buckets = max(1, math.ceil(n_bytes / bucket_bytes))
        bucket = F.pmod("draw", F.lit(n_buckets)).cast("int").alias("bucket")

        duplicate_keys = materialize(shuffle_keys.filter(F.col("n") > 1))
        if not duplicate_keys.isEmpty():
            duplicate_groups = records.join(
                duplicate_keys, "draw", "left_semi"
            ).groupBy("draw", "record")
            unique_records = records.join(duplicate_keys, "draw", "left_anti")
            records = union_by_name(
                unique_records,
                _explode_duplicates(duplicate_groups.agg(F.count("*").alias("n"))),
            )
            shuffle_keys = materialize(records.select("draw"))

        def shuffle_bucket(rows: pa.Table, offset_table: pa.Table) -> pa.Table:
            offset = offset_table["first"][0].as_py()
            order = np.argsort(rows["draw"].to_numpy())[
                _fisher_yates(rows.num_rows, [seed % 2**64, offset])
            ]
            position = offset + np.arange(rows.num_rows)
            shard = position * n_shards // n_records
            slot = position - (shard * n_records + n_shards - 1) // n_shards
            return pa.table(
                {
                    "record": rows["record"].take(order),
                    "slot": slot,
                    "shard": np.int32(shard),
                }
            )

        offsets = materialize(
            _compute_bucket_offsets(shuffle_keys.groupBy(bucket).count())
        )
        schema = (
            records.select("record").schema.add("slot", "long").add("shard", "integer")
        )
        bucketed = _group_by_bucket(records.select(bucket, "draw", "record"), n_buckets)
        shuffled = bucketed.cogroup(_group_by_bucket(offsets, n_buckets)).applyInArrow(
            shuffle_bucket, schema
        )
        shards = shuffled.select("record.*", "slot", "shard").sortWithinPartitions(
            "shard", "slot"
        )
        shards.write.parquet(path, partitionBy="shard", compression="zstd")
    return spark.read.schema(shards.schema).parquet(path)


def _group_by_bucket(df: DataFrame, n_buckets: int) -> GroupedData:
    """Group by ``bucket``, co-locating adjacent buckets so that each task writes to few shards."""
    target_tasks = TASKS_PER_CORE * df.sparkSession.sparkContext.defaultParallelism
    buckets_per_task = min(max(1, n_buckets // target_tasks), BUCKETS_PER_TASK)
    n_tasks = math.ceil(n_buckets / buckets_per_task)
    # Spark takes the id modulo the number of tasks, so the quotient distinguishes a task's buckets.
    partition_key = F.col("bucket") % buckets_per_task * n_tasks + F.floor(
        F.col("bucket") / buckets_per_task
    )
    return (
        df.withColumn("bucket", partition_key.cast("int"))
        .repartitionById(n_tasks, "bucket")
        .groupBy("bucket")
    )


def _explode_duplicates(record_counts: DataFrame) -> DataFrame:
    """Repeat each row ``n`` times, with a different shuffle key per copy to avoid bucket skew."""
    batches = record_counts.withColumn(
        "first", F.explode(F.sequence(F.lit(1), "n", F.lit(COPIES_PER_RUN)))
    )
    copy_ids = F.sequence("first", F.least(F.col("first") + COPIES_PER_RUN - 1, "n"))
    copies = batches.repartition("draw", "first").withColumn(
        "copy", F.explode(copy_ids)
    )
    return copies.select(
        F.xxhash64("draw", "copy", F.to_json("record")).alias("draw"), "record"
    )


def _compute_bucket_offsets(bucket_sizes: DataFrame) -> DataFrame:
    """Return the global offset of each bucket's ``first`` record."""
    bucket_sizes = bucket_sizes.withColumn(
        "block", F.floor(F.col("bucket") / BUCKETS_PER_BLOCK)
    )
    block_sizes = bucket_sizes.groupBy("block").agg(F.sum("count").alias("count"))
    block_offset = F.sum("count").over(Window.orderBy("block")) - F.col("count")
    offset_in_block = F.sum("count").over(
        Window.partitionBy("block").orderBy("bucket")
    ) - F.col("count")
    with_offsets = bucket_sizes.join(
        block_sizes.select("block", block_offset.alias("before")), "block"
    )
    return with_offsets.select(
        "bucket", (F.col("before") + offset_in_block).alias("first")
    )


def _fisher_yates(size: int, seed: list[int]) -> list[int]:
    order = list(range(size))
    swap_indices = np.random.default_rng(seed).integers(np.arange(size), size)
    for i, j in enumerate(swap_indices.tolist()):
        order[i], order[j] = order[j], order[i]
    return order
