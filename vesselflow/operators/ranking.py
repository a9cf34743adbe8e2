"""Ranking, top-k and exact percentiles for groups that are too large for one task."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vesselflow.operators.skew import broadcast_if_small
from vesselflow.session import materialize

Order = Sequence[Column | str]

# Top-k is computed within this many salt buckets per group first, then across the bucket results.
TOP_K_BUCKETS = 128


def top_k_rows(df: DataFrame, order_by: Order, k: int, rank_col: str) -> DataFrame:
    """Return the first ``k`` rows by ``order_by``, numbered from 1 in a leading ``rank_col`` column."""
    top_k = df.orderBy(*order_by).limit(k)
    return top_k.select(
        F.row_number().over(Window.orderBy(*order_by)).alias(rank_col), "*"
    )


def top_k_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Order,
    k: int,
    unique_key: Sequence[str],
    rank_col: str,
) -> DataFrame:
    """Return the first ``k`` rows per group, numbered in ``rank_col``. ``unique_key`` is hashed for salting."""
    salt = F.pmod(F.xxhash64(*unique_key), F.lit(TOP_K_BUCKETS))
    for partition_keys in ([*group_by, salt], group_by):
        row_number = F.row_number().over(
            Window.partitionBy(*partition_keys).orderBy(*order_by)
        )
        df = df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= k)
    return df


def with_rank(df: DataFrame, group_by: Sequence[str], order_by: Order) -> DataFrame:
    """Add each row's 1-based ``rank`` within its group, and the ``group_size``.

    Each group is sorted across range partitions; only its per-partition counts go to a single task.
    ``order_by`` must be unique within a group, or tied rows would skew one partition.
    """
    sorted_df = (
        df.repartitionByRange(*group_by, *order_by)
        .sortWithinPartitions(*group_by, *order_by)
        .withColumns(
            {
                "slice_no": F.spark_partition_id(),
                "rank": F.monotonically_increasing_id(),
            }
        )
    )
    # Range boundaries are sampled, so materialize to give both consumers below the same partitioning.
    materialized_df = materialize(
        sorted_df.withColumn("group_key", F.struct(*group_by))
    )
    group_window = Window.partitionBy("group_key")
    n_preceding_rows = F.sum("n").over(group_window.orderBy("slice_no")) - F.col("n")
    offsets = (
        materialized_df.groupBy("group_key", "slice_no")
        .agg(F.count("*").alias("n"), F.min("rank").alias("first_id"))
        .select(
            "group_key",
            "slice_no",
            (n_preceding_rows + 1 - F.col("first_id")).alias("shift"),
            F.sum("n").over(group_window).alias("group_size"),
        )
    )
    return (
        materialized_df.join(broadcast_if_small(offsets), ["group_key", "slice_no"])
        .withColumn("rank", F.col("rank") + F.col("shift"))
        .drop("group_key", "slice_no", "shift")
    )


def ranked_percentile(value_col: str, fraction: float) -> Column:
    """Return an aggregate for the exact, linearly interpolated percentile of ``with_rank`` output.

    Spark's built-in ``percentile`` would hold every distinct value of a group in one task's memory.
    """
    # Use decimal arithmetic so that whole-number positions stay exact.
    position = (F.col("group_size") - 1) * F.lit(Decimal(str(fraction))) + 1
    lower = F.max(F.when(F.col("rank") == F.floor(position), F.col(value_col)))
    upper = F.max(F.when(F.col("rank") == F.ceil(position), F.col(value_col)))
    return lower + (upper - lower) * F.max(
        (position - F.floor(position)).cast("double")
    )
