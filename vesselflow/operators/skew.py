"""Mitigate data skew when one emitter or one day accounts for a large share of the rows."""

import math
from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vesselflow.functions.clock import utc_day
from vesselflow.session import materialize

# Hot key threshold. A day has 86,400 seconds, so a vessel-day with more rows than this is mostly duplicates.
FLOOD_ROWS = 200_000

# With more hot vessel-days than this, every emitter is treated as a hot key.
MAX_LISTED_FLOODS = 10_000

# Produces files of about 50 MB for full message rows.
ROWS_PER_TASK = 2_000_000

MAX_PARTIAL_SKETCHES = 10_000

# Tens of megabytes for rows with a few key columns.
MAX_BROADCAST_ROWS = 500_000


def is_hot_key(count_col: str) -> Column:
    """Check whether a vessel-day has enough rows to need pre-aggregation before it is shuffled to one task."""
    return F.col(count_col) > FLOOD_ROWS


def flooding(messages: DataFrame) -> Column:
    """Return a condition matching every emitter with more than ``FLOOD_ROWS`` rows on any one day.

    This costs a count over two columns, but lets all other rows be grouped by vessel-day in a
    single shuffle. Only the hot keys need the slower path that redistributes them first.
    """
    daily_counts = (
        messages.dropna(subset=["mmsi", "event_time"])
        .groupBy("mmsi", utc_day())
        .count()
    )
    hot_keys = (
        daily_counts.filter(is_hot_key("count"))
        .orderBy("mmsi")
        .take(MAX_LISTED_FLOODS + 1)
    )
    if len(hot_keys) > MAX_LISTED_FLOODS:
        return F.lit(True)
    return (
        F.col("mmsi").isin(sorted({row.mmsi for row in hot_keys}))
        if hot_keys
        else F.lit(False)
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize one side of a join and broadcast it if it has at most ``MAX_BROADCAST_ROWS`` rows.

    Spark would only learn its size after shuffling the other side. Above the limit, Spark shuffles both
    sides and splits skewed partitions, which it cannot do if one side is an unmaterialized aggregation.
    """
    materialized_df = materialize(df)
    return (
        F.broadcast(materialized_df)
        if materialized_df.count() <= MAX_BROADCAST_ROWS
        else materialized_df
    )


def coalesce_for_sketch(df: DataFrame) -> DataFrame:
    """Cap the partition count without a shuffle, because a single task merges all partial sketches."""
    return df.coalesce(MAX_PARTIAL_SKETCHES)


def repartition_by_group_size(
    df: DataFrame,
    group: Column,
    group_sizes: Mapping[int, int],
    salt: Column,
    rows_per_task: int | None = None,
) -> DataFrame:
    """Allocate partitions to each ``group`` according to its size, and add the partition ID as ``task``.

    Rows of a group with the same ``salt`` share a partition. On write, a small group produces one file and a
    large group many of similar size. Groups missing from ``group_sizes`` are distributed across all partitions.
    """
    if not group_sizes:
        return df.withColumn("task", F.lit(0))
    n_tasks = [
        math.ceil(n_rows / (rows_per_task or ROWS_PER_TASK))
        for n_rows in group_sizes.values()
    ]
    task_ranges = zip(group_sizes, accumulate(n_tasks, initial=0), n_tasks)
    entries_sql = ", ".join(
        f"{key}L, named_struct('first', {first}, 'n', {n})"
        for key, first, n in task_ranges
    )
    task_range = F.expr(f"map({entries_sql})")[group.cast("long")]
    task_id = F.coalesce(
        task_range["first"] + F.pmod(salt, task_range["n"]),
        F.pmod(group, F.lit(sum(n_tasks))),
    )
    return df.withColumn("task", task_id.cast("int")).repartitionById(
        sum(n_tasks), "task"
    )
