"""Test that the skew-handling code paths return the same results as the default paths."""

import pytest
from pyspark.sql import functions as F

from tests.feeds import ALPHA, BRAVO, at, create_messages_df, make_message
from tests.support import assert_same_rows, run_duckdb_query, collect_sorted_tuples
from vesselflow.operators import skew
from vesselflow.queries import profile, profile_sql, tracks, tracks_sql


def test_only_mmsis_above_daily_row_threshold_are_hot_keys(spark, monkeypatch):
    monkeypatch.setattr(skew, "FLOOD_ROWS", 3)
    unskewed_messages = [
        make_message(BRAVO, at(day, hour)) for day in (1, 2) for hour in range(3)
    ]
    messages_df = create_messages_df(
        spark, [make_message(ALPHA)] * 4 + unskewed_messages + [make_message(None)] * 4
    )
    assert collect_sorted_tuples(
        messages_df.filter(skew.flooding(messages_df)).distinct(), "mmsi"
    ) == [(ALPHA,)]


@pytest.mark.parametrize("listed_floods", [1, 100], ids=["too_many_to_list", "listed"])
def test_skew_handling_preserves_track_segments(
    spark, odd_dir, monkeypatch, listed_floods
):
    monkeypatch.setattr(skew, "FLOOD_ROWS", 30)
    monkeypatch.setattr(skew, "MAX_LISTED_FLOODS", listed_floods)
    assert_same_rows(
        tracks.track_segments(spark, odd_dir),
        run_duckdb_query(tracks_sql.TRACK_SEGMENTS, odd_dir),
    )


@pytest.mark.usefixtures("many_tasks")
def test_range_partitioning_hot_keys_preserves_track_distance(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(skew, "FLOOD_ROWS", 30)
    expected = run_duckdb_query(tracks_sql.LONGEST_RAW_TRACKS, odd_dir)
    assert_same_rows(tracks.top_distance_vessels(spark, odd_dir), expected)


def test_duplicate_report_is_unchanged_above_broadcast_limit(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 1)
    assert_same_rows(
        profile.duplicate_report(spark, odd_dir),
        run_duckdb_query(profile_sql.DUPLICATES_PER_DAY, odd_dir),
    )


def test_groups_get_dedicated_partitions_proportional_to_size(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 10)
    df = spark.range(35).withColumn("group", F.when(F.col("id") < 30, 7).otherwise(-2))
    repartitioned_df = skew.repartition_by_group_size(
        df, F.col("group"), {7: 30, -2: 5}, F.col("id")
    )
    partition_counts_df = (
        repartitioned_df.withColumn("partition", F.spark_partition_id())
        .groupBy("partition", "group")
        .count()
    )
    assert collect_sorted_tuples(
        partition_counts_df, "partition", "group", "count"
    ) == [(0, 7, 10), (1, 7, 10), (2, 7, 10), (3, -2, 5)]
