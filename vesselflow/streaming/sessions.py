"""Sessionize a stream of messages into periods of continuous reception per vessel.

Spark's ``session_window`` requires a watermark and drops late data. Here any late row may still
extend a session or merge two, so sessions are stored in a table partitioned by their end day.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vesselflow.functions.clock import collect_distinct_days, hours_between, utc_day
from vesselflow.operators.positions import DEDUP_KEY, valid_messages
from vesselflow.operators.skew import broadcast_if_small
from vesselflow.schemas import BOOLEAN, DOUBLE, EVENT_DAY, LONG, MESSAGE, column
from vesselflow.storage.definitions import FIRST_TIME, LAST_TIME, MMSI, RUN_NO
from vesselflow.storage.lake import Lake
from vesselflow.storage.table import DAY_COLUMN, RUN_COLUMN, TableSpec
from vesselflow.streaming.runner import process_available_batches

MAX_GAP_HOURS = 2

_MAX_SOG = column(
    "max_sog", DOUBLE, "Highest reported speed, conflicting copies included."
)

SESSION_TIMESTAMPS = TableSpec(
    "session_instants",
    "Per run, the instants at which each vessel was heard.",
    (
        MMSI,
        MESSAGE["event_time"],
        _MAX_SOG,
        column("is_new", BOOLEAN, "False if an earlier run had counted the instant."),
        EVENT_DAY,
        RUN_NO,
    ),
    (DAY_COLUMN, RUN_COLUMN),
)

VESSEL_SESSIONS = TableSpec(
    "vessel_sessions",
    "Stretches in which a vessel was never silent for more than two hours.",
    (
        MMSI,
        FIRST_TIME,
        LAST_TIME,
        column("n_instants", LONG, "Distinct instants."),
        _MAX_SOG,
        EVENT_DAY,
    ),
    (DAY_COLUMN,),
)


def merge_intervals(intervals_df: DataFrame, group_columns: Sequence[str]) -> DataFrame:
    """Merge time intervals within each group that overlap or are at most ``MAX_GAP_HOURS`` apart."""
    window_spec = Window.partitionBy(*group_columns).orderBy("first_time", "last_time")
    max_previous_end = F.max("last_time").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_session = hours_between(max_previous_end, "first_time") <= MAX_GAP_HOURS
    return (
        intervals_df.withColumn(
            "starts_session", F.when(is_same_session, 0).otherwise(1)
        )
        .withColumn("session_no", F.sum("starts_session").over(window_spec))
        .groupBy(*group_columns, "session_no")
        .agg(
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            F.sum("n_instants").alias("n_instants"),
            F.max("max_sog").alias("max_sog"),
        )
        .drop("session_no")
    )


def extend_sessions(sessions_df: DataFrame, timestamps_df: DataFrame) -> DataFrame:
    """Merge timestamps into sessions, first pre-aggregating to at most 12 intervals per vessel and day."""
    intervals_df = timestamps_df.withColumns(
        {
            "first_time": F.col("event_time"),
            "last_time": F.col("event_time"),
            "n_instants": F.col("is_new").cast("long"),
        }
    )
    daily_df = merge_intervals(intervals_df, ["mmsi", "event_day"])
    merged_df = merge_intervals(daily_df.unionByName(sessions_df), ["mmsi"])
    return merged_df.withColumn("event_day", utc_day("last_time"))


def track_sessions(lake: Lake, messages: DataFrame) -> None:
    """Merge new messages into each vessel's sessions and rewrite the day partitions that change."""
    timestamps_table = lake[SESSION_TIMESTAMPS]
    sessions_table = lake[VESSEL_SESSIONS]

    def process_batch(batch_df: DataFrame, run_no: int) -> None:
        days = collect_distinct_days(batch_df)
        if not days:
            return
        existing_df = timestamps_table.read(days).filter(
            (F.col("run_no") < run_no) & F.col("is_new")
        )
        incoming_df = (
            batch_df.groupBy(*DEDUP_KEY, "event_day")
            .agg(F.max("sog").alias("max_sog"))
            .join(
                existing_df.select(*DEDUP_KEY, F.lit(False).alias("is_new")),
                list(DEDUP_KEY),
                "left",
            )
            .fillna(True, "is_new")
        )
        timestamps_table.write_run(incoming_df, run_no)
        current_run_df = timestamps_table.read(days).filter(F.col("run_no") == run_no)
        candidate_sessions_df = sessions_table.read(
            day for day in sessions_table.days() if day >= min(days) - 1
        )
        affected_sessions_df = candidate_sessions_df.join(
            broadcast_if_small(current_run_df.select("mmsi").distinct()), "mmsi", "semi"
        )
        sessions_table.exchange(
            f"run-{run_no}",
            affected_sessions_df,
            extend_sessions(affected_sessions_df, current_run_df),
        )

    valid_df = valid_messages(messages).select(*DEDUP_KEY, "event_day", "sog")
    process_available_batches(lake, VESSEL_SESSIONS.name, valid_df, process_batch)
