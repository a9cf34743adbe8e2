"""Maintain each vessel's last known position from a stream of messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vesselflow.functions.clock import utc_day
from vesselflow.operators.positions import DEDUP_ORDER, valid_messages
from vesselflow.operators.skew import broadcast_if_small
from vesselflow.schemas import BATCH_NO, EVENT_DAY, MESSAGE
from vesselflow.session import materialize
from vesselflow.storage.definitions import FIRST_TIME, LAST_TIME, MMSI
from vesselflow.storage.lake import Lake
from vesselflow.storage.table import DAY_COLUMN, TableSpec
from vesselflow.streaming.runner import process_available_batches

LATEST_POSITIONS = TableSpec(
    "latest_positions",
    "One row per vessel: when it was first heard, and its most recent position, filed under that day.",
    (
        MMSI,
        FIRST_TIME,
        LAST_TIME,
        *(MESSAGE[name] for name in DEDUP_ORDER[1:]),
        BATCH_NO,
        EVENT_DAY,
    ),
    (DAY_COLUMN,),
)


def get_latest_per_vessel(positions_df: DataFrame) -> DataFrame:
    """Return each vessel's latest position and earliest ``first_time``, independent of aggregation order."""
    latest_first = F.struct(-F.unix_micros("last_time"), *DEDUP_ORDER, "last_time")
    return (
        positions_df.groupBy("mmsi")
        .agg(
            F.min("first_time").alias("first_time"), F.min(latest_first).alias("newest")
        )
        .select(
            "mmsi",
            "first_time",
            *(f"newest.{name}" for name in ("last_time", *DEDUP_ORDER)),
        )
    )


def track_latest_positions(lake: Lake, messages: DataFrame) -> None:
    """Upsert new messages into the latest positions table, with no limit on lateness."""
    table = lake[LATEST_POSITIONS]

    def upsert_batch(batch_df: DataFrame, run_no: int) -> None:
        updates_df = materialize(get_latest_per_vessel(batch_df))
        existing_df = table.read().join(
            broadcast_if_small(updates_df.select("mmsi")), "mmsi", "semi"
        )
        merged_df = get_latest_per_vessel(
            existing_df.drop("event_day").unionByName(updates_df)
        )
        table.exchange(
            f"run-{run_no}",
            existing_df,
            merged_df.withColumn("event_day", utc_day("last_time")),
        )

    positions_df = valid_messages(messages).select(
        "mmsi",
        F.col("event_time").alias("first_time"),
        F.col("event_time").alias("last_time"),
        *DEDUP_ORDER,
    )
    process_available_batches(lake, LATEST_POSITIONS.name, positions_df, upsert_batch)
