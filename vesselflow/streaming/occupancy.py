"""Maintain sliding-window counts of vessels near each port from a stream of messages.

Late data is always counted, so a watermark cannot be used to close windows. State is instead kept
in a table of hourly sightings, and each run recomputes only the days on which affected windows start.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vesselflow.functions.clock import epoch_hour, utc_day
from vesselflow.operators.ports import join_nearby_ports
from vesselflow.operators.positions import valid_messages
from vesselflow.schemas import EVENT_DAY
from vesselflow.storage.definitions import (
    COUNTRY,
    LAST_TIME,
    MMSI,
    N_VESSELS,
    PORT_NAME,
    RUN_NO,
    WINDOW_START,
)
from vesselflow.storage.lake import Lake
from vesselflow.storage.table import DAY_COLUMN, RUN_COLUMN, TableSpec
from vesselflow.streaming.runner import process_available_batches

WINDOW, SLIDE = "3 hours", "1 hour"

PORT_SIGHTINGS = TableSpec(
    "port_sightings",
    "Per run, the last signal of each vessel near each port in each clock hour.",
    (PORT_NAME, COUNTRY, MMSI, LAST_TIME, EVENT_DAY, RUN_NO),
    (DAY_COLUMN, RUN_COLUMN),
)

PORT_OCCUPANCY = TableSpec(
    "port_occupancy",
    "Vessels near each port in windows of three hours that start every hour.",
    (WINDOW_START, PORT_NAME, COUNTRY, N_VESSELS, LAST_TIME, EVENT_DAY),
    (DAY_COLUMN,),
)


def aggregate_hourly_sightings(port_positions_df: DataFrame) -> DataFrame:
    hourly_df = port_positions_df.groupBy("port", "mmsi", epoch_hour()).agg(
        F.max("event_time").alias("last_time")
    )
    return hourly_df.select(
        "port.*", "mmsi", "last_time", utc_day("last_time").alias("event_day")
    )


def occupancy(sightings_df: DataFrame) -> DataFrame:
    """Compute exact distinct vessel counts per sliding window and port; ``event_day`` is the window's start day."""
    return (
        sightings_df.groupBy(
            F.window("last_time", WINDOW, SLIDE), "port_name", "country"
        )
        .agg(
            F.count_distinct("mmsi").alias("n_vessels"),
            F.max("last_time").alias("last_time"),
        )
        .withColumn("window_start", F.col("window.start"))
        .withColumn("event_day", utc_day("window_start"))
    )


def track_port_occupancy(lake: Lake, messages: DataFrame, sites: DataFrame) -> None:
    """Join new messages to nearby ports and recompute the affected windows."""
    sightings_table = lake[PORT_SIGHTINGS]

    def process_batch(batch_df: DataFrame, run_no: int) -> None:
        sightings_table.write_run(aggregate_hourly_sightings(batch_df), run_no)
        updated_days = set(sightings_table.days_of_run(run_no))
        affected_days = updated_days | {day - 1 for day in updated_days}
        sightings_df = sightings_table.read(
            affected_days | {day + 1 for day in affected_days}
        )
        lake[PORT_OCCUPANCY].replace_days(occupancy(sightings_df), affected_days)

    port_positions_df = join_nearby_ports(valid_messages(messages), sites).select(
        "port", "mmsi", "event_time"
    )
    process_available_batches(
        lake, PORT_OCCUPANCY.name, port_positions_df, process_batch
    )
