"""Queries that replay a recording through a streaming job and return its final output."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from vesselflow.queries.replays import stream_messages
from vesselflow.sources.recording import Recording
from vesselflow.storage.lake import Lake
from vesselflow.streaming import latest, occupancy, sessions, timely


def _run_streaming_job(
    recording: Recording, job: Callable[[Lake, DataFrame], None]
) -> Lake:
    lake = Lake.scratch(recording.spark)
    timely.process_backlog(lake, recording.messages, job)
    return lake


def stream_dedup_within_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages that arrived within 72 hours, deduplicated by vessel and timestamp."""
    lake = _run_streaming_job(Recording(spark, data_dir), timely.deduplicate)
    positions = lake[timely.TIMELY_POSITIONS].read()
    return positions.select("mmsi", "event_time", "landed_at", "lat", "lon", "sog")


def stream_hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count on-time positions and their vessels per hour and one-degree grid cell."""
    lake = _run_streaming_job(Recording(spark, data_dir), timely.count_hourly_traffic)
    return lake[timely.HOURLY_TRAFFIC].read().drop("event_day")


def stream_latest_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vessel's last known position."""
    lake = stream_messages(Recording(spark, data_dir), latest.track_latest_positions)
    return lake[latest.LATEST_POSITIONS].read().drop("event_day")


def stream_port_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count vessels near each port in three-hour windows that slide every hour."""
    recording = Recording(spark, data_dir)
    lake = stream_messages(
        recording, partial(occupancy.track_port_occupancy, sites=recording.port_sites)
    )
    return lake[occupancy.PORT_OCCUPANCY].read().drop("event_day")


def stream_vessel_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each vessel's messages into periods of continuous reception."""
    lake = stream_messages(Recording(spark, data_dir), sessions.track_sessions)
    return lake[sessions.VESSEL_SESSIONS].read().drop("event_day")
