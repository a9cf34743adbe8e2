"""Queries for distances, position jumps and signal gaps along vessel tracks."""

from pyspark.sql import DataFrame, SparkSession

from vesselflow.operators import tracks
from vesselflow.operators.proximity import with_nearest_port
from vesselflow.sources.recording import Recording


def track_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each position with the distance, time and speed since the vessel's previous position."""
    return tracks.with_segments(Recording(spark, data_dir).positions())


def top_distance_vessels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten MMSIs by total distance, computed from raw messages."""
    return tracks.longest_raw_tracks(Recording(spark, data_dir).messages)


def period_vs_daily_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each vessel's total distance into intraday distance and distance across day boundaries."""
    return tracks.period_distances(
        tracks.trajectories(Recording(spark, data_dir).positions())
    )


def position_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vessel-days with segments faster than 60 knots, the usual cause of a speed alert."""
    return tracks.detect_position_jumps(Recording(spark, data_dir).positions())


def track_speed_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily distance, excluding positions that imply an impossible speed."""
    return tracks.speed_filtered_distances(Recording(spark, data_dir).positions())


def signal_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find signal gaps longer than six hours and the distance moved during each."""
    recording = Recording(spark, data_dir)
    return tracks.signal_gaps(recording.positions(), recording.messages)


def trajectory_nearest_port(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the port nearest to the last position of each daily trajectory."""
    recording = Recording(spark, data_dir)
    last_positions = tracks.last_daily_positions(recording.positions())
    nearest_ports = with_nearest_port(
        last_positions, "last_lat", "last_lon", recording.port_sites
    )
    return nearest_ports.select(
        *tracks.VESSEL_DAY_KEY, "last_time", "port.*", "distance_km"
    )
