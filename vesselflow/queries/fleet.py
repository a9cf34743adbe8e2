"""Vessel and vessel type dimensions, and reports by vessel type."""

from pyspark.sql import DataFrame, SparkSession

from vesselflow.models.draft import predict_drafts
from vesselflow.operators import fleet, ports, tracks
from vesselflow.sources.recording import Recording
from vesselflow.storage.definitions import VESSELS
from vesselflow.storage.lake import Lake


def vessel_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the vessel dimension, with each vessel's most frequent static attributes."""
    vessel_table = Lake.scratch(spark)[VESSELS]
    vessel_table.overwrite(fleet.vessel_dimension(Recording(spark, data_dir).messages))
    return vessel_table.read()


def top_vessel_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten type codes by message count, with type name and mean speed."""
    recording = Recording(spark, data_dir)
    return fleet.top_types_by_messages(recording.messages, recording.vessel_types)


def type_dimension_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean speed per catalogue type, with and without out-of-range values."""
    recording = Recording(spark, data_dir)
    return fleet.mean_speed_by_type(recording.messages, recording.vessel_types)


def port_traffic_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic per port and vessel type group."""
    recording = Recording(spark, data_dir)
    vessel_groups = fleet.vessel_groups(recording.messages, recording.vessel_types)
    return fleet.port_use_by_group(
        ports.presence(recording.positions(), recording.port_sites), vessel_groups
    )


def fleet_distance_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily distance and speed per vessel type group."""
    recording = Recording(spark, data_dir)
    vessel_groups = fleet.vessel_groups(recording.messages, recording.vessel_types)
    return fleet.daily_distance_by_group(
        tracks.trajectories(recording.positions()), vessel_groups
    )


def draft_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vessel's predicted draft, along with its reported draft where available."""
    return predict_drafts(Recording(spark, data_dir).messages)
