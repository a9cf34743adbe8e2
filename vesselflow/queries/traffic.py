"""Queries for vessel traffic on the square grid."""

from pyspark.sql import DataFrame, SparkSession

from vesselflow.operators import traffic
from vesselflow.operators.positions import valid_messages
from vesselflow.sources.recording import Recording
from vesselflow.storage.definitions import VESSEL_SKETCHES
from vesselflow.storage.lake import Lake


def top_cells_ports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten busiest cells with any ports located inside them."""
    recording = Recording(spark, data_dir)
    return traffic.busiest_cells_with_ports(recording.messages, recording.port_sites)


def ports_near_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each cell that has traffic to the ports within 5 km."""
    recording = Recording(spark, data_dir)
    return traffic.cells_near_ports(recording.messages, recording.port_sites)


def sector_day_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up traffic for the cell and day in each port operator request."""
    recording = Recording(spark, data_dir)
    return traffic.answer_sector_requests(recording.sector_requests, recording.messages)


def traffic_zoom_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic by cell at three map zoom levels, per day and overall."""
    return traffic.traffic_by_zoom_level(Recording(spark, data_dir).positions())


def equal_area_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic on cells of nearly equal area so counts are comparable across latitudes."""
    return traffic.equal_area_traffic(Recording(spark, data_dir).positions())


def traffic_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster adjacent busy cells into zones such as harbours, anchorages and shipping lanes."""
    return traffic.cluster_traffic_zones(Recording(spark, data_dir).positions())


def busy_cells_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter cells by share of all messages, using bounded memory."""
    return traffic.heavy_hitter_cells(Recording(spark, data_dir).messages)


def rolling_vessels_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct vessels per one-degree cell over the trailing week from stored daily sketches."""
    sketch_table = Lake.scratch(spark)[VESSEL_SKETCHES]
    sketch_table.upsert(
        traffic.vessel_sketches(valid_messages(Recording(spark, data_dir).messages))
    )
    return traffic.weekly_vessels(sketch_table.read())
