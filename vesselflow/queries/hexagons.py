"""Traffic and port presence on the H3 hexagon grid."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vesselflow.operators import hexagons
from vesselflow.plans import audit, publishing
from vesselflow.plans.dashboard import HexDashboard
from vesselflow.plans.publishing import hex_presence_product, hex_traffic_product
from vesselflow.plans.sectors import SectorIndex
from vesselflow.queries.replays import published, publish_and_read_product
from vesselflow.session import materialize
from vesselflow.sources.recording import Recording
from vesselflow.sources.replay import backlog_and_newest, to_raw_messages
from vesselflow.storage.lake import Lake
from vesselflow.streaming.gate import QualityGate


def hex_cell_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return hourly traffic per resolution 8 cell, with its centre and all nearby ports."""
    recording = Recording(spark, data_dir)
    return publish_and_read_product(
        recording, hex_traffic_product(recording.port_sites)
    )


def hex_port_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the vessels per day in each port's resolution 7 cell or its adjacent cells."""
    recording = Recording(spark, data_dir)
    return publish_and_read_product(
        recording, hex_presence_product(recording.port_sites)
    )


def hex_intensity_map(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """Return the 3,000 busiest resolution 8 cells per day and their centres, from published traffic."""
    recording = Recording(spark, data_dir)
    return HexDashboard(
        published(recording, hex_traffic_product(recording.port_sites)), day
    ).intensity_map()


def hex_port_dashboard(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """Build the dashboard's port page from published presence: vessels per day with their port ranks."""
    recording = Recording(spark, data_dir)
    return HexDashboard(
        published(recording, hex_presence_product(recording.port_sites)), day
    ).port_page()


def hex_product_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit both H3 products before and after republishing the days made stale by the latest batch."""
    recording = Recording(spark, data_dir)
    lake = Lake.scratch(spark)
    sites, (backlog, latest_batch) = recording.port_sites, backlog_and_newest(
        to_raw_messages(recording.messages)
    )
    products = {**hex_traffic_product(sites), **hex_presence_product(sites)}

    def run_audit(phase: str) -> DataFrame:
        return audit.check_hex_products(lake, sites).select(
            F.lit(phase).alias("phase"), "*"
        )

    QualityGate(lake).admit(backlog, run_no=0)
    publishing.publish_changed_days(
        lake, publishing.accepted_position_source(lake), None, products
    )
    QualityGate(lake).admit(latest_batch, run_no=1)
    audit_before = materialize(run_audit("before"))
    publishing.publish_changed_days(
        lake, publishing.accepted_position_source(lake), None, products
    )
    return audit_before.unionByName(run_audit("after"))


def hex_sector_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and compact the positions by cell, then look up each request's day and cell."""
    recording = Recording(spark, data_dir)
    index = SectorIndex(Lake.scratch(spark))
    index.add(recording.positions())
    return index.answer(recording.sector_requests)


def hex_top_cells_ports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten busiest resolution 8 cells and the ports located in those exact cells."""
    recording = Recording(spark, data_dir)
    return hexagons.busiest_cells_with_ports(recording.messages, recording.port_sites)


def hex_visitor_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the positions of transmitters seen on only one day, per resolution 8 cell."""
    return hexagons.single_day_visitor_cells(Recording(spark, data_dir).messages)
