"""Dashboard datasets, for every day of a recording or for a single ``day``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from vesselflow.plans.dashboard import Dashboard
from vesselflow.plans.publishing import (
    TRAFFIC_PRODUCT,
    TRAJECTORY_PRODUCT,
    presence_product,
)
from vesselflow.queries.replays import published, scored
from vesselflow.sources.recording import Recording


def _port_dashboard(spark: SparkSession, data_dir: str, day: date | None) -> Dashboard:
    recording = Recording(spark, data_dir)
    return Dashboard(published(recording, presence_product(recording.port_sites)), day)


def dashboard_kpis(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """Return the KPIs: counts of positions, vessels, evaluated vessels and alerts."""
    lake = scored(Recording(spark, data_dir), {**TRAJECTORY_PRODUCT, **TRAFFIC_PRODUCT})
    return Dashboard(lake, day).kpis()


def dashboard_intensity_map(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """Return the 3,000 busiest cells per day, with their centres."""
    return Dashboard(
        published(Recording(spark, data_dir), TRAFFIC_PRODUCT), day
    ).intensity_map()


def dashboard_port_ranking(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """Return the top 12 ports per day by vessel count."""
    return _port_dashboard(spark, data_dir, day).port_ranking()


def dashboard_vessels_in_port(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """Return the full ranked list of vessels near ports per day."""
    return _port_dashboard(spark, data_dir, day).vessels_in_port()


def dashboard_alerts(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """Return the speed alerts per day, most anomalous first."""
    return Dashboard(scored(Recording(spark, data_dir)), day).alerts()
