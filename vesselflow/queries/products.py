"""Queries that publish, reprocess and audit the daily data products."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vesselflow.operators.totals import sum_by_key
from vesselflow.plans import audit, daily, evolution, publishing, readmission
from vesselflow.plans.publishing import (
    TRAFFIC_PRODUCT,
    TRAJECTORY_PRODUCT,
    Products,
    PublishResult,
)
from vesselflow.plans.setup import load_ports
from vesselflow.queries.replays import (
    get_positions_before_and_after_latest_batch,
    published,
    publish_and_read_product,
)
from vesselflow.sources.recording import Recording
from vesselflow.sources.replay import backlog_and_newest, land_messages, to_raw_messages
from vesselflow.storage.definitions import (
    ACCEPTED,
    QUARANTINE,
    READMISSIONS,
    TRAFFIC,
    TRAJECTORIES,
)
from vesselflow.storage.lake import Lake
from vesselflow.storage.table import TableSpec
from vesselflow.streaming.gate import QualityGate

BACKFILL_DAY = date(2023, 6, 10)


def gold_trajectories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return one trajectory per vessel and day."""
    return publish_and_read_product(Recording(spark, data_dir), TRAJECTORY_PRODUCT)


def gold_port_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the vessels near each port per day."""
    recording = Recording(spark, data_dir)
    return publish_and_read_product(
        recording, publishing.presence_product(recording.port_sites)
    )


def gold_cell_hour_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return position and vessel counts per cell and hour."""
    return publish_and_read_product(Recording(spark, data_dir), TRAFFIC_PRODUCT)


def _publish_through_latest_day(
    lake: Lake, positions: DataFrame, products: Products
) -> PublishResult | None:
    source = publishing.external_position_source(positions)
    job_day = publishing.latest_day(source)
    return (
        None
        if job_day is None
        else publishing.publish_job_day(lake, source, job_day, products)
    )


def _get_publish_status(lake: Lake, last_run: PublishResult | None) -> DataFrame:
    """Return each published day's batch watermark and whether ``last_run`` wrote that day."""
    republished = F.col("publication_id") == (
        last_run.publication_id if last_run else None
    )
    return publishing.trajectory_watermarks(lake).select(
        "event_day", "control_batch", republished.alias("republished")
    )


def gold_publish_late_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which days were republished after the latest batch, with the resulting daily totals."""
    recording = Recording(spark, data_dir)
    lake = Lake.scratch(spark)
    products = publishing.all_products(recording.port_sites)
    backlog_positions, all_positions = get_positions_before_and_after_latest_batch(
        recording
    )
    _publish_through_latest_day(lake, backlog_positions, products)
    publish_status = _get_publish_status(
        lake, _publish_through_latest_day(lake, all_positions, products)
    )
    totals = sum_by_key(
        "event_day",
        n_vessels=(lake[TRAJECTORIES].read(), F.lit(1)),
        n_positions=(lake[TRAFFIC].read(), F.col("n_positions")),
    )
    return publish_status.join(totals, "event_day")


def gold_backfill_day(
    spark: SparkSession, data_dir: str, day: date = BACKFILL_DAY
) -> DataFrame:
    """Backfill a past day after the latest batch arrives. Later days are unchanged, even if stale."""
    recording = Recording(spark, data_dir)
    lake = Lake.scratch(spark)
    products = publishing.all_products(recording.port_sites)
    backlog_positions, all_positions = get_positions_before_and_after_latest_batch(
        recording
    )
    _publish_through_latest_day(lake, backlog_positions, products)
    backfill = publishing.publish_changed_days(
        lake, publishing.external_position_source(all_positions), day, products
    )
    publish_status = _get_publish_status(lake, backfill)
    totals = sum_by_key(
        "event_day",
        accepted=(all_positions, F.lit(1)),
        published_positions=(lake[TRAJECTORIES].read(), F.col("n_positions")),
    )
    return totals.join(publish_status, "event_day", "left").select(
        "event_day",
        F.coalesce("republished", F.lit(False)).alias("republished"),
        "control_batch",
        "published_positions",
        (F.col("published_positions") < F.col("accepted")).alias("stale"),
    )


def gold_changed_day_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the days each simulated daily run publishes or republishes, with the cause."""
    recording = Recording(spark, data_dir)
    return publishing.simulate_publish_history(
        recording.messages, recording.positions()
    )


def gold_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily raw row counts against the stored quarantine, accepted and product tables."""
    recording = Recording(spark, data_dir)
    lake = Lake.scratch(spark)
    QualityGate(lake).admit(to_raw_messages(recording.messages), run_no=0)
    products = {**TRAJECTORY_PRODUCT, **TRAFFIC_PRODUCT}
    publishing.publish_history(lake, lake[ACCEPTED].read(), products)
    return audit.reconcile_row_counts(lake, recording.messages)


def gold_contract_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the three product tables for duplicate keys and invariant violations."""
    recording = Recording(spark, data_dir)
    lake = published(recording, publishing.all_products(recording.port_sites))
    return audit.check_products(lake).drop("n_positions")


def gold_contract_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trajectories after adding a nullable column in place and after reprocessing in nautical miles."""
    lake, (before, after) = Lake.scratch(
        spark
    ), get_positions_before_and_after_latest_batch(Recording(spark, data_dir))
    previous = publishing.external_position_source(before)
    current = publishing.external_position_source(after)
    for spec, source in zip(
        evolution.TRAJECTORY_VERSIONS, (previous, current, current), strict=True
    ):
        evolution.migrate_trajectories(lake, source, spec)

    def read_version(spec: TableSpec, distance_col: str) -> DataFrame:
        version = F.lit(evolution.load_contract(lake, spec.name).version).alias(
            "contract_version"
        )
        columns = [
            "event_day",
            "mmsi",
            "n_positions",
            F.col(distance_col).alias("distance"),
            "max_sog",
        ]
        return lake[spec].read().select(version, *columns)

    return read_version(evolution.TRAJECTORIES_WITH_MAX_SOG, "distance_km").union(
        read_version(evolution.TRAJECTORIES_NM, "distance_nm")
    )


def quarantine_readmit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readmit quarantined messages with unavailable course or speed, and report daily inserts and totals."""
    recording = Recording(spark, data_dir)
    lake = Lake.scratch(spark)
    products = publishing.all_products(recording.port_sites)
    QualityGate(lake).admit(to_raw_messages(recording.messages), run_no=0)
    publishing.publish_changed_days(
        lake, publishing.accepted_position_source(lake), None, products
    )
    readmission.readmit(lake)
    republish_result = publishing.publish_changed_days(
        lake, publishing.accepted_position_source(lake), None, products
    )
    one = F.lit(1)
    accepted = lake[ACCEPTED].read()
    trajectories = lake[TRAJECTORIES].read()
    totals = sum_by_key(
        "event_day",
        recoverable_rows=(readmission.recoverable(lake[QUARANTINE].read()), one),
        inserted_rows=(lake[READMISSIONS].read(), F.col("readmitted_rows")),
        null_sog_rows=(accepted.filter("sog IS NULL"), one),
        null_cog_rows=(accepted.filter("cog IS NULL"), one),
        n_vessels=(trajectories, one),
        n_positions=(trajectories, F.col("n_positions")),
        distance_km=(trajectories, F.col("distance_km")),
    )
    totals_with_status = totals.join(
        _get_publish_status(lake, republish_result), "event_day"
    )
    return totals_with_status.select(
        *totals.columns[:5], "republished", *totals.columns[5:]
    )


def daily_run_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full daily job on the backlog, then on the latest batch, and return daily totals."""
    recording = Recording(spark, data_dir)
    lake = Lake.scratch(spark)
    load_ports(lake, recording.port_index)
    for messages in backlog_and_newest(recording.messages):
        land_messages(messages, lake.landing)
        daily.run_daily(lake, file_format="parquet")
    return daily.daily_totals(lake)
