"""Publish the daily products and reprocess days affected by late-arriving messages."""

import logging
import uuid
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vesselflow.functions.clock import (
    Day,
    collect_with_day_numbers,
    day_literal,
    day_number,
    day_text,
    collect_distinct_days,
    is_in_days,
    utc_day,
)
from vesselflow.functions.numbers import sum_or_zero
from vesselflow.operators import hexagons, ports, tracks, traffic
from vesselflow.operators.totals import union_by_name
from vesselflow.session import materialize, run_concurrently
from vesselflow.storage.definitions import (
    ACCEPTED,
    GATE_LEDGER,
    HEX_PRESENCE,
    HEX_TRAFFIC,
    PORT_PRESENCE,
    PUBLISH_CONTROL,
    READMISSIONS,
    TRAFFIC,
    TRAJECTORIES,
)
from vesselflow.storage.lake import Lake
from vesselflow.storage.table import TableSpec

log = logging.getLogger(__name__)

# Maps each product's table spec to the function that derives it from positions.
Products = Mapping[TableSpec, Callable[[DataFrame], DataFrame]]

# A day's positions are append-only: new rows come from a later batch or are readmitted from an old one.
WATERMARK_COLUMNS = ("control_batch", "readmitted_rows")

TRAJECTORY_PRODUCT: Products = {TRAJECTORIES: tracks.trajectories}
TRAFFIC_PRODUCT: Products = {TRAFFIC: traffic.cell_hour_traffic}


class PublishResult(NamedTuple):
    """The ID of a publishing run and the days it wrote."""

    publication_id: str
    days: list[int]


class PositionSource(NamedTuple):
    """A position reader, plus the ``WATERMARK_COLUMNS`` per ``event_day`` used for change detection."""

    of_days: Callable[[Sequence[Day]], DataFrame]
    marks: DataFrame


def accepted_position_source(lake: Lake) -> PositionSource:
    """Wrap the accepted table as a source. Watermarks come from two small ledgers, so unchanged days are not read."""
    inserts = lake[GATE_LEDGER].read().filter(F.col("keys_inserted") > 0)
    return PositionSource(
        lake[ACCEPTED].read,
        _compute_watermarks(union_by_name(inserts, lake[READMISSIONS].read())),
    )


def external_position_source(positions: DataFrame) -> PositionSource:
    """Wrap externally validated positions as a source."""
    watermarks = materialize(
        _compute_watermarks(positions.withColumn("readmitted_rows", F.lit(0)))
    )
    return PositionSource(lambda days: positions.filter(is_in_days(days)), watermarks)


def _compute_watermarks(df: DataFrame) -> DataFrame:
    return df.groupBy("event_day").agg(
        F.max("batch_no").alias("control_batch"),
        sum_or_zero("readmitted_rows").alias("readmitted_rows"),
    )


def presence_product(sites: DataFrame) -> Products:
    return {PORT_PRESENCE: partial(ports.presence, sites=sites)}


def hex_traffic_product(sites: DataFrame) -> Products:
    return {HEX_TRAFFIC: partial(hexagons.hourly_traffic, sites=sites)}


def hex_presence_product(sites: DataFrame) -> Products:
    return {HEX_PRESENCE: partial(hexagons.presence, sites=sites)}


def all_products(sites: DataFrame, with_hexagons: bool = False) -> Products:
    """Return the trajectory, port presence and traffic products, optionally with H3 variants of the last two."""
    hex_products = (
        {**hex_presence_product(sites), **hex_traffic_product(sites)}
        if with_hexagons
        else {}
    )
    return {
        **TRAJECTORY_PRODUCT,
        **presence_product(sites),
        **TRAFFIC_PRODUCT,
        **hex_products,
    }


def publish_history(lake: Lake, positions: DataFrame, products: Products) -> None:
    """Overwrite each day of ``positions`` in every product, even with empty output. Writes no watermarks."""
    # Collecting the days requires a scan of the positions, and empty tables have no partitions to clear.
    is_initial_load = not any(lake[spec].folder.has_data() for spec in products)
    days = [] if is_initial_load else collect_distinct_days(positions)
    writes = [
        partial(lake[spec].upsert_and_clear, derive(positions), days)
        for spec, derive in products.items()
    ]
    run_concurrently(lake.spark, *writes)


def trajectory_watermarks(lake: Lake) -> DataFrame:
    """Return the control table rows for the published trajectories, one per day."""
    return lake[PUBLISH_CONTROL].read().filter(F.col("product") == TRAJECTORIES.name)


def latest_day(source: PositionSource) -> int | None:
    return max(collect_distinct_days(source.marks), default=None)


def changed_days(
    watermarks: DataFrame, control: DataFrame, job_day: Day | None, products: Products
) -> DataFrame:
    """Return each product's days that are unpublished or whose watermarks changed, with the new watermarks.

    If ``job_day`` is set, it is included even when unchanged, and later days are excluded.
    """
    candidates = watermarks.withColumn(
        "product", F.explode(F.lit([spec.name for spec in products]))
    )
    published = control.select(
        "event_day", "product", F.struct(*WATERMARK_COLUMNS).alias("published")
    )
    is_pending = ~F.struct(*WATERMARK_COLUMNS).eqNullSafe(F.col("published"))
    if job_day is not None:
        day = day_literal(job_day)
        is_pending = (is_pending & (F.col("event_day") < day)) | (
            F.col("event_day") == day
        )
    return (
        candidates.join(published, ["event_day", "product"], "left")
        .filter(is_pending)
        .drop("published")
    )


def publish_changed_days(
    lake: Lake, source: PositionSource, job_day: Day | None, products: Products
) -> PublishResult:
    """Publish ``job_day`` and any earlier changed days, or all changed days if ``job_day`` is None.

    Watermarks are tracked per product, so a product omitted from one run catches up in a later run.
    They are committed last, so an interrupted run is safe to retry.
    """
    control = lake[PUBLISH_CONTROL]
    pending = collect_with_day_numbers(
        changed_days(source.marks, control.read(), job_day, products)
    )
    result = PublishResult(uuid.uuid4().hex, sorted({row.event_day for row in pending}))

    def publish_product(spec: TableSpec) -> None:
        if days := [row.event_day for row in pending if row.product == spec.name]:
            lake[spec].upsert_and_clear(products[spec](source.of_days(days)), days)

    if pending:
        run_concurrently(
            lake.spark, *(partial(publish_product, spec) for spec in products)
        )
        run_metadata = {"publication_id": result.publication_id, "job_day": job_day}
        control.upsert(
            control.entries({**row.asDict(), **run_metadata} for row in pending)
        )
    log.info("published %d days", len(result.days))
    return result


def publish_job_day(
    lake: Lake, source: PositionSource, job_day: Day, products: Products
) -> PublishResult:
    """Run ``publish_changed_days``, then raise ``ValueError`` if ``job_day`` has no positions."""
    result = publish_changed_days(lake, source, job_day, products)
    if day_number(job_day) not in result.days:
        raise ValueError(
            f"no valid positions on {day_text(job_day)}: check the landing folder and the metrics"
        )
    return result


def simulate_publish_history(messages: DataFrame, positions: DataFrame) -> DataFrame:
    """Simulate a daily run after every batch and report which days each would publish, and why.

    A run's job day is the day before its batch landed. Positions are published by the first run
    at or after their batch whose job day is on or after their event day.
    """
    runs = messages.groupBy(F.col("batch_no").alias("run_batch")).agg(
        F.date_sub(utc_day(F.max("landed_at")), 1).alias("job_day")
    )
    # One entry per daily run, so the whole schedule fits in a single small array.
    schedule = runs.agg(
        F.sort_array(F.collect_list(F.struct("run_batch", "job_day")))
    ).scalar()

    def can_publish(run: Column) -> Column:
        return (run.run_batch >= F.col("batch_no")) & (
            run.job_day >= F.col("event_day")
        )

    arrivals = (
        positions.groupBy("event_day", "batch_no")
        .count()
        .withColumn("schedule", schedule)
        .withColumn("run_batch", F.get(F.filter("schedule", can_publish), 0).run_batch)
        .drop("schedule")
        .dropna(subset="run_batch")
    )
    job_days = runs.withColumnRenamed("job_day", "event_day")
    cumulative_window = Window.partitionBy("event_day").orderBy("run_batch")
    cause = (
        F.when(F.col("added").isNull(), "job_day")
        .when(F.col("added") == F.col("n_positions"), "new")
        .otherwise("late")
    )
    return (
        arrivals.unionByName(job_days, allowMissingColumns=True)
        .groupBy("run_batch", "event_day")
        .agg(F.sum("count").alias("added"), F.max("batch_no").alias("highest"))
        .withColumn("control_batch", F.max("highest").over(cumulative_window))
        .withColumn("n_positions", F.sum("added").over(cumulative_window))
        .dropna(subset="n_positions")
        .select(
            "run_batch",
            "event_day",
            cause.alias("cause"),
            "control_batch",
            "n_positions",
        )
    )
