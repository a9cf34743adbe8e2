"""The daily job: land, ingest, validate, publish and score. Every stage is safe to retry."""

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vesselflow.functions.clock import Day
from vesselflow.operators.totals import sum_by_key
from vesselflow.plans import evolution, publishing, scoring
from vesselflow.sources.archives import CSV_SUFFIX, land_archives
from vesselflow.sources.landing import batch_folder
from vesselflow.sources.port_index import get_port_sites
from vesselflow.storage.definitions import (
    ACCEPTED,
    LANDED_FILES,
    PORTS,
    SPEED_SCORES,
    TRAFFIC,
    TRAJECTORIES,
)
from vesselflow.storage.lake import Lake
from vesselflow.streaming.gate import QualityGate
from vesselflow.streaming.ingest import ingest

log = logging.getLogger(__name__)

AUTO = "AUTO"

# First archive day of the automatic replay.
FIRST_REPLAY_DAY = date(2023, 6, 8)


def resolve_job_day(
    day: str, anchor: date | None = None, started_on: date | None = None
) -> date:
    """Resolve the job day from an ISO date, or from ``AUTO`` to replay one archive day per day.

    ``AUTO`` counts days from ``anchor`` to the run's original start date rather than today, so a
    retry after midnight still processes the same day.
    """
    if day.strip().upper() != AUTO:
        return date.fromisoformat(day.strip())
    if anchor is None or started_on is None:
        raise ValueError("AUTO needs an anchor and the date on which the run started")
    if started_on < anchor:
        raise ValueError(f"the run started on {started_on}, before its anchor {anchor}")
    return FIRST_REPLAY_DAY + timedelta(days=(started_on - anchor).days)


def land_new_archives(lake: Lake, archives: DataFrame) -> DataFrame:
    """Extract archives that have not been ingested into the next batch and return their manifest."""
    ledger = lake[LANDED_FILES].read()
    batch_no = (ledger.agg(F.max("batch_no")).first()[0] or 0) + 1
    is_ingested = F.concat(archives.archive_name, F.lit(CSV_SUFFIX)) == ledger.file_name
    return land_archives(
        archives.join(ledger, is_ingested, "anti"), batch_folder(lake.landing, batch_no)
    )


def run_daily(
    lake: Lake,
    job_day: date | None = None,
    file_format: str = "csv",
    with_hexagons: bool = False,
) -> None:
    """Run the pipeline on the landed files. Without ``job_day``, catch up to the latest day."""
    ingest(lake, file_format, job_day)
    QualityGate(lake, job_day).run()
    day = job_day or publishing.latest_day(publishing.accepted_position_source(lake))
    if day is None:
        log.warning("no valid positions have arrived yet")
    else:
        publish_and_score(lake, day, with_hexagons)


def publish_and_score(lake: Lake, job_day: Day, with_hexagons: bool = False) -> None:
    """Run the publishing and scoring stages. Call directly with a past day to backfill."""
    products = evolution.resolve_product_versions(
        lake, publishing.all_products(get_port_sites(lake[PORTS].read()), with_hexagons)
    )
    publishing.publish_job_day(
        lake, publishing.accepted_position_source(lake), job_day, products
    )
    scoring.score_changed_days(lake, job_day)


def daily_totals(lake: Lake) -> DataFrame:
    """Summarize the stored output of each stage, with one row per day."""
    one = F.lit(1)
    trajectories = lake[TRAJECTORIES].read()
    return sum_by_key(
        "event_day",
        n_positions=(lake[ACCEPTED].read(), one),
        n_vessels=(trajectories, one),
        distance_km=(trajectories, F.col("distance_km")),
        n_cell_hours=(lake[TRAFFIC].read(), one),
        n_evaluated=(
            lake[SPEED_SCORES].read().filter(F.col("eval_state") == scoring.EVALUATED),
            one,
        ),
    )
