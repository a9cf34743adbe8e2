"""Reprocess quarantined rows under a relaxed rule that allows a "not available" course or speed."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vesselflow.functions import rules
from vesselflow.functions.clock import collect_distinct_days, utc_day
from vesselflow.operators.positions import DEDUP_KEY, deduplicate
from vesselflow.storage.definitions import ACCEPTED, QUARANTINE, READMISSIONS
from vesselflow.storage.lake import Lake
from vesselflow.streaming.gate import SURVIVOR_ORDER

log = logging.getLogger(__name__)

# Columns whose sentinel is allowed on readmission, mapped to (rejection reason, sentinel value).
SENTINEL_CODES = {
    "sog": ("sog_invalido", rules.SOG_UNAVAILABLE),
    "cog": ("cog_invalido", rules.COG_UNAVAILABLE),
}


def recoverable(quarantine: DataFrame) -> DataFrame:
    """Return the quarantined rows rejected only for ``SENTINEL_CODES`` values, with their UTC day."""
    allowed_reasons = (
        F.when(F.col(name) == sentinel, reason)
        for name, (reason, sentinel) in SENTINEL_CODES.items()
    )
    return quarantine.filter(
        F.col("reasons") == F.concat_ws(",", *allowed_reasons)
    ).withColumn("event_day", utc_day())


def readmit(lake: Lake) -> None:
    """Insert the first recoverable row for each key not yet accepted, replacing sentinels with null.

    Existing quarantined and accepted rows are unchanged, and publishing reprocesses the days that
    gained rows. Readmission runs are numbered -1, -2 and so on, so they precede every quality gate
    run. The ledger is written last, so a retry reuses the run number and overwrites its own rows.
    """
    accepted = lake[ACCEPTED]
    ledger = lake[READMISSIONS]
    run_no = (ledger.read().agg(F.min("run_no")).first()[0] or 0) - 1
    candidates = recoverable(lake[QUARANTINE].read())
    key = [*DEDUP_KEY, "event_day"]
    existing_rows = accepted.read(collect_distinct_days(candidates)).filter(
        F.col("run_no") != run_no
    )
    new_rows = deduplicate(candidates, SURVIVOR_ORDER, key).join(
        existing_rows, key, "anti"
    )
    accepted.write_run(new_rows.withColumns(_nullify_sentinels()), run_no)

    days = accepted.days_of_run(run_no)
    inserted = accepted.read(days).filter(F.col("run_no") == run_no)
    ledger.write_run(
        inserted.groupBy("event_day").agg(F.count("*").alias("readmitted_rows")), run_no
    )
    log.info("readmitted positions on %d days", len(days))


def _nullify_sentinels() -> dict[str, Column]:
    return {
        name: F.nullif(name, F.lit(sentinel))
        for name, (_, sentinel) in SENTINEL_CODES.items()
    }
