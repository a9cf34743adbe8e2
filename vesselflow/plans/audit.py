"""Data quality and reconciliation checks on the stored tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vesselflow.functions.clock import utc_day
from vesselflow.functions.numbers import sum_if, sum_or_zero
from vesselflow.operators import hexagons
from vesselflow.operators.skew import broadcast_if_small
from vesselflow.operators.totals import sum_by_key, union_by_name
from vesselflow.operators.tracks import VESSEL_DAY_KEY
from vesselflow.plans.scoring import EVALUATED, NO_HISTORY, SHORT_TRACK
from vesselflow.storage.definitions import (
    ACCEPTED,
    GATE_LEDGER,
    HEX_PRESENCE,
    HEX_TRAFFIC,
    METRICS,
    PORT_PRESENCE,
    QUARANTINE,
    READMISSIONS,
    SPEED_MODELS,
    SPEED_SCORES,
    TRAFFIC,
    TRAJECTORIES,
)
from vesselflow.storage.lake import Lake
from vesselflow.storage.table import Table, TableSpec
from vesselflow.streaming.gate import STAGE

SQUARE_PRODUCTS = {
    "trajectories": TRAJECTORIES,
    "port_presence": PORT_PRESENCE,
    "traffic": TRAFFIC,
}
HEX_PRODUCTS = {"port_presence": HEX_PRESENCE, "traffic": HEX_TRAFFIC}

# Row-level constraints by column; each applies only to products that have the column.
_INVARIANTS = {
    "event_day": "event_day IS NOT NULL",
    "event_hour": "event_hour BETWEEN 0 AND 23",
    "h3_cell": "h3_cell IS NOT NULL",
    "mmsi": "mmsi IS NOT NULL",
    "n_positions": "n_positions >= 1",
    "n_vessels": "n_vessels BETWEEN 1 AND n_positions",
    "first_time": "first_time <= last_time",
}


def reconcile_row_counts(lake: Lake, raw: DataFrame) -> DataFrame:
    """Reconcile daily row counts from ``raw`` through the quality gate to the published products."""
    one, n_positions = F.lit(1), F.col("n_positions")
    counts = sum_by_key(
        "event_day",
        raw_rows=(raw.withColumn("event_day", utc_day()), one),
        quarantined_rows=(
            lake[QUARANTINE].read().withColumn("event_day", utc_day()),
            one,
        ),
        surplus_copies=(
            lake[GATE_LEDGER].read(),
            F.col("valid_rows") - F.col("keys_inserted"),
        ),
        accepted_rows=(lake[ACCEPTED].read(), one),
        readmitted_rows=(lake[READMISSIONS].read(), F.col("readmitted_rows")),
        trajectory_positions=(lake[TRAJECTORIES].read(), n_positions),
        traffic_positions=(lake[TRAFFIC].read(), n_positions),
    )
    is_balanced = F.expr(
        "accepted_rows = trajectory_positions AND accepted_rows = traffic_positions "
        "AND raw_rows = quarantined_rows + surplus_copies + accepted_rows - readmitted_rows"
    )
    return (
        counts.dropna(subset="event_day")
        .withColumn("balanced", is_balanced)
        .drop("readmitted_rows")
    )


def gate_output_counts(lake: Lake) -> DataFrame:
    """Count the rows the quality gate wrote to the accepted, quarantine and metrics tables per batch."""
    one = F.lit(1)
    return sum_by_key(
        "batch_no",
        accepted_rows=(lake[ACCEPTED].read(), one),
        quarantined_rows=(lake[QUARANTINE].read(), one),
        metrics_rows=(lake[METRICS].read().filter(F.col("stage") == STAGE), one),
    )


def check_products(
    lake: Lake, products: Mapping[str, TableSpec] = SQUARE_PRODUCTS
) -> DataFrame:
    """Count rows, positions, duplicate keys and rows that violate an invariant, per product and day."""
    return union_by_name(
        *(_check_product(name, lake[spec]) for name, spec in products.items())
    )


def check_hex_products(lake: Lake, sites: DataFrame) -> DataFrame:
    """Check per day that each H3 product is valid and covers the currently accepted positions."""
    accepted = lake[ACCEPTED].read()
    inputs = {
        "traffic": accepted,
        "port_presence": hexagons.join_nearby_ports(accepted, sites),
    }
    product_days = accepted.select(
        "event_day", F.explode(F.lit(list(inputs))).alias("product")
    )
    expected = (
        df.selectExpr("event_day", f"'{name}' AS product", "1 AS due")
        for name, df in inputs.items()
    )
    grouped = union_by_name(
        product_days, *expected, check_products(lake, HEX_PRODUCTS)
    ).groupBy("product", "event_day")
    n_stored = sum_or_zero("n_positions")
    n_violations = sum_or_zero(F.col("repeated_keys") + F.col("broken_rows"))
    return grouped.agg(
        sum_or_zero("n_rows").alias("n_rows"),
        n_stored.alias("stored_positions"),
        F.count("due").alias("due_positions"),
        ((n_stored == F.count("due")) & (n_violations == 0)).alias("passed"),
    )


def check_scores(lake: Lake) -> DataFrame:
    """Report daily score counts by state, the training set size, and missing, stale or invalid rows."""
    state = F.col("eval_state")
    is_scored = F.col("eval_state") == EVALUATED
    is_consistent = F.col("model_version").isNotNull() & (
        F.col("is_anomaly") == (F.col("score") > 0)
    )
    is_valid = (
        state.isin(EVALUATED, NO_HISTORY, SHORT_TRACK)
        & (F.col("model_version").isNull() | F.col("train_rows").isNotNull())
        & F.when(is_scored, is_consistent).otherwise(
            F.col("score").isNull() & F.col("is_anomaly").isNull()
        )
    )
    models = (
        lake[SPEED_MODELS]
        .read()
        .groupBy("model_version")
        .agg(F.max("train_rows").alias("train_rows"))
    )
    scores = (
        lake[SPEED_SCORES]
        .read()
        .join(broadcast_if_small(models), "model_version", "left")
    )
    positions = (
        lake[ACCEPTED].read().select(*VESSEL_DAY_KEY, F.lit(True).alias("is_position"))
    )
    states = {
        "n_short": SHORT_TRACK,
        "n_evaluated": EVALUATED,
        "n_no_history": NO_HISTORY,
    }
    per_key = (
        union_by_name(scores, positions)
        .groupBy(*VESSEL_DAY_KEY)
        .agg(
            *(F.count_if(state == value).alias(name) for name, value in states.items()),
            F.max("train_rows").alias("train_rows"),
            F.count("is_position").alias("n_accepted"),
            F.min("n_positions").alias("n_when_scored"),
            F.count_if(F.col("is_position").isNull()).alias("n_scores"),
            F.count_if(is_valid).alias("n_sound"),
        )
    )
    has_unique_key = F.expr(
        "n_scores = 1 AND event_day IS NOT NULL AND mmsi IS NOT NULL"
    )
    per_day = per_key.groupBy("event_day").agg(
        *(F.sum(name).alias(name) for name in states),
        F.max("train_rows").alias("train_rows"),
        F.count_if(F.col("n_scores") == 0).alias("missing_rows"),
        sum_if(F.col("n_accepted") > F.col("n_when_scored"), "n_scores").alias(
            "outdated_rows"
        ),
        (F.sum("n_scores") - sum_if(has_unique_key, "n_sound")).alias("faulty_rows"),
    )
    return per_day.withColumn(
        "passed", F.expr("missing_rows + outdated_rows + faulty_rows = 0")
    )


def _check_product(product: str, table: Table) -> DataFrame:
    invariants = [
        f"({rule})"
        for name, rule in _INVARIANTS.items()
        if name in table.spec.schema.names
    ]
    per_key = (
        table.read()
        .groupBy(*table.spec.key)
        .agg(
            F.count("*").alias("n"),
            F.count_if(~F.expr(" AND ".join(invariants)).eqNullSafe(True)).alias(
                "n_broken"
            ),
            F.sum("n_positions").alias("n_positions"),
        )
    )
    return per_key.groupBy(F.lit(product).alias("product"), "event_day").agg(
        F.sum("n").alias("n_rows"),
        F.count_if(F.col("n") > 1).alias("repeated_keys"),
        F.sum("n_broken").alias("broken_rows"),
        F.sum("n_positions").alias("n_positions"),
    )
