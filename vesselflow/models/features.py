"""Features, training windows and the rule-based baseline for the speed anomaly model."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vesselflow.functions.clock import (
    Day,
    day_number,
    collect_distinct_days,
    hours_between,
    is_in_days,
    seconds_between,
)
from vesselflow.functions.geo import knots
from vesselflow.operators.ranking import ranked_percentile, with_rank
from vesselflow.operators.skew import broadcast_if_small
from vesselflow.operators.tracks import VESSEL_DAY_KEY

MIN_TRACK_SECONDS = 600
WINDOW_DAYS = 14
MIN_TRAINING_ROWS = 100
MAX_SAMPLE_ROWS = 30_000
BASELINE_QUANTILE = 0.99

# Speeds are rounded so that floating-point noise in a sum never triggers a new model version.
SPEED_DECIMALS = 6
SPEED_COLUMNS = ("mean_sog", "track_knots", "speed_gap")

# Forest inputs as SQL expressions. The log transform dampens extreme speeds caused by position jumps.
MODEL_INPUTS = ("mean_sog", "log1p(track_knots)", "log1p(speed_gap)")


def speed_features(trajectories: DataFrame) -> DataFrame:
    """Compute reported speed, track-derived speed and their absolute difference per vessel-day."""
    track_knots = knots(F.col("distance_km"), hours_between("first_time", "last_time"))
    is_long_enough = seconds_between("first_time", "last_time") >= MIN_TRACK_SECONDS
    return trajectories.select(
        *VESSEL_DAY_KEY,
        "n_positions",
        F.round("mean_sog", SPEED_DECIMALS).alias("mean_sog"),
        F.when(is_long_enough, F.round(track_knots, SPEED_DECIMALS)).alias(
            "track_knots"
        ),
    ).withColumn(
        "speed_gap",
        F.round(F.abs(F.col("track_knots") - F.col("mean_sog")), SPEED_DECIMALS),
    )


def is_eligible() -> Column:
    """Return whether a feature row has a reported speed and a track long enough for training and scoring."""
    return F.col("speed_gap").isNotNull()


def training_window(day: Day) -> range:
    """Return the day numbers used to train the model for ``day``."""
    return range(day_number(day) - WINDOW_DAYS, day_number(day))


def explode_scored_days(df: DataFrame, scored_days: Iterable[Day]) -> DataFrame:
    """Repeat each row for every ``scored_day`` whose training window contains it.

    Exploding the 14 days that follow each row avoids a range join.
    """
    following_days_sql = ", ".join(
        f"event_day + {offset}" for offset in range(1, WINDOW_DAYS + 1)
    )
    exploded = df.withColumn(
        "scored_day", F.expr(f"explode(array({following_days_sql}))")
    )
    return exploded.filter(is_in_days(scored_days, "scored_day"))


def training_samples(
    features: DataFrame, scored_days: Iterable[Day], size: int = MAX_SAMPLE_ROWS
) -> DataFrame:
    """Return a deterministic sample of each training window: its first ``size`` rows in hash order.

    The sample is for inspection and external tools; the forests sample from the full window.
    A row can only be in a window's sample if it is in the first ``size`` rows of its own day, so each
    day is pruned before it is exploded across its windows.
    """
    sort_keys = [F.xxhash64(*VESSEL_DAY_KEY), *VESSEL_DAY_KEY]
    daily_samples = with_rank(
        features.filter(is_eligible()), ["event_day"], sort_keys
    ).filter(F.col("rank") <= size)
    sample_rank = F.row_number().over(
        Window.partitionBy("scored_day").orderBy(*sort_keys)
    )
    ranked = explode_scored_days(
        daily_samples.select(*features.columns), scored_days
    ).withColumn("sample_rank", sample_rank)
    return ranked.filter(F.col("sample_rank") <= size)


def baseline_alerts(features: DataFrame) -> DataFrame:
    """Return vessel-days above the 99th percentile speed of their training window, given enough history."""
    sort_keys = ["mean_sog", *VESSEL_DAY_KEY]
    history = explode_scored_days(
        features.filter(is_eligible()).select(*sort_keys),
        collect_distinct_days(features),
    )
    thresholds = (
        with_rank(history, ["scored_day"], sort_keys)
        .groupBy(F.col("scored_day").alias("event_day"))
        .agg(
            ranked_percentile("mean_sog", BASELINE_QUANTILE).alias("p99_sog"),
            F.count("*").alias("history_rows"),
        )
        .filter(F.col("history_rows") >= MIN_TRAINING_ROWS)
    )
    return (
        features.filter(is_eligible())
        .join(broadcast_if_small(thresholds), "event_day")
        .filter(F.col("mean_sog") > F.col("p99_sog"))
        .select(*VESSEL_DAY_KEY, "mean_sog", "p99_sog", "history_rows")
    )
