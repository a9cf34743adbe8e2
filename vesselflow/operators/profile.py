"""Profile the raw feed's volume, coverage and distributions before any validation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from vesselflow.functions import rules
from vesselflow.functions.clock import utc_day
from vesselflow.functions.grid import CELL_COLUMNS
from vesselflow.functions.numbers import (
    finite_or_null,
    percent,
    sum_or_zero,
    nan_to_null,
)
from vesselflow.operators.skew import coalesce_for_sketch
from vesselflow.operators.traffic import geolocated_messages, traffic_by
from vesselflow.schemas import MESSAGE

SIZE_COLUMNS = ("length_m", "width_m", "draft_m")
SIZE_PERCENTILES = (25, 50, 75, 99)

# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000


def overview(messages: DataFrame) -> DataFrame:
    """Return one row with the time range and the counts of rows, emitters, days and null timestamps."""
    vessel_days = messages.groupBy("mmsi", utc_day().alias("event_day")).agg(
        F.count("*").alias("n"),
        F.min("event_time").alias("first"),
        F.max("event_time").alias("last"),
    )
    return vessel_days.agg(
        sum_or_zero("n").alias("n_rows"),
        F.count_distinct("mmsi").alias("n_emitters"),
        F.min("first").alias("first_time"),
        F.max("last").alias("last_time"),
        F.count_distinct("event_day").alias("n_days"),
        sum_or_zero(F.when(F.col("event_day").isNull(), F.col("n"))).alias("n_undated"),
    )


def daily_summary(messages: DataFrame) -> DataFrame:
    return traffic_by(messages.withColumn("event_day", utc_day()), ["event_day"])


def estimated_vessels_per_day(messages: DataFrame) -> DataFrame:
    """Count distinct emitters per day, both exactly and with a HyperLogLog sketch of a few kilobytes."""
    vessel_days = messages.dropna(subset="event_time").select(
        utc_day().alias("event_day"), "mmsi"
    )
    exact = F.col("exact_vessels")
    estimate = F.col("approx_vessels")
    return (
        vessel_days.distinct()
        .groupBy("event_day")
        .agg(
            F.count("mmsi").alias("exact_vessels"),
            F.hll_sketch_estimate(F.hll_sketch_agg("mmsi")).alias("approx_vessels"),
        )
        .withColumn("relative_error", F.try_divide(estimate - exact, exact))
    )


def coverage(messages: DataFrame) -> DataFrame:
    """Return one row with the feed's bounding box and the share of messages outside the study area."""
    has_coordinates = (finite_or_null("lat") != 0) & (finite_or_null("lon") != 0)
    lat = F.when(has_coordinates, F.col("lat"))
    lon = F.when(has_coordinates, F.col("lon"))
    is_outside = ~nan_to_null("lat").between(*rules.STUDY_LAT) | ~nan_to_null(
        "lon"
    ).between(*rules.STUDY_LON)
    return messages.agg(
        F.min(lat).alias("min_lat"),
        F.max(lat).alias("max_lat"),
        F.min(lon).alias("min_lon"),
        F.max(lon).alias("max_lon"),
        F.count_if(is_outside).alias("n_outside"),
        F.count("*").alias("n_rows"),
    ).withColumn("pct_outside", percent("n_outside", "n_rows"))


def type_distribution(messages: DataFrame) -> DataFrame:
    """Return the message count, emitter count and mean reported speed per raw vessel type code."""
    return messages.groupBy("vessel_type").agg(
        F.count("*").alias("n_positions"),
        F.count_distinct("mmsi").alias("n_vessels"),
        F.avg(finite_or_null("sog")).alias("mean_sog"),
    )


def size_percentiles(
    messages: DataFrame, percentiles: Sequence[int] = SIZE_PERCENTILES
) -> DataFrame:
    """Compute approximate percentiles of length, width and draft over all messages in one pass."""
    fractions = [pct / 100 for pct in percentiles]
    summaries = [
        F.struct(
            F.percentile_approx(
                finite_or_null(name), fractions, PERCENTILE_ACCURACY
            ).alias("values"),
            F.count(finite_or_null(name)).alias("n_values"),
        ).alias(name)
        for name in SIZE_COLUMNS
    ]
    return (
        coalesce_for_sketch(messages)
        .agg(*summaries)
        .unpivot([], list(SIZE_COLUMNS), "column_name", "summary")
        .select("*", F.posexplode(F.lit(list(percentiles))).alias("index", "pct"))
        .select(
            "column_name",
            "pct",
            F.get("summary.values", "index").alias("approx_value"),
            "summary.n_values",
        )
    )


def missing_values(messages: DataFrame) -> DataFrame:
    """Count nulls and NaNs in each message column in one pass."""
    non_null_counts = [
        F.count(
            nan_to_null(field.name)
            if isinstance(field.dataType, DoubleType)
            else field.name
        )
        for field in MESSAGE
    ]
    missing_counts = [
        (F.count("*") - n).alias(name)
        for name, n in zip(MESSAGE.names, non_null_counts)
    ]
    return (
        messages.agg(F.count("*").alias("n_rows"), *missing_counts)
        .unpivot("n_rows", MESSAGE.names, "column_name", "n_missing")
        .select(
            "column_name",
            "n_missing",
            percent("n_missing", "n_rows").alias("pct_missing"),
        )
    )


def _active_days(messages: DataFrame) -> DataFrame:
    dated_messages = messages.dropna(subset=["mmsi", "event_time"])
    return dated_messages.select("mmsi", utc_day().alias("event_day")).distinct()


def activity_span(messages: DataFrame) -> DataFrame:
    """Return one row counting the emitters active on every day of the period and on only one day."""
    active_days = _active_days(messages)
    # Selecting mmsi in both branches lets them share one scan and one shuffle.
    total_days = (
        active_days.groupBy("event_day")
        .agg(F.count("mmsi").alias("n"))
        .agg(F.count_if(F.col("n") > 0))
    )
    days_per_vessel = active_days.groupBy("mmsi").agg(
        F.count("event_day").alias("days")
    )
    n_vessels = F.col("n_vessels")
    return (
        days_per_vessel.withColumn("n_days", total_days.scalar())
        .agg(
            F.coalesce(F.max("n_days"), F.lit(0)).alias("n_days"),
            F.count("*").alias("n_vessels"),
            F.count_if(F.col("days") == F.col("n_days")).alias("n_all_days"),
            F.count_if(F.col("days") == 1).alias("n_one_day"),
        )
        .withColumn("pct_all_days", percent("n_all_days", n_vessels))
        .withColumn("pct_one_day", percent("n_one_day", n_vessels))
    )


def single_day_visitors(messages: DataFrame) -> DataFrame:
    """Return the ``mmsi`` of each emitter that was active on only one day."""
    return (
        messages.groupBy("mmsi")
        .agg(
            (utc_day(F.min("event_time")) == utc_day(F.max("event_time"))).alias(
                "is_visitor"
            )
        )
        .filter("is_visitor")
        .select("mmsi")
    )


def visitors_per_cell(
    df: DataFrame, cell_columns: Sequence[str], visitors: DataFrame
) -> DataFrame:
    """Count positions and distinct emitters per grid cell for the emitters in ``visitors``."""
    # Pre-aggregate by cell and emitter so that a high-volume emitter does not skew the join.
    return (
        df.groupBy(*cell_columns, "mmsi")
        .agg(F.count("*").alias("n"))
        .join(visitors, "mmsi", "semi")
        .groupBy(*cell_columns)
        .agg(F.sum("n").alias("n_positions"), F.count("*").alias("n_visitors"))
    )


def single_day_visitor_cells(messages: DataFrame) -> DataFrame:
    """Count positions and distinct emitters per grid cell for emitters active on only one day."""
    return visitors_per_cell(
        geolocated_messages(messages), CELL_COLUMNS, single_day_visitors(messages)
    )


def arrival_profile(valid_messages: DataFrame) -> DataFrame:
    """Return row counts, new key counts and cumulative completeness per event day and arrival lag in days."""
    with_lag = valid_messages.withColumn(
        "lag_days", F.datediff(utc_day("landed_at"), "event_day")
    )
    row_counts = with_lag.groupBy("event_day", "lag_days").agg(
        F.count("*").alias("valid_rows")
    )
    new_key_counts = (
        with_lag.groupBy("event_time", "mmsi")
        .agg(F.min("lag_days").alias("lag_days"))
        .groupBy(utc_day().alias("event_day"), "lag_days")
        .agg(F.count("*").alias("new_keys"))
    )
    day_window = Window.partitionBy("event_day")
    cumulative_share = F.sum("new_keys").over(day_window.orderBy("lag_days")) / F.sum(
        "new_keys"
    ).over(day_window)
    joined = row_counts.join(new_key_counts, ["event_day", "lag_days"], "left").fillna(
        0, "new_keys"
    )
    return joined.withColumn("complete_share", cumulative_share)
