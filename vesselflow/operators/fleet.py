"""Vessel and vessel type dimensions, and the reports that join them to the data products."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vesselflow.functions import rules
from vesselflow.functions.numbers import finite_or_null, finite_positive_or_null
from vesselflow.operators.ranking import ranked_percentile, top_k_rows, with_rank

# Name and group of the dimension's unknown member, used for all types missing from the catalogue.
UNKNOWN_TYPE = "desconocido"

ATTRIBUTES = (
    "vessel_name",
    "imo",
    "call_sign",
    "vessel_type",
    "length_m",
    "width_m",
    "transceiver_class",
)


def vessel_dimension(
    messages: DataFrame, attributes: Sequence[str] = ATTRIBUTES
) -> DataFrame:
    """Return one row per vessel with the mode of each attribute, breaking ties by lowest value.

    Uses grouped counts because Spark's ``mode`` keeps all of a group's values in memory.
    """
    variants = (
        messages.filter(rules.is_valid_mmsi())
        .withColumns(
            {name: finite_positive_or_null(name) for name in ("length_m", "width_m")}
        )
        .groupBy("mmsi", *attributes)
        .agg(F.count("*").alias("n"))
    )
    # Explode to one row per attribute, keeping each in its own column to preserve its data type.
    exploded_df = variants.withColumn(
        "ballot", F.explode(F.lit(list(range(len(attributes)))))
    )
    masked_cols = {
        name: F.when(F.col("ballot") == i, F.col(name))
        for i, name in enumerate(attributes)
    }
    value_counts = (
        exploded_df.withColumns(masked_cols)
        .groupBy("mmsi", *attributes)
        .agg(F.sum("n").alias("n"))
    )
    mode_aggs = [
        F.min(F.when(F.col(name).isNotNull(), F.struct(-F.col("n"), name)))[name].alias(
            name
        )
        for name in attributes
    ]
    n_messages = F.expr(f"sum(n) DIV {len(attributes)}").alias("n_messages")
    return value_counts.groupBy("mmsi").agg(*mode_aggs, n_messages)


def with_type_labels(df: DataFrame, vessel_types: DataFrame) -> DataFrame:
    """Add ``type_code``, ``type_name`` and ``type_group`` for each row's ``vessel_type``.

    Code 0, nulls and unlisted codes all map to the unknown member, with code 0.
    """
    known_types = vessel_types.filter(F.col("type_code").between(1, 99))
    labelled_df = df.join(
        known_types, F.col("vessel_type") == F.col("type_code"), "left"
    )
    defaults = {
        "type_code": rules.TYPE_UNAVAILABLE,
        "type_name": UNKNOWN_TYPE,
        "type_group": UNKNOWN_TYPE,
    }
    return labelled_df.fillna(defaults).withColumn(
        "type_code", F.col("type_code").cast("int")
    )


def vessel_groups(messages: DataFrame, vessel_types: DataFrame) -> DataFrame:
    """Return each vessel's ``type_group``, based on its most frequently reported type."""
    types = vessel_dimension(messages, ["vessel_type"])
    return with_type_labels(types, vessel_types).select("mmsi", "type_group")


def top_types_by_messages(
    messages: DataFrame, vessel_types: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top ``k`` raw type codes by message count."""
    per_type = messages.groupBy("vessel_type").agg(
        F.count("*").alias("n_positions"),
        F.avg(finite_or_null("sog")).alias("mean_sog"),
    )
    top_types = top_k_rows(
        per_type, [F.desc("n_positions"), "vessel_type"], k, "type_rank"
    )
    labelled_df = with_type_labels(top_types, vessel_types)
    return labelled_df.select(
        "type_rank", "vessel_type", "type_name", "n_positions", "mean_sog"
    )


def mean_speed_by_type(messages: DataFrame, vessel_types: DataFrame) -> DataFrame:
    """Compute mean speed per catalogue type, both as reported and excluding invalid values."""
    speeds = {
        "raw": finite_or_null("sog"),
        "clean": F.when(rules.is_valid_sog(), F.col("sog")),
    }
    per_vessel = messages.groupBy("vessel_type", "mmsi").agg(
        F.count("*").alias("n"),
        *(F.sum(speed).alias(f"sum_{kind}") for kind, speed in speeds.items()),
        *(F.count(speed).alias(f"n_{kind}") for kind, speed in speeds.items()),
    )
    mean_aggs = [
        F.try_divide(F.sum(f"sum_{kind}"), F.sum(f"n_{kind}")).alias(f"mean_sog_{kind}")
        for kind in speeds
    ]
    return (
        with_type_labels(per_vessel, vessel_types)
        .groupBy("type_code", "type_name", "type_group")
        .agg(
            F.sum("n").alias("n_positions"),
            F.count_distinct("mmsi").alias("n_vessels"),
            *mean_aggs,
        )
    )


def port_use_by_group(presence: DataFrame, groups: DataFrame) -> DataFrame:
    """Count vessels, vessel-days and positions per port and vessel group."""
    per_vessel = presence.groupBy("port_name", "country", "mmsi").agg(
        F.count("*").alias("n_days"), F.sum("n_positions").alias("n_positions")
    )
    return (
        per_vessel.join(groups, "mmsi")
        .groupBy("port_name", "country", "type_group")
        .agg(
            F.count("*").alias("n_vessels"),
            F.sum("n_days").alias("n_vessel_days"),
            F.sum("n_positions").alias("n_positions"),
        )
    )


def daily_distance_by_group(trajectories: DataFrame, groups: DataFrame) -> DataFrame:
    """Aggregate distance and speed per day and vessel group, including the exact median distance."""
    group_keys = ["event_day", "type_group"]
    joined_df = trajectories.join(groups, "mmsi").select(
        *group_keys, "distance_km", "mmsi", "n_positions", "mean_sog"
    )
    return (
        with_rank(joined_df, group_keys, ["distance_km", "mmsi"])
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("n_vessels"),
            F.sum("n_positions").alias("n_positions"),
            F.sum("distance_km").alias("total_km"),
            ranked_percentile("distance_km", 0.5).alias("median_km"),
            (
                F.sum(F.col("mean_sog") * F.col("n_positions")) / F.sum("n_positions")
            ).alias("mean_sog"),
        )
    )
