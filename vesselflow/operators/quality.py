"""Data quality checks on the raw feed: invalid fields, duplicates and conflicting values per emitter."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vesselflow.functions import rules
from vesselflow.functions.clock import utc_day
from vesselflow.functions.numbers import percent, sum_if, sum_or_zero, nan_to_null
from vesselflow.operators.positions import DEDUP_KEY
from vesselflow.operators.skew import broadcast_if_small
from vesselflow.operators.spans import max_pairwise_distances
from vesselflow.session import materialize

# Messages that match on these columns are duplicates of one transmission.
TRANSMISSION_KEY = ("event_time", "mmsi", "lat", "lon")

# Attributes that should never change for a vessel, mapped to their distinct-count column names.
STATIC_ATTRIBUTES = {
    "vessel_type": "n_types",
    "length_m": "n_lengths",
    "width_m": "n_widths",
    "vessel_name": "n_names",
}


def count_transmission_copies(messages: DataFrame) -> DataFrame:
    """Return each distinct transmission with its row count as ``n_copies``."""
    return messages.groupBy(*TRANSMISSION_KEY).agg(F.count("*").alias("n_copies"))


def flag_duplicates(messages: DataFrame) -> DataFrame:
    """Add the transmission's ``n_copies`` and an ``is_repeated`` duplicate flag to every message.

    Aggregating first and joining the few duplicated keys back avoids the skew of a window count,
    which would send all copies of a heavily duplicated message to one task.
    """
    join_key = F.struct(*TRANSMISSION_KEY).alias("transmission")
    duplicates = (
        count_transmission_copies(messages)
        .filter(F.col("n_copies") > 1)
        .select(join_key, "n_copies")
    )
    return (
        messages.select("*", join_key)
        .join(broadcast_if_small(duplicates), "transmission", "left")
        .drop("transmission")
        .fillna(1, "n_copies")
        .withColumn("is_repeated", F.col("n_copies") > 1)
    )


def repeat_report(flagged_messages: DataFrame) -> DataFrame:
    """Count duplicate groups, their rows and the redundant rows per day of ``flag_duplicates`` output."""
    counts_by_size = flagged_messages.groupBy(
        utc_day().alias("event_day"), "is_repeated", "n_copies"
    ).count()
    is_duplicate = F.col("is_repeated")
    return (
        counts_by_size.groupBy("event_day")
        .agg(
            F.sum("count").alias("n_rows"),
            sum_if(is_duplicate, "count").alias("rows_in_groups"),
            sum_if(is_duplicate, F.expr("count DIV n_copies")).alias("n_groups"),
        )
        .withColumn("surplus_rows", F.col("rows_in_groups") - F.col("n_groups"))
    )


def field_issues() -> dict[str, Column]:
    """Return field-level conditions keyed by issue name. Null and NaN values match none of them."""
    lat, lon, sog, heading = (
        nan_to_null(name) for name in ("lat", "lon", "sog", "heading")
    )
    return {
        "invalid_lat": (F.abs(lat) > 90) | (lat == 0),
        "invalid_lon": (F.abs(lon) > 180) | (lon == 0),
        "impossible_speed": sog > rules.MAX_KNOTS,
        "speed_unavailable": sog == rules.SOG_UNAVAILABLE,
        "negative_speed": sog < 0,
        "anomalous_mmsi": (F.length("mmsi") != 9) | rules.is_all_zeros_mmsi(),
        "heading_unavailable": heading == rules.HEADING_UNAVAILABLE,
        "invalid_heading": ~heading.between(0, 359)
        & (heading != rules.HEADING_UNAVAILABLE),
        "invalid_size": (F.col("length_m") <= 0) | (F.col("width_m") <= 0),
    }


def count_issues(messages: DataFrame) -> DataFrame:
    """Count messages per issue. Field checks need no shuffle; only duplicate detection does."""
    issues = field_issues()
    field_counts = messages.agg(
        F.count("*").alias("total"),
        *(F.count_if(condition).alias(name) for name, condition in issues.items())
    ).unpivot("total", list(issues), "issue", "n_rows")
    duplicate_counts = count_transmission_copies(messages).agg(
        sum_or_zero("n_copies").alias("total"),
        F.lit("duplicate").alias("issue"),
        sum_if(F.col("n_copies") > 1, "n_copies").alias("n_rows"),
    )
    issue_counts = field_counts.unionByName(duplicate_counts)
    return issue_counts.select(
        "issue", "n_rows", percent("n_rows", "total").alias("pct_rows")
    )


def _aggregate_by_timestamp(messages: DataFrame) -> DataFrame:
    """Count rows per vessel and timestamp, and flag groups with conflicting coordinates."""

    def has_multiple_values(name: str) -> Column:
        is_partly_null = F.count(name).between(1, F.count("*") - 1)
        return is_partly_null | ~F.min(name).eqNullSafe(F.max(name))

    return messages.groupBy(*DEDUP_KEY).agg(
        F.count("*").alias("n_rows"),
        (has_multiple_values("lat") | has_multiple_values("lon")).alias(
            "has_two_places"
        ),
    )


def catalogue_anomalies(messages: DataFrame) -> DataFrame:
    """Count rows and emitters with conflicting positions, unknown type codes or sentinel values."""
    checks = {
        "type_outside_catalogue": ~F.col("vessel_type").between(0, 99).eqNullSafe(True),
        "mmsi_zero": rules.is_all_zeros_mmsi(),
        "type_unavailable": F.col("vessel_type") == rules.TYPE_UNAVAILABLE,
        "cog_unavailable": F.col("cog") == rules.COG_UNAVAILABLE,
        "status_undefined": F.col("nav_status") == rules.STATUS_UNDEFINED,
    }
    field_counts = messages.groupBy("mmsi").agg(
        F.count("*").alias("total"),
        *(F.count_if(condition).alias(name) for name, condition in checks.items())
    )
    conflict_counts = (
        _aggregate_by_timestamp(messages)
        .groupBy("mmsi")
        .agg(
            F.sum("n_rows").alias("total"),
            sum_if(F.col("has_two_places"), "n_rows").alias("two_places"),
        )
    )

    def summarize(emitter_counts: DataFrame) -> DataFrame:
        anomaly_columns = emitter_counts.drop("mmsi", "total").columns
        counts = [
            F.struct(
                sum_or_zero(name).alias("n_rows"),
                F.count(F.when(F.col(name) > 0, F.col("mmsi"))).alias("n_emitters"),
            ).alias(name)
            for name in anomaly_columns
        ]
        totals = emitter_counts.agg(F.sum("total").alias("total"), *counts)
        return totals.unpivot("total", anomaly_columns, "anomaly", "counts")

    anomaly_counts = summarize(conflict_counts).unionByName(summarize(field_counts))
    return anomaly_counts.select(
        "anomaly", "counts.*", percent("counts.n_rows", "total").alias("pct_rows")
    )


def position_conflicts(messages: DataFrame) -> DataFrame:
    """Find timestamps where an emitter reports multiple positions, with the maximum distance between them."""
    valid_df = messages.filter(rules.has_valid_coordinates()).dropna(
        subset=list(DEDUP_KEY)
    )
    conflicts = broadcast_if_small(
        _aggregate_by_timestamp(valid_df).filter("has_two_places").select(*DEDUP_KEY)
    )
    # Spark pushes a broadcast semi-join below the count; otherwise the join runs on pre-aggregated rows.
    copies = materialize(
        valid_df.groupBy(*TRANSMISSION_KEY, "batch_no")
        .count()
        .join(conflicts, list(DEDUP_KEY), "semi")
    )
    counts = copies.groupBy(*DEDUP_KEY).agg(
        F.sum("count").alias("n_rows"),
        F.count_distinct("lat", "lon").alias("n_places"),
        F.count_distinct("batch_no").alias("n_batches"),
    )
    max_distances = max_pairwise_distances(
        copies.select(*TRANSMISSION_KEY).distinct(), DEDUP_KEY
    )
    return counts.join(max_distances, list(DEDUP_KEY)).select(
        "mmsi", "event_time", "n_rows", "n_places", "n_batches", "max_apart_km"
    )


def rejection_causes(messages: DataFrame) -> DataFrame:
    """Count, per source file and rule, the rows that fail the rule and the rows that fail only that rule."""
    # A file has at most 128 distinct combinations of reasons, so the window partitions below are small.
    reason_counts = messages.groupBy(
        "source_file", rules.reasons().alias("reasons")
    ).count()
    return (
        reason_counts.withColumn(
            "file_rows", F.sum("count").over(Window.partitionBy("source_file"))
        )
        .filter(F.col("reasons") != "")
        .withColumn("reason", F.explode(F.split("reasons", ",")))
        .groupBy("source_file", "reason")
        .agg(
            F.sum("count").alias("n_rows"),
            sum_if(F.col("reasons") == F.col("reason"), "count").alias("n_only"),
            percent(F.sum("count"), F.max("file_rows")).alias("pct_of_file"),
        )
    )


def static_attribute_cardinality(messages: DataFrame) -> DataFrame:
    """Count the distinct values of each static attribute per emitter."""
    distinct_attributes = (
        messages.dropna(subset="mmsi")
        .withColumns({name: nan_to_null(name) for name in ("length_m", "width_m")})
        .select("mmsi", *STATIC_ATTRIBUTES)
        .distinct()
    )
    return distinct_attributes.groupBy("mmsi").agg(
        *(
            F.count_distinct(name).alias(count_col)
            for name, count_col in STATIC_ATTRIBUTES.items()
        )
    )


def static_consistency(messages: DataFrame) -> DataFrame:
    """Count, per static attribute, the emitters that report more than one value."""
    conflict_counts = [
        F.count_if(F.col(count_col) > 1).alias(name)
        for name, count_col in STATIC_ATTRIBUTES.items()
    ]
    return (
        static_attribute_cardinality(messages)
        .agg(F.count("*").alias("n_emitters"), *conflict_counts)
        .unpivot("n_emitters", list(STATIC_ATTRIBUTES), "column_name", "n_conflicting")
        .select("column_name", "n_conflicting", "n_emitters")
        .withColumn("pct_conflicting", percent("n_conflicting", "n_emitters"))
    )


def top_type_conflicts(messages: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` emitters with conflicting vessel types, by number of distinct types."""
    return (
        static_attribute_cardinality(messages)
        .filter("n_types > 1")
        .orderBy(F.desc("n_types"), "mmsi")
        .limit(k)
    )
