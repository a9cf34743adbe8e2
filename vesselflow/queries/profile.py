"""Profiling and data quality queries for the raw feed."""

from pyspark.sql import DataFrame, SparkSession

from vesselflow.operators import profile, quality
from vesselflow.sources.recording import Recording


def feed_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the feed's size and time range to confirm that a load is complete."""
    return profile.overview(Recording(spark, data_dir).messages)


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages and distinct MMSIs per day."""
    return profile.daily_summary(Recording(spark, data_dir).messages)


def vessels_per_day_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct MMSIs per day with a compact sketch, alongside the exact count."""
    return profile.estimated_vessels_per_day(Recording(spark, data_dir).messages)


def geographic_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's bounding box and the percentage of messages outside the study area."""
    return profile.coverage(Recording(spark, data_dir).messages)


def vessel_type_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the message count, distinct MMSI count and mean speed per raw vessel type code."""
    return profile.type_distribution(Recording(spark, data_dir).messages)


def size_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and 99th percentile of length, width and draft."""
    return profile.size_percentiles(Recording(spark, data_dir).messages)


def null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values in each of the 17 message columns."""
    return profile.missing_values(Recording(spark, data_dir).messages)


def activity_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentages of MMSIs active on every day and on only one day."""
    return profile.activity_span(Recording(spark, data_dir).messages)


def single_day_visitor_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic by grid cell for MMSIs active on only one day."""
    return profile.single_day_visitor_cells(Recording(spark, data_dir).messages)


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate groups, affected rows and redundant rows per day."""
    return quality.repeat_report(
        quality.flag_duplicates(Recording(spark, data_dir).messages)
    )


def quality_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages that fail each of the ten data quality rules."""
    return quality.count_issues(Recording(spark, data_dir).messages)


def catalogue_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count conflicting positions, unknown type codes and "not available" sentinel values."""
    return quality.catalogue_anomalies(Recording(spark, data_dir).messages)


def same_timestamp_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find conflicting positions for the same MMSI and timestamp, with their maximum separation."""
    return quality.position_conflicts(Recording(spark, data_dir).messages)


def static_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the MMSIs that report more than one type, length, width or name."""
    return quality.static_consistency(Recording(spark, data_dir).messages)


def type_conflict_offenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten MMSIs with the most conflicting vessel types."""
    return quality.top_type_conflicts(Recording(spark, data_dir).messages)
