"""Convert raw messages to positions: validate, then deduplicate by vessel and timestamp."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vesselflow.functions import rules
from vesselflow.functions.clock import utc_day
from vesselflow.functions.numbers import nan_to_null
from vesselflow.operators.skew import flooding

# The timestamp comes first because it is nearly unique, which keeps sorting by this key cheap.
DEDUP_KEY = ("event_time", "mmsi")

# Keep the row from the earliest batch; the remaining columns are deterministic tie-breakers.
DEDUP_ORDER = ("batch_no", "lat", "lon", "sog", "cog")


def deduplicate(
    df: DataFrame, order_by: Sequence[str], keys: Sequence[str] = DEDUP_KEY
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order_by`` (ascending, nulls last).

    Spark applies the rank-one filter both before and after the shuffle, so even a heavily
    duplicated message is shuffled only once per input task. Data that is already partitioned by a
    subset of ``keys`` is not shuffled again.
    """
    window = Window.partitionBy(*keys).orderBy(
        *(F.asc_nulls_last(name) for name in order_by)
    )
    return (
        df.withColumn("copy_no", F.row_number().over(window))
        .filter("copy_no = 1")
        .drop("copy_no")
    )


def valid_messages(messages: DataFrame) -> DataFrame:
    """Return messages that pass validation, including duplicates, with their UTC ``event_day``."""
    return messages.filter(rules.is_valid()).withColumn("event_day", utc_day())


def rejected_messages(messages: DataFrame) -> DataFrame:
    """Return messages that fail validation, unchanged apart from an added ``reasons`` array."""
    return messages.filter(rules.is_rejected()).withColumn("reasons", rules.reasons())


def candidate_positions(messages: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Return valid messages, deduplicating only the hot keys (high-volume transmitters).

    AIS timestamps have one-second resolution, so this caps each hot key at 86,400 rows per day.
    Every vessel-day then fits in one task, which bounds all downstream vessel-day windows.
    """
    valid_df = valid_messages(messages)
    is_hot_key = flooding(messages)
    return valid_df.filter(~is_hot_key).unionByName(
        deduplicate(valid_df.filter(is_hot_key), order_by)
    )


def accepted_positions(messages: DataFrame) -> DataFrame:
    """Return valid positions deduplicated by vessel and timestamp, with their UTC ``event_day``.

    The result is partitioned by vessel-day and sorted by time, so downstream track operators
    need no additional shuffle or sort.
    """
    by_vessel_day = candidate_positions(messages, DEDUP_ORDER).repartition(
        "mmsi", "event_day"
    )
    return deduplicate(by_vessel_day, DEDUP_ORDER, ("mmsi", "event_day", "event_time"))


def clean_leniently(messages: DataFrame) -> DataFrame:
    """Filter to the study area, replace sentinel values with null and deduplicate by vessel and timestamp.

    Unlike strict validation, this keeps positions with an unknown speed or course.
    """
    cleaned_cols = {
        "sog": F.when(rules.is_valid_sog(), F.col("sog")),
        "cog": F.when(rules.is_valid_cog(), F.col("cog")),
        "heading": F.when(F.col("heading").between(0, 359), F.col("heading")),
        "nav_status": F.nullif("nav_status", F.lit(rules.STATUS_UNDEFINED)),
        "length_m": F.when(F.col("length_m") > 0, nan_to_null("length_m")),
        "width_m": F.when(F.col("width_m") > 0, nan_to_null("width_m")),
    }
    is_usable = (
        rules.is_valid_mmsi() & F.col("event_time").isNotNull() & rules.in_study_area()
    )
    cleaned_df = messages.filter(is_usable).withColumns(cleaned_cols)
    deduplicated_df = deduplicate(cleaned_df, ["batch_no", "lat", "lon", *cleaned_cols])
    return deduplicated_df.select(
        "mmsi", "event_time", "lat", "lon", *cleaned_cols, "batch_no"
    )
