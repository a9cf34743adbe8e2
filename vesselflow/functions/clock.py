"""UTC date and time helpers that do not depend on the session time zone.

Outside Spark, dates are represented as epoch days, because devices with unset clocks report dates
that overflow Python's ``date`` or its arithmetic. Functions that take a day also accept a ``date``.
"""

from collections.abc import Iterable
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

Day = int | date

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400


def utc_day(timestamp: Column | str = "event_time") -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def day_number(day: Day | str) -> int:
    """Return days since the Unix epoch, matching Spark's ``unix_date``. Strings are parsed as ISO dates."""
    return int(np.datetime64(day, "D").astype(np.int64))


def day_text(day: Day) -> str:
    """Format a day as an ISO date. As in Spark, years outside 0 to 9999 are prefixed with a sign."""
    year, month, day_of_month = map(int, str(np.datetime64(day, "D")).rsplit("-", 2))
    return f"{year:{'04' if 0 <= year <= 9999 else '+05'}}-{month:02}-{day_of_month:02}"


def day_literal(day: Day | None) -> Column:
    return F.lit(None if day is None else day_text(day)).cast("date")


def collect_with_day_numbers(df: DataFrame) -> list[Row]:
    """Collect a small metadata DataFrame to the driver, converting date columns to epoch days."""
    epoch_day_columns = {
        name: F.unix_date(name) for name, dtype in df.dtypes if dtype == "date"
    }
    return df.withColumns(epoch_day_columns).collect()


def collect_distinct_days(df: DataFrame) -> list[int]:
    """Return the distinct ``event_day`` values as sorted epoch days."""
    return sorted(
        day for (day,) in collect_with_day_numbers(df.select("event_day").distinct())
    )


def is_in_days(days: Iterable[Day], column_name: str = "event_day") -> Column:
    """Return a predicate that checks whether the date column ``column_name`` is in ``days``."""
    literals = ", ".join(f"DATE '{day_text(day)}'" for day in sorted(days))
    return F.expr(f"{column_name} IN ({literals})" if literals else "false")


def epoch_hour(timestamp: Column | str = "event_time") -> Column:
    """Return whole hours since the Unix epoch, which uniquely identify a date and hour."""
    return F.floor(F.unix_seconds(timestamp) / SECONDS_PER_HOUR)


def utc_hour(timestamp: Column | str = "event_time") -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return F.pmod(epoch_hour(timestamp), F.lit(24)).cast("int")


def hour_start(timestamp: Column | str = "event_time") -> Column:
    return F.timestamp_seconds(epoch_hour(timestamp) * SECONDS_PER_HOUR)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / 1e6


def hours_between(start: Column | str, end: Column | str) -> Column:
    return seconds_between(start, end) / SECONDS_PER_HOUR
