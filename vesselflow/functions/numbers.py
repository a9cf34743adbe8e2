"""Helpers for parsing numeric strings and handling NaN, infinities and ratios."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# These patterns reject formats that Java would otherwise parse, such as '12d' or hexadecimal.
_DOUBLE_PATTERN = (
    r"\A\s*+(?:[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+|NaN)\s*+\z"
)
_INT_PATTERN = r"\A\s*+[+-]?+[0-9]++\s*+\z"


def try_parse_double(col_name: str) -> Column:
    """Parse a string column as a double; return null for anything but a decimal number or NaN."""
    return F.when(
        F.col(col_name).rlike(_DOUBLE_PATTERN), F.col(col_name).try_cast("double")
    )


def try_parse_int(col_name: str) -> Column:
    return F.when(F.col(col_name).rlike(_INT_PATTERN), F.col(col_name).try_cast("int"))


def nan_to_null(col_name: str) -> Column:
    """Replace NaN with null. Spark orders NaN above every number, so ``NaN > 60`` would otherwise be true."""
    return F.when(~F.isnan(col_name), F.col(col_name))


def finite_or_null(value: Column | str) -> Column:
    """Return the value, or null if it is NaN or infinite."""
    value = F.col(value) if isinstance(value, str) else value
    return F.when(F.abs(value) < float("inf"), value)


def finite_positive_or_null(col_name: str) -> Column:
    return F.when(F.col(col_name) > 0, finite_or_null(col_name))


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null if ``denominator`` is 0."""
    numerator = F.col(numerator) if isinstance(numerator, str) else numerator
    return F.try_divide(numerator * 100.0, denominator)


def sum_or_zero(value: Column | str) -> Column:
    return F.coalesce(F.sum(value), F.lit(0))


def sum_if(condition: Column, value: Column | str) -> Column:
    """Sum ``value`` over the rows matching ``condition``; return 0 if none match."""
    value = F.col(value) if isinstance(value, str) else value
    return sum_or_zero(F.when(condition, value))
