"""Test handling of extreme dates from unset or faulty clocks. Every job must retain these messages."""

import pytest
from pyspark.sql import functions as F

from tests.feeds import port_index
from vesselflow.functions.clock import day_number, day_text

DAYS = ("0000-01-01", "0001-01-01", "1970-01-01", "9999-12-31")
DAY_NUMBERS = [day_number(day) for day in DAYS]


def test_date_formatting_and_parsing_match_spark(spark):
    epoch_days = [
        *DAY_NUMBERS,
        DAY_NUMBERS[0] - 1,
        DAY_NUMBERS[-1] + 1,
        -10_000_000,
        10_000_000,
    ]
    days_df = spark.createDataFrame(
        [(epoch_day,) for epoch_day in epoch_days], "number int"
    )
    for epoch_day, date_str in days_df.select(
        "number", F.date_from_unix_date("number").cast("string")
    ).collect():
        assert (day_text(epoch_day), day_number(date_str)) == (date_str, epoch_day)
