"""Test ingestion of CSV files, zip archives, the port catalogue and the 2025 source schema.

The malformed lines and corrupt archives are synthetic test data.
"""

import csv
import hashlib
import io
import re
import zipfile
import zlib
from datetime import UTC, datetime
from itertools import product

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from tests.feeds import port_index
from tests.support import collect_sorted_tuples
from vesselflow import schemas
from vesselflow.sources.layouts import from_2025_layout
from vesselflow.sources.port_index import parse_ports


def parse_lines(lines: list[str]) -> list[dict]:
    """Parse CSV lines into message records with the standard library, skipping the header."""

    def parse_field(text: str, data_type: DataType):
        try:
            if data_type == schemas.TIMESTAMP:
                return datetime.strptime(text, "%Y-%m-%dT%H:%M:%S").replace(tzinfo=UTC)
            return (
                {schemas.DOUBLE: float, schemas.INT: int}.get(data_type, str)(text)
                if text
                else None
            )
        except ValueError:
            return None

    rows = (next(csv.reader([line])) for line in lines[1:] if line.strip())
    data_types = [field.dataType for field in schemas.MESSAGE]
    return [
        dict(zip(schemas.MESSAGE.names, map(parse_field, row, data_types)))
        for row in rows
    ]


def test_parse_ports_requires_numeric_fields_but_allows_out_of_range_coordinates(spark):
    ports_df = parse_ports(spark.createDataFrame(port_index()))
    assert [
        port_number for port_number, in collect_sorted_tuples(ports_df, "port_number")
    ] == [1, 1, 2, 3, 4, 5, 6, 7, 8, 9]


def test_numeric_mmsi_is_zero_padded_without_truncation(spark):
    expected_by_mmsi = {
        0: "000000000",
        1234: "000001234",
        999999999: "999999999",
        12345678901: "12345678901",
        -5: "-5",
    }
    source_df = spark.range(1).select(
        F.explode(F.lit(list(expected_by_mmsi))).alias("mmsi")
    )
    converted_df = from_2025_layout(
        source_df.to(StructType.fromDDL(schemas.MESSAGE_2025))
    )
    assert [row.mmsi for row in converted_df.collect()] == list(
        expected_by_mmsi.values()
    )
    assert converted_df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in schemas.MESSAGE
    ]
