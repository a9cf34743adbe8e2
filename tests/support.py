"""Test helpers for Spark sessions, DuckDB queries on recorded data, result comparison and fault injection."""

import math
import os
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import DataFrame, SparkSession

from vesselflow.session import build_session
from vesselflow.storage.table import Table, TableSpec


def create_local_session(warehouse: Path) -> SparkSession:
    """Create a small local session in a non-UTC time zone, since results must not depend on the time zone."""
    spark = build_session(
        "vesselflow-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # Disable the optimising JIT compiler; its overhead outweighs the benefit on small inputs.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.sql.warehouse.dir": str(warehouse),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def get_test_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def run_duckdb_query(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(statement).to_arrow_table()


def collect_records(table: DataFrame | pa.Table) -> list[dict]:
    """Collect rows as dictionaries with timezone-aware timestamps."""
    return (table.toArrow() if isinstance(table, DataFrame) else table).to_pylist()


def collect_sorted_tuples(table: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples, sorted with nulls first."""
    rows = [tuple(row[name] for name in columns) for row in collect_records(table)]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


@contextmanager
def stopped_before_writing(spec: TableSpec) -> Iterator[None]:
    """Inject a failure before any append or upsert to the table, and assert that the block raises it."""

    def inject_failure(write_method):
        def wrapper(table: Table, *args, **kwargs):
            if table.spec == spec:
                raise InterruptedError("injected stop")
            return write_method(table, *args, **kwargs)

        return wrapper

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="injected stop"
    ):
        for name in ("append", "upsert"):
            patch.setattr(Table, name, inject_failure(getattr(Table, name)))
        yield


def list_data_files(table: Table) -> set[Path]:
    return set(Path(table.path.removeprefix("file:")).rglob("part-*"))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order. Floats may differ in the sixth decimal place."""
    actual, expected = (_sort_for_comparison(table) for table in (actual, expected))
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    for name in actual.column_names:
        left, right = actual[name], expected[name]
        if pa.types.is_floating(left.type):
            is_close = np.isclose(
                left.to_numpy(),
                right.to_numpy(),
                rtol=1e-9,
                atol=2.1e-6,
                equal_nan=True,
            )
            is_equal = is_close & pc.equal(left.is_null(), right.is_null()).to_numpy()
        else:
            is_equal = pc.coalesce(
                pc.equal(left, right), pc.and_(left.is_null(), right.is_null())
            ).to_numpy()
        for row_idx in np.flatnonzero(~is_equal)[:1]:
            actual_row, expected_row = (
                table.slice(row_idx, 1).to_pylist()[0] for table in (actual, expected)
            )
            raise AssertionError(
                f"{name} differs in {np.sum(~is_equal)} rows: {actual_row} is not {expected_row}"
            )


def _sort_for_comparison(table: DataFrame | pa.Table) -> pa.Table:
    table = table.toArrow() if isinstance(table, DataFrame) else table
    utc_timestamp_type = pa.timestamp("us", "UTC")
    columns = {
        name: (
            values.cast(utc_timestamp_type)
            if pa.types.is_timestamp(values.type)
            else values
        )
        for name, values in zip(table.column_names, table.columns)
    }
    sort_keys = sorted(
        columns, key=lambda name: pa.types.is_floating(columns[name].type)
    )
    return pa.table(columns).sort_by([(name, "ascending") for name in sort_keys])


def great_circle_km(lat1: float, lon1: float, lat2: float, lon2: float) -> float:
    """Compute great-circle distance from the angle between two unit vectors, without the haversine formula."""
    a, b = (
        np.array(
            [
                math.cos(phi) * math.cos(lam),
                math.cos(phi) * math.sin(lam),
                math.sin(phi),
            ]
        )
        for phi, lam in np.radians([[lat1, lon1], [lat2, lon2]])
    )
    return 6371 * math.atan2(np.linalg.norm(np.cross(a, b)), a @ b)
