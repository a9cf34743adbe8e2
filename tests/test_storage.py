"""Tests for idempotent writes, compaction, table layouts and the catalog."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.feeds import at, june_date, port_index
from tests.support import list_data_files, stopped_before_writing, collect_sorted_tuples
from vesselflow.plans.setup import set_up
from vesselflow.queries.shared_sql import CELL, MESSAGES, VALID_COORDINATES
from vesselflow.schemas import EVENT_DAY, INT, RECEIVED_MESSAGE, column
from vesselflow.session import scratch_folder, session_settings, create_local_df
from vesselflow.storage.catalog import Catalog
from vesselflow.storage.definitions import (
    CELL_COL,
    CELL_ROW,
    DAILY_JOB_TABLES,
    PORTS,
    PUBLISH_CONTROL,
)
from vesselflow.storage.table import DAY_COLUMN, TableSpec

DAILY_CELLS_SPEC = TableSpec(
    "spots", "Cells by day.", (CELL_ROW, CELL_COL, EVENT_DAY), (DAY_COLUMN,)
)

LOCATED_CTE = f"""{MESSAGES}, located AS (
    SELECT event_day, {CELL}, mmsi, batch_no FROM messages WHERE event_day IS NOT NULL AND {VALID_COORDINATES}
)"""


def spots(spark, *day_row_pairs: tuple[int, int]):
    rows = (
        {"event_day": june_date(day), "cell_row": cell_row, "cell_col": 0}
        for day, cell_row in day_row_pairs
    )
    return create_local_df(spark, rows, DAILY_CELLS_SPEC.schema)


def content(table) -> list[tuple[int, int]]:
    return [
        (day.day, cell_row)
        for day, cell_row in collect_sorted_tuples(
            table.read(), "event_day", "cell_row"
        )
    ]


def test_missing_table_or_partition_reads_as_empty(lake):
    assert content(lake[DAILY_CELLS_SPEC]) == []
    assert (
        lake[DAILY_CELLS_SPEC].read([june_date(1)]).columns
        == DAILY_CELLS_SPEC.schema.names
    )


def test_append_rejects_missing_schema_column(spark, lake):
    with pytest.raises(ValueError, match="cell_col"):
        lake[DAILY_CELLS_SPEC].append(spots(spark, (1, 1)).drop("cell_col"))


def test_replace_days_overwrites_or_clears_only_target_partitions(spark, lake):
    table = lake[DAILY_CELLS_SPEC]
    table.append(spots(spark, (1, 10), (2, 20), (3, 30)))
    first_day_files = {path for path in list_data_files(table) if "06-01" in str(path)}
    for _ in range(2):
        table.replace_days(
            spots(spark, (1, 11), (2, 21)), [june_date(2), june_date(3), june_date(4)]
        )
        assert content(table) == [(1, 10), (2, 21)]
    assert first_day_files <= list_data_files(table)


def test_rewrite_is_applied_exactly_once_across_failure_and_retries(spark, lake):
    table = lake[DAILY_CELLS_SPEC]
    table.append(spots(spark, (1, 10), (2, 20)))

    def increment_cell_row():
        return table.read().withColumn("cell_row", F.col("cell_row") + 1)

    with stopped_before_writing(DAILY_CELLS_SPEC):
        table.rewrite("increment", increment_cell_row)
    with pytest.raises(RuntimeError, match="interrupted"):
        table.append(spots(spark, (3, 30)))
    for _ in range(2):
        table.rewrite("increment", increment_cell_row)
        assert content(table) == [(1, 11), (2, 21)]


def test_rerunning_setup_preserves_rows_and_documents_every_table(spark, lake):
    catalog = Catalog(lake, owner="harbour's office")
    ports_df = spark.createDataFrame(port_index())
    assert set_up(catalog, ports_df) == 10
    control = lake[PUBLISH_CONTROL]
    control.upsert(control.entries([{"event_day": june_date(1), "control_batch": 4}]))
    assert set_up(catalog, ports_df.filter("port_name = 'Aldmouth'")) == 3
    assert spark.table(catalog.table_name(PORTS)).count() == 3
    control_df = spark.table(catalog.table_name(PUBLISH_CONTROL))
    assert collect_sorted_tuples(control_df, "event_day", "control_batch") == [
        (june_date(1), 4)
    ]
    descriptions = {
        table.name: table.description
        for table in spark.catalog.listTables(catalog.database)
    }
    assert descriptions == {spec.name: spec.comment for spec in DAILY_JOB_TABLES}
    properties = dict(
        spark.sql(f"SHOW TBLPROPERTIES {catalog.table_name(PORTS)}").collect()
    )
    assert properties["vesselflow.owner"] == "harbour's office"


def test_reregistering_table_updates_comments_and_preserves_rows(spark, lake):
    lake[DAILY_CELLS_SPEC].append(spots(spark, (1, 10)))
    catalog = Catalog(lake)
    catalog.register(DAILY_CELLS_SPEC)
    columns = (column("cell_row", INT, "The cell's row."), CELL_COL, EVENT_DAY)
    catalog.register(TableSpec("spots", "Reworded.", columns, (DAY_COLUMN,)))
    assert (
        spark.catalog.getTable(catalog.table_name(DAILY_CELLS_SPEC)).description
        == "Reworded."
    )
    assert catalog.dictionary(DAILY_CELLS_SPEC).first() == (
        "cell_row",
        1,
        "int",
        False,
        1,
        "The cell's row.",
    )


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    scratch_dir = scratch_folder(spark)
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert Path(scratch_dir).parent == Path(checkpoint_dir)
    assert scratch_dir != scratch_folder(spark)


def test_session_settings_are_restored_on_exit(spark):
    settings = {"spark.sql.shuffle.partitions": "3", "vesselflow.unset.before": "1"}
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    with session_settings(spark, settings):
        assert {key: spark.conf.get(key) for key in settings} == settings
    assert {key: spark.conf.get(key, None) for key in settings} == original_settings
