"""Parquet table with idempotent writes that can be retried after a failure."""

import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructField, StructType

from vesselflow.functions.clock import (
    Day,
    day_number,
    day_text,
    collect_distinct_days,
    is_in_days,
)
from vesselflow.session import create_local_df
from vesselflow.storage.folders import Folder
from vesselflow.storage.working import working_tables

DAY_COLUMN = "event_day"
RUN_COLUMN = "run_no"

# Status markers in the rewrite journal.
READY = ".ready"
DONE = "done"

# Schema required by Spark's binaryFile source.
_BINARY_FILE = "path string, modificationTime timestamp, length long, content binary"

# Controls how rows are partitioned across tasks and sorted before a write.
Layout = Callable[[DataFrame], DataFrame]


def as_partitioned(rows: DataFrame) -> DataFrame:
    """No-op layout that preserves the DataFrame's existing partitioning."""
    return rows


@dataclass(frozen=True)
class TableSpec:
    """A table's name, description, columns and partitioning, plus key and version for data products."""

    name: str
    comment: str
    columns: tuple[StructField, ...]
    partition_by: tuple[str, ...] = ()
    key: tuple[str, ...] = ()
    version: str = "1.0"

    @property
    def schema(self) -> StructType:
        """The schema in Spark's storage order, with partition columns last."""
        fields = StructType(list(self.columns))
        data_fields = [field for field in fields if field.name not in self.partition_by]
        return StructType([*data_fields, *(fields[name] for name in self.partition_by)])


class Table:
    """A Parquet table stored in its own directory. Supports only one writer at a time."""

    def __init__(self, spark: SparkSession, root: str, spec: TableSpec):
        self.spark = spark
        self.spec = spec
        self.folder = Folder(spark, f"{root}/{spec.name}")
        self.path = self.folder.path

    def days(self, candidate_days: Iterable[Day] | None = None) -> list[int]:
        """List the days that have a partition, using only directory names."""
        return _parse_partition_days(self.folder.names(_build_day_glob(candidate_days)))

    def days_of_run(self, run_no: int) -> list[int]:
        """List the days that the given streaming run wrote rows to."""
        return _parse_partition_days(
            self.folder.names(f"{DAY_COLUMN}=*/{RUN_COLUMN}={run_no}")
        )

    def read(self, days: Iterable[Day] | None = None) -> DataFrame:
        """Read the whole table, or only the partitions for ``days`` without listing any others."""
        if days is None:
            paths = [self.path] if self.folder.exists() else []
        else:
            paths = [self._day_folder(day).path for day in self.days(days)]
        if not paths:
            return self._no_rows()
        return (
            self.spark.read.schema(self.spec.schema)
            .option("basePath", self.path)
            .parquet(*paths)
        )

    def read_stream(self, as_files: bool = False) -> DataFrame:
        """Read an append-only table as a stream. With ``as_files``, emit one row per file."""
        path = self.folder.create().path
        if as_files:
            return (
                build_file_stream_reader(self.spark, _BINARY_FILE)
                .format("binaryFile")
                .load(path)
            )
        return build_file_stream_reader(self.spark, self.spec.schema).parquet(path)

    def entries(self, rows: Iterable[Mapping]) -> DataFrame:
        """Build a small, single-partition DataFrame of audit rows with ``run_at`` set to the current time."""
        df = create_local_df(self.spark, rows, self.spec.schema)
        return df.withColumn("run_at", F.current_timestamp()).coalesce(1)

    def append(self, rows: DataFrame, layout: Layout | None = None) -> None:
        if self.interrupted_rewrites():
            raise RuntimeError(
                f"finish the interrupted rewrite of {self.path} before appending"
            )
        self._writer(rows, layout).mode("append").parquet(self.path)

    def overwrite(self, rows: DataFrame, layout: Layout | None = None) -> None:
        writer = self._writer(rows, layout).option("partitionOverwriteMode", "static")
        writer.mode("overwrite").parquet(self.path)

    def upsert(self, rows: DataFrame, layout: Layout | None = None) -> None:
        """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
        writer = self._writer(rows, layout).option("partitionOverwriteMode", "dynamic")
        writer.mode("overwrite").parquet(self.path)

    def write_run(
        self, rows: DataFrame, run_no: int, layout: Layout | None = None
    ) -> None:
        """Write the output of one streaming run. A replayed run overwrites its own partitions."""
        self.upsert(rows.withColumn(RUN_COLUMN, F.lit(run_no).cast("long")), layout)

    def replace_days(self, rows: DataFrame, days: Iterable[Day]) -> None:
        """Overwrite only the partitions for ``days``, clearing any that have no data in ``rows``."""
        if days := sorted(days):
            self.upsert_and_clear(rows.filter(is_in_days(days)), days)

    def upsert_and_clear(
        self, rows: DataFrame, days: Sequence[Day], layout: Layout | None = None
    ) -> None:
        """Upsert ``rows``, then clear any partition in ``days`` that received no rows."""
        file_glob = f"{_build_day_glob(days)}/part-*"
        existing_files = self.folder.names(file_glob)
        self.upsert(rows, layout)
        # Each write generates new file names, so an old file remains only if its partition received no rows.
        stale_files = (
            existing_files & self.folder.names(file_glob) if existing_files else set()
        )
        for day in _parse_partition_days(stale_files):
            self._no_rows().drop(DAY_COLUMN).write.mode("overwrite").parquet(
                self._day_folder(day).path
            )

    def rewrite(
        self,
        rewrite_id: str,
        rows: Callable[[], DataFrame],
        days: Sequence[Day] = (),
        layout: Layout | None = None,
    ) -> None:
        """Upsert rows derived from this table, clearing any partition in ``days`` that receives none.

        The rows are fully staged first, so a failure during the overwrite loses no data. Retrying
        with the same ``rewrite_id`` resumes the rewrite, or is a no-op if it already completed.
        """
        journal = self._journal() / rewrite_id
        if DONE in journal.names():
            return
        previous_attempt_id = _find_staged_attempt(journal)
        attempt_id = previous_attempt_id or uuid.uuid4().hex
        staging_dir = journal / attempt_id
        if not previous_attempt_id:
            self._conform(rows()).write.parquet(staging_dir.path)
            for day in days:
                (journal / f"{attempt_id}.days").mark(f"{DAY_COLUMN}={day_text(day)}")
            journal.mark(attempt_id + READY)
        staged_df = self.spark.read.schema(self.spec.schema).parquet(staging_dir.path)
        self.upsert_and_clear(
            staged_df,
            _parse_partition_days((journal / f"{attempt_id}.days").names()),
            layout,
        )
        journal.mark(DONE)
        if not previous_attempt_id:
            staging_dir.discard()

    def exchange(self, rewrite_id: str, old_df: DataFrame, new_df: DataFrame) -> None:
        """Replace the stored rows in ``old_df`` with ``new_df``, rewriting only the days that differ.

        The table must not contain duplicate rows.
        """

        def sum_changes(*dfs: DataFrame) -> DataFrame:
            combined_df = reduce(DataFrame.unionByName, dfs)
            return combined_df.groupBy(*self.spec.schema.names).agg(
                F.sum("change").alias("change")
            )

        def add_change_column(rows: DataFrame, change: int) -> DataFrame:
            return self._conform(rows).withColumn("change", F.lit(change))

        with working_tables(self.spark) as store:
            changes_df = store(
                sum_changes(
                    add_change_column(old_df, -1), add_change_column(new_df, 1)
                ).filter("change != 0")
            )
            days = collect_distinct_days(changes_df)
            self.rewrite(
                rewrite_id,
                lambda: sum_changes(
                    add_change_column(self.read(days), 1), changes_df
                ).filter("change > 0"),
                days,
            )

    def interrupted_rewrites(self) -> list[str]:
        """List the IDs of rewrites that were staged but did not complete."""
        journal = self._journal()
        return [
            rewrite_id
            for rewrite_id in sorted(journal.names())
            if DONE not in (journal / rewrite_id).names()
            and _find_staged_attempt(journal / rewrite_id)
        ]

    def _writer(self, rows: DataFrame, layout: Layout | None) -> DataFrameWriter:
        rows = self._conform(rows)
        if layout:
            rows = layout(rows)
        elif DAY_COLUMN in self.spec.partition_by:
            # Rebalance to avoid small files while splitting skewed days across tasks.
            rows = rows.hint("rebalance", DAY_COLUMN)
        return rows.write.partitionBy(*self.spec.partition_by)

    def _conform(self, rows: DataFrame) -> DataFrame:
        schema = self.spec.schema
        if missing_columns := set(schema.names) - set(rows.columns):
            raise ValueError(
                f"rows for {self.spec.name} lack the columns {sorted(missing_columns)}"
            )
        return rows.to(schema)

    def _no_rows(self) -> DataFrame:
        null_exprs = [
            f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}"
            for f in self.spec.schema
        ]
        return self.spark.sql(f"SELECT {', '.join(null_exprs)} LIMIT 0")

    def _journal(self) -> Folder:
        return Folder(self.spark, f"{self.path}.rewrites")

    def _day_folder(self, day: Day) -> Folder:
        return self.folder / f"{DAY_COLUMN}={day_text(day)}"


def _build_day_glob(days: Iterable[Day] | None) -> str:
    """Build a glob matching the partition directories for ``days``, or for all days if None."""
    return (
        f"{DAY_COLUMN}=*"
        if days is None
        else f"{DAY_COLUMN}={{{','.join(map(day_text, days))}}}"
    )


def _parse_partition_days(paths: Iterable[str]) -> list[int]:
    """Parse sorted, distinct day numbers from partition paths, skipping the null partition."""
    values = {path.split("/")[0].removeprefix(f"{DAY_COLUMN}=") for path in paths}
    return sorted(day_number(value) for value in values if value[-1].isdigit())


def _find_staged_attempt(journal: Folder) -> str | None:
    attempt_ids = (
        name.removesuffix(READY) for name in journal.names() if name.endswith(READY)
    )
    return next(attempt_ids, None)


def build_file_stream_reader(
    spark: SparkSession, schema: StructType | str
) -> DataStreamReader:
    """Build a stream reader that never skips old files or expires its record of processed files."""
    return spark.readStream.schema(schema).option("maxFileAge", "36500d")
