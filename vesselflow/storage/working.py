"""Materialize intermediate results as Parquet tables in the cluster's shared scratch directory."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from vesselflow.session import scratch_folder, session_settings
from vesselflow.storage.folders import Folder

Store = Callable[[DataFrame], DataFrame]


def write_and_reload(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``df`` to shared storage and read it back to truncate its lineage.

    The result survives executor loss and gives Spark size statistics for join planning.
    Upstream shuffle files are no longer needed, so they are cleaned up immediately.
    """
    spark = df.sparkSession
    path = path or scratch_folder(spark)
    with session_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    ):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a ``write_and_reload`` wrapper whose temporary tables are deleted on exit."""
    scratch_dir = Folder(spark, scratch_folder(spark)).create()
    table_ids = count()
    try:
        yield lambda df: write_and_reload(
            df, (scratch_dir / f"table-{next(table_ids)}").path
        )
    finally:
        scratch_dir.discard()
