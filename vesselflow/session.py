"""Spark session helpers and shared storage for intermediate results."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A daily run compiles several hundred stages and builds thousands of column expressions.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "vesselflow", settings: Mapping | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Results do not depend on these settings."""
    options = {**SESSION_DEFAULTS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=options).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session without that setting falls back to a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by all executors"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="vesselflow-"))
    return configured_dir or sc.getCheckpointDir()


def scratch_folder(spark: SparkSession) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/vesselflow-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def create_local_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: StructType
) -> DataFrame:
    """Create a local relation from a few metadata rows, filling missing fields with null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def run_concurrently(spark: SparkSession, *jobs: Callable) -> list:
    """Run independent Spark jobs concurrently to make use of idle cores."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def bulk_write_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily tune the session for copying full message rows between partitioned tables."""
    return session_settings(
        spark,
        {
            # Concurrent writers let a task skip sorting all its rows by partition first.
            "spark.sql.maxConcurrentOutputFileWriters": "8",
            "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
            # Small row groups limit writer memory and let several tasks read one batch.
            "parquet.block.size": str(16 * 2**20),
            # These columns are nearly unique, so Parquet would build a dictionary and then discard it.
            **{f"parquet.enable.dictionary#{name}": "false" for name in ("lat", "lon")},
            # With one task per core, a single extra task would double the stage's runtime.
            "spark.sql.files.minPartitionNum": str(
                4 * spark.sparkContext.defaultParallelism
            ),
        },
    )


def build_count_pushdown_session(spark: SparkSession) -> SparkSession:
    """Clone the session with aggregate pushdown, to count whole partitions from Parquet footers without a scan.

    This requires the V2 reader, which lacks the ``_metadata`` column, so other jobs must not use this session.
    """
    pushdown_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    pushdown_session.conf.set("spark.sql.sources.useV1SourceList", "")
    pushdown_session.conf.set("spark.sql.parquet.aggregatePushdown", "true")
    return pushdown_session
