"""Run a lake's streaming queries with the ``availableNow`` trigger."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from vesselflow.storage.lake import Lake
from vesselflow.storage.table import TableSpec

BatchHandler = Callable[[DataFrame, int], None]


def start(lake: Lake, name: str, writer: DataStreamWriter) -> StreamingQuery:
    """Start a query over all available data. Spark first stops any stale query on the same checkpoint."""
    return (
        writer.option("checkpointLocation", lake.checkpoint(name))
        .trigger(availableNow=True)
        .start()
    )


def start_append(lake: Lake, stream_df: DataFrame, spec: TableSpec) -> StreamingQuery:
    """Append a stream to a table using Spark's file sink, whose metadata log ensures exactly-once writes."""
    writer = (
        stream_df.select(*spec.schema.names)
        .writeStream.format("parquet")
        .partitionBy(*spec.partition_by)
    )
    return start(lake, spec.name, writer.option("path", lake[spec].path))


def process_available_batches(
    lake: Lake, name: str, stream_df: DataFrame, batch_handler: BatchHandler
) -> None:
    """Call ``batch_handler`` with each available micro-batch and its run number, then stop."""
    start(
        lake, name, stream_df.writeStream.foreachBatch(batch_handler)
    ).awaitTermination()
