"""Live view of the feed: positions deduplicated within a lateness threshold, and hourly traffic counts."""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vesselflow.functions import grid
from vesselflow.functions.clock import (
    SECONDS_PER_HOUR,
    epoch_hour,
    hour_start,
    hours_between,
    utc_day,
)
from vesselflow.functions.grid import SQUARE_COLUMNS
from vesselflow.operators.positions import DEDUP_KEY, valid_messages
from vesselflow.operators.traffic import traffic_by
from vesselflow.schemas import (
    BOOLEAN,
    EVENT_DAY,
    LANDED_AT,
    LONG,
    MESSAGE,
    RECEIVED_MESSAGE,
    column,
)
from vesselflow.session import bulk_write_settings, session_settings
from vesselflow.storage.definitions import (
    LAT_DEGREE,
    LON_DEGREE,
    N_POSITIONS,
    N_VESSELS,
    RUN_NO,
    WINDOW_START,
)
from vesselflow.storage.folders import Folder
from vesselflow.storage.lake import Lake
from vesselflow.storage.table import DAY_COLUMN, RUN_COLUMN, Table, TableSpec
from vesselflow.streaming.runner import BatchHandler, start, start_append

MAX_LATENESS_HOURS = 72

_ADMITTED_MESSAGE = (
    *RECEIVED_MESSAGE,
    column("is_late", BOOLEAN, "Whether it landed too late for the live view."),
)

LIVE_INBOX = TableSpec(
    "live_inbox",
    "Valid messages as they were admitted to the live stream, in whole deliveries and in landing order.",
    (
        *_ADMITTED_MESSAGE,
        column(
            "admitted_until",
            LONG,
            "Last instant of the admission, in epoch microseconds.",
        ),
    ),
    ("admitted_until",),
)

_STAGED_PERIODS = TableSpec(
    "periods",
    "Valid messages that wait for their admission to the live stream.",
    (
        *_ADMITTED_MESSAGE,
        column(
            "period", LONG, "Number of the landing's 72-hour period, counted from 1970."
        ),
    ),
    ("period",),
)

TIMELY_POSITIONS = TableSpec(
    "timely_positions",
    "The first copy of every position that landed within the limit on lateness.",
    (
        *(MESSAGE[name] for name in ("mmsi", "event_time", "lat", "lon", "sog")),
        LANDED_AT,
        EVENT_DAY,
        RUN_NO,
    ),
    (DAY_COLUMN, RUN_COLUMN),
)

LATE_MESSAGES = TableSpec(
    "late_messages",
    "Valid messages that landed too late for the live view.",
    tuple(RECEIVED_MESSAGE),
)

HOURLY_TRAFFIC = TableSpec(
    "hourly_traffic",
    "Timely positions and vessels per hour and one-degree square.",
    (WINDOW_START, LAT_DEGREE, LON_DEGREE, N_POSITIONS, N_VESSELS, EVENT_DAY),
    (DAY_COLUMN,),
)

_STATE_SETTINGS = {
    # Keep the three days of deduplication state on disk rather than on the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Tracking the row count would add a lookup to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Every run opens a new state store per partition, and each would preallocate megabytes it never uses.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    # Evict expired keys when the next data arrives instead of running an empty micro-batch.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


def is_late() -> Column:
    return hours_between("event_time", "landed_at") > MAX_LATENESS_HOURS


def filter_late_arrivals(messages: DataFrame) -> DataFrame:
    """Return valid messages that exceed the lateness threshold, including duplicates."""
    if "is_late" in messages.columns:
        # Parquet can push down the inbox's flag but not a two-column comparison. Older files lack the flag.
        messages = messages.filter("is_late OR is_late IS NULL")
    return valid_messages(messages).filter(is_late())


def deduplicate_stream(messages: DataFrame) -> DataFrame:
    """Keep the earliest on-time record per key. Requires update output mode and input in arrival order.

    Uses an aggregation because ``dropDuplicates`` keeps an arbitrary record and shuffles every duplicate.
    A later duplicate makes the aggregation re-emit its key, so those updates are filtered out by ``run_time``.
    """
    on_time_df = (
        valid_messages(messages)
        .filter(~is_late())
        .withColumn("run_time", F.current_timestamp())
    )
    # Future-dated events must not advance the watermark, or it would close hours that are still open.
    is_past = F.col("event_time") <= F.col("landed_at")
    watermark_time = F.when(is_past, F.col("event_time")).otherwise(
        F.timestamp_seconds(F.lit(0))
    )
    watermarked_df = on_time_df.withColumn("clock", watermark_time).withWatermark(
        "clock", f"{MAX_LATENESS_HOURS} hours 1 minute"
    )
    # Spark evicts state by the column carrying the watermark metadata, and keys must expire by event_time.
    event_time_df = watermarked_df.withMetadata(
        "event_time", watermarked_df.schema["clock"].metadata
    ).drop("clock")
    return (
        event_time_df.groupBy(*DEDUP_KEY)
        .agg(
            F.min(F.struct("landed_at", "lat", "lon", "sog")).alias("first"),
            (F.min("run_time") == F.max("run_time")).alias("is_new"),
        )
        .filter("is_new")
        .select(*DEDUP_KEY, "first.*", utc_day().alias("event_day"))
    )


def process_backlog(
    lake: Lake, messages: DataFrame, job: Callable[[Lake, DataFrame], None]
) -> None:
    """Run one of this module's streaming jobs on the stored ``messages`` that arrived since the last call.

    Watermarks evict state only between micro-batches, so a single batch would hold the entire backlog
    in state. File or byte limits would split deliveries. Each micro-batch therefore covers one
    72-hour period of arrivals, which bounds state size regardless of the backlog's length.
    """
    inbox = lake[LIVE_INBOX]
    high_water_marks = _list_partition_values(inbox)
    landed_at = F.col("landed_at")
    is_pending = (
        landed_at > F.timestamp_micros(F.lit(high_water_marks[-1]))
        if high_water_marks
        else landed_at.isNotNull()
    )
    staging_dir = Folder(
        lake.spark, f"{inbox.path}.staging-{uuid.uuid4().hex}"
    ).create()
    try:
        pending_periods = _stage_periods(
            valid_messages(messages).filter(is_pending), staging_dir
        )
        for period_end, period_dir in pending_periods:
            period_dir.move_to(inbox.folder.create() / f"admitted_until={period_end}")
            job(lake, inbox.read_stream())
    finally:
        staging_dir.discard()
    if high_water_marks and not pending_periods:
        # The previous call may have failed after moving a period to the inbox but before processing it.
        job(lake, inbox.read_stream())


def _stage_periods(
    messages: DataFrame, staging_dir: Folder
) -> list[tuple[int, Folder]]:
    """Partition ``messages`` by period in one pass and return each period's end time and directory, in order.

    The latest period ends at its maximum ``landed_at``, because it may still receive more data.
    """
    staging_table = Table(staging_dir.spark, staging_dir.path, _STAGED_PERIODS)
    observation = Observation()
    observed_df = messages.observe(
        observation, F.max(F.unix_micros("landed_at")).alias("landing")
    )
    derived_columns = {
        "is_late": is_late(),
        "period": F.floor(epoch_hour("landed_at") / MAX_LATENESS_HOURS),
    }
    with bulk_write_settings(staging_dir.spark):
        staging_table.upsert(observed_df.withColumns(derived_columns))
    period_micros = MAX_LATENESS_HOURS * SECONDS_PER_HOUR * 1_000_000
    return [
        (
            min((period + 1) * period_micros - 1, observation.get["landing"]),
            staging_table.folder / f"period={period}",
        )
        for period in _list_partition_values(staging_table)
    ]


def _list_partition_values(table: Table) -> list[int]:
    """List the sorted values of a table's single partition column, using only directory names."""
    (partition_column,) = table.spec.partition_by
    return sorted(
        int(name.partition("=")[2])
        for name in table.folder.names(f"{partition_column}=*")
    )


def deduplicate(lake: Lake, messages: DataFrame) -> None:
    """Append the first on-time record for each new key in the stream to ``TIMELY_POSITIONS``."""
    _start_dedup_stream(
        lake, messages, lake[TIMELY_POSITIONS].write_run
    ).awaitTermination()


def count_hourly_traffic(lake: Lake, messages: DataFrame) -> None:
    """Deduplicate the stream, recompute traffic for days with new positions, and store late rows separately.

    Run either this or ``deduplicate`` on a given lake: they share one streaming query and checkpoint.
    """
    positions_table = lake[TIMELY_POSITIONS]

    def process_batch(batch_df: DataFrame, run_no: int) -> None:
        positions_table.write_run(batch_df, run_no)
        days = positions_table.days_of_run(run_no)
        positions_df = positions_table.read(days).withColumns(
            {"window_start": hour_start(), **grid.square_indices()}
        )
        lake[HOURLY_TRAFFIC].replace_days(
            traffic_by(positions_df, ["event_day", "window_start", *SQUARE_COLUMNS]),
            days,
        )

    late_query = start_append(lake, filter_late_arrivals(messages), LATE_MESSAGES)
    try:
        _start_dedup_stream(lake, messages, process_batch).awaitTermination()
    finally:
        late_query.awaitTermination()


def _start_dedup_stream(
    lake: Lake, messages: DataFrame, batch_handler: BatchHandler
) -> StreamingQuery:
    # Existing checkpoints list the source twice and need both entries to resume. The empty branch reads no files.
    messages = messages.unionByName(messages.filter(F.lit(False)))
    writer = (
        deduplicate_stream(messages)
        .writeStream.outputMode("update")
        .foreachBatch(batch_handler)
    )
    with session_settings(lake.spark, _STATE_SETTINGS):
        return start(lake, TIMELY_POSITIONS.name, writer)
