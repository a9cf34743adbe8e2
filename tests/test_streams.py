"""Tests for the streaming jobs across multiple runs, with failures injected between writes."""

from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.streaming import DataStreamWriter

from tests.feeds import (
    ALPHA,
    BRAVO,
    CHARLIE,
    MessageStreamSource,
    at,
    create_messages_df,
    june_date,
    make_message,
    make_edge_case_messages,
    sites,
    write_recording,
)
from tests.support import (
    assert_same_rows,
    list_data_files,
    run_duckdb_query,
    stopped_before_writing,
    collect_sorted_tuples,
)
from vesselflow.operators import skew
from vesselflow.queries import cleaning_sql, live, live_sql
from vesselflow.schemas import CSV_LINE
from vesselflow.session import session_settings
from vesselflow.sources.replay import land_messages, to_raw_messages
from vesselflow.storage.definitions import (
    ACCEPTED,
    GATE_LEDGER,
    METRICS,
    QUARANTINE,
    RAW,
)
from vesselflow.storage.lake import Lake
from vesselflow.storage.table import Table
from vesselflow.streaming import latest, occupancy, sessions, timely
from vesselflow.streaming.gate import QualityGate, get_batch_metrics

# Edge-case messages split into three runs; later runs contain late rows and duplicates for earlier runs' days.
FIRST, SECOND, THIRD = (
    [row for row in make_edge_case_messages() if row["batch_no"] in batches]
    for batches in (range(10), range(10, 13), range(13, 99))
)


@pytest.fixture
def inbox(spark, tmp_path):
    return MessageStreamSource(spark, tmp_path)


@pytest.fixture
def rows_streamed(monkeypatch):
    """Return a callable that lists the input row count of each streaming query run, in start order."""
    queries = []
    original_start = DataStreamWriter.start

    def start_and_record(writer):
        queries.append(original_start(writer))
        return queries[-1]

    monkeypatch.setattr(DataStreamWriter, "start", start_and_record)
    return lambda: [
        sum(progress.numInputRows for progress in query.recentProgress)
        for query in queries
    ]


def assert_matches_sql(df, statement: str, recording_dir: str) -> None:
    expected = run_duckdb_query(statement, recording_dir)
    assert_same_rows(df.select(*expected.column_names), expected)


def test_landed_timestamps_are_int64_regardless_of_session_config(spark, tmp_path):
    config_key = "spark.sql.parquet.outputTimestampType"
    with session_settings(spark, {config_key: "INT96"}):
        land_messages(create_messages_df(spark, [make_message(ALPHA)]), str(tmp_path))
        assert spark.conf.get(config_key) == "INT96"
    (path,) = tmp_path.rglob("part-*.parquet")
    assert {
        column.name: column.physical_type for column in pq.ParquetFile(path).schema
    }["event_time"] == "INT64"


def test_quality_gate_counts_keys_for_extreme_batch_numbers_and_dates(spark, lake):
    timestamps = [
        at(1, 12),
        at(1, 12).replace(microsecond=1),
        at(1, 12).replace(year=1960),
    ]
    batches = [(-5, timestamps[1:]), (2**62, timestamps * 2)]
    rows = [
        {**make_message(ALPHA, ts), "batch_no": batch_no}
        for batch_no, event_times in batches
        for ts in event_times
    ]
    QualityGate(lake).admit(to_raw_messages(create_messages_df(spark, rows)), run_no=0)
    assert collect_sorted_tuples(
        get_batch_metrics(lake), "batch_no", "valid_keys", "keys_inserted"
    ) == [(-5, 2, 2), (2**62, 3, 1)]


def test_quality_gate_recovers_from_failure_before_each_write(
    lake, inbox, odd_dir, monkeypatch
):
    monkeypatch.setattr(skew, "FLOOD_ROWS", 30)
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 150)
    gate = QualityGate(lake)
    gate.run(inbox.deliver(FIRST))
    first_run_files = list_data_files(lake[ACCEPTED])
    inbox.deliver(SECOND)
    for table in (QUARANTINE, ACCEPTED, METRICS, GATE_LEDGER):
        with stopped_before_writing(table):
            gate.run(inbox.stream)
    gate.run(inbox.deliver(THIRD))
    assert_matches_sql(lake[ACCEPTED].read(), cleaning_sql.ACCEPTED_MESSAGES, odd_dir)
    assert_matches_sql(
        lake[QUARANTINE].read(), cleaning_sql.QUARANTINED_MESSAGES, odd_dir
    )
    assert_matches_sql(get_batch_metrics(lake), cleaning_sql.BATCH_BALANCES, odd_dir)
    assert first_run_files < list_data_files(lake[ACCEPTED])

    files_before = [
        list_data_files(lake[table]) for table in (ACCEPTED, QUARANTINE, METRICS)
    ]
    gate.run(inbox.stream)
    assert [
        list_data_files(lake[table]) for table in (ACCEPTED, QUARANTINE, METRICS)
    ] == files_before


def test_quality_gate_reconciles_batch_with_no_valid_rows(lake, inbox):
    QualityGate(lake, june_date(5)).run(
        inbox.deliver([make_message(event_time=None)] * 2)
    )
    assert get_batch_metrics(lake).collect() == [(1, 2, 0, 2, 0, 0)]
    assert collect_sorted_tuples(lake[METRICS].read(), "stage", "job_day") == [
        ("silver", june_date(5))
    ]


def track_occupancy(lake, messages):
    occupancy.track_port_occupancy(lake, messages, sites(lake.spark))


@pytest.mark.parametrize(
    ("job", "view", "statement"),
    [
        (timely.count_hourly_traffic, timely.HOURLY_TRAFFIC, live_sql.HOURLY_TRAFFIC),
        (
            latest.track_latest_positions,
            latest.LATEST_POSITIONS,
            live_sql.LATEST_POSITIONS,
        ),
        (track_occupancy, occupancy.PORT_OCCUPANCY, live_sql.PORT_OCCUPANCY),
        (sessions.track_sessions, sessions.VESSEL_SESSIONS, live_sql.VESSEL_SESSIONS),
    ],
    ids=["hourly", "latest", "occupancy", "sessions"],
)
def test_live_view_matches_batch_result_after_failure(
    lake, inbox, odd_dir, job, view, statement
):
    job(lake, inbox.deliver(FIRST))
    with stopped_before_writing(view):
        job(lake, inbox.deliver(SECOND))
    job(lake, inbox.deliver(THIRD))
    assert_matches_sql(lake[view].read(), statement, odd_dir)


@pytest.mark.parametrize(
    ("job", "view", "changed_day"),
    [
        (sessions.track_sessions, sessions.VESSEL_SESSIONS, june_date(1)),
        (latest.track_latest_positions, latest.LATEST_POSITIONS, june_date(4)),
    ],
    ids=["sessions", "latest"],
)
def test_late_row_rewrites_only_affected_partition(lake, inbox, job, view, changed_day):
    days_by_mmsi = {ALPHA: (1, 2, 4), BRAVO: (1, 2), CHARLIE: (3,)}
    job(
        lake,
        inbox.deliver(
            [
                make_message(mmsi, at(day, 5))
                for mmsi, days in days_by_mmsi.items()
                for day in days
            ]
        ),
    )
    files_before = list_data_files(lake[view])
    job(lake, inbox.deliver([make_message(ALPHA, at(1, 4), batch_no=9)]))
    assert {
        path.parent.name for path in files_before ^ list_data_files(lake[view])
    } == {f"event_day={changed_day}"}


def test_allowed_lateness_quarantines_late_rows_and_bounds_state(spark, lake, inbox):
    future_message = make_message(CHARLIE, at(300), landed_at=at(2))
    runs = [
        [make_message(ALPHA, at(1), landed_at=at(2)), future_message],
        [
            make_message(ALPHA, at(1), lat=1.0, landed_at=at(4)),
            make_message(BRAVO, at(1), landed_at=at(4)),
            make_message(CHARLIE, at(1), landed_at=at(4, 0, 1)),
            make_message(ALPHA, at(9), landed_at=at(10)),
        ],
        [
            make_message(BRAVO, at(10), landed_at=at(11)),
            {**future_message, "landed_at": at(11)},
        ],
    ]
    for messages in runs:
        timely.count_hourly_traffic(lake, inbox.deliver(messages))
    assert collect_sorted_tuples(
        lake[timely.TIMELY_POSITIONS].read(), "event_time", "mmsi", "landed_at"
    ) == [
        (at(1), BRAVO, at(4)),
        (at(1), ALPHA, at(2)),
        (at(9), ALPHA, at(10)),
        (at(10), BRAVO, at(11)),
        (at(300), CHARLIE, at(2)),
    ]
    assert collect_sorted_tuples(
        lake[timely.LATE_MESSAGES].read(), "mmsi", "event_time"
    ) == [(CHARLIE, at(1))]
    state_df = spark.read.format("statestore").load(
        lake.checkpoint(timely.TIMELY_POSITIONS.name)
    )
    assert collect_sorted_tuples(state_df.select("key.event_time"), "event_time") == [
        (at(9),),
        (at(10),),
        (at(300),),
    ]


def test_peak_state_size_depends_on_allowed_lateness_not_feed_length(
    spark, lake, tmp_path, monkeypatch
):
    monkeypatch.setattr(Lake, "scratch", lambda _: lake)
    daily_messages = [
        make_message(ALPHA, at(day), batch_no=day) for day in range(1, 19)
    ]
    assert (
        live.stream_dedup_within_lateness(
            spark, write_recording(tmp_path, daily_messages)
        ).count()
        == 18
    )
    checkpoint = lake.checkpoint(timely.TIMELY_POSITIONS.name)
    runs = {
        run_no
        for (run_no,) in collect_sorted_tuples(
            lake[timely.TIMELY_POSITIONS].read(), "run_no"
        )
    }
    state_sizes = [
        spark.read.format("statestore")
        .option("batchId", run_no)
        .load(checkpoint)
        .count()
        for run_no in runs
    ]
    assert len(runs) >= 6
    assert max(state_sizes) <= 7


def test_state_store_disk_preallocation_is_disabled(spark, lake, inbox, monkeypatch):
    config_key = "spark.sql.streaming.stateStore.rocksdb.allowFAllocate"
    observed = []

    def fake_write_run(_, df, run_no):
        observed.append((df.count(), df.sparkSession.conf.get(config_key, None)))

    monkeypatch.setattr(Table, "write_run", fake_write_run)
    timely.deduplicate(lake, inbox.deliver([make_message()]))
    assert observed == [(1, "false")]
    assert spark.conf.get(config_key, None) is None


def test_backlog_is_read_once_for_ingestion_and_once_by_stream(
    spark, lake, rows_streamed
):
    feed = [
        make_message(mmsi, at(day), batch_no=day)
        for day in (1, 4, 7)
        for mmsi in (ALPHA, BRAVO)
    ]
    messages_df = create_messages_df(spark, feed).coalesce(1)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    timely.process_backlog(
        lake, messages_df.mapInArrow(count_rows, messages_df.schema), timely.deduplicate
    )
    assert (rows_read.value, rows_streamed()) == (len(feed), [2, 2, 2])
    assert collect_sorted_tuples(lake[timely.TIMELY_POSITIONS].read(), "run_no") == [
        (0,),
        (0,),
        (1,),
        (1,),
        (2,),
        (2,),
    ]


def test_process_backlog_resumes_after_failure_and_mid_period(spark, lake):
    first = make_message(ALPHA, at(1), landed_at=at(2))
    last = make_message(BRAVO, at(5), landed_at=at(5, 1))
    invalid_rows = [
        make_message(None),
        make_message(event_time=None),
        make_message(CHARLIE, landed_at=None),
        make_message(CHARLIE, lat=None),
    ]
    feed = [
        first,
        first,
        {**first, "lat": 1.0, "landed_at": at(4)},
        last,
        *invalid_rows,
    ]
    with stopped_before_writing(timely.TIMELY_POSITIONS):
        timely.process_backlog(
            lake, create_messages_df(spark, feed), timely.deduplicate
        )
    timely.process_backlog(lake, create_messages_df(spark, feed), timely.deduplicate)
    next_landed_at = last["landed_at"] + timedelta(microseconds=1)
    feed += [
        {**last, "mmsi": mmsi, "landed_at": next_landed_at} for mmsi in (BRAVO, CHARLIE)
    ]
    with stopped_before_writing(timely.TIMELY_POSITIONS):
        timely.process_backlog(
            lake, create_messages_df(spark, feed), timely.deduplicate
        )
    timely.process_backlog(lake, create_messages_df(spark, feed), timely.deduplicate)
    assert collect_sorted_tuples(
        lake[timely.TIMELY_POSITIONS].read(), "landed_at", "mmsi", "lat"
    ) == [
        (at(2), ALPHA, 40.0),
        (at(5, 1), BRAVO, 40.0),
        (next_landed_at, CHARLIE, 40.0),
    ]
    assert lake[timely.LIVE_INBOX].read().count() == len(feed) - len(invalid_rows)
    assert not list(Path(lake.root.removeprefix("file:")).glob("*staging*"))


def test_process_backlog_starts_no_stream_without_valid_messages(spark, lake):
    for messages_df in (
        lake[RAW].read(),
        create_messages_df(spark, [make_message(None)]),
    ):
        timely.process_backlog(
            lake, messages_df, lambda *_: pytest.fail("there is nothing to stream")
        )
    assert lake[timely.LIVE_INBOX].read().isEmpty()


def test_late_message_stream_skips_batches_without_late_rows(
    spark, lake, rows_streamed
):
    on_time_rows = [make_message(mmsi, at(1)) for mmsi in (ALPHA, BRAVO, CHARLIE)]
    late_rows = [make_message(ALPHA, at(2), batch_no=7)] * 2
    invalid_rows = [
        make_message(None, at(2), batch_no=7),
        make_message(event_time=None, batch_no=7),
    ]
    timely.process_backlog(
        lake,
        create_messages_df(spark, on_time_rows + late_rows + invalid_rows),
        timely.count_hourly_traffic,
    )
    assert rows_streamed()[::2] == [0, len(late_rows)]
    assert_same_rows(
        lake[timely.LATE_MESSAGES].read(), create_messages_df(spark, late_rows)
    )
    assert collect_sorted_tuples(
        lake[timely.HOURLY_TRAFFIC].read(), "window_start", "n_positions", "n_vessels"
    ) == [(at(1), 3, 3)]


def test_late_rows_are_quarantined_when_inbox_partition_lacks_lateness_flag(
    spark, lake
):
    messages_df = create_messages_df(
        spark,
        [
            make_message(ALPHA, at(1), batch_no=7),
            make_message(BRAVO, at(7), batch_no=7),
        ],
    )
    messages_df.write.parquet(
        f"{lake[timely.LIVE_INBOX].path}/admitted_until={int(at(8, 14).timestamp()) * 10**6}"
    )
    timely.process_backlog(lake, messages_df, timely.count_hourly_traffic)
    assert collect_sorted_tuples(lake[timely.LATE_MESSAGES].read(), "mmsi") == [
        (ALPHA,)
    ]
    assert collect_sorted_tuples(lake[timely.TIMELY_POSITIONS].read(), "mmsi") == [
        (BRAVO,)
    ]


def test_checkpoint_keeps_two_sources_for_backward_compatibility(lake, inbox):
    timely.deduplicate(lake, inbox.deliver([make_message()]))
    checkpoint = Path(
        lake.checkpoint(timely.TIMELY_POSITIONS.name).removeprefix("file:")
    )
    assert (checkpoint / "offsets" / "0").read_text().count("logOffset") == 2
