"""Test the physical plan properties that determine performance at scale."""

import re

import pytest

from tests.support import get_test_data_dir
from vesselflow.operators import hexagons, ports, tracks, traffic
from vesselflow.queries import fleet, profile
from vesselflow.queries import ports as port_queries
from vesselflow.queries import tracks as track_queries
from vesselflow.queries import traffic as traffic_queries
from vesselflow.session import session_settings
from vesselflow.sources.recording import Recording
from vesselflow.sources.replay import backlog_and_newest, to_raw_messages
from vesselflow.storage.definitions import ACCEPTED
from vesselflow.storage.table import Table
from vesselflow.streaming.gate import QualityGate

# HotSpot interprets methods above this bytecode size instead of JIT-compiling them.
JIT_LIMIT_BYTES = 8000


@pytest.fixture
def data_dir():
    """Use a feed larger than the port catalogue, as in production; join build-side selection depends on this."""
    return get_test_data_dir("sf0.1")


@pytest.fixture
def explained(capsys):
    def capture_plan(df, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def recording(spark, data_dir):
    return Recording(spark, data_dir)


def test_deduplication_and_trajectories_share_one_scan_shuffle_and_sort(
    recording, explained
):
    plan = explained(tracks.trajectories(recording.positions()))
    assert [
        plan.count(operator) for operator in ("FileScan", "Exchange", "Sort [")
    ] == [1, 1, 1]


def test_scan_prunes_columns_and_pushes_down_range_filters(recording, explained):
    plan = explained(tracks.trajectories(recording.positions()), "formatted")
    columns = re.findall(r"(\w+):", re.search(r"ReadSchema: struct<(.*)>", plan)[1])
    assert columns == ["mmsi", "event_time", "lat", "lon", "sog", "cog", "batch_no"]
    assert "LessThan(cog,360.0)" in re.search(r"PushedFilters: .*", plan)[0]


def test_presence_and_traffic_shuffle_by_mmsi_only_once(recording, explained):
    positions_df = recording.positions()
    for product_df in (
        ports.presence(positions_df, recording.port_sites),
        traffic.cell_hour_traffic(positions_df),
    ):
        assert (
            len(re.findall(r"Exchange hashpartitioning\(.*mmsi", explained(product_df)))
            == 1
        )


def test_nearest_port_uses_broadcast_join_without_shuffling_points(
    spark, data_dir, explained
):
    plan = explained(track_queries.trajectory_nearest_port(spark, data_dir))
    assert "BroadcastHashJoin" in plan
    assert "hashpartitioning" not in plan


def test_quality_gate_merge_uses_two_scans_one_shuffle_and_no_join(
    spark, lake, explained, monkeypatch
):
    raw_df = to_raw_messages(Recording(spark, get_test_data_dir("sf0.001")).messages)
    plans = []
    original_write_run = Table.write_run

    def write_run_spy(table, df, *args):
        if table.spec == ACCEPTED:
            plans.append(explained(df))
        original_write_run(table, df, *args)

    monkeypatch.setattr(Table, "write_run", write_run_spy)
    for run_no, messages_df in enumerate(backlog_and_newest(raw_df)):
        QualityGate(lake).admit(messages_df, run_no)
    assert [
        plans[1].count(operator) for operator in ("FileScan", "Exchange", "Join")
    ] == [2, 1, 0]


def test_h3_codegen_methods_stay_below_jit_limit(spark, recording, explained):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        generated_code = explained(
            hexagons.hourly_traffic(recording.positions(), recording.port_sites),
            "codegen",
        )
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", generated_code)))
        < JIT_LIMIT_BYTES
    )


@pytest.mark.parametrize(
    "query",
    [
        fleet.top_vessel_types,
        track_queries.top_distance_vessels,
        traffic_queries.top_cells_ports,
    ],
    ids=lambda query: query.__name__,
)
def test_top_k_queries_avoid_global_sort(spark, data_dir, explained, query):
    plan = explained(query(spark, data_dir))
    assert "TakeOrderedAndProject" in plan
    assert "rangepartitioning" not in plan


@pytest.mark.parametrize(
    "query",
    [
        profile.activity_span,
        track_queries.signal_gaps,
        track_queries.track_speed_gate,
        track_queries.trajectory_nearest_port,
        port_queries.port_calls,
        port_queries.port_to_port_flows,
        traffic_queries.ports_near_cells,
        traffic_queries.sector_day_lookup,
    ],
    ids=lambda query: query.__name__,
)
def test_queries_use_only_equi_joins_and_no_python_udfs(
    spark, data_dir, explained, query
):
    assert not re.search(
        "Cartesian|NestedLoop|Python|InArrow|InPandas",
        explained(query(spark, data_dir)),
    )
