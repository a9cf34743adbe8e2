"""Tests for the speed gate against a sequential reference, and for port call and signal gap boundaries."""

from itertools import groupby, pairwise
from operator import itemgetter

import pytest

from tests.feeds import ALPHA, at, create_messages_df, make_message, sites
from tests.support import (
    great_circle_km,
    collect_records,
    run_duckdb_query,
    collect_sorted_tuples,
)
from vesselflow.operators import ports, tracks
from vesselflow.operators.positions import accepted_positions
from vesselflow.queries.shared_sql import POSITIONS
from vesselflow.queries.tracks import track_speed_gate

vessel_day_key = itemgetter("event_day", "mmsi")


def distance_between_km(start: dict, end: dict) -> float:
    return great_circle_km(start["lat"], start["lon"], end["lat"], end["lon"])


def walk(track: list[dict]) -> list[float]:
    gated_track = track[:1]
    for position in track[1:]:
        hours = (
            position["event_time"] - gated_track[-1]["event_time"]
        ).total_seconds() / 3600
        if distance_between_km(gated_track[-1], position) <= 60 * 1.852 * hours:
            gated_track.append(position)
    raw_km, gated_km = (
        sum(distance_between_km(*pair) for pair in pairwise(path))
        for path in (track, gated_track)
    )
    return [len(track), len(gated_track), raw_km, gated_km]


def test_speed_gate_matches_sequential_reference(spark, odd_dir, data_dir):
    for recording_dir in (odd_dir, data_dir):
        positions = run_duckdb_query(
            f"WITH {POSITIONS} FROM positions ORDER BY event_day, mmsi, event_time",
            recording_dir,
        )
        expected = {
            key: walk(list(track))
            for key, track in groupby(collect_records(positions), vessel_day_key)
        }
        actual = collect_records(track_speed_gate(spark, recording_dir))
        assert sorted(map(vessel_day_key, actual)) == sorted(expected)
        assert any(row["n_kept"] < row["n_positions"] for row in actual)
        for row in actual:
            metrics = [
                row[name] for name in ("n_positions", "n_kept", "raw_km", "gated_km")
            ]
            assert metrics == pytest.approx(
                expected[vessel_day_key(row)], abs=1e-6, rel=1e-7
            )


def test_port_call_spans_midnight_and_six_hour_gap_but_splits_on_longer_gap_or_departure(
    spark,
):
    in_port_times = [at(1, 20), at(2, 2), at(2, 8, 1), at(2, 9), at(2, 11)]
    rows = [make_message(ALPHA, ts, lat=40.01, lon=-69.85) for ts in in_port_times]
    messages_df = create_messages_df(
        spark, [*rows, make_message(ALPHA, at(2, 10), lat=10.0)]
    )
    calls_df = ports.detect_port_calls(accepted_positions(messages_df), sites(spark))
    assert collect_sorted_tuples(calls_df, "first_time", "n_positions") == [
        (in_port_times[0], 2),
        (in_port_times[2], 2),
        (in_port_times[4], 1),
    ]


def test_signal_gap_counts_only_rejected_messages_strictly_within_bounds(spark):
    valid_rows = [make_message(ALPHA, ts) for ts in (at(1, 0), at(1, 6), at(4, 6))]
    rejected_times = [at(1, 3), at(1, 6), at(2), at(2), at(4, 6)]
    rejected_rows = [make_message(ALPHA, ts, cog=360.0) for ts in rejected_times]
    messages_df = create_messages_df(spark, valid_rows + rejected_rows)
    gaps_df = tracks.signal_gaps(accepted_positions(messages_df), messages_df)
    assert collect_sorted_tuples(gaps_df, "gap_start", "gap_hours", "n_rejected") == [
        (at(1, 6), 72.0, 2)
    ]
