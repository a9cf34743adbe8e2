"""Test sketches and approximate percentiles against exact counts."""

from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest

from tests.feeds import NAN, make_message, write_recording
from tests.support import (
    get_test_data_dir,
    collect_records,
    run_duckdb_query,
    collect_sorted_tuples,
)
from vesselflow.queries import profile, profile_sql, traffic
from vesselflow.queries.shared_sql import CELL, MESSAGES, VALID_COORDINATES


@pytest.fixture(params=["odd", "recorded"])
def folder(request, odd_dir):
    return odd_dir if request.param == "odd" else get_test_data_dir("sf0.1")


def test_approx_vessels_per_day_is_within_tolerance(spark, folder):
    exact_counts = dict(
        collect_sorted_tuples(
            run_duckdb_query(profile_sql.DAILY_SUMMARY, folder),
            "event_day",
            "n_vessels",
        )
    )
    exact_counts.pop(None, None)
    estimates = profile.vessels_per_day_approx(spark, folder).collect()
    assert {row.event_day: row.exact_vessels for row in estimates} == exact_counts
    for row in estimates:
        assert row.approx_vessels == pytest.approx(row.exact_vessels, rel=0.05, abs=2)
        assert row.relative_error == pytest.approx(
            row.approx_vessels / row.exact_vessels - 1
        )


def test_size_percentiles_are_observed_values_within_rank_tolerance(spark, folder):
    percentiles = profile.size_percentiles_approx(spark, folder).collect()
    assert len(percentiles) == 12
    sizes = run_duckdb_query(
        "SELECT length_m, width_m, draft_m FROM ais_messages", folder
    )
    for name, pct, value, n_values in percentiles:
        values = sizes[name].to_numpy()
        values = values[np.isfinite(values)]
        target_rank = pct / 100 * len(values)
        tolerance = 0.001 * len(values) + 1
        assert n_values == len(values)
        assert value in values
        assert (
            np.sum(values < value) + 1 - tolerance
            <= target_rank
            <= np.sum(values <= value) + tolerance
        )


def test_size_percentiles_without_values_are_null(spark, tmp_path):
    percentiles_df = profile.size_percentiles_approx(
        spark, write_recording(tmp_path, [make_message(draft_m=NAN)])
    )
    assert (
        collect_sorted_tuples(
            percentiles_df.filter("column_name = 'draft_m'"), "approx_value", "n_values"
        )
        == [(None, 0)] * 4
    )


def test_busy_cells_include_all_heavy_hitters_and_exclude_infrequent_cells(
    spark, folder
):
    cells = run_duckdb_query(
        f"SELECT {CELL}, count(*) AS n FROM ais_messages WHERE {VALID_COORDINATES} GROUP BY ALL",
        folder,
    )
    exact_counts = {
        (row, col): n
        for row, col, n in collect_sorted_tuples(cells, "cell_row", "cell_col", "n")
    }
    total = sum(exact_counts.values())
    estimates = {
        row[:2]: row for row in traffic.busy_cells_approx(spark, folder).collect()
    }
    assert {cell for cell, n in exact_counts.items() if n >= 0.005 * total} <= set(
        estimates
    )
    for cell, row in estimates.items():
        assert exact_counts[cell] >= 0.003 * total
        assert abs(row.approx_positions - exact_counts[cell]) <= 0.001 * total
        assert row.n_total == total


def test_rolling_weekly_window_counts_distinct_vessels(spark, folder):
    visits_sql = f"""WITH {MESSAGES}
        SELECT DISTINCT event_day, floor(lat), floor(lon), mmsi FROM messages WHERE is_valid"""
    vessels_by_day_cell = defaultdict(set)
    for day, lat, lon, mmsi in (
        row.values() for row in collect_records(run_duckdb_query(visits_sql, folder))
    ):
        vessels_by_day_cell[day, lat, lon].add(mmsi)
    estimates = traffic.rolling_vessels_approx(spark, folder).collect()
    assert sorted(row[:3] for row in estimates) == sorted(vessels_by_day_cell)
    for day, lat, lon, day_vessels, week_vessels, active_days in estimates:
        daily_vessel_sets = [
            ids
            for days_ago in range(7)
            if (
                ids := vessels_by_day_cell.get(
                    (day - timedelta(days=days_ago), lat, lon)
                )
            )
        ]
        assert active_days == len(daily_vessel_sets)
        assert day_vessels == pytest.approx(len(daily_vessel_sets[0]), rel=0.05)
        assert week_vessels == pytest.approx(
            len(set().union(*daily_vessel_sets)), rel=0.05
        )
