"""End-to-end tests for the command-line interface."""

import csv

import pyarrow.parquet as pq
import pytest

from tests.feeds import ALPHA, BRAVO, at, make_csv_line
from vesselflow.cli import main
from vesselflow.plans.evolution import TRAJECTORIES_NM
from vesselflow.streaming.latest import LATEST_POSITIONS

DAILY_FILES = {
    "feed_2023_06_08.zip": [
        make_csv_line(ALPHA, at(8, 1)),
        make_csv_line(ALPHA, at(8, 2)),
        make_csv_line(sog=102.3),
    ],
    "feed_2023_06_09.zip": [
        make_csv_line(ALPHA, at(9, 1)),
        make_csv_line(BRAVO, at(8, 23)),
        make_csv_line(ALPHA, at(8, 2)),
    ],
}


def test_query_by_name(spark, odd_dir, capsys):
    assert main(["query", "profile.feed_overview", odd_dir], spark) == 0
    assert "n_emitters" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        main(["query", "profile.no_such_query", odd_dir], spark)
