"""Test ranking, top-k selection and percentiles for groups that span multiple partitions."""

import random
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.support import collect_records
from vesselflow.operators.ranking import ranked_percentile, top_k_per_group, with_rank

pytestmark = pytest.mark.usefixtures("many_tasks")

_RNG = random.Random(1)
GROUP_SIZES = {"large": 700, "whole_positions": 101, "pair": 2, "single": 1, None: 40}
ROWS = [
    {
        "name": name,
        "id": row_id,
        "value": _RNG.choice([0.0, round(_RNG.expovariate(0.1), 1)]),
    }
    for name, size in GROUP_SIZES.items()
    for row_id in range(size)
]
GROUPS = {name: list(rows) for name, rows in groupby(ROWS, itemgetter("name"))}
EXPECTED_RANKS = {
    (name, row["id"]): rank
    for name, rows in GROUPS.items()
    for rank, row in enumerate(
        sorted(rows, key=lambda row: (-row["value"], row["id"])), start=1
    )
}


@pytest.fixture
def rows(spark):
    return spark.createDataFrame(pa.Table.from_pylist(ROWS))


def test_ranks_are_consecutive_across_partitions(rows):
    ranked_rows = collect_records(with_rank(rows, ["name"], [F.desc("value"), "id"]))
    assert {
        (row["name"], row["id"]): row["rank"] for row in ranked_rows
    } == EXPECTED_RANKS
    assert {(row["name"], row["group_size"]) for row in ranked_rows} == set(
        GROUP_SIZES.items()
    )


def test_top_k_matches_first_k_rows_of_full_ranking(rows):
    top_rows = collect_records(
        top_k_per_group(rows, ["name"], [F.desc("value"), "id"], 3, ["id"], "place")
    )
    expected = {key: rank for key, rank in EXPECTED_RANKS.items() if rank <= 3}
    assert {(row["name"], row["id"]): row["place"] for row in top_rows} == expected


def test_percentiles_are_exact(rows):
    fractions = [0, 0.5, 0.9, 0.985, 0.99, 1]
    percentiles = F.array(
        *(ranked_percentile("value", fraction) for fraction in fractions)
    )
    actual = (
        with_rank(rows, ["name"], ["value", "id"])
        .groupBy("name")
        .agg(percentiles)
        .collect()
    )
    assert len(actual) == len(GROUPS)
    for name, values in actual:
        assert values == pytest.approx(
            np.quantile([row["value"] for row in GROUPS[name]], fractions)
        )
