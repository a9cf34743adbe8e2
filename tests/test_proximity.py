"""Test distance searches against brute-force results, including at the poles and across the antimeridian."""

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.support import great_circle_km, collect_records
from vesselflow.operators.proximity import with_nearest_port, join_sites_within_radius
from vesselflow.operators.spans import max_pairwise_distances

EDGE_CASE_POINTS = [
    (90.0, 0.0),
    (-90.0, 45.0),
    (0.0, 180.0),
    (0.0, -180.0),
    (45.0, 45.0),
    (0.0, 0.0),
]


def generate_random_points(seed: int, n_per_region: int) -> list[tuple[float, float]]:
    """Generate random points in three regions: worldwide, near the North Pole, and around the antimeridian."""
    rng = random.Random(seed)
    return [
        point
        for _ in range(n_per_region)
        for point in (
            (rng.uniform(-90, 90), rng.uniform(-180, 180)),
            (rng.uniform(89.9, 90), rng.uniform(-180, 180)),
            (rng.uniform(60, 60.1), rng.choice([-1, 1]) * rng.uniform(179.85, 180)),
        )
    ]


POINTS = EDGE_CASE_POINTS + generate_random_points(1, 40)
SITES = generate_random_points(2, 15)
DISTANCES = [[great_circle_km(*point, *site) for site in SITES] for point in POINTS]


def create_indexed_points_df(spark, coordinates, schema):
    return spark.createDataFrame(
        [(index, *point) for index, point in enumerate(coordinates)], schema
    )


@pytest.fixture
def points(spark):
    return create_indexed_points_df(spark, POINTS, "point int, lat double, lon double")


@pytest.fixture
def sites(spark):
    return create_indexed_points_df(
        spark, SITES, "port int, port_lat double, port_lon double"
    )


def test_radius_join_returns_each_matching_pair_once(points, sites):
    actual = (
        join_sites_within_radius(points, "lat", "lon", sites, 5.0)
        .select("point", "port")
        .collect()
    )
    expected = [
        (point_id, port_id)
        for point_id, row in enumerate(DISTANCES)
        for port_id, km in enumerate(row)
        if km <= 5
    ]
    assert sorted(actual) == expected
    assert len(expected) > 100


def test_nearest_port_is_found_at_any_distance(points, sites):
    actual = collect_records(
        with_nearest_port(points, "lat", "lon", sites).orderBy("point")
    )
    assert [row["port"] for row in actual] == [row.index(min(row)) for row in DISTANCES]
    assert [row["distance_km"] for row in actual] == pytest.approx(
        [min(row) for row in DISTANCES]
    )


def test_nearest_port_is_null_when_there_are_no_ports(points, sites):
    actual_df = with_nearest_port(points, "lat", "lon", sites.filter(F.col("port") < 0))
    assert actual_df.select("port", "distance_km").collect() == [(None, None)] * len(
        POINTS
    )


def test_max_pairwise_distance_for_small_and_large_groups(spark):
    rng = random.Random(3)
    groups = {
        "antipodes": [(10.0, 20.0), (-10.0, -160.0)],
        "few": generate_random_points(4, 2),
        "worldwide": generate_random_points(5, 30),
        "harbour": [(rng.gauss(40, 0.01), rng.gauss(-70, 0.01)) for _ in range(120)],
        "meridian": [(lat / 2, 7.0) for lat in range(40)],
        "pole": [(90.0, float(lon)) for lon in range(-170, 170, 10)],
    }
    rows = [
        (name, *point) for name, coordinates in groups.items() for point in coordinates
    ]
    max_distances_df = max_pairwise_distances(
        spark.createDataFrame(rows, "name string, lat double, lon double"), ["name"]
    )
    expected = {
        name: max(great_circle_km(*a, *b) for a, b in combinations(coordinates, 2))
        for name, coordinates in groups.items()
    }
    assert dict(max_distances_df.collect()) == pytest.approx(
        expected, rel=1e-7, abs=1e-6
    )
