"""Exact maximum pairwise distance within each group of points, for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vesselflow.functions.geo import KM_PER_DEGREE, haversine_km
from vesselflow.operators.proximity import TOLERANCE_KM
from vesselflow.operators.skew import broadcast_if_small
from vesselflow.session import materialize

# Groups of up to this many points are collected into one row and compared by brute force.
SMALL_GROUP_THRESHOLD = 32

# Each search iteration splits a bounding box into this many bins along each axis.
BOX_SPLITS = 8


def max_pairwise_distances(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the maximum distance between distinct (lat, lon) points per key, as ``max_apart_km``.

    ``points`` is read several times and should be materialized.
    """
    keys = list(keys)
    large_groups = broadcast_if_small(
        points.groupBy(keys)
        .count()
        .filter(F.col("count") > SMALL_GROUP_THRESHOLD)
        .select(keys)
    )

    def max_distance_from(a: Column) -> Column:
        return F.array_max(
            F.transform("spots", lambda b: haversine_km(a.lat, a.lon, b.lat, b.lon))
        )

    small_group_distances = (
        points.join(large_groups, keys, "anti")
        .groupBy(keys)
        .agg(F.collect_list(F.struct("lat", "lon")).alias("spots"))
        .select(
            *keys,
            F.array_max(F.transform("spots", max_distance_from)).alias("max_apart_km"),
        )
    )
    if large_groups.isEmpty():
        return small_group_distances
    return small_group_distances.unionByName(
        _branch_and_bound_distances(points.join(large_groups, keys, "semi"), keys)
    )


def _branch_and_bound_distances(df: DataFrame, keys: list[str]) -> DataFrame:
    """Find the maximum distance per key by branch and bound over successively smaller bounding boxes.

    A pair of boxes remains a candidate only while its upper bound exceeds the best distance found so
    far. Points in no candidate box are pruned, which quickly removes nearly all of a compact group.
    """
    points = materialize(df.select(*keys, "lat", "lon", F.lit("").alias("box")))
    boxes = materialize(_bounding_boxes(points, keys))
    candidate_pairs = boxes.select(
        *keys, F.col("box").alias("a"), F.col("box").alias("b")
    )
    max_distances = boxes.select(*keys, F.lit(0.0).alias("max_apart_km"))
    while not candidate_pairs.isEmpty():
        candidate_box_ids = candidate_pairs.select(
            *keys, F.explode(F.array("a", "b")).alias("box")
        )
        candidate_boxes = broadcast_if_small(
            boxes.join(candidate_box_ids, [*keys, "box"], "semi")
        )
        points = materialize(
            _split_boxes(points.join(candidate_boxes, [*keys, "box"]), keys)
        )
        boxes = materialize(_bounding_boxes(points, keys))
        pairs = _child_pairs(candidate_pairs, boxes, keys)
        lower_bounds = pairs.select(
            *keys, F.col("at_least_km").alias("max_apart_km")
        ).unionByName(max_distances)
        max_distances = materialize(
            lower_bounds.groupBy(keys).agg(F.max("max_apart_km").alias("max_apart_km"))
        )
        can_exceed_max = F.col("at_most_km") > F.col("max_apart_km") + TOLERANCE_KM
        remaining_pairs = pairs.join(broadcast_if_small(max_distances), keys).filter(
            can_exceed_max
        )
        candidate_pairs = materialize(remaining_pairs.select(*keys, "a", "b"))
    return max_distances


def _bounding_boxes(points: DataFrame, keys: list[str]) -> DataFrame:
    """Compute the bounds of each box's points, taking the southernmost as its representative point."""
    return points.groupBy(*keys, "box").agg(
        F.min("lat").alias("south"),
        F.max("lat").alias("north"),
        F.min("lon").alias("west"),
        F.max("lon").alias("east"),
        F.min_by("lon", "lat").alias("witness_lon"),
    )


def _split_boxes(points_with_bounds: DataFrame, keys: list[str]) -> DataFrame:
    """Assign each point to a child box, whose ID is the parent ID followed by two digits."""

    def bin_index(value_col: str, min_col: str, max_col: str) -> Column:
        fraction = F.try_divide(
            F.col(value_col) - F.col(min_col), F.col(max_col) - F.col(min_col)
        )
        return F.least(F.floor(fraction * BOX_SPLITS), F.lit(BOX_SPLITS - 1))

    child_id = F.concat(
        "box", bin_index("lat", "south", "north"), bin_index("lon", "west", "east")
    )
    return points_with_bounds.select(*keys, "lat", "lon", child_id.alias("box"))


def _child_pairs(
    candidate_pairs: DataFrame, boxes: DataFrame, keys: list[str]
) -> DataFrame:
    """Expand candidate pairs into child box pairs, with lower and upper bounds on their maximum distance."""
    south, north, west, east = (
        F.col(name) for name in ("south", "north", "west", "east")
    )
    min_abs_lat = F.greatest(south, -north, F.lit(0.0))
    width = (east - west) * F.cos(F.radians(min_abs_lat))
    geometry = F.struct(
        "box",
        "south",
        "witness_lon",
        ((south + north) / 2).alias("lat"),
        ((west + east) / 2).alias("lon"),
        (F.hypot(north - south, width) / 2 * KM_PER_DEGREE).alias("radius_km"),
    )
    parent_id = F.left("box", F.length("box") - 2)
    pairs = candidate_pairs
    for side, child_alias in (("a", "one"), ("b", "other")):
        pairs = pairs.join(
            boxes.select(*keys, parent_id.alias(side), geometry.alias(child_alias)),
            [*keys, side],
        )
    centre_distance_km = haversine_km("one.lat", "one.lon", "other.lat", "other.lon")
    lower_bound_km = haversine_km(
        "one.south", "one.witness_lon", "other.south", "other.witness_lon"
    )
    return pairs.filter(F.col("one.box") <= F.col("other.box")).select(
        *keys,
        F.col("one.box").alias("a"),
        F.col("other.box").alias("b"),
        lower_bound_km.alias("at_least_km"),
        (centre_distance_km + F.col("one.radius_km") + F.col("other.radius_km")).alias(
            "at_most_km"
        ),
    )
