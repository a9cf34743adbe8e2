"""Exact radius and nearest-neighbour port searches, implemented as equi-joins on spatial grids."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vesselflow.functions.geo import (
    EARTH_RADIUS_KM,
    KM_PER_DEGREE,
    haversine_km,
    unit_vector,
)
from vesselflow.operators.skew import broadcast_if_small
from vesselflow.session import materialize

# Edge lengths in degrees of the nested tiles used by the nearest-site search, from coarse to fine.
SEARCH_TILE_SIZES = (45.0, 45.0 / 8, 45.0 / 64)

# Floating-point tolerance when pruning by a distance bound: one micrometre.
TOLERANCE_KM = 1e-9


def join_sites_within_radius(
    points: DataFrame, lat: str, lon: str, sites: DataFrame, radius_km: float
) -> DataFrame:
    """Join each point to every port site within ``radius_km``, adding ``distance_km``.

    The join key is a cube in a 3D grid with edges twice the radius. A site's search sphere
    intersects at most eight cubes, including at the poles and across the antimeridian.
    """
    scaled_radius = (radius_km + TOLERANCE_KM) / EARTH_RADIUS_KM

    def cube_index(coordinate: Column) -> Column:
        return F.floor(coordinate / (2 * scaled_radius))

    for axis, coordinate in unit_vector("port_lat", "port_lon").items():
        cube_range = F.sequence(
            cube_index(coordinate - scaled_radius),
            cube_index(coordinate + scaled_radius),
        )
        sites = sites.withColumn(f"cube_{axis}", F.explode(cube_range))
    join_keys = {
        f"cube_{axis}": cube_index(coordinate)
        for axis, coordinate in unit_vector(lat, lon).items()
    }
    return (
        points.withColumns(join_keys)
        .join(sites, list(join_keys))
        .drop(*join_keys)
        .withColumn("distance_km", haversine_km(lat, lon, "port_lat", "port_lon"))
        .filter(F.col("distance_km") <= radius_km)
    )


def with_nearest_port(
    points: DataFrame, lat: str, lon: str, sites: DataFrame
) -> DataFrame:
    """Add the nearest ``port`` and its ``distance_km`` to every point, with no distance limit.

    A site can be nearest to a point in a tile only if its distance to the tile's centre exceeds the
    minimum by at most the tile's diameter. Pruning by this bound on successively smaller non-empty
    tiles leaves only a few candidates per point.
    """

    def tile_index(point_lat: Column, point_lon: Column, size: float) -> Column:
        row = F.floor((point_lat + 90) / size)
        col = F.floor((point_lon + 180) / size)
        return F.struct(row.alias("row"), col.alias("col"))

    def tile_centre(size: float) -> tuple[Column, Column]:
        return (F.col("tile.row") + 0.5) * size - 90, (
            F.col("tile.col") + 0.5
        ) * size - 180

    points = materialize(points)
    tiled_points = points.withColumn(
        "tile", tile_index(F.col(lat), F.col(lon), SEARCH_TILE_SIZES[-1])
    )
    occupied_tiles = tiled_points.select("tile").distinct()
    n_rows, n_cols = (int(span / SEARCH_TILE_SIZES[0]) + 1 for span in (180, 360))
    root_tiles_sql = ", ".join(
        f"named_struct('row', {r}L, 'col', {c}L)"
        for r in range(n_rows)
        for c in range(n_cols)
    )
    candidates = sites.distinct().withColumn(
        "tile", F.explode(F.expr(f"array({root_tiles_sql})"))
    )
    for parent_size, size in zip(
        (SEARCH_TILE_SIZES[0], *SEARCH_TILE_SIZES), SEARCH_TILE_SIZES
    ):
        leaf_centre = tile_centre(SEARCH_TILE_SIZES[-1])
        tiles = occupied_tiles.select(
            tile_index(*leaf_centre, parent_size).alias("parent"),
            tile_index(*leaf_centre, size).alias("tile"),
        ).distinct()
        diameter_km = math.sqrt(2) * size * KM_PER_DEGREE
        candidates = (
            tiles.join(candidates.withColumnRenamed("tile", "parent"), "parent")
            .withColumn("km", haversine_km(*tile_centre(size), "port_lat", "port_lon"))
            .withColumn("least_km", F.min("km").over(Window.partitionBy("tile")))
            .filter(F.col("km") <= F.col("least_km") + diameter_km)
            .select("tile", *sites.columns)
        )
    sites_per_tile = candidates.groupBy("tile").agg(
        F.collect_list(F.struct(*sites.columns)).alias("sites")
    )

    def to_distance_struct(site: Column) -> Column:
        distance_km = haversine_km(lat, lon, site["port_lat"], site["port_lon"])
        return F.struct(distance_km.alias("distance_km"), site["port"].alias("port"))

    return (
        tiled_points.join(broadcast_if_small(sites_per_tile), "tile", "left")
        .withColumn("nearest", F.array_min(F.transform("sites", to_distance_struct)))
        .select(*points.columns, "nearest.port", "nearest.distance_km")
    )
