"""Grid traffic aggregations: counts per cell, busiest cells, traffic zones and sector lookups.

Distinct vessels are always counted in two stages, first per cell and vessel and then per cell,
which is also how Spark plans ``count_distinct``. This spreads a skewed cell across all tasks.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vesselflow.functions import grid, rules
from vesselflow.functions.clock import utc_day, utc_hour
from vesselflow.functions.grid import CELL_COLUMNS, CELLS_PER_DEGREE, SQUARE_COLUMNS
from vesselflow.operators.components import connected_components
from vesselflow.operators.proximity import join_sites_within_radius
from vesselflow.operators.ranking import top_k_rows
from vesselflow.operators.skew import broadcast_if_small, coalesce_for_sketch
from vesselflow.session import materialize

ZOOM_LEVELS = (2, 16, 128)

# Each HyperLogLog sketch has 2 ** 14 registers: at most 8 KiB, with a standard error of 0.8%.
SKETCH_PRECISION = 14
WEEK_DAYS = 7

# The cell itself, which connects columns -180 and 180, and its four neighbours later in row-major order.
_FORWARD_NEIGHBOUR_OFFSETS = [(0, 0), (0, 1), (1, -1), (1, 0), (1, 1)]


def traffic_by(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count rows and distinct vessels per grouping key."""
    return df.groupBy(*keys).agg(
        F.count("*").alias("n_positions"), F.count_distinct("mmsi").alias("n_vessels")
    )


def geolocated_messages(messages: DataFrame) -> DataFrame:
    """Filter to messages with valid coordinates and add their grid cell."""
    return messages.filter(rules.has_valid_coordinates()).withColumns(grid.cell())


def with_day_and_cell(messages: DataFrame) -> DataFrame:
    """Add the UTC day and grid cell to every message, using null where either cannot be derived."""
    return messages.withColumns({**_cell_or_null(), "event_day": utc_day()})


def _cell_or_null() -> dict[str, Column]:
    return {
        name: F.when(rules.has_valid_coordinates(), index)
        for name, index in grid.cell().items()
    }


def messages_per_cell(messages: DataFrame) -> DataFrame:
    return (
        geolocated_messages(messages)
        .groupBy(*CELL_COLUMNS)
        .agg(F.count("*").alias("n_positions"))
    )


def cell_hour_traffic(positions: DataFrame) -> DataFrame:
    """Build the traffic matrix: position and distinct vessel counts per day, hour and cell."""
    binned_positions = positions.withColumns({"event_hour": utc_hour(), **grid.cell()})
    return traffic_by(binned_positions, ["event_day", "event_hour", *CELL_COLUMNS])


def traffic_by_zoom_level(
    positions: DataFrame, levels: Sequence[int] = ZOOM_LEVELS
) -> DataFrame:
    """Aggregate cell traffic at each zoom level (cells per degree), per day and overall (null day)."""
    zoomed = positions.withColumn("cells_per_degree", F.explode(F.lit(list(levels))))
    per_degree = F.col("cells_per_degree")
    cells = zoomed.withColumns(
        {
            "cell_row": grid.grid_index("lat", per_degree),
            "cell_col": grid.grid_index("lon", per_degree),
        }
    )
    keys = ["cells_per_degree", "event_day", *CELL_COLUMNS]
    cell_vessel_counts = cells.groupBy(*keys, "mmsi").agg(F.count("*").alias("n"))
    return (
        cell_vessel_counts.withColumn(
            "event_day", F.explode(F.array("event_day", F.lit(None)))
        )
        .groupBy(*keys)
        .agg(
            F.sum("n").alias("n_positions"), F.count_distinct("mmsi").alias("n_vessels")
        )
    )


def equal_area_traffic(positions: DataFrame) -> DataFrame:
    """Aggregate traffic on an equal-area grid, whose cell width in degrees grows with latitude."""
    cells = (
        positions.withColumn("cell_row", grid.grid_index("lat", CELLS_PER_DEGREE))
        .withColumn("n_cols", grid.equal_area_column_count(F.col("cell_row")))
        .withColumn(
            "cell_col", grid.equal_area_column_index(F.col("lon"), F.col("n_cols"))
        )
    )
    vessel_hours = cells.groupBy(
        *CELL_COLUMNS, "n_cols", "mmsi", "event_day", utc_hour()
    ).count()
    return vessel_hours.groupBy(*CELL_COLUMNS, "n_cols").agg(
        F.sum("count").alias("n_positions"),
        F.count_distinct("mmsi").alias("n_vessels"),
        F.count("*").alias("n_vessel_hours"),
    )


def busiest_cells_with_ports(
    messages: DataFrame, sites: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top ``k`` cells by message count, left-joined to the port sites in the same cell."""
    top_cells = top_k_rows(
        messages_per_cell(messages),
        [F.desc("n_positions"), *CELL_COLUMNS],
        k,
        "cell_rank",
    )
    ports = sites.withColumns(grid.cell("port_lat", "port_lon"))
    return top_cells.join(ports, list(CELL_COLUMNS), "left").select(
        *top_cells.columns, "port.*"
    )


def cells_near_ports(
    messages: DataFrame, sites: DataFrame, radius_km: float = 5.0
) -> DataFrame:
    """Join each cell with traffic to the ports within ``radius_km`` of its centre."""
    cells = messages_per_cell(messages).withColumns(grid.cell_centre())
    return (
        join_sites_within_radius(cells, "centre_lat", "centre_lon", sites, radius_km)
        .groupBy(*CELL_COLUMNS, "port", "n_positions")
        .agg(F.min("distance_km").alias("distance_km"))
        .select(*CELL_COLUMNS, "port.*", "n_positions", "distance_km")
    )


def heavy_hitter_cells(messages: DataFrame, min_share: float = 0.004) -> DataFrame:
    """Find cells with roughly ``min_share`` or more of all messages, using one frequent-items sketch.

    The sketch tracks 40 / ``min_share`` cells regardless of input size, which bounds the error of
    each estimate to ``min_share`` / 10 of the total count.
    """
    k = math.ceil(2 / min_share)
    max_tracked = math.ceil(40 / min_share)
    sketch = F.call_function(
        "approx_top_k",
        grid.encode_grid_key(*CELL_COLUMNS),
        F.lit(k),
        F.lit(max_tracked),
    )
    estimates = coalesce_for_sketch(geolocated_messages(messages)).agg(
        sketch.alias("top"), F.count("*").alias("n_total")
    )
    return (
        estimates.select(F.inline("top"), "n_total")
        .filter(F.col("count") >= min_share * F.col("n_total"))
        .select(
            *grid.decode_grid_key(F.col("item")),
            F.col("count").alias("approx_positions"),
            "n_total",
        )
    )


def cluster_traffic_zones(positions: DataFrame, min_vessels: int = 2) -> DataFrame:
    """Cluster adjacent cells with at least ``min_vessels`` vessels into zones; return one row per such cell."""
    cell_vessel_counts = materialize(
        positions.withColumns(grid.cell())
        .groupBy(*CELL_COLUMNS, "mmsi")
        .agg(F.count("*").alias("n"))
    )

    def encode_node_id(
        row_offset: Column | int = 0, col_offset: Column | int = 0
    ) -> Column:
        wrapped_col = grid.wrap_column(F.col("cell_col") + col_offset, CELLS_PER_DEGREE)
        return grid.encode_grid_key(F.col("cell_row") + row_offset, wrapped_col)

    dense_cells = materialize(
        cell_vessel_counts.groupBy(*CELL_COLUMNS)
        .agg(F.sum("n").alias("n_positions"), F.count("*").alias("n_vessels"))
        .filter(F.col("n_vessels") >= min_vessels)
        .select(*CELL_COLUMNS, "n_positions", encode_node_id().alias("node"))
    )
    edges = (
        dense_cells.select("*", grid.explode_offsets(_FORWARD_NEIGHBOUR_OFFSETS))
        .select(
            F.col("node").alias("a"),
            encode_node_id(F.col("row_step"), F.col("col_step")).alias("b"),
        )
        .join(dense_cells.select(F.col("node").alias("b")), "b", "semi")
    )
    cells = dense_cells.join(connected_components(edges), "node")
    zone_sizes = cells.groupBy("component").agg(
        F.min(grid.encode_grid_key(*CELL_COLUMNS)).alias("lowest"),
        F.count("*").alias("zone_cells"),
    )
    zone_vessels = (
        cell_vessel_counts.join(
            cells.select(*CELL_COLUMNS, "component"), list(CELL_COLUMNS)
        )
        .groupBy("component")
        .agg(F.count_distinct("mmsi").alias("zone_vessels"))
    )
    return cells.join(
        broadcast_if_small(zone_sizes.join(zone_vessels, "component")), "component"
    ).select(
        *CELL_COLUMNS,
        "n_positions",
        *grid.decode_grid_key(F.col("lowest"), prefix="zone_"),
        "zone_cells",
        "zone_vessels",
    )


def answer_sector_requests(requests: DataFrame, messages: DataFrame) -> DataFrame:
    """Look up traffic statistics for each request by its day and the cell containing its point."""
    sector_key = ["event_day", *CELL_COLUMNS]
    keyed_requests = requests.withColumns(
        {**_cell_or_null(), "event_day": F.col("wanted_day")}
    )
    # Spark pushes the semi-join below this aggregation when the requests are small enough to
    # broadcast; otherwise a skewed sector is already aggregated to a single row before the join.
    sector_stats = (
        geolocated_messages(messages)
        .withColumn("event_day", utc_day())
        .groupBy(*sector_key)
        .agg(
            F.count("*").alias("n_positions"),
            F.count_distinct("mmsi").alias("n_vessels"),
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
        )
        .join(keyed_requests.select(*sector_key).distinct(), sector_key, "semi")
    )
    return (
        keyed_requests.join(broadcast_if_small(sector_stats), sector_key, "left")
        .select(
            "request_id",
            *CELL_COLUMNS,
            "n_positions",
            "n_vessels",
            "first_time",
            "last_time",
        )
        .fillna(0, ["n_positions", "n_vessels"])
    )


def vessel_sketches(valid_messages: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of distinct vessels per day and one-degree square."""
    sketch = F.hll_sketch_agg("mmsi", SKETCH_PRECISION).alias("vessel_sketch")
    return (
        valid_messages.withColumns(grid.square_indices())
        .groupBy("event_day", *SQUARE_COLUMNS)
        .agg(sketch)
    )


def weekly_vessels(sketches: DataFrame) -> DataFrame:
    """Estimate distinct vessels per square for each day and its trailing seven-day window."""
    week_window = (
        Window.partitionBy(*SQUARE_COLUMNS)
        .orderBy(F.unix_date("event_day"))
        .rangeBetween(1 - WEEK_DAYS, 0)
    )
    return sketches.select(
        "event_day",
        *SQUARE_COLUMNS,
        F.hll_sketch_estimate("vessel_sketch").alias("day_vessels"),
        F.hll_sketch_estimate(F.hll_union_agg("vessel_sketch").over(week_window)).alias(
            "week_vessels"
        ),
        F.count("*").over(week_window).cast("int").alias("active_days"),
    )
