"""Traffic and port presence on the H3 grid, with cell IDs compatible with mapping tools."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vesselflow.functions import rules
from vesselflow.functions.clock import utc_hour
from vesselflow.functions.hexgrid import (
    hex_id_to_string,
    with_hex_cell,
    with_hex_centre,
    with_hex_ring,
)
from vesselflow.operators.ports import daily_presence
from vesselflow.operators.profile import single_day_visitors, visitors_per_cell
from vesselflow.operators.ranking import top_k_rows
from vesselflow.session import materialize, run_concurrently

# Cell areas are about 0.74 sq km for traffic (fine) and 5.2 sq km for ports (coarse).
TRAFFIC_RESOLUTION = 8
PORT_RESOLUTION = 7

# Cell centres are rounded to this many steps per degree, a precision of about one centimetre.
CENTRE_STEPS_PER_DEGREE = 1e7


def with_traffic_cell(df: DataFrame) -> DataFrame:
    """Add ``h3_cell`` at traffic resolution. ``lat`` and ``lon`` must be valid coordinates."""
    return with_hex_cell(df, "lat", "lon", TRAFFIC_RESOLUTION, "h3_cell")


def port_rings(sites: DataFrame) -> DataFrame:
    """Return one row per port and coarse cell, covering each site's cell and its neighbours."""
    rings = with_hex_ring(sites, "port_lat", "port_lon", PORT_RESOLUTION, "port_cell")
    return rings.select("port", "port_cell").distinct()


def join_nearby_ports(positions: DataFrame, sites: DataFrame) -> DataFrame:
    """Join each position to every ``port`` with a site in the same or an adjacent coarse cell."""
    cells = with_hex_cell(positions, "lat", "lon", PORT_RESOLUTION, "port_cell")
    return cells.join(port_rings(sites), "port_cell")


def presence(positions: DataFrame, sites: DataFrame) -> DataFrame:
    """Compute daily vessel presence near each port."""
    return daily_presence(join_nearby_ports(positions, sites))


def hourly_traffic(positions: DataFrame, sites: DataFrame) -> DataFrame:
    """Count positions and vessels per hour and fine cell, adding the cell centre and nearby ports.

    As in ``presence``, ports are matched on each position's coarse cell. A fine cell overlaps at
    most two coarse cells, so the minimum and maximum coarse cell IDs cover all of its positions.
    """
    traffic, port_lookup = run_concurrently(
        positions.sparkSession,
        partial(_aggregate_by_cell_hour, positions),
        partial(_ports_by_cell, sites),
    )
    for join_key in ("low", "high"):
        traffic = traffic.join(
            port_lookup.toDF(join_key, f"{join_key}_ports"), join_key, "left"
        )
    low_ports, high_ports = (
        F.coalesce(f"{join_key}_ports", F.array()) for join_key in ("low", "high")
    )
    return traffic.select(
        "event_day",
        "event_hour",
        hex_id_to_string("h3_cell"),
        *(
            (
                F.rint(F.col(name) * CENTRE_STEPS_PER_DEGREE) / CENTRE_STEPS_PER_DEGREE
            ).alias(name)
            for name in ("centre_lat", "centre_lon")
        ),
        "n_positions",
        "n_vessels",
        F.when(F.col("low") == F.col("high"), low_ports)
        .otherwise(F.sort_array(F.array_union(low_ports, high_ports)))
        .alias("ports"),
    )


def busiest_cells_with_ports(
    messages: DataFrame, sites: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top ``k`` fine cells by raw message count, joined to any port sites they contain."""
    counts = (
        _geolocated_messages(messages)
        .groupBy("h3_cell")
        .agg(F.count("*").alias("n_positions"))
    )
    top_cells = top_k_rows(counts, [F.desc("n_positions"), "h3_cell"], k, "cell_rank")
    ports = with_hex_cell(sites, "port_lat", "port_lon", TRAFFIC_RESOLUTION, "h3_cell")
    joined_df = top_cells.join(ports, "h3_cell", "left")
    return joined_df.select(
        "cell_rank", hex_id_to_string("h3_cell"), "n_positions", "port.*"
    )


def single_day_visitor_cells(messages: DataFrame) -> DataFrame:
    """Aggregate messages by fine cell for transmitters seen on only one day."""
    counts = visitors_per_cell(
        _geolocated_messages(messages), ["h3_cell"], single_day_visitors(messages)
    )
    return counts.withColumn("h3_cell", hex_id_to_string("h3_cell"))


def _aggregate_by_cell_hour(positions: DataFrame) -> DataFrame:
    cells = with_hex_cell(
        with_traffic_cell(positions), "lat", "lon", PORT_RESOLUTION, "port_cell"
    )
    traffic = cells.groupBy("event_day", utc_hour().alias("event_hour"), "h3_cell").agg(
        F.count("*").alias("n_positions"),
        F.count_distinct("mmsi").alias("n_vessels"),
        F.min("port_cell").alias("low"),
        F.max("port_cell").alias("high"),
        F.min("lat").alias("lat"),
        F.min_by("lon", "lat").alias("lon"),
    )
    return with_hex_centre(traffic, "lat", "lon", TRAFFIC_RESOLUTION)


def _ports_by_cell(sites: DataFrame) -> DataFrame:
    return materialize(
        port_rings(sites).groupBy("port_cell").agg(F.sort_array(F.collect_set("port")))
    )


def _geolocated_messages(messages: DataFrame) -> DataFrame:
    return with_traffic_cell(messages.filter(rules.has_valid_coordinates()))
