"""Vessel activity near ports: presence, port calls, movements and port complexes.

"Near" means in the zone of one of the port's sites or in a neighbouring zone. Expanding the
catalogue to those zones turns the proximity test into an equi-join.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vesselflow.functions import grid
from vesselflow.functions.clock import hours_between
from vesselflow.functions.geo import haversine_km
from vesselflow.functions.grid import ZONE_COLUMNS, ZONES_PER_DEGREE
from vesselflow.operators.components import connected_components
from vesselflow.operators.ranking import ranked_percentile, with_rank
from vesselflow.operators.tracks import (
    MAX_GAP_HOURS,
    VESSEL_DAY_KEY,
    vessel_day_window,
    filter_with_previous,
)
from vesselflow.session import materialize

NEIGHBOURHOOD_OFFSETS = [(row, col) for row in (-1, 0, 1) for col in (-1, 0, 1)]


def site_zones(sites: DataFrame) -> DataFrame:
    """Explode each site into one row per zone in its 3x3 neighbourhood."""
    return (
        sites.withColumns(grid.zone_indices("port_lat", "port_lon"))
        .select("*", grid.explode_offsets(NEIGHBOURHOOD_OFFSETS))
        .select(
            *sites.columns,
            (F.col("zone_row") + F.col("row_step")).alias("zone_row"),
            grid.wrap_column(
                F.col("zone_col") + F.col("col_step"), ZONES_PER_DEGREE
            ).alias("zone_col"),
            ((F.col("row_step") == 0) & (F.col("col_step") == 0)).alias("is_centre"),
        )
        .filter(F.abs("zone_row") <= 90 * ZONES_PER_DEGREE)
    )


def port_zones(sites: DataFrame) -> DataFrame:
    """Return one row per port and zone near any of its sites."""
    return (
        site_zones(sites)
        .groupBy("port", *ZONE_COLUMNS)
        .agg(F.bool_or("is_centre").alias("is_centre"))
    )


def neighbourhoods(sites: DataFrame) -> DataFrame:
    """Return each port's zones, with the number of ports that share each zone."""
    zones = port_zones(sites)
    port_counts = zones.groupBy(*ZONE_COLUMNS).agg(F.count("*").alias("n_ports"))
    return zones.join(port_counts, list(ZONE_COLUMNS)).select(
        "port.*", *ZONE_COLUMNS, "is_centre", "n_ports"
    )


def join_nearby_ports(df: DataFrame, sites: DataFrame) -> DataFrame:
    """Join each row to every nearby ``port``. Also supports streaming DataFrames."""
    zones = port_zones(sites).select("port", *ZONE_COLUMNS)
    return (
        df.withColumns(grid.zone_indices())
        .join(zones, list(ZONE_COLUMNS))
        .drop(*ZONE_COLUMNS)
    )


def daily_presence(port_positions: DataFrame) -> DataFrame:
    """Compute the position count and first and last event times per day, vessel and port."""
    return (
        port_positions.groupBy(*VESSEL_DAY_KEY, "port")
        .agg(
            F.count("*").alias("n_positions"),
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
        )
        .select(*VESSEL_DAY_KEY, "port.*", "n_positions", "first_time", "last_time")
    )


def presence(positions: DataFrame, sites: DataFrame) -> DataFrame:
    """Compute daily vessel presence near each port."""
    return daily_presence(join_nearby_ports(positions, sites))


def detect_port_calls(positions: DataFrame, sites: DataFrame) -> DataFrame:
    """Sessionize a vessel's consecutive positions near a port into calls with start, end and dwell times."""
    exceeds_max_gap = (
        hours_between(F.lag("event_time").over(vessel_day_window()), "event_time")
        > MAX_GAP_HOURS
    )
    # Gaps and islands: a long time gap skips a step number, so consecutive steps form one run.
    sequenced_df = positions.withColumns(
        {
            "stride": F.when(exceeds_max_gap, 2).otherwise(1),
            "closes_day": F.lead("event_time").over(vessel_day_window()).isNull(),
        }
    ).withColumn(
        "step",
        F.sum("stride").over(
            vessel_day_window().rowsBetween(Window.unboundedPreceding, 0)
        ),
    )
    port_window = Window.partitionBy("mmsi", "event_day", "port").orderBy("event_time")
    daily_runs = (
        join_nearby_ports(sequenced_df, sites)
        .withColumn("run", F.col("step") - F.row_number().over(port_window))
        .groupBy(*VESSEL_DAY_KEY, "port", "run")
        .agg(
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
            F.count("*").alias("n_positions"),
            (F.min("step") == 1).alias("opens_day"),
            F.bool_or("closes_day").alias("closes_day"),
        )
    )
    # Only runs at either end of a day can continue across midnight. Every other run gets its
    # own window partition, so each partition has at most two runs per day.
    partition_keys = ["mmsi", "port", "inner_start"]
    run_window = Window.partitionBy(*partition_keys).orderBy("first_time")
    is_continuation = (
        F.col("opens_day")
        & F.lag("closes_day").over(run_window)
        & (
            hours_between(F.lag("last_time").over(run_window), "first_time")
            <= MAX_GAP_HOURS
        )
    )
    return (
        daily_runs.withColumn(
            "inner_start",
            F.when(~F.col("opens_day") & ~F.col("closes_day"), F.col("first_time")),
        )
        .withColumn("starts_call", F.when(is_continuation, 0).otherwise(1))
        .withColumn("call_no", F.sum("starts_call").over(run_window))
        .groupBy(*partition_keys, "call_no")
        .agg(
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            F.sum("n_positions").alias("n_positions"),
        )
        .drop("inner_start", "call_no")
        .withColumn("dwell_hours", hours_between("first_time", "last_time"))
    )


def dwell_summary(port_calls: DataFrame) -> DataFrame:
    """Aggregate calls per port, including the exact median and 90th percentile of dwell time."""
    dwell_times = port_calls.select("port", "dwell_hours", "mmsi", "first_time")
    return (
        with_rank(dwell_times, ["port"], ["dwell_hours", "mmsi", "first_time"])
        .groupBy("port")
        .agg(
            F.count("*").alias("n_calls"),
            F.count_distinct("mmsi").alias("n_vessels"),
            F.sum("dwell_hours").alias("total_hours"),
            ranked_percentile("dwell_hours", 0.5).alias("median_hours"),
            ranked_percentile("dwell_hours", 0.9).alias("p90_hours"),
        )
        .select(
            "port.*", "n_calls", "n_vessels", "total_hours", "median_hours", "p90_hours"
        )
    )


def flows(positions: DataFrame, sites: DataFrame) -> DataFrame:
    """Aggregate port-to-port movements, assigning each position to its closest nearby port."""
    distance = haversine_km("lat", "lon", "port_lat", "port_lon")
    closest_ports = (
        positions.withColumns(grid.zone_indices())
        .join(site_zones(sites), list(ZONE_COLUMNS))
        .groupBy("mmsi", "event_day", "event_time")
        .agg(F.min(F.struct(distance, "port"))["port"].alias("port"))
    )
    return (
        filter_with_previous(
            closest_ports, ["port"], F.col("prev_port") != F.col("port")
        )
        .groupBy(
            F.col("prev_port.port_name").alias("from_port"),
            F.col("prev_port.country").alias("from_country"),
            F.col("port.port_name").alias("to_port"),
            F.col("port.country").alias("to_country"),
        )
        .agg(
            F.count("*").alias("n_moves"),
            F.count_distinct("mmsi").alias("n_vessels"),
            F.avg(hours_between("prev_time", "event_time")).alias("mean_transit_hours"),
        )
    )


def complex_members(sites: DataFrame) -> DataFrame:
    """Label each port with its ``complex``: the minimum port transitively connected by shared zones."""
    zones = materialize(
        port_zones(sites).select("port", grid.encode_grid_key(*ZONE_COLUMNS).alias("b"))
    )
    port_nodes = zones.groupBy("port").agg(F.min("b").alias("node"))
    components = connected_components(
        zones.join(port_nodes, "port").withColumnRenamed("node", "a")
    )
    members = port_nodes.join(components, "node")
    complexes = members.groupBy("component").agg(
        F.min("port").alias("complex"), F.count("*").alias("complex_ports")
    )
    return members.join(complexes, "component").select(
        "port", "complex", "complex_ports"
    )


def vessels_per_complex(positions: DataFrame, sites: DataFrame) -> DataFrame:
    """Count distinct vessels per port and complex. A vessel seen at adjacent ports counts once per complex."""
    members = materialize(complex_members(sites))
    visits = join_nearby_ports(positions, sites).select("port", "mmsi").distinct()
    per_port = visits.groupBy("port").agg(F.count("*").alias("port_vessels"))
    per_complex = (
        visits.join(members, "port", "left")
        .groupBy("complex")
        .agg(F.count_distinct("mmsi").alias("complex_vessels"))
    )
    return (
        members.join(per_port, "port", "left")
        .join(per_complex, "complex", "left")
        .select(
            "port.*",
            F.col("complex.port_name").alias("complex_name"),
            F.col("complex.country").alias("complex_country"),
            "complex_ports",
            F.coalesce("port_vessels", F.lit(0)).alias("port_vessels"),
            F.coalesce("complex_vessels", F.lit(0)).alias("complex_vessels"),
        )
    )
