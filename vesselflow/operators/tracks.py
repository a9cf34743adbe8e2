"""Vessel tracks: segments between consecutive positions and the metrics derived from them.

Every operator orders positions within a vessel-day and links days using only their first and last
rows, so no single task has to process a vessel's full history.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from vesselflow.functions import rules
from vesselflow.functions.clock import hours_between, utc_day
from vesselflow.functions.geo import KM_PER_NAUTICAL_MILE, haversine_km, knots
from vesselflow.functions.numbers import sum_if
from vesselflow.operators.ranking import top_k_rows
from vesselflow.operators.skew import flooding

VESSEL_DAY_KEY = ("event_day", "mmsi")

# A longer interval between positions counts as a gap in the track and ends a port call.
MAX_GAP_HOURS = 6


def vessel_day_window() -> WindowSpec:
    return Window.partitionBy("mmsi", "event_day").orderBy("event_time")


def _lag_columns(columns: Sequence[str], window: WindowSpec) -> dict[str, Column]:
    prev_columns = {f"prev_{name}": F.lag(name).over(window) for name in columns}
    return {"prev_time": F.lag("event_time").over(window), **prev_columns}


def _segment_km() -> Column:
    return F.coalesce(haversine_km("prev_lat", "prev_lon", "lat", "lon"), F.lit(0.0))


def _segment_knots() -> Column:
    return knots(F.col("segment_km"), hours_between("prev_time", "event_time"))


def _with_day_boundaries(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add lag columns within each vessel-day and flag its first and last rows."""
    return df.select(*VESSEL_DAY_KEY, "event_time", *columns).withColumns(
        {
            **_lag_columns(columns, vessel_day_window()),
            "opens_day": F.lag("event_time").over(vessel_day_window()).isNull(),
            "closes_day": F.lead("event_time").over(vessel_day_window()).isNull(),
        }
    )


def with_previous(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``prev_time`` and ``prev_<column>`` from the vessel's previous row, even across day boundaries."""
    within_day = _with_day_boundaries(df, columns)
    boundaries = within_day.filter(F.col("opens_day") | F.col("closes_day"))
    across_days = boundaries.withColumns(
        _lag_columns(columns, Window.partitionBy("mmsi").orderBy("event_time"))
    )
    combined = within_day.filter(~F.col("opens_day")).unionByName(
        across_days.filter("opens_day")
    )
    return combined.drop("opens_day", "closes_day")


def filter_with_previous(
    df: DataFrame, columns: Sequence[str], condition: Column
) -> DataFrame:
    """Return the ``with_previous`` rows matching a highly selective ``condition``, in one pass over the tracks."""
    is_boundary = F.col("opens_day") | F.col("closes_day")
    # Only a vessel's day-boundary rows share a window partition; all other rows stay partitioned by day.
    boundary_window = Window.partitionBy(
        "mmsi", F.when(~is_boundary, F.col("event_day"))
    ).orderBy("event_time")
    cross_day_lags = {
        name: F.when(F.col("opens_day"), prev_value).otherwise(F.col(name))
        for name, prev_value in _lag_columns(columns, boundary_window).items()
    }
    candidates = _with_day_boundaries(df, columns).filter(is_boundary | condition)
    return (
        candidates.withColumns(cross_day_lags)
        .filter(condition)
        .drop("opens_day", "closes_day")
    )


def with_daily_segments(positions: DataFrame) -> DataFrame:
    """Add ``segment_km``, the distance from the previous position in the vessel-day (0 for the first)."""
    lagged = positions.withColumns(_lag_columns(["lat", "lon"], vessel_day_window()))
    return lagged.withColumn("segment_km", _segment_km())


def with_segments(positions: DataFrame) -> DataFrame:
    """Return each position with the vessel's previous timestamp and the distance and implied speed since."""
    return (
        with_previous(positions, ["lat", "lon"])
        .withColumn("segment_km", _segment_km())
        .withColumn("implied_knots", _segment_knots())
        .select(
            "mmsi",
            "event_time",
            "lat",
            "lon",
            "prev_time",
            "segment_km",
            "implied_knots",
        )
    )


def trajectories(positions: DataFrame, *aggregates: Column) -> DataFrame:
    """Return one row per vessel-day with endpoints, distance, mean reported speed and any extra ``aggregates``."""
    return (
        with_daily_segments(positions)
        .groupBy(*VESSEL_DAY_KEY)
        .agg(
            F.count("*").alias("n_positions"),
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
            F.min_by("lat", "event_time").alias("first_lat"),
            F.min_by("lon", "event_time").alias("first_lon"),
            F.max_by("lat", "event_time").alias("last_lat"),
            F.max_by("lon", "event_time").alias("last_lon"),
            F.sum("segment_km").alias("distance_km"),
            F.avg("sog").alias("mean_sog"),
            *aggregates,
        )
    )


def last_daily_positions(positions: DataFrame) -> DataFrame:
    """Return the last timestamp and position of each vessel-day."""
    return positions.groupBy(*VESSEL_DAY_KEY).agg(
        F.max("event_time").alias("last_time"),
        F.max_by("lat", "event_time").alias("last_lat"),
        F.max_by("lon", "event_time").alias("last_lon"),
    )


def _with_link_km(chunks: DataFrame, order_by: str) -> DataFrame:
    """Add ``link_km``, the distance from the end of the vessel's previous track chunk to the start of this one."""
    vessel_window = Window.partitionBy("mmsi").orderBy(order_by)
    lagged = chunks.withColumns(
        {
            "prev_lat": F.lag("last_lat").over(vessel_window),
            "prev_lon": F.lag("last_lon").over(vessel_window),
        }
    )
    link_km = haversine_km("prev_lat", "prev_lon", "first_lat", "first_lon")
    return lagged.withColumn("link_km", F.coalesce(link_km, F.lit(0.0)))


def period_distances(daily_trajectories: DataFrame) -> DataFrame:
    """Return each vessel's within-day, between-day and total distance over the whole period."""
    return (
        _with_link_km(daily_trajectories, "event_day")
        .groupBy("mmsi")
        .agg(
            F.count("*").alias("n_days"),
            F.sum("distance_km").alias("daily_km"),
            F.sum("link_km").alias("overnight_km"),
        )
        .withColumn("period_km", F.col("daily_km") + F.col("overnight_km"))
    )


def longest_raw_tracks(messages: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` emitters with the longest tracks, based on unvalidated messages.

    Tracks are measured in chunks that are linked at their boundaries. A chunk is one day, except for
    hot keys, which can have any number of positions per timestamp and are range-partitioned evenly.
    """
    order_by = ["event_time", "lat", "lon"]
    points = (
        messages.filter(rules.has_valid_coordinates())
        .dropna(subset=["mmsi", "event_time"])
        .select("mmsi", *order_by)
    )
    is_hot_mmsi = flooding(messages)
    regular_points = points.filter(~is_hot_mmsi).withColumns(
        {"n_copies": F.lit(1), "piece_no": F.unix_date(utc_day())}
    )
    hot_key_points = (
        points.filter(is_hot_mmsi)
        .groupBy("mmsi", *order_by)
        .agg(F.count("*").alias("n_copies"))
        .repartitionByRange("mmsi", *order_by)
        .withColumn("piece_no", F.spark_partition_id())
    )
    chunk_window = Window.partitionBy("mmsi", "piece_no").orderBy(*order_by)
    chunks = (
        regular_points.unionByName(hot_key_points)
        .withColumns(
            {
                **_lag_columns(["lat", "lon"], chunk_window),
                "step": F.row_number().over(chunk_window),
            }
        )
        .groupBy("mmsi", "piece_no")
        .agg(
            F.sum("n_copies").alias("n_positions"),
            F.sum(_segment_km()).alias("distance_km"),
            F.min_by("lat", "step").alias("first_lat"),
            F.min_by("lon", "step").alias("first_lon"),
            F.max_by("lat", "step").alias("last_lat"),
            F.max_by("lon", "step").alias("last_lon"),
        )
    )
    tracks = (
        _with_link_km(chunks, "piece_no")
        .groupBy("mmsi")
        .agg(
            F.sum(F.col("distance_km") + F.col("link_km")).alias("distance_km"),
            F.sum("n_positions").alias("n_positions"),
        )
    )
    return top_k_rows(tracks, [F.desc("distance_km"), "mmsi"], k, "distance_rank")


def detect_position_jumps(positions: DataFrame) -> DataFrame:
    """Find vessel-days with an implied segment speed above ``rules.MAX_KNOTS``, regardless of reported speed."""
    is_jump = F.col("knots") > rules.MAX_KNOTS
    return (
        with_daily_segments(positions)
        .withColumn("knots", _segment_knots())
        .groupBy(*VESSEL_DAY_KEY)
        .agg(
            F.count("prev_time").alias("n_segments"),
            F.count_if(is_jump).alias("n_jumps"),
            sum_if(is_jump, "segment_km").alias("jump_km"),
            F.sum("segment_km").alias("distance_km"),
            F.max("knots").alias("max_knots"),
            F.min(F.when(is_jump, F.col("event_time"))).alias("first_jump_time"),
        )
        .filter(F.col("n_jumps") > 0)
    )


def speed_filtered_distances(positions: DataFrame) -> DataFrame:
    """Compute daily distance before and after dropping positions that imply an impossible speed.

    Speed is measured from the last accepted position, which depends on all earlier decisions, so the
    day is folded in time order. Only days with a position jump need the fold; others keep every position.
    """
    max_speed_kmh = rules.MAX_KNOTS * KM_PER_NAUTICAL_MILE

    def build_state(last_point: Column, n_accepted: Column, total_km: Column) -> Column:
        return F.struct(
            last_point.alias("kept"), n_accepted.alias("n_kept"), total_km.alias("km")
        )

    def update_state(acc: Column, point: Column) -> Column:
        last_point = acc["kept"]
        segment_km = haversine_km(
            last_point["lat"], last_point["lon"], point["lat"], point["lon"]
        )
        is_reachable = segment_km <= max_speed_kmh * hours_between(
            last_point["event_time"], point["event_time"]
        )
        return F.when(
            is_reachable, build_state(point, acc["n_kept"] + 1, acc["km"] + segment_km)
        ).otherwise(acc)

    is_jump = F.col("segment_km") > max_speed_kmh * hours_between(
        "prev_time", "event_time"
    )
    point = F.when(F.col("needs_walk"), F.struct("event_time", "lat", "lon"))
    daily_tracks = (
        with_daily_segments(positions)
        .withColumn(
            "needs_walk",
            F.bool_or(is_jump).over(Window.partitionBy("mmsi", "event_day")),
        )
        .groupBy(*VESSEL_DAY_KEY)
        .agg(
            F.count("*").alias("n_positions"),
            F.sum("segment_km").alias("raw_km"),
            F.sort_array(F.collect_list(point)).alias("track"),
        )
    )
    # Start the count at 0: the fold revisits the first position at zero distance and counts it then.
    initial = build_state(F.col("track")[0], F.lit(0).cast("long"), F.lit(0.0))
    filtered = daily_tracks.withColumn(
        "walk", F.when(F.size("track") > 0, F.aggregate("track", initial, update_state))
    )
    return filtered.select(
        *VESSEL_DAY_KEY,
        "n_positions",
        F.coalesce("walk.n_kept", "n_positions").alias("n_kept"),
        "raw_km",
        F.least("walk.km", "raw_km").alias("gated_km"),
    )


def signal_gaps(positions: DataFrame, messages: DataFrame) -> DataFrame:
    """Find track gaps longer than ``MAX_GAP_HOURS`` and count the rejected ``messages`` within each."""
    gap_hours = hours_between("prev_time", "event_time")
    gaps = filter_with_previous(
        positions, ["lat", "lon"], gap_hours > MAX_GAP_HOURS
    ).select(
        "mmsi",
        F.col("prev_time").alias("gap_start"),
        F.col("event_time").alias("gap_end"),
        gap_hours.alias("gap_hours"),
        _segment_km().alias("moved_km"),
    )
    rejected_counts = (
        messages.filter(rules.is_rejected() & rules.is_valid_mmsi())
        .dropna(subset="event_time")
        .groupBy(F.col("mmsi").alias("sender"), "event_time")
        .agg(F.count("*").alias("n_copies"))
    )
    # At most five gaps overlap one vessel-day, so adding the day to the join key keeps the range join linear.
    day_numbers = F.sequence(
        F.unix_date(utc_day("gap_start")), F.unix_date(utc_day("gap_end"))
    )
    join_condition = (
        (F.col("sender") == F.col("mmsi"))
        & (F.unix_date(utc_day()) == F.col("day_no"))
        & (F.col("event_time") > F.col("gap_start"))
        & (F.col("event_time") < F.col("gap_end"))
    )
    return (
        gaps.withColumn("day_no", F.explode(day_numbers))
        .join(rejected_counts, join_condition, "left")
        .groupBy(*gaps.columns)
        .agg(F.coalesce(F.sum("n_copies"), F.lit(0)).alias("n_rejected"))
    )
