"""DuckDB reference SQL for the track queries."""

from vesselflow.queries.shared_sql import (
    VALID_COORDINATES,
    SEGMENTS,
    SITES,
    TRAJECTORIES,
    km,
)

TRACK_SEGMENTS = f"""
WITH {SEGMENTS}
SELECT mmsi, event_time, lat, lon, prev_time, km AS segment_km, km / 1.852 / elapsed AS implied_knots
FROM segments
"""

LONGEST_RAW_TRACKS = f"""
WITH lagged AS (
    SELECT mmsi, lat, lon, lag(lat) OVER track AS prev_lat, lag(lon) OVER track AS prev_lon
    FROM ais_messages WHERE mmsi IS NOT NULL AND event_time IS NOT NULL AND {VALID_COORDINATES}
    WINDOW track AS (PARTITION BY mmsi ORDER BY event_time, lat, lon)
), tracks AS (
    SELECT mmsi, coalesce(sum({km("prev_lat", "prev_lon", "lat", "lon")}), 0) AS distance_km,
        count(*) AS n_positions
    FROM lagged GROUP BY mmsi
)
SELECT row_number() OVER (ORDER BY distance_km DESC, mmsi)::INT AS distance_rank, *
FROM tracks QUALIFY distance_rank <= 10
"""

PERIOD_DISTANCES = f"""
WITH {SEGMENTS}
SELECT mmsi, count(DISTINCT event_day) AS n_days, sum(if(in_day, km, 0)) AS daily_km,
    sum(if(in_day, 0, km)) AS overnight_km, sum(km) AS period_km
FROM segments GROUP BY mmsi
"""

POSITION_JUMPS = f"""
WITH {SEGMENTS}, speeds AS (SELECT *, km / 1.852 / elapsed AS knots FROM segments WHERE in_day)
SELECT event_day, mmsi, count(*) AS n_segments, count(*) FILTER (knots > 60) AS n_jumps,
    sum(km) FILTER (knots > 60) AS jump_km, sum(km) AS distance_km, max(knots) AS max_knots,
    min(event_time) FILTER (knots > 60) AS first_jump_time
FROM speeds GROUP BY event_day, mmsi HAVING n_jumps > 0
"""

SIGNAL_GAPS = f"""
WITH {SEGMENTS}, gaps AS (
    SELECT mmsi, prev_time AS gap_start, event_time AS gap_end, elapsed AS gap_hours, km AS moved_km
    FROM segments WHERE elapsed > 6
)
SELECT gaps.*, count(messages.mmsi) AS n_rejected
FROM gaps LEFT JOIN messages ON messages.mmsi = gaps.mmsi AND event_time > gap_start AND event_time < gap_end
GROUP BY ALL
"""

NEAREST_PORTS = f"""
WITH {TRAJECTORIES}, {SITES}
SELECT event_day, mmsi, last_time, port_name, country,
    {km("last_lat", "last_lon", "latitude", "longitude")} AS distance_km
FROM (SELECT * EXCLUDE (distance_km) FROM trajectories) LEFT JOIN sites ON true
QUALIFY row_number() OVER (
    PARTITION BY event_day, mmsi ORDER BY distance_km, port_name NULLS FIRST, country NULLS FIRST
) = 1
"""
