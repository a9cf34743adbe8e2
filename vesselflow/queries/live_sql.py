"""DuckDB reference SQL for the final output of the streaming jobs, written as batch queries."""

from vesselflow.queries.shared_sql import IN_ZONE, MESSAGES, POSITIONS, SITES, hours

_HOUR = "floor(epoch_us(event_time) / 3.6e9)"

_TIMELY = f"""{MESSAGES}, timely AS (
    SELECT mmsi, event_time, landed_at, lat, lon, sog FROM messages
    WHERE is_valid AND {hours("event_time", "landed_at")} <= 72
    QUALIFY row_number() OVER (PARTITION BY mmsi, event_time ORDER BY landed_at, lat, lon, sog) = 1
)"""

TIMELY_POSITIONS = f"WITH {_TIMELY} SELECT * FROM timely"

HOURLY_TRAFFIC = f"""
WITH {_TIMELY}
SELECT to_timestamp({_HOUR} * 3600) AS window_start, floor(lat)::INT AS lat_degree,
    floor(lon)::INT AS lon_degree, count(*) AS n_positions, count(DISTINCT mmsi) AS n_vessels
FROM timely GROUP BY ALL
"""

LATEST_POSITIONS = f"""
WITH {POSITIONS}
SELECT mmsi, min(event_time) OVER (PARTITION BY mmsi) AS first_time, event_time AS last_time,
    lat, lon, sog, cog, batch_no
FROM positions QUALIFY row_number() OVER (PARTITION BY mmsi ORDER BY event_time DESC) = 1
"""

PORT_OCCUPANCY = f"""
WITH {MESSAGES}, {SITES}, near AS (
    SELECT mmsi, event_time, port_name, country FROM messages JOIN port_zones ON {IN_ZONE} WHERE is_valid
)
SELECT to_timestamp(({_HOUR} - back) * 3600) AS window_start, port_name, country,
    count(DISTINCT mmsi) AS n_vessels, max(event_time) AS last_time
FROM near, range(3) windows(back) GROUP BY ALL
"""

VESSEL_SESSIONS = f"""
WITH {MESSAGES}, instants AS (
    SELECT mmsi, event_time, max(sog) AS sog,
        lag(event_time) OVER (PARTITION BY mmsi ORDER BY event_time) AS prev_time
    FROM messages WHERE is_valid GROUP BY mmsi, event_time
), numbered AS (
    SELECT *, count(*) FILTER ({hours("prev_time", "event_time")} > 2)
        OVER (PARTITION BY mmsi ORDER BY event_time) AS session_no
    FROM instants
)
SELECT mmsi, min(event_time) AS first_time, max(event_time) AS last_time, count(*) AS n_instants,
    max(sog) AS max_sog
FROM numbered GROUP BY mmsi, session_no
"""
