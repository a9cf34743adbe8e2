"""DuckDB reference SQL for the port queries."""

from vesselflow.queries.shared_sql import IN_ZONE, POSITIONS, PRESENCE, SITES, hours, km

_CALLS = f"""{POSITIONS}, {SITES}, numbered AS (
    SELECT *, lag(event_time) OVER (PARTITION BY mmsi ORDER BY event_time) AS prev_time FROM positions
), near AS (
    SELECT mmsi, port_name, country, event_time, coalesce(
        lag(event_time) OVER (PARTITION BY mmsi, port_name, country ORDER BY event_time) = prev_time
        AND {hours("prev_time", "event_time")} <= 6, false) AS continues
    FROM numbered JOIN port_zones ON {IN_ZONE}
), runs AS (
    SELECT *, count(*) FILTER (NOT continues)
        OVER (PARTITION BY mmsi, port_name, country ORDER BY event_time) AS call_no
    FROM near
), calls AS (
    SELECT mmsi, port_name, country, min(event_time) AS first_time, max(event_time) AS last_time,
        count(*) AS n_positions, {hours("min(event_time)", "max(event_time)")} AS dwell_hours
    FROM runs GROUP BY mmsi, port_name, country, call_no
)"""

NEIGHBOURHOODS = f"""
WITH {SITES} SELECT *, count(*) OVER (PARTITION BY zone_row, zone_col) AS n_ports FROM port_zones
"""

PORT_CALLS = f"WITH {_CALLS} SELECT * FROM calls"

DWELL_SUMMARY = f"""
WITH {_CALLS}
SELECT port_name, country, count(*) AS n_calls, count(DISTINCT mmsi) AS n_vessels,
    sum(dwell_hours) AS total_hours, quantile_cont(dwell_hours, 0.5) AS median_hours,
    quantile_cont(dwell_hours, 0.9) AS p90_hours
FROM calls GROUP BY ALL
"""

PORT_FLOWS = f"""
WITH {POSITIONS}, {SITES}, closest AS (
    SELECT mmsi, event_time, port_name, country FROM positions JOIN site_zones ON {IN_ZONE}
    QUALIFY row_number() OVER (
        PARTITION BY mmsi, event_time
        ORDER BY {km("lat", "lon", "latitude", "longitude")}, port_name NULLS FIRST, country NULLS FIRST
    ) = 1
), steps AS (
    SELECT mmsi, event_time, port_name AS to_port, country AS to_country,
        lag(event_time) OVER track AS left_at,
        lag(port_name) OVER track AS from_port, lag(country) OVER track AS from_country
    FROM closest WINDOW track AS (PARTITION BY mmsi ORDER BY event_time)
)
SELECT from_port, from_country, to_port, to_country, count(*) AS n_moves, count(DISTINCT mmsi) AS n_vessels,
    avg({hours("left_at", "event_time")}) AS mean_transit_hours
FROM steps
WHERE left_at IS NOT NULL AND (from_port IS DISTINCT FROM to_port OR from_country IS DISTINCT FROM to_country)
GROUP BY ALL
"""

PORT_COMPLEXES = f"""
WITH RECURSIVE {PRESENCE}, zones AS (
    SELECT *, dense_rank() OVER (ORDER BY port_name NULLS FIRST, country NULLS FIRST) AS port FROM port_zones
), ports AS (SELECT DISTINCT port, port_name, country FROM zones),
links AS (SELECT DISTINCT a.port AS a, b.port AS b FROM zones a JOIN zones b USING (zone_row, zone_col)),
reach(port, other) AS (
    SELECT port, port FROM ports UNION SELECT port, b FROM reach JOIN links ON other = a
), members AS (SELECT port, min(other) AS complex, count(*) AS complex_ports FROM reach GROUP BY port),
visits AS (
    SELECT DISTINCT port, complex, mmsi FROM presence JOIN ports
        ON presence.port_name IS NOT DISTINCT FROM ports.port_name
        AND presence.country IS NOT DISTINCT FROM ports.country
    JOIN members USING (port)
)
SELECT own.port_name, own.country, lowest.port_name AS complex_name, lowest.country AS complex_country,
    complex_ports,
    (SELECT count(*) FROM visits WHERE visits.port = members.port) AS port_vessels,
    (SELECT count(DISTINCT mmsi) FROM visits WHERE visits.complex = members.complex) AS complex_vessels
FROM members JOIN ports own ON own.port = members.port JOIN ports lowest ON lowest.port = members.complex
"""
