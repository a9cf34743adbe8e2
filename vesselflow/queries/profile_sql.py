"""DuckDB reference SQL for the exact profiling queries."""

from vesselflow.queries.shared_sql import CELL, MESSAGES, VALID_COORDINATES, km
from vesselflow.schemas import DOUBLE, MESSAGE

_DUPLICATES = f"""{MESSAGES}, copies AS (
    SELECT *, count(*) OVER (PARTITION BY mmsi, event_time, lat, lon) AS n_copies,
        row_number() OVER (PARTITION BY mmsi, event_time, lat, lon) = 1 AS is_first
    FROM messages
)"""

_DISTINCT_COUNTS = """variety AS (
    SELECT mmsi, count(DISTINCT vessel_type) AS n_types,
        count(DISTINCT length_m) FILTER (NOT isnan(length_m)) AS n_lengths,
        count(DISTINCT width_m) FILTER (NOT isnan(width_m)) AS n_widths,
        count(DISTINCT vessel_name) AS n_names
    FROM ais_messages WHERE mmsi IS NOT NULL GROUP BY mmsi
)"""

_FIELD_ISSUES = {
    "invalid_lat": "NOT isnan(lat) AND (abs(lat) > 90 OR lat = 0)",
    "invalid_lon": "NOT isnan(lon) AND (abs(lon) > 180 OR lon = 0)",
    "impossible_speed": "NOT isnan(sog) AND sog > 60",
    "speed_unavailable": "sog = 102.3::DOUBLE",
    "negative_speed": "sog < 0",
    "anomalous_mmsi": "length(mmsi) <> 9 OR mmsi = '000000000'",
    "heading_unavailable": "heading = 511",
    "invalid_heading": "NOT isnan(heading) AND (heading < 0 OR heading > 359) AND heading <> 511",
    "invalid_size": "length_m <= 0 OR width_m <= 0",
    "duplicate": "n_copies > 1",
}

_ANOMALIES = {
    "two_places": "n_places > 1",
    "type_outside_catalogue": "vessel_type IS NULL OR vessel_type < 0 OR vessel_type > 99",
    "mmsi_zero": "regexp_full_match(mmsi, '0+')",
    "type_unavailable": "vessel_type = 0",
    "cog_unavailable": "cog = 360",
    "status_undefined": "nav_status = 15",
}

_MISSING_CONDITIONS = {
    field.name: f"{field.name} IS NULL"
    + (f" OR isnan({field.name})" if field.dataType == DOUBLE else "")
    for field in MESSAGE
}

_STATIC_COUNT_COLUMNS = {
    "vessel_type": "n_types",
    "length_m": "n_lengths",
    "width_m": "n_widths",
    "vessel_name": "n_names",
}

FEED_OVERVIEW = f"""
WITH {MESSAGES}
SELECT count(*) AS n_rows, count(DISTINCT mmsi) AS n_emitters, min(event_time) AS first_time,
    max(event_time) AS last_time, count(DISTINCT event_day) AS n_days,
    count(*) - count(event_time) AS n_undated
FROM messages
"""

DAILY_SUMMARY = f"""
WITH {MESSAGES}
SELECT event_day, count(*) AS n_positions, count(DISTINCT mmsi) AS n_vessels FROM messages GROUP BY ALL
"""

GEOGRAPHIC_COVERAGE = """
WITH flagged AS (
    SELECT *, isfinite(lat) AND isfinite(lon) AND lat <> 0 AND lon <> 0 AS is_place,
        (NOT isnan(lat) AND (lat < 0 OR lat > 72))
        OR (NOT isnan(lon) AND (lon < -180 OR lon > -60)) AS is_outside
    FROM ais_messages
)
SELECT min(lat) FILTER (is_place) AS min_lat, max(lat) FILTER (is_place) AS max_lat,
    min(lon) FILTER (is_place) AS min_lon, max(lon) FILTER (is_place) AS max_lon,
    count(*) FILTER (is_outside) AS n_outside, count(*) AS n_rows,
    100 * n_outside / nullif(n_rows, 0) AS pct_outside
FROM flagged
"""

TYPE_DISTRIBUTION = """
SELECT vessel_type, count(*) AS n_positions, count(DISTINCT mmsi) AS n_vessels,
    avg(sog) FILTER (isfinite(sog)) AS mean_sog
FROM ais_messages GROUP BY vessel_type
"""

MISSING_VALUES = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(*) FILTER ({condition}) AS n_missing,
        100 * n_missing / nullif(count(*), 0) AS pct_missing FROM ais_messages"""
    for name, condition in _MISSING_CONDITIONS.items()
)

ACTIVITY_SPAN = f"""
WITH {MESSAGES}, dated AS (SELECT * FROM messages WHERE mmsi IS NOT NULL AND event_day IS NOT NULL),
spans AS (SELECT count(DISTINCT event_day) AS days FROM dated GROUP BY mmsi),
period AS (SELECT count(DISTINCT event_day) AS days FROM dated)
SELECT (FROM period) AS n_days, count(*) AS n_vessels,
    count(*) FILTER (days = (FROM period)) AS n_all_days, count(*) FILTER (days = 1) AS n_one_day,
    100 * n_all_days / nullif(n_vessels, 0) AS pct_all_days,
    100 * n_one_day / nullif(n_vessels, 0) AS pct_one_day
FROM spans
"""

SINGLE_DAY_VISITOR_CELLS = f"""
WITH {MESSAGES}
SELECT {CELL}, count(*) AS n_positions, count(DISTINCT mmsi) AS n_visitors
FROM messages
WHERE {VALID_COORDINATES} AND mmsi IN (SELECT mmsi FROM messages GROUP BY mmsi HAVING count(DISTINCT event_day) = 1)
GROUP BY ALL
"""

DUPLICATES_PER_DAY = f"""
WITH {_DUPLICATES}
SELECT event_day, count(*) AS n_rows, count(*) FILTER (n_copies > 1) AS rows_in_groups,
    count(*) FILTER (n_copies > 1 AND is_first) AS n_groups, count(*) FILTER (NOT is_first) AS surplus_rows
FROM copies GROUP BY event_day
"""

QUALITY_DIAGNOSTICS = f"WITH {_DUPLICATES} " + " UNION ALL ".join(
    f"""SELECT '{issue}' AS issue, count(*) FILTER ({condition}) AS n_rows,
        100 * n_rows / nullif(count(*), 0) AS pct_rows FROM copies"""
    for issue, condition in _FIELD_ISSUES.items()
)

CATALOGUE_ANOMALIES = f"""
WITH {_DUPLICATES}, places AS (
    SELECT *, count(*) FILTER (is_first) OVER (PARTITION BY mmsi, event_time) AS n_places FROM copies
)
""" + " UNION ALL ".join(
    f"""SELECT '{anomaly}' AS anomaly, count(*) FILTER ({condition}) AS n_rows,
        count(DISTINCT mmsi) FILTER ({condition}) AS n_emitters,
        100 * n_rows / nullif(count(*), 0) AS pct_rows FROM places"""
    for anomaly, condition in _ANOMALIES.items()
)

SAME_TIMESTAMP_CONFLICTS = f"""
WITH usable AS (SELECT * FROM ais_messages WHERE mmsi IS NOT NULL AND event_time IS NOT NULL AND {VALID_COORDINATES}),
places AS (SELECT DISTINCT mmsi, event_time, lat, lon FROM usable),
spans AS (
    SELECT mmsi, event_time, max({km("a.lat", "a.lon", "b.lat", "b.lon")}) AS max_apart_km
    FROM places a JOIN places b USING (mmsi, event_time) GROUP BY ALL HAVING count(*) > 1
)
SELECT mmsi, event_time, count(*) AS n_rows, count(DISTINCT (lat, lon)) AS n_places,
    count(DISTINCT batch_no) AS n_batches, max(max_apart_km) AS max_apart_km
FROM usable JOIN spans USING (mmsi, event_time) GROUP BY mmsi, event_time
"""

STATIC_CONSISTENCY = f"WITH {_DISTINCT_COUNTS} " + " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(*) FILTER ({count_col} > 1) AS n_conflicting,
        count(*) AS n_emitters, 100 * n_conflicting / nullif(n_emitters, 0) AS pct_conflicting FROM variety"""
    for name, count_col in _STATIC_COUNT_COLUMNS.items()
)

TYPE_OFFENDERS = f"""
WITH {_DISTINCT_COUNTS} SELECT * FROM variety WHERE n_types > 1 ORDER BY n_types DESC, mmsi LIMIT 10
"""
