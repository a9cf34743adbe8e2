"""DuckDB reference SQL for the ingestion queries."""

from vesselflow.queries.shared_sql import (
    IS_VALID,
    MESSAGE_COLUMNS,
    PARSED_PORTS,
    day_of,
)

_LINES_CTE = r"""files AS (
    SELECT file_name, batch_no, count(*) FILTER (line_no <> 1 AND regexp_matches(line_text, '\S')) AS n_rows,
        batch_no = min(batch_no) OVER (PARTITION BY file_name) AS is_first,
        batch_no = max(batch_no) OVER (PARTITION BY file_name) AS is_last
    FROM ais_csv_lines GROUP BY file_name, batch_no
), fields AS (
    SELECT file_name, batch_no, is_first, is_last, [
        nullif(if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field), '')
        FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
    ] AS f
    FROM ais_csv_lines JOIN files USING (file_name, batch_no)
    WHERE line_no <> 1 AND regexp_matches(line_text, '\S')
), lines AS (
    SELECT file_name, batch_no, is_first, is_last, f[1] AS mmsi,
        try_strptime(f[2] || '+00', '%Y-%m-%dT%H:%M:%S%z') AS event_time,
        try_cast(f[3] AS DOUBLE) AS lat, try_cast(f[4] AS DOUBLE) AS lon,
        try_cast(f[5] AS DOUBLE) AS sog, try_cast(f[6] AS DOUBLE) AS cog,
        try_cast(f[7] AS DOUBLE) AS heading, f[8] AS vessel_name, f[9] AS imo, f[10] AS call_sign,
        try_cast(f[11] AS INT) AS vessel_type, try_cast(f[12] AS INT) AS nav_status,
        try_cast(f[13] AS DOUBLE) AS length_m, try_cast(f[14] AS DOUBLE) AS width_m,
        try_cast(f[15] AS DOUBLE) AS draft_m, f[16] AS cargo, f[17] AS transceiver_class
    FROM fields
)"""

TYPED_PORTS = f"""
WITH {PARSED_PORTS}
SELECT try_cast(trunc(port_number) AS INT) AS port_number, port_name, country, latitude, longitude
FROM parsed_ports
WHERE try_cast(trunc(port_number) AS INT) IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
"""

LAST_FILE_VERSIONS = (
    f"WITH {_LINES_CTE} SELECT file_name, {MESSAGE_COLUMNS} FROM lines WHERE is_last"
)

FIRST_FILE_VERSIONS = f"""
WITH {_LINES_CTE} SELECT {MESSAGE_COLUMNS}, file_name AS source_file FROM lines WHERE is_first
"""

RAW_TABLE_GROWTH = f"""
WITH {_LINES_CTE}, runs AS (
    SELECT batch_no, count(*) FILTER (is_first) AS new_files,
        count(*) FILTER (NOT is_first) AS ignored_files, sum(if(is_first, n_rows, 0)) AS added
    FROM files GROUP BY batch_no
)
SELECT batch_no, new_files, ignored_files,
    (sum(added) OVER (ORDER BY batch_no) - added)::BIGINT AS rows_before,
    (sum(added) OVER (ORDER BY batch_no))::BIGINT AS rows_after
FROM runs
"""

ACCEPTED_LINES = f"""
WITH {_LINES_CTE}
SELECT mmsi, event_time, lat, lon, sog, cog, batch_no, {day_of("event_time")} AS event_day
FROM lines WHERE is_first AND {IS_VALID}
QUALIFY row_number() OVER (PARTITION BY mmsi, event_time ORDER BY batch_no, lat, lon, sog, cog) = 1
"""

BOTH_LAYOUTS = f"""
SELECT '2018' AS layout, {MESSAGE_COLUMNS} FROM ais_messages
UNION ALL
SELECT '2025', if(mmsi < 0, mmsi::VARCHAR, printf('%09d', mmsi)), base_date_time, latitude, longitude,
    sog::DOUBLE, cog::DOUBLE, heading::DOUBLE, vessel_name, imo, call_sign, vessel_type, nav_status,
    length_m::DOUBLE, width_m::DOUBLE, draft_m::DOUBLE, cargo::VARCHAR, transceiver
FROM ais_messages_2025
"""
