"""DuckDB reference SQL for the cleaning queries."""

from vesselflow.queries.shared_sql import (
    VALID_MMSI,
    MESSAGE_COLUMNS,
    MESSAGES,
    POSITIONS,
    day_of,
)

_VALIDATED_CTE = f"""checked AS (
    SELECT *, concat_ws(',',
        if({VALID_MMSI}, NULL, 'mmsi_invalido'),
        if(event_time IS NOT NULL, NULL, 'sin_timestamp'),
        if(abs(lat) <= 90, NULL, 'latitud_invalida'),
        if(abs(lon) <= 180, NULL, 'longitud_invalida'),
        if(lat = 0 AND lon = 0, 'posicion_cero', NULL),
        if(sog BETWEEN 0 AND 60, NULL, 'sog_invalido'),
        if(cog >= 0 AND cog < 360, NULL, 'cog_invalido')
    ) AS reasons
    FROM ais_messages
)"""

_BATCHES_CTE = f"""{POSITIONS}, batches AS (
    SELECT batch_no, count(*) AS rows_in,
        count(DISTINCT (mmsi, event_time)) FILTER (is_valid) AS valid_keys,
        count(*) FILTER (NOT is_valid) AS rows_quarantined,
        (SELECT count(*) FROM positions WHERE positions.batch_no = messages.batch_no) AS keys_inserted
    FROM messages GROUP BY batch_no
)"""

ACCEPTED_MESSAGES = f"""
WITH {POSITIONS} SELECT {MESSAGE_COLUMNS}, source_file, batch_no, event_day FROM positions
"""

QUARANTINED_MESSAGES = (
    f"WITH {_VALIDATED_CTE} SELECT * FROM checked WHERE reasons <> ''"
)

BATCH_BALANCES = f"""
WITH {_BATCHES_CTE}
SELECT batch_no, rows_in, valid_keys, rows_quarantined,
    rows_in - valid_keys - rows_quarantined AS surplus_copies, keys_inserted
FROM batches
"""

STORED_ROWS_PER_BATCH = f"""
WITH {_BATCHES_CTE}
SELECT batch_no, keys_inserted AS accepted_rows, rows_quarantined AS quarantined_rows,
    1::BIGINT AS metrics_rows
FROM batches
"""

REJECTION_CAUSES = f"""
WITH {_VALIDATED_CTE}, failures AS (
    SELECT source_file, reasons, unnest(string_split(reasons, ',')) AS reason FROM checked
), files AS (SELECT source_file, count(*) AS file_rows FROM ais_messages GROUP BY source_file)
SELECT source_file, reason, count(*) AS n_rows, count(*) FILTER (reasons = reason) AS n_only,
    100 * count(*) / max(file_rows) AS pct_of_file
FROM failures JOIN files USING (source_file) GROUP BY source_file, reason HAVING min(reasons) <> ''
"""

ARRIVAL_LAGS = f"""
WITH {MESSAGES}, lags AS (
    SELECT event_day, ({day_of("landed_at")} - event_day)::INT AS lag_days,
        row_number() OVER (PARTITION BY mmsi, event_time ORDER BY landed_at) = 1 AS is_new
    FROM messages WHERE is_valid
), counts AS (
    SELECT event_day, lag_days, count(*) AS valid_rows, count(*) FILTER (is_new) AS new_keys
    FROM lags GROUP BY ALL
)
SELECT *, sum(new_keys) OVER (PARTITION BY event_day ORDER BY lag_days)
    / sum(new_keys) OVER (PARTITION BY event_day) AS complete_share
FROM counts
"""

LENIENTLY_CLEANED = f"""
WITH cleaned AS (
    SELECT mmsi, event_time, lat, lon,
        if(sog BETWEEN 0 AND 60, sog, NULL) AS sog,
        if(cog >= 0 AND cog < 360, cog, NULL) AS cog,
        if(heading BETWEEN 0 AND 359, heading, NULL) AS heading,
        nullif(nav_status, 15) AS nav_status,
        if(length_m > 0 AND NOT isnan(length_m), length_m, NULL) AS length_m,
        if(width_m > 0 AND NOT isnan(width_m), width_m, NULL) AS width_m,
        batch_no
    FROM ais_messages
    WHERE {VALID_MMSI} AND event_time IS NOT NULL AND lat BETWEEN 0 AND 72 AND lon BETWEEN -180 AND -60
)
SELECT * FROM cleaned
QUALIFY row_number() OVER (
    PARTITION BY mmsi, event_time
    ORDER BY batch_no, lat, lon, sog, cog, heading, nav_status, length_m, width_m
) = 1
"""
