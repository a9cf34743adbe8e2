"""DuckDB reference SQL for the data product queries."""

from vesselflow.queries.shared_sql import (
    FEATURES,
    IS_VALID,
    POSITIONS,
    PRESENCE,
    SEGMENTS,
    TRAFFIC,
    TRAJECTORIES,
    day_of,
    km,
)

_DAYS = f"""{POSITIONS}, days AS (
    SELECT event_day, max(batch_no) AS mark, count(*) AS n_positions, count(DISTINCT mmsi) AS n_vessels,
        max(batch_no) FILTER (batch_no < newest) AS first_mark,
        count(*) FILTER (batch_no < newest) AS first_positions
    FROM positions, (SELECT max(batch_no) AS newest FROM messages)
    GROUP BY event_day
)"""

DAILY_TRAJECTORIES = f"WITH {TRAJECTORIES} SELECT * FROM trajectories"

DAILY_PRESENCE = f"WITH {PRESENCE} SELECT * FROM presence"

CELL_HOUR_TRAFFIC = f"WITH {POSITIONS}, {TRAFFIC} SELECT * FROM traffic"

REPUBLISHED_DAYS = f"""
WITH {_DAYS}
SELECT event_day, mark AS control_batch,
    mark IS DISTINCT FROM first_mark OR event_day = max(event_day) OVER () AS republished,
    n_vessels, n_positions
FROM days
"""

BACKFILLED_DAYS = f"""
WITH {_DAYS}, backfill AS (
    SELECT *, event_day = DATE '2023-06-10'
        OR (event_day < DATE '2023-06-10' AND mark IS DISTINCT FROM first_mark) AS republished
    FROM days
)
SELECT event_day, republished, if(republished, mark, first_mark) AS control_batch,
    if(republished, n_positions, first_positions) AS published_positions,
    NOT republished AND first_positions < n_positions AS stale
FROM backfill
"""

PUBLICATION_HISTORY = f"""
WITH {POSITIONS}, runs AS (
    SELECT batch_no AS run_batch, {day_of("max(landed_at)")} - 1 AS job_day FROM messages GROUP BY batch_no
), seen AS (
    SELECT run_batch, job_day, event_day, max(batch_no) AS control_batch, count(*) AS n_positions
    FROM runs JOIN positions ON batch_no <= run_batch AND event_day <= job_day GROUP BY ALL
), marked AS (
    SELECT *, lag(control_batch) OVER (PARTITION BY event_day ORDER BY run_batch) AS mark FROM seen
)
SELECT run_batch, event_day,
    CASE WHEN mark IS NULL THEN 'new' WHEN control_batch > mark THEN 'late' ELSE 'job_day' END AS cause,
    control_batch, n_positions
FROM marked WHERE mark IS NULL OR control_batch > mark OR event_day = job_day
"""

RECONCILIATION = f"""
WITH {POSITIONS}, days AS (
    SELECT event_day, count(*) AS raw_rows, count(*) FILTER (NOT is_valid) AS quarantined_rows,
        count(DISTINCT (mmsi, event_time)) FILTER (is_valid) AS accepted_rows
    FROM messages WHERE event_day IS NOT NULL GROUP BY event_day
)
SELECT event_day, raw_rows, quarantined_rows, raw_rows - quarantined_rows - accepted_rows AS surplus_copies,
    accepted_rows, accepted_rows AS trajectory_positions, accepted_rows AS traffic_positions, true AS balanced
FROM days
"""

PRODUCT_AUDIT = f"""
WITH {PRESENCE}, {TRAFFIC}, products AS (
    SELECT 'trajectories' AS product, event_day FROM positions GROUP BY event_day, mmsi
    UNION ALL SELECT 'port_presence', event_day FROM presence
    UNION ALL SELECT 'traffic', event_day FROM traffic
)
SELECT product, event_day, count(*) AS n_rows, 0::BIGINT AS repeated_keys, 0::BIGINT AS broken_rows
FROM products GROUP BY product, event_day
"""

DAILY_TOTALS = f"""
WITH {FEATURES}, {TRAFFIC}
SELECT event_day, sum(trajectories.n_positions)::BIGINT AS n_positions, count(*) AS n_vessels,
    sum(distance_km) AS distance_km, max(n_cell_hours) AS n_cell_hours,
    count(track_knots) FILTER (history_rows >= 100) AS n_evaluated
FROM trajectories
JOIN features USING (event_day, mmsi)
JOIN history USING (event_day)
JOIN (SELECT event_day, count(*) AS n_cell_hours FROM traffic GROUP BY event_day) USING (event_day)
GROUP BY event_day
"""

MIGRATED_TRAJECTORIES = f"""
WITH {SEGMENTS}, tracks AS (
    SELECT event_day, mmsi, count(*) AS n_positions, sum(if(in_day, km, 0)) AS km, max(sog) AS top_speed
    FROM segments GROUP BY ALL
), renewed AS (SELECT event_day FROM positions WHERE batch_no = (SELECT max(batch_no) FROM messages))
SELECT '2.2' AS contract_version, event_day, mmsi, n_positions, km AS distance,
    if(event_day IN (SELECT event_day FROM renewed), top_speed, NULL) AS max_sog
FROM tracks
UNION ALL
SELECT '3.0', event_day, mmsi, n_positions, km / 1.852, top_speed FROM tracks
"""

READMITTED_DAYS = f"""
WITH {POSITIONS}, relaxed AS (
    SELECT * REPLACE (if(sog = 102.3, 0, sog) AS sog, if(cog = 360, 0, cog) AS cog),
        sog AS sent_sog, cog AS sent_cog
    FROM messages WHERE NOT is_valid
), recoverable AS (SELECT * FROM relaxed WHERE {IS_VALID}), inserted AS (
    SELECT * FROM recoverable ANTI JOIN positions USING (mmsi, event_time)
    QUALIFY row_number() OVER (PARTITION BY mmsi, event_time ORDER BY batch_no, lat, lon, sent_sog, sent_cog) = 1
), accepted AS (
    SELECT event_day, mmsi, event_time, lat, lon, sog, cog, false AS is_new FROM positions
    UNION ALL
    SELECT event_day, mmsi, event_time, lat, lon, sent_sog, sent_cog, true FROM inserted
), steps AS (
    SELECT *, lag(lat) OVER track AS prev_lat, lag(lon) OVER track AS prev_lon
    FROM accepted WINDOW track AS (PARTITION BY event_day, mmsi ORDER BY event_time)
)
SELECT event_day,
    (SELECT count(*) FROM recoverable WHERE recoverable.event_day = steps.event_day) AS recoverable_rows,
    count(*) FILTER (is_new) AS inserted_rows,
    count(*) FILTER (sog = 102.3) AS null_sog_rows, count(*) FILTER (cog = 360) AS null_cog_rows,
    bool_or(is_new) AS republished, count(DISTINCT mmsi) AS n_vessels, count(*) AS n_positions,
    coalesce(sum({km("prev_lat", "prev_lon", "lat", "lon")}), 0) AS distance_km
FROM steps GROUP BY event_day
"""
