"""DuckDB reference SQL for the speed queries that do not depend on a model."""

from vesselflow.queries.shared_sql import FEATURES, POSITIONS

SPEED_FEATURES = f"""
WITH {FEATURES} SELECT *, round(abs(track_knots - mean_sog), 6) AS speed_gap FROM features
"""

BASELINE_ALERTS = f"""
WITH {FEATURES}
SELECT event_day, mmsi, mean_sog, p99_sog, history_rows
FROM features JOIN history USING (event_day)
WHERE track_knots IS NOT NULL AND history_rows >= 100 AND mean_sog > p99_sog
"""

SCORE_AUDIT = f"""
WITH {POSITIONS}, vessel_days AS (
    SELECT event_day, count(*) AS n_now, count(scored_at) AS n_then,
        max(scored_at) - min(scored_at) >= 600000000 AS is_eligible
    FROM (SELECT *, if(batch_no < newest, epoch_us(event_time), NULL) AS scored_at
          FROM positions, (SELECT max(batch_no) AS newest FROM messages))
    GROUP BY event_day, mmsi
), models AS (
    SELECT days.event_day, if(count(past.event_day) >= 100, count(past.event_day), NULL) AS n_learned
    FROM (SELECT DISTINCT event_day FROM vessel_days) days
    LEFT JOIN vessel_days past ON past.is_eligible AND days.event_day - past.event_day BETWEEN 1 AND 14
    GROUP BY days.event_day
)
SELECT event_day, count(*) FILTER (NOT is_eligible) AS n_short,
    count(n_learned) FILTER (is_eligible) AS n_evaluated,
    count(*) FILTER (is_eligible AND n_learned IS NULL) AS n_no_history,
    max(n_learned) FILTER (n_then > 0) AS train_rows, count(*) FILTER (n_then = 0) AS missing_rows,
    count(*) FILTER (n_then > 0 AND n_now > n_then) AS outdated_rows, 0::BIGINT AS faulty_rows,
    bool_and(n_now = n_then) AS passed
FROM vessel_days JOIN models USING (event_day) GROUP BY event_day
"""
