"""DuckDB reference SQL for the dashboard datasets that do not depend on a model."""

from vesselflow.queries.shared_sql import CELL, POSITIONS, PRESENCE

INTENSITY_MAP = f"""
WITH {POSITIONS}, cells AS (SELECT event_day, {CELL}, count(*) AS n_positions FROM positions GROUP BY ALL)
SELECT event_day, cell_row, cell_col,
    (cell_row + 0.5::DOUBLE) / 128 AS centre_lat, (cell_col + 0.5::DOUBLE) / 128 AS centre_lon, n_positions
FROM cells
QUALIFY row_number() OVER (PARTITION BY event_day ORDER BY n_positions DESC, cell_row, cell_col) <= 3000
"""

PORT_RANKING = f"""
WITH {PRESENCE}, visited AS (
    SELECT event_day, port_name, country, count(DISTINCT mmsi) AS n_vessels FROM presence GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY event_day ORDER BY n_vessels DESC, port_name NULLS FIRST, country NULLS FIRST
    )::INT AS port_rank
    FROM visited
)
SELECT event_day, port_rank, port_name, country,
    printf('%02d', port_rank) || ' · ' || port_name || ' · ' || country AS display_label, n_vessels
FROM ranked WHERE port_rank <= 12
"""

VESSELS_IN_PORT = f"""
WITH {PRESENCE}
SELECT event_day, row_number() OVER (
        PARTITION BY event_day ORDER BY n_positions DESC, port_name NULLS FIRST, mmsi, country NULLS FIRST
    )::INT AS list_rank,
    port_name, country, mmsi, first_time, last_time, n_positions
FROM presence
"""
