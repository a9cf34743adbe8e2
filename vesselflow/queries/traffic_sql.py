"""DuckDB reference SQL for the exact traffic queries on the square grid."""

from vesselflow.queries.shared_sql import (
    CELL,
    MESSAGES,
    VALID_COORDINATES,
    POSITIONS,
    SITES,
    km,
)

_CELLS = f"cells AS (SELECT {CELL}, count(*) AS n_positions FROM ais_messages WHERE {VALID_COORDINATES} GROUP BY ALL)"

BUSIEST_CELLS = f"""
WITH {SITES}, {_CELLS}, top AS (
    SELECT row_number() OVER (ORDER BY n_positions DESC, cell_row, cell_col)::INT AS cell_rank, *
    FROM cells QUALIFY cell_rank <= 10
)
SELECT top.*, port_name, country
FROM top LEFT JOIN sites ON cell_row = floor(128 * latitude) AND cell_col = floor(128 * longitude)
"""

CELLS_NEAR_PORTS = f"""
WITH {SITES}, {_CELLS}, centres AS (
    SELECT *, (cell_row + 0.5::DOUBLE) / 128 AS lat, (cell_col + 0.5::DOUBLE) / 128 AS lon FROM cells
)
SELECT cell_row, cell_col, port_name, country, n_positions,
    min({km("lat", "lon", "latitude", "longitude")}) AS distance_km
FROM centres JOIN sites ON lat BETWEEN latitude - 0.1 AND latitude + 0.1
GROUP BY ALL HAVING distance_km <= 5
"""

SECTOR_LOOKUP_RESULTS = f"""
WITH {MESSAGES}, located AS (SELECT event_day, mmsi, event_time, {CELL} FROM messages WHERE {VALID_COORDINATES}),
asked AS (
    SELECT request_id, wanted_day, {CELL} FROM sector_requests WHERE {VALID_COORDINATES}
    UNION ALL
    SELECT request_id, wanted_day, NULL, NULL FROM sector_requests WHERE ({VALID_COORDINATES}) IS NOT TRUE
)
SELECT request_id, asked.cell_row, asked.cell_col, count(event_time) AS n_positions,
    count(DISTINCT mmsi) AS n_vessels, min(event_time) AS first_time, max(event_time) AS last_time
FROM asked LEFT JOIN located
    ON wanted_day = event_day AND asked.cell_row = located.cell_row AND asked.cell_col = located.cell_col
GROUP BY ALL
"""

ZOOM_LEVELS = f"""
WITH {POSITIONS}, zoomed AS (
    SELECT k AS cells_per_degree, event_day, mmsi,
        floor(k * lat)::INT AS cell_row, floor(k * lon)::INT AS cell_col
    FROM positions, (VALUES (2), (16), (128)) levels(k)
)
SELECT cells_per_degree, event_day, cell_row, cell_col,
    count(*) AS n_positions, count(DISTINCT mmsi) AS n_vessels
FROM zoomed GROUP BY cells_per_degree, cell_row, cell_col, ROLLUP (event_day)
"""

EQUAL_AREA_TRAFFIC = f"""
WITH {POSITIONS}, bands AS (
    SELECT *, floor(128 * lat)::INT AS cell_row,
        greatest(1, round(46080 * cos(radians((floor(128 * lat) + 0.5) / 128))))::INT AS n_cols
    FROM positions
)
SELECT cell_row, floor((lon + 180) * n_cols / 360)::INT % n_cols AS cell_col, n_cols, count(*) AS n_positions,
    count(DISTINCT mmsi) AS n_vessels,
    count(DISTINCT (mmsi, floor(epoch_us(event_time) / 3.6e9))) AS n_vessel_hours
FROM bands GROUP BY ALL
"""

TRAFFIC_ZONES = f"""
WITH RECURSIVE {POSITIONS}, located AS (SELECT mmsi, {CELL} FROM positions),
busy AS (
    SELECT cell_row, cell_col, count(*) AS n_positions,
        row_number() OVER (ORDER BY cell_row, cell_col) AS cell
    FROM located GROUP BY cell_row, cell_col HAVING count(DISTINCT mmsi) >= 2
), links AS (
    SELECT a.cell AS a, b.cell AS b FROM busy a JOIN busy b
        ON b.cell_row BETWEEN a.cell_row - 1 AND a.cell_row + 1
        AND (a.cell_col - b.cell_col + 92161) % 46080 <= 2
), reach(cell, other) AS (
    SELECT cell, cell FROM busy UNION SELECT cell, b FROM reach JOIN links ON other = a
), members AS (SELECT cell, min(other) AS zone, count(*) AS zone_cells FROM reach GROUP BY cell),
vessels AS (
    SELECT zone, count(DISTINCT mmsi) AS zone_vessels
    FROM located JOIN busy USING (cell_row, cell_col) JOIN members USING (cell) GROUP BY zone
)
SELECT own.cell_row, own.cell_col, own.n_positions, lowest.cell_row AS zone_cell_row,
    lowest.cell_col AS zone_cell_col, zone_cells, zone_vessels
FROM members JOIN vessels USING (zone)
JOIN busy own ON own.cell = members.cell JOIN busy lowest ON lowest.cell = zone
"""
