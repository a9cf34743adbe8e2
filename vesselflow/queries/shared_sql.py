"""Shared CTEs and expressions for the DuckDB reference queries.

The SQL is deliberately naive, using full-table windows and all-pairs joins, so that it shares no
optimizations with the Spark code it validates.
"""


def day_of(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))::DATE"


def hours(start: str, end: str) -> str:
    return f"((epoch_us({end}) - epoch_us({start})) / 1e6 / 3600)"


def km(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    return f"""(CASE WHEN {lat1} IS NOT NULL AND {lat2} IS NOT NULL THEN 2 * 6371 * asin(least(1, sqrt(abs(
        pow(sin(radians({lat2} - {lat1}) / 2), 2)
        + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2)
    )))) END)"""


def parse_decimal(text: str) -> str:
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    value = f"try_cast(trim({text}) AS DOUBLE)"
    return f"CASE WHEN regexp_full_match(trim({text}), '{pattern}') AND isfinite({value}) THEN {value} END"


VALID_MMSI = "regexp_full_match(mmsi, '[0-9]{9}') AND mmsi <> '000000000'"
# isfinite is required: Parquet statistics exclude NaN, so DuckDB may drop a range predicate as redundant.
VALID_COORDINATES = (
    "isfinite(lat) AND isfinite(lon) AND abs(lat) <= 90 AND abs(lon) <= 180"
)
IS_VALID = f"""coalesce({VALID_MMSI} AND event_time IS NOT NULL AND {VALID_COORDINATES}
    AND NOT (lat = 0 AND lon = 0) AND isfinite(sog) AND isfinite(cog)
    AND sog BETWEEN 0 AND 60 AND cog >= 0 AND cog < 360, false)"""
CELL = "floor(128 * lat)::INT AS cell_row, floor(128 * lon)::INT AS cell_col"

MESSAGES = f"""messages AS (
    SELECT *, {day_of("event_time")} AS event_day, {IS_VALID} AS is_valid FROM ais_messages
)"""

POSITIONS = f"""{MESSAGES}, positions AS (
    SELECT * FROM messages WHERE is_valid
    QUALIFY row_number() OVER (
        PARTITION BY mmsi, event_time
        ORDER BY batch_no, lat, lon, sog, cog, heading, vessel_name, imo, call_sign, vessel_type,
            nav_status, length_m, width_m, draft_m, cargo, transceiver_class, source_file
    ) = 1
)"""

SEGMENTS = f"""{POSITIONS}, lagged AS (
    SELECT *, lag(event_time) OVER track AS prev_time, lag(event_day) OVER track AS prev_day,
        lag(lat) OVER track AS prev_lat, lag(lon) OVER track AS prev_lon
    FROM positions WINDOW track AS (PARTITION BY mmsi ORDER BY event_time)
), segments AS (
    SELECT *, coalesce({km("prev_lat", "prev_lon", "lat", "lon")}, 0) AS km,
        {hours("prev_time", "event_time")} AS elapsed, coalesce(prev_day = event_day, false) AS in_day
    FROM lagged
)"""

TRAJECTORIES = f"""{SEGMENTS}, trajectories AS (
    SELECT event_day, mmsi, count(*) AS n_positions,
        min(event_time) AS first_time, max(event_time) AS last_time,
        arg_min(lat, event_time) AS first_lat, arg_min(lon, event_time) AS first_lon,
        arg_max(lat, event_time) AS last_lat, arg_max(lon, event_time) AS last_lon,
        sum(if(in_day, km, 0)) AS distance_km, avg(sog) AS mean_sog
    FROM segments GROUP BY ALL
)"""

FEATURES = f"""{TRAJECTORIES}, features AS (
    SELECT event_day, mmsi, n_positions, round(mean_sog, 6) AS mean_sog,
        CASE WHEN epoch_us(last_time) - epoch_us(first_time) >= 600000000
            THEN round(distance_km / 1.852 / {hours("first_time", "last_time")}, 6) END AS track_knots
    FROM trajectories
), history AS (
    SELECT days.event_day, count(past.mmsi) AS history_rows, quantile_cont(past.mean_sog, 0.99) AS p99_sog
    FROM (SELECT DISTINCT event_day FROM features) days
    LEFT JOIN features past
        ON past.track_knots IS NOT NULL AND days.event_day - past.event_day BETWEEN 1 AND 14
    GROUP BY ALL
)"""

PARSED_PORTS = f"""parsed_ports AS (
    SELECT {parse_decimal("port_number")} AS port_number, port_name, country,
        {parse_decimal("latitude")} AS latitude, {parse_decimal("longitude")} AS longitude
    FROM port_index
)"""

SITES = f"""{PARSED_PORTS}, sites AS (
    SELECT port_name, country, latitude, longitude FROM parsed_ports
    WHERE port_number IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180
), site_zones AS (
    SELECT sites.*, (floor(48 * latitude) + up)::INT AS zone_row,
        ((floor(48 * longitude) + east + 25920) % 17280 - 8640)::INT AS zone_col,
        up = 0 AND east = 0 AS is_centre
    FROM sites, range(-1, 2) ups(up), range(-1, 2) easts(east)
    WHERE abs(floor(48 * latitude) + up) <= 4320
), port_zones AS (
    SELECT port_name, country, zone_row, zone_col, bool_or(is_centre) AS is_centre
    FROM site_zones GROUP BY ALL
)"""

IN_ZONE = (
    "zone_row = floor(48 * lat) AND zone_col = (floor(48 * lon) + 8640) % 17280 - 8640"
)

PRESENCE = f"""{POSITIONS}, {SITES}, presence AS (
    SELECT event_day, mmsi, port_name, country, count(*) AS n_positions,
        min(event_time) AS first_time, max(event_time) AS last_time
    FROM positions JOIN port_zones ON {IN_ZONE} GROUP BY ALL
)"""

TRAFFIC = f"""traffic AS (
    SELECT event_day, hour(make_timestamp(epoch_us(event_time)))::INT AS event_hour, {CELL},
        count(*) AS n_positions, count(DISTINCT mmsi) AS n_vessels
    FROM positions GROUP BY ALL
)"""

MESSAGE_COLUMNS = """mmsi, event_time, lat, lon, sog, cog, heading, vessel_name, imo, call_sign,
    vessel_type, nav_status, length_m, width_m, draft_m, cargo, transceiver_class"""
