"""DuckDB reference SQL for the dimension queries."""

from vesselflow.queries.shared_sql import VALID_MMSI, PRESENCE, TRAJECTORIES

_ATTRIBUTE_FILTERS = {
    "vessel_name": "vessel_name IS NOT NULL",
    "imo": "imo IS NOT NULL",
    "call_sign": "call_sign IS NOT NULL",
    "vessel_type": "vessel_type IS NOT NULL",
    "length_m": "length_m > 0 AND isfinite(length_m)",
    "width_m": "width_m > 0 AND isfinite(width_m)",
    "transceiver_class": "transceiver_class IS NOT NULL",
}


def _most_frequent_join(name: str) -> str:
    return f"""LEFT JOIN (
        SELECT mmsi, {name} FROM ais_messages WHERE {_ATTRIBUTE_FILTERS[name]} GROUP BY mmsi, {name}
        QUALIFY row_number() OVER (PARTITION BY mmsi ORDER BY count(*) DESC, {name}) = 1
    ) USING (mmsi)"""


_VESSELS_SUBQUERY = f"(SELECT mmsi, count(*) AS n_messages FROM ais_messages WHERE {VALID_MMSI} GROUP BY mmsi)"
_KNOWN_TYPE_JOIN = (
    "LEFT JOIN vessel_types ON vessel_type = type_code AND type_code BETWEEN 1 AND 99"
)
_GROUPS_CTE = f"""vessel_groups AS (
    SELECT mmsi, coalesce(type_group, 'desconocido') AS type_group
    FROM {_VESSELS_SUBQUERY} {_most_frequent_join("vessel_type")} {_KNOWN_TYPE_JOIN}
)"""

VESSEL_DIMENSION = f"""
SELECT mmsi, {", ".join(_ATTRIBUTE_FILTERS)}, n_messages
FROM {_VESSELS_SUBQUERY} {" ".join(map(_most_frequent_join, _ATTRIBUTE_FILTERS))}
"""

TOP_TYPES_BY_MESSAGES = f"""
SELECT row_number() OVER (ORDER BY count(*) DESC, vessel_type NULLS FIRST)::INT AS type_rank, vessel_type,
    coalesce(type_name, 'desconocido') AS type_name, count(*) AS n_positions,
    avg(sog) FILTER (isfinite(sog)) AS mean_sog
FROM ais_messages {_KNOWN_TYPE_JOIN} GROUP BY vessel_type, vessel_types.type_name QUALIFY type_rank <= 10
"""

MEAN_SPEED_BY_TYPE = f"""
SELECT coalesce(type_code, 0)::INT AS type_code, coalesce(type_name, 'desconocido') AS type_name,
    coalesce(type_group, 'desconocido') AS type_group, count(*) AS n_positions,
    count(DISTINCT mmsi) AS n_vessels, avg(sog) FILTER (isfinite(sog)) AS mean_sog_raw,
    avg(sog) FILTER (sog BETWEEN 0 AND 60) AS mean_sog_clean
FROM ais_messages {_KNOWN_TYPE_JOIN} GROUP BY ALL
"""

PORT_USE_BY_GROUP = f"""
WITH {PRESENCE}, {_GROUPS_CTE}
SELECT port_name, country, type_group, count(DISTINCT mmsi) AS n_vessels, count(*) AS n_vessel_days,
    sum(n_positions)::BIGINT AS n_positions
FROM presence JOIN vessel_groups USING (mmsi) GROUP BY ALL
"""

DISTANCE_BY_GROUP = f"""
WITH {TRAJECTORIES}, {_GROUPS_CTE}
SELECT event_day, type_group, count(*) AS n_vessels, sum(n_positions)::BIGINT AS n_positions,
    sum(distance_km) AS total_km, median(distance_km) AS median_km,
    sum(mean_sog * n_positions) / sum(n_positions) AS mean_sog
FROM trajectories JOIN vessel_groups USING (mmsi) GROUP BY event_day, type_group
"""
