"""Data quality rules that an AIS message must pass to count as a valid position."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_KNOTS = 60

# Sentinel values for "not available" in the AIS standard.
SOG_UNAVAILABLE = 102.3
COG_UNAVAILABLE = 360
HEADING_UNAVAILABLE = 511
STATUS_UNDEFINED = 15
TYPE_UNAVAILABLE = 0

# Bounding box of the study area in degrees (inclusive).
STUDY_LAT = (0, 72)
STUDY_LON = (-180, -60)

# Maps each rejection reason code to the SQL predicate a message must satisfy, in report order.
# NaN fails every range check, and a null result counts as a failure. The regex ends in \z because $
# would accept a trailing newline.
VALIDATION_RULES = {
    "mmsi_invalido": r"mmsi RLIKE r'\A[0-9]{9}\z' AND mmsi != '000000000'",
    "sin_timestamp": "event_time IS NOT NULL",
    "latitud_invalida": "lat >= -90 AND lat <= 90",
    "longitud_invalida": "lon >= -180 AND lon <= 180",
    "posicion_cero": "NOT (lat <=> 0 AND lon <=> 0)",
    "sog_invalido": f"sog >= 0 AND sog <= {MAX_KNOTS}",
    "cog_invalido": f"cog >= 0 AND cog < {COG_UNAVAILABLE}",
}


def is_valid_mmsi() -> Column:
    return F.expr(VALIDATION_RULES["mmsi_invalido"])


def is_all_zeros_mmsi() -> Column:
    return F.col("mmsi").startswith("0") & F.col("mmsi").rlike(r"\A0+\z")


def has_valid_coordinates(lat: str = "lat", lon: str = "lon") -> Column:
    return F.col(lat).between(-90, 90) & F.col(lon).between(-180, 180)


def in_study_area() -> Column:
    return F.col("lat").between(*STUDY_LAT) & F.col("lon").between(*STUDY_LON)


def is_valid_sog() -> Column:
    return F.expr(VALIDATION_RULES["sog_invalido"])


def is_valid_cog() -> Column:
    return F.expr(VALIDATION_RULES["cog_invalido"])


def is_valid() -> Column:
    """Return a predicate for valid messages that Spark can push down to the scan."""
    return F.expr(" AND ".join(f"({rule})" for rule in VALIDATION_RULES.values()))


def is_rejected() -> Column:
    return ~is_valid().eqNullSafe(True)


def reasons() -> Column:
    """Return the comma-separated reason codes of all failed rules; empty for a valid message."""
    failure_codes = (
        F.expr(f"IF({rule}, NULL, '{code}')") for code, rule in VALIDATION_RULES.items()
    )
    return F.concat_ws(",", *failure_codes)
