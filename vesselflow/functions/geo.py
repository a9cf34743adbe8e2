"""Distance and speed calculations using a spherical Earth model."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
KM_PER_DEGREE = math.radians(EARTH_RADIUS_KM)
KM_PER_NAUTICAL_MILE = 1.852


def haversine_km(
    lat1: Column | str, lon1: Column | str, lat2: Column | str, lon2: Column | str
) -> Column:
    """Return the great-circle distance in km; finite for antipodal points, null if a point is missing."""
    phi1, phi2 = F.radians(lat1), F.radians(lat2)
    sin_half_dlat = F.sin((phi2 - phi1) / 2)
    sin_half_dlon = F.sin((F.radians(lon2) - F.radians(lon1)) / 2)
    half_chord = F.sqrt(
        F.abs(sin_half_dlat**2 + F.cos(phi1) * F.cos(phi2) * sin_half_dlon**2)
    )
    km = 2 * EARTH_RADIUS_KM * F.asin(F.least(half_chord, F.lit(1.0)))
    # least() skips nulls, so missing points need an explicit null check.
    return F.when(F.isnotnull(lat1) & F.isnotnull(lat2), km)


def knots(km: Column, hours: Column) -> Column:
    """Return the speed in knots needed to cover ``km`` in ``hours``, or null if ``hours`` is 0."""
    return F.try_divide(km / KM_PER_NAUTICAL_MILE, hours)


def unit_vector(lat: Column | str, lon: Column | str) -> dict[str, Column]:
    """Convert a point to x, y, z on the unit sphere, avoiding edge cases at the poles and antimeridian."""
    phi, lam = F.radians(lat), F.radians(lon)
    return {"x": F.cos(phi) * F.cos(lam), "y": F.cos(phi) * F.sin(lam), "z": F.sin(phi)}
