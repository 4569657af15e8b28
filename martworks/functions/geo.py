"""Great-circle distance and unit-sphere coordinates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def _col(c) -> Column:
    return F.col(c) if isinstance(c, (str,)) else (c if isinstance(c, Column) else F.lit(c))


def haversine_km(lat1, lon1, lat2, lon2) -> Column:
    """Haversine distance in km between two points given in degrees.

    NULL when any coordinate is NULL; the ``asin`` argument is clamped to 1 so
    rounding never yields NaN for antipodal points.
    """
    phi1, phi2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dphi = phi2 - phi1
    dlmb = F.radians(_col(lon2)) - F.radians(_col(lon1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(dlmb / 2), 2)
    guarded = F.when(a.isNotNull(), F.least(F.lit(1.0), F.sqrt(a)))
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(guarded)


def sphere_xyz(lat, lon) -> tuple[Column, Column, Column]:
    """Point on a sphere of the earth's radius, in km, for grid bucketing."""
    phi, lmb = F.radians(_col(lat)), F.radians(_col(lon))
    r = F.lit(EARTH_RADIUS_KM)
    return r * F.cos(phi) * F.cos(lmb), r * F.cos(phi) * F.sin(lmb), r * F.sin(phi)
