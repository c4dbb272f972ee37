"""Great-circle distances as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in kilometres (IUGG mean radius).
EARTH_RADIUS_KM = 6371.0088

# Statute mile in kilometres.
KM_PER_MILE = 1.609344


def haversine_km(lat1, lon1, lat2, lon2) -> Column:
    """Haversine distance in km between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = F.radians(lat2) - F.radians(lat1)
    dlmb = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    a = F.least(F.lit(1.0), F.greatest(F.lit(0.0), a))
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(a))
