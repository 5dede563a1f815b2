"""Great-circle distance between positions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in kilometres used for every distance.
EARTH_RADIUS_KM = 6371.0088


def haversine_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Haversine distance in kilometres; NULL if any coordinate is NULL.

    The asin argument is clamped to 1.0 only where it is not NULL, because
    ``least(1.0, NULL)`` is 1.0 in Spark and would invent half the Earth's
    circumference for a missing neighbour.
    """
    p1 = F.radians(lat1)
    p2 = F.radians(lat2)
    dphi = F.radians(lat2 - lat1)
    dlmb = F.radians(lng2 - lng1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    root = F.sqrt(a)
    clamped = F.when(root > 1.0, F.lit(1.0)).otherwise(root)
    return F.lit(2.0 * EARTH_RADIUS_KM) * F.asin(clamped)
