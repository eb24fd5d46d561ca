"""Great-circle geometry on a sphere, x being longitude and y latitude."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def haversine_km(x1, y1, x2, y2, radius_km: float = EARTH_RADIUS_KM) -> Column:
    lat1, lat2 = F.radians(y1), F.radians(y2)
    dlat = F.radians(y2 - y1)
    dlon = F.radians(x2 - x1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(lat1) * F.cos(lat2) * F.pow(F.sin(dlon / 2), 2)
    return F.lit(2 * radius_km) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


# Distances equal to this many decimals (a micrometre) count as ties.
TIE_DECIMALS = 9


def lat_cell_deg(radius_km: float, earth_km: float = EARTH_RADIUS_KM) -> float:
    """Latitude span in degrees of ``radius_km`` along a meridian."""
    import math

    return math.degrees(radius_km / earth_km)
