"""Geospatial distance functions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, cos, radians, sin, sqrt, when

EARTH_RADIUS_KM = 6371.0


def great_circle_km(
    lon_a: Column, lat_a: Column, lon_b: Column, lat_b: Column
) -> Column:
    """Return the haversine distance in km for coordinates in degrees, or null if any is null."""
    lat_term = F.pow(sin(radians(lat_b - lat_a) / 2), 2)
    lon_term = F.pow(sin(radians(lon_b - lon_a) / 2), 2)
    haversine = lat_term + cos(radians(lat_a)) * cos(radians(lat_b)) * lon_term
    # Floating-point error can push the value slightly above 1 for antipodal points.
    clamped = when(haversine > 1, 1.0).otherwise(F.abs(haversine))
    return 2 * EARTH_RADIUS_KM * asin(sqrt(clamped))
