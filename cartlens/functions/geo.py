"""Geospatial distance functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import asin, cos, radians, sin, sqrt, when

from cartlens.functions import ColumnOrName

EARTH_RADIUS_KM = 6371.0


def great_circle_km(
    from_latitude: ColumnOrName,
    from_longitude: ColumnOrName,
    to_latitude: ColumnOrName,
    to_longitude: ColumnOrName,
) -> Column:
    """Return the haversine distance between two points in degrees; null if either is missing."""
    lat1 = radians(from_latitude)
    lat2 = radians(to_latitude)
    sin_dlat = sin((lat2 - lat1) / 2)
    sin_dlon = sin((radians(to_longitude) - radians(from_longitude)) / 2)
    haversine = sin_dlat * sin_dlat + cos(lat1) * cos(lat2) * sin_dlon * sin_dlon
    # Clamp to 1: for antipodal points, rounding error can exceed the domain of asin.
    return (
        2 * EARTH_RADIUS_KM * asin(sqrt(when(haversine > 1, 1.0).otherwise(haversine)))
    )
