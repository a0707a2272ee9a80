"""Geospatial expressions for coordinates in degrees, assuming a spherical Earth."""

from pyspark.sql import Column
from pyspark.sql.functions import asin, cos, radians, sin, sqrt

from voltfare.functions.numeric import clip

EARTH_RADIUS_KM = 6371.0


def haversine_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Return the great-circle distance between two points in kilometres."""
    lat_a, lon_a, lat_b, lon_b = map(radians, (lat_a, lon_a, lat_b, lon_b))
    hav_central_angle = _haversine(lat_a - lat_b) + cos(lat_a) * cos(
        lat_b
    ) * _haversine(lon_a - lon_b)
    return 2 * EARTH_RADIUS_KM * asin(sqrt(clip(hav_central_angle, 0, 1)))


def unit_vector(lat: Column, lon: Column) -> dict[str, Column]:
    """Convert latitude and longitude to Cartesian ``x``, ``y`` and ``z`` on the unit sphere.

    Euclidean distances between these points preserve the ordering of great-circle distances and need no special
    handling at the poles or the antimeridian.
    """
    lat, lon = radians(lat), radians(lon)
    return {"x": cos(lat) * cos(lon), "y": cos(lat) * sin(lon), "z": sin(lat)}


def _haversine(angle: Column) -> Column:
    return sin(angle / 2) ** 2
