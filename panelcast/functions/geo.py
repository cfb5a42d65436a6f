"""Geospatial column expressions. Coordinates are in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import cos, radians, sin


def unit_vector(latitude: Column | str, longitude: Column | str) -> dict[str, Column]:
    """Convert coordinates to x, y and z on the unit sphere, avoiding discontinuities at the poles and date line."""
    lat = radians(latitude)
    lon = radians(longitude)
    return {"x": cos(lat) * cos(lon), "y": cos(lat) * sin(lon), "z": sin(lat)}


def haversine(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Return the haversine of the central angle between two points, which increases with great-circle distance."""
    lat_term = F.pow(sin(radians(lat_b - lat_a) / 2), 2)
    lon_term = F.pow(sin(radians(lon_b - lon_a) / 2), 2)
    return lat_term + cos(radians(lat_a)) * cos(radians(lat_b)) * lon_term
