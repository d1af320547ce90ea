"""Geospatial expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371


def place(latitude: Column, longitude: Column) -> Column:
    """Convert degrees to a struct of `lat` and `lng` in radians, or null if either is null or out of range."""
    is_valid = (F.abs(latitude) <= 90) & (F.abs(longitude) <= 180)
    return F.when(
        is_valid,
        F.struct(F.radians(latitude).alias("lat"), F.radians(longitude).alias("lng")),
    )


def great_circle_km(origin: Column, destination: Column) -> Column:
    """Return the haversine distance between two points in kilometers, or null if either point is null."""

    def haversine(coordinate: str) -> Column:
        return F.pow(F.sin((destination[coordinate] - origin[coordinate]) / 2), 2)

    half_chord = F.sqrt(
        haversine("lat")
        + F.cos(origin["lat"]) * F.cos(destination["lat"]) * haversine("lng")
    )
    # Clamp to 1, since floating-point error can push the value slightly above it for antipodal points.
    return 2 * EARTH_RADIUS_KM * F.asin(F.when(half_chord > 1, 1).otherwise(half_chord))
