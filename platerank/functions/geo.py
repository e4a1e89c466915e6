"""Geospatial functions for a spherical Earth. Coordinates are SQL expressions in degrees."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import expr

EARTH_RADIUS_M = 6_371_000


def distance_m(lat_a: str, lng_a: str, lat_b: str, lng_b: str) -> Column:
    """Return the haversine great-circle distance in metres, or null if any coordinate is null."""
    haversine = f"""
        pow(sin(radians({lat_b} - {lat_a}) / 2), 2)
        + cos(radians({lat_a})) * cos(radians({lat_b}))
          * pow(sin(radians({lng_b} - {lng_a}) / 2), 2)"""
    return expr(f"""
        CASE WHEN {lat_a} + {lng_a} + {lat_b} + {lng_b} IS NOT NULL
             THEN 2 * {EARTH_RADIUS_M} * asin(sqrt(least({haversine}, 1))) END""")


def to_cartesian(lat: str, lng: str) -> tuple[Column, Column, Column]:
    """Convert to Earth-centred x, y, z in metres, avoiding pole and antimeridian edge cases."""
    return (
        expr(f"{EARTH_RADIUS_M} * cos(radians({lat})) * cos(radians({lng}))"),
        expr(f"{EARTH_RADIUS_M} * cos(radians({lat})) * sin(radians({lng}))"),
        expr(f"{EARTH_RADIUS_M} * sin(radians({lat}))"),
    )


def chord_length_m(arc_m: float) -> float:
    """Return the straight-line distance between two points ``arc_m`` apart along the surface."""
    return 2 * EARTH_RADIUS_M * math.sin(arc_m / (2 * EARTH_RADIUS_M))
