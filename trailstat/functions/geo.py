"""Step distances between two GPS points, as native Spark column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in metres, used by the great-circle formula.
EARTH_RADIUS_M = 6371008.3

# The legacy formula's tuned radii: 7,042,000 m west of 7.13 E, 8,946,000 m from 7.13 E on.
LEGACY_RADIUS_WEST_M = 7042000.0
LEGACY_RADIUS_EAST_M = 8946000.0
LEGACY_RADIUS_SPLIT_LON = 7.13

# Step distances are kept with four decimals; sums over them are exact in this type.
DISTANCE_TYPE = "decimal(18,4)"


def _sin2_half(delta: Column) -> Column:
    return F.pow(F.sin(delta / 2.0), 2)


def legacy_distance(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """The historical interval-report distance.

    The longitude term reuses the latitude difference, so a step due east measures 0 and
    ``lon2`` plays no part; the radius depends on which side of 7.13 E the earlier point lies.
    """
    dlat = F.radians(lat2 - lat1)
    h = _sin2_half(dlat)
    a = h + F.cos(F.radians(lat2)) * F.cos(F.radians(lat1)) * h
    radius = F.when(lon1 < LEGACY_RADIUS_SPLIT_LON, F.lit(LEGACY_RADIUS_WEST_M)).otherwise(
        F.lit(LEGACY_RADIUS_EAST_M)
    )
    return radius * 2.0 * F.atan2(F.sqrt(a), F.sqrt(1.0 - a))


def haversine_distance(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in metres on a sphere of the mean Earth radius."""
    a = _sin2_half(F.radians(lat2 - lat1)) + F.cos(F.radians(lat1)) * F.cos(
        F.radians(lat2)
    ) * _sin2_half(F.radians(lon2 - lon1))
    return 2.0 * EARTH_RADIUS_M * F.atan2(F.sqrt(a), F.sqrt(1.0 - a))


def map_tile(lat: Column, lon: Column, zoom: int) -> Column:
    """The web map tile ``(x, y)`` of a point; NULL outside the map's square."""
    phi = F.radians(lat)
    x = F.floor((lon + 180.0) / 360.0 * 2.0**zoom).cast("int")
    y = F.floor((1.0 - F.ln(F.tan(phi) + 1.0 / F.cos(phi)) / math.pi) / 2.0 * 2.0**zoom).cast("int")
    return F.when(lat.between(-85.05, 85.05) & (lon >= -180.0) & (lon < 180.0), F.struct(x.alias("x"), y.alias("y")))


METHODS = {"legacy": legacy_distance, "haversine": haversine_distance}


def distance_m(
    lat1: Column, lon1: Column, lat2: Column, lon2: Column, method: str = "haversine"
) -> Column:
    """Distance in metres, rounded half-up to 4 decimals, as ``decimal(18,4)``.

    ``method`` is ``"haversine"`` (true great circle) or ``"legacy"`` (the tuned formula of the
    historical reports). Rounding a double half-up follows its shortest decimal form.
    """
    try:
        formula = METHODS[method]
    except KeyError:
        raise ValueError(f"unknown distance method {method!r}; use one of {sorted(METHODS)}")
    return F.round(formula(lat1, lon1, lat2, lon2), 4).cast(DISTANCE_TYPE)
