"""Geospatial expressions for WGS-84 coordinates in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    conv,
    expr,
    floor,
    greatest,
    least,
    lit,
    shiftleft,
    sqrt,
    try_divide,
)

EARTH_RADIUS_M = 6_371_000
METRES_PER_DEGREE = 111_195


def valid_position(lat: str = "lat", lng: str = "lng") -> Column:
    """Check that coordinates are in range and not (0, 0), which devices send when they have no GPS fix."""
    return expr(
        f"{lat} >= -90 AND {lat} <= 90 AND {lng} >= -180 AND {lng} <= 180 AND ({lat} != 0 OR {lng} != 0)"
    )


def great_circle_m(lat_a: str, lng_a: str, lat_b: str, lng_b: str) -> Column:
    """Return the haversine distance in metres between two positions, or null if any coordinate is null."""
    haversine = (
        f"pow(sin(radians({lat_b} - {lat_a}) / 2), 2)"
        f" + cos(radians({lat_a})) * cos(radians({lat_b})) * pow(sin(radians({lng_b} - {lng_a}) / 2), 2)"
    )
    return expr(
        f"{2 * EARTH_RADIUS_M} * asin(sqrt(if({haversine} > 1, 1, {haversine})))"
    )


def offset_m(
    from_lat: str, from_lng: str, to_lat: str, to_lng: str, at_lat: str = "lat"
) -> tuple[Column, Column]:
    """Return the east and north offsets in metres, using an equirectangular projection at latitude ``at_lat``."""
    east = expr(
        f"({to_lng} - {from_lng}) * ({METRES_PER_DEGREE} * cos(radians({at_lat})))"
    )
    north = expr(f"({to_lat} - {from_lat}) * {METRES_PER_DEGREE}")
    return east, north


def project_on_segment() -> tuple[Column, Column]:
    """Project ``(lat, lng)`` onto the segment from ``(from_lat, from_lng)`` to ``(to_lat, to_lng)``.

    Returns the nearest point's fractional position along the segment (0 to 1) and the distance to
    that point in metres.
    """
    east, north = offset_m("from_lat", "from_lng", "lat", "lng")
    seg_east, seg_north = offset_m("from_lat", "from_lng", "to_lat", "to_lng")
    raw_fraction = try_divide(
        east * seg_east + north * seg_north, seg_east * seg_east + seg_north * seg_north
    )
    fraction = least(greatest(raw_fraction, lit(0.0)), lit(1.0))
    return fraction, sqrt(
        (east - fraction * seg_east) ** 2 + (north - fraction * seg_north) ** 2
    )


def z_order_index(row: Column, column: Column) -> Column:
    """Return the Z-order (Morton) index of a grid cell, which preserves spatial locality."""
    row, column = (floor(index).bitwiseAND(2**32 - 1) for index in (row, column))
    return shiftleft(_spread_bits(row), 1).bitwiseOR(_spread_bits(column))


def _spread_bits(value: Column) -> Column:
    """Insert a zero before each bit by parsing the binary representation as base 4."""
    return conv(F.bin(value), 4, -10).cast("bigint")
