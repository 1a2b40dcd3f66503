"""Distance and spatial indexing expressions for longitude `x` and latitude `y`."""

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atan2,
    col,
    cos,
    floor,
    greatest,
    least,
    lit,
    radians,
    shiftleft,
    sin,
    sqrt,
    try_divide,
)

from wheeltrack.functions.columns import column
from wheeltrack.functions.numbers import nan_to_null

EARTH_RADIUS_KM = 6371
METRES_PER_DEGREE = 111195.0

Z_ORDER_BITS = 20


def is_valid_position(x: Column | str = "x", y: Column | str = "y") -> Column:
    return column(x).between(-180, 180) & column(y).between(-90, 90)


def haversine_m(
    x1: Column | str, y1: Column | str, x2: Column | str, y2: Column | str
) -> Column:
    """Return the great-circle distance in metres, or null unless all coordinates are finite."""
    sin_half_dlon = sin(radians(column(x2) - column(x1)) / 2)
    sin_half_dlat = sin(radians(column(y2) - column(y1)) / 2)
    hav = (
        F.pow(sin_half_dlat, 2)
        + cos(radians(y1)) * cos(radians(y2)) * sin_half_dlon * sin_half_dlon
    )
    # Rounding error can push the haversine just outside [0, 1] for identical or antipodal points.
    central_angle = 2 * atan2(sqrt(F.abs(hav)), sqrt(F.abs(1 - hav)))
    return nan_to_null(central_angle * EARTH_RADIUS_KM * 1000)


def cartesian_m(x: Column | str = "x", y: Column | str = "y") -> list[Column]:
    """Convert a position to Earth-centred Cartesian coordinates in metres.

    A grid over these coordinates has no discontinuity at the antimeridian and no singularity at
    the poles. Euclidean distance ranks pairs of positions exactly as great-circle distance does.
    """
    radius = EARTH_RADIUS_KM * 1000.0
    xy_radius = cos(radians(y)) * radius
    return [
        xy_radius * cos(radians(x)),
        xy_radius * sin(radians(x)),
        sin(radians(y)) * radius,
    ]


def segment_projection() -> tuple[Column, Column]:
    """Project the point (`x`, `y`) onto the segment from (`x0`, `y0`) to (`x1`, `y1`).

    Returns the fractional position of the closest point along the segment and the distance to it
    in metres, measured in the local tangent plane at the input point's latitude.
    """
    east_scale = cos(radians("y")) * METRES_PER_DEGREE
    point_east = (col("x") - col("x0")) * east_scale
    point_north = (col("y") - col("y0")) * METRES_PER_DEGREE
    end_east = (col("x1") - col("x0")) * east_scale
    end_north = (col("y1") - col("y0")) * METRES_PER_DEGREE
    projected = try_divide(
        point_east * end_east + point_north * end_north,
        F.pow(end_east, 2) + F.pow(end_north, 2),
    )
    fraction = least(greatest(projected, lit(0.0)), lit(1.0))
    dx = point_east - fraction * end_east
    dy = point_north - fraction * end_north
    return fraction, sqrt(F.pow(dx, 2) + F.pow(dy, 2))


def z_order(x: Column | str = "x", y: Column | str = "y") -> Column:
    """Return a Z-order (Morton) sort key that approximately preserves spatial locality."""
    max_cell = 2**Z_ORDER_BITS - 1
    axes = [
        floor((column(x) + 180) / 360 * max_cell),
        floor((column(y) + 90) / 180 * max_cell),
    ]
    interleaved_bits = (
        shiftleft(axis.bitwiseAND(1 << bit), bit + axis_index)
        for bit in range(Z_ORDER_BITS)
        for axis_index, axis in enumerate(axes)
    )
    return reduce(add, interleaved_bits)
