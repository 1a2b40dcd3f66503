"""Matches positions against the road network, whose lanes are straight segments.

The network grows with the map, so it has no broadcast hint. Spark broadcasts it when it is small,
and otherwise uses a shuffle join and splits the skewed partitions of busy lanes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    cos,
    explode,
    floor,
    greatest,
    least,
    lit,
    radians,
    sequence,
    struct,
    try_divide,
)

from wheeltrack.functions.columns import once
from wheeltrack.functions.geo import (
    METRES_PER_DEGREE,
    is_valid_position,
    segment_projection,
)
from wheeltrack.functions.numbers import is_finite
from wheeltrack.operators.lookups import look_up
from wheeltrack.storage import materialize

LANE_RADIUS_M = 10.0
CELL_SIZE_M = 25.0
# Pads the search radius to include distances that round down to it.
ROUNDING_MARGIN_M = 0.001

CELL_KEY = ["cell_row", "cell_column"]


def _cell_width_degrees(cell_size_m: Column | float) -> Column:
    """Return the degrees of longitude that span at least `cell_size_m` throughout a grid row."""
    cell_height = cell_size_m / METRES_PER_DEGREE
    cell_row = col("cell_row")
    max_abs_latitude = greatest(F.abs(cell_row), F.abs(cell_row + 1)) * cell_height
    return cell_height / greatest(cos(radians(max_abs_latitude)), lit(1e-9))


def with_grid_cell(positions: DataFrame, cell_size_m: Column | float) -> DataFrame:
    """Add each position's `CELL_KEY` columns. Cells are roughly square at every latitude."""
    with_cell_row = positions.withColumn(
        "cell_row", floor(col("y") / (cell_size_m / METRES_PER_DEGREE))
    )
    return with_cell_row.withColumn(
        "cell_column", floor(col("x") / _cell_width_degrees(cell_size_m))
    )


def index_lanes_by_cell(
    lanes: DataFrame, cell_size_m: Column | float, radius_m: Column | float
) -> DataFrame:
    """Explode each lane into one row per grid cell (`CELL_KEY`) within `radius_m` of it.

    Lanes are clipped to each grid row, so the cell count scales with length, not bounding box area.
    """
    cell_height = cell_size_m / METRES_PER_DEGREE
    margin = (radius_m + ROUNDING_MARGIN_M) / cell_size_m

    def explode_cell_range(start: Column, end: Column, size: Column | float) -> Column:
        low = least(start, end) / size
        high = greatest(start, end) / size
        return explode(sequence(floor(low - margin), floor(high + margin)))

    def interpolate_x(cell_row: Column, default_fraction: float) -> Column:
        fraction = try_divide(cell_row * cell_height - col("y0"), col("y1") - col("y0"))
        clamped = least(
            greatest(coalesce(fraction, lit(default_fraction)), lit(0.0)), lit(1.0)
        )
        return col("x0") + clamped * (col("x1") - col("x0"))

    cell_row = col("cell_row")
    entry_x = interpolate_x(cell_row - margin, 0.0)
    exit_x = interpolate_x(cell_row + 1 + margin, 1.0)
    return (
        lanes.filter(is_valid_position("x0", "y0") & is_valid_position("x1", "y1"))
        .withColumn("cell_row", explode_cell_range(col("y0"), col("y1"), cell_height))
        .withColumn(
            "cell_column",
            explode_cell_range(entry_x, exit_x, _cell_width_degrees(cell_size_m)),
        )
    )


def join_nearby_lanes(
    positions: DataFrame, lanes: DataFrame, radius_m: float
) -> DataFrame:
    """Join each position to every lane within `radius_m`, adding `offset_mm` and `along`."""
    along, offset_m = segment_projection()
    return (
        with_grid_cell(positions, CELL_SIZE_M)
        .join(index_lanes_by_cell(lanes, CELL_SIZE_M, radius_m), CELL_KEY)
        .withColumn("offset_mm", once(floor(offset_m * 1000 + 0.5)))
        .filter(col("offset_mm") <= radius_m * 1000)
        .withColumn("along", along)
        .drop(*CELL_KEY)
    )


def find_off_lane_samples(
    samples: DataFrame, lanes: DataFrame, radius_m: float = LANE_RADIUS_M
) -> DataFrame:
    """Return samples that are more than `radius_m` from their reported lane."""
    valid_lanes = lanes.filter(
        is_finite("x0") & is_finite("y0") & is_finite("x1") & is_finite("y1")
    )
    _, offset_m = segment_projection()
    return (
        samples.filter(is_valid_position())
        .join(valid_lanes, "lane")
        .select("id", "time_s", "x", "y", "lane", offset_m.alias("offset_m"))
        .filter(col("offset_m") > radius_m)
    )


def recover_lanes(
    samples: DataFrame, lanes: DataFrame, radius_m: float = LANE_RADIUS_M
) -> DataFrame:
    """Return samples with a missing or unknown lane, adding `nearest_lane` within `radius_m`."""
    unmatched = samples.filter(is_valid_position()).join(lanes, "lane", "left_anti")
    unmatched = materialize(unmatched.select("id", "time_s", "x", "y"))
    # Deduplicate positions and identical lane geometries so each pair is compared only once.
    unique_segments = lanes.groupBy("x0", "y0", "x1", "y1").agg(
        F.min("lane").alias("lane")
    )
    nearest = (
        join_nearby_lanes(
            unmatched.select("x", "y").distinct(), unique_segments, radius_m
        )
        .groupBy("x", "y")
        .agg(F.min(struct("offset_mm", "lane"))["lane"].alias("nearest_lane"))
    )
    return look_up(unmatched, nearest, ["x", "y"], "left").select(
        *unmatched.columns, "nearest_lane"
    )
