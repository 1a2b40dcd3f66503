"""Spike detection, gap filling and compression of trajectories, using one point per id and tick.

`carried` lists additional columns to pass through from each point's source sample.
"""

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    inline,
    lit,
    percentile_approx,
    sequence,
    sort_array,
    struct,
    when,
    zip_with,
)

from wheeltrack.functions.geo import EARTH_RADIUS_KM, haversine_m
from wheeltrack.operators.pieces import align_batches_to_keys
from wheeltrack.operators.samples import filter_located, build_ordered_points
from wheeltrack.storage import materialize

# Maximum plausible vehicle speed, in metres per second.
MAX_SPEED = 70.0
MAX_FILLED_GAP_S = 30
COMPRESSION_TOLERANCE_M = 10.0

# Safety margin so that floating-point rounding cannot push an error just above the tolerance.
_ROOM = 1 - 1e-7

# Maximum number of points in a trajectory piece processed by a single task.
PIECE_POINTS = 50_000

POINT = ("tick", "x", "y")
PIECE = ["id", "piece"]


def flag_spikes(
    samples: DataFrame, max_speed: float = MAX_SPEED, carried: Sequence[str] = ()
) -> DataFrame:
    """Return all points with an `is_spike` flag for position outliers.

    A point is a spike if the implied speed to both neighbours exceeds `max_speed` while the
    implied speed between those neighbours does not.
    """

    def exceeds_max_speed(start: Column, end: Column) -> Column:
        distance_m = haversine_m(end["x"], end["y"], start["x"], start["y"])
        return distance_m > max_speed * (end["tick"] - start["tick"])

    points, window = build_ordered_points(samples, *carried)
    prev = col("previous")
    curr = struct(*POINT)
    nxt = col("following")
    is_spike = (
        exceeds_max_speed(prev, curr)
        & exceeds_max_speed(curr, nxt)
        & ~exceeds_max_speed(prev, nxt)
    )
    return window.following(window.previous(points, *POINT), *POINT).select(
        "id", *POINT, *carried, coalesce(is_spike, lit(False)).alias("is_spike")
    )


def fill_gaps(
    samples: DataFrame, max_gap_s: int = MAX_FILLED_GAP_S, carried: Sequence[str] = ()
) -> DataFrame:
    """Linearly interpolate gaps of up to `max_gap_s` seconds, marking new points `is_filled`."""
    points, window = build_ordered_points(samples, *carried)
    elapsed = col("tick") - col("previous.tick")
    first_tick = when(elapsed <= max_gap_s, col("previous.tick") + 1).otherwise(
        col("tick")
    )
    is_filled = col("at") < col("tick")

    def interpolate_axis(axis: str) -> Column:
        start = col(f"previous.{axis}")
        end = col(axis)
        interpolated = (
            start + (end - start) * (col("at") - col("previous.tick")) / elapsed
        )
        return when(is_filled, interpolated).otherwise(end).alias(axis)

    return (
        window.previous(points, *POINT)
        .withColumn("at", explode(sequence(first_tick, "tick")))
        .select(
            "id",
            col("at").alias("tick"),
            *map(interpolate_axis, "xy"),
            *[when(~is_filled, col(name)).alias(name) for name in carried],
            is_filled.alias("is_filled"),
        )
    )


def compress(
    samples: DataFrame, tolerance_m: float = COMPRESSION_TOLERANCE_M
) -> DataFrame:
    """Simplify trajectories so that dropped points can be interpolated to within `tolerance_m`.

    Uses Douglas-Peucker with time-synchronized distance as the error (Meratnia and de By,
    "Spatiotemporal Compression Techniques for Moving Point Objects", EDBT 2004).
    """

    def simplify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, starts in align_batches_to_keys(batches):
            mask = _douglas_peucker_mask(
                *(rows[name].to_numpy() for name in POINT), starts, tolerance_m
            )
            yield from rows.filter(mask).drop_columns("piece").to_batches()

    def simplify_pieces(pieces: DataFrame) -> DataFrame:
        sorted_df = pieces.select("id", *POINT, "piece").sortWithinPartitions(
            *PIECE, "tick"
        )
        return sorted_df.mapInArrow(
            simplify_batches, "id string, tick bigint, x double, y double"
        )

    points, window = build_ordered_points(samples)
    points = points.select("id", *POINT, lit(0).cast("long").alias("piece"))
    sample_counts = filter_located(samples).groupBy("id").count()
    long_ids = materialize(sample_counts.filter(col("count") > PIECE_POINTS))
    if long_ids.isEmpty():
        return simplify_pieces(points.repartition("id") if window.is_sliced else points)
    short_df, long_df = (
        points.join(long_ids, "id", how) for how in ("left_anti", "left_semi")
    )
    pieces = short_df.unionByName(_split_long_trajectories(long_df, tolerance_m))
    return simplify_pieces(pieces.repartition(*PIECE)).distinct()


def _split_long_trajectories(points: DataFrame, tolerance_m: float) -> DataFrame:
    """Run the initial Douglas-Peucker splits in Spark until each piece fits in a single task.

    An oversized piece that is within tolerance is reduced to its endpoints. Any other is split at
    its maximum-error point, and also at its median tick if that split would be unbalanced.
    Adjacent pieces share the split point.
    """
    tick = col("tick")
    first = col("first")
    last = col("last")
    fraction = (tick - first["tick"]) / (last["tick"] - first["tick"])
    interpolated = [
        first[axis] + fraction * (last[axis] - first[axis]) for axis in "xy"
    ]
    error = struct(haversine_m("x", "y", *interpolated).alias("metres"), "tick")
    needs_split = col("worst.metres") > tolerance_m * _ROOM
    max_error_tick = col("worst.tick")
    q1, median, q3 = (col("quartiles")[i] for i in range(3))
    balanced_tick = when(max_error_tick.between(q1, q3), max_error_tick).otherwise(
        median
    )
    starts = array_distinct(
        sort_array(array(first["tick"], max_error_tick, balanced_tick))
    )
    ends = array_append(F.slice(starts, 2, 2), last["tick"])
    piece_ids = zip_with(
        starts, ends, lambda start, end: when(tick.between(start, end), start)
    )

    finished, columns = [], points.columns
    while True:
        points = materialize(points)
        stats = points.groupBy(*PIECE).agg(
            F.min(struct(*POINT)).alias("first"),
            F.max(struct(*POINT)).alias("last"),
            percentile_approx("tick", [0.25, 0.5, 0.75], 100).alias("quartiles"),
            count("*").alias("n_points"),
        )
        stats = materialize(stats.filter(col("n_points") > PIECE_POINTS))
        if stats.isEmpty():
            return reduce(DataFrame.unionByName, finished, points)
        max_errors = (
            points.join(stats, PIECE).groupBy(*PIECE).agg(F.max(error).alias("worst"))
        )
        stats = materialize(stats.join(max_errors, PIECE))
        finished.append(points.join(stats, PIECE, "left_anti"))
        finished.append(
            stats.filter(~needs_split).select(*PIECE, inline(array(first, last)))
        )
        to_split = points.join(stats.filter(needs_split), PIECE)
        points = to_split.withColumn("piece", explode(array_compact(piece_ids))).select(
            columns
        )


def _douglas_peucker_mask(
    tick: np.ndarray,
    x: np.ndarray,
    y: np.ndarray,
    starts: np.ndarray,
    tolerance_m: float,
) -> np.ndarray:
    """Return a boolean mask of the points to keep.

    Vectorized across pieces: each iteration splits every segment that exceeds the tolerance.
    """
    mask = np.zeros(len(tick), dtype=bool)
    mask[starts] = mask[starts - 1] = True
    lon, lat = np.radians(x), np.radians(y)
    # Errors are compared as haversine values rather than in metres.
    threshold = np.sin(tolerance_m / (2000 * EARTH_RADIUS_KM)) ** 2 * _ROOM
    candidates = np.flatnonzero(~mask)
    while len(candidates):
        kept_indices = np.flatnonzero(mask)
        insert_pos = np.searchsorted(kept_indices, candidates)
        left, right = kept_indices[insert_pos - 1], kept_indices[insert_pos]
        fraction = (tick[candidates] - tick[left]) / (tick[right] - tick[left])
        interp_lon, interp_lat = (
            a[left] + fraction * (a[right] - a[left]) for a in (lon, lat)
        )
        hav_lon = np.sin((lon[candidates] - interp_lon) / 2) ** 2
        hav_lat = np.sin((lat[candidates] - interp_lat) / 2) ** 2
        error = hav_lat + np.cos(lat[candidates]) * np.cos(interp_lat) * hav_lon

        is_segment_start = mask[candidates - 1]
        segment_ids = np.cumsum(is_segment_start) - 1
        max_error = np.maximum.reduceat(error, np.flatnonzero(is_segment_start))[
            segment_ids
        ]
        peaks = np.flatnonzero((error == max_error) & (max_error > threshold))
        mask[candidates[peaks[np.diff(segment_ids[peaks], prepend=-1) > 0]]] = True
        candidates = candidates[(max_error > threshold) & ~mask[candidates]]
    return mask
