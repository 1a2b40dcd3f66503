"""Audits that compare consecutive samples to detect time gaps and position jumps.

`compat=True` reproduces the arithmetic of the text reports. Ids are parsed as 32-bit integers, so
`007` equals `7` and any id that fails to parse raises an error. Times, coordinates and speeds are
rounded to 32-bit floats. A previous tick of -1, or a previous coordinate of 0, is treated as
having no previous sample.

`per` lists additional grouping columns, such as the recording. Each group is audited separately.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, format_string, raise_error

from wheeltrack.functions.geo import haversine_m
from wheeltrack.functions.numbers import nan_to_null, parse_int, single_precision
from wheeltrack.operators.samples import filter_tracked
from wheeltrack.operators.sequences import with_previous

# Maximum allowed difference, in metres, between a step's distance and its reported speed.
JUMP_TOLERANCE = 10.0

MOTION_ORDER = ("time_s", "x", "y", "speed")


def _prepare_trajectory_rows(samples: DataFrame, compat: bool) -> DataFrame:
    df = filter_tracked(samples, compat)
    if not compat or dict(df.dtypes)["id"] != "string":
        return df
    parse_error = raise_error(format_string("id '%s' is not a 32-bit integer", "id"))
    return df.withColumn("id", coalesce(parse_int("id"), parse_error).cast("string"))


def is_gap(step: int = 1) -> Column:
    return col("tick") - col("prev_tick") != step


def speed_error() -> Column:
    """Return the absolute difference of distance and reported speed; null if either is unknown."""
    return F.abs(col("distance_m") - nan_to_null("speed"))


def is_jump(tolerance: float = JUMP_TOLERANCE) -> Column:
    return speed_error() > tolerance


def time_gaps(
    samples: DataFrame, step: int = 1, compat: bool = False, per: Sequence[str] = ()
) -> DataFrame:
    """Find consecutive samples of an id that are not `step` ticks apart.

    Returns `id, prev_tick, tick`. Duplicate ticks are also reported.
    """
    keys = [*per, "id"]
    ticks = _prepare_trajectory_rows(samples, compat).select(*keys, "tick")
    pairs = with_previous(ticks, keys, ["tick"], ["tick"])
    gaps = pairs.select(*keys, col("previous.tick").alias("prev_tick"), "tick").filter(
        is_gap(step)
    )
    return gaps.filter(col("prev_tick") != -1) if compat else gaps


def step_distances(
    samples: DataFrame, compat: bool = False, per: Sequence[str] = ()
) -> DataFrame:
    """Add `tick`, `prev_tick`, `prev_x`, `prev_y` and `distance_m` from the previous sample.

    Every column of `samples` is shuffled, so select only the required columns first.
    """
    numeric_cols = {name: col(name).cast("double") for name in MOTION_ORDER}
    if compat:
        numeric_cols |= {
            name: single_precision(numeric_cols[name]) for name in ("x", "y", "speed")
        }
    df = _prepare_trajectory_rows(samples, compat).withColumns(numeric_cols)
    lag_cols = ("tick", "x", "y")
    return (
        with_previous(df, [*per, "id"], MOTION_ORDER, lag_cols)
        .withColumns({f"prev_{name}": col(f"previous.{name}") for name in lag_cols})
        .withColumn("distance_m", haversine_m("x", "y", "prev_x", "prev_y"))
        .drop("previous")
    )


def position_jumps(
    samples: DataFrame,
    tolerance: float = JUMP_TOLERANCE,
    compat: bool = False,
    per: Sequence[str] = (),
) -> DataFrame:
    """Find samples whose step distance differs from their reported speed by more than `tolerance`.

    Elapsed time is ignored, so steady motion across a gap counts as a jump, as does standing still
    at a high reported speed. Returns `id, tick, distance_m, speed`, followed by `time_s, x, y`.
    """
    steps = step_distances(samples.select(*per, "id", *MOTION_ORDER), compat, per)
    if compat:
        steps = steps.filter((col("prev_x") != 0) & (col("prev_y") != 0))
    return steps.filter(is_jump(tolerance)).select(
        *per, "id", "tick", "distance_m", "speed", "time_s", "x", "y"
    )
