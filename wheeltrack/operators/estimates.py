"""Approximate distinct counts and quantiles using bounded-size, mergeable sketches."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from wheeltrack.functions.clock import to_hour
from wheeltrack.functions.numbers import is_finite
from wheeltrack.operators.samples import has_lane, filter_on_lane
from wheeltrack.operators.trajectory import MOTION_ORDER, speed_error, step_distances

# The theta sketch keeps the 2**13 smallest hashes. It is exact up to that many ids and has a 1.1%
# standard error above that. Unlike HyperLogLog, its estimate does not depend on row order.
SKETCH_BITS = 13

SPEED_QUANTILES = {"p15": 0.15, "p50": 0.5, "p85": 0.85}
SPEED_RANK_ERROR = 0.002
ERROR_QUANTILES = {"p50": 0.5, "p99": 0.99, "p999": 0.999}
ERROR_RANK_ERROR = 0.0001


def estimate_lane_vehicle_counts(samples: DataFrame) -> DataFrame:
    """Estimate distinct vehicles per lane and hour, and per lane overall (null `hour_no`).

    The overall count merges the hourly sketches instead of rescanning the samples.
    """
    # Hash ids first so that an empty id is counted; the sketch would otherwise skip it.
    sketch = theta_sketch_agg(xxhash64("id"), SKETCH_BITS)
    hourly_sketches = (
        filter_on_lane(samples)
        .groupBy("lane", to_hour().alias("hour_no"))
        .agg(count("*").alias("n_samples"), sketch.alias("sketch"))
    )
    return hourly_sketches.groupingSets(
        [["lane", "hour_no"], ["lane"]], "lane", "hour_no"
    ).agg(
        F.sum("n_samples").alias("n_samples"),
        theta_sketch_estimate(theta_union_agg("sketch", SKETCH_BITS)).alias(
            "n_vehicles"
        ),
    )


def estimate_lane_speed_quantiles(samples: DataFrame) -> DataFrame:
    """Estimate the 15th, 50th and 85th speed percentiles for each lane."""
    valid_samples = samples.filter(
        has_lane() & is_finite("speed") & (col("speed") >= 0)
    )
    return _approx_quantiles_by_key(
        valid_samples, "lane", "speed", "n_samples", SPEED_QUANTILES, SPEED_RANK_ERROR
    )


def estimate_jump_error_quantiles(samples: DataFrame) -> DataFrame:
    """Estimate hourly quantiles of the distance-speed mismatch, for tuning the jump tolerance."""
    errors = (
        step_distances(samples.select("id", *MOTION_ORDER))
        .select(to_hour().alias("hour_no"), speed_error().alias("error"))
        .withColumn("error", when(is_finite("error"), col("error")))
    )
    return _approx_quantiles_by_key(
        errors, "hour_no", "error", "n_steps", ERROR_QUANTILES, ERROR_RANK_ERROR
    )


def _approx_quantiles_by_key(
    df: DataFrame,
    key_col: str,
    value_col: str,
    count_col: str,
    quantiles: Mapping[str, float],
    rank_error: float,
) -> DataFrame:
    estimates = percentile_approx(
        value_col, list(quantiles.values()), round(1 / rank_error)
    )
    quantile_cols = [estimates[i].alias(name) for i, name in enumerate(quantiles)]
    return (
        df.groupBy(key_col)
        .agg(count(value_col).alias(count_col), *quantile_cols)
        .filter(col(count_col) > 0)
    )
