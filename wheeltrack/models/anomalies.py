"""Detects vehicle-level anomalies that cannot be identified from individual samples."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atan2,
    coalesce,
    col,
    cos,
    count,
    count_if,
    expr,
    greatest,
    lit,
    log,
    percentile_approx,
    radians,
    struct,
    try_divide,
    when,
)

from wheeltrack.functions.geo import haversine_m
from wheeltrack.functions.numbers import non_negative
from wheeltrack.operators.repair import MAX_SPEED
from wheeltrack.operators.samples import filter_located
from wheeltrack.operators.sequences import with_previous
from wheeltrack.operators.traffic import HALT_SPEED
from wheeltrack.operators.trajectory import MOTION_ORDER
from wheeltrack.storage import materialize

# Minimum standard deviation per symptom, so that normal noise is not flagged in a clean fleet.
SYMPTOM_SCALES = {
    "speed_scale": 0.03,
    "two_places": 0.02,
    "heading": 0.02,
    "frozen_position": 0.02,
    "oversampled": 0.03,
    "dropouts": 0.02,
}
# Smoothing term added to the denominator of each rate to reduce noise from short trajectories.
PRIOR_STEPS = 20
MIN_MOVING_SPEED = 2.0
CLOCK_JITTER_S = 0.25
# Converts the distance between the median and the upper quartile to a standard deviation.
MAD_TO_STDDEV = 1.4826
ANOMALY_SCORE_THRESHOLD = 6.0


def score_vehicles(samples: DataFrame) -> DataFrame:
    """Return one row per vehicle with its symptom metrics, `score`, `reason` and `is_anomaly`.

    `speed_scale`: reported speed is off from GPS speed by a constant factor, e.g. a wrong unit.
    `two_places`: the position jumps repeatedly, e.g. because two vehicles share an id.
    `heading`: the reported angle does not match the direction of travel.
    `frozen_position`: the vehicle reports speed but its position does not change.
    `oversampled` and `dropouts`: the sampling rate is above or below 1 Hz, respectively.

    Baselines are estimated from the fleet. The score is the vehicle's highest robust z-score: the
    number of robust standard deviations by which its worst symptom exceeds the fleet median.
    """
    vehicles = materialize(_compute_symptoms(samples))
    [fleet_quantiles] = vehicles.agg(
        *[percentile_approx(name, [0.5, 0.75]).alias(name) for name in SYMPTOM_SCALES]
    ).collect()

    def score_symptom(name: str) -> Column:
        median, upper_quartile = fleet_quantiles[name] or (0.0, 0.0)
        stddev = max((upper_quartile - median) * MAD_TO_STDDEV, SYMPTOM_SCALES[name])
        score = greatest((col(name) - median) / stddev, lit(0.0))
        return struct(score.alias("score"), lit(name).alias("reason"))

    return vehicles.withColumn(
        "worst", greatest(*map(score_symptom, SYMPTOM_SCALES))
    ).select(
        "id",
        "n_samples",
        "worst.score",
        (col("worst.score") >= ANOMALY_SCORE_THRESHOLD).alias("is_anomaly"),
        when(col("worst.score") > 0, col("worst.reason")).alias("reason"),
        *SYMPTOM_SCALES,
    )


def _compute_symptoms(samples: DataFrame) -> DataFrame:
    located = filter_located(samples).select("id", *MOTION_ORDER, "angle")
    steps = with_previous(
        located, ["id"], MOTION_ORDER, ["time_s", "x", "y"]
    ).withColumn("distance_m", haversine_m("x", "y", "previous.x", "previous.y"))
    elapsed = expr("time_s - previous.time_s")
    distance = col("distance_m")
    speed = non_negative("speed")
    has_previous = elapsed.isNotNull()
    is_consecutive = (elapsed > 0) & (elapsed <= 1 + CLOCK_JITTER_S)
    gps_speed = try_divide(distance, elapsed)
    is_driving = is_consecutive & gps_speed.between(MIN_MOVING_SPEED, MAX_SPEED)
    bearing = atan2(expr("x - previous.x") * cos(radians("y")), expr("y - previous.y"))
    is_heading_mismatch = cos(bearing - radians("angle")) < 0.5
    log_ratio = when(is_driving, log((speed + HALT_SPEED) / (gps_speed + HALT_SPEED)))
    scale_error = F.abs(percentile_approx(log_ratio, 0.5, 100))

    def smoothed_rate(condition: Column, is_eligible: Column) -> Column:
        return count_if(condition & is_eligible) / (count_if(is_eligible) + PRIOR_STEPS)

    return steps.groupBy("id").agg(
        count("*").alias("n_samples"),
        coalesce(scale_error * smoothed_rate(is_driving, is_driving), lit(0.0)).alias(
            "speed_scale"
        ),
        smoothed_rate(distance > MAX_SPEED * (elapsed + 1), has_previous).alias(
            "two_places"
        ),
        smoothed_rate(is_heading_mismatch, is_driving).alias("heading"),
        smoothed_rate(distance == 0, is_consecutive & (speed > MIN_MOVING_SPEED)).alias(
            "frozen_position"
        ),
        smoothed_rate(elapsed < 1 - CLOCK_JITTER_S, has_previous).alias("oversampled"),
        smoothed_rate(elapsed > 1 + CLOCK_JITTER_S, has_previous).alias("dropouts"),
    )
