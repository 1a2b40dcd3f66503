"""Forecasts each lane's mean speed for the next five minutes."""

import math

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    exp,
    expr,
    greatest,
    least,
    lit,
    try_divide,
    when,
)

from wheeltrack.functions.clock import interval_start, is_valid_time
from wheeltrack.operators.repair import MAX_SPEED
from wheeltrack.operators.samples import has_lane
from wheeltrack.operators.sequences import SkewAwareWindow
from wheeltrack.operators.traffic import HALT_SPEED, INTERVAL_S
from wheeltrack.storage import materialize, materialize_counting

# Time constant of the exponential decay applied to a lane's previous observation.
DECAY_TIME_S = 900.0
REG_PARAM = 0.01
# Rounds of iteratively reweighted least squares (IRLS), used to approximate an L1 loss.
REWEIGHTING_ITERATIONS = 3
MIN_RESIDUAL = 0.2


def forecast_lane_speeds(samples: DataFrame, test_fraction: float = 0.25) -> DataFrame:
    """Return `actual_speed` and `predicted_speed` per lane for the last `test_fraction` of intervals.

    A linear model trained on the earlier intervals combines the lane's history with network-wide
    congestion in the previous interval. Each forecast uses only samples from before its interval.
    """
    speed = col("speed")
    lane_speeds = materialize(
        samples.filter(has_lane() & is_valid_time() & speed.between(0, MAX_SPEED))
        .groupBy("lane", interval_start("time_s", INTERVAL_S).alias("start_s"))
        .agg(
            avg(speed).alias("actual_speed"),
            coalesce(avg(when(speed >= HALT_SPEED, speed)), lit(0.0)).alias(
                "moving_speed"
            ),
        )
    )
    history = materialize(_with_lane_history(lane_speeds))
    intervals, n_intervals = materialize_counting(_compute_network_history(history))
    is_training = col("intervals_before") < n_intervals - math.ceil(
        n_intervals * test_fraction
    )
    examples = history.join(intervals, "start_s")
    [(mean_speed,)] = examples.filter(is_training).agg(avg("actual_speed")).collect()
    base_cols = ["lane", "start_s", "actual_speed"]
    if mean_speed is None:
        return examples.select(*base_cols, lit(0.0).alias("predicted_speed"))

    features = array_to_vector(array(*_build_features(mean_speed)))
    examples = materialize(
        examples.select(*base_cols, "intervals_before", features.alias("features"))
    )
    train_df = examples.filter(is_training)
    regression = LinearRegression(
        labelCol="actual_speed", weightCol="weight", regParam=REG_PARAM, solver="normal"
    )
    model = regression.fit(train_df.withColumn("weight", lit(1.0)))
    for _ in range(REWEIGHTING_ITERATIONS):
        residual = greatest(F.abs(expr("actual_speed - prediction")), lit(MIN_RESIDUAL))
        model = regression.fit(
            model.transform(train_df)
            .withColumn("weight", 1 / residual)
            .drop("prediction")
        )
    clipped_prediction = least(greatest("prediction", lit(0.0)), lit(MAX_SPEED))
    return model.transform(examples.filter(~is_training)).select(
        *base_cols, clipped_prediction.alias("predicted_speed")
    )


def _with_lane_history(lane_speeds: DataFrame) -> DataFrame:
    window = SkewAwareWindow.of(lane_speeds, ["lane"], ["start_s"])
    df = window.previous(lane_speeds, "start_s", "actual_speed", "moving_speed")
    df = window.total_before(df, "n_before", lit(1))
    df = window.total_before(df, "speed_before", col("actual_speed"))
    df = window.total_before(df, "moving_before", col("moving_speed"))
    return df.select(
        *lane_speeds.columns, "previous", "n_before", "speed_before", "moving_before"
    )


def _compute_network_history(history: DataFrame) -> DataFrame:
    """Return each interval's rank and lagged `pace`, the ratio of actual to historical mean speed."""
    baseline = try_divide("speed_before", "n_before")
    speed_with_baseline = when(baseline.isNotNull(), col("actual_speed"))
    intervals = history.groupBy("start_s").agg(
        try_divide(F.sum(speed_with_baseline), F.sum(baseline)).alias("pace")
    )
    # An unpartitioned window is safe: there is one row per five minutes, regardless of lane count.
    window = SkewAwareWindow([], ["start_s"])
    ranked = window.total_before(
        window.previous(intervals, "pace"), "intervals_before", lit(1)
    )
    pace = least(coalesce("previous.pace", lit(1.0)), lit(2.0))
    return ranked.select("start_s", "intervals_before", pace.alias("pace"))


def _build_features(mean_speed: float) -> list[Column]:
    n_before = col("n_before")
    baseline = (col("speed_before") + 0.1 * mean_speed) / (n_before + 0.1)
    moving_baseline = (col("moving_before") + 0.1 * mean_speed) / (n_before + 0.1)
    cold_start_weight = 1 / (n_before + 1)
    recency_weight = exp(expr("previous.start_s - start_s") / DECAY_TIME_S)
    prev_deviation = coalesce(col("previous.actual_speed") - baseline, lit(0.0))
    prev_moving_deviation = coalesce(
        col("previous.moving_speed") - moving_baseline, lit(0.0)
    )
    in_junction = col("lane").startswith(":").cast("double")
    return [
        baseline,
        moving_baseline,
        cold_start_weight,
        cold_start_weight * baseline,
        cold_start_weight * in_junction,
        baseline * (col("pace") - 1),
        coalesce(recency_weight, lit(0.0)) * prev_deviation,
        coalesce(recency_weight, lit(0.0)) * prev_moving_deviation,
    ]
