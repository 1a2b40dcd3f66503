"""Predicts a vehicle's type, which the CSV format omits, from its driving behaviour."""

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    expr,
    get,
    least,
    lit,
    mode,
    percentile_approx,
    when,
)

from wheeltrack.functions.numbers import parse_decimal
from wheeltrack.functions.tags import is_single_tag, single_tag_attribute
from wheeltrack.models.holdout import is_held_out
from wheeltrack.operators.repair import MAX_SPEED
from wheeltrack.operators.sequences import SkewAwareWindow
from wheeltrack.operators.traffic import HALT_SPEED
from wheeltrack.storage import materialize, materialize_counting

MIN_VEHICLE_SAMPLES = 30
QUANTILES = [0.25, 0.5, 0.75, 0.9, 0.97]
QUANTILE_ACCURACY = 1000
# Typical speed fluctuation. Only two consecutive increases above it count as acceleration.
CRUISING_NOISE = 0.3
# Below this speed, an accelerating vehicle uses its maximum acceleration.
LAUNCH_SPEED = 6.0
NUM_TREES = 40
MAX_TREE_DEPTH = 6

VEHICLE_KEY = ["trace_id", "id"]


def predict_vehicle_types(lines: DataFrame) -> DataFrame:
    """Return `actual_type` and `predicted_type` for held-out vehicles in numbered trace lines.

    Trains a random forest on speed and acceleration quantiles, which are robust to faulty
    samples.
    """
    vehicles, n_training = materialize_counting(
        _extract_driving_features(lines), ~is_held_out()
    )
    holdout_df = vehicles.filter(is_held_out())
    if not n_training:
        return holdout_df.select(
            *VEHICLE_KEY, "actual_type", expr("string(NULL) AS predicted_type")
        )

    train_df = vehicles.filter(~is_held_out())
    indexer = StringIndexer(inputCol="actual_type", outputCol="label").fit(train_df)
    # Disable bootstrapping so the model does not depend on row order.
    classifier = RandomForestClassifier(
        numTrees=NUM_TREES, maxDepth=MAX_TREE_DEPTH, bootstrap=False, seed=1
    )
    predicted_type = get(lit(indexer.labels), col("prediction").cast("int"))
    return (
        classifier.fit(indexer.transform(train_df))
        .transform(holdout_df)
        .select(*VEHICLE_KEY, "actual_type", predicted_type.alias("predicted_type"))
    )


def _extract_driving_features(lines: DataFrame) -> DataFrame:
    line = col("line")
    speed = parse_decimal(single_tag_attribute(line, "vehicle", "speed"))
    samples = materialize(
        lines.filter(is_single_tag(line, "vehicle")).select(
            "trace_id",
            "line_no",
            single_tag_attribute(line, "vehicle", "id").alias("id"),
            single_tag_attribute(line, "vehicle", "type").alias("type"),
            when(speed.between(0, MAX_SPEED), speed).alias("speed"),
        )
    )
    speed_delta = col("speed") - col("previous.speed")
    is_accelerating = (
        least(speed_delta, col("following.speed") - col("speed")) > CRUISING_NOISE
    )
    metrics = [
        when(col("speed") >= HALT_SPEED, col("speed")),
        when(is_accelerating, speed_delta),
        when(is_accelerating & (col("previous.speed") < LAUNCH_SPEED), speed_delta),
    ]
    window = SkewAwareWindow.of(samples, VEHICLE_KEY, ["line_no"])
    return (
        window.following(window.previous(samples, "speed"), "speed")
        .groupBy(VEHICLE_KEY)
        .agg(
            count("*").alias("n_samples"),
            mode("type", deterministic=True).alias("actual_type"),
            array_to_vector(concat(*map(_approx_quantiles, metrics))).alias("features"),
        )
        .filter(col("n_samples") >= MIN_VEHICLE_SAMPLES)
    )


def _approx_quantiles(values: Column) -> Column:
    quantiles = percentile_approx(values, QUANTILES, QUANTILE_ACCURACY)
    return coalesce(quantiles, lit([0.0] * len(QUANTILES)))
