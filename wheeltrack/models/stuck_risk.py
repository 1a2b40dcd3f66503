"""Predicts, at the moment a vehicle halts, whether it will end up stuck."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    cos,
    count,
    exp,
    expr,
    floor,
    lit,
    log,
    pmod,
    posexplode,
    radians,
    when,
    xxhash64,
)

from wheeltrack.functions.geo import METRES_PER_DEGREE, is_valid_position
from wheeltrack.models.holdout import is_held_out
from wheeltrack.operators.lookups import look_up
from wheeltrack.operators.occupancy import (
    POSITION_KEY,
    MIN_STUCK_SAMPLES,
    stuck_vehicles,
)
from wheeltrack.storage import materialize

HALT_SAMPLES = 10

# Each size defines two grids offset by half a cell, so no junction is split in every grid.
AREA_SIZES_M = (40, 120)
NUM_FOLDS = 10
# Pseudo-count that smooths each area's stuck rate toward the global base rate.
PRIOR_HALTS = 2.0
REG_PARAM = 0.02


def _area_keys() -> list[Column]:
    """Return hashed keys for the areas containing a halt: its lane and one cell per grid."""
    east_m = col("x") * cos(radians(F.round("y"))) * METRES_PER_DEGREE
    north_m = col("y") * METRES_PER_DEGREE
    cell_keys = [
        xxhash64(floor(east_m / size + offset), floor(north_m / size + offset))
        for size in AREA_SIZES_M
        for offset in (0.0, 0.5)
    ]
    return [xxhash64("lane"), *cell_keys]


def predict_stuck_risk(samples: DataFrame) -> DataFrame:
    """Return the halts of held-out vehicles with the `is_stuck` label and predicted `risk`.

    Vehicles tend to get stuck in the same locations, so a logistic regression is fitted on the
    stuck rates of training halts in the areas around each halt. For held-out vehicles, the
    prediction uses only the halt position.
    """
    halts = materialize(
        stuck_vehicles(samples.filter(is_valid_position()), HALT_SAMPLES).select(
            *POSITION_KEY,
            (col("n_samples") >= MIN_STUCK_SAMPLES).cast("double").alias("label"),
            when(~is_held_out(), pmod(xxhash64("id"), lit(NUM_FOLDS))).alias("fold"),
        )
    )
    is_training = col("fold").isNotNull()
    output_cols = [*POSITION_KEY, (col("label") == 1).alias("is_stuck")]
    [(base_rate,)] = halts.filter(is_training).agg(avg("label")).fillna(0.0).collect()
    if base_rate in (0.0, 1.0):
        return halts.filter(~is_training).select(
            *output_cols, lit(base_rate).alias("risk")
        )

    examples = materialize(_with_area_log_odds(halts, base_rate))
    train_df = examples.filter(is_training).withColumn(
        "features", array_to_vector("odds")
    )
    model = LogisticRegression(regParam=REG_PARAM, tol=1e-3).fit(train_df)
    terms = (
        col("odds")[i] * weight for i, weight in enumerate(model.coefficients.toArray())
    )
    risk = 1 / (1 + exp(-sum(terms, lit(model.intercept))))
    return examples.filter(~is_training).select(*output_cols, risk.alias("risk"))


def _with_area_log_odds(halts: DataFrame, base_rate: float) -> DataFrame:
    """Add the out-of-fold log-odds of getting stuck in each of the halt's areas."""
    area_keys = _area_keys()
    halt_areas = halts.select("*", posexplode(array(*area_keys)).alias("grid", "area"))
    fold_counts = (
        halt_areas.filter("fold IS NOT NULL")
        .groupBy("grid", "area", "fold")
        .agg(F.sum("label").alias("fold_stuck"), count("*").alias("fold_halts"))
    )
    area_totals = fold_counts.groupBy("grid", "area").agg(
        F.sum("fold_stuck").alias("stuck"), F.sum("fold_halts").alias("halts")
    )
    smoothed_rate = (expr("stuck - fold_stuck") + PRIOR_HALTS * base_rate) / (
        expr("halts - fold_halts") + PRIOR_HALTS
    )
    odds_by_grid = [
        F.max(when(col("grid") == grid, col("odds"))) for grid in range(len(area_keys))
    ]
    with_totals = look_up(halt_areas, area_totals, ["grid", "area"], "left")
    return (
        look_up(with_totals, fold_counts, ["grid", "area", "fold"], "left")
        .fillna(0, ["stuck", "halts", "fold_stuck", "fold_halts"])
        .withColumn("odds", log(smoothed_rate / (1 - smoothed_rate)))
        .groupBy(halts.columns)
        .agg(array(*odds_by_grid).alias("odds"))
    )
