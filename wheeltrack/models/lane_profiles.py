"""Clusters lanes by their hourly speed profiles."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lit,
    map_from_entries,
    sort_array,
    struct,
    transform,
)

from wheeltrack.functions.clock import to_hour, is_valid_time
from wheeltrack.operators.repair import MAX_SPEED
from wheeltrack.operators.samples import has_lane
from wheeltrack.operators.traffic import HALT_SPEED
from wheeltrack.session import run_concurrently
from wheeltrack.storage import materialize, materialize_counting

MIN_LANE_SAMPLES = 100
NUM_CLUSTERS = 4
# K-means converges to a local optimum, so fit with several seeds and keep the lowest-cost model.
SEEDS = (1, 2, 3)
MAX_ITERATIONS = 50


def cluster_lane_profiles(
    samples: DataFrame,
    n_clusters: int = NUM_CLUSTERS,
    min_samples: int = MIN_LANE_SAMPLES,
) -> DataFrame:
    """Assign a `cluster` to each lane with at least `min_samples` moving samples.

    A lane's profile is its mean speed in each hour of the recording divided by its overall mean.
    Hours without traffic are imputed as 1.
    """
    is_moving = col("speed").between(HALT_SPEED, MAX_SPEED)
    hourly = materialize(
        samples.filter(has_lane() & is_valid_time() & (col("time_s") >= 0) & is_moving)
        .groupBy("lane", to_hour().alias("hour_no"))
        .agg(count("*").alias("n_samples"), F.sum("speed").alias("total"))
    )
    hours = hourly.select("hour_no").distinct().agg(sort_array(collect_list("hour_no")))
    speed_by_hour = map_from_entries(
        collect_list(struct("hour_no", expr("total / n_samples")))
    )
    profile = transform(
        "hours", lambda hour: coalesce(col("by_hour")[hour] / col("overall"), lit(1.0))
    )
    profiles, n_lanes = materialize_counting(
        hourly.groupBy("lane")
        .agg(
            F.sum("n_samples").alias("n_samples"),
            (F.sum("total") / F.sum("n_samples")).alias("overall"),
            speed_by_hour.alias("by_hour"),
        )
        .filter(col("n_samples") >= min_samples)
        .withColumn("hours", hours.scalar())
        .select("lane", "n_samples", array_to_vector(profile).alias("features"))
    )
    if not n_lanes:
        return profiles.select("lane", "n_samples", lit(0).alias("cluster"))

    estimators = [
        KMeans(k=n_clusters, seed=seed, maxIter=MAX_ITERATIONS, predictionCol="cluster")
        for seed in SEEDS
    ]
    models = run_concurrently(
        samples.sparkSession, *[partial(kmeans.fit, profiles) for kmeans in estimators]
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(profiles).drop("features")
