"""Traffic volume and speed aggregations by lane, area and time.

All operators use partial aggregation before the shuffle, so a hot lane with a third of the
traffic does not cause skew.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    floor,
    grouping,
    lit,
    row_number,
    try_divide,
    when,
)

from wheeltrack.functions.clock import to_hour, interval_start, is_valid_time
from wheeltrack.functions.geo import is_valid_position
from wheeltrack.functions.numbers import is_finite, non_negative
from wheeltrack.operators.occupancy import lane_counts
from wheeltrack.operators.samples import union_vehicles_and_persons, has_lane
from wheeltrack.storage import materialize

INTERVAL_S = 300
HALT_SPEED = 0.1
CELLS_PER_DEGREE = 1000


def compute_lane_interval_stats(
    samples: DataFrame, interval_s: int = INTERVAL_S
) -> DataFrame:
    """Compute sample, vehicle and halted-sample counts and mean speed per lane and interval."""
    speed = non_negative("speed")
    return (
        samples.filter(has_lane() & is_valid_time())
        .groupBy("lane", interval_start("time_s", interval_s).alias("start_s"))
        .agg(
            count("*").alias("n_samples"),
            count_distinct("id").alias("n_vehicles"),
            avg(speed).alias("mean_speed"),
            count_if(speed < HALT_SPEED).alias("n_halted"),
        )
    )


def rank_busiest_lanes(samples: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each hour's `top_n` lanes by sample count, with their share of the hourly total."""
    valid_df = samples.filter(has_lane() & is_valid_time()).withColumn(
        "hour_no", to_hour()
    )
    counts = lane_counts(valid_df, per=["hour_no"])
    totals = counts.groupBy("hour_no").agg(F.sum("n_samples").alias("total"))
    # Spark pushes the rank limit down into each task, before the shuffle by hour.
    rank_window = Window.partitionBy("hour_no").orderBy(desc("n_samples"), "lane")
    return (
        counts.withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .join(totals, "hour_no")
        .selectExpr(
            "hour_no", "place", "lane", "n_samples", "n_samples / total AS share"
        )
    )


def compare_lane_counts(samples_a: DataFrame, samples_b: DataFrame) -> DataFrame:
    """Compare the distribution of samples across lanes between two recordings."""
    combined = samples_a.select("lane", lit(True).alias("in_a")).union(
        samples_b.select("lane", lit(False))
    )
    counts = materialize(
        combined.groupBy("lane")
        .agg(count_if("in_a").alias("n_a"), count_if(~col("in_a")).alias("n_b"))
        .filter(has_lane())
    )
    shares = {
        f"share_{side}": try_divide(
            f"n_{side}", counts.agg(F.sum(f"n_{side}")).scalar()
        )
        for side in "ab"
    }
    return counts.withColumns(shares).withColumn(
        "share_ratio", try_divide("share_b", "share_a")
    )


def rollup_network_usage(samples: DataFrame, lanes: DataFrame) -> DataFrame:
    """Roll up lane counts to edge, district and network level, including unused lanes."""
    length = col("length_m")
    n_samples = F.sum(coalesce("n_samples", lit(0)))
    scope = (
        when(grouping("edge") == 0, "edge")
        .when(grouping("district") == 0, "district")
        .otherwise("network")
    )
    return (
        lanes.join(lane_counts(samples), "lane", "left")
        .groupingSets([["edge"], ["district"], []], "edge", "district")
        .agg(
            scope.alias("scope"),
            count("*").alias("n_lanes"),
            count_if(col("n_samples").isNull()).alias("n_unused"),
            n_samples.alias("n_samples"),
            F.sum(when(is_finite(length) & (length > 0), length)).alias("length_m"),
        )
        .selectExpr(
            "scope",
            "coalesce(edge, district) AS area",
            "n_lanes",
            "n_unused",
            "n_samples",
            "1000 * n_samples / length_m AS samples_per_km",
        )
    )


def build_density_grid(vehicles: DataFrame, persons: DataFrame) -> DataFrame:
    """Count samples and distinct ids of each kind per hour and 0.001-degree grid cell."""
    cell_keys = ["hour_no", "cell_x", "cell_y"]
    counts_per_id = (
        union_vehicles_and_persons(vehicles, persons)
        .filter(is_valid_time() & is_valid_position())
        .withColumn("hour_no", to_hour())
        .withColumns(
            {f"cell_{axis}": floor(col(axis) * CELLS_PER_DEGREE) for axis in "xy"}
        )
        .groupBy(*cell_keys, "kind", "id")
        .count()
    )

    def count_rows(kind: str) -> Column:
        return F.sum(when(col("kind") == kind, col("count")).otherwise(0))

    def count_ids(kind: str) -> Column:
        return count(when(col("kind") == kind, col("id")))

    return counts_per_id.groupBy(*cell_keys).agg(
        count_rows("vehicle").alias("vehicle_rows"),
        count_rows("person").alias("person_rows"),
        count_ids("vehicle").alias("n_vehicles"),
        count_ids("person").alias("n_persons"),
    )
