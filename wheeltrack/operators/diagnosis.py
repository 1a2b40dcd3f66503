"""Aggregates and classifies the findings of the stuck, gap and jump audits."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from wheeltrack.functions.clock import TRIP_BREAK_S
from wheeltrack.functions.geo import haversine_m
from wheeltrack.functions.numbers import nan_to_null, single_precision
from wheeltrack.operators.occupancy import (
    POSITION_KEY,
    MIN_STUCK_SAMPLES,
    stuck_vehicles,
    occupancy_aggregates,
)
from wheeltrack.operators.samples import filter_located, filter_tracked
from wheeltrack.operators.sequences import SkewAwareWindow
from wheeltrack.operators.trajectory import (
    JUMP_TOLERANCE,
    MOTION_ORDER,
    is_gap,
    is_jump,
    speed_error,
    step_distances,
    time_gaps,
)
from wheeltrack.storage import materialize

STUCK_THRESHOLDS = (60, 120, 300, 600, 1200)
JUMP_THRESHOLDS = (1, 2, 5, 10, 20, 50)

# Fewer vehicles than this could stop reporting in the same second by coincidence.
MIN_OUTAGE_VEHICLES = 3


def _compute_steps_with_lane(samples: DataFrame) -> DataFrame:
    return step_distances(samples.select("id", *MOTION_ORDER, "lane"))


def _aggregate_faults_by_position(samples: DataFrame) -> DataFrame:
    """Compute all three audits in one shuffle by reusing the window's partitioning by id."""
    fault_counts = [
        count_if(is_gap()).alias("n_gaps"),
        count_if(is_jump()).alias("n_jumps"),
    ]
    return (
        _compute_steps_with_lane(samples)
        .groupBy(*POSITION_KEY)
        .agg(*occupancy_aggregates(), *fault_counts)
    )


def _fault_count_aggregates() -> list[Column]:
    return [
        F.sum("n_gaps").alias("n_gaps"),
        F.sum("n_jumps").alias("n_jumps"),
        count_if(col("n_samples") >= MIN_STUCK_SAMPLES).alias("n_stuck"),
    ]


def _is_speed_mismatch(distance_m: Column, speed: Column | str = "speed") -> Column:
    """Return the jump predicate, treating null as false."""
    return coalesce(F.abs(distance_m - nan_to_null(speed)) > JUMP_TOLERANCE, lit(False))


def vehicle_scorecard(samples: DataFrame) -> DataFrame:
    """Return one row per vehicle with its time span and gap, jump and stuck position counts."""
    return (
        _aggregate_faults_by_position(samples)
        .groupBy("id")
        .agg(
            F.sum("n_samples").alias("n_samples"),
            F.min("first_tick").alias("first_tick"),
            F.max("last_tick").alias("last_tick"),
            *_fault_count_aggregates(),
        )
    )


def compute_lane_fault_rates(samples: DataFrame) -> DataFrame:
    """Return each lane's fault counts and rate per 1000 samples, to help locate map errors."""
    total_faults = col("n_gaps") + col("n_jumps") + col("n_stuck")
    return (
        _aggregate_faults_by_position(samples)
        .groupBy("lane")
        .agg(F.sum("n_samples").alias("n_samples"), *_fault_count_aggregates())
        .withColumn("faults_per_1000", 1000 * total_faults / col("n_samples"))
    )


def find_all_faults(samples: DataFrame) -> DataFrame:
    """Return gaps, jumps and stuck positions as `audit, id, from_tick, to_tick, amount`.

    The amount is in seconds for gaps, metres for jumps and samples for stuck positions.
    """

    def build_finding(audit: str, condition: Column, amount: Column) -> Column:
        return struct(
            lit(audit).alias("audit"), when(condition, amount).alias("amount")
        )

    elapsed_s = (col("tick") - col("prev_tick")).cast("double")
    findings = array(
        build_finding("gap", is_gap(), elapsed_s),
        build_finding("jump", is_jump(), col("distance_m")),
    )
    step_faults = (
        step_distances(samples.select("id", *MOTION_ORDER))
        .select("id", "prev_tick", "tick", inline(findings))
        .filter(col("amount").isNotNull())
        .select("audit", "id", "prev_tick", "tick", "amount")
    )
    stuck_faults = stuck_vehicles(samples).select(
        lit("stuck"), "id", "first_tick", "last_tick", col("n_samples").cast("double")
    )
    return step_faults.union(stuck_faults).toDF(
        "audit", "id", "from_tick", "to_tick", "amount"
    )


def sweep_thresholds(
    samples: DataFrame,
    stuck_thresholds: Sequence[int] = STUCK_THRESHOLDS,
    jump_thresholds: Sequence[int] = JUMP_THRESHOLDS,
) -> DataFrame:
    """Count the findings and affected vehicles for each threshold in a single pass."""
    position_counts = (
        _compute_steps_with_lane(samples)
        .withColumn("error", speed_error())
        .groupBy(*POSITION_KEY)
        .agg(
            count("*").alias("n_samples"),
            *[
                count_if(col("error") > threshold).alias(f"jump_{threshold}")
                for threshold in jump_thresholds
            ],
        )
    )
    vehicle_counts = position_counts.groupBy("id").agg(
        *[
            count_if(col("n_samples") >= threshold).alias(f"stuck_{threshold}")
            for threshold in stuck_thresholds
        ],
        *[
            F.sum(f"jump_{threshold}").alias(f"jump_{threshold}")
            for threshold in jump_thresholds
        ],
    )
    summaries = [
        struct(
            lit(audit).alias("audit"),
            lit(threshold).alias("threshold"),
            coalesce(F.sum(f"{audit}_{threshold}"), lit(0)).alias("n_findings"),
            count_if(col(f"{audit}_{threshold}") > 0).alias("n_vehicles"),
        )
        for audit, thresholds in (
            ("stuck", stuck_thresholds),
            ("jump", jump_thresholds),
        )
        for threshold in thresholds
    ]
    return vehicle_counts.agg(array(*summaries).alias("lines")).select(inline("lines"))


def gap_causes(samples: DataFrame) -> DataFrame:
    """Label each gap with the first matching cause.

    `repeat`: the tick is duplicated. `switched_off`: the gap is long enough to end a trip.
    `outage`: most vehicles reporting at the start of the gap also stopped reporting. `dropout`:
    the missing samples are specific to this vehicle.
    """
    gaps = materialize(time_gaps(samples))
    gap_s = col("tick") - col("prev_tick")
    samples_by_tick = filter_tracked(samples).groupBy(col("tick").alias("prev_tick"))
    outages = materialize(
        gaps.filter(gap_s.between(2, TRIP_BREAK_S))
        .groupBy("prev_tick")
        .agg(count("*").alias("n_silent"))
        .filter(col("n_silent") >= MIN_OUTAGE_VEHICLES)
        .join(
            samples_by_tick.agg(count_distinct("id").alias("n_reporting")), "prev_tick"
        )
        .filter("2 * n_silent > n_reporting")
    )
    cause = (
        when(gap_s == 0, "repeat")
        .when(gap_s > TRIP_BREAK_S, "switched_off")
        .when(col("n_silent").isNotNull(), "outage")
        .otherwise("dropout")
    )
    return gaps.join(outages, "prev_tick", "left").select(
        *gaps.columns, cause.alias("cause")
    )


def jump_causes(samples: DataFrame) -> DataFrame:
    """Label each jump with the first matching cause.

    `timing`: the samples are not one second apart. `speed`: the speed exceeds the distance.
    `outlier`: the previous or next step is also a jump. `teleport`: none of the above.
    """
    tracked = filter_tracked(samples).select("id", "tick", *MOTION_ORDER)
    window = SkewAwareWindow.of(tracked, ["id"], MOTION_ORDER)
    # A row may represent duplicate samples. Each copy after the first has an identical predecessor.
    has_duplicates = col("copies") > 1
    duplicate_distance = haversine_m("x", "y", "x", "y")
    steps = (
        window.previous(window.weighted(tracked), "tick", "x", "y")
        .withColumn("prev_tick", col("previous.tick"))
        .withColumn("distance_m", haversine_m("x", "y", "previous.x", "previous.y"))
        .withColumn("first_jumps", _is_speed_mismatch(col("distance_m")))
        .withColumn(
            "last_jumps",
            when(has_duplicates, _is_speed_mismatch(duplicate_distance)).otherwise(
                col("first_jumps")
            ),
        )
    )
    is_next_jump = when(has_duplicates, col("last_jumps")).otherwise(
        col("following.first_jumps")
    )
    is_duplicate = col("is_repeat")
    cause = (
        when(is_duplicate | is_gap(), "timing")
        .when(col("speed") > col("distance_m"), "speed")
        .when(col("previous.last_jumps") | is_next_jump, "outlier")
        .otherwise("teleport")
    )
    distance_m = when(is_duplicate, duplicate_distance).otherwise(col("distance_m"))
    return (
        window.unweighted(
            window.following(window.previous(steps, "last_jumps"), "first_jumps")
        )
        .filter("if(is_repeat, last_jumps, first_jumps)")
        .select(
            "id", "tick", distance_m.alias("distance_m"), "speed", cause.alias("cause")
        )
    )


def find_jump_precision_drift(samples: DataFrame) -> DataFrame:
    """Return samples where the text report's single-precision jump check disagrees with doubles."""
    x, y, prev_x, prev_y, speed = map(
        single_precision, ("x", "y", "prev_x", "prev_y", "speed")
    )
    is_legacy_jump = (
        _is_speed_mismatch(col("legacy_distance_m"), speed)
        & (prev_x != 0)
        & (prev_y != 0)
    )
    return (
        step_distances(samples.select("id", *MOTION_ORDER))
        .withColumn("legacy_distance_m", haversine_m(x, y, prev_x, prev_y))
        .withColumn("is_jump", _is_speed_mismatch(col("distance_m")))
        .filter(col("is_jump") != is_legacy_jump)
        .select("id", "time_s", "distance_m", "legacy_distance_m", "is_jump")
    )


def stuck_exits(samples: DataFrame, min_samples: int = MIN_STUCK_SAMPLES) -> DataFrame:
    """Label each stuck position with its outcome: `drove_on`, `teleported` or `vanished`.

    The exit is the sample whose previous tick equals the position's last tick. This allows an
    equi-join instead of a range join against all of the vehicle's later samples.
    """
    located = filter_located(samples)
    stuck = materialize(stuck_vehicles(located, min_samples))
    motion = located.select("id", "tick", *MOTION_ORDER)
    window = SkewAwareWindow.of(motion, ["id"], ["tick"])
    # Skip the semi-join on skewed data: it would shuffle all rows of a hot id to one partition.
    candidates = motion if window.is_sliced else motion.join(stuck, "id", "left_semi")
    first_per_tick = window.reduce(
        candidates, F.min(struct(*MOTION_ORDER)).alias("exit")
    )
    exits = window.previous(first_per_tick, "tick").select(
        "id",
        col("previous.tick").alias("last_tick"),
        col("tick").alias("exit_tick"),
        "exit",
    )
    excess_m = col("exit_distance_m") - coalesce(nan_to_null("exit.speed"), lit(0.0))
    outcome = (
        when(col("exit").isNull(), "vanished")
        .when(excess_m > JUMP_TOLERANCE, "teleported")
        .otherwise("drove_on")
    )
    return (
        stuck.join(exits, ["id", "last_tick"], "left")
        .withColumn("exit_distance_m", haversine_m("exit.x", "exit.y", "x", "y"))
        .select(
            *POSITION_KEY,
            "last_tick",
            "exit_tick",
            "exit_distance_m",
            outcome.alias("outcome"),
        )
    )
