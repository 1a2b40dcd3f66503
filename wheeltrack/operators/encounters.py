"""Proximity analysis: lane leaders, nearest vehicles to persons, and ride detection."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    desc,
    floor,
    lit,
    row_number,
    struct,
    when,
)

from wheeltrack.functions.numbers import is_finite
from wheeltrack.operators.lookups import look_up, semi_join
from wheeltrack.operators.nearest import find_nearest_candidates
from wheeltrack.operators.samples import filter_located, filter_on_lane, points
from wheeltrack.operators.sequences import SkewAwareWindow
from wheeltrack.storage import materialize, materialize_counting

NEARBY_M = 10.0

RIDE_BREAK_S = 60
RIDE_POSITIONS = 10
# A position and tick with more vehicles than this is a hot key when joining persons to vehicles.
MAX_SPOT_VEHICLES = 32

SPOT = ["tick", "x", "y"]


def leader_spacing(samples: DataFrame) -> DataFrame:
    """Return the next vehicle ahead and its distance in metres, per vehicle, lane and tick."""
    valid_samples = filter_on_lane(samples).filter(is_finite("pos") & (col("pos") >= 0))
    window = SkewAwareWindow.of(valid_samples, ["lane", "tick"], ["pos", "id"])
    positions = (
        window.gather(valid_samples)
        .groupBy("lane", "tick", "id")
        .agg(F.min("pos").alias("pos"))
    )
    next_ahead = when(col("following.pos") > col("pos"), col("following"))
    # Among vehicles tied on pos, only the last is adjacent to the leader, so backfill the others.
    with_leader = window.earliest_after(
        window.following(positions, "id", "pos"), "leader", next_ahead
    )
    return with_leader.withColumn("leader", coalesce(next_ahead, "leader")).select(
        *positions.columns,
        col("leader.id").alias("leader_id"),
        (col("leader.pos") - col("pos")).alias("spacing_m"),
    )


def find_nearest_vehicles(
    persons: DataFrame, vehicles: DataFrame, radius_m: float = NEARBY_M
) -> DataFrame:
    """Find the nearest vehicle within `radius_m` per person and tick, at millimetre precision."""
    person_points = materialize(points(persons))
    vehicle_points = points(vehicles).withColumnRenamed("id", "site")
    distance_mm = floor(col("distance_m") * 1000 + 0.5)
    candidate = struct(
        distance_mm.alias("distance_mm"), col("site").alias("vehicle_id")
    )
    nearest = (
        find_nearest_candidates(person_points, vehicle_points, ["tick"], radius_m)
        .groupBy(SPOT)
        .agg(F.min(candidate).alias("best"))
        .filter(col("best.distance_mm") <= radius_m * 1000)
    )
    return look_up(person_points, nearest, SPOT).select(
        col("id").alias("person_id"), "tick", "best.vehicle_id", "best.distance_mm"
    )


def detect_person_rides(
    persons: DataFrame,
    vehicles: DataFrame,
    min_positions: int = RIDE_POSITIONS,
    max_gap_s: int = RIDE_BREAK_S,
) -> DataFrame:
    """Find intervals where a person shares at least `min_positions` positions with one vehicle."""
    pair_key = ["person_id", "vehicle_id"]
    person_points = (
        filter_located(persons).select(col("id").alias("person_id"), *SPOT).distinct()
    )
    vehicle_points = filter_located(vehicles).select(
        col("id").alias("vehicle_id"), *SPOT
    )
    matches = materialize(
        _find_shared_positions(person_points, vehicle_points, min_positions)
    )
    window = SkewAwareWindow.of(matches, pair_key, SPOT)
    is_run_start = coalesce(col("tick") - col("previous.tick") > max_gap_s, lit(True))
    return (
        window.number_runs(window.previous(matches, "tick"), "run_no", is_run_start)
        .groupBy(*pair_key, "run_no")
        .agg(
            F.min("tick").alias("first_tick"),
            F.max("tick").alias("last_tick"),
            count_distinct("x", "y").alias("n_positions"),
        )
        .filter(col("n_positions") >= min_positions)
        .drop("run_no")
    )


def _find_shared_positions(
    persons: DataFrame, vehicles: DataFrame, min_positions: int
) -> DataFrame:
    """Join persons to vehicles on `SPOT`. The result is complete for pairs that could be a ride.

    A hot key, such as a depot or the origin reported by faulty receivers, would produce a cross
    product of its persons and vehicles. To avoid this, up to `min_positions - 1` of each person's
    most skewed positions are deferred. Every ride still matches on at least one other position,
    so the deferred positions are then joined only for those candidate pairs.
    """
    persons = materialize(persons)
    vehicles = materialize(semi_join(vehicles, persons, SPOT).distinct())
    vehicle_counts = vehicles.groupBy(SPOT).count()
    hot_keys, n_hot_keys = materialize_counting(
        vehicle_counts.filter(col("count") > MAX_SPOT_VEHICLES)
    )
    if not n_hot_keys:
        return persons.join(vehicles, SPOT)

    position_key = ["person_id", "x", "y"]
    fanout_window = Window.partitionBy("person_id").orderBy(desc("partners"), "x", "y")
    deferred = materialize(
        persons.join(hot_keys, SPOT)
        .groupBy(position_key)
        .agg(F.sum("count").alias("partners"))
        .withColumn("rank", row_number().over(fanout_window))
        .filter(col("rank") < min_positions)
    )
    direct_matches = materialize(
        persons.join(deferred, position_key, "left_anti").join(vehicles, SPOT)
    )
    deferred_matches = (
        persons.join(deferred, position_key, "left_semi")
        .join(direct_matches.select("person_id", "vehicle_id").distinct(), "person_id")
        .join(vehicles, ["vehicle_id", *SPOT], "left_semi")
    )
    return direct_matches.unionByName(deferred_matches)
