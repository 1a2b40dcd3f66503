"""Map-match GPS traces to routes when their lane IDs are missing or unreliable.

Lanes are selected with a hidden Markov model (based on Newson and Krumm, "Hidden Markov Map
Matching Through Noise and Sparseness", ACM SIGSPATIAL 2009). Spark finds and scores candidate
lanes for each point. Tasks decode the minimum-cost sequence over bounded chunks of a trajectory,
with boundary states chosen so that the full route is globally optimal. Route gaps caused by
missing data are filled with the shortest path through the surrounding road network.
"""

import heapq
from collections import defaultdict

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    atan2,
    ceil,
    coalesce,
    col,
    collect_set,
    cos,
    count,
    explode,
    expr,
    greatest,
    isnull,
    lit,
    log2,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from wheeltrack.functions.clock import TRIP_BREAK_S
from wheeltrack.functions.columns import once
from wheeltrack.functions.geo import haversine_m
from wheeltrack.operators import lattice
from wheeltrack.operators.lane_geometry import (
    CELL_KEY,
    index_lanes_by_cell,
    join_nearby_lanes,
    with_grid_cell,
)
from wheeltrack.operators.repair import MAX_SPEED, PIECE
from wheeltrack.operators.routes import is_trip_start
from wheeltrack.operators.samples import build_ordered_points
from wheeltrack.operators.sequences import SkewAwareWindow
from wheeltrack.storage import materialize, release_materialized

SEARCH_RADIUS_M = 10.0
# Assumed position error, as a fraction of the search radius.
NOISE_SHARE = 0.1

# The cost per metre driven penalizes detours.
METRE_COST = 0.1
WRONG_WAY_COST = 8.0

# A gap is filled only if the path can be driven in the elapsed time at this speed.
DETOUR_SPEED = 40.0

# Partitioning settings; these do not affect the matched routes.
PIECE_POINTS = 10_000
SMALLEST_AREA_M = 500
GOALS_PER_TASK = 500

_CANDIDATE = (
    "trip_no step tick lane edge from_node to_node lane_cost along cost".split()
)


def match_routes(
    samples: DataFrame, lanes: DataFrame, radius_m: float = SEARCH_RADIUS_M
) -> DataFrame:
    """Return each vehicle's most likely lanes within `radius_m` of its points, sequenced by `step_no`.

    Within a `leg_no`, consecutive lanes are connected or adjacent. A new leg starts with each trip
    and after an infeasible transition. Lanes that fill a gap are flagged `is_inferred`: they have
    no points, and their ticks are the bounds of the gap.

    Each run of outliers or off-map points becomes one row with a null lane, step and leg, so every
    point is counted in the `n_points` of exactly one row.
    """
    points, order = build_ordered_points(samples)
    observations = materialize(_build_observations(points, order, radius_m))
    visits = materialize(_decode_lane_visits(observations, order, lanes, radius_m))
    order = order.by("first_tick")
    unmatched = (
        _merge_split_visits(visits, order)
        .where(isnull("lane"))
        .drop("visit_no", "trip_no")
    )
    matched = _merge_split_visits(visits.where(col("lane").isNotNull()), order)
    lane_endpoints = lanes.select(
        "lane", "edge", "from_node", "to_node", "x0", "y0", "x1", "y1"
    )
    routes = _fill_route_gaps(
        materialize(matched.join(lane_endpoints, "lane")), order, lanes
    )
    release_materialized(observations)
    return routes.unionByName(unmatched.withColumn("is_inferred", lit(False)), True)


def _build_observations(
    points: DataFrame, order: SkewAwareWindow, radius_m: float
) -> DataFrame:
    """Return each point with its `heading`, with one row per chunk (`piece`) that contains it."""
    trips = order.number_runs(
        order.previous(points, "tick", "x", "y"), "trip_no", is_trip_start()
    )
    heading = atan2(expr("(x - previous.x) * cos(radians(y))"), expr("y - previous.y"))
    is_valid_move = haversine_m("x", "y", "previous.x", "previous.y").between(
        NOISE_SHARE * radius_m, MAX_SPEED
    )
    first_chunk, last_chunk = (
        expr(f"(step + {n}) div {PIECE_POINTS}") for n in (0, lattice.PIECE_OVERLAP)
    )
    return order.total_before(trips, "step", lit(1)).select(
        *("id", "trip_no", "step", "tick", "x", "y"),
        when(expr("tick = previous.tick + 1") & is_valid_move, heading).alias(
            "heading"
        ),
        explode(sequence(first_chunk, last_chunk)).alias("piece"),
    )


def _find_candidate_lanes(
    observations: DataFrame, lanes: DataFrame, radius_m: float
) -> DataFrame:
    """Return each point's nearby lanes, with a `cost` based on distance and heading.

    Every point also gets a null-lane candidate at the fixed outlier cost.
    """
    lane_heading = atan2(expr("(x1 - x0) * cos(radians(y))"), expr("y1 - y0"))
    heading_mismatch = coalesce((1 - cos(col("heading") - lane_heading)) / 2, lit(0.0))
    emission_cost = (
        col("offset_mm") / (1000 * NOISE_SHARE * radius_m)
        + WRONG_WAY_COST * heading_mismatch
    )
    lanes_with_cost = lanes.withColumn(
        "lane_cost", METRE_COST * haversine_m("x0", "y0", "x1", "y1")
    )
    return (
        join_nearby_lanes(observations, lanes_with_cost, radius_m)
        .withColumn("cost", once(emission_cost))
        .where(col("cost") < lattice.OUTLIER_COST)
        .unionByName(observations.withColumn("cost", lit(lattice.OUTLIER_COST)), True)
        .select(*PIECE, *_CANDIDATE)
    )


def _decode_lane_visits(
    observations: DataFrame, order: SkewAwareWindow, lanes: DataFrame, radius_m: float
) -> DataFrame:
    """Return the lane visits along each vehicle's minimum-cost route.

    For a long trajectory, only the chunk boundaries are collected into a single task.
    """
    entry_cost = col("lane_cost") * col("along")
    # These columns do not compress, so compute them after the shuffle.
    derived_columns = {
        "entry_cost": entry_cost,
        "exit_cost": col("lane_cost") - entry_cost,
        "node": xxhash64("tick", "lane"),
    }

    def partition_by_chunk(candidates: DataFrame) -> DataFrame:
        nodes = (
            order.spread(candidates, *PIECE)
            .withColumns(derived_columns)
            .drop("lane_cost", "along")
        )
        return nodes.sortWithinPartitions(*PIECE, "step", "node")

    multi_chunk_ids = materialize(
        observations.where(col("piece") > 0).select("id").distinct()
    )
    boundaries = materialize(
        partition_by_chunk(
            _find_candidate_lanes(
                observations.join(multi_chunk_ids, "id", "left_semi"), lanes, radius_m
            )
        )
        .mapInArrow(lattice.piece_crossings, lattice.CROSSING_SCHEMA)
        .groupBy("id")
        .applyInPandas(lattice.cheapest_borders, lattice.BOUNDARY_SCHEMA)
    )
    release_materialized(multi_chunk_ids)
    candidates = _find_candidate_lanes(observations, lanes, radius_m).join(
        boundaries, PIECE, "left"
    )
    return partition_by_chunk(candidates).mapInArrow(
        lattice.piece_visits, lattice.VISIT_SCHEMA
    )


def _merge_split_visits(visits: DataFrame, order: SkewAwareWindow) -> DataFrame:
    """Merge consecutive visits to the same lane that were split by outliers or a chunk boundary."""
    is_same_visit = col("previous").eqNullSafe(struct("trip_no", "lane"))
    return (
        order.number_runs(
            order.previous(visits, "trip_no", "lane"), "visit_no", ~is_same_visit
        )
        .groupBy("id", "visit_no", "trip_no", "lane")
        .agg(
            F.min("first_tick").alias("first_tick"),
            F.max("last_tick").alias("last_tick"),
            F.sum("n_points").alias("n_points"),
        )
    )


def _fill_route_gaps(
    visits: DataFrame, order: SkewAwareWindow, lanes: DataFrame
) -> DataFrame:
    """Fill the gaps between matched lanes, and number the legs and steps."""
    # A long off-map period ends a trip, just as a long period without samples does.
    is_same_trip = coalesce(
        expr("first_tick - previous.last_tick") <= TRIP_BREAK_S, lit(False)
    )
    is_connected = expr("from_node = previous.to_node OR edge = previous.edge")
    max_distance_m = DETOUR_SPEED * expr("first_tick - previous.last_tick")
    is_in_range = (
        haversine_m("x0", "y0", "previous.x1", "previous.y1") <= max_distance_m
    )
    transitions = (
        order.previous(visits, "edge", "to_node", "x1", "y1", "last_tick")
        .withColumn(
            "start",
            when(is_same_trip & ~is_connected & is_in_range, col("previous.to_node")),
        )
        .withColumns({"goal": col("from_node"), "reach_m": max_distance_m})
    )
    detours = _find_detours(transitions.where(col("start").isNotNull()), lanes)
    with_detours = transitions.join(detours, ["start", "goal"], "left").withColumn(
        "detour",
        when(col("detour_m") <= max_distance_m, col("detour")).otherwise(array()),
    )
    legs = order.number_runs(
        with_detours, "leg_no", ~is_same_trip | ~(is_connected | (size("detour") > 0))
    )
    with_step_offsets = order.total_before(legs, "steps_before", size("detour") + 1)
    is_inferred = col("at") < size("detour")

    def override_if_inferred(inferred_expr: str, column_name: str) -> Column:
        return (
            when(is_inferred, expr(inferred_expr))
            .otherwise(col(column_name))
            .alias(column_name)
        )

    steps = posexplode(array_append("detour", col("lane"))).alias("at", "step_lane")
    return with_step_offsets.select("*", steps).select(
        "id",
        expr("steps_before + at + 1").alias("step_no"),
        "leg_no",
        col("step_lane").alias("lane"),
        override_if_inferred("previous.last_tick", "first_tick"),
        override_if_inferred("first_tick", "last_tick"),
        override_if_inferred("0", "n_points"),
        is_inferred.alias("is_inferred"),
    )


def _find_detours(gaps: DataFrame, lanes: DataFrame) -> DataFrame:
    """Return the shortest `detour` for each distinct gap, searching the streets around its goal.

    Each goal is assigned to the finest grid whose cells are at least as wide as the gap's
    `reach_m`. Streets are joined only to cells that contain goals, and are replicated once per
    salt bucket (`share`) of those goals.
    """
    goals = gaps.groupBy("start", "goal").agg(
        F.min(struct("x0", "y0")).alias("at"), F.max("reach_m").alias("reach_m")
    )
    grid_level = ceil(log2(greatest(col("reach_m") / SMALLEST_AREA_M, lit(1))))
    goals = goals.selectExpr("start", "goal", "reach_m", "at.x0 AS x", "at.y0 AS y")
    area_key = ["area_m", *CELL_KEY]
    cell_size_m = col("area_m")
    goals = goals.withColumn("area_m", SMALLEST_AREA_M * 2**grid_level)
    goals = materialize(with_grid_cell(goals, cell_size_m))
    bucket_counts = goals.groupBy(area_key).agg(
        ceil(count("*") / GOALS_PER_TASK).alias("n_shares")
    )
    requests = goals.join(bucket_counts, area_key).withColumn(
        "share", pmod(xxhash64("goal"), "n_shares")
    )

    cell_sizes = explode(goals.agg(collect_set("area_m")).scalar())
    streets = lanes.where("from_node != to_node").withColumn("area_m", cell_sizes)
    streets = index_lanes_by_cell(streets, cell_size_m, cell_size_m).join(
        bucket_counts, area_key
    )
    streets = streets.select(
        *area_key,
        *("lane", "from_node", "to_node"),
        haversine_m("x0", "y0", "x1", "y1").alias("metres"),
        explode(sequence(lit(0), col("n_shares") - 1)).alias("share"),
    )
    cogrouped = requests.groupBy(*area_key, "share").cogroup(
        streets.groupBy(*area_key, "share")
    )
    schema = "start bigint, goal bigint, detour array<string>, detour_m double"
    detours = materialize(cogrouped.applyInPandas(_search_shortest_detours, schema))
    release_materialized(goals)
    return detours


def _search_shortest_detours(
    requests: pd.DataFrame, streets: pd.DataFrame
) -> pd.DataFrame:
    """Run Dijkstra backward from each goal until all its starts are found or `reach_m` is exceeded."""
    incoming_streets = defaultdict(list)
    for street in streets.itertuples():
        incoming_streets[street.to_node].append(street)
    detours = []
    for goal, gaps in requests.groupby("goal"):
        pending_starts = set(gaps["start"])
        visited = set()
        queue = [(0.0, goal, [])]
        max_distance_m = gaps["reach_m"].max()
        while queue and pending_starts:
            distance_m, node, path = heapq.heappop(queue)
            if node in visited or distance_m > max_distance_m:
                continue
            visited.add(node)
            if node in pending_starts:
                pending_starts.remove(node)
                detours.append((node, goal, path, distance_m))
            for street in incoming_streets[node]:
                entry = (
                    distance_m + street.metres,
                    street.from_node,
                    [street.lane, *path],
                )
                heapq.heappush(queue, entry)
    return pd.DataFrame(detours, columns=["start", "goal", "detour", "detour_m"])
