"""Trip sessionization, lane visits and lane transitions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    avg,
    coalesce,
    col,
    count,
    expr,
    lit,
    struct,
    when,
)

from wheeltrack.functions.clock import TRIP_BREAK_S, to_hour
from wheeltrack.functions.geo import haversine_m
from wheeltrack.functions.numbers import non_negative
from wheeltrack.operators.lookups import look_up
from wheeltrack.operators.samples import filter_on_lane, filter_tracked
from wheeltrack.operators.sequences import SkewAwareWindow
from wheeltrack.operators.trajectory import MOTION_ORDER, is_jump
from wheeltrack.storage import materialize


def is_trip_start(break_s: int = TRIP_BREAK_S) -> Column:
    """Return whether a row is its vehicle's first or follows a gap of over `break_s` seconds.

    Requires the `previous` struct column.
    """
    return coalesce(col("tick") - col("previous.tick") > break_s, lit(True))


def _span_aggregates() -> list[Column]:
    return [
        F.min("tick").alias("first_tick"),
        F.max("tick").alias("last_tick"),
        F.sum("copies").alias("n_samples"),
    ]


def _build_lane_steps(samples: DataFrame) -> tuple[DataFrame, SkewAwareWindow]:
    df = filter_on_lane(samples).select("id", "time_s", "lane", "tick")
    window = SkewAwareWindow.of(df, ["id"], ["time_s", "lane"])
    return window.previous(window.weighted(df), "tick", "lane"), window


def trip_summaries(samples: DataFrame, break_s: int = TRIP_BREAK_S) -> DataFrame:
    """Return one row per trip. The distance excludes steps that the jump audit would flag."""
    df = filter_tracked(samples).select("id", "tick", *MOTION_ORDER)
    window = SkewAwareWindow.of(df, ["id"], MOTION_ORDER)
    steps = window.previous(window.weighted(df), "tick", "x", "y").withColumn(
        "distance_m",
        when(
            ~is_trip_start(break_s), haversine_m("x", "y", "previous.x", "previous.y")
        ),
    )
    speed = non_negative("speed")
    mean_speed = F.sum(speed * col("copies")) / F.sum(
        when(speed.isNotNull(), col("copies"))
    )
    return (
        window.number_runs(steps, "trip_no", is_trip_start(break_s))
        .groupBy("id", "trip_no")
        .agg(
            *_span_aggregates(),
            F.sum(when(~is_jump(), col("distance_m")).otherwise(0.0)).alias(
                "distance_m"
            ),
            mean_speed.alias("mean_speed"),
        )
        .drop("trip_no")
    )


def lane_visits(samples: DataFrame, break_s: int = TRIP_BREAK_S) -> DataFrame:
    """Return each vehicle's reported route as sequentially numbered lane visits."""
    steps, window = _build_lane_steps(samples)
    is_visit_start = is_trip_start(break_s) | (col("lane") != col("previous.lane"))
    visits = window.number_runs(steps, "visit_no", is_visit_start)
    return visits.groupBy("id", "visit_no", "lane").agg(*_span_aggregates())


def _is_lane_move() -> Column:
    return expr("tick = previous.tick + 1 AND lane != previous.lane")


def find_lane_moves(samples: DataFrame) -> DataFrame:
    """Return lane changes between consecutive ticks as `id, tick, from_lane, to_lane`."""
    steps, _ = _build_lane_steps(samples)
    return steps.filter(_is_lane_move()).select(
        "id",
        "tick",
        col("previous.lane").alias("from_lane"),
        col("lane").alias("to_lane"),
    )


def lane_usage(samples: DataFrame) -> DataFrame:
    """Count `n_samples` and distinct `seconds` per id, lane and `from_lane`.

    `from_lane` is null except for ticks at which the vehicle changed lane.
    """
    steps, _ = _build_lane_steps(samples)
    from_lane = when(_is_lane_move(), col("previous.lane"))
    per_tick = steps.groupBy("id", "tick", "lane").agg(
        F.sum("copies").alias("n_samples"), F.max(from_lane).alias("from_lane")
    )
    return per_tick.groupBy("id", "lane", "from_lane").agg(
        F.sum("n_samples").alias("n_samples"), count("*").alias("seconds")
    )


def compute_lane_transitions(samples: DataFrame) -> DataFrame:
    """Count observed lane transitions, with each one's `share` of all moves out of its lane."""
    per_vehicle = find_lane_moves(samples).groupBy("id", "from_lane", "to_lane").count()
    moves = materialize(
        per_vehicle.groupBy("from_lane", "to_lane").agg(
            F.sum("count").alias("n_moves"), count("*").alias("n_vehicles")
        )
    )
    departures = moves.groupBy("from_lane").agg(F.sum("n_moves").alias("n_departures"))
    share = col("n_moves") / col("n_departures")
    return look_up(moves, departures, ["from_lane"]).select(
        *moves.columns, share.alias("share")
    )


def find_impossible_lane_moves(samples: DataFrame, lanes: DataFrame) -> DataFrame:
    """Return moves between known lanes that share no junction, regardless of reported position."""

    def select_lane_nodes(prefix: str) -> DataFrame:
        nodes = array("from_node", "to_node")
        return lanes.select(
            col("lane").alias(f"{prefix}_lane"), nodes.alias(f"{prefix}_nodes")
        )

    return (
        find_lane_moves(samples)
        .join(select_lane_nodes("from"), "from_lane")
        .join(select_lane_nodes("to"), "to_lane")
        .filter(~arrays_overlap("from_nodes", "to_nodes"))
        .selectExpr("id", "tick", "from_lane AS prev_lane", "to_lane AS lane")
    )


def origin_destination_flows(
    samples: DataFrame, lanes: DataFrame, break_s: int = TRIP_BREAK_S
) -> DataFrame:
    """Return trip count and mean duration by departure hour, origin and destination district."""
    steps, window = _build_lane_steps(samples)
    waypoint = struct("time_s", "lane", "tick")
    trips = (
        window.number_runs(steps, "trip_no", is_trip_start(break_s))
        .groupBy("id", "trip_no")
        .agg(F.min(waypoint).alias("start"), F.max(waypoint).alias("end"))
        .select(
            to_hour("start.tick").alias("hour_no"),
            col("start.lane").alias("origin_lane"),
            col("end.lane").alias("destination_lane"),
            (col("end.tick") - col("start.tick")).alias("duration_s"),
        )
    )
    for endpoint in ("origin", "destination"):
        districts = lanes.select("lane", "district").toDF(f"{endpoint}_lane", endpoint)
        trips = trips.join(districts, f"{endpoint}_lane", "left")
    return trips.groupBy("hour_no", "origin", "destination").agg(
        count("*").alias("n_trips"), avg("duration_s").alias("mean_duration_s")
    )
