"""Queries on the road graph derived from observed vehicle movements."""

from pyspark.sql import DataFrame, SparkSession

from wheeltrack.operators import network, routes
from wheeltrack.queries import inputs
from wheeltrack.queries import sql_parts as sql


def lane_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lane-to-lane transitions and compute their turning shares."""
    return routes.compute_lane_transitions(inputs.read_vehicles(spark, data_dir))


LANE_TRANSITIONS_SQL = f"""
SELECT from_lane, to_lane, count(*) AS n_moves, count(DISTINCT id) AS n_vehicles,
    count(*) / sum(count(*)) OVER (PARTITION BY from_lane) AS share
FROM {sql.MOVES} GROUP BY from_lane, to_lane
"""


def impossible_lane_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find moves within one second between lanes that share no node."""
    samples_df = inputs.read_vehicles(spark, data_dir)
    lanes_df = inputs.read_lanes(spark, data_dir)
    return routes.find_impossible_lane_moves(samples_df, lanes_df)


IMPOSSIBLE_LANE_MOVES_SQL = f"""
SELECT id, tick, from_lane AS prev_lane, to_lane AS lane
FROM {sql.MOVES} JOIN road_lanes a ON a.lane = from_lane JOIN road_lanes b ON b.lane = to_lane
WHERE a.from_node NOT IN (b.from_node, b.to_node) AND a.to_node NOT IN (b.from_node, b.to_node)
"""


def lane_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the observed lane graph."""
    return network.find_lane_components(inputs.read_vehicles(spark, data_dir))


LANE_COMPONENTS_SQL = f"""
WITH RECURSIVE moves AS {sql.MOVES}, links AS MATERIALIZED (
    SELECT from_lane, to_lane FROM moves UNION SELECT to_lane, from_lane FROM moves
), reach(lane, other) AS (
    SELECT DISTINCT lane, lane FROM {sql.ON_LANES}
    UNION SELECT lane, to_lane FROM reach JOIN links ON from_lane = other
)
SELECT lane, min(other) AS component, count(*) AS n_lanes FROM reach GROUP BY lane
"""


def lane_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest travel time from the busiest lane to every reachable lane."""
    return network.compute_lane_travel_times(inputs.read_vehicles(spark, data_dir))


def lane_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score lanes by the traffic that flows into them through observed lane transitions."""
    return network.compute_lane_flow_rank(inputs.read_vehicles(spark, data_dir))


def stuck_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster nearby stuck positions so that each blocked junction is reported once."""
    return network.cluster_stuck_hotspots(inputs.read_vehicles(spark, data_dir))


STUCK_HOTSPOTS_SQL = f"""
WITH RECURSIVE stuck AS MATERIALIZED {sql.positions(sql.LOCATED)}, reach(x, y, to_x, to_y) AS (
    SELECT DISTINCT x, y, x, y FROM stuck
    UNION SELECT r.x, r.y, s.x, s.y
    FROM reach r JOIN stuck s ON {sql.haversine_sql("to_x", "to_y", "s.x", "s.y")} <= 100
), corners AS (
    SELECT x, y, min([to_x, to_y]) AS corner FROM reach GROUP BY x, y
)
SELECT corner[1] AS x, corner[2] AS y, count(*) AS n_positions, count(DISTINCT id) AS n_vehicles,
    sum(n_samples)::BIGINT AS n_samples, min(first_tick) AS first_tick, max(last_tick) AS last_tick
FROM stuck JOIN corners USING (x, y) GROUP BY corner
"""
