"""Tests of the graph algorithms against in-memory reference implementations at several tile sizes."""

import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import collect_list

from tests.builders import make_df, sample
from tests.compare import assert_same_rows, connect_duckdb, metres, collect_rows
from tests.execution import broadcasts, spy_on_dataframes
from wheeltrack.operators import graphs, network
from wheeltrack.operators.graphs import (
    DAMPING,
    RANK_TOLERANCE,
    TILE_EDGES_SETTING,
    connected_components,
    partition_into_tiles,
    shortest_paths,
)
from wheeltrack.queries import sql_parts as sql
from wheeltrack.queries.network import (
    LANE_TRANSITIONS_SQL,
    lane_flow_rank,
    lane_travel_times,
)


def expected_components(nodes, edges):
    component_by_node = {node: frozenset([node]) for node in nodes}
    for source, target in edges:
        if component_by_node[source] is not component_by_node[target]:
            merged = component_by_node[source] | component_by_node[target]
            component_by_node |= dict.fromkeys(merged, merged)
    return set(component_by_node.values())


def expected_shortest_paths(origin, edges):
    costs, improved = {origin: 0.0}, True
    while improved:
        improved = False
        for source, target, cost in edges:
            if costs.get(source, math.inf) + cost < costs.get(target, math.inf):
                costs[target], improved = costs[source] + cost, True
    return costs.items()


def test_connected_components_of_chain_star_and_pairs(spark):
    edges = [(n, n + 1) for n in range(600)] + [(-1, n) for n in range(1000, 1300)]
    edges += [(2000, 2001), (2001, 2000), (2000, 2000), (3000, 3001)]
    labels_df = connected_components(
        make_df(spark, edges, "source bigint, target bigint")
    )
    components_df = labels_df.groupBy("component").agg(collect_list("node"))
    expected = expected_components({node for edge in edges for node in edge}, edges)
    assert sorted(sorted(nodes) for _, nodes in collect_rows(components_df)) == sorted(
        map(sorted, expected)
    )


def test_shortest_paths_through_hub_spanning_multiple_tiles(spark, configure):
    configure(TILE_EDGES_SETTING, 50)
    rng = random.Random(5)
    edges = [("hub", f"n{n:03}", rng.uniform(0, 90)) for n in range(120)]
    edges += [(f"n{n + 1:03}", f"n{n:03}", float(n % 3)) for n in range(130)]
    edges += [("start", "hub", 1.0), ("n000", "hub", 0.0)]
    df = make_df(spark, edges, "source string, target string, cost double")
    tiles_df = partition_into_tiles(
        df, df.selectExpr("source", "source AS place").distinct()
    )
    assert max(size for _, size in collect_rows(tiles_df.groupBy("tile").count())) <= 60
    origins_df = make_df(spark, [("start",)], "node string")
    assert_same_rows(
        shortest_paths(tiles_df, origins_df), expected_shortest_paths("start", edges)
    )


def test_iterations_do_not_broadcast_nodes(spark, monkeypatch):
    edges = [(f"n{n}", "hub", 1.0, 1.0) for n in range(30)]
    df = make_df(
        spark, edges, "source string, target string, share double, cost double"
    )
    tiles_df = partition_into_tiles(df, df.selectExpr("source", "source AS place"))
    recorded_broadcasts = spy_on_dataframes(
        monkeypatch, graphs, "materialize_counting", broadcasts
    )
    scores = dict(collect_rows(graphs.page_rank(tiles_df)))
    assert scores["hub"] == pytest.approx((1 + 30 * DAMPING) * scores["n0"])
    paths_df = shortest_paths(tiles_df, make_df(spark, [("n0",)], "node string"))
    assert_same_rows(paths_df, [("n0", 0.0), ("hub", 1.0)])
    assert recorded_broadcasts == []


@pytest.fixture(
    params=[("small_dir", 100_000), ("small_dir", 300), ("odd_dir", 100_000)], ids=str
)
def data_dir(request, configure):
    fixture_name, tile_edges = request.param
    configure(TILE_EDGES_SETTING, tile_edges)
    return request.getfixturevalue(fixture_name)


def test_travel_times_match_reference_shortest_paths(spark, data_dir):
    conn = connect_duckdb(data_dir)
    lanes = conn.sql(f"""
        SELECT lane, count(DISTINCT (id, tick)) / count(DISTINCT id) FROM {sql.ON_LANES}
        GROUP BY lane ORDER BY count(*) DESC, lane""").fetchall()
    cost_by_lane = dict(lanes)
    transitions = conn.sql(LANE_TRANSITIONS_SQL).fetchall()
    edges = [
        (source, target, cost_by_lane[source])
        for source, target, _, n_vehicles, _ in transitions
        if n_vehicles >= 2
    ]
    assert_same_rows(
        lane_travel_times(spark, data_dir), expected_shortest_paths(lanes[0][0], edges)
    )


def test_flow_rank_matches_stationary_distribution(spark, data_dir):
    transitions = connect_duckdb(data_dir).sql(LANE_TRANSITIONS_SQL).fetchall()
    lane_index = {
        lane: i
        for i, lane in enumerate({lane for row in transitions for lane in row[:2]})
    }
    transition_matrix = np.zeros((len(lane_index), len(lane_index)))
    for source, target, _, _, share in transitions:
        transition_matrix[lane_index[source], lane_index[target]] = DAMPING * share
    transition_matrix += (1 - transition_matrix.sum(axis=1, keepdims=True)) / len(
        lane_index
    )
    expected = np.linalg.matrix_power(transition_matrix, 512)[0]
    scores = dict(collect_rows(lane_flow_rank(spark, data_dir)))
    assert scores == pytest.approx(dict(zip(lane_index, expected)), rel=RANK_TOLERANCE)
    assert sum(scores.values()) == pytest.approx(1)


def test_hotspots_match_reference_on_dense_clusters(spark):
    rng = random.Random(2)
    centres = [
        (6.1 + rng.uniform(0, 0.012), 49.6 + rng.uniform(0, 0.005)) for _ in range(14)
    ]
    points = [
        (rng.gauss(x, 1e-4), rng.gauss(y, 1e-4)) for x, y in centres for _ in range(60)
    ]
    samples_df = make_df(
        spark, [sample(str(n), 0, x=x, y=y) for n, (x, y) in enumerate(points)]
    )
    edges = [(a, b) for a in points for b in points if a < b and metres(*a, *b) <= 100]
    expected = [
        (*min(component), len(component))
        for component in expected_components(points, edges)
    ]
    assert 1 < len(expected) < len(centres)
    hotspots_df = network.cluster_stuck_hotspots(samples_df, min_samples=1)
    assert_same_rows(hotspots_df.select("x", "y", "n_positions"), expected)
