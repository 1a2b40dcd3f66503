"""Connected components, shortest paths and PageRank over a `source`/`target` edge table.

Road graphs have a diameter of thousands of hops, so one Spark job per hop is impractical.
Connected components contracts the graph by a constant factor per iteration. Shortest paths and
PageRank partition it into bounded-size tiles of nearby edges, solve each tile within a task, and
shuffle only between iterations. Each iteration is materialized to shared storage to truncate
lineage and make recovery from executor loss cheap.
"""

import heapq
import math
from collections import defaultdict
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    least,
    lit,
    spark_partition_id,
    struct,
    xxhash64,
)

from wheeltrack.storage import materialize, materialize_counting, release_materialized

TILE_EDGES_SETTING = "spark.wheeltrack.edgesPerTile"
TILE_EDGES = 100_000
MIN_TILES = 3

DAMPING = 0.85
# Bounds the relative error of every score.
RANK_TOLERANCE = 0.002


def _get_edges_per_tile(spark: SparkSession) -> int:
    return int(spark.conf.get(TILE_EDGES_SETTING, str(TILE_EDGES)))


def connected_components(edges: DataFrame) -> DataFrame:
    """Return a `component` label for each `node`, ignoring edge direction and self-loops.

    Each iteration contracts every node into its minimum-hash neighbour (Bögeholz, Brand and
    Todor, "In-database connected component analysis", ICDE 2020) until no edges remain. The first
    iteration orders by node id, so a star centred on its smallest node needs only one iteration.
    """
    mappings = []
    edges = materialize(_to_undirected(edges))
    while not mappings or not edges.isEmpty():
        node_mapping = materialize(_find_min_hash_neighbours(edges, salt=len(mappings)))
        mappings.append(node_mapping)
        contracted = edges
        for endpoint in ("source", "target"):
            joined = contracted.join(
                node_mapping.withColumnRenamed("node", endpoint), endpoint
            )
            contracted = joined.drop(endpoint).withColumnRenamed("into", endpoint)
        previous_edges = edges
        edges = materialize(_to_undirected(contracted))
        release_materialized(previous_edges)

    labels = mappings[-1].withColumnRenamed("into", "component")
    for node_mapping in reversed(mappings[:-1]):
        propagated = node_mapping.join(
            labels.withColumnRenamed("node", "into"), "into", "left"
        )
        labels = propagated.selectExpr("node", "coalesce(component, into) AS component")
    labels = materialize(labels)
    release_materialized(edges, *mappings)
    return labels


def _to_undirected(edges: DataFrame) -> DataFrame:
    sorted_endpoints = (
        "least(source, target) AS source",
        "greatest(source, target) AS target",
    )
    return edges.where("source != target").selectExpr(*sorted_endpoints).distinct()


def _find_min_hash_neighbours(edges: DataFrame, salt: int) -> DataFrame:
    def sort_key(endpoint: str) -> Column:
        rank = xxhash64(endpoint, lit(salt)) if salt else lit(0)
        return struct(rank.alias("rank"), col(endpoint).alias("node"))

    candidates = edges.select(
        explode(array("source", "target")).alias("node"),
        least(sort_key("source"), sort_key("target")).alias("choice"),
    )
    return candidates.groupBy("node").agg(F.min("choice")["node"].alias("into"))


def partition_into_tiles(edges: DataFrame, locality_keys: DataFrame) -> DataFrame:
    """Range-partition the edges and add each edge's partition id as `tile`.

    `locality_keys` maps each `source` to a `place` that sorts nearby nodes together. It affects
    only how many iterations an algorithm needs, never its result.
    """
    edges, n_edges = materialize_counting(edges)
    n_tiles = max(
        math.ceil(n_edges / _get_edges_per_tile(edges.sparkSession)), MIN_TILES
    )
    keyed_edges = edges.join(locality_keys.hint("merge"), "source", "left")
    partitioned = keyed_edges.repartitionByRange(n_tiles, "place", "source", "target")
    tiles = materialize(
        partitioned.select(*edges.columns, spark_partition_id().alias("tile"))
    )
    release_materialized(edges)
    return tiles


def _build_node_tile_index(tiles: DataFrame) -> DataFrame:
    """Map each node to the tiles that contain its outgoing edges.

    Hints a sort-merge join, since a broadcast would collect all nodes again in every iteration.
    """
    node_tiles = tiles.select(col("source").alias("node"), "tile").distinct()
    return materialize(node_tiles).hint("merge")


def _process_seeded_tiles(
    tiles: DataFrame,
    seeds: DataFrame,
    process_tile: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame],
    schema: str,
) -> DataFrame:
    """Call `process_tile` with the edges and seeds of each tile that has seeds."""
    active_tiles = tiles.join(seeds.select("tile").distinct(), "tile", "left_semi")
    seed_groups = seeds.withColumnRenamed("tile", "seeded").groupBy("seeded")
    return (
        active_tiles.groupBy("tile")
        .cogroup(seed_groups)
        .applyInPandas(process_tile, schema)
    )


def shortest_paths(tiles: DataFrame, origins: DataFrame) -> DataFrame:
    """Return the minimum total `cost` from any of the `origins` to each reachable `node`.

    `tiles` comes from `partition_into_tiles`, with string node ids and a non-negative `cost` on
    each edge.
    """
    node_tiles = _build_node_tile_index(tiles)
    best_costs = materialize(origins.select("node", lit(0.0).alias("cost")))
    seeds, n_seeds = materialize_counting(best_costs.join(node_tiles, "node"))
    while n_seeds:
        previous_state = best_costs, seeds
        candidates = _process_seeded_tiles(
            tiles,
            seeds,
            _shortest_paths_in_tile,
            "node string, cost double, found_in int",
        )
        # Nulls sort first, so the existing cost wins ties and only improvements are propagated.
        best_costs = materialize(
            best_costs.select("node", "cost")
            .unionByName(candidates, allowMissingColumns=True)
            .groupBy("node")
            .agg(F.min(struct("cost", "found_in")).alias("least"))
            .select("node", "least.*")
        )
        seeds, n_seeds = materialize_counting(
            best_costs.join(node_tiles, "node").where("tile != found_in")
        )
        release_materialized(*previous_state)
    release_materialized(seeds)
    return best_costs.select("node", "cost")


def _shortest_paths_in_tile(edges: pd.DataFrame, seeds: pd.DataFrame) -> pd.DataFrame:
    adjacency = defaultdict(list)
    for source, target, cost in zip(edges["source"], edges["target"], edges["cost"]):
        adjacency[source].append((target, cost))
    heap = sorted(zip(seeds["cost"], seeds["node"]))
    min_costs = {}
    while heap:
        path_cost, node = heapq.heappop(heap)
        if node not in min_costs:
            min_costs[node] = path_cost
            for target, cost in adjacency[node]:
                heapq.heappush(heap, (path_cost + cost, target))
    tile_id = seeds["seeded"].iloc[0]
    return pd.DataFrame(
        {"node": min_costs.keys(), "cost": min_costs.values(), "found_in": tile_id}
    )


def page_rank(tiles: DataFrame) -> DataFrame:
    """Return the PageRank `score` of each `node`.

    `tiles` comes from `partition_into_tiles`, with string node ids and each edge's transition
    probability in `share`.

    Every node starts with one unit of flow and propagates a `DAMPING` fraction of what it receives.
    Scores are proportional to the total flow through each node. Once no node's residual (`waiting`)
    exceeds `RANK_TOLERANCE`, no total can grow by more than that fraction.
    """
    node_tiles = _build_node_tile_index(tiles)
    nodes = tiles.select(explode(array("source", "target")).alias("node")).distinct()
    node_flows = nodes.withColumn("flow", lit(1.0))
    seeds = node_tiles.withColumn("waiting", lit(1.0))
    n_unconverged = 1
    while n_unconverged:
        previous_state = node_flows, seeds
        updates = _process_seeded_tiles(
            tiles,
            seeds,
            _propagate_flow_in_tile,
            "node string, flow double, waiting double",
        )
        node_flows = materialize(
            node_flows.withColumn("waiting", lit(0.0))
            .unionByName(updates)
            .groupBy("node")
            .agg(F.sum("flow").alias("flow"), F.sum("waiting").alias("waiting"))
        )
        seeds, n_unconverged = materialize_counting(
            node_flows.where("waiting > 0").join(node_tiles, "node"),
            col("waiting") > RANK_TOLERANCE,
        )
        release_materialized(*previous_state)
    release_materialized(seeds)
    total_flow = node_flows.agg(F.sum("flow")).scalar()
    return node_flows.select("node", (col("flow") / total_flow).alias("score"))


def _propagate_flow_in_tile(edges: pd.DataFrame, seeds: pd.DataFrame) -> pd.DataFrame:
    """Propagate flow until it converges or reaches nodes with outgoing edges in other tiles."""
    codes, nodes = pd.factorize(pd.concat([edges["source"], edges["target"]]))
    source, target = np.split(codes, 2)
    share = edges["share"].to_numpy()
    is_interior = np.bincount(source, share, len(nodes)) > 1 - 1e-12
    active_flow = (
        seeds.set_index("node")["waiting"].reindex(nodes, fill_value=0.0).to_numpy()
    )
    flow = np.zeros(len(nodes))
    while True:
        inflow = np.bincount(target, DAMPING * share * active_flow[source], len(nodes))
        flow += inflow
        active_flow = inflow * is_interior
        if active_flow.max() <= RANK_TOLERANCE**3:
            residual = np.where(is_interior, active_flow, flow)
            return pd.DataFrame({"node": nodes, "flow": flow, "waiting": residual})
