"""Graph analysis of the observed road network and clustering of stuck-vehicle hotspots."""

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    floor,
    lit,
    percentile_approx,
    struct,
)

from wheeltrack.functions.geo import cartesian_m, is_valid_position, z_order
from wheeltrack.operators.graphs import (
    connected_components,
    partition_into_tiles,
    page_rank,
    shortest_paths,
)
from wheeltrack.operators.lookups import look_up, semi_join
from wheeltrack.operators.nearest import find_nearest_candidates
from wheeltrack.operators.occupancy import MIN_STUCK_SAMPLES, stuck_vehicles
from wheeltrack.operators.routes import (
    find_lane_moves,
    compute_lane_transitions,
    lane_usage,
)
from wheeltrack.operators.samples import filter_on_lane
from wheeltrack.storage import materialize

# A lane transition made by only one vehicle is more likely a data error than a real connection.
MIN_MOVE_VEHICLES = 2

HOTSPOT_LINK_DISTANCE_M = 100.0
# The cube diagonal is just under the link distance, so all positions in a cube are connected,
# and links extend at most two cubes along each axis.
HOTSPOT_CUBE_SIZE_M = 57.0
CUBES_PER_AXIS = 2**19

_EDGE_COLUMN_MAPPING = {"from_lane": "source", "to_lane": "target"}


def _estimate_lane_locations(samples: DataFrame) -> DataFrame:
    """Estimate lane locations as the median of one sample per vehicle, for outlier robustness."""
    deduplicated = samples.filter(is_valid_position()).dropDuplicates(["lane", "id"])
    medians = [percentile_approx(axis, 0.5, 100).alias(axis) for axis in "xy"]
    centres = deduplicated.groupBy(col("lane").alias("source")).agg(*medians)
    return centres.select("source", z_order().alias("place"))


def find_lane_components(samples: DataFrame) -> DataFrame:
    """Find the connected components of the lane graph, each labelled by its minimum lane ID."""
    labels = connected_components(
        find_lane_moves(samples).withColumnsRenamed(_EDGE_COLUMN_MAPPING)
    )
    lanes = materialize(
        filter_on_lane(samples)
        .select("lane")
        .distinct()
        .join(labels.withColumnRenamed("node", "lane"), "lane", "left")
        .select("lane", coalesce("component", "lane").alias("label"))
    )
    components = lanes.groupBy("label").agg(
        F.min("lane").alias("component"), count("*").alias("n_lanes")
    )
    return look_up(lanes, components, ["label"]).drop("label")


def compute_lane_travel_times(
    samples: DataFrame, min_vehicles: int = MIN_MOVE_VEHICLES
) -> DataFrame:
    """Compute shortest travel times from the busiest lane, using mean seconds per vehicle as cost."""
    usage = materialize(lane_usage(samples))
    lane_stats = usage.groupBy(col("lane").alias("source")).agg(
        F.sum("n_samples").alias("n_samples"),
        (F.sum("seconds") / count_distinct("id")).alias("cost"),
    )
    busiest_lane = lane_stats.orderBy(desc("n_samples"), "source").limit(1)
    edges = (
        usage.groupBy(col("from_lane").alias("source"), col("lane").alias("target"))
        .count()
        .filter(col("count") >= min_vehicles)
    )
    weighted_edges = look_up(edges, lane_stats, ["source"]).select(
        "source", "target", "cost"
    )
    tiles = partition_into_tiles(weighted_edges, _estimate_lane_locations(samples))
    return shortest_paths(tiles, busiest_lane.selectExpr("source AS node")).toDF(
        "lane", "travel_s"
    )


def compute_lane_flow_rank(samples: DataFrame) -> DataFrame:
    """Run PageRank on the observed transition probabilities to show where traffic converges."""
    edges = compute_lane_transitions(samples).withColumnsRenamed(_EDGE_COLUMN_MAPPING)
    tiles = partition_into_tiles(
        edges.select("source", "target", "share"), _estimate_lane_locations(samples)
    )
    return page_rank(tiles).withColumnRenamed("node", "lane")


def _cube_id(i: Column | int, j: Column | int, k: Column | int) -> Column | int:
    return (i * CUBES_PER_AXIS + j) * CUBES_PER_AXIS + k


def cluster_stuck_hotspots(
    samples: DataFrame, min_samples: int = MIN_STUCK_SAMPLES
) -> DataFrame:
    """Cluster stuck positions by single linkage at 100 metres, so each jam is reported once.

    Avoids a pairwise self-join of positions. Positions in the same cube are always linked, and two
    cubes are linked if any position's nearest neighbour in the other is within the link distance.
    """
    cube_id = _cube_id(*[floor(axis / HOTSPOT_CUBE_SIZE_M) for axis in cartesian_m()])
    stuck = stuck_vehicles(samples.filter(is_valid_position()), min_samples)
    positions = materialize(stuck.withColumn("cube", cube_id))
    labels = connected_components(_build_cube_edges(positions)).withColumnRenamed(
        "node", "cube"
    )
    min_position = F.min(struct("x", "y"))
    return (
        positions.join(labels, "cube", "left")
        .groupBy(coalesce("component", "cube").alias("hotspot"))
        .agg(
            min_position["x"].alias("x"),
            min_position["y"].alias("y"),
            count("*").alias("n_positions"),
            count_distinct("id").alias("n_vehicles"),
            F.sum("n_samples").alias("n_samples"),
            F.min("first_tick").alias("first_tick"),
            F.max("last_tick").alias("last_tick"),
        )
        .drop("hotspot")
    )


def _build_cube_edges(positions: DataFrame) -> DataFrame:
    offsets = (_cube_id(*shift) for shift in product(range(-2, 3), repeat=3))
    positive_offsets = array(*[lit(offset) for offset in offsets if offset > 0])
    sites = positions.select(
        col("cube").alias("target"), "x", "y", lit(0).alias("site")
    )
    candidate_pairs = (
        positions.select("cube")
        .distinct()
        .withColumn("offset", explode(positive_offsets))
        .select("cube", (col("cube") + col("offset")).alias("target"))
    )
    neighbours = semi_join(candidate_pairs, sites, ["target"])
    probes = positions.select("cube", "x", "y").distinct().join(neighbours, "cube")
    links = find_nearest_candidates(
        probes, sites, ["target"], HOTSPOT_LINK_DISTANCE_M
    ).filter(col("distance_m") <= HOTSPOT_LINK_DISTANCE_M)
    linked_probes = probes.join(links, ["target", "x", "y"], "left_semi")
    return linked_probes.select(col("cube").alias("source"), "target")
