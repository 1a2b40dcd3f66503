"""An exact geospatial nearest-neighbour join that scales linearly even in dense areas."""

from collections.abc import Sequence
from functools import reduce
from itertools import product
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    sqrt,
    xxhash64,
)

from wheeltrack.functions.geo import cartesian_m, haversine_m
from wheeltrack.operators.lookups import semi_join
from wheeltrack.storage import materialize, materialize_counting

# Cells with more sites than this are subdivided instead of joined directly.
MAX_CELL_SITES = 32
CELL_DIVISIONS = 4
# Keep sites within this margin of the minimum distance, so callers can round before breaking ties.
TIE_MARGIN_M = 0.002

_AXES = ("_u", "_v", "_w")


def find_nearest_candidates(
    probes: DataFrame, sites: DataFrame, keys: Sequence[str], radius_m: float
) -> DataFrame:
    """Return a small superset of each distinct probe's nearest sites with matching `keys`.

    Probes have `x, y`; sites have `x, y, site` and are deduplicated to the minimum `site` per
    position. Returns `keys, x, y, site, distance_m`. Results are guaranteed only within `radius_m`.

    Probes are joined to the grid cells within their search radius. Dense cells are subdivided
    recursively, and each probe keeps only the child cells that could contain its nearest site.
    """
    cell_key = [*keys, "_cell"]
    search_radius_m = radius_m + TIE_MARGIN_M
    cell_size_m = CELL_DIVISIONS * search_radius_m
    corner_cells = [
        _cell_hash(cell_size_m, offsets)
        for offsets in product((-search_radius_m, search_radius_m), repeat=len(_AXES))
    ]
    probe_cells = materialize(
        _with_cartesian_coords(probes.select(*keys, "x", "y").distinct()).withColumn(
            "_cell", explode(array_distinct(array(*corner_cells)))
        )
    )
    nearby_sites = semi_join(
        _with_cartesian_coords(sites).withColumn("_cell", _cell_hash(cell_size_m)),
        probe_cells,
        cell_key,
    )
    sites = materialize(
        _with_cartesian_coords(
            nearby_sites.groupBy(*keys, "x", "y").agg(F.min("site").alias("site"))
        )
        .withColumn("_cell", _cell_hash(cell_size_m))
        .withColumnsRenamed({"x": "site_x", "y": "site_y"})
    )

    pair_dfs = []
    while cell_size_m > TIE_MARGIN_M:
        site_counts = sites.groupBy(cell_key).count()
        dense_cells, n_dense_cells = materialize_counting(
            site_counts.filter(col("count") > MAX_CELL_SITES)
        )
        if not n_dense_cells:
            break
        pair_dfs.append(
            _join_sites_by_cell(
                probe_cells, sites.join(dense_cells, cell_key, "left_anti"), keys
            )
        )
        cell_size_m /= CELL_DIVISIONS
        sites = materialize(
            sites.join(dense_cells, cell_key, "left_semi").withColumns(
                {"_parent": col("_cell"), "_cell": _cell_hash(cell_size_m)}
            )
        )
        probe_cells = materialize(
            _refine_cells(probe_cells, sites, keys, search_radius_m)
        )
    return reduce(
        DataFrame.union, pair_dfs, _join_sites_by_cell(probe_cells, sites, keys)
    )


def _with_cartesian_coords(positions: DataFrame) -> DataFrame:
    return positions.withColumns(dict(zip(_AXES, cartesian_m())))


def _cell_hash(cell_size_m: float, offsets: Sequence[float] = (0, 0, 0)) -> Column:
    """Hash the grid cell coordinates. Collisions are harmless: they only add extra candidates."""
    return xxhash64(
        *[
            floor((col(axis) + offset) / cell_size_m)
            for axis, offset in zip(_AXES, offsets)
        ]
    )


def _join_sites_by_cell(
    probe_cells: DataFrame, sites: DataFrame, keys: Sequence[str]
) -> DataFrame:
    distance_m = haversine_m("x", "y", "site_x", "site_y").alias("distance_m")
    return probe_cells.join(sites, [*keys, "_cell"]).select(
        *keys, "x", "y", "site", distance_m
    )


def _refine_cells(
    probe_cells: DataFrame,
    sites: DataFrame,
    keys: Sequence[str],
    search_radius_m: float,
) -> DataFrame:
    """Assign probes to child cells, pruning cells whose bounding box cannot hold a nearest site."""
    bounding_boxes = sites.groupBy(*keys, "_parent", "_cell").agg(
        *[F.min(axis).alias(f"low{axis}") for axis in _AXES],
        *[F.max(axis).alias(f"high{axis}") for axis in _AXES],
    )
    axis_offsets = [
        (expr(f"low{axis} - {axis}"), expr(f"{axis} - high{axis}")) for axis in _AXES
    ]
    min_distance = _vector_norm(
        [greatest(below, above, lit(0.0)) for below, above in axis_offsets]
    )
    max_distance = _vector_norm([least(below, above) for below, above in axis_offsets])
    upper_bound = F.min(max_distance).over(Window.partitionBy(*keys, "x", "y"))
    return (
        probe_cells.withColumnRenamed("_cell", "_parent")
        .join(bounding_boxes, [*keys, "_parent"])
        .filter(min_distance <= search_radius_m)
        .withColumn("_may_win", min_distance <= upper_bound + TIE_MARGIN_M)
        .filter("_may_win")
        .select(probe_cells.columns)
    )


def _vector_norm(components: Sequence[Column]) -> Column:
    return sqrt(reduce(add, [F.pow(component, 2) for component in components]))
