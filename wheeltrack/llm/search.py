"""Exact top-k vector search that prunes most pairs using per-segment statistics.

When two vectors are split into segments of n components, their squared distance is at least the
sum over segments of n * ((mean - mean')**2 + (std - std')**2). This lower bound tightens as the
segments get shorter (Hwang, Han and Ahn, "A fast nearest neighbor search algorithm by nonlinear
embedding", CVPR 2012). A pair is pruned at the first resolution where it can no longer beat the
query's k-th best score. Exact scores are computed only for the remaining pairs.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from wheeltrack.llm.arrays import bounded_slices, expand_lengths, top_n_per_group
from wheeltrack.llm.tables import store

INNER_PRODUCT = "inner_product"
EUCLIDEAN = "euclidean"

QUERIES_PER_BLOCK = 8_192
CANDIDATES_PER_BLOCK = 16_384
SEGMENT_LENGTHS = (32, 8, 2)

_QUERY_TILE_SIZE = 256
_CANDIDATE_TILE_SIZE = 2_048
_COMPONENTS_PER_BATCH = 2**20
# Bounds are computed in floating point, so relax them by more than the maximum rounding error.
_ROUNDING_TOLERANCE = 1e-9
# Below this fraction of active pairs in a tile, gathering them is cheaper than a matrix product.
_SPARSE_THRESHOLD = 0.03


class Vectors(NamedTuple):
    """A batch of vectors with precomputed statistics for pruning.

    `summaries` holds the scaled segment means and standard deviations at each resolution.
    """

    ids: np.ndarray
    values: np.ndarray
    squared_norms: np.ndarray
    summaries: list[np.ndarray]

    @classmethod
    def of(cls, ids: np.ndarray, values: np.ndarray) -> "Vectors":
        padded = np.pad(
            values.astype(float), [(0, 0), (0, -values.shape[1] % SEGMENT_LENGTHS[0])]
        )
        summaries = []
        for length in SEGMENT_LENGTHS:
            segments = padded.reshape(len(ids), padded.shape[1] // length, length)
            summaries.append(
                np.hstack([segments.mean(axis=2), segments.std(axis=2)]) * length**0.5
            )
        return cls(ids, values, np.square(padded).sum(axis=1), summaries)

    def rows(self, start: int, end: int) -> "Vectors":
        summaries = [summary[start:end] for summary in self.summaries]
        return Vectors(*(column[start:end] for column in self[:3]), summaries)


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    metric: str = INNER_PRODUCT,
    exclude_own_id: bool = True,
    queries_per_block: int = QUERIES_PER_BLOCK,
    candidates_per_block: int = CANDIDATES_PER_BLOCK,
) -> DataFrame:
    """Return the top `k` candidates per query as `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both inputs have `vec_id` and `embedding` columns. The score is the inner product or the
    negative squared Euclidean distance. It is an exact 64-bit integer if both inputs have integer
    embeddings. Ties are broken by the smaller `vec_id`, and a query with fewer than `k` candidates
    returns all of them.

    Rows with a null id or vector, or a null or non-finite component, are dropped. Shorter vectors
    are zero-padded. Rows are deduplicated by id, keeping the lexicographically smallest vector.
    Other columns are ignored, and the result is empty if either input is empty.

    Each pair of query block and candidate block is processed in one task, so neither input has to
    fit in memory. Each block pair emits at most `k` rows per query.
    """
    if metric not in (INNER_PRODUCT, EUCLIDEAN) or k < 1:
        raise ValueError(
            f"k must be positive, and the metric {INNER_PRODUCT} or {EUCLIDEAN}"
        )
    element_types = [
        df.schema["embedding"].dataType.elementType for df in (queries, candidates)
    ]
    dtype = (
        "long"
        if all(isinstance(element_type, IntegralType) for element_type in element_types)
        else "double"
    )
    queries, candidates = store(_prepare_vectors(queries, dtype)), store(
        _prepare_vectors(candidates, dtype)
    )
    n_query_blocks = math.ceil(max(queries.count(), 1) / queries_per_block)
    n_candidate_blocks = max(
        math.ceil(candidates.count() / candidates_per_block),
        math.ceil(
            queries.sparkSession.sparkContext.defaultParallelism / n_query_blocks
        ),
    )

    def search_block_pair(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        lengths = [
            pc.list_value_length(block["embedding"]).to_numpy()
            for block in (query_block, candidate_block)
        ]
        n_dims = np.concatenate(lengths).max(initial=1)
        vector_blocks = _table_to_vectors(query_block, n_dims), _table_to_vectors(
            candidate_block, n_dims
        )
        results = search_block(*vector_blocks, k, metric, exclude_own_id)
        return pa.table(list(results), ["query_id", "vec_id", "score"])

    block_keys = ("row", "column")
    partial_top_k = (
        _replicate_blocks(queries, "row", n_query_blocks, "column", n_candidate_blocks)
        .groupBy(*block_keys)
        .cogroup(
            _replicate_blocks(
                candidates, "column", n_candidate_blocks, "row", n_query_blocks
            ).groupBy(*block_keys)
        )
        .applyInArrow(search_block_pair, f"query_id long, vec_id long, score {dtype}")
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return partial_top_k.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(col("rank") <= k)


def filter_finite_vectors(df: DataFrame) -> DataFrame:
    """Keep rows whose `embedding` is not null and has only finite components."""
    return df.filter(forall("embedding", lambda x: F.abs(x.cast("double")) < math.inf))


def _prepare_vectors(df: DataFrame, dtype: str) -> DataFrame:
    return (
        filter_finite_vectors(df.filter(col("vec_id").isNotNull()))
        .groupBy(col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min(col("embedding").cast(f"array<{dtype}>")).alias("embedding"))
    )


def _replicate_blocks(
    df: DataFrame,
    block_column: str,
    n_blocks: int,
    replica_column: str,
    n_replicas: int,
) -> DataFrame:
    """Hash rows into `n_blocks` blocks and replicate each once per block of the other input."""
    blocks = df.withColumn(
        block_column, pmod(xxhash64("vec_id"), lit(n_blocks)).cast("int")
    )
    return blocks.withColumn(
        replica_column, explode(sequence(lit(0), lit(n_replicas - 1)))
    )


def _table_to_vectors(table: pa.Table, n_dims: int) -> Vectors:
    components = pc.list_flatten(table["embedding"]).to_numpy()
    values = np.zeros((len(table), n_dims), components.dtype)
    values[expand_lengths(pc.list_value_length(table["embedding"]).to_numpy())] = (
        components
    )
    return Vectors.of(table["vec_id"].to_numpy(), values)


def search_block(
    queries: Vectors, candidates: Vectors, k: int, metric: str, exclude_own_id: bool
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query ids, candidate ids and scores of each query's top `k` within one block."""
    empty_result = (
        np.empty(0, np.int64),
        np.empty(0, np.int64),
        np.empty(0, queries.values.dtype),
    )
    results = [empty_result]
    for query_start in range(0, len(queries.ids), _QUERY_TILE_SIZE):
        query_tile = queries.rows(query_start, query_start + _QUERY_TILE_SIZE)
        query_rows, candidate_ids, scores = empty_result
        thresholds = np.full(len(query_tile.ids), -np.inf)
        # Start with small tiles, because nothing can be pruned until each query has k scores.
        start, end = 0, 4 * k
        while start < len(candidates.ids):
            candidate_tile = candidates.rows(start, end)
            start = end
            end = end + min(end, _CANDIDATE_TILE_SIZE)
            is_active = (query_tile.ids[:, None] != candidate_tile.ids) | (
                not exclude_own_id
            )
            query_indices, candidate_indices = prune_candidates(
                query_tile, candidate_tile, is_active, thresholds, metric
            )
            query_rows = np.append(query_rows, query_indices)
            candidate_ids = np.append(
                candidate_ids, candidate_tile.ids[candidate_indices]
            )
            scores = np.append(
                scores,
                _scores(
                    query_tile.values,
                    candidate_tile.values,
                    query_indices,
                    candidate_indices,
                    metric,
                ),
            )
            top_indices = top_n_per_group(query_rows, [-scores, candidate_ids], k)
            query_rows = query_rows[top_indices]
            candidate_ids = candidate_ids[top_indices]
            scores = scores[top_indices]
            n_found = np.bincount(query_rows, minlength=len(thresholds))
            thresholds[n_found == k] = scores[np.cumsum(n_found)[n_found == k] - 1]
        results.append((query_tile.ids[query_rows], candidate_ids, scores))
    return tuple(map(np.concatenate, zip(*results)))


def prune_candidates(
    queries: Vectors,
    candidates: Vectors,
    is_active: np.ndarray,
    thresholds: np.ndarray,
    metric: str,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the active pairs whose score bound meets the query's threshold at every resolution."""
    norm_sums = queries.squared_norms[:, None] + candidates.squared_norms
    # The squared distance at which a pair's score equals the threshold.
    max_distance = (
        norm_sums - 2 * thresholds[:, None]
        if metric == INNER_PRODUCT
        else -thresholds[:, None]
    )
    max_distance = max_distance + _ROUNDING_TOLERANCE * norm_sums
    for query_summary, candidate_summary in zip(
        queries.summaries, candidates.summaries
    ):
        # A summary has the same norm as its vector, so summary distances need only a dot product.
        if is_active.mean() > _SPARSE_THRESHOLD:
            is_active &= (
                norm_sums - 2 * query_summary @ candidate_summary.T <= max_distance
            )
        else:
            pairs = is_active.nonzero()
            is_active[pairs] = (
                -_scores(query_summary, candidate_summary, *pairs, EUCLIDEAN)
                <= max_distance[pairs]
            )
    return is_active.nonzero()


def _scores(
    queries: np.ndarray,
    candidates: np.ndarray,
    query_indices: np.ndarray,
    candidate_indices: np.ndarray,
    metric: str,
) -> np.ndarray:
    scores = np.empty(len(query_indices), queries.dtype)
    for pairs in bounded_slices(
        np.full(len(query_indices), queries.shape[1]), _COMPONENTS_PER_BATCH
    ):
        query_batch = queries[query_indices[pairs]]
        candidate_batch = candidates[candidate_indices[pairs]]
        terms = (
            query_batch * candidate_batch
            if metric == INNER_PRODUCT
            else -np.square(query_batch - candidate_batch)
        )
        scores[pairs] = terms.sum(axis=1)
    return scores
