import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tests.compare import assert_same_rows, collect_rows
from wheeltrack.llm.search import (
    EUCLIDEAN,
    INNER_PRODUCT,
    Vectors,
    prune_candidates,
    top_k,
)


def make_vectors_df(spark, rows, element_type=pa.float64()):
    schema = pa.schema([("vec_id", pa.int64()), ("embedding", pa.list_(element_type))])
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    conflicting_columns = {
        name: lit("own") for name in ("row", "column", "rank", "score", "query_id")
    }
    return spark.createDataFrame(table).withColumns(conflicting_columns)


def brute_force_scores(queries, candidates, metric):
    if metric == INNER_PRODUCT:
        return queries @ candidates.T
    return -np.square(queries[:, None] - candidates).sum(axis=2)


@pytest.mark.parametrize("metric", [INNER_PRODUCT, EUCLIDEAN])
@pytest.mark.parametrize(("width", "spread"), [(3, 2), (37, 200)])
def test_blocked_search_matches_brute_force_with_duplicates(
    spark, metric, width, spread
):
    embeddings = np.random.default_rng(width).integers(-spread, spread, (900, width))
    embeddings[::3] = embeddings[0]
    vectors_df = make_vectors_df(spark, enumerate(embeddings.tolist()), pa.int64())
    actual_df = top_k(
        vectors_df.filter("vec_id < 300"), vectors_df, 5, metric, True, 280, 250
    )
    expected = []
    for query_id, scores in enumerate(
        brute_force_scores(embeddings[:300], embeddings, metric).tolist()
    ):
        neighbours = sorted(
            (-score, vec_id)
            for vec_id, score in enumerate(scores)
            if vec_id != query_id
        )[:5]
        expected += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(neighbours, 1)
        ]
    assert_same_rows(actual_df, expected)


@pytest.mark.parametrize("metric", [INNER_PRODUCT, EUCLIDEAN])
def test_pruning_drops_most_pairs_but_keeps_top_k_and_ties(metric):
    rng = np.random.default_rng(0)
    embeddings = rng.normal(size=(40, 64)).cumsum(axis=1).repeat(25, 0) + rng.normal(
        size=(1000, 64)
    )
    vectors = Vectors.of(np.arange(1000), embeddings)
    scores = brute_force_scores(embeddings[:200], embeddings, metric)
    thresholds = np.sort(scores, axis=1)[:, -5]
    remaining_pairs = set(
        zip(
            *prune_candidates(
                vectors.rows(0, 200), vectors, scores < math.inf, thresholds, metric
            )
        )
    )
    assert set(zip(*np.nonzero(scores >= thresholds[:, None]))) <= remaining_pairs
    assert len(remaining_pairs) < 0.05 * scores.size


def test_handles_edge_case_vectors(spark):
    valid_rows = [(1, [1.0, 2.0]), (1, [1.0, 2.0]), (2, [3.0]), (3, [])]
    invalid_rows = [
        (4, None),
        (5, [1.0, None]),
        (6, [math.nan]),
        (7, [-math.inf]),
        (None, [9.0]),
    ]
    vectors_df = make_vectors_df(spark, valid_rows + invalid_rows)
    expected = [
        (1, 1, 2, 3),
        (1, 2, 3, 0),
        (2, 1, 1, 3),
        (2, 2, 3, 0),
        (3, 1, 1, 0),
        (3, 2, 2, 0),
    ]
    assert sorted(collect_rows(top_k(vectors_df, vectors_df, 5))) == expected
    self_match_df = top_k(
        vectors_df.filter("vec_id = 2"), vectors_df, 1, exclude_own_id=False
    )
    assert collect_rows(self_match_df) == [(2, 1, 2, 9)]


def test_empty_input_returns_no_matches(spark):
    empty_df = make_vectors_df(spark, [])
    single_row_df = make_vectors_df(spark, [(1, [1.0])])
    assert (
        collect_rows(top_k(empty_df, single_row_df, 3))
        == collect_rows(top_k(single_row_df, empty_df, 3))
        == []
    )
