"""Test that skew-aware windows match a sorted-list reference and distribute hot keys evenly."""

import math
import random
from itertools import groupby

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    isnull,
    spark_partition_id,
)

from tests.builders import make_df
from tests.compare import assert_same_rows, collect_rows
from wheeltrack.operators import sequences
from wheeltrack.operators.sequences import (
    MIN_SLICE_ROWS_SETTING,
    SLICE,
    SkewAwareWindow,
    order_by_line_no,
    replicate_rows,
    with_previous,
)
from wheeltrack.operators.spans import merge_spans


def _first_non_null(values):
    return next((value for value in values if value is not None), None)


REFERENCE_SCANS = {
    "total_before": lambda before, after: sum(filter(None, before)),
    "greatest_before": lambda before, after: max(filter(None, before), default=None),
    "latest_before": lambda before, after: _first_non_null(reversed(before)),
    "earliest_after": lambda before, after: _first_non_null(after),
}


def make_sequence_rows(keys):
    rng = random.Random(3)
    return [
        (key, line_no, rng.randrange(1, 99) if rng.random() < 0.06 else None)
        for key, size in zip(keys, (300, 120, 3, 1))
        for line_no in range(size)
    ]


def expected_scan_rows(rows, scan_fn):
    for _, group in groupby(rows, key=lambda row: row[0]):
        group = list(group)
        values = [row[2] for row in group]
        for i, row in enumerate(group):
            yield row[0], row[1], scan_fn(values[:i], values[i + 1 :])


@pytest.fixture(params=["cut", "chunked"])
def ordered(request, spark, configure, monkeypatch):
    """Return rows, a DataFrame of them in reverse order, and a window that slices their keys."""
    rows = make_sequence_rows(
        ["a", None, "", "z"] if request.param == "cut" else "abcd"
    )
    df = make_df(spark, rows[::-1], "key string, line_no bigint, value bigint")
    if request.param == "chunked":
        monkeypatch.setattr(sequences, "LINES_PER_CHUNK", 7)
        return rows, *order_by_line_no(df, "key")
    configure(MIN_SLICE_ROWS_SETTING, 8)
    window = SkewAwareWindow.of(df, ["key"], ["line_no"])
    assert len(window.cuts.points) > 10
    return rows, df, window


@pytest.mark.parametrize("scan", REFERENCE_SCANS)
def test_scans_cross_slice_boundaries(ordered, scan):
    rows, df, window = ordered
    actual = getattr(window, scan)(df, "found", col("value")).select(
        "key", "line_no", "found"
    )
    assert_same_rows(actual, expected_scan_rows(rows, REFERENCE_SCANS[scan]))


def test_lag_and_lead_cross_slice_boundaries(ordered):
    rows, df, window = ordered
    lag_lead_df = window.following(window.previous(df, "line_no"), "line_no")
    actual = lag_lead_df.select(
        "key", "line_no", array("previous.line_no", "following.line_no")
    )

    def adjacent_line_nos(before, after):
        return [len(before) - 1 if before else None, len(before) + 1 if after else None]

    assert_same_rows(actual, expected_scan_rows(rows, adjacent_line_nos))


def test_uniform_keys_are_not_sliced(spark):
    df = spark.range(300_000).selectExpr("id % 1000 AS key", "id AS at")
    assert SkewAwareWindow.of(df, ["key"], ["at"]).cuts is None


@pytest.mark.parametrize(
    "at", ["id", "0", "id * id"], ids=["steady", "one instant", "sparse"]
)
def test_hot_key_is_split_across_slices(spark, at):
    key_expr = "if(id % 3 = 0, -1, id % 1000) AS key"
    df = spark.range(900_000).selectExpr(key_expr, f"{at} AS at", "id")
    sliced = SkewAwareWindow.of(df, ["key"], ["at", "id"]).previous(df, "at")
    [(max_slice_rows,)] = (
        sliced.groupBy("key", SLICE).count().agg(F.max("count")).collect()
    )
    assert max_slice_rows < 900_000 / 8


def test_replicate_rows_distributes_large_counts_across_tasks(spark):
    counts = make_df(
        spark, [("many", 200_001), ("one", 1), ("none", 0)], "name string, n bigint"
    )
    copies = replicate_rows(counts, col("n"), ["name"]).withColumn(
        "task", spark_partition_id()
    )
    actual = copies.groupBy("name").agg(count("*"), count_distinct("task") > 1)
    assert_same_rows(actual, [("many", 200_001, True), ("one", 1, False)])


edge_case_numbers = st.sampled_from(
    [None, -math.inf, -1.5, 0.0, 1e-300, 0.1 + 0.2, math.inf, math.nan]
)
edge_case_keys = st.sampled_from([None, "", 'a"\\', "🚚"])


@given(
    rows=st.lists(st.tuples(edge_case_keys, edge_case_numbers), min_size=60),
    copies=st.integers(0, 60),
)
def test_with_previous_matches_sorted_reference(spark, as_if_huge, rows, copies):
    rows = rows + rows[:1] * copies

    def sort_key(value):
        return (0, 0) if value is None else (2, 0) if math.isnan(value) else (1, value)

    expected = []
    for key in {key for key, _ in rows}:
        values = sorted(
            (value for row_key, value in rows if row_key == key), key=sort_key
        )
        expected += [(key, values[0], True, None)]
        expected += [
            (key, value, False, previous) for previous, value in zip(values, values[1:])
        ]
    actual = with_previous(
        make_df(spark, rows, "key string, at double"), ["key"], ["at"], ["at"]
    )
    assert_same_rows(
        actual.select("key", "at", isnull("previous"), "previous.at"), expected
    )


@given(
    spans=st.lists(st.tuples(st.integers(-200, 200), st.integers(0, 12)), min_size=30)
)
def test_merge_spans_preserves_tick_coverage(spark, as_if_huge, spans):
    rows = [("a", first, first + length, 1) for first, length in spans]
    df = make_df(
        spark, rows, "id string, first_tick bigint, last_tick bigint, n_samples bigint"
    )
    merged = sorted(collect_rows(merge_spans(df, ["id"], max_step=1)))

    def covered_ticks(span_rows):
        return {
            tick for _, first, last, *_ in span_rows for tick in range(first, last + 1)
        }

    assert covered_ticks(merged) == covered_ticks(rows)
    assert sum(row[3] for row in merged) == len(rows)
    assert [row[4] for row in merged] == [None, *[row[2] for row in merged[:-1]]]
    assert all(
        current[1] > previous[2] + 1 for previous, current in zip(merged, merged[1:])
    )
