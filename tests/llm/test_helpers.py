import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, unhex, when

from tests.builders import make_df
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import documents, labels, split_words
from wheeltrack.llm import tables
from wheeltrack.llm.arrays import bounded_slices
from wheeltrack.llm.packets import pack_columns, unpack_columns
from wheeltrack.llm.texts import sanitize_text, hash_words


@settings(max_examples=200)
@given(st.lists(st.text("aAbéÉ\x00 \t\n\x0b\x1c ", max_size=30), max_size=5))
def test_word_hashes_match_iff_words_match(texts):
    hashes, offsets = hash_words(pa.array(texts, pa.string()))
    words = [word for text in texts for word in split_words(text)]
    assert np.diff(offsets).tolist() == [len(split_words(text)) for text in texts]
    assert len(set(hashes)) == len(set(words)) == len(set(zip(hashes, words)))


@settings(max_examples=200)
@given(st.lists(st.tuples(st.integers(0, 2**63 - 1), st.integers(0, 300), st.just(7))))
def test_pack_columns_round_trip(records):
    columns = np.array(records, np.int64).reshape(-1, 3).T
    assert np.array_equal(unpack_columns(pack_columns(columns)), columns)


def test_bounded_slices_exceed_limit_only_by_last_element():
    weights = [4, 4, 4, 50, 1, 1]
    assert [weights[batch] for batch in bounded_slices(weights, 10)] == [
        [4, 4, 4],
        [50],
        [1, 1],
    ]
    assert list(bounded_slices([], 10)) == []


def test_invalid_utf8_becomes_replacement_character(spark):
    invalid_df = spark.range(1).select(
        unhex(lit("61FF62")).cast("string").alias("text")
    )
    assert collect_rows(invalid_df.select(sanitize_text())) == [("a�b",)]


@pytest.mark.usefixtures("as_if_huge")
def test_skew_aware_join_does_not_shuffle_hot_key_rows(spark):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("key")
    skewed_df = spark.range(60_000, numPartitions=8).select(key)
    counts = tables.store(skewed_df.groupBy("key").count())
    joined = tables.skew_aware_join(skewed_df, counts, "key", "count")
    partition_counts = joined.groupBy(spark_partition_id(), "count").agg(F.count("*"))
    assert sum(n for _, _, n in collect_rows(partition_counts)) == 60_000
    assert (
        max(n for _, count, n in collect_rows(partition_counts) if count == 20_000)
        == 2_500
    )


def test_running_total_spans_range_partitions(spark):
    numbers = make_df(spark, [(n,) for n in range(500)], "n bigint")
    totals = tables.with_running_total(numbers, ["n"], col("n"), "before")
    assert_same_rows(totals, [(n, n * (n - 1) // 2) for n in range(500)])


def test_labelled_sample_respects_limit_and_skips_invalid_labels(spark):
    docs = documents(
        spark, [(n, f"text {n}") for n in range(50)] + [(None, "x"), (1, "text 1")]
    )
    edge_case_labels = labels(
        spark, [(1, 0), (1, 1), (2, None), (None, 1), (3, 7), (4, 0), (99, 1)]
    )
    assert_same_rows(
        tables.sample_labelled_documents(docs, edge_case_labels, 10),
        [(1, 1, "text 1"), (4, 0, "text 4")],
    )
    assert (
        tables.sample_labelled_documents(
            docs, labels(spark, [(n, 1) for n in range(50)]), 7
        ).count()
        == 7
    )
