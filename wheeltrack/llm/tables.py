"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    xxhash64,
)

from wheeltrack.functions.columns import unique_column_name
from wheeltrack.session import setting
from wheeltrack.storage import materialize

MAX_HOT_KEYS = 10_000
# Base-2 logarithm of the maximum number of 64-bit words in a key bitmap.
BITMAP_SIZE_LOG2 = 18

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# A single row can be several megabytes, so the writer must check its buffer size frequently.
_PARQUET_OPTIONS = {"compression": "zstd", "parquet.page.size.row.check.min": 1}
_UNCOMPRESSED_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": False,
    "parquet.column.statistics.enabled": False,
}


def store(
    df: DataFrame, partition_by: Sequence[str] = (), **options: object
) -> DataFrame:
    """Materialize `df` as compressed Parquet in the shared folder and clean up its shuffle files.

    Spark otherwise keeps shuffle files until garbage collection, and they can be as large as the
    corpus.
    """
    with setting(df.sparkSession, _SHUFFLE_CLEANUP_SETTING, "true"):
        return materialize(df, partition_by, **_PARQUET_OPTIONS | options)


def store_uncompressed(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Like `store`, but uncompressed, for large values that are random or already compressed."""
    return store(df, partition_by, **_UNCOMPRESSED_OPTIONS)


def document_key() -> Column:
    """Return a composite key that identifies documents even when ids are null or reused.

    Duplicate rows have the same key.
    """
    fields = col("doc_id").cast("long").alias("doc_id"), xxhash64("text").alias(
        "text_hash"
    )
    return struct(*fields).alias("key")


def filter_by_key(docs: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    """Keep documents whose `key` is in `keys_df` (`left_semi`) or is not in it (`left_anti`)."""
    key_column = unique_column_name(docs, "key")
    return docs.join(
        keys_df.select(col("key").alias(key_column)),
        document_key() == col(key_column),
        how,
    )


def prefilter_by_bitmap(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Keep all rows whose `key` is in `keys_df`, plus some false positives.

    This reduces the data shuffled by a subsequent exact join. A bitmap of the hashed keys is
    broadcast, so `df` is not shuffled. The bitmap's size is bounded regardless of the number of
    keys; the false positive rate rises as it fills up.
    """
    word_column, bits_column = (
        unique_column_name(df, name) for name in ("word", "bits")
    )
    key_hash = xxhash64(key)
    word_index = shiftrightunsigned(key_hash, 64 - BITMAP_SIZE_LOG2)
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap = keys_df.groupBy(word_index.alias(word_column)).agg(
        bit_or(bit_mask).alias(bits_column)
    )
    is_set = (word_index == col(word_column)) & (
        bit_mask.bitwiseAND(col(bits_column)) != 0
    )
    return df.join(broadcast(bitmap), is_set).drop(word_column, bits_column)


def skew_aware_join(
    df: DataFrame, lookup_df: DataFrame, key: str, weight: str
) -> DataFrame:
    """Inner join `df` to a narrow, materialized lookup table, avoiding skew from hot keys.

    `lookup_df` has one row per key, and its `weight` column gives the key's frequency. A key is hot
    if it has more than 1 / `MAX_HOT_KEYS` of the total weight, so there are at most `MAX_HOT_KEYS`
    of them. Hot keys use a broadcast join; only rows with the remaining keys are shuffled.
    """
    total_weight = lookup_df.agg(F.sum(weight)).first()[0] or 0
    is_hot = col(weight) > total_weight / MAX_HOT_KEYS
    hot_lookup = lookup_df.filter(is_hot)
    cold_rows = df.join(broadcast(hot_lookup.select(key)), key, "left_anti")
    return df.join(broadcast(hot_lookup), key).unionByName(
        cold_rows.join(lookup_df.filter(~is_hot), key)
    )


def with_running_total(
    df: DataFrame, order_by: Sequence[Column | str], weight: Column, output_column: str
) -> DataFrame:
    """Add the sum of `weight` over all preceding rows in `order_by`, which must have no ties.

    Rows are range-partitioned and summed within each partition. Only the partition totals are
    collected to the driver.
    """
    spark = df.sparkSession
    partitioned = store(
        df.repartitionByRange(*order_by).withColumn("range", spark_partition_id())
    )
    partition_totals = dict(
        sorted(partitioned.groupBy("range").agg(F.sum(weight)).collect())
    )
    partition_offsets = {
        "range": pa.array(partition_totals.keys(), pa.int32()),
        "base": pa.array([0, *accumulate(partition_totals.values())][:-1], pa.int64()),
    }
    running_window = (
        Window.partitionBy("range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned.join(
            broadcast(spark.createDataFrame(pa.table(partition_offsets))), "range"
        )
        .withColumn(
            output_column, col("base") + F.sum(weight).over(running_window) - weight
        )
        .drop("range", "base")
    )


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return the `text` and `label` of up to `max_examples` documents, sampled by id hash.

    `labels` has `doc_id` and `label` columns. Only rows with a non-null id and a label of 0 or 1
    are used, and an id with both labels is labelled 1. If an id has multiple texts, the
    lexicographically smallest is kept.
    """
    sampled_labels = (
        labels.select("doc_id", col("label").cast("int").alias("label"))
        .filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    examples = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    return examples.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
