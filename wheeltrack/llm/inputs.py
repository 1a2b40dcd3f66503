"""Readers for the tables of a corpus, stored as Parquet datasets in a single folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from wheeltrack.storage import size_in_bytes

# A table below this size is often a single row group, which would be processed by only one core.
_SINGLE_SPLIT_BYTES = 2**24


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents table: `doc_id`, `text`, `lang`, `source` and `n_chars`."""
    path = f"{folder}/documents.parquet"
    docs = spark.read.parquet(path)
    if size_in_bytes(spark, path) > _SINGLE_SPLIT_BYTES:
        return docs
    return docs.repartition(spark.sparkContext.defaultParallelism, "doc_id")


def read_labels(spark: SparkSession, folder: str, label_col: str) -> DataFrame:
    """Read `doc_id` and one label column (`quality` or `toxic`), aliased as `label`."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return labels.select("doc_id", col(label_col).alias("label"))


def read_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Read the `item_id` and `text` of the evaluation items to exclude from training data."""
    return spark.read.parquet(f"{folder}/benchmark.parquet")


def read_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Read the embeddings table: `vec_id` and `embedding`."""
    return spark.read.parquet(f"{folder}/embeddings.parquet").select(
        "vec_id", "embedding"
    )


def in_fold(fold: int, n_folds: int) -> Column:
    """Test whether the CRC-32 of `doc_id` as a string, mod `n_folds`, is `fold`; false if null."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)
