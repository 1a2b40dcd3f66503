"""Read tables with their declared schemas."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wheeltrack import storage
from wheeltrack.schemas import TABLE_SCHEMAS


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table from the Parquet dataset `<folder>/<name>.parquet`."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def read_partitions(
    spark: SparkSession,
    base_path: str,
    folders: Sequence[str],
    schema: str,
    file_format: str,
) -> DataFrame:
    """Read the given partitions of the dataset at `base_path`; the list or folders may be empty."""
    if file_format == "text":
        # Without a partition folder, Spark would expect all columns to be in the text files.
        folders = [
            folder
            for folder in folders
            if storage.has_glob_match(spark, f"{folder}/*=*")
        ]
    reader = spark.read.schema(schema)
    return (
        reader.load(list(folders), file_format, basePath=base_path)
        if folders
        else reader.parquet()
    )
