"""Read text files in parallel while preserving line order.

A *trace* is either one file, named by its path relative to the input folder, or a `trace=NAME`
folder of segment files that are concatenated in name order (shorter names first, so 9 precedes
10).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    instr,
    lit,
    monotonically_increasing_id,
    octet_length,
    replace,
    substr,
    substring_index,
    try_url_decode,
    when,
)

from wheeltrack import storage

SEGMENT_FOLDER_PREFIX = "trace="

# Sort key for the splits of a trace or folder; `position` orders the lines within a split.
SPLIT_COLUMNS = ("path_length", "path", "split_start")
LINE_ORDER_COLUMNS = (*SPLIT_COLUMNS, "position")


def read_lines(
    spark: SparkSession, path: str, separator: str | None = None
) -> DataFrame:
    """Read the lines of a file, or of all files under a folder or glob pattern.

    Each row includes its `trace`, `SPLIT_COLUMNS` and `position`.
    """
    file_path = col("_metadata.file_path")
    name = col("name")
    encoded_trace = substr(
        substring_index(name, "/", 1), lit(len(SEGMENT_FOLDER_PREFIX) + 1)
    )
    trace = when(
        name.startswith(SEGMENT_FOLDER_PREFIX), percent_decode(encoded_trace)
    ).otherwise(name)
    return (
        spark.read.text(path, lineSep=separator, recursiveFileLookup=True)
        .select(
            relative_file_path(spark, path).alias("name"),
            octet_length(file_path).alias("path_length"),
            file_path.alias("path"),
            col("_metadata.file_block_start").alias("split_start"),
            monotonically_increasing_id().alias("position"),
            col("value").alias("line"),
        )
        .withColumn("trace", trace)
        .drop("name")
    )


def relative_file_path(spark: SparkSession, path: str) -> Column:
    """Return the path of each row's source file, relative to the input folder."""
    base_url = storage.get_base_url(spark, path)
    file_path = col("_metadata.file_path")
    return percent_decode(substr(file_path, instr(file_path, base_url) + len(base_url)))


def percent_decode(text: Column) -> Column:
    """Decode `%XX` escapes in URLs and partition folder names, where `+` is not a space."""
    decoded = try_url_decode(replace(text, lit("+"), lit("%2B")))
    return coalesce(when(text.contains("%"), decoded), text)
