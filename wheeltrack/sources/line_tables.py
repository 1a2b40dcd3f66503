"""Restore text files from tables that store one row per line.

Large files are written in parallel as a folder of ordered segments, rather than by a single task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, when

LINES_PER_PAGE = 8192


def restore_files(lines: DataFrame, keys: Sequence[str], folder: str) -> None:
    """Write the `line` column to `folder/<key>=<value>/`, ordered by `line_no`."""
    _write_segments(lines, keys, "line_no", folder)


def restore_xml_files(lines: DataFrame, folder: str) -> None:
    """Restore files by `trace`, like `restore_files`, without splitting a timestep across segments."""
    paged_lines = lines.withColumn("page", floor(col("line_no") / LINES_PER_PAGE))
    is_timestep_start = col("line").rlike(r"\A\s*<timestep ")
    preceding_pages_window = (
        Window.partitionBy("trace")
        .orderBy("page")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    pages = (
        paged_lines.groupBy("trace", "page")
        .agg(F.min(when(is_timestep_start, col("line_no"))).alias("opening"))
        .withColumn("earlier_opening", F.max("opening").over(preceding_pages_window))
    )
    chunk_start = when(col("line_no") >= col("opening"), col("opening")).otherwise(
        col("earlier_opening")
    )
    chunked_lines = paged_lines.join(pages, ["trace", "page"]).withColumn(
        "stretch", chunk_start
    )
    _write_segments(chunked_lines, ["trace"], "stretch", folder)


def _write_segments(
    lines: DataFrame, keys: Sequence[str], range_column: str, folder: str
) -> None:
    """Write range-partitioned segments; lines with the same `range_column` value stay together."""
    (
        lines.repartitionByRange(*keys, range_column)
        .sortWithinPartitions(*keys, "line_no")
        .select(*keys, "line")
        .write.partitionBy(*keys)
        .text(folder)
    )
