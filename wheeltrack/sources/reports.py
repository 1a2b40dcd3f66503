"""Read and write text reports with one line per finding, sorted globally across part files."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    desc,
    format_string,
    lit,
    spark_partition_id,
)

from wheeltrack import storage
from wheeltrack.operators.sequences import SkewAwareWindow
from wheeltrack.sources.text_files import SPLIT_COLUMNS, read_lines

# The format string and input columns for each kind of report.
LINE_FORMATS = {
    "lanes": ("%s\t%s", ("lane", "n_samples")),
    "stuck": (
        "id: %s count = %s, min = %s, max = %s",
        ("id", "n_samples", "first_tick", "last_tick"),
    ),
    "gaps": ("id: %s %s-%s", ("id", "prev_tick", "tick")),
    "jumps": ("%s - %s d: %s s: %s", ("id", "tick", "distance_m", "speed")),
}

# The underscore hides the merged copy from Spark and Hadoop jobs that read the folder.
MERGED_FILE = "_report.txt"


def _report_sort_columns(findings: DataFrame, kind: str) -> list[Column | str]:
    if kind == "lanes":
        return ["lane"]
    if kind == "stuck":
        return [concat_ws(",", "id", "x", "y", "lane"), "first_tick"]
    vehicle_order = [col("id").try_cast("long").asc_nulls_last(), "id"]
    if kind == "gaps":
        return [*vehicle_order, "prev_tick", "tick"]
    sample_order = [
        name
        for name in ("tick", "time_s", "x", "y", "speed")
        if name in findings.columns
    ]
    # Among duplicate samples, only the first can have a non-zero distance.
    return [*vehicle_order, *sample_order, desc("distance_m")]


def format_report(findings: DataFrame, kind: str, per: Sequence[str] = ()) -> DataFrame:
    """Format findings as the sorted `line`s of a `lanes`, `stuck`, `gaps` or `jumps` report.

    Lanes and stuck positions sort lexicographically; gaps and jumps by numeric id, then time.
    """
    if kind not in LINE_FORMATS:
        raise ValueError(f"kind must be one of {sorted(LINE_FORMATS)}, not {kind!r}")
    if "lane" not in findings.columns:
        findings = findings.withColumnRenamed("edge", "lane")
    template, columns = LINE_FORMATS[kind]
    # A global sort samples its input first, so shuffle to avoid computing the audit twice. The
    # partition id salts the sort key, or many identical findings would all go to one part file.
    shuffled = findings.withColumn("_task", spark_partition_id()).hint("rebalance")
    ordered = shuffled.orderBy(*per, *_report_sort_columns(findings, kind), "_task")
    return ordered.select(*per, format_string(template, *columns).alias("line"))


def write_report(
    findings: DataFrame,
    kind: str,
    path: str,
    single_file: bool = False,
    mode: str = "errorifexists",
    per: Sequence[str] = (),
) -> None:
    """Write a report in parallel; with `per`, write one report per group in its own partition.

    `single_file` also merges the part files into `_report.txt` in a single final task.
    """
    if single_file and per:
        raise ValueError("reports per group cannot be written as a single file")
    storage.save(format_report(findings, kind, per), path, mode, "text", per)
    if single_file:
        storage.merge_part_files(findings.sparkSession, path, f"{path}/{MERGED_FILE}")


def read_report(spark: SparkSession, path: str, per_trace: bool = False) -> DataFrame:
    """Read a report as `line_no, line`, with a leading `trace` column if `per_trace` is set."""
    keys = ["trace"] if per_trace else []
    window = SkewAwareWindow(keys, ["position"], chunks=SPLIT_COLUMNS)
    numbered = window.number_runs(read_lines(spark, path), "line_no", lit(True))
    return numbered.select(*keys, "line_no", "line")
