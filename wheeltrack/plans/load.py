"""Load untrusted XML or CSV files into typed Parquet tables, and export tables to CSV."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from wheeltrack import storage
from wheeltrack.operators.samples import union_vehicles_and_persons
from wheeltrack.session import run_concurrently
from wheeltrack.sources.fcd_xml import scan_samples, scan_timesteps
from wheeltrack.sources.sample_csv import (
    read_trace_csv,
    scan_trace_csv,
    write_trace_csv,
)


def write_with_quarantine(df: DataFrame, path: str, mode: str) -> DataFrame:
    """Write rows with a `problem` to `status=quarantine` and the rest to `status=accepted`.

    Both partitions are written in a single pass. Returns the accepted rows, read back from `path`.
    """
    status = when(col("problem").isNull(), "accepted").otherwise("quarantine")
    status_df = df.withColumn("status", status)
    storage.save(status_df, path, mode, partition_by=["status"])
    written_df = df.sparkSession.read.schema(status_df.schema).parquet(path)
    return written_df.filter(col("status") == "accepted").drop("status", "problem")


def load_xml(
    spark: SparkSession,
    source: str,
    output: str,
    kind: str = "vehicle",
    replace: bool = False,
) -> DataFrame:
    """Load the `vehicle`, `person` or `timestep` elements of XML traces into a table.

    Malformed timestep blocks are quarantined in full, with their trace and error reason.
    """
    mode = storage.resolve_save_mode(spark, output, replace, source)
    if kind == "timestep":
        parsed_df = scan_timesteps(spark, source)
    else:
        parsed_df = scan_samples(spark, source, kind)
    return write_with_quarantine(parsed_df, f"{output}/{kind}s", mode).drop("block")


def load_csv(
    spark: SparkSession,
    source: str,
    output: str,
    kind: str = "vehicle",
    replace: bool = False,
) -> DataFrame:
    """Load a directory of CSV files into a table.

    Malformed lines are quarantined with their source file and error reason.
    """
    mode = storage.resolve_save_mode(spark, output, replace, source)
    parsed_df = scan_trace_csv(spark, source, kind)
    return write_with_quarantine(parsed_df, f"{output}/{kind}s", mode).drop("line")


def export_csv(
    vehicles: DataFrame, persons: DataFrame, output: str, replace: bool = False
) -> None:
    """Write `vehicles/` and `persons/` as CSV directories that round-trip through `read_export`."""
    spark = vehicles.sparkSession
    mode = storage.resolve_save_mode(spark, output, replace)
    run_concurrently(
        spark,
        lambda: write_trace_csv(vehicles, f"{output}/vehicles", mode),
        lambda: write_trace_csv(persons, f"{output}/persons", mode),
    )


def read_export(spark: SparkSession, output: str) -> DataFrame:
    """Read the exported vehicles and persons into one DataFrame. Empty strings become null."""
    return union_vehicles_and_persons(
        read_trace_csv(spark, f"{output}/vehicles", "vehicle", multiline=True),
        read_trace_csv(spark, f"{output}/persons", "person", multiline=True),
    )
