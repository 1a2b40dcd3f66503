"""Query input helpers: read tables directly, or stage line tables as their original files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, substring_index, when

from wheeltrack.sources.line_tables import restore_files, restore_xml_files
from wheeltrack.sources.tables import read_table
from wheeltrack.storage import create_scratch_folder


def read_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "vehicle_samples")


def read_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "person_samples")


def read_lanes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "road_lanes")


def stage_trace_files(
    spark: SparkSession, data_dir: str, whole_timesteps: bool = False
) -> str:
    """Stage `trace_lines` as XML traces named by `trace_id` and return the new directory."""
    staging_dir = f"{create_scratch_folder(spark)}/traces"
    lines_df = read_table(spark, data_dir, "trace_lines").withColumnRenamed(
        "trace_id", "trace"
    )
    if whole_timesteps:
        restore_xml_files(lines_df, staging_dir)
    else:
        restore_files(lines_df, ["trace"], staging_dir)
    return staging_dir


def with_trace_id(df: DataFrame) -> DataFrame:
    """Replace the `trace` name assigned by `stage_trace_files` with the numeric `trace_id`."""
    return df.select(col("trace").cast("long").alias("trace_id"), "*").drop("trace")


def reports_to_findings(reports_df: DataFrame) -> DataFrame:
    """Convert report lines to findings by `trace_id`, truncating jump lines before the distance."""
    finding = when(col("report") == "jumps", substring_index("line", " d: ", 1))
    return with_trace_id(
        reports_df.withColumn("finding", coalesce(finding, "line")).drop("line")
    )


def stage_csv_files(spark: SparkSession, data_dir: str) -> str:
    """Stage `vehicle_csv_lines` as files partitioned by `file_id` and return the new directory."""
    staging_dir = f"{create_scratch_folder(spark)}/csv"
    restore_files(
        read_table(spark, data_dir, "vehicle_csv_lines"), ["file_id"], staging_dir
    )
    return staging_dir


def new_output_path(spark: SparkSession) -> str:
    """Return a job output path that does not exist yet."""
    return f"{create_scratch_folder(spark)}/output"
