"""Replay a stored table through a streaming job, for backfills and testing against known data."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    expr,
    floor,
    lag,
    left,
    length,
    lit,
    pmod,
    sort_array,
    struct,
    substring_index,
    when,
    width_bucket,
)

from wheeltrack import storage
from wheeltrack.operators.lookups import look_up
from wheeltrack.sources.line_tables import restore_files
from wheeltrack.streaming.job import StreamJob

# A replay splits its input into this many waves, each of which is processed as one micro-batch.
DEFAULT_NUM_WAVES = 3
MAX_SEGMENT_LINES = 100_000


def replay_deliveries(
    job_cls: type[StreamJob], samples_df: DataFrame, num_waves: int = DEFAULT_NUM_WAVES
) -> DataFrame:
    """Replay whole deliveries in ascending `batch_no` order and return the job's result."""
    return _replay_in_order(job_cls, samples_df, col("batch_no"), num_waves)


def replay_trace_lines(
    job_cls: type[StreamJob], lines_df: DataFrame, num_waves: int = DEFAULT_NUM_WAVES
) -> DataFrame:
    """Replay the lines of all traces in ascending `line_no` order and return the job's result."""
    return _replay_in_order(job_cls, lines_df, col("line_no"), num_waves)


def replay_files(
    job_cls: type[StreamJob], lines_df: DataFrame, num_waves: int = DEFAULT_NUM_WAVES
) -> DataFrame:
    """Replay the text files archived in a line table and return the job's result."""
    bucketed_df = lines_df.withColumn("wave", pmod("file_id", lit(num_waves)))
    return _replay(
        job_cls,
        lines_df.sparkSession,
        lambda staging_dir: restore_files(
            bucketed_df, ["wave", "file_id"], staging_dir
        ),
    )


def replay_text(
    job_cls: type[StreamJob], lines_df: DataFrame, num_waves: int = DEFAULT_NUM_WAVES
) -> DataFrame:
    """Replay each archived trace as text segments and return the job's result.

    To simulate a recorder's buffered writes, segments are roughly equal in length and end mid-tag.
    """
    line_ranges_df = lines_df.groupBy("trace_id").agg(
        F.min("line_no").alias("first"), (F.max("line_no") + 1).alias("end")
    )
    segments_per_wave = ceil(
        (col("end") - col("first")) / (num_waves * MAX_SEGMENT_LINES)
    )
    segment_index = (
        width_bucket("line_no", "first", "end", num_waves * segments_per_wave) - 1
    )
    chunks_df = storage.materialize(
        look_up(lines_df, line_ranges_df, ["trace_id"])
        .groupBy(
            floor(segment_index / segments_per_wave).alias("wave"),
            col("trace_id").alias("trace"),
            segment_index.alias("segment"),
        )
        .agg(
            sort_array(collect_list(struct("line_no", "line")))["line"].alias("lines"),
            expr("bool_or(line_no + 1 = end)").alias("is_last"),
        )
        .withColumn("text", array_join("lines", "\n"))
        .withColumn("is_cut", ~col("is_last") & col("text").contains('"'))
        .drop("lines")
    )
    # Move the text after each chunk's last quote to the start of the next chunk.
    suffix = when(col("is_cut"), concat(substring_index("text", '"', -1), lit("\n")))
    prev_suffix = (
        lag("rest").over(Window.partitionBy("trace").orderBy("segment")).alias("moved")
    )
    suffixes_df = chunks_df.withColumn("rest", suffix).select(
        "trace", "segment", "rest", prev_suffix
    )
    truncated_text = left("text", length("text") - coalesce(length("rest"), lit(0)))
    segments_df = chunks_df.join(suffixes_df, ["trace", "segment"])

    def stage_segments(staging_dir: str) -> None:
        # Spark ends each file with `lineSep`, so use the quote as the separator for mid-tag splits.
        for line_sep, subset_df in (
            ('"', segments_df.filter("is_cut")),
            ("\n", segments_df.filter("NOT is_cut")),
        ):
            files_df = subset_df.select(
                "wave", "trace", "segment", concat_ws("", "moved", truncated_text)
            )
            writer = files_df.write.mode("append").partitionBy(
                "wave", "trace", "segment"
            )
            writer.text(staging_dir, lineSep=line_sep)
        storage.release_materialized(chunks_df)

    return _replay(job_cls, lines_df.sparkSession, stage_segments)


def _replay_in_order(
    job_cls: type[StreamJob], df: DataFrame, order_col: Column, num_waves: int
) -> DataFrame:
    [(min_value, max_value)] = (
        df.agg(F.min(order_col), F.max(order_col)).fillna(0).collect()
    )
    wave = width_bucket(order_col, lit(min_value), lit(max_value + 1), num_waves)
    writer = df.withColumn("wave", wave).write.partitionBy("wave")
    return _replay(job_cls, df.sparkSession, writer.parquet)


def _replay(
    job_cls: type[StreamJob], spark: SparkSession, stage_input: Callable[[str], None]
) -> DataFrame:
    """Run the job on the `wave=N` partitions written by `stage_input`, one at a time in order."""
    scratch_dir = storage.create_scratch_folder(spark)
    staging_dir = f"{scratch_dir}/staged"
    landing_dir = f"{scratch_dir}/landing"
    stage_input(staging_dir)
    wave_dirs = [
        name
        for name in storage.list_names(spark, staging_dir)
        if name.startswith("wave=")
    ]
    storage.make_folder(spark, landing_dir)
    job = job_cls(spark, landing_dir, f"{scratch_dir}/output")
    query = job.start()
    try:
        for wave_dir in sorted(wave_dirs, key=lambda name: int(name.partition("=")[2])):
            storage.rename(
                spark, f"{staging_dir}/{wave_dir}", f"{landing_dir}/{wave_dir}"
            )
            query.processAllAvailable()
    finally:
        query.stop()
    return job.result()
