"""Streaming jobs that count samples per lane."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    floor,
    timestamp_seconds,
    unix_seconds,
    window,
)

from wheeltrack.functions.clock import is_valid_time
from wheeltrack.operators.line_audits import LINE_AUDITS, parse_lines
from wheeltrack.operators.occupancy import lane_counts
from wheeltrack.operators.quality import ALLOWED_LATENESS_S
from wheeltrack.operators.samples import has_lane
from wheeltrack.sources.versioned import AppendTable, KeyedTable
from wheeltrack.streaming.job import StreamJob, cached

WINDOW_S = 60
# Spark's watermark starts at zero and would drop negative event times, so shift all valid times
# above zero. The offset is a multiple of the window size to keep window boundaries aligned.
EVENT_TIME_OFFSET_S = WINDOW_S * 20_000_000_000


class LiveLaneCounts(StreamJob):
    """Count lines per lane across all CSV files that arrive in the source directory."""

    input_schema = "line string"
    input_format = "text"

    @property
    def counts(self) -> KeyedTable:
        schema = "lane string, n_samples bigint"
        return KeyedTable(self.spark, f"{self.output}/counts", schema, ["lane"])

    @property
    def quarantine(self) -> AppendTable:
        schema = "path string, problem string, line string"
        return AppendTable(self.spark, f"{self.output}/quarantine", schema)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        audit = LINE_AUDITS["lanes"]
        parsed_df = parse_lines(
            stream_df.withColumn("path", col("_metadata.file_path")), ["lanes"]
        )
        counts_df = lane_counts(audit.samples(parsed_df))
        rejected_df = audit.rejects(parsed_df, "path")
        return counts_df.unionByName(rejected_df, allowMissingColumns=True)

    def write(self, batch_df: DataFrame, version: int) -> None:
        with cached(batch_df):
            self.counts.upsert(batch_df.filter("lane IS NOT NULL"), version)
            self.quarantine.write(batch_df.filter("problem IS NOT NULL"), version)

    def result(self) -> DataFrame:
        return self.counts.read()


class LiveLaneWindows(StreamJob):
    """Count samples per lane in one-minute tumbling windows, with a ten-minute watermark."""

    @property
    def windows(self) -> KeyedTable:
        schema = "lane string, start_s bigint, n_samples bigint"
        return KeyedTable(
            self.spark, f"{self.output}/windows", schema, ["lane", "start_s"]
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return (
            stream_df.filter(has_lane() & is_valid_time())
            .withColumn("at", timestamp_seconds(floor("time_s") + EVENT_TIME_OFFSET_S))
            .withWatermark("at", f"{ALLOWED_LATENESS_S} seconds")
            .groupBy("lane", window("at", f"{WINDOW_S} seconds"))
            .agg(count("*").alias("n_samples"))
            .withColumn("start_s", unix_seconds("window.start") - EVENT_TIME_OFFSET_S)
        )

    def write(self, batch_df: DataFrame, version: int) -> None:
        self.windows.upsert(batch_df, version)

    def result(self) -> DataFrame:
        return self.windows.read()
