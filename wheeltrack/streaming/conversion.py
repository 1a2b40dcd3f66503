"""Streaming job that converts XML traces to CSV while they are still being recorded."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by

from wheeltrack.functions.tags import extract_timestep_time
from wheeltrack.operators.conversion import QUARANTINE, extract_trace_records
from wheeltrack.operators.sequences import order_by_line_no
from wheeltrack.schemas import TABLE_SCHEMAS
from wheeltrack.session import run_concurrently
from wheeltrack.sources.versioned import AppendTable, KeyedTable
from wheeltrack.streaming.job import StreamJob


class LiveConversion(StreamJob):
    """Convert numbered trace lines, which must arrive in order, and append them as CSV records.

    The state holds each trace's last timestep line. It is prepended to the next micro-batch, so
    a batch boundary can fall anywhere inside a timestep.
    """

    input_schema = TABLE_SCHEMAS["trace_lines"]

    @property
    def records(self) -> AppendTable:
        """Text files under `version=*/kind=vehicle`, `person`, `timestep` and `quarantine`."""
        schema = "record string, kind string, trace_id bigint"
        return AppendTable(
            self.spark, f"{self.output}/records", schema, file_format="text"
        )

    @property
    def open_timesteps(self) -> KeyedTable:
        path = f"{self.output}/open_timesteps"
        return KeyedTable(self.spark, path, self.input_schema, ["trace_id"])

    def write(self, batch_df: DataFrame, version: int) -> None:
        prev_timesteps_df = self.open_timesteps.read(before=version).withColumn(
            "is_carried", lit(True)
        )
        lines_df, window = order_by_line_no(
            prev_timesteps_df.unionByName(batch_df, allowMissingColumns=True),
            "trace_id",
        )
        records_df = extract_trace_records(lines_df, window).filter(
            "is_carried IS NULL"
        )
        last_timesteps_df = (
            batch_df.filter(extract_timestep_time(col("line")).isNotNull())
            .groupBy("trace_id")
            .agg(
                F.max("line_no").alias("line_no"),
                max_by("line", "line_no").alias("line"),
            )
        )
        run_concurrently(
            self.spark,
            lambda: self.records.write(records_df, version, ["kind", "trace_id"]),
            lambda: self.open_timesteps.upsert(last_timesteps_df, version),
        )

    def result(self) -> DataFrame:
        valid_df = self.records.read().filter(col("kind") != QUARANTINE)
        return valid_df.select("trace_id", "kind", "record")
