"""Streaming jobs for deduplicated vehicle samples, latest positions, trips and gaps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, isnull, struct

from wheeltrack.functions.clock import TRIP_BREAK_S
from wheeltrack.functions.columns import nulls_last
from wheeltrack.operators.samples import filter_located, filter_tracked
from wheeltrack.operators.spans import merge_spans, to_unit_spans
from wheeltrack.schemas import sample_columns, sample_schema
from wheeltrack.sources.versioned import AppendTable, KeyedTable
from wheeltrack.streaming.job import StreamJob, cached


class LiveDeduplication(StreamJob):
    """Deduplicate samples, emitting each once with the `batch_no` of its first delivery.

    Unlike `dropDuplicates`, an aggregation combines duplicates before the shuffle and can pick
    the earliest delivery when a micro-batch contains several.
    """

    @property
    def samples(self) -> AppendTable:
        schema = f"{sample_schema()}, first_batch int"
        return AppendTable(self.spark, f"{self.output}/samples", schema)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        # In a stream, `current_timestamp` is the micro-batch timestamp and is stable across restarts.
        timestamped_df = filter_tracked(stream_df).withColumn(
            "seen_at", current_timestamp()
        )
        is_new = F.min("seen_at") == F.max("seen_at")
        return (
            timestamped_df.groupBy(sample_columns())
            .agg(F.min("batch_no").alias("first_batch"), is_new.alias("is_new"))
            .filter("is_new")
        )

    def write(self, batch_df: DataFrame, version: int) -> None:
        self.samples.write(batch_df, version)

    def result(self) -> DataFrame:
        return self.samples.read()


class LivePositions(StreamJob):
    """Track each vehicle's latest position. A late sample never overwrites a newer one."""

    @property
    def positions(self) -> KeyedTable:
        schema = (
            "id string, time_s double, x double, y double, speed double, lane string"
        )
        return KeyedTable(self.spark, f"{self.output}/positions", schema, ["id"])

    def transform(self, stream_df: DataFrame) -> DataFrame:
        newest_first = [-col("time_s"), -col("batch_no").cast("long")]
        sort_key = struct(
            *newest_first, *nulls_last("x", "y", "speed", "lane"), "time_s"
        )
        latest_df = (
            filter_located(stream_df).groupBy("id").agg(F.min(sort_key).alias("latest"))
        )
        return latest_df.select("id", "latest.*")

    def write(self, batch_df: DataFrame, version: int) -> None:
        self.positions.upsert(batch_df, version)

    def result(self) -> DataFrame:
        return self.positions.read()


class _LiveSessions(StreamJob):
    """Sessionize each vehicle's samples into spans with gaps of at most `max_step` seconds.

    Arbitrarily late samples may extend or merge spans, and Spark's session windows cannot emit
    those changes as updates. The spans table therefore serves as the state: each micro-batch is
    merged with the stored spans of its vehicles, and only the changed rows are written.
    """

    max_step: int

    @property
    def spans(self) -> KeyedTable:
        schema = "id string, first_tick bigint, last_tick bigint, n_samples bigint, prev_tick bigint"
        return KeyedTable(
            self.spark, f"{self.output}/spans", schema, ["id", "first_tick"]
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return to_unit_spans(filter_tracked(stream_df), ["id"])

    def write(self, batch_df: DataFrame, version: int) -> None:
        table = self.spans
        values = struct("last_tick", "n_samples", "prev_tick")
        with cached(table.read(version, matching=batch_df.select("id"))) as stored_df:
            merged_df = merge_spans(
                stored_df.drop("prev_tick").unionByName(batch_df), ["id"], self.max_step
            )
            changes_df = (
                merged_df.select(*table.keys, values.alias("new"))
                .join(
                    stored_df.select(*table.keys, values.alias("old")),
                    table.keys,
                    "full",
                )
                .filter("new IS DISTINCT FROM old")
                .select(*table.keys, "new.*", isnull("new").alias("deleted"))
            )
            table.upsert(changes_df, version)


class LiveTrips(_LiveSessions):
    """Sessionize samples into trips, which end after five minutes without a sample."""

    max_step = TRIP_BREAK_S

    def result(self) -> DataFrame:
        return self.spans.read().drop("prev_tick")


class LiveGaps(_LiveSessions):
    """Track open gaps in each vehicle's samples. A late sample narrows, splits or closes a gap."""

    max_step = 1

    def result(self) -> DataFrame:
        gaps_df = self.spans.read().filter("prev_tick IS NOT NULL")
        return gaps_df.select("id", "prev_tick", col("first_tick").alias("tick"))
