"""Stuck and jump alerts for a live feed whose input batches arrive in ascending `batch_no`."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lead, lit, struct, when

from wheeltrack.functions.geo import haversine_m
from wheeltrack.operators.occupancy import (
    POSITION_KEY,
    MIN_STUCK_SAMPLES,
    occupancy_aggregates,
)
from wheeltrack.operators.samples import filter_tracked
from wheeltrack.operators.sequences import SkewAwareWindow
from wheeltrack.operators.trajectory import MOTION_ORDER, is_jump
from wheeltrack.session import run_concurrently
from wheeltrack.sources.versioned import AppendTable, KeyedTable
from wheeltrack.storage import materialize
from wheeltrack.streaming.job import StreamJob, cached


class LiveStuckAlerts(StreamJob):
    """Emits one alert per position, for the input batch in which its count reaches `min_samples`.

    The state table stores the sample count and the first and last tick of each position. Each
    micro-batch updates these running totals in `batch_no` order, so no input is ever reread.
    """

    min_samples = MIN_STUCK_SAMPLES

    @property
    def alerts(self) -> AppendTable:
        schema = (
            "id string, x double, y double, lane string, alert_batch int, "
            "n_samples bigint, first_tick bigint, last_tick bigint"
        )
        return AppendTable(self.spark, f"{self.output}/alerts", schema)

    @property
    def positions(self) -> KeyedTable:
        schema = (
            "id string, x double, y double, lane string, "
            "n_samples bigint, first_tick bigint, last_tick bigint"
        )
        return KeyedTable(self.spark, f"{self.output}/positions", schema, POSITION_KEY)

    def transform(self, feed: DataFrame) -> DataFrame:
        return filter_tracked(feed)

    def write(self, batch: DataFrame, version: int) -> None:
        alert_batch = col("batch_no").alias("alert_batch")
        increments = materialize(
            batch.groupBy(*POSITION_KEY, alert_batch).agg(*occupancy_aggregates())
        )
        state = self.positions.read(version, matching=increments.select("id"))
        # One row per input batch. The stored totals have a null `alert_batch`, so they sort first.
        window = Window.partitionBy(*POSITION_KEY).orderBy("alert_batch")
        running_count = F.sum("n_samples").over(window)
        running_columns = {
            "n_before": running_count - col("n_samples"),
            "n_samples": running_count,
            "first_tick": F.min("first_tick").over(window),
            "last_tick": F.max("last_tick").over(window),
            "is_latest": lead("alert_batch").over(window).isNull(),
        }
        totals = increments.unionByName(state, allowMissingColumns=True).withColumns(
            running_columns
        )
        totals = materialize(totals.filter(col("alert_batch").isNotNull()))
        crosses_threshold = lit(self.min_samples).between(
            col("n_before") + 1, col("n_samples")
        )
        run_concurrently(
            self.spark,
            lambda: self.alerts.write(totals.filter(crosses_threshold), version),
            lambda: self.positions.upsert(totals.filter("is_latest"), version),
        )

    def result(self) -> DataFrame:
        return self.alerts.read()


class LiveJumpAlerts(StreamJob):
    """Emits jump alerts immediately. Samples not newer than a vehicle's latest one go to `late`.

    The state is each vehicle's latest sample. It is stored as a table so that the job can reuse
    the batch operators, which handle skew by splitting a hot vehicle across many tasks.
    """

    @property
    def alerts(self) -> AppendTable:
        schema = "id string, tick bigint, batch_no int, distance_m double, speed double"
        return AppendTable(self.spark, f"{self.output}/alerts", schema)

    @property
    def late(self) -> AppendTable:
        return AppendTable(self.spark, f"{self.output}/late", self.input_schema)

    @property
    def last_samples(self) -> KeyedTable:
        schema = "id string, time_s double, x double, y double, speed double"
        return KeyedTable(self.spark, f"{self.output}/last_samples", schema, ["id"])

    def transform(self, feed: DataFrame) -> DataFrame:
        return filter_tracked(feed)

    def write(self, batch: DataFrame, version: int) -> None:
        state = self.last_samples.read(version, matching=batch.select("id"))
        window = SkewAwareWindow.of(
            batch, ["id"], ["batch_no", *MOTION_ORDER, "angle", "pos", "lane"]
        )
        # The stored samples have a null `batch_no`, so they sort before every input batch.
        samples = window.weighted(state.unionByName(batch, allowMissingColumns=True))
        preceding_max = col("front")
        is_late = coalesce(preceding_max > _sample_order_key(), lit(False))
        previous = when(col("is_repeat"), _sample_order_key()).otherwise(preceding_max)
        findings = (
            window.unweighted(
                window.greatest_before(samples, "front", _sample_order_key())
            )
            .withColumn(
                "distance_m", haversine_m("x", "y", previous["x"], previous["y"])
            )
            .filter(is_late | is_jump())
        )
        latest = (
            samples.groupBy("id")
            .agg(F.max(_sample_order_key()).alias("last"))
            .select("id", "last.*")
        )
        with cached(findings):
            run_concurrently(
                self.spark,
                lambda: self.late.write(findings.filter(is_late), version),
                lambda: self.last_samples.upsert(latest, version),
            )
            self.alerts.write(findings.filter(~is_late), version)

    def result(self) -> DataFrame:
        return self.alerts.read()


def _sample_order_key() -> Column:
    """Return a sort key that orders samples by time; on ties, the earlier batch is greater.

    A sample is late if one that arrived before it has a greater key. Otherwise, its predecessor
    is the earlier arrival with the greatest key.
    """
    batch_priority = coalesce(-col("batch_no").cast("double"), lit(float("inf")))
    return struct("time_s", batch_priority.alias("seniority"), "x", "y", "speed")
