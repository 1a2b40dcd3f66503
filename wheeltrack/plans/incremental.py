"""Persisted audit results that are updated incrementally instead of fully recomputed."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, count

from wheeltrack.operators.lookups import semi_join
from wheeltrack.operators.occupancy import lane_counts
from wheeltrack.operators.samples import filter_tracked
from wheeltrack.operators.trajectory import time_gaps
from wheeltrack.plans.store import SAMPLE_KEY
from wheeltrack.sources.versioned import AppendTable, KeyedTable
from wheeltrack.storage import materialize, release_materialized

GAP_KEY = ["id", "prev_tick", "tick"]


class LaneCountLedger:
    """Running sample counts per lane, with each batch applied exactly once.

    `applied` acts as the commit log: it records the processed batches and is written last, so it
    determines which versions of `history` and `totals` are visible. An update that fails before
    the commit can safely be retried.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.applied = AppendTable(spark, f"{path}/applied", "batch_no int")
        self._history = AppendTable(
            spark,
            f"{path}/history",
            "batch_no int, lane string, n_added bigint, n_total bigint",
        )
        self._totals = KeyedTable(
            spark, f"{path}/totals", "lane string, n_total bigint", ["lane"]
        )

    def apply(self, samples: DataFrame) -> None:
        """Apply the unprocessed batches in `samples`, in ascending `batch_no` order."""
        version = self.applied.next_version()
        applied_batches = self.applied.read()
        [(min_batch, max_batch, batch_count)] = applied_batches.agg(
            F.min("batch_no"), F.max("batch_no"), count("*")
        ).take(1)
        if batch_count and batch_count == max_batch - min_batch + 1:
            # Applied batches are usually contiguous; a literal range filter lets the scan skip them.
            samples = samples.filter(~col("batch_no").between(min_batch, max_batch))
        new_counts = lane_counts(samples, per=["batch_no"]).join(
            applied_batches, "batch_no", "left_anti"
        )
        previous_totals = self.totals().withColumnRenamed("n_total", "n_samples")
        cumulative_window = Window.partitionBy("lane").orderBy(
            asc_nulls_first("batch_no")
        )
        self._history.write(
            new_counts.unionByName(previous_totals, allowMissingColumns=True)
            .withColumn("n_total", F.sum("n_samples").over(cumulative_window))
            .withColumnRenamed("n_samples", "n_added")
            .filter(col("batch_no").isNotNull()),
            version,
        )
        changes = self._history.read_versions([version])
        self._totals.upsert(
            changes.groupBy("lane").agg(F.max("n_total").alias("n_total")), version
        )
        self.applied.write(changes.select("batch_no").distinct(), version)

    def totals(self) -> DataFrame:
        return self._totals.read(before=self.applied.next_version())

    def history(self) -> DataFrame:
        """Return the count each batch added to each lane, and the resulting running total."""
        return self._history.read(before=self.applied.next_version())


class GapFindingsStore:
    """A persisted table of gap findings, where `n_findings` counts identical findings.

    The id and time of every resend are stored alongside it, so resends can span multiple batches.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = "id string, prev_tick bigint, tick bigint, n_findings bigint"
        self.table = KeyedTable(spark, path, schema, GAP_KEY)
        self._resent = AppendTable(spark, f"{path}/resent", "id string, time_s double")

    def exists(self) -> bool:
        return bool(self.table.changes.versions())

    def create(self, samples: DataFrame) -> None:
        """Audit all samples and store the findings."""
        if self.exists():
            raise FileExistsError(f"{self.table.changes.path} already holds findings")
        self.table.upsert(_count_gaps(samples), version=0)

    def reaudit(self, samples: DataFrame, resends: DataFrame) -> DataFrame:
        """Re-audit only the vehicles in `resends`, applying all resends so far to `samples`.

        Upserts the changed findings and returns them with `n_before` and `n_after` counts.
        """
        version = self.table.changes.next_version()
        self._resent.write(
            filter_tracked(resends).select(SAMPLE_KEY).distinct(), version
        )
        affected_ids = self._resent.read_versions([version]).select("id")
        resent_keys = semi_join(self._resent.read(), affected_ids, ["id"]).distinct()
        original_keys = semi_join(samples.select(SAMPLE_KEY), affected_ids, ["id"])
        merged_keys = materialize(
            original_keys.join(resent_keys, SAMPLE_KEY, "left_anti").unionByName(
                resent_keys
            )
        )
        stored_findings = self.table.read(matching=affected_ids)
        old_counts = stored_findings.withColumnRenamed("n_findings", "n_before")
        new_counts = _count_gaps(merged_keys).withColumnRenamed("n_findings", "n_after")
        changes = materialize(
            old_counts.join(new_counts, GAP_KEY, "full")
            .fillna(0, ["n_before", "n_after"])
            .filter("n_before != n_after")
        )
        updates = changes.selectExpr(
            *GAP_KEY, "n_after AS n_findings", "n_after = 0 AS deleted"
        )
        self.table.upsert(updates, version)
        release_materialized(merged_keys)
        return changes


def _count_gaps(samples: DataFrame) -> DataFrame:
    return time_gaps(samples).groupBy(GAP_KEY).agg(count("*").alias("n_findings"))
