"""Build trace stores from sample batches and upsert resent samples into them."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from wheeltrack import storage
from wheeltrack.functions.clock import to_hour, is_valid_time
from wheeltrack.functions.columns import nulls_last
from wheeltrack.operators.lookups import look_up
from wheeltrack.operators.samples import (
    union_vehicles_and_persons,
    filter_tracked,
    filter_untracked,
)
from wheeltrack.schemas import MEASURES, TABLE_SCHEMAS, sample_columns, sample_schema
from wheeltrack.session import run_concurrently
from wheeltrack.sources.versioned import AppendTable

SAMPLE_KEY = ["id", "time_s"]

COMPACTION_THRESHOLD = 0.2
MIN_COMPACTION_BYTES = 2**23


def build_trace_store(
    vehicles: DataFrame, persons: DataFrame, output: str
) -> DataFrame:
    """Deduplicate samples by kind, id and time, keeping the row from the latest batch.

    Writes the result to `samples/`, partitioned by kind and hour, and rows without a valid id or
    time to `quarantine/`. Both outputs are overwritten. Returns the stored table.
    """
    spark = vehicles.sparkSession
    samples = union_vehicles_and_persons(vehicles, persons)
    value_columns = [*MEASURES, "road"]
    sort_key = struct(
        -col("batch_no").cast("long"), *nulls_last(*value_columns), "batch_no"
    )
    deduplicated = (
        filter_tracked(samples)
        .groupBy("kind", *SAMPLE_KEY)
        .agg(F.min(sort_key).alias("best"))
        .select(
            "kind",
            *SAMPLE_KEY,
            *[f"best.{name}" for name in (*value_columns, "batch_no")],
        )
        .withColumn("hour_no", to_hour())
    )
    table_path = f"{output}/samples"
    run_concurrently(
        spark,
        lambda: storage.save(
            deduplicated, table_path, "overwrite", partition_by=["kind", "hour_no"]
        ),
        lambda: storage.save(
            filter_untracked(samples), f"{output}/quarantine", "overwrite"
        ),
    )
    return (
        spark.read.schema(deduplicated.schema)
        .parquet(table_path)
        .select(deduplicated.columns)
    )


def get_latest_resends(resends: DataFrame) -> DataFrame:
    """Return the latest valid resend for each id and time."""
    latest = F.max(struct("resend_id", *MEASURES, "lane")).alias("last")
    return (
        filter_tracked(resends)
        .groupBy(SAMPLE_KEY)
        .agg(latest)
        .select(*SAMPLE_KEY, "last.*")
    )


def with_null_resend_id(samples: DataFrame) -> DataFrame:
    """Select the sample columns and add a null `resend_id`."""
    return samples.select(*sample_columns(), lit(None).cast("long").alias("resend_id"))


def upsert_resends(stored_samples: DataFrame, resends: DataFrame) -> DataFrame:
    """Upsert the latest resend for each id and time into the stored samples.

    Stored rows that already have a `resend_id` are included when picking the latest resend.
    """
    is_resend = col("resend_id").isNotNull()
    latest_resends = get_latest_resends(
        resends.select(stored_samples.columns).union(stored_samples.filter(is_resend))
    )
    unchanged_samples = look_up(
        stored_samples.filter(~is_resend), latest_resends, SAMPLE_KEY, "left_anti"
    )
    return unchanged_samples.unionByName(latest_resends).select(stored_samples.columns)


class SampleStore:
    """A merge-on-read store of vehicle samples, partitioned by hour.

    Each merge appends only its resends, and reads apply them to the latest snapshot. Once pending
    resends exceed both `COMPACTION_THRESHOLD` of the snapshot size and `MIN_COMPACTION_BYTES`, they
    are compacted into a new snapshot, so write volume scales with the resends rather than the store.
    Rows keep their `resend_id`, so resends can be replayed, split across batches or merged out of
    order.
    """

    SCHEMA = f"{sample_schema()}, resend_id bigint"

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.snapshots = AppendTable(
            spark, f"{path}/samples", f"{self.SCHEMA}, hour_no bigint"
        )
        self.resends = AppendTable(spark, f"{path}/resends", self.SCHEMA)
        self.quarantine = AppendTable(
            spark,
            f"{path}/quarantine",
            f"{TABLE_SCHEMAS['vehicle_resends']}, problem string",
        )

    def exists(self) -> bool:
        return bool(self.snapshots.versions())

    def create(self, samples: DataFrame) -> None:
        """Write the initial snapshot without filtering or deduplicating the samples."""
        if self.exists():
            raise FileExistsError(f"{self.snapshots.path} already holds a store")
        self._write_snapshot(with_null_resend_id(samples), version=0)

    def merge(self, resends: DataFrame) -> None:
        """Append resends, which `read` then applies with `upsert_resends`."""
        version = max(self.resends.next_version(), 1)
        quarantined = self.quarantine.read(before=version)
        self.quarantine.write(
            filter_untracked(resends).join(quarantined, "resend_id", "left_anti"),
            version,
        )
        self.resends.write(get_latest_resends(resends), version)
        snapshot_version, pending_versions = self._current_versions()
        threshold_bytes = max(
            COMPACTION_THRESHOLD * self._size(self.snapshots, [snapshot_version]),
            MIN_COMPACTION_BYTES,
        )
        if self._size(self.resends, pending_versions) > threshold_bytes:
            self.compact()

    def compact(self) -> None:
        """Compact all pending resends into a new snapshot, so reads are a plain scan again."""
        if pending_versions := self._current_versions()[1]:
            self._write_snapshot(self.read(), pending_versions[-1])

    def read(self) -> DataFrame:
        snapshot_version, pending_versions = self._current_versions()
        snapshot = self.snapshots.read_versions([snapshot_version]).drop(
            "hour_no", "version"
        )
        return (
            upsert_resends(snapshot, self.resends.read_versions(pending_versions))
            if pending_versions
            else snapshot
        )

    def _current_versions(self) -> tuple[int, list[int]]:
        """Return the latest complete snapshot version and the resend versions after it."""
        # Skip incomplete snapshots: an interrupted compaction is not retried under the same version.
        snapshot_version = next(
            version
            for version in reversed(self.snapshots.versions())
            if storage.is_write_complete(self.spark, self.snapshots.folder(version))
        )
        return snapshot_version, [
            version for version in self.resends.versions() if version > snapshot_version
        ]

    def _size(self, table: AppendTable, versions: list[int]) -> int:
        return sum(
            storage.size_in_bytes(self.spark, table.folder(version))
            for version in versions
        )

    def _write_snapshot(self, df: DataFrame, version: int) -> None:
        self.snapshots.write(
            df.withColumn("hour_no", _hour_partition()), version, ["hour_no"]
        )


def _hour_partition() -> Column:
    """Return the hour partition value, or null for rows without a valid time."""
    return when(is_valid_time(), to_hour())
