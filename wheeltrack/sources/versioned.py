"""Versioned tables with idempotent writes.

Each step writes only its own `version=N` folder, and readers ignore incomplete writes. Retrying a
step after a crash therefore neither loses nor duplicates rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.types import StructType

from wheeltrack import storage
from wheeltrack.operators.lookups import semi_join
from wheeltrack.sources.tables import read_partitions

# Versions between full snapshots of a keyed table. This bounds how many a read has to merge.
SNAPSHOT_INTERVAL = 16


class AppendTable:
    """An append-only table whose contents are the union of all its versions."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, file_format: str = "parquet"
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.file_format = file_format

    def folder(self, version: int) -> str:
        return f"{self.path}/version={version}"

    def versions(self, before: int | None = None) -> list[int]:
        """List committed versions in ascending order. Only the latest folder can be incomplete."""
        names = storage.list_names(self.spark, self.path)
        versions = sorted(
            int(name.partition("=")[2]) for name in names if name.startswith("version=")
        )
        if versions and not storage.is_write_complete(
            self.spark, self.folder(versions[-1])
        ):
            versions.pop()
        return [version for version in versions if before is None or version < before]

    def next_version(self) -> int:
        return max(self.versions(), default=-1) + 1

    def write(
        self, rows: DataFrame, version: int, partition_by: Sequence[str] = ()
    ) -> None:
        rows = rows.select(StructType.fromDDL(self.schema).names)
        storage.save(
            rows, self.folder(version), "overwrite", self.file_format, partition_by
        )

    def read(self, before: int | None = None) -> DataFrame:
        return self.read_versions(self.versions(before)).drop("version")

    def read_versions(self, versions: Sequence[int]) -> DataFrame:
        """Read the given versions, including the `version` column."""
        folders = [self.folder(version) for version in versions]
        schema = f"{self.schema}, version bigint"
        return read_partitions(self.spark, self.path, folders, schema, self.file_format)


class KeyedTable:
    """A merge-on-read table with one current row per key. Versions store only changed keys."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ):
        self.keys = list(keys)
        self.columns = StructType.fromDDL(schema).names
        self.changes = AppendTable(spark, path, f"{schema}, deleted boolean")

    def upsert(self, rows: DataFrame, version: int) -> None:
        """Insert or replace rows. A row with `deleted` set to true is a tombstone for its key."""
        if "deleted" not in rows.columns:
            rows = rows.withColumn("deleted", lit(False))
        if version and version % SNAPSHOT_INTERVAL == 0:
            updates = rows.select(
                *self.columns, "deleted", lit(version).alias("version")
            )
            rows = self._current(self._history(version).unionByName(updates))
        self.changes.write(rows, version)

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the current rows, optionally semi-joined with `matching` on all of its columns."""
        history = self._history(before)
        if matching is not None:
            history = semi_join(history, matching, matching.columns)
        return self._current(history).select(self.columns)

    def _history(self, before: int | None) -> DataFrame:
        versions = self.changes.versions(before)
        snapshot_version = max(
            (v for v in versions if v % SNAPSHOT_INTERVAL == 0), default=0
        )
        return self.changes.read_versions(
            [v for v in versions if v >= snapshot_version]
        )

    def _current(self, history: DataFrame) -> DataFrame:
        values = struct(
            *[name for name in self.columns if name not in self.keys], "deleted"
        )
        # Grouping by a struct forces a shuffle on the full key, instead of reusing the
        # partitioning of a join on part of it.
        by_key = history.groupBy(struct(*self.keys).alias("key"))
        latest = by_key.agg(max_by(values, "version").alias("latest"))
        return latest.select("key.*", "latest.*").filter(~col("deleted"))
