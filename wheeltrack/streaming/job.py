"""Base class for streaming jobs with a file source, checkpointing and idempotent writes."""

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wheeltrack.schemas import TABLE_SCHEMAS
from wheeltrack.session import is_local
from wheeltrack.storage import scratch_scope

# Defaults that the session config can override. RocksDB keeps large state off the JVM heap.
STREAM_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}

_QUERY_START_LOCK = threading.Lock()


class StreamJob(ABC):
    """Stream files from `source` and incrementally update the tables under `output`.

    Each micro-batch writes its own version of those tables. If Spark replays the last batch after
    a restart, it overwrites the same version, so no rows are lost or duplicated.

    Publish a delivery by renaming its completed directory into `source`. A micro-batch reads all
    pending deliveries, so jobs must handle any number of them at once.
    """

    input_schema = TABLE_SCHEMAS["vehicle_samples"]
    input_format = "parquet"
    input_options: Mapping[str, str] = MappingProxyType({})

    def __init__(self, spark: SparkSession, source: str, output: str):
        self.spark = spark
        self.source = source
        self.output = output

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations. Aggregations emit only updated rows."""
        return stream_df

    @abstractmethod
    def write(self, batch_df: DataFrame, version: int) -> None:
        """Write one micro-batch. Implementations must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output table."""

    def start(self, **trigger_options) -> StreamingQuery:
        """Start or resume the query, passing keyword arguments to `DataStreamWriter.trigger`."""
        reader = self.spark.readStream.options(
            recursiveFileLookup=True, **self.input_options
        )
        stream_df = reader.load(self.source, self.input_format, self.input_schema)
        writer = (
            self.transform(stream_df)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.output}/checkpoint")
            .foreachBatch(scratch_scope()(self.write))
        )
        with _apply_stream_defaults(self.spark):
            return (
                writer.trigger(**trigger_options) if trigger_options else writer
            ).start()

    def catch_up(self) -> None:
        """Process all available input, then stop."""
        self.start(availableNow=True).awaitTermination()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist `df` for reuse within a micro-batch, and unpersist it on exit."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


@contextmanager
def _apply_stream_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset keys, since a query copies the config when it starts."""
    defaults = dict(STREAM_SETTINGS)
    if is_local(spark):
        # State partitions are never coalesced, and the default of 200 is too many for one machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with _QUERY_START_LOCK:
        unset_keys = defaults.keys() - spark.conf.getAll.keys()
        try:
            for key in unset_keys:
                spark.conf.set(key, defaults[key])
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
