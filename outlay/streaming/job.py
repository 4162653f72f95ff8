"""Base classes and shared settings for streaming jobs.

Lines can arrive months late or be duplicated, and late data must not be dropped, so no job sets a
watermark. State therefore grows with the input and is stored off-heap in RocksDB, unless the
session configures a different state store.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from outlay.runtime import materialise_with_count, apply_default_settings, literal_table
from outlay.sources.keyed_table import KeyedTable

# Each batch adds a folder to every table, so compact tables after this many batches.
COMPACT_AFTER = 100

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@contextmanager
def _apply_state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store settings so a new query inherits them."""
    defaults = dict(_STATE_SETTINGS)
    if spark.sparkContext.master.startswith("local"):
        # Each shuffle partition opens a state store; the default 200 is too many for one machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    applied_keys = apply_default_settings(spark, defaults)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


class StreamJob(ABC):
    """A streaming query and its output tables, stored in one folder on shared storage."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Build the streaming query, including its sink."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the job's current result from its output tables."""

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query or resume it from its checkpoint.

        ``every`` is a trigger interval such as ``"5 minutes"``. If omitted, the query processes all
        available input and stops.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self.writer(stream).trigger(**trigger)
        with _apply_state_defaults(self.spark):
            return writer.start(checkpointLocation=f"{self.folder}/checkpoint")

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process everything that has arrived since the last run and return the result."""
        self.start(stream).awaitTermination()
        return self.read()

    def keyed_table(
        self, name: str, schema: StructType, keys: Sequence[str], *partition_by: str
    ) -> KeyedTable:
        """Return the named keyed table under the job's folder."""
        path = f"{self.folder}/{name}"
        return KeyedTable(
            self.spark, path, schema, keys, partition_by, compact_after=COMPACT_AFTER
        )


class AggregatingJob(StreamJob):
    """A job that keeps running aggregates as state and writes those updated by each batch.

    It upserts absolute values by key, never increments, so replaying a batch after a restart is
    idempotent.
    """

    @abstractmethod
    def aggregate(self, stream: DataFrame) -> DataFrame:
        """Return the running aggregates of the stream."""

    @abstractmethod
    def apply(self, batch: DataFrame) -> None:
        """Upsert the updated aggregates into the job's tables."""

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return (
            self.aggregate(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self._on_batch)
        )

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Materialise the whole batch so every state partition commits exactly once, then apply it.

        Adaptive query execution (AQE) is disabled in a stateful query's session. A union with an
        empty DataFrame moves the batch to the job's session, where joins and writes can use AQE.
        """
        updates, row_count = materialise_with_count(batch)
        if row_count:
            self.apply(literal_table(self.spark, [], updates.schema).union(updates))
