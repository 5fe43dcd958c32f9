"""Lifecycle management for a job's streaming queries."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from feedpulse.execution import is_local, union_by_name
from feedpulse.sinks.tables import Table
from feedpulse.sources.tables import file_stream_reader
from feedpulse.streaming.stores import BatchStateTable

_POLL_SECONDS = 10

_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass
class StreamRunner:
    """Runs one job's streaming queries, storing their tables and checkpoints in ``folder``.

    If ``every`` is set to a trigger interval, such as ``"1 minute"``, the queries run until stopped.
    Otherwise they process the available input and terminate. Either way, a later run on the same
    directory resumes from the checkpoints. Exiting the ``with`` block awaits termination, and if one
    query fails the others are stopped.
    """

    spark: SparkSession
    folder: str
    every: str | None = None
    _queries: list[StreamingQuery] = field(default_factory=list, init=False)

    def table(self, name: str, schema: str, *partition_by: str) -> Table:
        """Return one of the job's output tables, creating it if it does not exist."""
        table = Table(self.spark, f"{self.folder}/{name}", schema, partition_by)
        table.create()
        return table

    def ledger(self, name: str, schema: str) -> BatchStateTable:
        """Return a table that persists a query's state across micro-batches."""
        return BatchStateTable(self.spark, f"{self.folder}/{name}", schema)

    def with_heartbeat(self, df: DataFrame) -> DataFrame:
        """Add a row of nulls on every trigger, so that a micro-batch runs even without input."""
        heartbeat_reader = self.spark.readStream.format("rate-micro-batch")
        return union_by_name(
            df, heartbeat_reader.load(rowsPerBatch=1, numPartitions=1).select()
        )

    def start(self, name: str, writer: DataStreamWriter) -> None:
        """Start a query, using ``name`` for its checkpoint directory."""
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        checkpoint_path = f"{self.folder}/checkpoints/{name}"
        with _state_defaults(self.spark):
            self._queries.append(
                writer.trigger(**trigger).start(checkpointLocation=checkpoint_path)
            )

    def append(
        self, name: str, df: DataFrame, partition_by: tuple[str, ...] = ()
    ) -> Table:
        """Append a stream to the table ``name`` with exactly-once semantics."""
        table = self.table(name, df.schema.toDDL(), *partition_by)
        writer = df.hint("rebalance", *partition_by).writeStream.format("parquet")
        self.start(name, writer.partitionBy(*partition_by).option("path", table.path))
        return table

    def follow(self, table: Table) -> DataFrame:
        """Stream the rows that an upstream query of this job appends to ``table``."""
        if self.every is None:
            self._wait()
        return file_stream_reader(self.spark, table.schema).parquet(table.path)

    def __enter__(self) -> StreamRunner:
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        try:
            if exc_value is None:
                self._wait()
        finally:
            for query in self._queries:
                query.stop()

    def _wait(self) -> None:
        running = self._queries
        while running:
            running = [
                query for query in running if not query.awaitTermination(_POLL_SECONDS)
            ]


@contextmanager
def _state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs, which a query copies at startup.

    On a cluster, per-user state belongs on disk rather than on the heap. In local mode, the overhead
    of the default 200 state store partitions would outweigh the actual work.
    """
    local_settings = {
        "spark.sql.shuffle.partitions": spark.sparkContext.defaultParallelism
    }
    defaults = local_settings if is_local(spark) else _ROCKSDB_STATE_SETTINGS
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
