"""Base class and helpers for reading change streams and running or resuming streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from datetime import datetime
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from formgrid.session import overriding
from formgrid.sources.tables import SCHEMAS, Tables
from formgrid.storage.scratch import cached

# For each change log, the column that records when a row became available to consumers.
ARRIVAL_TIME_COLUMNS = {
    "attribute_changes": "arrived_at",
    "record_changes": "changed_at",
}

# Reports cover the full history, so no watermark bounds the state and it must be kept off-heap.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# A query copies the session config on startup, so queries must not start concurrently.
_QUERY_START_LOCK = Lock()

_POLL_SECONDS = 1


def read_change_stream(
    spark: SparkSession,
    input_dir: str,
    log_name: str,
    max_bytes_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a directory tree, using the named change log's schema."""
    reader = spark.readStream.schema(SCHEMAS[log_name]).option(
        "recursiveFileLookup", True
    )
    if max_bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
    return reader.parquet(input_dir)


def poll_idle_sources(
    query: StreamingQuery, logs: Sequence[str]
) -> Iterator[tuple[datetime, list[str]]]:
    """Poll a query until it terminates, yielding timestamps and the logs with no unread files.

    ``logs`` names the query's sources in order. If the query fails, its exception is raised.
    """
    last_timestamp = None
    while not query.awaitTermination(_POLL_SECONDS):
        progress = query.lastProgress
        if progress is None or progress.timestamp == last_timestamp:
            continue
        sources = zip(logs, progress.sources, strict=True)
        idle_logs = [
            log for log, source in sources if source.startOffset == source.endOffset
        ]
        # Skip the first update: it may be a replayed batch with a pre-restart file listing.
        if idle_logs and last_timestamp is not None:
            yield datetime.fromisoformat(progress.timestamp), idle_logs
        last_timestamp = progress.timestamp


class StreamJob(ABC):
    """Base class for streaming jobs that store their tables and checkpoint under ``job_dir``.

    Spark replays interrupted micro-batches. Each table tracks its last committed batch ID, which
    gives exactly-once semantics regardless of where a run stopped. Batch IDs come from the
    checkpoint, so it must be kept together with the tables.
    """

    logs: tuple[str, ...] = ("attribute_changes",)
    """Names of the change logs that the job consumes, in input stream order."""

    def __init__(self, spark: SparkSession, job_dir: str):
        self.spark = spark
        self.folder = job_dir

    def load(self, tables: Tables) -> None:
        """Load any initial state from an extract. Call this before starting the job."""

    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming part of the plan, including any stateful operators."""
        (stream,) = streams
        return stream

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Commit one micro-batch of the prepared stream to the job's tables."""

    def finish(self) -> None:
        """Flush any output still waiting for more input, once the change logs have ended."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the output published so far."""

    def start(
        self, *streams: DataFrame, state_partitions: int | None = None, **trigger
    ) -> StreamingQuery:
        """Start or resume the query, passing any ``trigger`` args to ``DataStreamWriter.trigger``.

        ``state_partitions`` is fixed on the first run and defaults to the session's shuffle
        partition count.
        """
        writer = self.prepare(*streams).writeStream.foreachBatch(self._handle)
        writer = writer.option("checkpointLocation", f"{self.folder}/checkpoint")
        settings = dict(_STATE_STORE_SETTINGS)
        if state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(state_partitions)
        with _QUERY_START_LOCK, overriding(self.spark, settings):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(
        self, *streams: DataFrame, state_partitions: int | None = None
    ) -> None:
        """Process all data that has arrived since the last run, then stop."""
        query = self.start(
            *streams, state_partitions=state_partitions, availableNow=True
        )
        query.awaitTermination()

    def _handle(self, batch_df: DataFrame, batch_id: int) -> None:
        # The state store only commits when the batch is evaluated, so fully materialize it once,
        # even if it is a replay that every table has already committed.
        with cached(batch_df):
            self.apply(batch_df, batch_id)
