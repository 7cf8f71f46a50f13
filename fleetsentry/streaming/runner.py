"""Start, checkpoint and monitor streaming queries."""

import logging
import threading
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from fleetsentry.functions.clock import DAY, add_seconds
from fleetsentry.plans.ingest.timeliness import LATENESS_SECONDS
from fleetsentry.session import PRUNABLE_TIMESTAMPS_CONF, default_settings, is_local
from fleetsentry.sources.snapshots import SnapshotTable
from fleetsentry.sources.storage import Storage
from fleetsentry.sources.topics import Topic

log = logging.getLogger(__name__)

_STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"

# RocksDB keeps state on disk rather than on the heap, changelog checkpointing writes only each
# batch's changes, and join state format 3 uses one state store per partition instead of four.
_ROCKSDB_STATE_CONF = {
    _STATE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}

# Tracking the state row count costs an extra key lookup before every write or delete.
_NO_STATE_ROW_COUNT_CONF = {
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false"
}

# Merge a hot key's events into session windows before the shuffle.
_LOCAL_SESSION_MERGE_CONF = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}

# On a mounted file system, renames are already atomic and Hadoop checksums every file.
# Spark's defaults would add a second checksum and spawn subprocesses for each rename.
_MOUNTED_CHECKPOINT_CONF = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}

# Exactly 2,000 Gregorian years, so only the year changes and window boundaries stay aligned.
_WATERMARK_OFFSET_SECONDS = 5 * 146_097 * DAY

# A query copies the session config on start and must not pick up another query's overrides.
_query_start_lock = threading.Lock()


def apply_with_watermark(
    transform: Callable[..., DataFrame],
    *stream_dfs: DataFrame,
    result_times: Sequence[str],
    delay_seconds: int = LATENESS_SECONDS,
) -> DataFrame:
    """Apply a stateful transform with a watermark of `delay_seconds` on `event_time`.

    Spark's watermark starts at the Unix epoch, so events from a host whose clock was reset would
    be late from the outset. To avoid this, `event_time` is shifted forward 2,000 years before the
    transform, and the `result_times` columns derived from it are shifted back afterwards.
    `StreamRun.wait` logs how many late rows were dropped.
    """
    shifted_event_time = add_seconds("event_time", _WATERMARK_OFFSET_SECONDS)
    watermarked_dfs = (
        df.withColumn("event_time", shifted_event_time).withWatermark(
            "event_time", f"{delay_seconds} seconds"
        )
        for df in stream_dfs
    )
    restored_columns = {
        name: add_seconds(name, -_WATERMARK_OFFSET_SECONDS) for name in result_times
    }
    return transform(*watermarked_dfs).withColumns(restored_columns)


@contextmanager
def _rebind_to_session(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Yield a micro-batch DataFrame bound to the job's SparkSession.

    Micro-batches arrive in the query's cloned session, where adaptive query execution is
    disabled, so skewed partitions would not be split.
    """
    view_name = f"batch_{uuid.uuid4().hex}"
    rows.createGlobalTempView(view_name)
    try:
        yield spark.table(f"global_temp.{view_name}")
    finally:
        spark.catalog.dropGlobalTempView(view_name)


@dataclass(frozen=True)
class MicroBatch:
    """The rows of one trigger. A restart may replay the last batch under the same name."""

    rows: DataFrame
    producer: str
    number: int

    @property
    def name(self) -> str:
        """A batch identifier that is unique across all streaming queries."""
        return f"{self.producer}-{self.number:010d}"

    def publish(self, messages_df: DataFrame, topic: Topic) -> None:
        """Publish messages derived from this batch to a topic."""
        topic.publish(messages_df, self.producer, self.number)


@dataclass(frozen=True)
class StreamRun:
    """Runs a job's streaming queries, checkpointing each under its name in `checkpoint`.

    A live run triggers every `interval` until it is stopped. Otherwise, the run processes the
    available input and terminates. Unless the source is rate-limited, it does so in a single
    micro-batch, so the watermark cannot advance partway through and drop the remaining input.

    Disabling `count_state` makes state updates cheaper, but progress reports lose state row counts.
    """

    checkpoint: str
    live: bool = False
    interval: str = "30 seconds"
    count_state: bool = True

    def progress(self, name: str) -> str:
        """Return the checkpoint location of the named query."""
        return f"{self.checkpoint}/{name}"

    def append(
        self,
        name: str,
        stream_df: DataFrame,
        path: str,
        partition_by: Sequence[str] = (),
    ) -> StreamingQuery:
        """Append each row to a Parquet directory exactly once."""
        writer = stream_df.writeStream.format("parquet").option("path", path)
        return self._start(
            name, stream_df.sparkSession, writer.partitionBy(*partition_by)
        )

    def upsert(
        self,
        name: str,
        stream_df: DataFrame,
        table: SnapshotTable,
        key_columns: Sequence[str],
    ) -> StreamingQuery:
        """Upsert a streaming aggregate into a table. Rows hold totals, so replays are idempotent."""

        def upsert_batch(batch: MicroBatch) -> None:
            # Spark 4.1 fails to cache a batch produced directly by a sort-based aggregate.
            table.upsert(batch.rows.hint("rebalance"), key_columns)

        return self.each_batch(name, stream_df, upsert_batch, "update")

    def each_batch(
        self,
        name: str,
        stream_df: DataFrame,
        handler: Callable[[MicroBatch], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Pass each micro-batch to `handler`, which must consume all rows of a stateful query."""

        def process_batch(rows: DataFrame, batch_id: int) -> None:
            query_id = rows.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            with _rebind_to_session(stream_df.sparkSession, rows) as batch_df:
                handler(MicroBatch(batch_df, f"{name}-{query_id}", batch_id))

        writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(
            process_batch
        )
        return self._start(name, stream_df.sparkSession, writer)

    def upstream(self, *queries: StreamingQuery) -> list[StreamingQuery]:
        """Return the upstream queries, first waiting for them to finish unless the run is live."""
        if not self.live:
            self.wait(*queries)
        return list(queries)

    def wait(self, *queries: StreamingQuery) -> None:
        """Block until all queries terminate, any query fails, or any query in a live run ends.

        Remaining queries are then stopped and any failure is raised. Late row counts are logged.
        """
        last_reported_ids = dict.fromkeys(queries, -1)
        try:
            while True:
                active_queries = [query for query in queries if query.isActive]
                for query in queries:
                    last_reported_ids[query] = _report_late_rows(
                        query, last_reported_ids[query]
                    )
                    if query not in active_queries:
                        query.awaitTermination()
                if not active_queries or (
                    self.live and len(active_queries) < len(queries)
                ):
                    return
                active_queries[0].awaitTermination(1)
        finally:
            for query in queries:
                query.stop()

    def _start(
        self, name: str, spark: SparkSession, writer: DataStreamWriter
    ) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval} if self.live else {"availableNow": True}
        )
        configured_writer = writer.queryName(f"{name} at {self.checkpoint}").trigger(
            **trigger
        )
        conf = _get_stream_conf(spark, self.checkpoint)
        if not self.count_state:
            conf |= _NO_STATE_ROW_COUNT_CONF
        with _query_start_lock, default_settings(spark, conf):
            return configured_writer.start(checkpointLocation=self.progress(name))


def _report_late_rows(query: StreamingQuery, last_reported_id: int) -> int:
    """Log late row counts for batches after `last_reported_id` and return the latest batch ID."""
    last_progress = query.lastProgress
    if not last_progress or last_progress.batchId <= last_reported_id:
        return last_reported_id
    for progress in query.recentProgress:
        n_late = sum(
            operator.numRowsDroppedByWatermark for operator in progress.stateOperators
        )
        if n_late and progress.batchId > last_reported_id:
            message = "%s ignored %d late rows or partial sums in batch %d."
            log.warning(message, query.name, n_late, progress.batchId)
    # An idle query reports the ID of the next batch, which has not run yet.
    return (
        last_progress.batchId
        if "addBatch" in last_progress.durationMs
        else last_progress.batchId - 1
    )


def _get_stream_conf(spark: SparkSession, checkpoint_dir: str) -> dict[str, str]:
    conf = PRUNABLE_TIMESTAMPS_CONF | _LOCAL_SESSION_MERGE_CONF
    if Storage(spark).qualified(checkpoint_dir).startswith("file:"):
        conf |= _MOUNTED_CHECKPOINT_CONF
    if spark.conf.get(_STATE_PROVIDER_KEY, None) is None:
        conf |= _ROCKSDB_STATE_CONF
    if is_local(spark):
        # Each shuffle partition gets its own state store, so avoid creating hundreds in local mode.
        conf["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return conf
