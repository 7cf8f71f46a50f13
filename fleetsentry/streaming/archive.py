"""Jobs that archive a topic as searchable documents or replay its messages to a directory."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, octet_length, when, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from fleetsentry.functions.clock import utc_date
from fleetsentry.plans.ingest.decoding import (
    fill_missing_timestamps,
    deduplicate_messages,
    to_log_docs,
)
from fleetsentry.schemas import POSITION_COLUMNS, TABLES, to_ddl
from fleetsentry.sources.appends import append_new_messages
from fleetsentry.sources.storage import OwnedPaths
from fleetsentry.sources.tables import read_parquet_or_empty
from fleetsentry.sources.topics import StartPosition, Topic
from fleetsentry.streaming.runner import MicroBatch, StreamRun

ARCHIVE_NAME = "logs"

_DOCUMENT_SCHEMA = """
    doc_id string, topic string, partition_id bigint, msg_offset bigint, is_json boolean,
    body string, message string, event_time timestamp, event_date date
"""


class TopicArchive:
    """An archive with one document per topic message, partitioned by `event_date`.

    Retention records a cutoff date, before which documents are excluded from reads and writes. Only
    one writer is supported at a time, and it never deletes partitions created by other runs.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self._storage = OwnedPaths(spark)

    def add(self, messages: DataFrame) -> None:
        """Append messages to the archive, skipping duplicates and expired dates."""
        docs = fill_missing_timestamps(to_log_docs(deduplicate_messages(messages)))
        with self._storage.claiming_new(self.path):
            append_new_messages(
                docs.filter(self.is_retained()), self.path, ["event_date"]
            )

    def read(self) -> DataFrame:
        """Read the documents within the retention period."""
        return read_parquet_or_empty(self.spark, self.path, _DOCUMENT_SCHEMA).filter(
            self.is_retained()
        )

    def is_retained(self) -> Column:
        """Return a predicate matching rows whose `event_date` has not expired."""
        cutoff_date = self._first_day()
        return col("event_date") >= cutoff_date if cutoff_date else lit(True)

    def expire(
        self, retained_days: int, messages: DataFrame | None = None
    ) -> list[str]:
        """Expire partitions before the last `retained_days` days and return paths left to delete.

        Days are counted back from the latest broker date in `messages` (by default, the archive),
        so producer clock skew cannot move the cutoff. Later dates are also retained. Expired
        partitions created by this instance are deleted; those from other runs are returned.
        """
        if retained_days < 1:
            raise ValueError("At least one day must be retained.")
        if messages is None:
            messages = read_parquet_or_empty(
                self.spark, self.path, "broker_time timestamp"
            )
        if latest_date := messages.agg(utc_date(F.max("broker_time"))).first()[0]:
            cutoff_date = latest_date - timedelta(retained_days - 1)
            if cutoff_date > (self._first_day() or date.min):
                self._storage.create_text(f"{self.path}/_retention/{cutoff_date}", "")
        cutoff_folder = f"{self.path}/event_date={self._first_day() or date.min}"
        self._storage.remove_owned(
            keep={folder for folder in self._folders() if folder >= cutoff_folder}
        )
        return [folder for folder in self._folders() if folder < cutoff_folder]

    def _folders(self) -> list[str]:
        return [f"{self.path}/{name}" for name in self._storage.names_in(self.path)]

    def _first_day(self) -> date | None:
        cutoff_markers = self._storage.names_in(f"{self.path}/_retention")
        return date.fromisoformat(cutoff_markers[-1]) if cutoff_markers else None


def start_log_archive(
    topic: Topic, archive: TopicArchive, run: StreamRun
) -> StreamingQuery:
    """Archive a topic from its earliest offsets in bounded batches, tolerating malformed data."""
    query_name = "log_archive"
    messages = topic.stream("earliest", run.progress(query_name), bounded=True)
    return run.each_batch(query_name, messages, lambda batch: archive.add(batch.rows))


def retention_report(messages: DataFrame, archive: TopicArchive) -> DataFrame:
    """Return total, expired and retained document counts for each event date in `messages`."""
    message_dates = fill_missing_timestamps(to_log_docs(messages)).select(
        *POSITION_COLUMNS, "event_date"
    )
    total_counts = (
        deduplicate_messages(message_dates)
        .groupBy("event_date")
        .agg(count("*").alias("n_before"))
    )
    retained_by_date = archive.read().groupBy("event_date")
    retained_stats = retained_by_date.agg(
        count("*").alias("n_kept"),
        F.min("event_time").alias("first_kept"),
        F.max("event_time").alias("last_kept"),
    )
    n_expired = when(archive.is_retained(), 0).otherwise(col("n_before"))
    daily_counts = total_counts.withColumn("n_expired", n_expired)
    return daily_counts.join(retained_stats, "event_date", "left").fillna(0, ["n_kept"])


def start_replay(
    topic: Topic, start: StartPosition, path: str, run: StreamRun
) -> StreamingQuery:
    """Copy a topic's raw messages from `start` onward to `path`, exactly once, in bounded batches.

    The output directory can itself be read as a topic, e.g. to run new rules on historical traffic.
    """

    def write_batch(batch: MicroBatch) -> None:
        deduplicated_df = deduplicate_messages(batch.rows).withColumn(
            "broker_date", utc_date("broker_time")
        )
        append_new_messages(deduplicated_df, path, ["broker_date"])

    messages = topic.stream(start, run.progress("replay"), bounded=True)
    return run.each_batch("replay", messages, write_batch)


def replay_summary(spark: SparkSession, path: str) -> DataFrame:
    """Return the offset range, message count and payload bytes per replayed topic partition."""
    return (
        read_parquet_or_empty(spark, path, to_ddl(TABLES["topic_messages"]))
        .groupBy("topic", "partition_id")
        .agg(
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            count("*").alias("n_messages"),
            F.sum(zeroifnull(octet_length("payload"))).alias("n_bytes"),
        )
    )
