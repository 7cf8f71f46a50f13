"""Document archive maintenance: expire old partitions and remove duplicates caused by replays."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    lit,
    struct,
    unix_date,
    when,
    xxhash64,
    zeroifnull,
)

from fleetsentry.functions.clock import utc_date
from fleetsentry.operators.lineage import materialize
from fleetsentry.sources.snapshots import SnapshotTable

RETENTION_DAYS = 5

_DEDUP_COLUMNS = ("event_time", "agent_ip", "hostname", "message")


def open_document_archive(spark: SparkSession, path: str) -> SnapshotTable:
    """Open the log document archive, partitioned by `event_date`."""
    return SnapshotTable(spark, path, partition_by="event_date")


def _with_event_date(docs: DataFrame) -> DataFrame:
    return docs.withColumn("event_date", utc_date("event_time"))


def load_documents(
    archive: SnapshotTable, docs: DataFrame, retention_days: int = RETENTION_DAYS
) -> None:
    """Initialize the archive with `docs`, or upsert only those that a cleanup would retain.

    Documents that are already stored, have expired, or duplicate a stored document with a lower ID
    are skipped, so reloading the same input is a no-op.
    """
    docs = _with_event_date(docs)
    if not archive.exists():
        archive.replace(docs)
        return
    existing = archive.read()
    latest_day = (
        docs.unionByName(existing).agg(unix_date(F.max("event_date"))).first()[0]
    )
    age_days = zeroifnull(lit(latest_day) - unix_date("event_date"))
    dedup_key = struct(*_DEDUP_COLUMNS).alias("content")
    min_ids = existing.groupBy(dedup_key).agg(F.min("doc_id").alias("original"))
    retained = docs.filter(age_days < retention_days).select("*", dedup_key)
    new_docs = retained.join(min_ids, "content", "left").filter(
        "original IS NULL OR doc_id < original"
    )
    archive.upsert(new_docs.select(docs.columns), ["doc_id"])


def load_and_clean(
    archive: SnapshotTable, docs: DataFrame, retention_days: int = RETENTION_DAYS
) -> DataFrame:
    """Load documents and clean the archive. The report includes documents skipped on load."""
    all_docs = _with_event_date(docs).select("doc_id", "event_date")
    if archive.exists():
        all_docs = all_docs.union(archive.read().select(all_docs.columns)).distinct()
    counts_before = materialize(
        all_docs.groupBy("event_date").agg(count("*").alias("n_before"))
    )
    load_documents(archive, docs, retention_days)
    clean_archive(archive, retention_days)
    return _build_cleanup_report(counts_before, archive.read(), retention_days)


def clean_archive(
    archive: SnapshotTable, retention_days: int = RETENTION_DAYS
) -> DataFrame:
    """Atomically remove expired partitions and duplicates, and return a per-day cleanup report.

    Retention is relative to the latest event date; documents with a null timestamp never expire.
    Deduplication keeps the lowest ID. Partitions without duplicates are not rewritten.
    Use the archive's `unused_folders` to list unreferenced files from earlier runs.
    """
    aggs = count("*").alias("n_before"), count_distinct(
        xxhash64(*_DEDUP_COLUMNS)
    ).alias("hashes")
    counts_before = materialize(archive.read().groupBy("event_date").agg(*aggs))
    days = counts_before.select(
        col("event_date").cast("string"), expr("hashes < n_before")
    )
    may_have_duplicates = dict(days.collect())
    expired_days = _get_expired_days(
        may_have_duplicates.keys() - {None}, retention_days
    )
    affected_days = expired_days | {
        day for day, flagged in may_have_duplicates.items() if flagged
    }
    if affected_days:
        docs = archive.read((affected_days - expired_days).__contains__)
        deduped = docs.groupBy("event_date", *_DEDUP_COLUMNS).agg(
            F.min("doc_id").alias("doc_id")
        )
        archive.replace(deduped.select(docs.columns), clear=affected_days.__contains__)
        archive.discard_own_history()
    return _build_cleanup_report(counts_before, archive.read(), retention_days)


def _get_expired_days(days: set[str], retention_days: int) -> set[str]:
    latest_day = date.fromisoformat(max(days)) if days else None
    return {
        day
        for day in days
        if (latest_day - date.fromisoformat(day)).days >= retention_days
    }


def _build_cleanup_report(
    counts_before: DataFrame, retained: DataFrame, retention_days: int
) -> DataFrame:
    day = col("event_date")
    counts_after = retained.groupBy(day.alias("kept_date")).agg(
        count("*").alias("n_kept"), F.max("doc_id").alias("last_kept_id")
    )
    age_days = lit(counts_before.agg(unix_date(F.max(day))).first()[0]) - unix_date(day)
    n_expired = when(age_days >= retention_days, col("n_before")).otherwise(0)
    return (
        counts_before.join(counts_after, day.eqNullSafe(col("kept_date")), "left")
        .fillna(0, ["n_kept"])
        .select(
            day,
            "n_before",
            n_expired.alias("n_expired"),
            (col("n_before") - n_expired - col("n_kept")).alias("n_copies"),
            "n_kept",
            "last_kept_id",
        )
    )
