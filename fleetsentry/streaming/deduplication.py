"""Deduplicate events resent by log shippers so that detection rules do not count them twice."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit, struct, unix_micros
from pyspark.sql.streaming import StreamingQuery

from fleetsentry.functions.clock import HOUR, timestamp_literal, add_seconds, utc_date
from fleetsentry.functions.rows import all_not_null
from fleetsentry.schemas import TABLES, to_ddl
from fleetsentry.sources.appends import (
    append_once,
    append_partitioned,
    read_overlapping_rows,
)
from fleetsentry.sources.tables import read_parquet_or_empty
from fleetsentry.streaming.runner import MicroBatch, StreamRun

# These columns are assigned at ingestion, so they differ between duplicates.
_ARRIVAL_COLUMNS = ("event_id", "received_at")

# Approximate row count that makes a key hot, and the fraction of a batch sampled to detect one.
_HOT_KEY_ROWS = 50_000
_HOT_KEY_SAMPLE_FRACTION = 0.001


def start_deduplication(
    events: DataFrame,
    path: str,
    untimed_path: str,
    run: StreamRun,
    lookback_seconds: int = 6 * HOUR,
) -> StreamingQuery:
    """Append deduplicated events to `path` and route those with no event time to `untimed_path`.

    The output table serves as the deduplication state, so a first occurrence is kept however late
    it arrives and batch retries are idempotent. Lookups cover only the batch's dates and time
    range. A live run looks back at most `lookback_seconds` from the batch's earliest `received_at`.
    """
    dedup_cols = [name for name in events.columns if name not in _ARRIVAL_COLUMNS]

    def process_batch(batch: MicroBatch) -> None:
        # A backlog is processed as a single batch, which is cheaper to re-read than to cache.
        batch_df = batch.rows
        timed_events = batch_df.filter(all_not_null("event_time")).withColumn(
            "event_date", utc_date("event_time")
        )
        existing = read_overlapping_rows(
            timed_events, path, ["event_date"], "event_time"
        )
        if run.live:
            cutoff = unix_micros(add_seconds(F.min("received_at"), -lookback_seconds))
            existing = existing.filter(
                col("received_at") >= timestamp_literal(batch_df.agg(cutoff).first()[0])
            )
        new_events = _deduplicate_new_events(
            _drop_hot_key_duplicates(timed_events, dedup_cols), existing, dedup_cols
        )
        append_partitioned(new_events, path, ["event_date"], rebalance=False)
        append_once(
            batch_df.filter(col("event_time").isNull()), untimed_path, batch.name
        )

    return run.each_batch("deduplication", events, process_batch)


def read_deduplicated(spark: SparkSession, path: str) -> DataFrame:
    """Read the deduplicated events."""
    return read_parquet_or_empty(spark, path, to_ddl(TABLES["telemetry"]))


def _deduplicate_new_events(
    incoming: DataFrame, existing: DataFrame, dedup_cols: Sequence[str]
) -> DataFrame:
    """Return the event with the lowest ID for each deduplication key not already in `existing`.

    A single range repartition on event time both co-locates duplicates and clusters rows for the
    date-partitioned write. A hash of the key spreads a skewed timestamp across partitions.
    """
    combined = incoming.withColumn("is_new", lit(True)).unionByName(
        existing.withColumn("is_new", lit(False))
    )
    repartitioned = combined.withColumn(
        "spread", F.hash(*dedup_cols)
    ).repartitionByRange("event_time", "spread")
    # Putting the date first avoids an extra sort in the writer.
    partition_cols = dict.fromkeys(["event_date", "event_time", *dedup_cols, "spread"])
    row_number = F.row_number().over(
        Window.partitionBy(*partition_cols).orderBy("is_new", "event_id")
    )
    deduplicated = repartitioned.withColumn("place", row_number).filter(
        col("place") == 1
    )
    return deduplicated.filter("is_new").select(incoming.columns)


def _drop_hot_key_duplicates(events: DataFrame, dedup_cols: Sequence[str]) -> DataFrame:
    """Drop most duplicates of each hot key before the shuffle sends them all to one task.

    A row is dropped only if a duplicate has a lower ID, so sampling cannot affect the final result.
    """
    dedup_key = struct(*dedup_cols)
    hot_keys = (
        events.sample(_HOT_KEY_SAMPLE_FRACTION, seed=0)
        .groupBy(dedup_key.alias("flood"))
        .agg(count("*").alias("n_sampled"), F.min("event_id").alias("early_id"))
        .filter(col("n_sampled") >= _HOT_KEY_ROWS * _HOT_KEY_SAMPLE_FRACTION)
    )
    is_duplicate = (dedup_key == col("flood")) & (col("event_id") > col("early_id"))
    return events.join(broadcast(hot_keys), is_duplicate, "left_anti")
