"""Merge memory snapshots whose lines arrive across multiple micro-batches."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    nullifzero,
    struct,
    unix_micros,
    when,
    zeroifnull,
)

from fleetsentry.functions.clock import (
    HOUR,
    timestamp_literal,
    time_bucket_index,
    add_seconds,
)
from fleetsentry.functions.rows import all_not_null
from fleetsentry.operators.lineage import cached
from fleetsentry.plans.ingest.command_output import MEMORY_COLUMNS, with_used_memory
from fleetsentry.plans.ingest.timeliness import LATENESS_SECONDS
from fleetsentry.sources.appends import (
    append_once,
    append_partitioned,
    read_overlapping_rows,
)
from fleetsentry.sources.tables import read_parquet_or_empty

_SNAPSHOT_KEY = ["agent_ip", "collected_at"]


@dataclass(frozen=True)
class SnapshotPublishTracker:
    """Track a stream's published and pending memory snapshots.

    If `patient` is true, an incomplete snapshot is buffered until one collected at least ten
    minutes later arrives. Lines that change a published snapshot produce a full record with a
    `revision` number, starting at 1, that supersedes earlier records.
    """

    path: str
    patient: bool

    @contextmanager
    def news(self, snapshots: DataFrame, batch_id: int) -> Iterator[DataFrame]:
        """Yield a batch's records to publish and mark them as published when the block succeeds.

        Only state from earlier batches is used, so a retried batch yields the same records.
        """
        pending_path = f"{self.path}/waiting/load={batch_id - 1}"
        candidates = snapshots.unionByName(
            read_parquet_or_empty(
                snapshots.sparkSession, pending_path, snapshots.schema
            )
        )
        with cached(candidates), cached(self._changed(candidates, batch_id)) as changed:
            ready = changed
            if self.patient:
                is_ready = self._is_due(candidates)
                ready, pending = changed.filter(is_ready), changed.filter(~is_ready)
                append_once(pending, f"{self.path}/waiting", str(batch_id))
            revision = nullifzero("revision").alias("revision")
            yield with_used_memory(ready.select(*snapshots.columns, revision))
            append_partitioned(ready, f"{self.path}/published", ["hour"])

    def _changed(self, candidates: DataFrame, batch_id: int) -> DataFrame:
        """Merge with published snapshots and return those that are new or have higher values."""
        metadata_cols = {
            "revision": lit(None).cast("int"),
            "batch": lit(batch_id).cast("long"),
            "hour": time_bucket_index("collected_at", HOUR),
        }
        updates = candidates.withColumns(metadata_cols)
        published = read_overlapping_rows(
            updates, f"{self.path}/published", ["hour"], "collected_at"
        )
        combined = updates.unionByName(published.filter(col("batch") < batch_id))
        previous_values = F.max(
            when(all_not_null("revision"), struct(*MEMORY_COLUMNS))
        ).alias("before")
        max_exprs = (
            F.max(name).alias(name)
            for name in updates.columns
            if name not in _SNAPSHOT_KEY
        )
        return (
            combined.groupBy(_SNAPSHOT_KEY)
            .agg(previous_values, *max_exprs)
            .filter(~col("before").eqNullSafe(struct(*MEMORY_COLUMNS)))
            .withColumn("revision", zeroifnull(col("revision") + 1))
            .drop("before")
        )

    @staticmethod
    def _is_due(candidates: DataFrame) -> Column:
        cutoff = unix_micros(add_seconds(F.max("collected_at"), -LATENESS_SECONDS))
        is_timed_out = col("collected_at") <= timestamp_literal(
            candidates.agg(cutoff).first()[0]
        )
        return all_not_null(*MEMORY_COLUMNS) | is_timed_out | (col("revision") > 0)
