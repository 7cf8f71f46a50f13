"""Detect agent outages and recoveries from the stream of agent calls."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lead, when
from pyspark.sql.streaming import StreamingQuery

from fleetsentry.functions.clock import (
    HOUR,
    time_bucket_index,
    seconds_between,
    add_seconds,
)
from fleetsentry.functions.rows import all_not_null
from fleetsentry.operators.lineage import cached
from fleetsentry.operators.sessions import merge_spans
from fleetsentry.plans.fleet.availability import TIMEOUT_SECONDS, compute_presence_spans
from fleetsentry.sources.snapshots import SnapshotTable
from fleetsentry.streaming.runner import MicroBatch, StreamRun


def get_presence_table(spark: SparkSession, path: str) -> SnapshotTable:
    """Open the table of agent presence spans, each with its subsequent outage, if any.

    The table is partitioned by recovery hour, which is null for each agent's latest span.
    """
    return SnapshotTable(spark, path, partition_by="back_hour")


def start_agent_outages(
    calls: DataFrame,
    table: SnapshotTable,
    run: StreamRun,
    timeout_seconds: int = TIMEOUT_SECONDS,
) -> StreamingQuery:
    """Maintain the presence table, using the latest call from any agent as the current time.

    An outage is opened once that time passes the agent's timeout and closed on its next call.
    Merging spans is order-independent and idempotent, so a late call corrects the outage it falls
    in and a retried batch has no effect.
    """

    def process_batch(batch: MicroBatch) -> None:
        with cached(compute_presence_spans(batch.rows, timeout_seconds)) as spans:
            first_hour = spans.agg(
                time_bucket_index(F.min("first_time"), HOUR)
            ).first()[0]
            if first_hour is None and table.exists():
                return

            def is_affected_partition(back_hour: str | None) -> bool:
                return back_hour is None or int(back_hour) >= first_hour

            if table.exists():
                spans = spans.unionByName(
                    table.read(is_affected_partition).select(spans.columns)
                )
            table.replace(
                _with_outages(spans, timeout_seconds), clear=is_affected_partition
            )

    return run.each_batch(
        "agent_outages", calls.select("agent_ip", "received_at"), process_batch
    )


def _with_outages(spans: DataFrame, timeout_seconds: int) -> DataFrame:
    now = spans.agg(F.max("last_time")).scalar()
    recovery_time = lead("first_time").over(
        Window.partitionBy("agent_ip").orderBy("first_time")
    )
    is_outage = seconds_between("last_time", coalesce("back_at", now)) > timeout_seconds
    return (
        merge_spans(spans, ["agent_ip"], timeout_seconds)
        .withColumn("back_at", recovery_time)
        .withColumn(
            "offline_at", when(is_outage, add_seconds("last_time", timeout_seconds))
        )
        .withColumn("back_hour", time_bucket_index("back_at", HOUR))
    )


def read_outages(table: SnapshotTable) -> DataFrame:
    """Read all recorded outages. `back_at` is null for ongoing outages."""
    outages = (
        table.read()
        .filter(all_not_null("offline_at"))
        .withColumnRenamed("last_time", "last_seen")
    )
    return outages.select("agent_ip", "last_seen", "offline_at", "back_at")
