"""Apply heartbeats from the raw topic to the stored agent registry."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when
from pyspark.sql.streaming import StreamingQuery

from fleetsentry.functions.clock import add_seconds, utc_date
from fleetsentry.functions.rows import all_not_null
from fleetsentry.operators.lineage import cached
from fleetsentry.plans.fleet.availability import TIMEOUT_SECONDS
from fleetsentry.plans.fleet.registry import apply_heartbeats
from fleetsentry.plans.ingest.decoding import deduplicate_messages, heartbeat_events
from fleetsentry.schemas import POSITION_COLUMNS
from fleetsentry.sources.appends import append_new_messages
from fleetsentry.sources.snapshots import SnapshotTable
from fleetsentry.sources.tables import read_parquet_or_empty
from fleetsentry.sources.topics import Topic
from fleetsentry.streaming.runner import MicroBatch, StreamRun


def start_topic_heartbeats(
    topic: Topic, registry: SnapshotTable, log_path: str, run: StreamRun
) -> StreamingQuery:
    """Advance each registered agent's `last_heartbeat` to its latest heartbeat's broker time.

    Heartbeats are also logged, deduplicated by topic position. Both writes are idempotent on retry.
    """

    def process_batch(batch: MicroBatch) -> None:
        events = heartbeat_events(batch.rows, keep=["broker_time"]).filter(
            all_not_null("agent_ip")
        )
        with cached(
            deduplicate_messages(
                events.select(*POSITION_COLUMNS, "agent_ip", "broker_time")
            )
        ) as heartbeats:
            dated_heartbeats = heartbeats.withColumn(
                "broker_date", utc_date("broker_time")
            )
            append_new_messages(dated_heartbeats, log_path, ["broker_date"])
            call_cols = {"kind": lit("heartbeat"), "received_at": col("broker_time")}
            registry.replace(
                apply_heartbeats(registry.read(), heartbeats.withColumns(call_cols))
            )

    name = "topic_heartbeats"
    return run.each_batch(
        name, topic.stream("earliest", run.progress(name), bounded=True), process_batch
    )


def get_topic_liveness(
    agents: DataFrame,
    log_path: str,
    now: Column,
    timeout_seconds: int = TIMEOUT_SECONDS,
) -> DataFrame:
    """Return each agent's logged heartbeat statistics and online status as of `now`.

    An agent is online if its last heartbeat from any source is at most `timeout_seconds` old.
    """
    heartbeats = read_parquet_or_empty(
        agents.sparkSession, log_path, "agent_ip string, broker_time timestamp"
    )
    heartbeat_stats = heartbeats.groupBy("agent_ip").agg(
        count("*").alias("n_heartbeats"), F.max("broker_time").alias("topic_heartbeat")
    )
    is_online = col("last_heartbeat") >= add_seconds(now, -timeout_seconds)
    return (
        agents.filter(all_not_null("agent_ip"))
        .join(heartbeat_stats, "agent_ip", "left")
        .select("agent_ip", "hostname", *heartbeat_stats.columns[1:], "last_heartbeat")
        .fillna(0, ["n_heartbeats"])
        .withColumn("status", when(is_online, "online").otherwise("offline"))
    )
