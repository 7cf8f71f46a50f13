"""Entry points that run streaming jobs on a data directory's tables and return their output."""

import logging
from dataclasses import dataclass, replace
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetsentry.functions.clock import DAY, time_bucket_index
from fleetsentry.jobs import bulk_export
from fleetsentry.jobs.registry import open_registry
from fleetsentry.plans.detection.rules import STREAMING_SALT_BUCKETS
from fleetsentry.plans.ingest.decoding import route_by_type
from fleetsentry.plans.search.archived import search_fields, to_searchable_docs
from fleetsentry.plans.search.matching import search_logs
from fleetsentry.session import new_run_path
from fleetsentry.sources.log_files import stream_landed_lines
from fleetsentry.sources.snapshots import SnapshotTable
from fleetsentry.sources.tables import (
    read_parquet_or_empty,
    read_table,
    stream_table,
    table_path,
)
from fleetsentry.sources.topics import (
    ALERT_TOPIC,
    RAW_TOPIC,
    FolderTopic,
    Topic,
    open_topic,
)
from fleetsentry.streaming import (
    archive,
    attack_sessions,
    collection,
    cpu_spikes,
    current_state,
    deduplication,
    detection,
    liveness,
    notifications,
    outages,
    relay,
)
from fleetsentry.streaming.runner import StreamRun

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Job:
    """A job's base directory for checkpoints and output, and whether it runs continuously.

    If `home` is empty, the job starts from scratch in a new directory.
    """

    home: str = ""
    live: bool = False

    @property
    def lanes(self) -> int:
        """Number of salt buckets per account and time bucket in the privilege escalation join.

        A backlog spans many time buckets, which already spread a skewed account across tasks.
        However, join state is keyed by salt, so a job with a `home` needs all salt buckets because
        it may be resumed live.
        """
        return STREAMING_SALT_BUCKETS if self.live or self.home else 1

    def prepare(self, spark: SparkSession, name: str) -> tuple[StreamRun, str]:
        """Return the job's `StreamRun` and output directory."""
        base_dir = self.home or new_run_path(spark, name)
        return StreamRun(f"{base_dir}/progress", self.live), f"{base_dir}/output"


RUN_ONCE = Job()


def _get_raw_topic(spark: SparkSession, data_dir: str) -> Topic:
    return FolderTopic(spark, table_path(data_dir, "topic_messages"))


def _run_detection_job(
    spark: SparkSession, data_dir: str, job: Job
) -> tuple[StreamRun, Topic]:
    run, output = job.prepare(spark, "detection")
    alert_topic = open_topic(spark, output, ALERT_TOPIC)
    detection.run_detections(_get_raw_topic(spark, data_dir), alert_topic, run)
    return run, alert_topic


def threat_detection_job(
    spark: SparkSession, data_dir: str, job: Job = RUN_ONCE
) -> DataFrame:
    """Run all four detection rules on the raw topic and return the published alerts."""
    _, alert_topic = _run_detection_job(spark, data_dir, job)
    return detection.normalize_alerts(detection.read_alerts(alert_topic))


def alert_batch_counts(
    spark: SparkSession, data_dir: str, job: Job = RUN_ONCE
) -> DataFrame:
    """Run the detection job and return alert counts per rule and non-empty batch."""
    run, _ = _run_detection_job(spark, data_dir, job)
    return detection.read_alert_batch_counts(spark, run)


def _run_rule(spark: SparkSession, data_dir: str, job: Job, rule: str) -> DataFrame:
    run, output = job.prepare(spark, rule)
    # State growth is only worth monitoring when the rule runs continuously.
    run = replace(run, count_state=job.live)
    events = stream_table(spark, data_dir, "telemetry")
    alerts = detection.build_streaming_rules(lanes=job.lanes)[rule](
        partial(route_by_type, events)
    )
    run.wait(run.append(rule, alerts, output))
    return read_parquet_or_empty(spark, output, alerts.schema)


def stream_brute_force(
    spark: SparkSession, data_dir: str, job: Job = RUN_ONCE
) -> DataFrame:
    """Return brute-force alerts for closed windows in the event stream."""
    return _run_rule(spark, data_dir, job, "brute_force").drop("alert_time")


def stream_early_warnings(
    spark: SparkSession, data_dir: str, job: Job = RUN_ONCE
) -> DataFrame:
    """Return source IPs that reach the brute-force threshold, including in open windows."""
    run, output = job.prepare(spark, "early_warnings")
    events = stream_table(spark, data_dir, "telemetry")
    table = current_state.open_window_table(spark, output)
    run.wait(current_state.start_early_warnings(events, table, run))
    return table.read().drop("hour")


def stream_privilege_escalation(
    spark: SparkSession, data_dir: str, job: Job = RUN_ONCE
) -> DataFrame:
    """Return privilege escalation alerts from the event stream."""
    return _run_rule(spark, data_dir, job, "privilege_escalation")


def stream_enriched_alerts(
    spark: SparkSession, data_dir: str, job: Job = RUN_ONCE
) -> DataFrame:
    """Publish and return port and CPU alerts enriched from the agent registry."""
    run, output = job.prepare(spark, "enriched_alerts")
    events = stream_table(spark, data_dir, "telemetry")
    topic = open_topic(spark, output, ALERT_TOPIC)
    read_agents = partial(read_table, spark, data_dir, "agents")
    run.wait(notifications.start_enriched_alerts(events, read_agents, topic, run))
    return detection.read_alerts(topic, notifications.ENRICHED_ALERT_FIELDS)


def stream_search_alerts(
    spark: SparkSession, data_dir: str, job: Job = RUN_ONCE
) -> DataFrame:
    """Return all saved-search hits in the log document stream."""
    run, output = job.prepare(spark, "search_alerts")
    docs = stream_table(spark, data_dir, "syslog_docs")
    searches = read_table(spark, data_dir, "saved_searches")
    run.wait(notifications.start_search_alerts(docs, searches, output, run))
    return read_parquet_or_empty(spark, output, notifications.SEARCH_HITS_SCHEMA)


def stream_attack_sessions(
    spark: SparkSession, data_dir: str, job: Job = RUN_ONCE
) -> DataFrame:
    """Return closed attack sessions from the event stream."""
    run, output = job.prepare(spark, "attack_sessions")
    events = stream_table(spark, data_dir, "telemetry")
    path = f"{output}/attacks"
    run.wait(
        *attack_sessions.start_attack_sessions(events, path, f"{output}/failures", run)
    )
    return read_parquet_or_empty(spark, path, attack_sessions.ATTACK_SCHEMA)


def _run_archive_job(
    spark: SparkSession, data_dir: str, job: Job
) -> archive.TopicArchive:
    run, output = job.prepare(spark, "log_archive")
    topic_archive = archive.TopicArchive(spark, f"{output}/{archive.ARCHIVE_NAME}")
    run.wait(
        archive.start_log_archive(_get_raw_topic(spark, data_dir), topic_archive, run)
    )
    return topic_archive


def log_archive_job(
    spark: SparkSession, data_dir: str, job: Job = RUN_ONCE
) -> DataFrame:
    """Archive the raw topic and return one document per message."""
    return _run_archive_job(spark, data_dir, job).read()


def topic_index_job(
    spark: SparkSession, data_dir: str, job: Job = RUN_ONCE
) -> DataFrame:
    """Export all raw topic messages as bulk-load files for a search index and read them back."""
    topic_archive = _run_archive_job(spark, data_dir, job)
    path = f"{topic_archive.path}-bulk"
    bulk_export.export_bulk_files(
        bulk_export.serialize_archived_messages(topic_archive.read()), path
    )
    return bulk_export.with_source_fields(
        bulk_export.read_bulk_files(spark, path),
        record_type="type",
        agent_ip="agent_ip",
        message="message",
        timestamp_text="@timestamp",
    )


def topic_archive_retention(
    spark: SparkSession, data_dir: str, job: Job = RUN_ONCE, retained_days: int = 1
) -> DataFrame:
    """Apply retention to the topic archive and return expired and retained document counts per day."""
    topic_archive = _run_archive_job(spark, data_dir, job)
    messages = _get_raw_topic(spark, data_dir).read()
    for folder in topic_archive.expire(retained_days, messages):
        log.warning(
            "Expired, but written by an earlier run and so left in place: %s", folder
        )
    return archive.retention_report(messages, topic_archive)


def search_topic_archive(
    spark: SparkSession, data_dir: str, job: Job = RUN_ONCE
) -> DataFrame:
    """Return each saved search's latest matches in the archive, including non-JSON messages."""
    docs = to_searchable_docs(log_archive_job(spark, data_dir, job))
    return search_logs(docs, read_table(spark, data_dir, "saved_searches"))


def search_topic_fields(
    spark: SparkSession, data_dir: str, job: Job = RUN_ONCE
) -> DataFrame:
    """Return the latest archived messages matching each search's terms and JSON field filters."""
    docs = to_searchable_docs(log_archive_job(spark, data_dir, job))
    return search_fields(docs, read_table(spark, data_dir, "topic_searches"))


def topic_heartbeat_liveness(
    spark: SparkSession, data_dir: str, job: Job = RUN_ONCE, registry: str = ""
) -> DataFrame:
    """Apply heartbeats from the raw topic to the registry and return each agent's status."""
    run, output = job.prepare(spark, "liveness")
    topic = _get_raw_topic(spark, data_dir)
    log_path = f"{output}/heartbeats"
    agents = open_registry(
        registry or f"{output}/agents", read_table(spark, data_dir, "agents")
    )
    run.wait(liveness.start_topic_heartbeats(topic, agents, log_path, run))
    now = topic.read().agg(F.max("broker_time")).scalar()
    return liveness.get_topic_liveness(agents.read(), log_path, now)


def replay_topic(spark: SparkSession, data_dir: str, job: Job = RUN_ONCE) -> DataFrame:
    """Replay the raw topic's last UTC day and return a summary per partition."""
    run, output = job.prepare(spark, "replay")
    topic = _get_raw_topic(spark, data_dir)
    last_day = (
        topic.read().agg(time_bucket_index(F.max("broker_time"), DAY)).first()[0] or 0
    )
    run.wait(
        archive.start_replay(
            topic, datetime.fromtimestamp(last_day * DAY, UTC), output, run
        )
    )
    return archive.replay_summary(spark, output)


def _start_collection(
    spark: SparkSession, data_dir: str, run: StreamRun, output: str
) -> list[StreamingQuery]:
    landing_path = f"{output}/landing"
    topic = open_topic(spark, output, RAW_TOPIC)
    lines = stream_table(spark, data_dir, "raw_lines")
    landing_queries = run.upstream(collection.start_landing(lines, landing_path, run))
    return landing_queries + collection.start_log_collection(
        stream_landed_lines(spark, landing_path), topic, run
    )


def log_collection_job(
    spark: SparkSession, data_dir: str, job: Job = RUN_ONCE
) -> DataFrame:
    """Land and parse all raw lines, then return published record counts per host and type."""
    run, output = job.prepare(spark, "collection")
    run.wait(*_start_collection(spark, data_dir, run, output))
    return collection.count_collected_records(open_topic(spark, output, RAW_TOPIC))


def collected_log_alerts(
    spark: SparkSession, data_dir: str, job: Job = RUN_ONCE
) -> DataFrame:
    """Ingest raw lines into the raw topic, run all four rules and return their alerts."""
    run, output = job.prepare(spark, "collection")
    raw_topic, alert_topic = (
        open_topic(spark, output, name) for name in (RAW_TOPIC, ALERT_TOPIC)
    )
    collection_queries = run.upstream(*_start_collection(spark, data_dir, run, output))
    run.wait(
        *collection_queries,
        *detection.start_detections(raw_topic, alert_topic, run, start="earliest"),
    )
    return detection.normalize_alerts(detection.read_alerts(alert_topic))


def raw_relay_job(spark: SparkSession, data_dir: str, job: Job = RUN_ONCE) -> DataFrame:
    """Relay all events, CPU samples and syslog documents, and return the published messages."""
    run, output = job.prepare(spark, "relay")
    topic = open_topic(spark, output, RAW_TOPIC)
    table_names = ("telemetry", "cpu_samples", "syslog_docs")
    sources = {name: stream_table(spark, data_dir, name) for name in table_names}
    run.wait(*relay.start_relay(sources, topic, f"{output}/untimed", run))
    return relay.read_relayed_messages(topic)


def stream_dedup_events(
    spark: SparkSession, data_dir: str, job: Job = RUN_ONCE
) -> DataFrame:
    """Remove duplicates resent by log shippers from the event stream and return the result."""
    run, output = job.prepare(spark, "deduplication")
    events = stream_table(spark, data_dir, "telemetry")
    path = f"{output}/events"
    run.wait(deduplication.start_deduplication(events, path, f"{output}/untimed", run))
    string_cols = ["agent_ip", "user_name", "source_ip", "command", "remote_address"]
    deduplicated = deduplication.read_deduplicated(spark, path)
    return deduplicated.select("event_id", "event_type", "event_time", *string_cols)


def stream_agent_registry(
    spark: SparkSession, data_dir: str, job: Job = RUN_ONCE
) -> DataFrame:
    """Populate an initially empty registry from the stream of agent calls and return it."""
    run, output = job.prepare(spark, "agent_registry")
    calls = stream_table(spark, data_dir, "agent_calls")
    registry = SnapshotTable(spark, output)
    run.wait(current_state.start_agent_registry(calls, registry, run))
    return registry.read()


def stream_agent_outages(
    spark: SparkSession, data_dir: str, job: Job = RUN_ONCE
) -> DataFrame:
    """Return resolved and ongoing outages from the stream of agent calls."""
    run, output = job.prepare(spark, "agent_outages")
    table = outages.get_presence_table(spark, output)
    run.wait(
        outages.start_agent_outages(
            stream_table(spark, data_dir, "agent_calls"), table, run
        )
    )
    return outages.read_outages(table)


def stream_host_state(
    spark: SparkSession, data_dir: str, job: Job = RUN_ONCE
) -> DataFrame:
    """Return each host's latest memory usage and login from the event stream."""
    run, output = job.prepare(spark, "host_state")
    table = SnapshotTable(spark, output)
    run.wait(
        current_state.start_host_state(
            stream_table(spark, data_dir, "telemetry"), table, run
        )
    )
    return table.read()


def stream_cpu_load(
    spark: SparkSession, data_dir: str, job: Job = RUN_ONCE
) -> DataFrame:
    """Return per-host CPU load over five-minute windows sliding every minute."""
    run, output = job.prepare(spark, "cpu_load")
    table = current_state.open_window_table(spark, output)
    run.wait(
        current_state.start_cpu_load(
            stream_table(spark, data_dir, "cpu_samples"), table, run
        )
    )
    return table.read().drop("hour")


def stream_cpu_spikes(
    spark: SparkSession, data_dir: str, job: Job = RUN_ONCE
) -> DataFrame:
    """Return spikes detected among the finalized samples in the CPU stream."""
    run, output = job.prepare(spark, "cpu_spikes")
    run.wait(
        cpu_spikes.start_cpu_spikes(
            stream_table(spark, data_dir, "cpu_samples"), output, run
        )
    )
    return read_parquet_or_empty(spark, output, cpu_spikes.SPIKE_SCHEMA)
