"""Detection job: apply the four rules to the raw topic and publish to the alert topic."""

import json
import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, from_json, inline, lit
from pyspark.sql.streaming import StreamingQuery

from fleetsentry.functions.json_values import JSON_OPTIONS, to_json_message
from fleetsentry.functions.rows import has_event_type
from fleetsentry.operators.lineage import cached
from fleetsentry.plans.detection import rules
from fleetsentry.plans.ingest.decoding import (
    decode_events,
    prefilter_by_keywords,
    route_by_type,
)
from fleetsentry.schemas import ALL_EVENT_FIELDS
from fleetsentry.sources.storage import Storage
from fleetsentry.sources.tables import stream_files
from fleetsentry.sources.topics import StartPosition, Topic
from fleetsentry.streaming.runner import MicroBatch, StreamRun, apply_with_watermark

log = logging.getLogger(__name__)

# Returns the event stream for a given event type.
EventSource = Callable[[str], DataFrame]

_RULE_EVENT_TYPES = (
    "auth_failure",
    "auth_success",
    "sudo_command",
    "network_connection",
    "process",
)
_RULE_FIELDS = ("user_name", "source_ip", "command", "remote_address", "cpu_p")

_ALERT_SCHEMA = """
    alert_type string, agent_ip string, user_name string, source_ip string, command string,
    window_start timestamp, window_end timestamp, failures bigint, users_attempted array<string>,
    alert_time timestamp, login_time timestamp, sudo_time timestamp,
    remote_address string, suspicious_port string, cpu_p double, event_time timestamp
"""


def live_brute_force(events_of: EventSource) -> DataFrame:
    """Emit brute-force alerts as windows close. Only auth failures advance the watermark."""
    time_cols = ["window_start", "window_end"]
    return apply_with_watermark(
        rules.brute_force, events_of("auth_failure"), result_times=time_cols
    )


def live_privilege_escalation(
    events_of: EventSource,
    busy_hosts: Sequence[str] = (),
    lanes: int = rules.STREAMING_SALT_BUCKETS,
) -> DataFrame:
    """Emit an escalation alert once both its login and sudo events arrive, in either order."""
    rule = partial(rules.privilege_escalation, busy_hosts=busy_hosts, lanes=lanes)
    logins = events_of("auth_success")
    sudos = events_of("sudo_command")
    return apply_with_watermark(
        rule, logins, sudos, result_times=["login_time", "sudo_time"]
    )


def build_streaming_rules(
    busy_hosts: Sequence[str] = (), lanes: int = rules.STREAMING_SALT_BUCKETS
) -> dict[str, Callable[[EventSource], DataFrame]]:
    """Map each rule name to a function that builds its alert stream."""
    escalation = partial(live_privilege_escalation, busy_hosts=busy_hosts, lanes=lanes)
    return {
        "brute_force": live_brute_force,
        "privilege_escalation": escalation,
        "suspicious_ports": lambda source: rules.suspicious_ports(
            source("network_connection")
        ),
        "high_cpu": lambda source: rules.high_cpu(source("process")),
    }


def read_topic(
    topic: Topic, run: StreamRun, consumer_name: str, start: StartPosition | None = None
) -> DataFrame:
    """Stream a topic. A first run defaults to the latest offsets if live, otherwise the earliest.

    A live run catches up in bounded batches. A backlog is read as one batch so that no event
    falls behind the watermark.
    """
    start = start or ("latest" if run.live else "earliest")
    return topic.stream(start, run.progress(consumer_name), bounded=run.live)


def _decode_rule_events(messages: DataFrame) -> DataFrame:
    """Decode only the event types and fields that the rules use."""
    fields = {name: ALL_EVENT_FIELDS[name] for name in _RULE_FIELDS}
    events = decode_events(
        prefilter_by_keywords(messages, *_RULE_EVENT_TYPES), fields
    ).filter(has_event_type(*_RULE_EVENT_TYPES))
    # Event IDs are assigned by the store, so alerts raised directly from the topic have none.
    null_event_id = lit(None).cast("bigint").alias("event_id")
    return events.select(null_event_id, "event_time", "agent_ip", *fields, "event_type")


def start_detections(
    raw_topic: Topic,
    alert_topic: Topic,
    run: StreamRun,
    busy_hosts: Sequence[str] = (),
    start: StartPosition | None = None,
) -> list[StreamingQuery]:
    """Start one streaming query to decode the raw topic and one query per rule.

    Events are staged in a table partitioned by type, so each rule reads only the types it needs.
    Each rule runs as a separate query, so an idle event type cannot stall other rules' watermarks.
    """
    decoded = _decode_rule_events(read_topic(raw_topic, run, "decoding", start))
    staging_path = run.progress("events")
    decoding_queries = run.upstream(
        run.append("decoding", decoded, staging_path, ["event_type"])
    )
    events_of = partial(
        route_by_type, stream_files(raw_topic.spark, staging_path, decoded.schema)
    )
    return decoding_queries + [
        publish_alerts(name, rule(events_of), alert_topic, run)
        for name, rule in build_streaming_rules(busy_hosts).items()
    ]


def run_detections(
    raw_topic: Topic, alert_topic: Topic, run: StreamRun, busy_hosts: Sequence[str] = ()
) -> None:
    """Run all four rules. A live run stops as soon as any query terminates."""
    run.wait(*start_detections(raw_topic, alert_topic, run, busy_hosts))


def publish_alerts(
    name: str,
    alerts: DataFrame,
    topic: Topic,
    run: StreamRun,
    prepare: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> StreamingQuery:
    """Publish each alert as a JSON message and record the alert count of each non-empty batch.

    `prepare` runs on every micro-batch, so it can read tables that change between batches.
    """

    def process_batch(batch: MicroBatch) -> None:
        messages = prepare(batch.rows).select(
            to_json_message("*").alias("payload"), lit(name).alias("origin")
        )
        storage = Storage(alerts.sparkSession)
        metrics_path = f"{_alert_counts_path(run)}/{batch.name}.json"
        with cached(messages):
            n_alerts = messages.count()
            # The metrics file is written last and doubles as a commit marker to prevent resending.
            if n_alerts and not storage.exists(metrics_path):
                batch.publish(messages, topic)
                metrics = {"rule": name, "batch_id": batch.number, "n_alerts": n_alerts}
                storage.create_text(metrics_path, json.dumps(metrics))
                log.info(
                    "%s raised %d alerts in batch %d", name, n_alerts, batch.number
                )

    return run.each_batch(name, alerts, process_batch)


def _alert_counts_path(run: StreamRun) -> str:
    return run.progress("alert_counts")


def read_alert_batch_counts(spark: SparkSession, run: StreamRun) -> DataFrame:
    """Read alert counts per rule and non-empty batch. Safe to call while the job is running."""
    Storage(spark).make_folder(_alert_counts_path(run))
    return spark.read.json(
        _alert_counts_path(run), "rule string, batch_id bigint, n_alerts bigint"
    )


def read_alerts(topic: Topic, schema: str = _ALERT_SCHEMA) -> DataFrame:
    """Parse published alerts into columns. Fields that a rule does not emit are null."""
    alert = from_json(col("payload").cast("string"), schema, JSON_OPTIONS)
    return topic.read().select(inline(array(alert)))


def normalize_alerts(alerts: DataFrame) -> DataFrame:
    """Project all alerts onto a common schema, with the command or remote address as `detail`."""
    return alerts.select(
        "alert_type",
        coalesce("window_start", "sudo_time", "event_time").alias("event_time"),
        "agent_ip",
        "source_ip",
        coalesce("command", "remote_address").alias("detail"),
        "failures",
    )
