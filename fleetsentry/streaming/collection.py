"""Collection job that parses the fleet's raw lines and publishes JSON records to the raw topic."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, from_json, inline, lit
from pyspark.sql.streaming import StreamingQuery

from fleetsentry.functions.json_values import JSON_OPTIONS
from fleetsentry.functions.rows import all_not_null
from fleetsentry.plans.ingest import command_output, log_lines
from fleetsentry.plans.ingest.records import merge_sources, to_raw_messages
from fleetsentry.schemas import EVENT_TYPES
from fleetsentry.sources.log_files import land_lines
from fleetsentry.sources.topics import Topic
from fleetsentry.streaming.memory_snapshots import SnapshotPublishTracker
from fleetsentry.streaming.runner import MicroBatch, StreamRun

log = logging.getLogger(__name__)

# Every record inherits these metadata columns from its raw line, regardless of the line's content.
_ENVELOPE_COLUMNS = ("agent_ip", "hostname", "collected_at", "file_path")

_LINE_PARSERS = {
    "syslog": log_lines.syslog_events,
    **log_lines.AUTH_PARSERS,
    "process": command_output.process_snapshots,
    "network_connection": command_output.network_connections,
    "listening_port": command_output.listening_ports,
    "disk_usage": command_output.disk_usage,
    "agent_log": log_lines.agent_records,
}


def start_landing(lines: DataFrame, landing_dir: str, run: StreamRun) -> StreamingQuery:
    """Write each micro-batch of raw lines to the landing directory as a single load."""
    return run.each_batch(
        "landing", lines, lambda batch: land_lines(batch.rows, landing_dir, batch.name)
    )


def start_log_collection(
    lines: DataFrame, topic: Topic, run: StreamRun
) -> list[StreamingQuery]:
    """Parse a stream of raw lines in all supported formats and publish the records.

    Empty lines are dropped. Lines missing `agent_ip` or `collected_at` are also dropped, and their
    count is logged. Memory snapshots span multiple lines and are aggregated in a separate query;
    all other parsing is stateless and needs no shuffle.
    """
    has_required_fields = all_not_null("agent_ip", "collected_at")
    lines = lines.filter(col("line") != "")
    valid_lines = lines.filter(has_required_fields)
    records_by_type = {
        name: parse(valid_lines, _ENVELOPE_COLUMNS)
        for name, parse in _LINE_PARSERS.items()
    }
    tracker = SnapshotPublishTracker(run.progress("memory_snapshots"), patient=run.live)

    def publish_snapshots(batch: MicroBatch) -> None:
        if n_skipped := batch.rows.filter(~has_required_fields).count():
            log.warning(
                "Skipped %d lines that have no host or no time of collection.",
                n_skipped,
            )
        parsed_df = command_output.parse_memory_snapshots(
            batch.rows, keep=_ENVELOPE_COLUMNS[1:]
        )
        with tracker.news(parsed_df.drop("event_time"), batch.number) as snapshots:
            timestamped_df = snapshots.withColumn("event_time", col("collected_at"))
            batch.publish(_to_messages({"memory_detail": timestamped_df}), topic)

    meminfo_or_invalid_lines = lines.filter(
        (col("tag") == "meminfo") | ~has_required_fields
    )
    return [
        run.each_batch(
            "line_records",
            _to_messages(records_by_type),
            lambda batch: batch.publish(batch.rows, topic),
        ),
        run.each_batch("memory_records", meminfo_or_invalid_lines, publish_snapshots),
    ]


def _to_messages(records_by_type: dict[str, DataFrame]) -> DataFrame:
    typed_records = {
        name: (
            records.withColumn("event_type", lit(name))
            if name in EVENT_TYPES
            else records
        )
        for name, records in records_by_type.items()
    }
    timestamped_df = merge_sources(typed_records).withColumn(
        "event_time", coalesce("event_time", "collected_at")
    )
    return to_raw_messages(timestamped_df.withColumn("record_type", col("origin")))


def count_collected_records(topic: Topic) -> DataFrame:
    """Return the topic's record count and collection time range per host and record type.

    Revisions supersede earlier records, so they are excluded to avoid double counting.
    """
    schema = "agent_ip string, record_type string, collected_at timestamp, revision int"
    record = from_json(col("payload").cast("string"), schema, JSON_OPTIONS)
    return (
        topic.read()
        .select(inline(array(record)))
        .filter(col("revision").isNull())
        .groupBy("agent_ip", "record_type")
        .agg(
            count("*").alias("n_records"),
            F.min("collected_at").alias("first_collected"),
            F.max("collected_at").alias("last_collected"),
        )
    )
