"""Parsing, decoding and ingest health queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from fleetsentry.plans.ingest import (
    command_output,
    decoding,
    log_lines,
    timeliness,
    topic_health,
)
from fleetsentry.sources.tables import read_table


def syslog_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the timestamp, host and message of each syslog and authentication line."""
    return log_lines.syslog_events(read_table(spark, data_dir, "raw_lines"))


def json_log_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse events from the agents' JSON logs, selecting the fields used by detection rules."""
    source_cols = ["line_id", "agent_ip", "hostname", "file_path"]
    rule_cols = ["user_name", "source_ip", "command", "remote_address", "pid", "cpu_p"]
    events = log_lines.json_log_events(read_table(spark, data_dir, "raw_lines"))
    return events.select(*source_cols, "event_type", "event_time", *rule_cols)


def auth_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse failed password logins from the authentication logs."""
    return log_lines.auth_failures(read_table(spark, data_dir, "raw_lines"))


def auth_successes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse successful password logins from the authentication logs."""
    return log_lines.auth_successes(read_table(spark, data_dir, "raw_lines"))


def sudo_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse sudo commands from the authentication logs."""
    return log_lines.sudo_commands(read_table(spark, data_dir, "raw_lines"))


def process_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse process samples from raw `ps` output."""
    return command_output.process_snapshots(read_table(spark, data_dir, "raw_lines"))


def network_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse established connections from raw `ss` output."""
    return command_output.network_connections(read_table(spark, data_dir, "raw_lines"))


def listening_ports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse listening sockets from raw `ss` output."""
    return command_output.listening_ports(read_table(spark, data_dir, "raw_lines"))


def disk_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the usage of device-backed file systems from raw `df -h` output."""
    return command_output.disk_usage(read_table(spark, data_dir, "raw_lines"))


def memory_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total, free, available and used memory for each raw memory snapshot."""
    return command_output.memory_usage(read_table(spark, data_dir, "raw_lines"))


def host_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return CPU, memory, disk and interface metrics from the raw topic in long format."""
    return decoding.host_metrics(
        read_table(spark, data_dir, "topic_messages"), once=True
    )


def heartbeat_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated top-level and wrapped heartbeats from the raw topic."""
    messages = read_table(spark, data_dir, "topic_messages")
    return decoding.deduplicate_messages(decoding.heartbeat_events(messages))


def ingest_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly counts of valid and invalid raw topic messages, by failure reason."""
    return topic_health.ingest_quality_report(
        read_table(spark, data_dir, "topic_messages")
    )


def field_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the keys and JSON types on the raw topic and flag type conflicts."""
    return topic_health.field_catalog(read_table(spark, data_dir, "topic_messages"))


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offset ranges of the raw topic that were never consumed."""
    return topic_health.topic_offset_gaps(read_table(spark, data_dir, "topic_messages"))


def late_event_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find late events that streaming rules may have dropped."""
    return timeliness.late_event_audit(read_table(spark, data_dir, "telemetry"))


def host_clock_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each host's delivery delay and whether its clock runs ahead or behind."""
    return timeliness.host_clock_skew(read_table(spark, data_dir, "telemetry"))
