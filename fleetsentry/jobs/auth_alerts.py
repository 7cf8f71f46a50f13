"""End-to-end batch job that parses raw authentication logs and writes alerts."""

from pyspark.sql import DataFrame

from fleetsentry.plans.detection.rules import brute_force, privilege_escalation
from fleetsentry.plans.ingest.log_lines import AUTH_PARSERS
from fleetsentry.plans.ingest.records import merge_sources
from fleetsentry.sources.snapshots import SnapshotTable


def parse_auth_events(lines: DataFrame) -> DataFrame:
    """Parse raw log lines into typed auth failure, login and sudo events for the rules."""
    parsed = merge_sources(
        {event_type: parse(lines) for event_type, parse in AUTH_PARSERS.items()}
    )
    return parsed.withColumnsRenamed({"origin": "event_type", "line_id": "event_id"})


def auth_alerts(lines: DataFrame) -> DataFrame:
    """Return brute-force and privilege escalation alerts, each with a start and end time."""
    events = parse_auth_events(lines)
    brute_force_alerts = brute_force(events).withColumnsRenamed(
        {"window_start": "start_time", "window_end": "end_time"}
    )
    escalation_alerts = privilege_escalation(events).withColumnsRenamed(
        {"login_time": "start_time", "sudo_time": "end_time"}
    )
    return brute_force_alerts.unionByName(
        escalation_alerts, allowMissingColumns=True
    ).select(
        "alert_type",
        "agent_ip",
        "user_name",
        "source_ip",
        "command",
        "failures",
        "start_time",
        "end_time",
    )


def write_auth_alerts(lines: DataFrame, path: str) -> DataFrame:
    """Write the alerts as JSON Lines, overwriting any previous output, and read them back."""
    table = SnapshotTable(lines.sparkSession, path, file_format="json")
    table.replace(auth_alerts(lines))
    return table.read()
