"""Inventory, availability and dashboard queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from fleetsentry.plans.fleet import availability, dashboards, registry
from fleetsentry.sources.tables import read_table


def list_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the agent inventory formatted for display."""
    return registry.list_agents(read_table(spark, data_dir, "agents"))


def enrich_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each event with its host's registry attributes."""
    events = read_table(spark, data_dir, "telemetry")
    base_events = events.select("event_id", "event_type", "event_time", "agent_ip")
    return registry.enrich_events(base_events, read_table(spark, data_dir, "agents"))


def agent_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the online status of each registered agent."""
    agents = read_table(spark, data_dir, "agents")
    return availability.agent_status(agents, read_table(spark, data_dir, "agent_calls"))


def fleet_online_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count online agents at ten-second intervals."""
    return availability.fleet_online_timeline(
        read_table(spark, data_dir, "agent_calls")
    )


def collector_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify unregistered hosts that send events and hosts with inactive collectors."""
    events = read_table(spark, data_dir, "telemetry")
    return availability.collector_coverage(
        events, read_table(spark, data_dir, "agents")
    )


def dashboard_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five hosts by event count per hour and event type."""
    counts = dashboards.dashboard_counts(read_table(spark, data_dir, "telemetry"))
    return counts.withColumnsRenamed(
        {"bucket_start": "hour_start", "rank": "host_rank"}
    )


def auth_dashboard_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate login activity by day and operating system, with subtotals."""
    events = read_table(spark, data_dir, "telemetry")
    return dashboards.auth_dashboard_totals(
        events, read_table(spark, data_dir, "agents")
    )
