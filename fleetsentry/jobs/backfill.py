"""Backfill the date-partitioned alert table by rerunning the four rules on historical events."""

from datetime import UTC, date, datetime, time, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from fleetsentry.functions.clock import utc_date
from fleetsentry.functions.rows import all_not_null
from fleetsentry.plans.detection import rules
from fleetsentry.sources.snapshots import SnapshotTable

# Pairs of (detection rule, alert timestamp column).
_RULES = (
    (rules.brute_force, "window_start"),
    (rules.privilege_escalation, "sudo_time"),
    (rules.suspicious_ports, "event_time"),
    (rules.high_cpu, "event_time"),
)


def open_alert_table(spark: SparkSession, path: str) -> SnapshotTable:
    """Open the alert table, partitioned by `alert_date`."""
    return SnapshotTable(spark, path, partition_by="alert_date")


def backfill_alerts(
    events: DataFrame,
    table: SnapshotTable,
    first_day: date | None = None,
    last_day: date | None = None,
) -> None:
    """Recompute alerts for an inclusive UTC date range, or for all dates by default.

    Overwrites only partitions in the range, atomically, including those that no longer have alerts.
    """
    events = events.filter(all_not_null("event_time"))
    in_range = lit(True)
    if first_day:
        # A sudo just after midnight may follow a login from the previous day.
        lookback = timedelta(seconds=rules.ESCALATION_TOLERANCE.seconds)
        events = events.filter(col("event_time") >= _utc_midnight(first_day) - lookback)
        in_range = col("alert_date") >= first_day
    if last_day:
        events = events.filter(
            col("event_time") < _utc_midnight(last_day + timedelta(days=1))
        )

    def should_overwrite(day: str | None) -> bool:
        if day is None:
            return False
        return (
            (first_day or date.min) <= date.fromisoformat(day) <= (last_day or date.max)
        )

    table.replace(detect_all_alerts(events).filter(in_range), clear=should_overwrite)


def detect_all_alerts(events: DataFrame) -> DataFrame:
    """Union the alerts from all rules, with each rule's columns, `event_time` and `alert_date`."""
    alerts = (
        rule(events).withColumn("event_time", col(time_col))
        for rule, time_col in _RULES
    )
    merged = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), alerts
    )
    return merged.withColumn("alert_date", utc_date("event_time"))


def normalize_alerts_with_lineage(alerts: DataFrame) -> DataFrame:
    """Project alerts from decoded events onto a common schema with their source message IDs."""
    return alerts.select(
        "alert_type",
        "event_time",
        "agent_ip",
        "source_ip",
        coalesce("command", "remote_address").alias("detail"),
        "failures",
        coalesce("sudo_id", "event_id").alias("doc_id"),
        col("login_id").alias("login_doc_id"),
    )


def daily_alert_counts(alerts: DataFrame) -> DataFrame:
    """Count alerts by date and type, with the first and last alert timestamps."""
    return alerts.groupBy("alert_date", "alert_type").agg(
        count("*").alias("n_alerts"),
        F.min("event_time").alias("first_alert"),
        F.max("event_time").alias("last_alert"),
    )


def _utc_midnight(day: date) -> datetime:
    return datetime.combine(day, time(), UTC)
