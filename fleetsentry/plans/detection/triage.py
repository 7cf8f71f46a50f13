"""Alert triage: incident grouping, notification throttling and log context enrichment."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_set,
    expr,
    flatten,
    floor,
    lit,
    posexplode_outer,
    sort_array,
)

from fleetsentry.functions.clock import MICROS_PER_SECOND
from fleetsentry.functions.rows import has_event_type, all_not_null
from fleetsentry.operators.lineage import materialize
from fleetsentry.operators.sessions import TwoPhaseAggregate, sessions
from fleetsentry.operators.temporal import (
    TimedFrame,
    count_before,
    prefilter_by_time,
    nearest_join,
)
from fleetsentry.operators.throttle import throttle
from fleetsentry.plans.detection.rules import (
    ACCOUNT_KEYS,
    ESCALATION_TOLERANCE,
    PRIV_ESCALATION,
    is_high_cpu,
    single_event_alerts,
)


def alert_incidents(events: DataFrame, gap_seconds: int = 600) -> DataFrame:
    """Sessionize each host's CPU, port and escalation alerts into incidents by inactivity gap.

    Escalation alerts are login-sudo pairs. Only their count is needed here, so the logins before
    each sudo are counted instead of joined.
    """
    events = events.filter(all_not_null("agent_ip", "event_time"))
    sudos = events.filter(has_event_type("sudo_command") & all_not_null("user_name"))
    escalations = count_before(
        TimedFrame(sudos.groupBy(*ACCOUNT_KEYS, "event_time").count()),
        TimedFrame(events.filter(has_event_type("auth_success"))),
        ACCOUNT_KEYS,
        ESCALATION_TOLERANCE,
        "logins",
    )
    weighted_escalations = escalations.filter(col("logins") > 0).withColumns(
        {"alert_type": lit(PRIV_ESCALATION), "weight": col("count") * col("logins")}
    )
    alerts = weighted_escalations.unionByName(
        single_event_alerts(events).withColumn("weight", lit(1)),
        allowMissingColumns=True,
    )
    aggregates = {
        "n_alerts": TwoPhaseAggregate(F.sum("weight"), F.sum),
        "alert_types": TwoPhaseAggregate(
            sort_array(collect_set("alert_type")),
            lambda types: sort_array(array_distinct(flatten(collect_set(types)))),
        ),
    }
    incidents = sessions(alerts, ["agent_ip"], "event_time", gap_seconds, aggregates)
    return incidents.withColumnsRenamed(
        {"first_time": "opened_at", "last_time": "closed_at"}
    )


def alert_throttling(events: DataFrame, cooldown_seconds: int = 1800) -> DataFrame:
    """Throttle CPU and port alerts to one notification per host and rule in any cooldown period."""
    alerts = single_event_alerts(events).filter(all_not_null("agent_ip", "event_time"))
    keys = ["agent_ip", "alert_type"]
    return throttle(alerts, keys, "event_time", "event_id", cooldown_seconds).select(
        "event_id", *keys, col("event_time").alias("notified_at"), "n_suppressed"
    )


def alert_context(
    events: DataFrame, docs: DataFrame, tolerance_seconds: int = 300, max_lines: int = 5
) -> DataFrame:
    """Return up to `max_lines` log lines from the same host, nearest in time to each CPU alert.

    An alert with no matching lines produces a single row with `nearness` set to 0.
    """
    cpu_events = events.filter(is_high_cpu()).select(
        "event_id", "agent_ip", "event_time"
    )
    alerts = TimedFrame(materialize(cpu_events), row_id="event_id")
    join_keys = ["agent_ip"]
    logs = TimedFrame(docs.select("doc_id", *join_keys, "event_time", "message"))
    candidates = materialize(
        prefilter_by_time(logs, alerts, join_keys, tolerance_seconds).rows
    )
    nearest = nearest_join(
        alerts,
        TimedFrame(candidates, row_id="doc_id"),
        join_keys,
        tolerance_seconds,
        max_lines,
        "context",
    )
    matches = nearest.select(
        "event_id", *join_keys, posexplode_outer("context").alias("place", "doc")
    )
    # Join the message text last so that only IDs and timestamps are sorted.
    return matches.join(
        candidates.select("doc_id", "message"), expr("doc.id = doc_id"), "left"
    ).select(
        "event_id",
        coalesce(col("place") + 1, lit(0)).alias("nearness"),
        "agent_ip",
        "doc_id",
        floor(col("doc.offset") / MICROS_PER_SECOND).alias("offset_seconds"),
        "message",
    )
