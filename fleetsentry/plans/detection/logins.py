"""Login source analysis: sudo attribution, jump host tracing and new source detection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, unix_micros

from fleetsentry.functions.clock import DAY, HOUR, seconds_between
from fleetsentry.functions.rows import has_event_type, all_not_null
from fleetsentry.operators.graphs import resolve_roots
from fleetsentry.operators.ordered import time_slice, with_preceding_aggregates
from fleetsentry.operators.temporal import TimeTolerance, TimedFrame, asof_join
from fleetsentry.plans.detection.rules import ACCOUNT_KEYS

# Logouts are not logged, so assume that a login session lasts this long.
LOGIN_LOOKBACK_SECONDS = 12 * HOUR


def sudo_attribution(
    events: DataFrame, lookback_seconds: int = LOGIN_LOOKBACK_SECONDS
) -> DataFrame:
    """Join each sudo to the user's most recent login on that host, if any."""
    sudos = events.filter(has_event_type("sudo_command")).select(
        col("event_id").alias("sudo_id"),
        *ACCOUNT_KEYS,
        "command",
        col("event_time").alias("sudo_time"),
    )
    login = struct(
        col("event_id").alias("login_id"),
        col("event_time").alias("login_time"),
        "source_ip",
    )
    attributed = asof_join(
        TimedFrame(sudos, "sudo_time", "sudo_id"),
        TimedFrame(events.filter(has_event_type("auth_success"))),
        ACCOUNT_KEYS,
        TimeTolerance(lookback_seconds),
        F.max(login),
        "login",
    )
    return attributed.select(*sudos.columns, "login.*")


def new_login_sources(events: DataFrame, min_history_seconds: int = DAY) -> DataFrame:
    """Find first logins from an address by users with at least `min_history_seconds` of history."""
    first_login = struct(col("event_time").alias("first_time"), "event_id", "agent_ip")
    first_logins = (
        events.filter(
            has_event_type("auth_success")
            & all_not_null("user_name", "source_ip", "event_time")
        )
        .groupBy("user_name", "source_ip")
        .agg(F.min(first_login).alias("first"))
        .select(
            "user_name",
            "source_ip",
            "first.event_id",
            "first.first_time",
            "first.agent_ip",
        )
    )
    history = with_preceding_aggregates(
        first_logins,
        ["user_name"],
        [unix_micros("first_time")],
        time_slice("first_time"),
        {"known_sources": ("sum", lit(1)), "known_since": ("min", col("first_time"))},
        ties=True,
    )
    is_established = seconds_between("known_since", "first_time") >= min_history_seconds
    return history.filter(is_established).select(*first_logins.columns, "known_sources")


def login_chain_origins(
    events: DataFrame, lookback_seconds: int = LOGIN_LOOKBACK_SECONDS
) -> DataFrame:
    """Trace each login back through jump hosts to the user's originating login.

    A login's parent is the same user's most recent earlier login on its source host.
    """
    logins = events.filter(
        has_event_type("auth_success")
        & all_not_null(*ACCOUNT_KEYS, "source_ip", "event_time")
    ).select(struct("event_id", "source_ip").alias("node"), *ACCOUNT_KEYS, "event_time")
    with_parents = asof_join(
        TimedFrame(
            logins.withColumn("jump_host", col("node.source_ip")), row_id="node"
        ),
        TimedFrame(logins.withColumn("jump_host", col("agent_ip"))),
        ["jump_host", "user_name"],
        TimeTolerance(lookback_seconds, include_same=False),
        F.max("node"),
        "parent",
    )
    return resolve_roots(with_parents.select("node", "parent", *ACCOUNT_KEYS)).select(
        "node.event_id",
        *ACCOUNT_KEYS,
        col("root.event_id").alias("origin_event_id"),
        col("root.source_ip").alias("origin_source"),
        "hops",
    )
