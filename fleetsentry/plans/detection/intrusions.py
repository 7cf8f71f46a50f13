"""Detect successful logins after password guessing, and trace post-compromise activity."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from fleetsentry.functions.rows import has_event_type, all_not_null
from fleetsentry.operators.graphs import earliest_arrivals
from fleetsentry.operators.lineage import materialize
from fleetsentry.operators.temporal import (
    TimeTolerance,
    TimedFrame,
    asof_join,
    count_before,
    prefilter_by_time,
)
from fleetsentry.plans.detection.rules import (
    ACCOUNT_KEYS,
    ESCALATION_TOLERANCE,
    MIN_FAILURES,
    is_suspicious_port,
)

# Lookback for failures before a login, and lookahead for connections after a sudo.
_BRUTE_FORCE_TOLERANCE = TimeTolerance(600, include_same=False)
_CONNECTION_TOLERANCE = TimeTolerance(600, include_same=False)


def _get_logins(events: DataFrame) -> DataFrame:
    valid_logins = events.filter(
        has_event_type("auth_success")
        & all_not_null("agent_ip", "source_ip", "event_time")
    )
    return valid_logins.select(
        "event_id", "agent_ip", "source_ip", "user_name", "event_time"
    )


def detect_break_ins(events: DataFrame, min_failures: int = MIN_FAILURES) -> DataFrame:
    """Find logins shortly after at least `min_failures` failures for the same source and host."""
    with_failure_counts = count_before(
        TimedFrame(_get_logins(events), row_id="event_id"),
        TimedFrame(events.filter(has_event_type("auth_failure"))),
        ["agent_ip", "source_ip"],
        _BRUTE_FORCE_TOLERANCE,
        "prior_failures",
    )
    return with_failure_counts.filter(col("prior_failures") >= min_failures)


def _with_next_step(
    chains: DataFrame,
    time_col: str,
    steps: DataFrame,
    keys: Sequence[str],
    tolerance: TimeTolerance,
    prefix: str,
) -> DataFrame:
    """Add `<prefix>_id` and `<prefix>_time` from the first matching step after `time_col`."""
    timed_chains = TimedFrame(materialize(chains), time_col, "event_id")
    candidates = prefilter_by_time(
        TimedFrame(steps), timed_chains, keys, tolerance.seconds
    )
    first_step = struct(
        F.min("event_id").alias(f"{prefix}_id"),
        F.min("event_time").alias(f"{prefix}_time"),
    )
    joined = asof_join(
        timed_chains, candidates, keys, tolerance, first_step, "step", forward=True
    )
    return joined.select(*chains.columns, "step.*")


def intrusion_chains(events: DataFrame) -> DataFrame:
    """Link each break-in to the user's next sudo and the host's next watched-port connection.

    `stage` is 1 for a login only, 2 if a sudo follows, and 3 if a connection follows the sudo.
    """
    sudos = events.filter(has_event_type("sudo_command"))
    connections = events.filter(is_suspicious_port())
    with_sudo = _with_next_step(
        detect_break_ins(events),
        "event_time",
        sudos,
        ACCOUNT_KEYS,
        ESCALATION_TOLERANCE,
        "sudo",
    )
    with_connection = _with_next_step(
        with_sudo,
        "sudo_time",
        connections,
        ["agent_ip"],
        _CONNECTION_TOLERANCE,
        "connection",
    )
    stage = (
        when(all_not_null("connection_id"), 3)
        .when(all_not_null("sudo_id"), 2)
        .otherwise(1)
    )
    return with_connection.select(
        col("event_id").alias("login_id"),
        "agent_ip",
        "source_ip",
        "user_name",
        col("event_time").alias("login_time"),
        "prior_failures",
        "sudo_id",
        "connection_id",
        stage.alias("stage"),
    )


def lateral_movement(events: DataFrame) -> DataFrame:
    """Find hosts reachable from a break-in through a chain of logins with increasing timestamps."""
    event_cols = (col("event_time").alias("time"), col("event_id").alias("id"))
    seeds = detect_break_ins(events).select(col("agent_ip").alias("node"), *event_cols)
    edges = _get_logins(events).select(
        col("source_ip").alias("source"), col("agent_ip").alias("target"), *event_cols
    )
    return earliest_arrivals(seeds, edges).withColumnsRenamed(
        {
            "node": "agent_ip",
            "time": "reached_at",
            "id": "via_event_id",
            "hops": "min_hops",
        }
    )
