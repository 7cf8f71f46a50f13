"""Detect password guessing that the fixed-window rule misses, and correlate its sources."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, struct

from fleetsentry.functions.clock import HOUR, time_bucket_start
from fleetsentry.functions.rows import has_event_type, all_not_null
from fleetsentry.operators.graphs import connected_components
from fleetsentry.operators.joins import salted_join
from fleetsentry.operators.lineage import materialize
from fleetsentry.operators.sessions import TwoPhaseAggregate, sessions
from fleetsentry.operators.set_similarity import find_similar_sets
from fleetsentry.operators.temporal import TimeTolerance, TimedFrame, count_before
from fleetsentry.plans.detection.rules import (
    ACCOUNT_KEYS,
    FAILURE_WINDOW_SECONDS,
    MIN_FAILURES,
)

_TARGET_KEYS = (*ACCOUNT_KEYS, "hour_start")


def _get_failed_logins(events: DataFrame, *required_cols: str) -> DataFrame:
    """Return failed logins with non-null source, time and `required_cols`, adding `hour_start`."""
    failures = events.filter(
        has_event_type("auth_failure")
        & all_not_null("source_ip", "event_time", *required_cols)
    )
    return failures.withColumn("hour_start", time_bucket_start("event_time", HOUR))


def sliding_brute_force(
    events: DataFrame,
    window_seconds: int = FAILURE_WINDOW_SECONDS,
    min_failures: int = MIN_FAILURES,
) -> DataFrame:
    """Find episodes in which a source has at least `min_failures` failures in a sliding window.

    `pressure` is the failure count in the trailing window ending at each failure. Failures that
    reach the threshold are triggers, and triggers at most `window_seconds` apart form one episode.
    """
    failures = _get_failed_logins(events)
    counts_by_time = failures.groupBy("source_ip", "event_time").count()
    tolerance = TimeTolerance(window_seconds, include_limit=False)
    rolling_counts = count_before(
        TimedFrame(counts_by_time),
        TimedFrame(failures),
        ["source_ip"],
        tolerance,
        "pressure",
    )
    aggregates = {
        "n_triggers": TwoPhaseAggregate(F.sum("count"), F.sum),
        "peak_pressure": TwoPhaseAggregate(F.max("pressure"), F.max),
    }
    triggers = rolling_counts.filter(col("pressure") >= min_failures)
    episodes = sessions(
        triggers, ["source_ip"], "event_time", window_seconds, aggregates
    )
    return episodes.withColumnsRenamed(
        {"first_time": "first_trigger", "last_time": "last_trigger"}
    )


def password_spraying(
    events: DataFrame, min_users: int = 10, max_per_user: int = 3
) -> DataFrame:
    """Find hours in which a source tries many accounts while staying below the lockout limit."""
    failures = _get_failed_logins(events, "user_name")
    group_keys = ["source_ip", "hour_start"]
    sprays = (
        failures.groupBy(*group_keys, "user_name")
        .count()
        .groupBy(group_keys)
        .agg(
            count("*").alias("n_users"),
            F.sum("count").alias("failures"),
            F.max("count").alias("max_per_user"),
        )
        .filter((col("n_users") >= min_users) & (col("max_per_user") <= max_per_user))
    )
    host_counts = failures.groupBy(group_keys).agg(
        count_distinct("agent_ip").alias("n_hosts")
    )
    return sprays.join(host_counts, group_keys)


def distributed_guessing(events: DataFrame, min_sources: int = 5) -> DataFrame:
    """Find hours in which many sources attack one account on one host, and report the top source."""
    top_source = F.min(struct(-col("count"), "source_ip"))
    return (
        _get_failed_logins(events, *ACCOUNT_KEYS)
        .groupBy(*_TARGET_KEYS, "source_ip")
        .count()
        .groupBy(*_TARGET_KEYS)
        .agg(
            count("*").alias("n_sources"),
            F.sum("count").alias("failures"),
            top_source["source_ip"].alias("top_source"),
            F.max("count").alias("top_failures"),
        )
        .filter(col("n_sources") >= min_sources)
    )


def attack_campaigns(events: DataFrame) -> DataFrame:
    """Transitively group sources that attack the same account in the same hour into campaigns.

    Each target's sources are linked to its minimum source IP rather than pairwise. This yields the
    same connected components with one edge per source, even for heavily attacked targets.
    """
    attacks = materialize(
        _get_failed_logins(events, *ACCOUNT_KEYS)
        .groupBy(*_TARGET_KEYS, "source_ip")
        .count()
    )
    shared_targets = (
        attacks.groupBy(*_TARGET_KEYS)
        .agg(F.min("source_ip").alias("target"), count("*").alias("n_sources"))
        .filter(col("n_sources") > 1)
    )
    edges = salted_join(attacks, shared_targets, _TARGET_KEYS, ["source_ip"])
    components = connected_components(
        edges.select(col("source_ip").alias("source"), "target")
    )
    members = (
        attacks.groupBy("source_ip")
        .agg(F.sum("count").alias("failures"))
        .join(components.toDF("source_ip", "campaign"), "source_ip", "left")
        .withColumn("campaign", coalesce("campaign", "source_ip"))
    )
    totals = members.groupBy("campaign").agg(
        count("*").alias("n_sources"), F.sum("failures").alias("campaign_failures")
    )
    return salted_join(members, totals, ["campaign"], ["source_ip"]).select(
        "source_ip", "campaign", "n_sources", "campaign_failures"
    )


def similar_attackers(
    events: DataFrame, min_percent: int = 70, min_names: int = 10
) -> DataFrame:
    """Find pairs of sources that try nearly the same user names, which suggests a shared tool."""
    attempted_names = events.filter(
        has_event_type("auth_failure") & all_not_null("source_ip", "user_name")
    ).select(col("source_ip").alias("set_id"), col("user_name").alias("item"))
    pairs = find_similar_sets(attempted_names, min_percent, min_names)
    return pairs.withColumnsRenamed({"set_a": "source_a", "set_b": "source_b"})
