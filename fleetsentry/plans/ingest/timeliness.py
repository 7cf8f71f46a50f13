"""Detect late events and clock skew, both of which distort time-windowed rules."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, floor, struct, when

from fleetsentry.functions.clock import (
    MICROS_PER_SECOND,
    micros_between,
    seconds_between,
)
from fleetsentry.functions.rows import all_not_null
from fleetsentry.operators.ordered import time_slice, with_preceding_aggregates
from fleetsentry.operators.quantiles import exact_percentiles
from fleetsentry.operators.ranking import with_range_buckets

# Watermark delay: how far an event may lag its stream's max event time and still count in rules.
LATENESS_SECONDS = 600


def late_event_audit(
    events: DataFrame, lateness_seconds: int = LATENESS_SECONDS
) -> DataFrame:
    """Find events that lagged their type's max event time by over `lateness_seconds` on arrival."""
    event_cols = ["event_id", "event_type", "agent_ip", "event_time"]
    arrival_order = ["received_at", "event_id"]
    sliced = events.filter(all_not_null("event_type", "event_time")).select(
        *event_cols, "received_at", time_slice("received_at").alias("slice")
    )
    # A bulk load gives many events the same arrival time, so split skewed slices into buckets.
    bucketed = with_range_buckets(sliced, ["event_type", "slice"], arrival_order)
    running_max = {"newest_before": ("max", col("event_time"))}
    lag_seconds = seconds_between("event_time", "newest_before")
    return (
        with_preceding_aggregates(
            bucketed,
            ["event_type"],
            arrival_order,
            struct("slice", "piece"),
            running_max,
        )
        .filter(lag_seconds > lateness_seconds)
        .select(
            *event_cols, "newest_before", floor(lag_seconds).alias("behind_seconds")
        )
    )


def host_clock_skew(
    events: DataFrame,
    tolerance_seconds: int = 30,
    lateness_seconds: int = LATENESS_SECONDS,
) -> DataFrame:
    """Compute each host's exact median and p99 delivery delay, and classify its clock skew.

    Slow deliveries raise the p99, while only clock skew shifts the median.
    """
    delays = events.filter(all_not_null("agent_ip", "event_time")).select(
        "agent_ip", micros_between("event_time", "received_at").alias("delay")
    )
    percentiles = exact_percentiles(
        delays, ["agent_ip"], "delay", MICROS_PER_SECOND, {"p50": 50, "p99": 99}
    )
    counts = delays.groupBy("agent_ip").agg(
        count("*").alias("n_events"),
        count_if(col("delay") > lateness_seconds * MICROS_PER_SECOND).alias(
            "n_over_limit"
        ),
    )
    median = col("p50") / MICROS_PER_SECOND
    clock_status = (
        when(median < -tolerance_seconds, "ahead")
        .when(median > tolerance_seconds, "behind")
        .otherwise("ok")
    )
    return counts.join(percentiles, "agent_ip").select(
        "agent_ip",
        "n_events",
        median.alias("median_delay"),
        (col("p99") / MICROS_PER_SECOND).alias("p99_delay"),
        "n_over_limit",
        clock_status.alias("clock"),
    )
