"""Aggregate tables for the dashboard's activity panels."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    get,
    grouping_id,
    lit,
    try_divide,
    when,
)

from fleetsentry.functions.clock import HOUR, time_bucket_start, utc_date
from fleetsentry.functions.rows import has_event_type, all_not_null
from fleetsentry.operators.joins import lookup_join
from fleetsentry.operators.ranking import top_n_per_key

# Maps each authentication counter to the event type it counts.
AUTH_COUNTERS = {
    "failures": "auth_failure",
    "logins": "auth_success",
    "sudos": "sudo_command",
}


def dashboard_counts(
    events: DataFrame,
    bucket_seconds: int = HOUR,
    group_cols: Sequence[str] = ("event_type",),
    dimension_col: str = "agent_ip",
    top_n: int = 5,
) -> DataFrame:
    """Return the `top_n` values of `dimension_col` by row count per time bucket and `group_cols`.

    Accepts events or alerts. The output includes `bucket_start`, `rank`, `n_events` and
    `bucket_events`, the total across all values of `dimension_col`.
    """
    group_keys = ["bucket_start", *group_cols]
    counts = (
        events.filter(all_not_null("event_time", *group_cols, dimension_col))
        .groupBy(
            time_bucket_start("event_time", bucket_seconds).alias("bucket_start"),
            *group_cols,
            dimension_col,
        )
        .agg(count("*").alias("n_events"))
    )
    totals = counts.groupBy(group_keys).agg(F.sum("n_events").alias("bucket_events"))
    top_counts = top_n_per_key(
        counts, group_keys, [desc("n_events"), dimension_col], top_n, "rank"
    )
    return top_counts.join(totals, group_keys).select(
        *group_keys, "rank", dimension_col, "n_events", "bucket_events"
    )


def auth_dashboard_totals(events: DataFrame, agents: DataFrame) -> DataFrame:
    """Count failures, logins and sudos by day and OS, with subtotals and a grand total."""
    auth_events = events.filter(
        has_event_type(*AUTH_COUNTERS.values()) & all_not_null("event_time")
    )
    grain = get(lit(["day_os", "day", "os", "total"]), grouping_id().cast("int"))
    return (
        lookup_join(
            auth_events,
            agents.select("agent_ip", "os"),
            ["agent_ip"],
            ["event_id"],
            "left",
        )
        .groupBy(
            utc_date("event_time").alias("event_date"),
            coalesce("os", lit("unknown")).alias("os"),
            when(has_event_type("auth_failure"), col("source_ip")).alias(
                "failing_source"
            ),
        )
        .agg(
            *(
                count_if(has_event_type(event_type)).alias(name)
                for name, event_type in AUTH_COUNTERS.items()
            )
        )
        .cube("event_date", "os")
        .agg(
            grain.alias("grain"),
            *(F.sum(name).alias(name) for name in AUTH_COUNTERS),
            count_distinct("failing_source").alias("failing_sources"),
        )
        .select(
            "grain",
            "event_date",
            "os",
            *AUTH_COUNTERS,
            "failing_sources",
            try_divide("failures", col("failures") + col("logins")).alias(
                "failure_share"
            ),
        )
    )
