"""Log pattern extraction and log rate anomaly detection."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    timestamp_seconds,
)

from fleetsentry.functions.clock import HOUR, time_bucket_index
from fleetsentry.functions.rows import all_not_null
from fleetsentry.functions.text import masked


def log_patterns(docs: DataFrame) -> DataFrame:
    """Group messages into patterns by masking every token that contains a digit."""
    return (
        docs.filter(col("message").rlike(r"[^ \t]"))
        .groupBy(masked("message").alias("log_pattern"))
        .agg(
            count("*").alias("n_docs"),
            count_distinct("agent_ip").alias("n_hosts"),
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
            F.min("doc_id").alias("example_doc_id"),
        )
    )


def log_rate_anomalies(
    docs: DataFrame, baseline_hours: int = 24, factor: int = 5, min_docs: int = 20
) -> DataFrame:
    """Find hours in which a host's log count exceeds `factor` times its trailing hourly mean.

    Hours with no logs count as 0. Hours whose baseline window starts before the data are skipped.
    """
    hourly_counts = (
        docs.filter(all_not_null("agent_ip", "event_time"))
        .groupBy("agent_ip", time_bucket_index("event_time", HOUR).alias("hour"))
        .agg(count("*").alias("n_docs"))
    )
    baseline = (
        Window.partitionBy("agent_ip").orderBy("hour").rangeBetween(-baseline_hours, -1)
    )
    return (
        hourly_counts.withColumn(
            "prior_docs", coalesce(F.sum("n_docs").over(baseline), lit(0))
        )
        .filter(
            col("hour") >= hourly_counts.agg(F.min("hour")).scalar() + baseline_hours
        )
        .filter(col("n_docs") >= min_docs)
        .filter(baseline_hours * col("n_docs") > factor * col("prior_docs"))
        .select(
            "agent_ip",
            timestamp_seconds(col("hour") * HOUR).alias("hour_start"),
            "n_docs",
            "prior_docs",
        )
    )
