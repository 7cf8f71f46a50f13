"""Daily HLL sketches for estimating distinct login source IPs and users over any date range."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
)

from fleetsentry.functions.clock import utc_date
from fleetsentry.functions.rows import has_event_type, all_not_null
from fleetsentry.sources.snapshots import SnapshotTable

# HyperLogLog with 2 ** 14 registers: at most 16 kB, and a standard error of 0.8 percent.
_HLL_LG_CONFIG_K = 14


def open_summary_table(spark: SparkSession, path: str) -> SnapshotTable:
    """Open the summary table, which has one row per event type and date."""
    return SnapshotTable(spark, path)


def _build_hll_sketch(column: str) -> Column:
    # The sketch ignores empty strings, which are valid here. Add a prefix so they are counted.
    return hll_sketch_agg(concat(lit("="), column), _HLL_LG_CONFIG_K)


def summarize_logins(events: DataFrame, table: SnapshotTable) -> None:
    """Upsert daily login summaries. `events` must contain complete data for each date it covers."""
    summaries = (
        events.filter(
            has_event_type("auth_failure", "auth_success") & all_not_null("event_time")
        )
        .groupBy("event_type", utc_date("event_time").alias("event_date"))
        .agg(
            count("*").alias("n_events"),
            _build_hll_sketch("source_ip").alias("sources"),
            _build_hll_sketch("user_name").alias("users"),
        )
    )
    table.upsert(summaries, ["event_type", "event_date"])


def estimate_distinct_counts(summaries: DataFrame) -> DataFrame:
    """Estimate distinct source IPs and users per event type, by date and overall ('all')."""
    spans = array(col("event_date").cast("string"), lit("all"))
    return (
        summaries.withColumn("span", explode(spans))
        .groupBy("event_type", "span")
        .agg(
            F.sum("n_events").alias("n_events"),
            hll_sketch_estimate(hll_union_agg("sources")).alias("est_sources"),
            hll_sketch_estimate(hll_union_agg("users")).alias("est_users"),
        )
    )
