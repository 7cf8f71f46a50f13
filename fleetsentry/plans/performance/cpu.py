"""Rollups of host CPU samples and spike detection against each host's history."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    inline,
    percentile_approx,
    stddev_samp,
    struct,
    when,
)

from fleetsentry.functions.clock import (
    HOUR,
    MINUTE,
    time_bucket_index,
    time_bucket_start,
)
from fleetsentry.functions.rows import all_not_null
from fleetsentry.operators.ordered import SLICE_SECONDS, with_lookback_columns
from fleetsentry.schemas import CORE_CPU_METRICS, HOST_CPU_METRICS

ROLLUP_SECONDS = 5 * MINUTE
HISTORY_SAMPLES = 20

_ROLLUP_FUNCTIONS = {
    "n_readings": count,
    "min_reading": F.min,
    "mean_reading": avg,
    "max_reading": F.max,
}

# Prevents floating-point error in the mean of a constant series from producing false outliers.
_EPSILON = 0.000001


def is_outlier(
    value_col: str, mean_col: str, stddev_col: str, z_threshold: float = 3.0
) -> Column:
    """Check whether the value is more than `z_threshold` standard deviations above the mean."""
    return col(value_col) - (col(mean_col) + z_threshold * col(stddev_col)) > _EPSILON


def cpu_series(samples: DataFrame) -> DataFrame:
    """Deduplicate total CPU readings by host and timestamp, keeping the maximum."""
    return (
        samples.filter(all_not_null("agent_ip", "event_time", "cpu_p"))
        .groupBy("agent_ip", "event_time")
        .agg(F.max("cpu_p").alias("cpu_p"))
    )


def _rollup_aggregates(reading_col: str) -> list[Column]:
    return [
        aggregate(reading_col).alias(name)
        for name, aggregate in _ROLLUP_FUNCTIONS.items()
    ]


def metric_rollup(
    samples: DataFrame, window_seconds: int = ROLLUP_SECONDS
) -> DataFrame:
    """Compute the count, minimum, mean and maximum per host, metric, core and epoch-aligned window.

    Host-level readings have a null core and are aggregated as an extra core. The three metrics are
    aggregated in wide format, and only the results are unpivoted to one row per metric.
    """
    metrics = dict(zip(CORE_CPU_METRICS, HOST_CPU_METRICS, strict=True))
    keys = [
        "agent_ip",
        time_bucket_start("event_time", window_seconds).alias("window_start"),
    ]
    valid_samples = samples.filter(all_not_null("agent_ip", "event_time"))
    cores = valid_samples.select(*keys, inline("cores")).filter(all_not_null("core"))
    hosts = valid_samples.select(
        *keys, *(col(host).alias(core) for core, host in metrics.items())
    )

    def build_summary(core_metric: str, host_metric: str) -> Column:
        name = when(all_not_null("core"), core_metric).otherwise(host_metric)
        return struct(name.alias("metric"), *_rollup_aggregates(core_metric))

    return (
        cores.unionByName(hosts, allowMissingColumns=True)
        .groupBy("agent_ip", "core", "window_start")
        .agg(
            array(*(build_summary(*names) for names in metrics.items())).alias(
                "summaries"
            )
        )
        .select("*", inline("summaries"))
        .filter(col("n_readings") > 0)
        .select("agent_ip", "metric", "core", "window_start", *_ROLLUP_FUNCTIONS)
    )


def rollup_readings(
    readings: DataFrame, window_seconds: int = ROLLUP_SECONDS
) -> DataFrame:
    """Compute the `metric_rollup` aggregates for arbitrary metrics with one `reading` per row."""
    window_start = time_bucket_start("event_time", window_seconds).alias("window_start")
    return (
        readings.filter(all_not_null("agent_ip", "event_time"))
        .groupBy("agent_ip", "metric", "core", window_start)
        .agg(*_rollup_aggregates("reading"))
    )


def cpu_load(
    samples: DataFrame, window_seconds: int = 300, slide_seconds: int = 60
) -> DataFrame:
    """Compute mean and peak CPU per host in sliding windows. Also supports watermarked streams."""
    window = F.window(
        "event_time", f"{window_seconds} seconds", f"{slide_seconds} seconds"
    )
    return (
        samples.filter(all_not_null("agent_ip", "event_time", "cpu_p"))
        .groupBy("agent_ip", window)
        .agg(
            count("*").alias("n_samples"),
            avg("cpu_p").alias("mean_cpu"),
            F.max("cpu_p").alias("max_cpu"),
        )
        .withColumn("window", col("window.start"))
        .withColumnRenamed("window", "window_start")
    )


def cpu_spikes(
    samples: DataFrame,
    lookback: int = HISTORY_SAMPLES,
    min_history: int = 5,
    z_threshold: float = 3.0,
    slice_seconds: int = SLICE_SECONDS,
) -> DataFrame:
    """Find samples that are high outliers relative to the host's previous `lookback` samples."""

    def build_rolling_stats(window: WindowSpec) -> dict[str, Column]:
        lookback_window = window.rowsBetween(-lookback, -1)
        return {
            "n_history": count("cpu_p").over(lookback_window).cast("int"),
            "history_mean": avg("cpu_p").over(lookback_window),
            "history_sd": stddev_samp("cpu_p").over(lookback_window),
        }

    series = cpu_series(samples)
    slice_id = time_bucket_index("event_time", slice_seconds)
    return (
        with_lookback_columns(
            series, ["agent_ip"], "event_time", slice_id, lookback, build_rolling_stats
        )
        .filter(col("n_history") >= min_history)
        .filter(is_outlier("cpu_p", "history_mean", "history_sd", z_threshold))
    )


def approx_cpu_percentiles(samples: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate hourly fleet-wide CPU percentiles with sketches that do not grow with fleet size."""
    percentiles = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
    estimates = percentile_approx(
        "cpu_p", list(percentiles.values()), int(1 / rank_error)
    )
    return (
        samples.filter(all_not_null("event_time", "cpu_p"))
        .groupBy(time_bucket_start("event_time", HOUR).alias("hour_start"))
        .agg(
            count("*").alias("n_samples"),
            F.max("cpu_p").alias("max_cpu"),
            *(estimates[index].alias(name) for index, name in enumerate(percentiles)),
        )
    )
