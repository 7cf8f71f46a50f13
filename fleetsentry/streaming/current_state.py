"""Streaming upserts for the agent registry, host state, CPU load and brute-force early warnings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when, window
from pyspark.sql.streaming import StreamingQuery

from fleetsentry.functions.clock import HOUR, time_bucket_index
from fleetsentry.functions.rows import has_event_type, all_not_null
from fleetsentry.plans.detection.rules import FAILURE_WINDOW_SECONDS, MIN_FAILURES
from fleetsentry.plans.fleet.registry import agents_from_calls
from fleetsentry.plans.performance.cpu import cpu_load
from fleetsentry.sources.snapshots import SnapshotTable
from fleetsentry.streaming.runner import StreamRun, apply_with_watermark


def start_agent_registry(
    calls: DataFrame, registry: SnapshotTable, run: StreamRun
) -> StreamingQuery:
    """Upsert agent calls into an initially empty registry. Late calls are never dropped."""
    return run.upsert(
        "agent_registry", agents_from_calls(calls), registry, ["agent_ip"]
    )


def host_state(events: DataFrame) -> DataFrame:
    """Return each host's event count and its latest memory usage and login by event time."""
    has_memory = has_event_type("memory_detail") & all_not_null("mem_used_percent")
    memory = when(has_memory, struct("event_time", "event_id", "mem_used_percent"))
    login = struct("event_time", "event_id", "user_name", "source_ip")
    last_login = F.max(when(has_event_type("auth_success"), login))
    return (
        events.filter(all_not_null("agent_ip", "event_time"))
        .groupBy("agent_ip")
        .agg(
            count("*").alias("n_events"),
            F.max("event_time").alias("last_seen"),
            F.max(memory)["mem_used_percent"].alias("mem_used_percent"),
            last_login["event_time"].alias("login_time"),
            last_login["user_name"].alias("login_user"),
            last_login["source_ip"].alias("login_source"),
        )
    )


def start_host_state(
    events: DataFrame, table: SnapshotTable, run: StreamRun
) -> StreamingQuery:
    """Upsert each host's latest state. Late events never overwrite newer values."""
    return run.upsert("host_state", host_state(events), table, ["agent_ip"])


def open_window_table(spark: SparkSession, path: str) -> SnapshotTable:
    """Open a window table partitioned by `hour`, so a batch rewrites only recent partitions."""
    return SnapshotTable(spark, path, partition_by="hour")


def _with_hour(windows: DataFrame) -> DataFrame:
    return windows.withColumn("hour", time_bucket_index("window_start", HOUR))


def start_cpu_load(
    samples: DataFrame, table: SnapshotTable, run: StreamRun
) -> StreamingQuery:
    """Upsert per-host CPU load over five-minute windows sliding every minute, including open ones."""
    valid_samples = samples.filter(all_not_null("agent_ip", "event_time", "cpu_p"))
    windows = apply_with_watermark(
        cpu_load, valid_samples, result_times=["window_start"]
    )
    return run.upsert(
        "cpu_load", _with_hour(windows), table, ["agent_ip", "window_start"]
    )


def start_early_warnings(
    events: DataFrame, table: SnapshotTable, run: StreamRun
) -> StreamingQuery:
    """Upsert a source IP's failure count as soon as it reaches the brute-force threshold.

    The final alert is emitted only after later failures close the window. That takes at least ten
    minutes, which is too late to block the source.
    """
    failures = events.filter(
        has_event_type("auth_failure") & all_not_null("source_ip", "event_time")
    )
    time_cols = ["window_start", "last_failure"]
    windows = apply_with_watermark(
        _brute_force_windows, failures, result_times=time_cols
    )
    return run.upsert(
        "early_warnings", _with_hour(windows), table, ["source_ip", "window_start"]
    )


def _brute_force_windows(failures: DataFrame) -> DataFrame:
    return (
        failures.groupBy(
            "source_ip", window("event_time", f"{FAILURE_WINDOW_SECONDS} seconds")
        )
        .agg(count("*").alias("failures"), F.max("event_time").alias("last_failure"))
        .filter(col("failures") >= MIN_FAILURES)
        .selectExpr(
            "source_ip", "window.start AS window_start", "failures", "last_failure"
        )
    )
