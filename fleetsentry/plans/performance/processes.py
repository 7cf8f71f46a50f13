"""Per-process CPU usage analysis."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc_nulls_last,
    min_by,
    struct,
    when,
)

from fleetsentry.functions.rows import has_event_type, all_not_null
from fleetsentry.operators.joins import lookup_join
from fleetsentry.operators.lineage import materialize
from fleetsentry.operators.ranking import with_row_number
from fleetsentry.operators.sessions import TwoPhaseAggregate, runs
from fleetsentry.operators.temporal import TimeTolerance, TimedFrame, asof_join
from fleetsentry.plans.detection.rules import CPU_THRESHOLD
from fleetsentry.plans.performance.cpu import cpu_series


def rank_processes(events: DataFrame) -> DataFrame:
    """Rank all processes in each host snapshot by descending CPU usage."""
    snapshot_keys = ["agent_ip", "event_time"]
    processes = events.filter(
        has_event_type("process") & all_not_null(*snapshot_keys)
    ).select("event_id", *snapshot_keys, "pid", "command", "cpu_p")
    order_by = [desc_nulls_last("cpu_p"), asc_nulls_last("pid"), "event_id"]
    return with_row_number(processes, snapshot_keys, order_by, "cpu_rank")


def sustained_high_cpu(
    events: DataFrame,
    threshold: float = CPU_THRESHOLD,
    min_samples: int = 3,
    gap_seconds: int = 15,
) -> DataFrame:
    """Find runs of consecutive samples above the threshold per process, a sign of cryptomining."""
    process_keys = ["agent_ip", "pid"]
    readings = events.filter(
        has_event_type("process") & all_not_null(*process_keys, "event_time", "cpu_p")
    )
    # Most processes have too few high readings, so filter them out to avoid sorting their samples.
    high_counts = (
        readings.filter(col("cpu_p") > threshold).groupBy(process_keys).count()
    )
    candidates = materialize(
        high_counts.filter(col("count") >= min_samples).select(process_keys)
    )
    samples = (
        lookup_join(readings, candidates, process_keys, ["event_id"], "left_semi")
        .groupBy(*process_keys, "event_time")
        .agg(F.max("cpu_p").alias("cpu_p"), F.min("command").alias("command"))
        .withColumn("is_high", col("cpu_p") > threshold)
    )
    measures = {
        "n_samples": TwoPhaseAggregate(count("*"), F.sum),
        "peak_cpu": TwoPhaseAggregate(F.max("cpu_p"), F.max),
        "command": TwoPhaseAggregate(F.min("command"), F.min),
    }
    # Low-CPU samples only end episodes, so null out their commands to shrink the next shuffle.
    pruned = samples.withColumn("command", when(col("is_high"), col("command")))
    return (
        runs(
            pruned,
            process_keys,
            "event_time",
            ["is_high"],
            gap_seconds,
            measures=measures,
        )
        .filter(col("is_high") & (col("n_samples") >= min_samples))
        .select(*process_keys, "first_time", "last_time", *measures)
    )


def busy_host_culprits(
    samples: DataFrame,
    events: DataFrame,
    threshold: float = 80.0,
    tolerance_seconds: int = 30,
) -> DataFrame:
    """As-of join each high host CPU reading to the top process in the host's latest snapshot.

    Snapshots more than `tolerance_seconds` older than the reading are ignored.
    """
    high_readings = cpu_series(samples.filter(col("cpu_p") > threshold))
    process = struct(
        col("event_time").alias("snapshot_time"),
        col("event_id").alias("process_event_id"),
        "pid",
        "command",
        col("cpu_p").alias("process_cpu"),
    )
    joined = asof_join(
        TimedFrame(high_readings),
        TimedFrame(events.filter(has_event_type("process") & all_not_null("cpu_p"))),
        ["agent_ip"],
        TimeTolerance(tolerance_seconds),
        min_by(process, struct(0 - col("cpu_p"), "event_id")),
        "culprit",
    )
    return joined.select(
        "agent_ip", "event_time", col("cpu_p").alias("host_cpu"), "culprit.*"
    )
