"""Fleet-wide CPU usage baselines per program, used instead of a single global threshold."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, stddev_samp

from fleetsentry.functions.rows import has_event_type, all_not_null
from fleetsentry.functions.text import extract_program
from fleetsentry.operators.joins import lookup_join
from fleetsentry.plans.performance.cpu import is_outlier


def get_program_samples(events: DataFrame) -> DataFrame:
    """Return process samples that have a timestamp, a CPU reading and a `program`."""
    samples = events.filter(
        has_event_type("process") & all_not_null("event_time", "cpu_p")
    )
    return samples.filter(col("command").rlike(r"[^ \t]")).select(
        "event_id",
        "agent_ip",
        "event_time",
        extract_program("command").alias("program"),
        "cpu_p",
    )


def learn_baselines(samples: DataFrame, min_samples: int = 30) -> DataFrame:
    """Compute the CPU mean and standard deviation for each program with at least `min_samples`."""
    baselines = samples.groupBy("program").agg(
        count("*").alias("n_baseline"),
        avg("cpu_p").alias("baseline_mean"),
        stddev_samp("cpu_p").alias("baseline_sd"),
    )
    return baselines.filter(col("n_baseline") >= min_samples)


def filter_above_baseline(
    samples: DataFrame, baselines: DataFrame, z_threshold: float = 3.0
) -> DataFrame:
    """Return outliers above their program's baseline. Supports batch and streaming input."""
    return (
        lookup_join(samples, baselines, ["program"], ["event_id"])
        .filter(is_outlier("cpu_p", "baseline_mean", "baseline_sd", z_threshold))
        .select("event_id", "agent_ip", "program", "cpu_p", *baselines.columns[1:])
    )
