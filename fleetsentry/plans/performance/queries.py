"""CPU, process and disk queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from fleetsentry.plans.ingest.decoding import host_metrics
from fleetsentry.plans.performance import cpu, disks, processes, thresholds
from fleetsentry.sources.tables import read_table


def metric_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate host and per-core CPU metrics in five-minute windows."""
    return cpu.metric_rollup(read_table(spark, data_dir, "cpu_samples"))


def topic_metric_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the raw topic's CPU, memory, disk and interface metrics in five-minute windows."""
    readings = host_metrics(read_table(spark, data_dir, "topic_messages"), once=True)
    return cpu.rollup_readings(readings)


def cpu_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find CPU samples that are high outliers relative to the host's recent history."""
    return cpu.cpu_spikes(read_table(spark, data_dir, "cpu_samples"))


def approx_cpu_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 95th and 99th percentiles of fleet-wide CPU usage per hour."""
    return cpu.approx_cpu_percentiles(read_table(spark, data_dir, "cpu_samples"))


def threshold_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate user-defined alert rules against five-minute means."""
    rules = read_table(spark, data_dir, "alert_rules")
    return thresholds.threshold_alerts(metric_rollup(spark, data_dir), rules)


def threshold_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return breaches of user-defined alert rules with their start, firing and resolution times."""
    samples = read_table(spark, data_dir, "cpu_samples")
    return thresholds.threshold_episodes(
        samples, read_table(spark, data_dir, "alert_rules")
    )


def rank_processes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the processes in each host snapshot by CPU usage."""
    return processes.rank_processes(read_table(spark, data_dir, "telemetry"))


def sustained_high_cpu(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find processes that stay above 50 percent CPU for at least three consecutive samples."""
    return processes.sustained_high_cpu(read_table(spark, data_dir, "telemetry"))


def busy_host_culprits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the process most likely responsible for each host CPU reading above 80 percent."""
    samples = read_table(spark, data_dir, "cpu_samples")
    return processes.busy_host_culprits(
        samples, read_table(spark, data_dir, "telemetry")
    )


def disk_full_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each file system's growth rate and the days until it is full."""
    return disks.disk_full_forecast(read_table(spark, data_dir, "telemetry"))
