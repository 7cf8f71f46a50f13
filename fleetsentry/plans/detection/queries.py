"""Run detection rules and analyses against the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from fleetsentry.plans.detection import (
    guessing,
    hunting,
    intrusions,
    logins,
    rules,
    triage,
    tuning,
)
from fleetsentry.sources.tables import read_table


def brute_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sources with five or more failed logins in a five-minute tumbling window."""
    return rules.brute_force(read_table(spark, data_dir, "telemetry"))


def privilege_escalation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sudo calls within two minutes of the user's login on the same host."""
    return rules.privilege_escalation(read_table(spark, data_dir, "telemetry"))


def suspicious_ports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connections to remote administration, file sharing and database ports."""
    return rules.suspicious_ports(read_table(spark, data_dir, "telemetry"))


def high_cpu(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process samples above 50 percent CPU."""
    return rules.high_cpu(read_table(spark, data_dir, "telemetry"))


def sliding_brute_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find episodes of five or more failed logins per source in a five-minute sliding window."""
    return guessing.sliding_brute_force(read_table(spark, data_dir, "telemetry"))


def password_spraying(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sources that try ten or more accounts in an hour, each at most three times."""
    return guessing.password_spraying(read_table(spark, data_dir, "telemetry"))


def distributed_guessing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts attacked from five or more sources in an hour."""
    return guessing.distributed_guessing(read_table(spark, data_dir, "telemetry"))


def attack_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group attacking addresses into campaigns by shared targets."""
    return guessing.attack_campaigns(read_table(spark, data_dir, "telemetry"))


def similar_attackers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of attacking addresses whose user name sets are at least 70 percent similar."""
    return guessing.similar_attackers(read_table(spark, data_dir, "telemetry"))


def intrusion_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely break-ins: password guessing, a login, a sudo, then a watched-port connection."""
    return intrusions.intrusion_chains(read_table(spark, data_dir, "telemetry"))


def lateral_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hosts reachable from a break-in by following logins forward in time."""
    return intrusions.lateral_movement(read_table(spark, data_dir, "telemetry"))


def sudo_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each sudo call to a login and its source address."""
    return logins.sudo_attribution(read_table(spark, data_dir, "telemetry"))


def new_login_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find logins by established users from addresses they have not used before."""
    return logins.new_login_sources(read_table(spark, data_dir, "telemetry"))


def login_chain_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each login back through any jump hosts to its original source address."""
    return logins.login_chain_origins(read_table(spark, data_dir, "telemetry"))


def alert_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each host's alerts into incidents."""
    return triage.alert_incidents(read_table(spark, data_dir, "telemetry"))


def alert_throttling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return at most one notification per host and rule every 30 minutes."""
    return triage.alert_throttling(read_table(spark, data_dir, "telemetry"))


def alert_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five log lines from the same host that are nearest in time to each CPU alert."""
    events = read_table(spark, data_dir, "telemetry")
    return triage.alert_context(events, read_table(spark, data_dir, "syslog_docs"))


def rare_programs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find programs that run on only one or two hosts in the fleet."""
    return hunting.rare_programs(read_table(spark, data_dir, "telemetry"))


def hostile_source_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hosts and accounts that had any contact with an address analysts marked as hostile."""
    events = read_table(spark, data_dir, "telemetry")
    return hunting.hostile_contacts(
        events, read_table(spark, data_dir, "source_verdicts")
    )


def brute_force_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute alert volume, precision and recall of the brute-force rule at several thresholds."""
    events = read_table(spark, data_dir, "telemetry")
    return tuning.brute_force_backtest(
        events, read_table(spark, data_dir, "source_verdicts")
    )
