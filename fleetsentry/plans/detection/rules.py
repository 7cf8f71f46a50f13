"""The four core detection rules. Each takes typed events, as a table or a watermarked stream."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    current_timestamp,
    flatten,
    lit,
    sort_array,
    struct,
    transform,
    when,
    window,
)

from fleetsentry.functions.addresses import WATCHED_PORTS, on_ports, extract_port
from fleetsentry.functions.rows import has_event_type, all_not_null
from fleetsentry.operators.joins import NUM_SALT_BUCKETS
from fleetsentry.operators.temporal import TimeTolerance, TimedFrame, interval_join

BRUTE_FORCE = "BRUTE_FORCE"
PRIV_ESCALATION = "PRIV_ESCALATION"
SUSPICIOUS_PORT = "SUSPICIOUS_PORT"
HIGH_CPU = "HIGH_CPU"

FAILURE_WINDOW_SECONDS = 300
MIN_FAILURES = 5
ESCALATION_TOLERANCE = TimeTolerance(120, include_same=False, include_limit=False)
CPU_THRESHOLD = 50.0

ACCOUNT_KEYS = ("agent_ip", "user_name")
# Salt buckets for an account's logins in the streaming join. Sudo events are replicated to each.
STREAMING_SALT_BUCKETS = 4


def brute_force(
    events: DataFrame,
    window_seconds: int = FAILURE_WINDOW_SECONDS,
    min_failures: int = MIN_FAILURES,
    alert_time: Column | None = None,
) -> DataFrame:
    """Alert on sources with many failed logins across all hosts in one epoch-aligned window.

    Failures are pre-aggregated per user, so a high-volume source needs only one counter per user
    name in the shuffle and in streaming state. The counters are expanded into a list of names only
    when the alert is built.
    """
    attempt_count = col("count").cast("int").alias("tries")
    attempts = when(all_not_null("user_name"), struct("user_name", attempt_count))
    user_names = transform(
        "attempts", lambda user: array_repeat(user["user_name"], user["tries"])
    )
    return (
        events.filter(has_event_type("auth_failure") & all_not_null("event_time"))
        .groupBy(
            window("event_time", f"{window_seconds} seconds"), "source_ip", "user_name"
        )
        .count()
        .groupBy("window", "source_ip")
        .agg(
            F.sum("count").alias("failures"),
            sort_array(collect_list(attempts)).alias("attempts"),
        )
        .filter(col("failures") >= min_failures)
        .select(
            lit(BRUTE_FORCE).alias("alert_type"),
            "source_ip",
            col("window.start").alias("window_start"),
            col("window.end").alias("window_end"),
            "failures",
            flatten(user_names).alias("users_attempted"),
            (current_timestamp() if alert_time is None else alert_time).alias(
                "alert_time"
            ),
        )
    )


def privilege_escalation(
    events: DataFrame,
    sudo_events: DataFrame | None = None,
    seconds: int = ESCALATION_TOLERANCE.seconds,
    busy_hosts: Sequence[str] = (),
    lanes: int = STREAMING_SALT_BUCKETS,
) -> DataFrame:
    """Alert on each pair of a login and a sudo within `seconds` after it, per user and host.

    For streams, pass `sudo_events` separately so that each side has its own watermark. The
    streaming join salts each account into `lanes` buckets, or `NUM_SALT_BUCKETS` for accounts on
    `busy_hosts` such as gateways.
    """
    has_required_cols = all_not_null(*ACCOUNT_KEYS, "event_time")
    logins = events.filter(has_event_type("auth_success") & has_required_cols).select(
        col("event_id").alias("login_id"),
        *ACCOUNT_KEYS,
        "source_ip",
        col("event_time").alias("login_time"),
    )
    sudo_events = events if sudo_events is None else sudo_events
    sudos = sudo_events.filter(
        has_event_type("sudo_command") & has_required_cols
    ).select(
        col("event_id").alias("sudo_id"),
        *ACCOUNT_KEYS,
        "command",
        col("event_time").alias("sudo_time"),
    )
    salt_buckets = when(col("agent_ip").isin(*busy_hosts), NUM_SALT_BUCKETS).otherwise(
        lanes
    )
    join_inputs = TimedFrame(logins, "login_time"), TimedFrame(sudos, "sudo_time")
    pairs = interval_join(
        *join_inputs,
        ACCOUNT_KEYS,
        seconds,
        salt_buckets if events.isStreaming else None,
    )
    return pairs.select(
        lit(PRIV_ESCALATION).alias("alert_type"),
        "login_id",
        "sudo_id",
        *ACCOUNT_KEYS,
        "source_ip",
        "command",
        "login_time",
        "sudo_time",
    )


def is_suspicious_port(ports: Sequence[int] = WATCHED_PORTS) -> Column:
    """Check whether the event is a connection to one of the given ports."""
    return has_event_type("network_connection") & on_ports(col("remote_address"), ports)


def is_high_cpu(threshold: float = CPU_THRESHOLD) -> Column:
    """Check whether the event is a process sample strictly above `threshold` percent CPU."""
    return has_event_type("process") & (col("cpu_p") > threshold)


def suspicious_ports(
    events: DataFrame, ports: Sequence[int] = WATCHED_PORTS
) -> DataFrame:
    """Alert each time a connection to a watched port is observed."""
    return events.filter(is_suspicious_port(ports)).select(
        lit(SUSPICIOUS_PORT).alias("alert_type"),
        "event_id",
        "agent_ip",
        "remote_address",
        extract_port(col("remote_address")).alias("suspicious_port"),
        "event_time",
    )


def high_cpu(events: DataFrame, threshold: float = CPU_THRESHOLD) -> DataFrame:
    """Alert on every process sample above the CPU threshold."""
    return events.filter(is_high_cpu(threshold)).select(
        lit(HIGH_CPU).alias("alert_type"),
        "event_id",
        "agent_ip",
        "command",
        "cpu_p",
        "event_time",
    )


def single_event_alerts(events: DataFrame) -> DataFrame:
    """Return port and CPU alerts in one scan, with the remote address or command as `detail`."""
    is_process = has_event_type("process")
    return events.filter(is_high_cpu() | is_suspicious_port()).select(
        "event_id",
        when(is_process, HIGH_CPU).otherwise(SUSPICIOUS_PORT).alias("alert_type"),
        "event_time",
        "agent_ip",
        when(is_process, col("command"))
        .otherwise(col("remote_address"))
        .alias("detail"),
    )
