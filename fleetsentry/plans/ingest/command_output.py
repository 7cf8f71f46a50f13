"""Parsers for host snapshots: the output of `ps aux`, `ss` and `df -h`, and /proc/meminfo.

Like the log file parsers, they take raw lines. A missing token or invalid number produces null in
the affected column only.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    get,
    lit,
    regexp_extract,
    size,
    split,
    try_divide,
    try_mod,
    when,
)

from fleetsentry.functions.rows import all_not_null
from fleetsentry.functions.text import (
    decimal_number,
    text_after,
    tokens,
    parse_unsigned_int,
)
from fleetsentry.plans.ingest.log_lines import LINE_SOURCE_COLUMNS, filter_by_tags

# Maps each output column to its /proc/meminfo label.
_MEMORY_LABELS = {
    "mem_total_kb": "MemTotal:",
    "mem_free_kb": "MemFree:",
    "mem_available_kb": "MemAvailable:",
}
MEMORY_COLUMNS = tuple(_MEMORY_LABELS)


def _tokenize_lines(lines: DataFrame, tag: str) -> DataFrame:
    return filter_by_tags(lines, tag).withColumn("tokens", tokens("line"))


def _get_token(position: int) -> Column:
    return get("tokens", position - 1)


def _socket_owner() -> Column:
    """Extract the first quoted name in a complete `users:((...))` group, or an empty string."""
    return regexp_extract(
        text_after("line", "users:(("), r'(?s)\A[^"]*"([^"]*)".*\)\)', 1
    )


def process_snapshots(
    lines: DataFrame, keep: Sequence[str] = LINE_SOURCE_COLUMNS
) -> DataFrame:
    """Parse one sample per process, skipping headers and lines without a second token."""
    second_token = regexp_extract("line", r"\A[ \t]*[^ \t]+[ \t]+([^ \t]+)", 1)
    return (
        _tokenize_lines(lines, "ps")
        .filter(~second_token.isin("", "PID"))
        .select(
            *keep,
            "event_time",
            _get_token(1).alias("user_name"),
            parse_unsigned_int(_get_token(2), "bigint").alias("pid"),
            decimal_number(_get_token(3)).alias("cpu_p"),
            decimal_number(_get_token(4)).alias("mem_p"),
            array_join(F.slice("tokens", 11, size("tokens")), " ").alias("command"),
        )
    )


def network_connections(
    lines: DataFrame, keep: Sequence[str] = LINE_SOURCE_COLUMNS
) -> DataFrame:
    """Parse established connections with their local and remote addresses and owning process."""
    return (
        _tokenize_lines(lines, "ss")
        .filter(col("line").contains("ESTAB"))
        .select(
            *keep,
            "event_time",
            _get_token(1).alias("protocol"),
            _get_token(5).alias("local_address"),
            _get_token(6).alias("remote_address"),
            _socket_owner().alias("process"),
            lit("established").alias("conn_state"),
        )
    )


def listening_ports(
    lines: DataFrame, keep: Sequence[str] = LINE_SOURCE_COLUMNS
) -> DataFrame:
    """Parse listening sockets with their local address and owning process."""
    return (
        _tokenize_lines(lines, "ss")
        .filter(col("line").contains("LISTEN"))
        .select(
            *keep,
            "event_time",
            _get_token(1).alias("protocol"),
            _get_token(5).alias("local_address"),
            _socket_owner().alias("process"),
        )
    )


def disk_usage(
    lines: DataFrame, keep: Sequence[str] = LINE_SOURCE_COLUMNS
) -> DataFrame:
    """Parse the usage of device-backed file systems. Sizes remain strings, such as 5.0G."""
    percent = array_join(split(_get_token(5), "%", 2), "")
    return (
        _tokenize_lines(lines, "df")
        .filter(col("line").startswith("/dev"))
        .select(
            *keep,
            "event_time",
            _get_token(1).alias("filesystem"),
            _get_token(2).alias("disk_size"),
            _get_token(3).alias("disk_used"),
            _get_token(4).alias("disk_available"),
            parse_unsigned_int(percent, "int").alias("use_percent"),
            _get_token(6).alias("mount"),
        )
    )


def memory_usage(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the output of `parse_memory_snapshots` with used-memory columns added."""
    return with_used_memory(parse_memory_snapshots(lines, keep))


def parse_memory_snapshots(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Pivot to one row per host and snapshot, taking the max of each metric and `keep` column."""
    value_kb = parse_unsigned_int(_get_token(2), "bigint")
    memory_aggs = [
        F.max(when(_get_token(1) == label, value_kb)).alias(name)
        for name, label in _MEMORY_LABELS.items()
    ]
    return (
        _tokenize_lines(lines, "meminfo")
        .filter(all_not_null("agent_ip", "event_time") & (col("line") != ""))
        .groupBy("agent_ip", "event_time")
        .agg(*memory_aggs, *(F.max(name).alias(name) for name in keep))
    )


def with_used_memory(snapshots: DataFrame) -> DataFrame:
    """Add `mem_used_kb` and `mem_used_percent`, which is truncated to an integer.

    Used memory is total minus available, so it excludes reclaimable caches.
    """
    scaled_used = col("mem_used_kb").cast("decimal(21,0)") * 100
    total = col("mem_total_kb")
    percent = try_divide(scaled_used - try_mod(scaled_used, total), total).try_cast(
        "bigint"
    )
    usage = snapshots.withColumn("mem_used_kb", total - col("mem_available_kb"))
    return usage.withColumn("mem_used_percent", percent)
