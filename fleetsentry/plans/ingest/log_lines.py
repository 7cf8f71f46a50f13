"""Parsers for log files: syslog, authentication logs and the agents' JSON lines.

Each parser takes a batch or streaming DataFrame of raw lines, filters it by `tag` and passes the
`keep` columns through to its output.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat,
    get,
    length,
    lit,
    octet_length,
    regexp_extract,
    split,
    struct,
    substr,
    when,
    year,
)

from fleetsentry.functions.clock import DAY, add_seconds, utc_date
from fleetsentry.functions.rows import has_event_type, all_not_null
from fleetsentry.functions.text import null_if_empty, text_after, word_after
from fleetsentry.plans.ingest.decoding import decode_records
from fleetsentry.schemas import ALL_EVENT_FIELDS, EVENT_TYPES

LINE_SOURCE_COLUMNS = ("line_id", "agent_ip")
MAX_LINE_BYTES = 512_000

_SYSLOG_TAGS = ("syslog", "auth")
_MONTHS = [
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
]

# Month, day (which may be padded with a space), time of day and host.
_SYSLOG_HEADER_PATTERN = r"\A[^ ]+ {1,2}(?:[^ ]+ ){3}"
_DAY_AND_TIME_PATTERN = r"\A[0-9]{1,2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def filter_by_tags(lines: DataFrame, *tags: str) -> DataFrame:
    """Filter lines to the given tags and set `event_time` to the collection time."""
    return lines.filter(col("tag").isin(*tags)).withColumn(
        "event_time", col("collected_at")
    )


def drop_long_lines(lines: DataFrame, max_bytes: int = MAX_LINE_BYTES) -> DataFrame:
    """Keep lines of at most `max_bytes`. Longer lines are runaway output, not valid records."""
    return lines.filter(octet_length("line") <= max_bytes)


def syslog_events(
    lines: DataFrame, keep: Sequence[str] = (*LINE_SOURCE_COLUMNS, "tag")
) -> DataFrame:
    """Parse timestamp, host and message from syslog and auth lines, keeping unparseable lines."""
    return _with_syslog_header(
        filter_by_tags(lines, *_SYSLOG_TAGS).filter(all_not_null("line"))
    ).select(
        *keep,
        (col("header") != "").alias("parsed"),
        col("header_time").alias("event_time"),
        "host",
        substr("line", length("header") + 1).alias("message"),
    )


def timed_by_header(lines: DataFrame) -> DataFrame:
    """Replace `collected_at` with the header timestamp on syslog and auth lines that have one.

    Intended for rotated files, whose lines are collected in bulk long after they were written.
    """
    header_time = when(col("tag").isin(*_SYSLOG_TAGS), col("header_time"))
    adjusted = _with_syslog_header(lines).withColumn(
        "collected_at", coalesce(header_time, "collected_at")
    )
    return adjusted.select(lines.columns)


def _with_syslog_header(lines: DataFrame) -> DataFrame:
    """Add the syslog `header` (empty if absent) and the `host` and `header_time` parsed from it."""
    month, day, time_of_day, host = (get("words", index) for index in range(4))
    return (
        lines.withColumn("header", regexp_extract("line", _SYSLOG_HEADER_PATTERN, 0))
        .withColumn("words", split("header", " +"))
        .withColumn(
            "yearless", _yearless_time(month, concat(day, lit(" "), time_of_day))
        )
        .withColumns(
            {"host": host, "header_time": _parse_with_inferred_year(col("yearless"))}
        )
    )


def _yearless_time(month: Column, day_and_time: Column) -> Column:
    """Build a timestamp string without the year, like '-2-3 01:02:03Z', or null if malformed."""
    month_number = array_position(lit(_MONTHS), month)
    text = concat(lit("-"), month_number, lit("-"), day_and_time, lit("Z"))
    return when(day_and_time.rlike(_DAY_AND_TIME_PATTERN) & (month_number > 0), text)


def _parse_with_inferred_year(partial_ts: Column) -> Column:
    """Infer the year syslog omits, taking the latest time at most a day after `collected_at`."""
    collected_year = year(utc_date("collected_at"))
    candidates = (
        concat(collected_year + offset, partial_ts).try_cast("timestamp")
        for offset in (1, 0, -1)
    )
    return coalesce(
        *(when(ts <= add_seconds("collected_at", DAY), ts) for ts in candidates)
    )


def agent_records(
    lines: DataFrame, keep: Sequence[str] = LINE_SOURCE_COLUMNS
) -> DataFrame:
    """Parse each agent log line, JSON or not, into a record. Oversized lines are dropped.

    The host comes from the line's metadata, not from its JSON. Lines without a known event type
    are preserved verbatim in `log`.
    """
    source_cols = [struct(*keep).alias("own"), "collected_at", "line"]
    return decode_records(
        drop_long_lines(filter_by_tags(lines, "agent")), col("line"), source_cols
    ).select(
        "own.*",
        "is_json",
        "event_type",
        coalesce("reported_time", "collected_at").alias("event_time"),
        *ALL_EVENT_FIELDS,
        when(~has_event_type(*EVENT_TYPES).eqNullSafe(True), col("line")).alias("log"),
    )


def json_log_events(lines: DataFrame) -> DataFrame:
    """Parse agent log lines that are JSON objects into events with their host and file path."""
    records = agent_records(lines, (*LINE_SOURCE_COLUMNS, "hostname", "file_path"))
    return records.filter("is_json").drop("is_json", "log")


def _filter_auth_lines(lines: DataFrame, event_type: str) -> DataFrame:
    """Filter auth lines by their first matching type, so user names can't cause double counting."""
    line = col("line")
    matched_type = (
        when(line.contains("Failed password"), "auth_failure")
        .when(line.contains("Accepted password"), "auth_success")
        .when(line.contains("sudo:") & line.contains("COMMAND="), "sudo_command")
    )
    return filter_by_tags(lines, "auth").filter(matched_type == event_type)


def auth_failures(
    lines: DataFrame, keep: Sequence[str] = LINE_SOURCE_COLUMNS
) -> DataFrame:
    """Failed password logins. For an unknown account the user is the name that was tried."""
    user_pattern = "for (invalid user )?([^ ]*)"
    return _filter_auth_lines(lines, "auth_failure").select(
        *keep,
        "event_time",
        null_if_empty(regexp_extract("line", user_pattern, 2)).alias("user_name"),
        (regexp_extract("line", user_pattern, 1) != "").alias("invalid_user"),
        word_after("line", "from ").alias("source_ip"),
        regexp_extract("line", "port ([0-9]+)", 1).try_cast("int").alias("source_port"),
    )


def auth_successes(
    lines: DataFrame, keep: Sequence[str] = LINE_SOURCE_COLUMNS
) -> DataFrame:
    """Accepted password logins. Logins by key are not reported."""
    return _filter_auth_lines(lines, "auth_success").select(
        *keep,
        "event_time",
        word_after("line", "for ").alias("user_name"),
        word_after("line", "from ").alias("source_ip"),
    )


def sudo_commands(
    lines: DataFrame, keep: Sequence[str] = LINE_SOURCE_COLUMNS
) -> DataFrame:
    """Parse the invoking user and full command of each sudo call. Session lines are excluded."""
    return _filter_auth_lines(lines, "sudo_command").select(
        *keep,
        "event_time",
        null_if_empty(regexp_extract("line", "sudo: *([^ ]*)", 1)).alias("user_name"),
        text_after("line", "COMMAND=").alias("command"),
    )


AUTH_PARSERS = {
    "auth_failure": auth_failures,
    "auth_success": auth_successes,
    "sudo_command": sudo_commands,
}
