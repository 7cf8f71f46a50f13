"""Epoch-based timestamp arithmetic, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    date_from_unix_date,
    floor,
    lit,
    lpad,
    pmod,
    substring,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)

MICROS_PER_SECOND = 1_000_000
MINUTE = 60
HOUR = 3_600
DAY = 86_400

_ISO_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)\z"
)

# Inclusive bounds of the years 1 to 9999, in epoch seconds.
_EPOCH_SECONDS_RANGE = (-62_135_596_800, 253_402_300_799)


def timestamp_literal(micros: int | None) -> Column:
    """Convert epoch microseconds to a timestamp literal suitable for predicate pushdown."""
    return timestamp_micros(lit(micros).cast("bigint"))


def time_bucket_index(time: Column | str, bucket_seconds: int) -> Column:
    """Return the index of the epoch-aligned bucket containing `time`."""
    return floor(unix_seconds(time) / bucket_seconds)


def time_bucket_start(time: Column | str, bucket_seconds: int) -> Column:
    """Return the start of the epoch-aligned bucket containing `time`."""
    return timestamp_seconds(time_bucket_index(time, bucket_seconds) * bucket_seconds)


def utc_date(time: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(time_bucket_index(time, DAY).cast("int"))


def add_seconds(time: Column | str, seconds: Column | int) -> Column:
    """Add an integer number of seconds to `time`."""
    return timestamp_micros(
        unix_micros(time) + lit(seconds).cast("bigint") * MICROS_PER_SECOND
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed microseconds from `start` to `end`."""
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from `start` to `end` in fractional seconds."""
    return micros_between(start, end) / MICROS_PER_SECOND


def format_utc_timestamp(time: Column | str, precision: int) -> Column:
    """Format `time` like 2024-12-31T23:56:58.040Z, truncated to `precision` fractional digits."""
    seconds = pmod(unix_seconds(time), lit(DAY))
    time_parts = (
        floor(seconds / HOUR),
        floor(seconds % HOUR / MINUTE),
        seconds % MINUTE,
    )
    fraction = lpad(
        pmod(unix_micros(time), lit(MICROS_PER_SECOND)).cast("string"), 6, "0"
    )
    return concat(
        utc_date(time).cast("string"),
        lit("T"),
        concat_ws(":", *(lpad(part.cast("string"), 2, "0") for part in time_parts)),
        lit("."),
        substring(fraction, 1, precision),
        lit("Z"),
    )


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with a zone offset, returning null for any other input."""
    return when(text.rlike(_ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert decimal epoch seconds to a timestamp, or null outside the years 1 to 9999."""
    micros = when(
        seconds.between(*_EPOCH_SECONDS_RANGE),
        (seconds * MICROS_PER_SECOND).cast("bigint"),
    )
    return timestamp_micros(micros)


def to_epoch_seconds(time: Column | str) -> Column:
    """Convert a timestamp to epoch seconds, using a decimal to preserve microsecond precision."""
    return (unix_micros(time).cast("decimal(19,0)") / MICROS_PER_SECOND).cast(
        "decimal(19,6)"
    )
