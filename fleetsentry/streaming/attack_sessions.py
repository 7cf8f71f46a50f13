"""Streaming sessionization of failed logins. Each attack is emitted once, when its session ends."""

import operator
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    lit,
    pmod,
    sequence,
    session_window,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from fleetsentry.functions.clock import timestamp_literal, time_bucket_index, utc_date
from fleetsentry.functions.rows import has_event_type, all_not_null
from fleetsentry.operators.joins import lookup_join
from fleetsentry.operators.lineage import cached
from fleetsentry.plans.detection.rules import FAILURE_WINDOW_SECONDS, MIN_FAILURES
from fleetsentry.sources.appends import append_once
from fleetsentry.sources.tables import read_parquet_or_empty, stream_files
from fleetsentry.streaming.runner import MicroBatch, StreamRun, apply_with_watermark

ATTACK_SCHEMA = """
    source_ip string, first_time timestamp, last_time timestamp,
    failures bigint, n_users bigint, n_hosts bigint
"""
_FAILURE_SCHEMA = """
    source_ip string, event_time timestamp, user_name string, agent_ip string,
    event_date date, bucket int
"""
_NUM_BUCKETS = 8


def start_attack_sessions(
    events: DataFrame,
    output_path: str,
    log_path: str,
    run: StreamRun,
    gap_seconds: int = FAILURE_WINDOW_SECONDS,
    min_failures: int = MIN_FAILURES,
) -> list[StreamingQuery]:
    """Append closed per-IP sessions with at least `min_failures` failed logins to `output_path`.

    An attack may try millions of usernames, too many to hold in session state. One query therefore
    writes the failures to `log_path`, and a second streams that log, keeping only the time bounds
    and count per session. When a session closes, its distinct users and hosts are counted from the
    log, which is partitioned by date and source IP hash bucket. Only the buckets of closed sessions
    are read, each from the start of its earliest such session.
    """
    spark = events.sparkSession
    failures = events.filter(
        has_event_type("auth_failure") & all_not_null("source_ip", "event_time")
    )
    partition_cols = {"event_date": utc_date("event_time"), "bucket": _source_bucket()}
    attempts = failures.select("source_ip", "event_time", "user_name", "agent_ip")
    log_entries = attempts.withColumns(partition_cols)
    log_queries = run.upstream(
        run.append("failure_log", log_entries, log_path, list(partition_cols))
    )

    sessionize = partial(
        _sessionize_failures, gap_seconds=gap_seconds, min_failures=min_failures
    )
    log_stream = stream_files(spark, log_path, _FAILURE_SCHEMA)
    closed_sessions = apply_with_watermark(
        sessionize, log_stream, result_times=["first_time", "last_time"]
    )

    def write_attacks(batch: MicroBatch) -> None:
        with cached(batch.rows) as attacks:
            bucket_starts = (
                attacks.groupBy(_source_bucket())
                .agg(unix_micros(F.min("first_time")))
                .collect()
            )
            if bucket_starts:
                log_filter = reduce(
                    operator.or_, (_is_logged_since(*row) for row in bucket_starts)
                )
                recent_failures = read_parquet_or_empty(
                    spark, log_path, _FAILURE_SCHEMA
                ).filter(log_filter)
                append_once(
                    _with_targets(attacks, recent_failures, gap_seconds),
                    output_path,
                    batch.name,
                )

    return [
        *log_queries,
        run.each_batch("attack_sessions", closed_sessions, write_attacks),
    ]


def _sessionize_failures(
    failures: DataFrame, gap_seconds: int, min_failures: int
) -> DataFrame:
    return (
        failures.groupBy(
            "source_ip", session_window("event_time", f"{gap_seconds} seconds")
        )
        .agg(
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
            count("*").alias("failures"),
        )
        .filter(col("failures") >= min_failures)
        .drop("session_window")
    )


def _source_bucket() -> Column:
    return pmod(F.hash("source_ip"), lit(_NUM_BUCKETS))


def _is_logged_since(bucket: int, start_micros: int) -> Column:
    partition_filter = (col("bucket") == bucket) & (
        col("event_date") >= utc_date(timestamp_literal(start_micros))
    )
    return partition_filter & (col("event_time") >= timestamp_literal(start_micros))


def _with_targets(
    attacks: DataFrame, failures: DataFrame, gap_seconds: int
) -> DataFrame:
    """Add the number of distinct users and hosts targeted by each attack.

    A time bucket of `gap_seconds` overlaps at most one session per source IP, so it can be used as
    a join key.
    """
    first_period, last_period = (
        time_bucket_index(time_col, gap_seconds)
        for time_col in ("first_time", "last_time")
    )
    attack_periods = attacks.withColumn(
        "period", explode(sequence(first_period, last_period))
    )
    bucketed_failures = failures.withColumn(
        "period", time_bucket_index("event_time", gap_seconds)
    )
    return (
        lookup_join(
            bucketed_failures, attack_periods, ["source_ip", "period"], failures.columns
        )
        .filter(col("event_time").between(col("first_time"), col("last_time")))
        .groupBy(attacks.columns)
        .agg(
            count_distinct("user_name").alias("n_users"),
            count_distinct("agent_ip").alias("n_hosts"),
        )
    )
