"""Time series sessionization: sessions end at an inactivity gap, and runs at a state change."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, lead, max_by, struct, when

from fleetsentry.functions.clock import (
    MICROS_PER_SECOND,
    micros_between,
    time_bucket_index,
)
from fleetsentry.operators.ordered import time_slice


class TwoPhaseAggregate(NamedTuple):
    """A two-phase aggregate: `partial` aggregates subsets of rows, `merge` combines the results."""

    partial: Column
    merge: Callable[[str], Column]


def _partial_aggregates(
    time_col: str, measures: Mapping[str, TwoPhaseAggregate]
) -> list[Column]:
    bounds = [F.min(time_col).alias("first_time"), F.max(time_col).alias("last_time")]
    return bounds + [measure.partial.alias(name) for name, measure in measures.items()]


def _merged(measures: Mapping[str, TwoPhaseAggregate]) -> list[Column]:
    bounds = [
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
    ]
    return bounds + [
        measure.merge(name).alias(name) for name, measure in measures.items()
    ]


def _with_session_number(
    df: DataFrame, name: str, same_session: Column, window: WindowSpec
) -> DataFrame:
    """Add a 1-based session number that increments wherever `same_session` is false or null."""
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    starts = df.withColumn(name, when(same_session, 0).otherwise(1))
    return starts.withColumn(name, F.sum(name).over(running_window))


def merge_spans(
    spans: DataFrame,
    keys: Sequence[str],
    gap_seconds: int,
    measures: Mapping[str, TwoPhaseAggregate] | None = None,
) -> DataFrame:
    """Merge each key's intervals (`first_time`, `last_time`) at most `gap_seconds` apart."""
    window = Window.partitionBy(*keys).orderBy("first_time", "last_time")
    max_prior_end = F.max("last_time").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    within_gap = (
        micros_between(max_prior_end, "first_time") <= gap_seconds * MICROS_PER_SECOND
    )
    starts = spans.withColumn(
        "_start", when(within_gap, None).otherwise(col("first_time"))
    )
    return (
        starts.withColumn("_start", F.max("_start").over(window))
        .groupBy(*keys, "_start")
        .agg(*_merged(measures or {}))
        .drop("_start")
    )


def sessions(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap_seconds: int,
    measures: Mapping[str, TwoPhaseAggregate] | None = None,
) -> DataFrame:
    """Group each key's rows into sessions separated by gaps longer than `gap_seconds`.

    Returns one row per session with the keys, `first_time`, `last_time` and the measures. Rows in
    the same `gap_seconds`-wide time bucket always share a session, so they are pre-aggregated. The
    subsequent window then processes one row per bucket, however many rows the key has.
    """
    spans = df.groupBy(
        *keys, time_bucket_index(time_col, gap_seconds).alias("_period")
    ).agg(*_partial_aggregates(time_col, measures or {}))
    return merge_spans(spans, keys, gap_seconds, measures)


def runs(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    state_cols: Sequence[str],
    gap_seconds: int | None = None,
    tiebreak: Sequence[str] = (),
    measures: Mapping[str, TwoPhaseAggregate] | None = None,
    part: Column | None = None,
) -> DataFrame:
    """Group each key's consecutive rows with equal `state_cols` into runs (gaps and islands).

    A gap longer than `gap_seconds` also ends a run. Returns one row per run with the keys, state
    columns, `first_time`, `last_time`, measures and `next_time`, the timestamp of the next row.

    Partial runs are first computed within each slice. Slices are time slices by default, or values
    of `part`, which must be non-decreasing in the sort order. Only the first and last partial runs
    can cross a slice boundary, so only those are merged in a per-key window.
    """
    measures = measures or {}

    def is_same_run(window: WindowSpec, end_col: str, start_col: str) -> Column:
        same_state = lag(struct(*state_cols)).over(window) == struct(*state_cols)
        if gap_seconds is None:
            return same_state
        gap_micros = micros_between(lag(end_col).over(window), start_col)
        return same_state & (gap_micros <= gap_seconds * MICROS_PER_SECOND)

    slice_window = Window.partitionBy(*keys, "_slice")
    by_time = slice_window.orderBy(time_col, *tiebreak)
    sliced = df.withColumn("_slice", time_slice(time_col) if part is None else part)
    partial_runs = (
        _with_session_number(
            sliced, "_piece", is_same_run(by_time, time_col, time_col), by_time
        )
        .groupBy(*keys, "_slice", "_piece", *state_cols)
        .agg(*_partial_aggregates(time_col, measures))
        .withColumn(
            "next_time", lead("first_time").over(slice_window.orderBy("_piece"))
        )
    )

    is_interior = (col("_piece") > 1) & col("next_time").isNotNull()
    merge_window = Window.partitionBy(*keys, "_scope").orderBy("_slice", "_piece")
    scoped = partial_runs.withColumn(
        "_scope", when(is_interior, col("_slice"))
    ).withColumn(
        "next_time", coalesce("next_time", lead("first_time").over(merge_window))
    )
    extends_previous = (col("_piece") == 1) & is_same_run(
        merge_window, "last_time", "first_time"
    )
    return (
        _with_session_number(scoped, "_run", extends_previous, merge_window)
        .groupBy(*keys, "_scope", "_run", *state_cols)
        .agg(*_merged(measures), max_by("next_time", "_slice").alias("next_time"))
        .drop("_scope", "_run")
    )
