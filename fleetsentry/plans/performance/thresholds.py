"""Evaluation of user-defined alert rules stored in a table. Invalid rules never fire."""

import operator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    greatest,
    inline_outer,
    lag,
    lead,
    lit,
    struct,
    when,
)

from fleetsentry.functions.clock import seconds_between, add_seconds
from fleetsentry.functions.rows import all_not_null
from fleetsentry.operators.joins import lookup_join
from fleetsentry.operators.lineage import materialize
from fleetsentry.operators.ordered import time_slice
from fleetsentry.operators.sessions import TwoPhaseAggregate, runs
from fleetsentry.operators.temporal import TimeTolerance, TimedFrame, asof_join
from fleetsentry.schemas import HOST_CPU_METRICS

_COMPARATORS = {
    ">": operator.gt,
    ">=": operator.ge,
    "<": operator.lt,
    "<=": operator.le,
}
_SAMPLE_KEYS = ("agent_ip", "event_time")

# Approximate row count that makes a (host, timestamp) key hot, and the fraction sampled to find it.
_HOT_KEY_ROWS = 50_000
_HOT_KEY_SAMPLE_FRACTION = 0.001


def _filter_valid_rules(rules: DataFrame) -> DataFrame:
    return rules.filter(
        all_not_null("metric", "threshold") & col("comparator").isin(*_COMPARATORS)
    )


def _breaches_threshold(reading_col: str) -> Column:
    comparisons = (
        when(col("comparator") == symbol, compare(col(reading_col), col("threshold")))
        for symbol, compare in _COMPARATORS.items()
    )
    return coalesce(*comparisons)


def threshold_alerts(rollups: DataFrame, rules: DataFrame) -> DataFrame:
    """Return one alert per rule and rollup window whose mean breaches the rule's threshold."""
    return (
        lookup_join(
            rollups,
            _filter_valid_rules(rules),
            ["metric"],
            ["agent_ip", "window_start"],
        )
        .filter(_breaches_threshold("mean_reading"))
        .select(
            "rule_id",
            "rule_name",
            "agent_ip",
            "metric",
            "core",
            "window_start",
            "mean_reading",
            "threshold",
        )
    )


def threshold_episodes(
    samples: DataFrame, rules: DataFrame, gap_seconds: int = 30
) -> DataFrame:
    """Find breaches of host-level rules that last at least the rule's `hold_seconds`.

    A breach starts as pending, fires at the first sample once the hold has elapsed, and resolves at
    the next non-breaching sample. If samples stop for over `gap_seconds`, it ends unresolved.
    """
    valid_rules = _filter_valid_rules(rules).withColumn(
        "hold", greatest("hold_seconds", lit(0))
    )
    evaluated = _evaluate_rules(samples, valid_rules, gap_seconds)
    evaluated = materialize(_drop_short_breaches(evaluated, gap_seconds))
    keys = ["rule_id", "agent_ip"]
    measures = {"n_samples": TwoPhaseAggregate(count("*"), F.sum)}
    sustained_breaches = (
        runs(
            evaluated,
            keys,
            "event_time",
            ["breached", "hold"],
            gap_seconds,
            measures=measures,
        )
        .withColumn("due", add_seconds("first_time", col("hold")))
        .filter(col("breached") & (col("due") <= col("last_time")))
    )
    fired = asof_join(
        TimedFrame(sustained_breaches, "due"),
        TimedFrame(evaluated.filter("may_fire")),
        keys,
        TimeTolerance(gap_seconds),
        F.min("event_time"),
        "fired_at",
        forward=True,
    )
    is_resolved = seconds_between("last_time", "next_time") <= gap_seconds
    return fired.select(
        *keys,
        col("first_time").alias("started_at"),
        "fired_at",
        col("last_time").alias("last_at"),
        when(is_resolved, col("next_time")).alias("resolved_at"),
        "n_samples",
    )


def _crosses_slice_boundary(time_col: str, offset_seconds: int) -> Column:
    return time_slice(add_seconds(time_col, offset_seconds)) != col("slice")


def _preaggregate_hot_keys(samples: DataFrame) -> DataFrame:
    """Pre-aggregate most rows of each hot key into one row to avoid skew in the shuffle.

    A row is dropped only if none of its readings exceeds the pre-aggregated row's, so sampling
    never changes a maximum.
    """
    max_readings = struct(*(F.max(name).alias(name) for name in HOST_CPU_METRICS))
    hot_keys = materialize(
        samples.sample(_HOT_KEY_SAMPLE_FRACTION, seed=0)
        .groupBy(*_SAMPLE_KEYS)
        .agg(count("*").alias("n_probed"), max_readings.alias("flood"))
        .filter(col("n_probed") >= _HOT_KEY_ROWS * _HOT_KEY_SAMPLE_FRACTION)
    )
    new_max = struct(
        *(greatest(name, f"flood.{name}").alias(name) for name in HOST_CPU_METRICS)
    )
    return (
        lookup_join(samples, hot_keys, _SAMPLE_KEYS, HOST_CPU_METRICS, "left")
        .filter(col("flood").isNull() | (new_max != col("flood")))
        .select(*_SAMPLE_KEYS, *HOST_CPU_METRICS)
        .unionByName(hot_keys.select(*_SAMPLE_KEYS, "flood.*"))
    )


def _build_sliced_series(samples: DataFrame) -> DataFrame:
    """Return the maximum readings per host and timestamp, partitioned by host and `slice`.

    Uses a window instead of an aggregate so that the next window can reuse its shuffle and sort.
    """
    # Pin the partition count, or AQE would coalesce by size before the rules join multiplies rows.
    num_partitions = int(samples.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    window = Window.partitionBy("agent_ip", "slice").orderBy("event_time")
    same_time_window = window.rangeBetween(Window.currentRow, Window.currentRow)
    max_readings = {
        name: F.max(name).over(same_time_window) for name in HOST_CPU_METRICS
    }
    is_duplicate = lag("event_time").over(window).eqNullSafe(col("event_time"))
    return (
        _preaggregate_hot_keys(samples.filter(all_not_null(*_SAMPLE_KEYS)))
        .withColumn("slice", time_slice("event_time"))
        .repartition(num_partitions, "agent_ip", "slice")
        .withColumns(max_readings | {"repeats": is_duplicate})
        .filter(~col("repeats"))
        .drop("repeats")
    )


def _evaluate_rules(
    samples: DataFrame, rules: DataFrame, gap_seconds: int
) -> DataFrame:
    """Return the samples that breach each rule and those that may end a breach.

    Most samples neither breach a rule nor follow a breach, so they are dropped to avoid shuffling
    them once per rule. A slice's first sample is kept if an earlier slice is within `gap_seconds`.
    """
    window = Window.partitionBy("agent_ip", "slice").orderBy("event_time")
    readings = [
        struct(
            lit(metric).alias("metric"),
            col(metric).alias("reading"),
            expr(f"lag({metric}) IGNORE NULLS").over(window).alias("previous"),
        )
        for metric in HOST_CPU_METRICS
    ]
    series = (
        _build_sliced_series(samples)
        .withColumn("readings", array(*readings))
        .select("agent_ip", "slice", "event_time", inline_outer("readings"))
        .filter(all_not_null("reading"))
    )
    is_slice_start = col("previous").isNull() & _crosses_slice_boundary(
        "event_time", -gap_seconds
    )
    return (
        lookup_join(series, rules, ["metric"], ["agent_ip", "event_time"])
        .withColumn("breached", _breaches_threshold("reading"))
        .filter(col("breached") | is_slice_start | _breaches_threshold("previous"))
        .select("rule_id", "hold", "agent_ip", "slice", "event_time", "breached")
    )


def _drop_short_breaches(evaluated: DataFrame, gap_seconds: int) -> DataFrame:
    """Drop breaches shorter than their hold period and flag candidate firing samples as `may_fire`.

    Slices are processed independently to avoid a shuffle. A breach within `gap_seconds` of a slice
    boundary may extend into the adjacent slice, so it is kept. The sample that ends a breach is
    kept or dropped along with it.
    """
    window = Window.partitionBy("rule_id", "agent_ip", "slice").orderBy("event_time")
    time = col("event_time")
    breached = col("breached")
    prev_time = lag(time).over(window)
    next_time = lead(time).over(window)
    follows_breach = lag(breached).over(window) & (
        seconds_between(prev_time, time) <= gap_seconds
    )
    precedes_breach = lead(breached).over(window) & (
        seconds_between(time, next_time) <= gap_seconds
    )
    bounds = {
        "before": prev_time,
        "since": when(follows_breach, None).otherwise(time),
        "until": when(~breached, prev_time).when(precedes_breach, None).otherwise(time),
    }
    filled_bounds = {
        "since": coalesce("since", expr("lag(since) IGNORE NULLS").over(window)),
        "until": coalesce("until", expr("lead(until) IGNORE NULLS").over(window)),
    }
    hold_end = add_seconds("since", col("hold"))
    open_start = _crosses_slice_boundary("since", -gap_seconds)
    open_end = _crosses_slice_boundary("until", gap_seconds)
    was_pending = col("before").isNull() | (col("before") < hold_end)
    return (
        evaluated.withColumns(bounds)
        .withColumns(filled_bounds)
        .filter(open_start | open_end | (col("until") >= hold_end))
        .withColumn(
            "may_fire", breached & was_pending & (open_start | (time >= hold_end))
        )
        .select("rule_id", "hold", "agent_ip", "event_time", "breached", "may_fire")
    )
