"""Temporal joins on equal keys and nearby timestamps.

The as-of, count and nearest joins never generate row pairs. Both sides are reduced to distinct
timestamps, unioned, and sorted per key and time slice; facts near a slice boundary are replicated
to the adjacent slice. All left rows are preserved, and null keys and timestamps never match.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    desc_nulls_first,
    desc_nulls_last,
    explode,
    expr,
    last,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    timestamp_micros,
    transform,
    unix_micros,
    when,
)

from fleetsentry.functions.clock import MICROS_PER_SECOND, time_bucket_index
from fleetsentry.functions.rows import all_not_null
from fleetsentry.operators.joins import compute_salt
from fleetsentry.operators.lineage import materialize
from fleetsentry.operators.ordered import SLICE_SECONDS
from fleetsentry.operators.ranking import top_n_per_key


@dataclass(frozen=True)
class TimeTolerance:
    """The allowed time difference, from 0 to `seconds`, with each bound inclusive or exclusive."""

    seconds: int
    include_same: bool = True
    include_limit: bool = True

    @property
    def nearest(self) -> int:
        """The minimum allowed time difference, in microseconds."""
        return 0 if self.include_same else 1

    @property
    def farthest(self) -> int:
        """The maximum allowed time difference, in microseconds."""
        return self.seconds * MICROS_PER_SECOND - (0 if self.include_limit else 1)


@dataclass(frozen=True)
class TimedFrame:
    """A DataFrame and the name of its timestamp column.

    On the left side of a join, `row_id` names a column that distinguishes rows with the same key
    and timestamp. Omit it if there are no such duplicates, which saves two shuffles.
    """

    rows: DataFrame
    time: str = "event_time"
    row_id: str | None = None


def _with_epoch_micros(side: TimedFrame, keys: Sequence[str]) -> DataFrame:
    return side.rows.filter(all_not_null(*keys, side.time)).withColumn(
        "_at", unix_micros(side.time)
    )


def _evaluate_on_timeline(
    left: TimedFrame,
    facts: DataFrame,
    keys: Sequence[str],
    offset_range: tuple[int, int],
    name: str,
    window_fn: Callable[[WindowSpec], Column],
) -> DataFrame:
    """Evaluate `window_fn` over `facts` (keys, `_at`, `_fact`) and add it to `left` as `name`.

    `offset_range` bounds the timestamps of left rows that can match a fact, in seconds after it.
    """
    slice_seconds = max(SLICE_SECONDS, offset_range[1] - offset_range[0])

    def slice_at(offset: int) -> Column:
        return time_bucket_index(
            timestamp_micros(col("_at") + offset * MICROS_PER_SECOND), slice_seconds
        )

    def evaluate(probe_df: DataFrame) -> DataFrame:
        replicated = facts.withColumn(
            "_slice", explode(sequence(*map(slice_at, offset_range)))
        )
        return (
            probe_df.withColumn("_slice", slice_at(0))
            .unionByName(replicated, allowMissingColumns=True)
            .withColumn(name, window_fn(Window.partitionBy(*keys, "_slice")))
            .filter(col("_fact").isNull())
            .drop("_slice", "_fact")
        )

    left_df = left.rows.withColumn("_at", unix_micros(left.time))
    if left.row_id is None:
        return evaluate(left_df).drop("_at")
    join_keys = [*keys, "_at", "_salt"]
    salted = left_df.withColumn("_salt", compute_salt(left.row_id))
    results = evaluate(
        salted.filter(all_not_null(*keys, left.time)).select(join_keys).distinct()
    )
    return salted.join(results, join_keys, "left").select(*left.rows.columns, name)


def prefilter_by_time(
    large: TimedFrame, small: TimedFrame, keys: Sequence[str], seconds: int
) -> TimedFrame:
    """Keep rows of `large` whose key occurs in `small` in the same or an adjacent time bucket.

    Buckets are `seconds` wide, so a join with that tolerance loses no matches, but most of its
    input is pruned when `small` is sparse.
    """
    bucket = time_bucket_index(small.time, seconds)
    buckets = small.rows.select(
        *keys, explode(sequence(bucket - 1, bucket + 1)).alias("_period")
    )
    bucketed = large.rows.withColumn("_period", time_bucket_index(large.time, seconds))
    filtered = bucketed.join(
        materialize(buckets.distinct()), [*keys, "_period"], "left_semi"
    )
    return replace(large, rows=filtered.drop("_period"))


def asof_join(
    left: TimedFrame,
    right: TimedFrame,
    keys: Sequence[str],
    tolerance: TimeTolerance,
    agg_expr: Column,
    name: str,
    forward: bool = False,
) -> DataFrame:
    """Add `name` from the latest right timestamp before each left row, or the next if `forward`.

    `agg_expr` aggregates the right rows at that timestamp into a single value. The column is null
    if no timestamp is within `tolerance`.
    """
    facts = (
        _with_epoch_micros(right, keys)
        .groupBy(*keys, "_at")
        .agg(agg_expr.alias("value"))
    )
    facts = facts.select(*keys, "_at", struct("_at", "value").alias("_fact"))

    def get_asof_value(window: WindowSpec) -> Column:
        ordered_window = window.orderBy(-col("_at") if forward else col("_at"))
        preceding = ordered_window.rangeBetween(
            Window.unboundedPreceding, -tolerance.nearest
        )
        fact = last("_fact", ignorenulls=True).over(preceding)
        return when(
            F.abs(fact["_at"] - col("_at")) <= tolerance.farthest, fact["value"]
        )

    offset_range = (-tolerance.seconds, 0) if forward else (0, tolerance.seconds)
    return _evaluate_on_timeline(left, facts, keys, offset_range, name, get_asof_value)


def count_before(
    left: TimedFrame,
    right: TimedFrame,
    keys: Sequence[str],
    tolerance: TimeTolerance,
    name: str,
) -> DataFrame:
    """Add `name`, the number of right rows that precede each left row within `tolerance`."""
    facts = (
        _with_epoch_micros(right, keys)
        .groupBy(*keys, "_at")
        .agg(count("*").alias("_fact"))
    )

    def count_in_range(window: WindowSpec) -> Column:
        # Two running totals take linear time, whereas a sliding frame is recomputed for each row.
        def running_total(offset: int) -> Column:
            preceding = window.orderBy("_at").rangeBetween(
                Window.unboundedPreceding, -offset
            )
            return coalesce(F.sum("_fact").over(preceding), lit(0))

        return running_total(tolerance.nearest) - running_total(tolerance.farthest + 1)

    return _evaluate_on_timeline(
        left, facts, keys, (0, tolerance.seconds), name, count_in_range
    )


def nearest_join(
    left: TimedFrame,
    right: TimedFrame,
    keys: Sequence[str],
    seconds: int,
    limit: int,
    name: str,
) -> DataFrame:
    """Add `name`, holding up to `limit` right rows nearest in time and at most `seconds` away.

    The column is an array of (`distance`, `id`, `offset`) structs, sorted by distance and then by
    the right side's `row_id`. Distances and offsets are in microseconds.
    """
    lowest_ids = top_n_per_key(
        _with_epoch_micros(right, keys), [*keys, "_at"], [right.row_id], limit, "_place"
    )
    fact = struct("_at", col(right.row_id).alias("id"))
    facts = lowest_ids.select(*keys, "_at", fact.alias("_fact"))

    def to_match_struct(neighbour: Column) -> Column:
        offset = neighbour["_at"] - col("_at")
        return struct(
            F.abs(offset).alias("distance"),
            neighbour["id"].alias("id"),
            offset.alias("offset"),
        )

    def find_nearest(window: WindowSpec) -> Column:
        # Facts at the row's own timestamp precede it only in ascending order, so they match once.
        ascending = window.orderBy("_at", desc_nulls_last("_fact.id"))
        descending = window.orderBy(desc("_at"), desc_nulls_first("_fact.id"))
        neighbours = [
            expr(f"lag(_fact, {step}) IGNORE NULLS").over(ordered_window)
            for ordered_window in (ascending, descending)
            for step in range(1, limit + 1)
        ]
        candidates = transform(array(*neighbours), to_match_struct)
        matches = F.filter(
            candidates, lambda x: x["distance"] <= seconds * MICROS_PER_SECOND
        )
        return F.slice(sort_array(matches), 1, limit)

    return _evaluate_on_timeline(
        left, facts, keys, (-seconds, seconds), name, find_nearest
    )


def interval_join(
    left: TimedFrame,
    right: TimedFrame,
    keys: Sequence[str],
    seconds: int,
    lanes: Column | None = None,
) -> DataFrame:
    """Join rows on `keys` where `right` follows `left` by more than 0 and less than `seconds`.

    Supports batch DataFrames and watermarked streams. The time bucket is part of the join key, so a
    hot key is distributed across tasks and rows far apart in time are never compared.

    A live stream has only one active time bucket and no adaptive query execution. For that case,
    `lanes` sets the number of salt buckets per key: `left` rows are distributed across them and
    `right` rows are replicated to each.
    """
    bucket = time_bucket_index(left.time, seconds)
    left_df = left.rows.withColumn("_period", explode(array(bucket, bucket + 1)))
    right_df = right.rows.withColumn("_period", time_bucket_index(right.time, seconds))
    extra_keys = ["_period"]
    if lanes is not None:
        left_df = left_df.withColumn("_lane", pmod(F.hash(*left.rows.columns), lanes))
        right_df = right_df.withColumn("_lane", explode(sequence(lit(0), lanes - 1)))
        extra_keys.append("_lane")
    right_aliases = {key: f"_then_{key}" for key in (*keys, *extra_keys)}
    # Spark uses these simple time comparisons to determine when to evict streaming state.
    conditions = [
        *(col(key) == col(alias) for key, alias in right_aliases.items()),
        col(right.time) > col(left.time),
        col(right.time) < col(left.time) + expr(f"INTERVAL {seconds} SECONDS"),
    ]
    pairs = left_df.join(right_df.withColumnsRenamed(right_aliases), conditions)
    return pairs.drop(*extra_keys, *right_aliases.values())
