"""Ordered window computations that avoid sending all rows of a key to a single task.

Each key is split into consecutive buckets, usually time slices. Windows are evaluated within each
bucket, and only a summary is carried forward to later buckets. The bucket expression `part` must be
non-decreasing in the sort order.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lag, lead, least, zeroifnull

from fleetsentry.functions.clock import MINUTE, time_bucket_index

SLICE_SECONDS = 15 * MINUTE

_AGGREGATE_FUNCTIONS = {"sum": F.sum, "min": F.min, "max": F.max}
_MERGE_FUNCTIONS = {
    "sum": lambda a, b: zeroifnull(a) + zeroifnull(b),
    "min": least,
    "max": greatest,
}


def time_slice(time_col: Column | str) -> Column:
    """Return the time bucket index using the default width, `SLICE_SECONDS`."""
    return time_bucket_index(time_col, SLICE_SECONDS)


def with_lookback_columns(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    part: Column,
    lookback: int,
    build_cols: Callable[[WindowSpec], Mapping[str, Column]],
) -> DataFrame:
    """Add the columns from `build_cols(window)`, each reading up to `lookback` prior rows per key.

    Only the first rows of a bucket depend on earlier buckets. They are computed in a second window
    containing just the first and last `lookback` rows of each bucket. `order_by` must be unique
    within a key.
    """
    bucket_window = Window.partitionBy(*keys, "_part").orderBy(order_by)
    key_window = Window.partitionBy(*keys).orderBy(order_by)
    flagged = df.withColumn("_part", part).withColumns(
        {
            "_head": lag("_part", lookback).over(bucket_window).isNull(),
            "_tail": lead("_part", lookback).over(bucket_window).isNull(),
        }
    )
    interior = flagged.withColumns(build_cols(bucket_window)).filter(~col("_head"))
    boundary = flagged.filter(col("_head") | col("_tail")).withColumns(
        build_cols(key_window)
    )
    return interior.unionByName(boundary.filter("_head")).drop(
        "_part", "_head", "_tail"
    )


def with_previous_time(df: DataFrame, keys: Sequence[str], time_col: str) -> DataFrame:
    """Add `previous_time`, the previous timestamp per key. Timestamps must be unique per key."""

    def build_lag(window: WindowSpec) -> dict[str, Column]:
        return {"previous_time": lag(time_col).over(window)}

    return with_lookback_columns(df, keys, time_col, time_slice(time_col), 1, build_lag)


def with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    part: Column,
    measures: Mapping[str, tuple[Literal["sum", "min", "max"], Column]],
    ties: bool = False,
) -> DataFrame:
    """Add a running sum, minimum or maximum per non-null key, excluding the current row.

    With no preceding rows, the sum is 0 and the minimum and maximum are null. `order_by` must be
    unique within a key unless `ties` is set. In that case it must be a single integer column, and
    tied rows are excluded from each other's aggregates.
    """
    bucketed = df.withColumn("_part", part)
    bounds = (Window.unboundedPreceding, -1)
    prior_buckets = Window.partitionBy(*keys).orderBy("_part").rowsBetween(*bounds)
    bucket_window = Window.partitionBy(*keys, "_part").orderBy(*order_by)
    prior_rows = (
        bucket_window.rangeBetween(*bounds)
        if ties
        else bucket_window.rowsBetween(*bounds)
    )

    bucket_aggs, carry_cols, results = [], {}, {}
    for name, (agg_type, value) in measures.items():
        agg_fn = _AGGREGATE_FUNCTIONS[agg_type]
        carry_col = f"_carry_{name}"
        bucket_aggs.append(agg_fn(value).alias(carry_col))
        carry_cols[carry_col] = agg_fn(carry_col).over(prior_buckets)
        results[name] = _MERGE_FUNCTIONS[agg_type](
            col(carry_col), agg_fn(value).over(prior_rows)
        )

    carry_df = (
        bucketed.groupBy(*keys, "_part").agg(*bucket_aggs).withColumns(carry_cols)
    )
    return (
        bucketed.join(carry_df, [*keys, "_part"])
        .withColumns(results)
        .drop("_part", *carry_cols)
    )
