"""Time-based train/test splits, so that models are never evaluated on their training data."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_micros

from fleetsentry.functions.clock import DAY, timestamp_literal, time_bucket_start


def compute_cutoff_time(df: DataFrame, cutoff_fn: Callable[[Column], Column]) -> Column:
    """Apply `cutoff_fn` to the latest `event_time`, returning a literal for predicate pushdown."""
    return timestamp_literal(
        df.agg(unix_micros(cutoff_fn(F.max("event_time")))).first()[0]
    )


def split_at_last_day(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows before its last UTC day and rows on that day."""
    cutoff = compute_cutoff_time(df, lambda latest: time_bucket_start(latest, DAY))
    return df.filter(col("event_time") < cutoff), df.filter(col("event_time") >= cutoff)
