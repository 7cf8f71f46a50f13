"""Disk capacity forecasting."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    regr_slope,
    try_divide,
    unix_micros,
    when,
)

from fleetsentry.functions.clock import DAY, MICROS_PER_SECOND, seconds_between
from fleetsentry.functions.rows import has_event_type, all_not_null

# Slope cutoffs in percent per day: the numerical noise floor and the minimum needed to forecast.
_GROWTH_EPSILON = 0.000001
_MIN_GROWTH = 0.01
_FULL_PERCENT = 99.999


def disk_full_forecast(
    events: DataFrame, min_points: int = 5, min_span_seconds: int = DAY
) -> DataFrame:
    """Fit a linear regression to each file system's usage and extrapolate to 100 percent."""
    disk_keys = ["agent_ip", "mount"]
    epoch_days = unix_micros("event_time") / (DAY * MICROS_PER_SECOND)
    slope = col("slope")
    fitted = col("mean_percent") + slope * col("days_past_mean")
    days_left = when(fitted >= _FULL_PERCENT, 0.0).otherwise(
        try_divide(100 - fitted, slope)
    )
    return (
        events.filter(
            has_event_type("disk_usage")
            & all_not_null(*disk_keys, "event_time", "use_percent")
        )
        .groupBy(*disk_keys, "event_time")
        .agg(F.max("use_percent").alias("percent"))
        .groupBy(disk_keys)
        .agg(
            count("*").alias("n_points"),
            seconds_between(F.min("event_time"), F.max("event_time")).alias("span"),
            regr_slope("percent", epoch_days).alias("slope"),
            avg("percent").alias("mean_percent"),
            (F.max(epoch_days) - avg(epoch_days)).alias("days_past_mean"),
        )
        .filter((col("n_points") >= min_points) & (col("span") >= min_span_seconds))
        .select(
            *disk_keys,
            "n_points",
            when(F.abs(slope) < _GROWTH_EPSILON, 0.0)
            .otherwise(slope)
            .alias("growth_per_day"),
            fitted.alias("fitted_percent"),
            when(slope >= _MIN_GROWTH, days_left).alias("days_to_full"),
        )
    )
