"""Evaluate rule thresholds against analyst verdicts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, inline, lit, struct, try_divide

from fleetsentry.functions.clock import time_bucket_index
from fleetsentry.functions.rows import has_event_type, all_not_null
from fleetsentry.plans.detection.rules import FAILURE_WINDOW_SECONDS


def get_latest_verdicts(verdicts: DataFrame) -> DataFrame:
    """Return `hostile` and `reviewed_at` from the latest non-null verdict for each source."""
    return (
        verdicts.filter(all_not_null("source_ip", "hostile"))
        .groupBy("source_ip")
        .agg(F.max(struct("reviewed_at", "verdict_id", "hostile")).alias("verdict"))
        .select("source_ip", "verdict.hostile", "verdict.reviewed_at")
    )


def brute_force_backtest(
    events: DataFrame,
    verdicts: DataFrame,
    thresholds: Sequence[int] = (2, 3, 4, 5, 7, 10, 15, 20),
) -> DataFrame:
    """Backtest the brute-force rule at each threshold.

    Returns the alert count, the number of hostile and benign sources flagged, and the precision and
    recall over sources that have a verdict and attempted a login.
    """
    alerts_by_threshold = [
        struct(
            lit(threshold).alias("min_failures"),
            count_if(col("failures") >= threshold).alias("n_alerts"),
        )
        for threshold in thresholds
    ]
    is_flagged = col("n_alerts") > 0
    is_hostile = col("hostile")
    true_positives = count_if(is_flagged & is_hostile)
    false_positives = count_if(is_flagged & ~is_hostile)
    return (
        events.filter(
            has_event_type("auth_failure", "auth_success") & all_not_null("event_time")
        )
        .groupBy("source_ip", time_bucket_index("event_time", FAILURE_WINDOW_SECONDS))
        .agg(count_if(has_event_type("auth_failure")).alias("failures"))
        .groupBy("source_ip")
        .agg(array(*alerts_by_threshold).alias("outcomes"))
        .join(get_latest_verdicts(verdicts), "source_ip", "left")
        .select("hostile", inline("outcomes"))
        .groupBy("min_failures")
        .agg(
            F.sum("n_alerts").alias("n_alerts"),
            true_positives.alias("hostile_flagged"),
            false_positives.alias("benign_flagged"),
            try_divide(true_positives, true_positives + false_positives).alias(
                "precision"
            ),
            try_divide(true_positives, count_if(is_hostile)).alias("recall"),
        )
    )
