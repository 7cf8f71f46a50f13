"""Peer-group clustering of hosts and anomaly scoring of their daily activity."""

from itertools import product

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_distinct,
    count_if,
    covar_pop,
    lit,
    log1p,
    stddev_pop,
    when,
)

from fleetsentry.functions.clock import utc_date
from fleetsentry.functions.rows import has_event_type, all_not_null
from fleetsentry.operators.lineage import materialize, materialize_with_metrics
from fleetsentry.plans.fleet.dashboards import AUTH_COUNTERS

_PROFILE_FEATURES = ("mean_cpu", "mean_memory", "log_remotes")
_ACTIVITY_FEATURES = (*AUTH_COUNTERS, "remotes")
_KMEANS_RUNS = 3

# A standard deviation up to this value is floating-point noise, so the feature counts as constant.
_CONSTANT_FEATURE_TOLERANCE = 1e-9

# Added to the diagonal of the covariance matrix to keep it invertible.
_COVARIANCE_REGULARIZATION = 0.000001


def _count_distinct_remotes() -> Column:
    return count_distinct(
        when(has_event_type("network_connection"), col("remote_address"))
    )


def build_host_profiles(events: DataFrame) -> DataFrame:
    """Compute each host's mean process CPU, mean memory usage and log count of distinct remotes.

    Hosts missing either CPU or memory readings are dropped.
    """
    return (
        events.filter(has_event_type("process", "memory_detail", "network_connection"))
        .filter(all_not_null("agent_ip"))
        .groupBy("agent_ip")
        .agg(
            avg(when(has_event_type("process"), col("cpu_p"))).alias("mean_cpu"),
            avg(when(has_event_type("memory_detail"), col("mem_used_percent"))).alias(
                "mean_memory"
            ),
            log1p(_count_distinct_remotes()).alias("log_remotes"),
        )
        .filter(all_not_null("mean_cpu", "mean_memory"))
    )


def host_peer_groups(
    events: DataFrame, n_clusters: int = 6, seed: int = 1
) -> DataFrame:
    """Assign each host profile a `peer_group` using k-means on features scaled to unit variance."""
    profiles, stddevs = materialize_with_metrics(
        build_host_profiles(events),
        **{name: stddev_pop(name) for name in _PROFILE_FEATURES},
    )
    scaled_features = [
        col(name) / stddevs[name]
        for name in _PROFILE_FEATURES
        if (stddevs[name] or 0) > _CONSTANT_FEATURE_TOLERANCE
    ]
    if not scaled_features:
        return profiles.withColumn("peer_group", lit(0))
    features_df = profiles.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    kmeans = KMeans(
        k=n_clusters, initSteps=4, maxIter=100, tol=0.001, predictionCol="peer_group"
    )
    # Poor initialization can leave a cluster empty. A new seed fixes that if hosts differ enough.
    for attempt in range(_KMEANS_RUNS):
        model = kmeans.setSeed(seed + attempt).fit(features_df)
        if np.count_nonzero(model.summary.clusterSizes) == n_clusters:
            break
    return model.transform(features_df).drop("features")


def aggregate_daily_activity(events: DataFrame) -> DataFrame:
    """Count auth failures, logins, sudo calls and distinct remotes per host and UTC day."""
    return (
        events.filter(all_not_null("agent_ip", "event_time"))
        .groupBy("agent_ip", utc_date("event_time").alias("event_date"))
        .agg(
            *(
                count_if(has_event_type(event_type)).alias(name)
                for name, event_type in AUTH_COUNTERS.items()
            ),
            _count_distinct_remotes().alias("remotes"),
        )
    )


def host_anomaly_scores(events: DataFrame) -> DataFrame:
    """Score each host-day by the squared Mahalanobis distance of its log counts from the mean.

    The distance accounts for correlated counts, so many sudo calls without logins score higher
    than high counts of both.
    """
    daily_activity = materialize(aggregate_daily_activity(events))
    log_counts = [log1p(name) for name in _ACTIVITY_FEATURES]
    means, covariances = daily_activity.agg(
        array(*map(avg, log_counts)),
        array(*(covar_pop(a, b) for a, b in product(log_counts, log_counts))),
    ).first()
    if None in means:
        return daily_activity.withColumn("score", lit(None).cast("double"))
    n_features = len(log_counts)
    precision_matrix = np.linalg.inv(
        np.reshape(covariances, (n_features, n_features))
        + _COVARIANCE_REGULARIZATION * np.eye(n_features)
    )
    centered = [
        log_count - mean for log_count, mean in zip(log_counts, means, strict=True)
    ]
    terms = (
        centered[i] * centered[j] * float(weight)
        for (i, j), weight in np.ndenumerate(precision_matrix)
    )
    return daily_activity.withColumn("score", sum(terms))
