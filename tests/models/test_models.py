"""Test model outputs on held-out rows or against NumPy reference computations."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from fleetsentry.models import cpu_forecast, host_behaviour, hostile_sources, queries
from tests.builders import at, write_input_file, make_event, failure, sample, table
from tests.comparison import (
    assert_same_rows,
    collect_rows,
    query_duckdb,
    collect_sorted_values,
)


def to_matrix(rows: list[dict], *columns: str) -> np.ndarray:
    return np.array([[row[name] for name in columns] for row in rows], dtype=float)


def test_forecast_beats_last_value_baseline(spark, any_data_dir):
    reference_sql = """
        SELECT agent_ip, event_time, max(cpu_p) AS cpu_p, lag(max(cpu_p)) OVER w AS previous_cpu
        FROM cpu_samples WHERE COLUMNS('agent_ip|event_time|cpu_p') IS NOT NULL
        GROUP BY agent_ip, event_time
        WINDOW w AS (PARTITION BY agent_ip ORDER BY event_time)
        QUALIFY event_time <= lag(event_time) OVER w + INTERVAL 10 SECONDS
            AND event_time >= max(event_time) OVER () - INTERVAL 48 HOURS
    """
    forecast_df = queries.cpu_forecast(spark, any_data_dir)

    assert_same_rows(
        collect_rows(forecast_df.drop("predicted_cpu")),
        query_duckdb(any_data_dir, reference_sql),
    )
    actual, previous, predicted = to_matrix(
        collect_rows(forecast_df), *forecast_df.columns[2:]
    ).T
    assert predicted.min() >= 0
    assert np.mean((predicted - actual) ** 2) < np.mean((previous - actual) ** 2)


def test_forecast_features_do_not_leak_current_or_future_readings(spark):
    def compute_features(readings):
        rows = [sample(5 * i, reading) for i, reading in enumerate(readings)]
        examples_df = cpu_forecast.build_forecast_examples(
            table(spark, "cpu_samples", rows)
        )
        return collect_sorted_values(
            examples_df.filter(col("event_time") == at(10)), "inputs"
        )

    assert (
        compute_features([1.0, 3.0, 5.0, 7.0])
        == compute_features([1.0, 3.0, 90.0, 99.0])
        == [[-1.0] * 5]
    )


def test_model_trained_on_fifty_examples_is_saved_and_beats_baseline(spark, tmp_path):
    readings = np.random.default_rng(1).normal(40, 5, 1551).tolist()
    seconds = [5 * i + (3 * 86_400 if i > 50 else 0) for i in range(len(readings))]
    write_input_file(tmp_path, "cpu_samples", list(map(sample, seconds, readings)))

    forecast_df = queries.cpu_forecast(spark, str(tmp_path), f"{tmp_path}/home")

    actual, previous, predicted = to_matrix(
        collect_rows(forecast_df), *forecast_df.columns[2:]
    ).T
    assert len(actual) == 1499 and list(tmp_path.glob("home/cpu_forecaster-*/metadata"))
    assert np.mean((predicted - actual) ** 2) < 0.7 * np.mean((previous - actual) ** 2)


def test_forecast_falls_back_to_last_value_without_training_data(spark, tmp_path):
    rows = [sample(5 * i, reading) for i, reading in enumerate([1.0, 2.0, 90.0, 3.0])]
    examples_df = cpu_forecast.build_forecast_examples(
        table(spark, "cpu_samples", rows)
    )
    cpu_forecast.train_forecaster(examples_df.limit(0), f"{tmp_path}/model")
    forecast_df = cpu_forecast.forecast_cpu(examples_df, f"{tmp_path}/model")
    assert collect_sorted_values(forecast_df, "predicted_cpu") == [1.0, 2.0, 90.0]


def test_peer_groups_are_compact_and_converged(spark, any_data_dir):
    hosts = collect_rows(queries.host_peer_groups(spark, any_data_dir))
    points = to_matrix(hosts, "mean_cpu", "mean_memory", "log_remotes")
    points /= points.std(axis=0)
    groups = np.array([host["peer_group"] for host in hosts])

    assert set(groups) == set(range(6))
    centroids = np.array([points[groups == group].mean(axis=0) for group in range(6)])
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(squared_distances.argmin(axis=1) == groups) >= 0.95
    total_sum_of_squares = ((points - points.mean(axis=0)) ** 2).sum()
    assert ((points - centroids[groups]) ** 2).sum() <= total_sum_of_squares / 2


@pytest.mark.parametrize(
    ("loads", "n_groups"), [([5.0, 5.0, 5.0], 1), ([5.0, 5.0, 9.0], 2)]
)
def test_identical_hosts_share_a_peer_group(spark, loads, n_groups):
    rows = [
        make_event("process", 0, agent_ip=str(n), cpu_p=load)
        for n, load in enumerate(loads)
    ]
    rows += [
        make_event("memory_detail", 0, agent_ip=str(n), mem_used_percent=1)
        for n in range(4)
    ]
    hosts_df = host_behaviour.host_peer_groups(table(spark, "telemetry", rows))
    groups = collect_sorted_values(hosts_df, "peer_group")
    assert (len(groups), len(set(groups))) == (3, n_groups)


def test_anomaly_scores_are_squared_mahalanobis_distances(spark, any_data_dir):
    reference_sql = """
        SELECT agent_ip, event_time::DATE AS event_date,
            count(*) FILTER (event_type = 'auth_failure') AS failures,
            count(*) FILTER (event_type = 'auth_success') AS logins,
            count(*) FILTER (event_type = 'sudo_command') AS sudos,
            count(DISTINCT remote_address) FILTER (event_type = 'network_connection') AS remotes
        FROM telemetry WHERE agent_ip IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL
    """
    expected = query_duckdb(any_data_dir, reference_sql)
    features = np.log1p(to_matrix(expected, "failures", "logins", "sudos", "remotes"))
    covariance = np.cov(features.T, bias=True) + 0.000001 * np.eye(4)
    for row, deviation in zip(expected, features - features.mean(axis=0), strict=True):
        row["score"] = float(deviation @ np.linalg.solve(covariance, deviation))

    assert_same_rows(
        collect_rows(queries.host_anomaly_scores(spark, any_data_dir)), expected
    )


def test_hostile_sources_outscore_benign_sources_on_test_set(spark, data_root):
    scored_df = queries.hostile_source_scores(spark, str(data_root / "sf0.1"))

    test_df = scored_df.filter("data_role = 'test'")
    hostile_scores = np.array(collect_sorted_values(test_df.filter("hostile"), "score"))
    benign_scores = np.array(
        collect_sorted_values(test_df.filter("NOT hostile"), "score")
    )
    auc = np.mean(
        (hostile_scores[:, None] > benign_scores)
        + 0.5 * (hostile_scores[:, None] == benign_scores)
    )
    assert auc >= 0.9
    assert hostile_sources.evaluate_on_test_set(scored_df)[
        "area_under_roc"
    ] == pytest.approx(auc)
    assert all(0 <= score <= 1 for score in collect_sorted_values(scored_df, "score"))


def test_uses_latest_non_null_verdict_per_source(spark):
    reviews = [
        ("a", True, 0),
        ("a", None, 86_400),
        ("b", True, 0),
        ("b", False, 86_400),
    ]
    verdicts = [
        {"source_ip": s, "hostile": h, "reviewed_at": at(t)} for s, h, t in reviews
    ]
    events_df = table(spark, "telemetry", [failure(None, source) for source in "abc"])

    sources_df = hostile_sources.with_verdicts(
        hostile_sources.build_source_features(events_df),
        table(spark, "source_verdicts", verdicts),
    )

    assert collect_sorted_values(
        sources_df, "source_ip", "failures", "hostile", "data_role"
    ) == [
        ("a", 1, True, "train"),
        ("b", 1, False, "test"),
        ("c", 1, None, "unlabelled"),
    ]
