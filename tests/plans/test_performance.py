"""Tests for CPU spikes, threshold episodes and approximate percentiles."""

from bisect import bisect_left, bisect_right

from fleetsentry.plans.performance import cpu, queries, thresholds
from tests.builders import at, sample, table
from tests.comparison import collect_rows, query_duckdb, collect_sorted_values


def test_any_increase_over_constant_baseline_is_spike_regardless_of_baseline_age(spark):
    rows = [sample(86_400 * day, 0.1) for day in range(30)] + [sample(86_400 * 29, 0.2)]
    rows += [sample(second, 1.0, "short history") for second in range(4)]
    rows += [sample(5, 99.0, "short history")]
    spikes = cpu.cpu_spikes(table(spark, "cpu_samples", rows))
    assert collect_sorted_values(spikes, "event_time", "cpu_p", "n_history") == [
        (at(86_400 * 29), 0.2, 20)
    ]


def test_episodes_fire_after_hold_period_and_resolve_only_within_max_sample_gap(spark):
    rule = {"metric": "cpu_p", "comparator": ">", "threshold": 50.0, "hold_seconds": 20}
    readings = {
        0: 60,
        10: 60,
        20: 50,
        30: 1,
        870: 60,
        880: None,
        895: 60,
        900: 1,
        905: 1,
    }
    readings |= {1790: 60, 1800: 60, 1830: 60, 1861: 1}
    samples = table(
        spark, "cpu_samples", [sample(*reading) for reading in readings.items()]
    )

    episodes = thresholds.threshold_episodes(
        samples, table(spark, "alert_rules", [rule])
    )

    assert collect_sorted_values(
        episodes, "started_at", "fired_at", "resolved_at", "n_samples"
    ) == [
        (at(870), at(895), at(900), 2),
        (at(1790), at(1830), None, 3),
    ]


def test_approx_percentiles_have_rank_error_within_one_percent(spark, any_data_dir):
    sql = """
        SELECT date_trunc('hour', event_time) AS hour_start, list(cpu_p ORDER BY cpu_p) AS readings
        FROM cpu_samples WHERE event_time IS NOT NULL AND cpu_p IS NOT NULL GROUP BY ALL
    """
    readings_by_hour = {
        row["hour_start"]: row["readings"] for row in query_duckdb(any_data_dir, sql)
    }

    actual = collect_rows(queries.approx_cpu_percentiles(spark, any_data_dir))

    assert len(actual) == len(readings_by_hour)
    for hourly_stats in actual:
        readings = readings_by_hour[hourly_stats["hour_start"]]
        n = hourly_stats["n_samples"]
        assert (n, hourly_stats["max_cpu"]) == (len(readings), readings[-1])
        for name, quantile in {"p50": 0.5, "p95": 0.95, "p99": 0.99}.items():
            assert (
                bisect_left(readings, hourly_stats[name]) <= (quantile + 0.01) * n + 1
            )
            assert (
                bisect_right(readings, hourly_stats[name]) >= (quantile - 0.01) * n - 1
            )
