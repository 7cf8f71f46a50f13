"""Tests for streaming state and history tables across micro-batches and restarts."""

import random

from pyspark.sql.functions import col

from fleetsentry.catalog import read_equivalent_sql
from fleetsentry.plans.performance.cpu import cpu_spikes
from fleetsentry.sources.snapshots import SnapshotTable
from fleetsentry.sources.tables import stream_table
from fleetsentry.streaming import deduplication, queries
from fleetsentry.streaming.runner import StreamRun
from tests.builders import (
    at,
    make_registry_call,
    write_input_file,
    make_event,
    failure,
    login,
    sample,
    table,
)
from tests.comparison import (
    assert_same_rows,
    collect_rows,
    query_duckdb,
    collect_sorted_values,
)


def test_registry_is_independent_of_arrival_order(deployment):
    def update_registry(*calls):
        agents = deployment.run(queries.stream_agent_registry, agent_calls=calls)
        return collect_sorted_values(
            agents, "hostname", "registered_at", "last_heartbeat"
        )

    assert update_registry(make_registry_call("heartbeat", 9, "a")) == []
    assert update_registry(make_registry_call("register", 5, "a", hostname="new")) == [
        ("new", at(5), at(9))
    ]
    assert update_registry(make_registry_call("register", 1, "a", hostname="old")) == [
        ("old", at(1), at(9))
    ]


def test_host_state_ignores_stale_values_and_replayed_batches(deployment):
    first_batch = [
        login(9000, user_name="new"),
        make_event("memory_detail", 1, mem_used_percent=40),
    ]
    deployment.run(
        queries.stream_host_state, telemetry=[*first_batch, login(0, agent_ip="other")]
    )
    deployment.crash()

    second_batch = [login(5, user_name="old"), make_event("memory_detail", 2)]
    state = deployment.run(queries.stream_host_state, telemetry=second_batch)

    assert collect_sorted_values(
        state, "n_events", "mem_used_percent", "login_user"
    ) == [
        (1, None, "root"),
        (4, 40, "new"),
    ]


def test_load_windows_count_each_sample_once_until_closed(deployment):
    deployment.run(queries.stream_cpu_load, cpu_samples=[sample(0, 10.0)])
    deployment.crash()
    deployment.run(
        queries.stream_cpu_load, cpu_samples=[sample(59, 30.0), sample(9000, 1.0)]
    )

    cpu_load = deployment.run(queries.stream_cpu_load, cpu_samples=[sample(1, 99.0)])

    assert (
        collect_sorted_values(cpu_load, "n_samples", "mean_cpu")
        == [(1, 1.0)] * 5 + [(2, 20.0)] * 5
    )


def test_early_warning_triggers_on_fifth_failure_from_source(deployment):
    def update_warnings(*events):
        warnings = deployment.run(queries.stream_early_warnings, telemetry=events)
        return collect_sorted_values(warnings, "failures", "last_failure")

    assert update_warnings(*[failure(1)] * 4) == []
    assert update_warnings(failure(3)) == [(5, at(3))]
    assert update_warnings(failure(2)) == [(6, at(3))]


def test_outage_is_opened_closed_and_retracted(deployment):
    def update_outages(*calls):
        heartbeats = [
            make_registry_call("heartbeat", second, agent_ip)
            for agent_ip, second in calls
        ]
        outages = deployment.run(queries.stream_agent_outages, agent_calls=heartbeats)
        return collect_sorted_values(outages, "agent_ip", "offline_at", "back_at")

    assert update_outages(("a", 0), ("b", 30)) == []
    assert update_outages(("b", 31)) == [("a", at(30), None)]
    assert update_outages(("a", 50)) == [("a", at(30), at(50))]
    deployment.crash()
    assert update_outages(("a", 25)) == []


def test_outages_are_independent_of_arrival_delay(deployment):
    rng = random.Random(9)
    calls = [
        make_registry_call("heartbeat", 10 * rng.randrange(1500), "ab"[n % 2])
        for n in range(1200)
    ]
    calls.sort(
        key=lambda row: row["received_at"].timestamp() + rng.expovariate(1 / 1000)
    )

    for start in range(0, len(calls), 300):
        actual = deployment.run(
            queries.stream_agent_outages, agent_calls=calls[start : start + 300]
        )

    expected = query_duckdb(
        str(deployment.data_dir), read_equivalent_sql(queries.stream_agent_outages)
    )
    assert_same_rows(collect_rows(actual), expected)


def test_streaming_spikes_match_batch_result_for_out_of_order_samples(
    spark, deployment
):
    rng = random.Random(10)
    samples = [
        sample(second, rng.choice([5.0] * 15 + [6.0, 90.0]), host)
        for second in range(0, 3005, 5)
        for host in "aab"
    ]
    samples.sort(key=lambda row: row["event_time"].timestamp() + rng.uniform(0, 590))

    for start in range(0, len(samples), 500):
        deployment.run(
            queries.stream_cpu_spikes, cpu_samples=samples[start : start + 500]
        )
        deployment.crash()
    actual = deployment.run(
        queries.stream_cpu_spikes, cpu_samples=[sample(2399, 999.0, "a")]
    )

    batch_spikes = cpu_spikes(table(spark, "cpu_samples", samples))
    assert_same_rows(
        collect_rows(actual),
        collect_rows(batch_spikes.filter(col("event_time") < at(2400))),
    )
    retained_samples = SnapshotTable(
        spark, f"{deployment.home}/progress/cpu_spikes/samples"
    ).read()
    assert retained_samples.count() == 2 * (20 + 121)


def test_deduplicates_across_restarts_and_quarantines_null_timestamps(
    spark, deployment
):
    first_batch = [
        login(0),
        login(0),
        login(0, user_name=None),
        login(9000),
        login(None),
    ]
    deployment.run(queries.stream_dedup_events, telemetry=first_batch)

    second_batch = [
        login(0, received_at=at(3600)),
        login(0, user_name="", received_at=at(3600)),
    ]
    deduplicated = deployment.run(queries.stream_dedup_events, telemetry=second_batch)

    assert collect_sorted_values(deduplicated, "user_name") == [
        "",
        "root",
        "root",
        None,
    ]
    assert spark.read.parquet(f"{deployment.home}/output/untimed").count() == 1


def test_backlog_run_keeps_day_old_event_and_drops_day_late_duplicate(deployment):
    deployment.run(
        queries.stream_dedup_events, telemetry=[login(0), login(1, received_at=at(9e4))]
    )
    deployment.crash()

    second_batch = [login(2, received_at=at(-9e4)), login(0, received_at=at(9e4))]
    deduplicated = deployment.run(queries.stream_dedup_events, telemetry=second_batch)

    assert collect_sorted_values(deduplicated, "event_time") == [at(0), at(1), at(2)]


def test_live_deduplication_evicts_old_state_but_keeps_first_occurrences(
    spark, tmp_path
):
    write_input_file(tmp_path, "telemetry", [login(0), login(1, received_at=at(9e4))])
    events = stream_table(spark, str(tmp_path), "telemetry")
    output_path = f"{tmp_path}/kept"
    run = StreamRun(f"{tmp_path}/progress", live=True, interval="200 milliseconds")
    query = deduplication.start_deduplication(
        events, output_path, f"{tmp_path}/untimed", run
    )
    for rows in (
        [],
        [login(second, received_at=at(9e4)) for second in (0, 1)],
        [login(2)],
    ):
        write_input_file(tmp_path, "telemetry", rows)
        query.processAllAvailable()
    query.stop()

    deduplicated = deduplication.read_deduplicated(spark, output_path)
    assert collect_sorted_values(deduplicated, "event_time") == [
        at(0),
        at(0),
        at(1),
        at(2),
    ]


def test_keeps_exactly_one_event_per_duplicate_group(spark, any_data_dir):
    sql = """
        SELECT list(event_id) AS ids, * EXCLUDE (event_id, received_at)
        FROM telemetry WHERE event_time IS NOT NULL GROUP BY ALL
    """
    duplicate_groups = [row["ids"] for row in query_duckdb(any_data_dir, sql)]

    retained_ids = collect_sorted_values(
        queries.stream_dedup_events(spark, any_data_dir), "event_id"
    )

    canonical_ids = {event_id: min(ids) for ids in duplicate_groups for event_id in ids}
    assert sorted(canonical_ids[event_id] for event_id in retained_ids) == sorted(
        map(min, duplicate_groups)
    )
