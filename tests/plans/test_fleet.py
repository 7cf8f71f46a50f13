"""Tests for the agent registry, availability and late-arriving events."""

from itertools import groupby

from fleetsentry.catalog import read_equivalent_sql
from fleetsentry.operators import ranking
from fleetsentry.plans.fleet import availability, queries, registry
from fleetsentry.plans.ingest.timeliness import late_event_audit
from tests.builders import at, make_registry_call, make_event, table
from tests.comparison import (
    assert_same_rows,
    collect_rows,
    query_duckdb,
    collect_sorted_values,
)


def test_registry_keeps_first_registration_and_ignores_unregistered_heartbeats(spark):
    existing_agent = {
        "agent_ip": "stored",
        "registered_at": at(50),
        "last_heartbeat": at(50),
    }
    calls = [
        make_registry_call("register", 4, "a", hostname="new", os="linux"),
        make_registry_call("heartbeat", 1, "a"),
        make_registry_call("register", 2, "a", hostname="old"),
        make_registry_call("heartbeat", 5, "a"),
        make_registry_call("unknown", 9, "a"),
        make_registry_call("heartbeat", 5, "b"),
        make_registry_call("register", 1, None),
        make_registry_call("register", 1, "stored", hostname="ignored"),
    ]
    initial_registry = table(spark, "agents", [existing_agent])
    agents = registry.apply_calls(initial_registry, table(spark, "agent_calls", calls))
    assert collect_sorted_values(
        agents, "agent_ip", "hostname", "os", "registered_at", "last_heartbeat"
    ) == [
        ("a", "old", None, at(2), at(5)),
        ("stored", None, None, at(50), at(50)),
    ]


def test_status_is_computed_before_truncating_heartbeat_age_to_seconds(spark):
    calls = [
        make_registry_call("register", 0, "a"),
        make_registry_call("register", 0.5, "b"),
        make_registry_call("heartbeat", 30.5, None),
    ]
    empty_registry = table(spark, "agents", [])
    status = availability.agent_status(
        empty_registry, table(spark, "agent_calls", calls)
    )
    assert collect_sorted_values(status, "agent_ip", "silent_seconds", "status") == [
        ("a", 30, "offline"),
        ("b", 30, "online"),
    ]


def test_online_timeline_carries_state_across_tick_blocks(spark, data_dir, monkeypatch):
    monkeypatch.setattr(availability, "TICKS_PER_TASK", 4)
    expected = query_duckdb(
        data_dir, read_equivalent_sql(queries.fleet_online_timeline)
    )
    assert_same_rows(
        collect_rows(queries.fleet_online_timeline(spark, data_dir)), expected
    )


def test_detects_late_events_in_bulk_load_with_same_arrival_time(spark, monkeypatch):
    monkeypatch.setattr(ranking, "GROUP_ROWS", 20)
    event_times = [1000] + [400] * 100 + [399, 2000] + [1400] * 100 + [1398.5]
    late_events = late_event_audit(
        table(spark, "telemetry", [make_event("process", time) for time in event_times])
    )
    assert collect_sorted_values(
        late_events, "event_time", "newest_before", "behind_seconds"
    ) == [
        (at(399), at(1000), 601),
        (at(1398.5), at(2000), 601),
    ]


def test_detects_revisions_in_registration_burst_with_same_timestamp(
    spark, monkeypatch
):
    monkeypatch.setattr(ranking, "GROUP_ROWS", 20)
    hostnames = ["a"] * 100 + ["b", "a"] * 15 + [None] * 100
    calls = table(
        spark,
        "agent_calls",
        [make_registry_call("register", 0, "x", hostname=name) for name in hostnames],
    )
    history = collect_sorted_values(
        registry.build_attribute_history(calls), "revision", "hostname", "n_calls"
    )
    assert history == [
        (n, name, len(list(run))) for n, (name, run) in enumerate(groupby(hostnames), 1)
    ]
