"""Tests for inventory, dashboard and ingestion health queries."""

from datetime import date

from tests.builders import at, make_event, failure, login, message, sudo

DAY = 86_400


def test_list_agents(answer):
    os_versions = [("Debian", "12"), (None, "12"), (None, None), ("", " x")]
    timestamps = {"registered_at": at(-0.0001), "last_heartbeat": at(61)}
    agents = [
        {"os": name, "os_version": version, **timestamps}
        for name, version in os_versions
    ]
    expected_timestamps = ("2023-12-31T23:59:59.999Z", "2024-01-01T00:01:01.000Z")
    assert answer(
        "list_agents", "os_label registered last_heartbeat", agents=agents
    ) == [(label, *expected_timestamps) for label in ("", "  x", "12", "Debian 12")]


def test_enrich_events(answer):
    agents = [
        {"agent_ip": "a", "hostname": "web"},
        {"agent_ip": "b"},
        {"hostname": "nowhere"},
    ]
    events = [
        make_event(None, None, agent_ip=host, hostname="own")
        for host in ("a", "a", "a ", "b", None)
    ]
    columns = "agent_ip registered registry_hostname"
    assert answer("enrich_events", columns, telemetry=events, agents=agents) == [
        ("a", True, "web"),
        ("a", True, "web"),
        ("a ", False, None),
        ("b", True, None),
        (None, False, None),
    ]


def test_dashboard_counts(answer):
    events = [make_event("x", 3599, agent_ip=host) for host in [*"ggfedcB", None]] + [
        make_event("x", 3600)
    ]
    columns = "hour_start host_rank agent_ip n_events bucket_events"
    assert answer("dashboard_counts", columns, telemetry=events) == [
        (at(0), 1, "g", 2, 7),
        *[(at(0), rank, host, 1, 7) for rank, host in enumerate("Bcde", 2)],
        (at(3600), 1, "10.0.0.1", 1, 1),
    ]


def test_auth_dashboard_totals(answer):
    events = [
        failure(0),
        login(1),
        failure(DAY),
        failure(DAY, None),
        sudo(DAY, agent_ip=None),
    ]
    agents = [{"agent_ip": "10.0.0.1", "os": "bsd"}]
    first_day = date(2024, 1, 1)
    second_day = date(2024, 1, 2)
    columns = "grain event_date os failures failing_sources failure_share"
    assert answer(
        "auth_dashboard_totals", columns, telemetry=events, agents=agents
    ) == [
        ("day", first_day, None, 1, 1, 0.5),
        ("day", second_day, None, 2, 1, 1.0),
        ("day_os", first_day, "bsd", 1, 1, 0.5),
        ("day_os", second_day, "bsd", 2, 1, 1.0),
        ("day_os", second_day, "unknown", 0, 0, None),
        ("os", None, "bsd", 3, 1, 0.75),
        ("os", None, "unknown", 0, 0, None),
        ("total", None, None, 3, 1, 0.75),
    ]


def test_collector_coverage(answer):
    event_types = [
        "disk_usage",
        "listening_port",
        "memory_detail",
        "network_connection",
        "process",
    ]
    events = [
        make_event(event_type, None, agent_ip="edge") for event_type in event_types
    ]
    events += [
        make_event(event_type, 0, agent_ip="late", received_at=at(-1))
        for event_type in event_types
    ]
    events += [
        make_event(event_type, 0, agent_ip="late", received_at=at(DAY))
        for event_type in ("process", "x")
    ]
    columns = "agent_ip registered missing_types coverage"
    assert answer(
        "collector_coverage", columns, telemetry=events, agents=[{"agent_ip": "off"}]
    ) == [
        ("edge", False, [], "complete"),
        ("late", False, event_types[:4], "partial"),
        ("off", True, event_types, "silent"),
    ]


def test_host_clock_skew(answer):
    delays = {"ahead": [-31, 0], "behind": [31], "edge": [0, 30, 600, 601]}
    events = [
        make_event("x", -delay, agent_ip=host)
        for host in delays
        for delay in delays[host]
    ]
    columns = "agent_ip median_delay p99_delay n_over_limit clock"
    assert answer("host_clock_skew", columns, telemetry=events) == [
        ("ahead", -31, 0, 0, "ahead"),
        ("behind", 31, 31, 0, "behind"),
        ("edge", 30, 601, 1, "ok"),
    ]


def test_field_catalog(answer):
    payloads = [
        '{"type":"a","n":1,"n":"1"}',
        '{"n":2,"x.y":null}',
        '{"x.y":[]}',
        '{"n":3} tail',
    ]
    messages = [
        message(payload, msg_offset=n) for n, payload in enumerate(payloads)
    ] * 2
    columns = "record_type field_name json_type n_messages conflicting"
    assert answer("field_catalog", columns, topic_messages=messages) == [
        ("(untyped)", "n", "number", 1, True),
        ("(untyped)", "x.y", "array", 1, False),
        ("(untyped)", "x.y", "null", 1, False),
        ("a", "n", "string", 1, True),
        ("a", "type", "string", 1, False),
    ]


def test_topic_offset_gaps(answer):
    offsets = [5, 6, 6, 8, 10**9]
    messages = [
        message(None, msg_offset=offset, broker_time=at(offset % 10))
        for offset in offsets
    ]
    messages.append(message(None, msg_offset=7, partition_id=1))
    columns = "first_missing last_missing n_missing time_before time_after"
    assert answer("topic_offset_gaps", columns, topic_messages=messages) == [
        (7, 7, 1, at(6), at(8)),
        (9, 10**9 - 1, 10**9 - 9, at(8), at(0)),
    ]
