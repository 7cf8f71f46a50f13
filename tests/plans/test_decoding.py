"""Tests for decoding messages into events, metrics and documents. Malformed payloads are synthetic."""

import json

from fleetsentry.plans.ingest import decoding, records, topic_health
from fleetsentry.plans.search.archived import to_searchable_docs
from tests.builders import START, at, message, sample, table
from tests.comparison import collect_sorted_values


def make_topic_messages_df(spark, *payloads):
    rows = [
        message(payload, msg_offset=offset) for offset, payload in enumerate(payloads)
    ]
    return table(spark, "topic_messages", rows)


def test_events_require_string_type_and_use_last_value_of_duplicate_key(spark):
    messages = make_topic_messages_df(
        spark,
        {
            "type": "process",
            "timestamp": at(1),
            "@timestamp": 5,
            "cpu_p": "60",
            "mem_p": 1,
        },
        '{"type":"odd ","timestamp":"n/a","@timestamp":1704067201.200787,"cpu_p":1,"cpu_p":true}',
        {"type": "", "@timestamp": "1704067201", "CPU_P": 1},
        {"type": "far", "@timestamp": 1e15},
        {"type": 5},
        {"Type": "process"},
        b'{"type":"caf\xe9"}',
    )
    columns = ("msg_offset", "event_type", "event_time", "cpu_p", "mem_p")
    assert collect_sorted_values(decoding.decode_events(messages), *columns) == [
        (0, "process", at(1), None, 1.0),
        (1, "odd ", at(1.200787), None, None),
        (2, "", None, None, None),
        (3, "far", None, None, None),
    ]


def test_keyword_prefilter_keeps_unicode_escaped_type(spark):
    messages = make_topic_messages_df(
        spark, '{"type":"pr\\u006fcess"}', {"type": "process"}, {"type": "other"}
    )
    events = decoding.decode_events(decoding.prefilter_by_keywords(messages, "process"))
    process_events = decoding.route_by_type(events, "process")
    assert collect_sorted_values(process_events, "msg_offset") == [0, 1]
    assert "pid" in process_events.columns and "source_ip" not in process_events.columns


def test_metrics_come_from_numeric_fields_of_untyped_records(spark):
    messages = make_topic_messages_df(
        spark,
        {
            "@timestamp": 1,
            "type": None,
            "cpu_p": 1.5,
            "cpu12.p_cpu": 2,
            "cpu.x": 3,
            "quoted": "4",
        },
        {"type": "process", "cpu_p": 99},
    )
    assert collect_sorted_values(
        decoding.host_metrics(messages), "metric", "core", "reading"
    ) == [
        ("cpu.x", None, 3.0),
        ("cpu_p", None, 1.5),
        ("p_cpu", 12, 2.0),
    ]


def test_heartbeat_wrapper_fields_override_stale_nested_fields(spark):
    heartbeat = {
        "agent_ip": "stale",
        "hostname": "web-1",
        "timestamp": "2024-01-01T00:00:01Z",
    }
    messages = make_topic_messages_df(
        spark,
        {"type": "heartbeat", **heartbeat},
        {
            "@timestamp": at(60),
            "agent_ip": "fresh",
            "log": 7,
            "exec": json.dumps(heartbeat),
        },
        {"log": json.dumps({"type": "heartbeat"})},
        {"log": json.dumps({**heartbeat, "extra": 1})},
        {"log": "text", "exec": json.dumps(heartbeat)},
        {"type": "process", "log": json.dumps(heartbeat)},
    )
    columns = ("msg_offset", "wrapper", "agent_ip", "event_time", "reported_time")
    assert collect_sorted_values(decoding.heartbeat_events(messages), *columns) == [
        (0, "none", "stale", at(1), at(1)),
        (1, "exec", "fresh", at(60), at(1)),
        (2, "log", None, None, None),
    ]


def test_every_message_becomes_a_searchable_document(spark):
    body = ' {"agent_ip":"a","user":"bob","@timestamp":"2024-01-01T00:00:01.5Z"}'
    messages = make_topic_messages_df(spark, body, "[1]", b"\xff", None)
    docs = decoding.fill_missing_timestamps(decoding.to_log_docs(messages))
    assert collect_sorted_values(docs, "doc_id", "body", "message", "event_time") == [
        ("logs.raw-0-0", body, None, at(1.5)),
        ("logs.raw-0-1", None, "[1]", START),
        ("logs.raw-0-2", None, "�", START),
        ("logs.raw-0-3", None, None, START),
    ]
    searchable_rows = collect_sorted_values(
        to_searchable_docs(docs), "agent_ip", "message"
    )
    assert searchable_rows[:2] == [("a", "2024-01-01T00:00:01.5Z a bob"), (None, "[1]")]
    assert collect_sorted_values(
        to_searchable_docs(docs, {"user": "bob"}), "doc_id"
    ) == ["logs.raw-0-0"]
    assert (
        collect_sorted_values(
            to_searchable_docs(docs, {"user": "bob", "agent_ip": "b"}), "doc_id"
        )
        == []
    )


def test_quality_report_assigns_first_matching_status(spark):
    payloads = {
        "empty": b"",
        "bad_utf8": b"\xff",
        "not_object": "{} x",
        "untyped": {"type": None},
        "unknown_type": {"type": 3},
        "no_host": {"type": "process", "agent_ip": 3},
        "no_time": {"type": "process", "agent_ip": "a", "@timestamp": "3"},
        "ok": {"type": "process", "agent_ip": "a", "@timestamp": 3},
    }
    report = topic_health.ingest_quality_report(
        make_topic_messages_df(spark, *payloads.values())
    )
    assert collect_sorted_values(report, "status", "n_rows") == sorted(
        (status, 1) for status in payloads
    )


def test_records_serialize_to_flat_messages_with_host_tags(spark):
    cores = [
        {"core": None, "p_cpu": 9.0},
        {"core": 1, "p_cpu": 1e-7},
        {"core": 1, "p_user": 2.0},
    ]
    samples = table(spark, "cpu_samples", [sample(0.000001, 1.5, cores=cores)])
    merged_df = records.merge_sources(
        {"cpu": records.tag_host(samples, "10.9.9.9", 'db "1"')}
    )

    (payload,) = collect_sorted_values(records.to_raw_messages(merged_df), "payload")

    assert json.loads(payload) == {
        "@timestamp": 1704067200.000001,
        "agent_ip": "10.9.9.9",
        "hostname": 'db "1"',
        "cpu_p": 1.5,
        "cpu1.p_cpu": 1e-7,
    }
