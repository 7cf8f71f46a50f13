"""Tests for topic archive export, retention, field search and heartbeat liveness."""

import json
from datetime import date

from fleetsentry.jobs.queries import agent_registry_job
from fleetsentry.streaming import queries
from fleetsentry.streaming.archive import TopicArchive
from tests.builders import at, make_registry_call, write_input_file, message
from tests.comparison import collect_rows, query_duckdb, collect_sorted_values
from tests.operators.test_json_objects import parse_strict_json_object

DAY = 86_400


def test_export_preserves_all_messages_and_fields(spark, any_data_dir):
    expected = {}
    for row in query_duckdb(any_data_dir, "SELECT DISTINCT * FROM topic_messages"):
        text = (
            None if row["payload"] is None else row["payload"].decode(errors="replace")
        )
        fields = (
            parse_strict_json_object(text)
            if text and text.encode() == row["payload"]
            else None
        )
        if fields is None:
            position = {"partition": row["partition_id"], "offset": row["msg_offset"]}
            fields = {"message": text, "topic": row["topic"], **position}
        timestamp_field = {
            "@timestamp": row["broker_time"].strftime("%Y-%m-%dT%H:%M:%S.%fZ")
        }
        expected["{topic}-{partition_id}-{msg_offset}".format(**row)] = (
            timestamp_field | fields
        )

    exported = collect_rows(queries.topic_index_job(spark, any_data_dir))

    assert sorted(row["doc_id"] for row in exported) == sorted(expected)
    for doc_id, action, source, n_keys, *text_values in (
        row.values() for row in exported
    ):
        fields = expected[doc_id]
        assert action == f'{{"index":{{"_index":"logs","_id":"{doc_id}"}}}}'
        assert (json.loads(source), n_keys) == (fields, len(fields))
        values = map(fields.get, ("type", "agent_ip", "message", "@timestamp"))
        assert text_values == [
            value if isinstance(value, str) else None for value in values
        ]


def test_repeated_export_preserves_edge_case_json(deployment):
    # Synthetic payloads, one of which mimics a bulk action line.
    payloads = [
        "{}",
        ' {"a":1,\n"a":[null,{"b":2.50}]}',
        '{"@timestamp":null}',
        '{"big":\n1e999}',
    ]
    payloads.append('{"index":{"_index":"logs","_id":"0"},"@timestamp":1e999}')
    rows = [message(payload, msg_offset=n) for n, payload in enumerate(payloads)]
    deployment.run(queries.topic_index_job, topic_messages=rows[:3])

    exported = deployment.run(queries.topic_index_job, topic_messages=rows)

    timestamp_field = {"@timestamp": "2024-01-01T00:00:00.000000Z"}
    sources = [
        json.loads(line)
        for _, line in collect_sorted_values(exported, "doc_id", "source_line")
    ]
    assert sources == [timestamp_field | json.loads(payload) for payload in payloads]


def test_retention_permanently_deletes_expired_partitions(spark, deployment):
    def make_message(event_day: int, broker_day: int) -> dict:
        return message(
            {"@timestamp": at(event_day * DAY)}, broker_time=at(broker_day * DAY)
        )

    def run_retention(*messages: dict) -> list[tuple]:
        report = deployment.run(
            queries.topic_archive_retention, topic_messages=list(messages)
        )
        return collect_sorted_values(
            report, "event_date", "n_before", "n_expired", "n_kept", "last_kept"
        )

    def list_partition_days() -> list[str]:
        return sorted(
            partition_dir.name[-2:]
            for partition_dir in deployment.home.glob("output/logs/event_date=*")
        )

    first_report = run_retention(
        make_message(0, 0), make_message(0, 1), make_message(1, 1), make_message(8, 1)
    )
    assert first_report == [
        (date(2024, 1, 1), 2, 2, 0, None),
        (date(2024, 1, 2), 1, 0, 1, at(DAY)),
        (date(2024, 1, 9), 1, 0, 1, at(8 * DAY)),
    ]
    deployment.crash()
    assert run_retention() == first_report and list_partition_days() == ["02", "09"]

    counts = [row[1:4] for row in run_retention(make_message(0, 2), make_message(2, 2))]
    assert counts == [(3, 3, 0), (1, 1, 0), (1, 0, 1), (1, 0, 1)]
    archive = TopicArchive(spark, f"{deployment.home}/output/logs")
    assert archive.expire(retained_days=30) == [f"{archive.path}/event_date=2024-01-02"]


def test_field_search_requires_exact_key_and_value(deployment):
    def make_search(
        search_id: int, query_text: str | None, *field_pairs: tuple
    ) -> dict:
        filters = [
            {"field_name": name, "field_value": value} for name, value in field_pairs
        ]
        return {
            "search_id": search_id,
            "query_text": query_text,
            "field_filters": filters,
        }

    payloads = [
        {"user": "bob", "port": 22},
        {"user": "Bob", "a.b": True, "note": ""},
        "user bob 22",
    ]
    searches = [
        make_search(1, "BOB"),
        make_search(2, "bob", ("port", "22")),
        make_search(3, None, ("a.b", "true"), ("note", ""), ("user", "Bob")),
        make_search(4, "bob", ("user", "bob"), ("user", "Bob")),
        make_search(5, "bob", ("User", "bob")),
        make_search(6, "bob", ("user", None)),
        make_search(7, "!"),
    ]
    messages = [message(payload, msg_offset=n) for n, payload in enumerate(payloads)]

    hits = deployment.run(
        queries.search_topic_fields, topic_messages=messages, topic_searches=searches
    )

    actual = [
        (search_id, doc_id[-1])
        for search_id, doc_id in collect_sorted_values(hits, "search_id", "doc_id")
    ]
    assert actual == [(1, "0"), (1, "1"), (1, "2"), (2, "0"), (3, "1")]


def heartbeat(agent_ip: str, second: int, offset: int, wrapped: bool = False) -> dict:
    record = {
        "type": "heartbeat",
        "agent_ip": agent_ip,
        "timestamp": "2020-01-01T00:00:00Z",
    }
    payload = {"log": json.dumps(record)} if wrapped else record
    return message(payload, msg_offset=offset, broker_time=at(second))


def test_topic_heartbeats_are_deduplicated_and_last_heartbeat_is_monotonic(deployment):
    last_heartbeats = {"edge": 0, "stale": 0, "ahead": 500, "silent": 0, None: 0}
    agents = [
        {"agent_ip": ip, "last_heartbeat": at(second)}
        for ip, second in last_heartbeats.items()
    ]
    first_batch = [heartbeat("edge", 70, 1, wrapped=True), heartbeat("stale", 69, 2)]
    deployment.run(
        queries.topic_heartbeat_liveness, agents=agents, topic_messages=first_batch * 2
    )
    deployment.crash()

    second_batch = [
        *first_batch,
        heartbeat("edge", 5, 3),
        heartbeat("ahead", 9, 4),
        heartbeat("unknown", 100, 5),
    ]
    liveness = deployment.run(
        queries.topic_heartbeat_liveness, topic_messages=second_batch
    )

    assert collect_sorted_values(liveness, "agent_ip", *liveness.columns[2:]) == [
        ("ahead", 1, at(9), at(500), "online"),
        ("edge", 2, at(70), at(70), "online"),
        ("silent", 0, None, at(0), "offline"),
        ("stale", 1, at(69), at(69), "offline"),
    ]


def test_topic_heartbeats_and_agent_calls_update_same_registry(spark, tmp_path):
    data_dir = str(tmp_path)
    registry_path = f"{tmp_path}/registry"
    write_input_file(tmp_path, "agents", [])
    write_input_file(
        tmp_path, "agent_calls", [make_registry_call("register", 1, "new", os="linux")]
    )
    write_input_file(tmp_path, "topic_messages", [heartbeat("new", 60, 1)])
    agent_registry_job(spark, data_dir, registry_path)

    queries.topic_heartbeat_liveness(spark, data_dir, registry=registry_path)

    agents = agent_registry_job(spark, data_dir, registry_path)
    assert collect_sorted_values(agents, "os", "last_heartbeat") == [("linux", at(60))]
