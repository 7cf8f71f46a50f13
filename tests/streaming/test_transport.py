"""Tests that collection, relay, archiving and replay neither lose nor duplicate records."""

import json
from collections import Counter
from datetime import UTC, datetime, timedelta
from decimal import Decimal

import pytest

from fleetsentry.schemas import JSON_KEYS
from fleetsentry.sources.tables import stream_table, table_path
from fleetsentry.sources.topics import FolderTopic, open_topic
from fleetsentry.streaming import archive, collection, queries
from fleetsentry.streaming.runner import StreamRun
from tests.builders import at, write_input_file, doc, login, message
from tests.comparison import collect_rows, query_duckdb, collect_sorted_values
from tests.operators.test_json_objects import parse_strict_json_object

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def parse_event_time(payload: str) -> datetime | None:
    value = json.loads(payload, parse_float=Decimal, parse_int=Decimal).get(
        "@timestamp"
    )
    if isinstance(value, Decimal):
        return EPOCH + timedelta(microseconds=int(value * 10**6))
    try:
        return datetime.fromisoformat(value)
    except (TypeError, ValueError):
        return None


def test_archive_stores_each_message_exactly_once(spark, any_data_dir):
    expected = []
    for row in query_duckdb(any_data_dir, "SELECT DISTINCT * FROM topic_messages"):
        payload = row["payload"]
        doc_id = "{topic}-{partition_id}-{msg_offset}".format(**row)
        text = None if payload is None else payload.decode(errors="replace")
        if (
            text
            and text.encode() == payload
            and parse_strict_json_object(text) is not None
        ):
            content = (True, text, None)
            event_time = parse_event_time(text) or row["broker_time"]
        else:
            content = (False, None, text)
            event_time = row["broker_time"]
        expected.append(
            (doc_id, *content, event_time, event_time.astimezone(UTC).date())
        )

    docs = queries.log_archive_job(spark, any_data_dir)

    assert collect_sorted_values(docs, "doc_id", *docs.columns[4:]) == sorted(expected)


def test_archiving_is_idempotent_across_batches_and_checkpoint_loss(spark, tmp_path):
    for offsets in ([1, 2], [2, 3], [1, 4]):
        rows = [message({"@timestamp": n * 86_400}, msg_offset=n) for n in offsets]
        write_input_file(tmp_path, "topic_messages", rows)
    topic = FolderTopic(
        spark, table_path(str(tmp_path), "topic_messages"), batch_bytes=1
    )
    topic_archive = archive.TopicArchive(spark, f"{tmp_path}/logs")

    for checkpoint in ("first", "lost"):
        run = StreamRun(f"{tmp_path}/{checkpoint}")
        query = archive.start_log_archive(topic, topic_archive, run)
        run.wait(query)

    assert len(query.recentProgress) == 3
    assert collect_sorted_values(topic_archive.read(), "msg_offset") == [1, 2, 3, 4]


def test_archive_search_matches_values_but_not_keys(deployment):
    payloads = [{"user": "alice"}, {"command": "add user alice"}, "plain: user Alice"]
    hits = deployment.run(
        queries.search_topic_archive,
        topic_messages=[
            message(payload, msg_offset=n) for n, payload in enumerate(payloads)
        ],
        saved_searches=[{"query_text": "user alice"}],
    )
    assert collect_sorted_values(hits, "doc_id") == ["logs.raw-0-1", "logs.raw-0-2"]


def test_replay_filters_by_offset_and_persists_starting_offsets(deployment):
    def make_message(offset, second, partition=0):
        return message(
            "abc", msg_offset=offset, broker_time=at(second), partition_id=partition
        )

    first_batch = [
        make_message(1, -5),
        make_message(2, 0),
        make_message(3, -1),
        make_message(7, -1, partition=1),
    ]
    deployment.run(queries.replay_topic, topic_messages=first_batch)
    deployment.crash()

    summary = deployment.run(
        queries.replay_topic, topic_messages=[*first_batch, make_message(4, 200_000)]
    )

    assert collect_sorted_values(summary, *summary.columns) == [
        ("logs.raw", 0, 2, 4, 3, 9)
    ]


def build_expected_message(row: dict) -> dict:
    fields = {"@timestamp": row.pop("event_time").timestamp()}
    first_entry_by_core = {
        core["core"]: core for core in reversed(row.pop("cores", None) or []) if core
    }
    for core_id, core in first_entry_by_core.items():
        if core.pop("core") is not None:
            fields |= {f"cpu{core_id}.{name}": value for name, value in core.items()}
    fields |= {JSON_KEYS.get(name, name): value for name, value in row.items()}
    excluded_keys = ("event_id", "doc_id", "received_at")
    return {
        key: value
        for key, value in fields.items()
        if value is not None and key not in excluded_keys
    }


def test_all_timestamped_records_are_relayed_as_flat_json(spark, any_data_dir):
    expected = Counter(
        (table_name, frozenset(build_expected_message(row).items()))
        for table_name in ("telemetry", "cpu_samples", "syslog_docs")
        for row in query_duckdb(
            any_data_dir, f"FROM {table_name} WHERE event_time IS NOT NULL"
        )
    )

    actual = Counter()
    for row in collect_rows(queries.raw_relay_job(spark, any_data_dir)):
        fields = json.loads(row["payload"])
        actual[row["origin"], frozenset(fields.items())] += 1
        assert (row["agent_ip"], row["n_keys"]) == (fields.get("agent_ip"), len(fields))
        assert row["event_time"] == parse_event_time(row["payload"])

    assert actual == expected


def test_relay_resumes_after_crash_and_quarantines_null_timestamps(spark, deployment):
    initial_inputs = {
        "telemetry": [login(1)],
        "cpu_samples": [],
        "syslog_docs": [doc(None, "untimed")],
    }
    deployment.run(queries.raw_relay_job, **initial_inputs)
    deployment.crash()

    relayed = deployment.run(queries.raw_relay_job, syslog_docs=[doc(2, "text")])

    assert collect_sorted_values(relayed, "event_time") == [at(1), at(2)]
    quarantined = spark.read.parquet(f"{deployment.home}/output/untimed")
    assert collect_sorted_values(quarantined, "origin", "message") == [
        ("syslog_docs", "untimed")
    ]


def test_collection_adds_host_metadata_and_publishes_snapshot_once(spark, deployment):
    # Synthetic lines, one of which spoofs another host's agent_ip.
    memory_lines = [
        {"tag": "meminfo", "line": line}
        for line in ("MemTotal: 8 kB", "MemAvailable: 2 kB")
    ]
    spoofed_line = {
        "tag": "agent",
        "line": '{"type":"process","agent_ip":"forged","pid":7}',
    }
    plain_text_line = {"tag": "agent", "line": "oops"}

    for lines in ([*memory_lines, spoofed_line], [memory_lines[0], plain_text_line]):
        deployment.run(queries.log_collection_job, raw_lines=lines)
        deployment.crash()

    topic = open_topic(spark, f"{deployment.home}/output", "logs.raw")
    records = [
        json.loads(payload)
        for payload in collect_sorted_values(topic.read(), "payload")
    ]
    metadata = [
        (record["agent_ip"], record["hostname"], record["@timestamp"])
        for record in records
    ]
    assert metadata == [("10.0.0.1", "web-1", 1704067200)] * 3
    records_by_type = {record.get("type"): record for record in records}
    assert records_by_type["memory_detail"]["mem_used_percent"] == 75
    assert (records_by_type["process"]["pid"], records_by_type[None]["log"]) == (
        7,
        "oops",
    )


@pytest.mark.parametrize(
    ("job", "name", "row", "count"),
    [
        (queries.log_archive_job, "topic_messages", message("text"), "count(*)"),
        (queries.replay_topic, "topic_messages", message("text"), "sum(n_messages)"),
        (
            queries.log_collection_job,
            "raw_lines",
            {"tag": "syslog", "line": "x"},
            "sum(n_records)",
        ),
    ],
)
def test_reads_file_with_old_modification_time(deployment, job, name, row, count):
    deployment.run(job, **{name: [row]})
    write_input_file(deployment.data_dir, name, [row], days_old=10)
    assert deployment.run(job).selectExpr(count).first()[0] == 2


def meminfo(second: int, *lines: str) -> list[dict]:
    return [
        {"tag": "meminfo", "collected_at": at(second), "line": line} for line in lines
    ]


def memory_records(topic) -> list[tuple]:
    records = [
        json.loads(payload)
        for payload in collect_sorted_values(topic.read(), "payload")
    ]
    keys = ("mem_total_kb", "mem_free_kb", "mem_used_percent")
    return sorted(
        (record.get("revision", 0), *map(record.get, keys)) for record in records
    )


def test_snapshot_split_across_batches_is_merged_and_counted_once(spark, deployment):
    for lines in (
        ["MemTotal: 8 kB"],
        ["MemFree: 1 kB", "MemAvailable: 2 kB"],
        ["MemFree: 1 kB"],
    ):
        counts = deployment.run(
            queries.log_collection_job, raw_lines=meminfo(0, *lines)
        )
        deployment.crash()

    topic = open_topic(spark, f"{deployment.home}/output", "logs.raw")
    assert memory_records(topic) == [(0, 8, None, None), (1, 8, 1, 75)]
    assert collect_sorted_values(counts, "record_type", "n_records") == [
        ("memory_detail", 1)
    ]


def test_live_run_buffers_snapshot_until_complete_or_timed_out(spark, tmp_path):
    write_input_file(
        tmp_path,
        "raw_lines",
        meminfo(0, "MemTotal: 8 kB") + meminfo(1, "MemTotal: 9 kB"),
    )
    topic = open_topic(spark, str(tmp_path), "out")
    run = StreamRun(f"{tmp_path}/p", True, "1 second")
    lines = stream_table(spark, str(tmp_path), "raw_lines")
    non_memory_query, memory_query = collection.start_log_collection(lines, topic, run)
    non_memory_query.stop()

    def process_lines(rows: list[dict]) -> list[tuple]:
        write_input_file(tmp_path, "raw_lines", rows)
        memory_query.processAllAvailable()
        return memory_records(topic)

    try:
        assert process_lines([]) == []
        assert process_lines(meminfo(0, "MemFree: 1 kB", "MemAvailable: 2 kB")) == [
            (0, 8, 1, 75)
        ]
        assert process_lines(meminfo(601, "MemTotal: 7 kB")) == [
            (0, 8, 1, 75),
            (0, 9, None, None),
        ]
    finally:
        memory_query.stop()


def test_raw_lines_trigger_all_four_rules(deployment):
    # Synthetic log lines that simulate an intrusion.
    lines = [
        *[("auth", 1, "sshd[9]: Failed password for bob from 203.0.113.7 port 1")] * 5,
        ("auth", 2, "sshd[9]: Accepted password for bob from 203.0.113.7 port 1"),
        ("auth", 3, "sudo: bob : COMMAND=/bin/sh"),
        ("ss", 4, "tcp ESTAB 0 0 10.0.0.1:4000 10.0.0.2:22"),
        ("ps", 5, "bob 7 99.0 1.0 0 0 ? R 00:00 0:01 ./miner"),
        ("auth", 900, "sshd[9]: Failed password for eve from 203.0.113.8 port 1"),
    ]
    rows = [
        {"tag": tag, "collected_at": at(second), "line": line}
        for tag, second, line in lines
    ]

    alerts = deployment.run(queries.collected_log_alerts, raw_lines=rows)

    assert collect_sorted_values(alerts, "event_time", "alert_type", "detail") == [
        (at(0), "BRUTE_FORCE", None),
        (at(3), "PRIV_ESCALATION", "/bin/sh"),
        (at(4), "SUSPICIOUS_PORT", "10.0.0.2:22"),
        (at(5), "HIGH_CPU", "./miner"),
    ]
