"""Tests for streaming detection rules: late data, arrival order, restarts and live runs."""

import json
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from fleetsentry.operators.joins import NUM_SALT_BUCKETS
from fleetsentry.plans.detection.rules import STREAMING_SALT_BUCKETS
from fleetsentry.plans.ingest.decoding import route_by_type
from fleetsentry.sources.tables import read_table, stream_table, table_path
from fleetsentry.sources.topics import FolderTopic, open_topic
from fleetsentry.streaming import detection, notifications, queries
from fleetsentry.streaming.runner import StreamRun
from tests.builders import (
    at,
    connection,
    write_input_file,
    doc,
    make_event,
    failure,
    login,
    message,
    sudo,
)
from tests.comparison import collect_sorted_values


def make_high_cpu_message(command: str) -> dict:
    return message({"type": "process", "cpu_p": 99, "command": command})


def test_window_is_emitted_once_when_failures_advance_watermark(deployment):
    def run_detection(*events):
        return collect_sorted_values(
            deployment.run(queries.stream_brute_force, telemetry=events), "failures"
        )

    assert run_detection(*[failure(1)] * 3, make_event("process", 3600)) == []
    assert (
        run_detection(failure(2), failure(3, user_name="bob"), failure(899, "other"))
        == []
    )
    assert run_detection(failure(900, "other")) == [5]
    deployment.crash()
    assert run_detection(*[failure(60)] * 5, failure(7200, "other")) == [5]


def test_sudo_joins_late_login_only_within_watermark(deployment, caplog):
    def run_detection(*events):
        alerts = deployment.run(queries.stream_privilege_escalation, telemetry=events)
        return collect_sorted_values(alerts, "login_time", "sudo_time")

    assert run_detection(sudo(130)) == []
    assert run_detection(login(30), login(9000), sudo(9000)) == [(at(30), at(130))]
    deployment.crash()
    assert "late rows" not in caplog.text
    assert run_detection(login(31)) == [(at(30), at(130))]
    assert "late rows" in caplog.text


@pytest.mark.parametrize("rule", ["brute_force", "privilege_escalation"])
def test_rules_evict_expired_state(spark, tmp_path, rule):
    hourly_times = range(0, 50 * 3600, 3600)
    write_input_file(
        tmp_path,
        "telemetry",
        [builder(t) for builder in (failure, login, sudo) for t in hourly_times],
    )
    events = stream_table(spark, str(tmp_path), "telemetry")
    run = StreamRun(f"{tmp_path}/progress")
    alerts = detection.build_streaming_rules()[rule](partial(route_by_type, events))

    query = run.append(rule, alerts, f"{tmp_path}/alerts")
    run.wait(query)

    num_state_rows = sum(
        state.numRowsTotal for state in query.lastProgress.stateOperators
    )
    assert (
        0
        < num_state_rows
        <= (3 if rule == "brute_force" else 2 + STREAMING_SALT_BUCKETS)
    )


@pytest.mark.parametrize(
    ("busy_hosts", "lanes"),
    [((), STREAMING_SALT_BUCKETS), (["10.0.0.1"], NUM_SALT_BUCKETS)],
)
def test_salted_join_preserves_all_pairs_and_evicts_state(
    spark, tmp_path, busy_hosts, lanes
):
    write_input_file(
        tmp_path,
        "telemetry",
        [login(0)] * 40 + [sudo(1)] * 3 + [login(9000), sudo(9000)],
    )
    events = stream_table(spark, str(tmp_path), "telemetry")
    run = StreamRun(f"{tmp_path}/progress")
    alerts = detection.live_privilege_escalation(
        partial(route_by_type, events), busy_hosts
    )

    query = run.append("pairs", alerts, f"{tmp_path}/alerts")
    run.wait(query)

    output = spark.read.parquet(f"{tmp_path}/alerts")
    pairs = collect_sorted_values(output, "login_id", "sudo_id")
    assert len(set(collect_sorted_values(output, "_metadata.file_name"))) > 1
    assert len(pairs) == len(set(pairs)) == 120
    assert query.lastProgress.stateOperators[0].numRowsTotal == 2 + lanes


@pytest.fixture
def first_states(monkeypatch):
    """Capture each stream's first-batch state operator metrics. Stop live runs once caught up."""
    state_metrics = []

    def drain_and_capture_metrics(run, stream):
        try:
            if run.live:
                stream.processAllAvailable()
            else:
                stream.awaitTermination()
            state_metrics.extend(stream.recentProgress[0].stateOperators)
        finally:
            stream.stop()

    monkeypatch.setattr(StreamRun, "wait", drain_and_capture_metrics)
    monkeypatch.setattr(queries, "StreamRun", partial(StreamRun, interval="1 second"))
    return state_metrics


@pytest.mark.parametrize(
    ("live", "copies"), [(False, 1), (True, STREAMING_SALT_BUCKETS)]
)
def test_one_off_backlog_distributes_account_without_replicating_sudo_events(
    spark, tmp_path, first_states, live, copies
):
    times = range(100, 20_000, 1000)
    write_input_file(
        tmp_path, "telemetry", [login(t) for t in times] + [sudo(t + 60) for t in times]
    )

    alerts = queries.stream_privilege_escalation(
        spark, str(tmp_path), queries.Job(live=live)
    )

    assert collect_sorted_values(alerts, "login_time", "sudo_time") == [
        (at(t), at(t + 60)) for t in times
    ]
    assert len(set(collect_sorted_values(alerts, "_metadata.file_name"))) > 1
    assert first_states[0].numRowsUpdated == (2 + copies) * len(times)


def test_sudo_buffered_by_backlog_run_joins_all_live_logins(
    spark, tmp_path, first_states
):
    for live, events in ((False, [sudo(130)]), (True, [login(30)] * 40)):
        write_input_file(tmp_path, "telemetry", events)
        config = queries.Job(f"{tmp_path}/home", live)
        alerts = queries.stream_privilege_escalation(spark, str(tmp_path), config)

    login_ids = collect_sorted_values(alerts, "login_id")
    assert len(login_ids) == len(set(login_ids)) == 40


def test_state_row_count_is_tracked_only_in_live_runs(spark, tmp_path, first_states):
    for live, events in ((False, [sudo(130)]), (True, [login(30)])):
        write_input_file(tmp_path, "telemetry", events)
        config = queries.Job(f"{tmp_path}/home", live)
        queries.stream_privilege_escalation(spark, str(tmp_path), config)

    assert [state.numRowsTotal for state in first_states] == [
        0,
        2 + STREAMING_SALT_BUCKETS,
    ]


def test_one_off_backlog_joins_duplicate_ids_and_empty_names_but_not_null_keys(
    spark, tmp_path
):
    events = [login(119, event_id=1), sudo(120, event_id=2, command=None)] * 2
    events += [login(0, None, "", event_id=3), sudo(119, "", event_id=4), sudo(120, "")]
    events += [
        login(0, user_name=None),
        sudo(1, None),
        login(None),
        sudo(None),
        sudo(119),
    ]
    events += [login(0, agent_ip=None), sudo(1, agent_ip=None)]
    write_input_file(tmp_path, "telemetry", events)

    alerts = queries.stream_privilege_escalation(spark, str(tmp_path))

    assert collect_sorted_values(alerts, "login_id", "sudo_id") == [(1, 2)] * 4 + [
        (3, 4)
    ]


def test_attack_session_spans_restarts_and_is_emitted_once(deployment):
    def run_sessionization(*events):
        attacks = deployment.run(queries.stream_attack_sessions, telemetry=events)
        return collect_sorted_values(
            attacks, "first_time", "last_time", "failures", "n_users", "n_hosts"
        )

    assert run_sessionization(*[failure(0)] * 3, failure(600, user_name=None)) == []
    assert (
        run_sessionization(
            failure(300, user_name="bob"), failure(901), failure(1499, "other")
        )
        == []
    )
    assert run_sessionization(failure(1500, "other")) == [(at(0), at(600), 5, 2, 1)]
    deployment.crash()
    assert run_sessionization(failure(9000, "other")) == [(at(0), at(600), 5, 2, 1)]


def test_attack_session_spans_midnight_and_tolerates_expired_failure_partitions(
    deployment,
):
    job = queries.stream_attack_sessions
    day_seconds = 86_400
    deployment.run(
        job, telemetry=[failure(0), failure(3 * day_seconds - 1, user_name="bob")]
    )
    for file in deployment.home.glob("output/failures/event_date=2024-01-01/*/*"):
        file.unlink()

    attacks = deployment.run(
        job, telemetry=[*[failure(3 * day_seconds)] * 4, failure(4 * day_seconds)]
    )

    assert collect_sorted_values(attacks, "failures", "n_users") == [(5, 2)]


def test_closed_session_lookup_prunes_other_buckets(deployment):
    other_failures = [failure(0, f"198.51.100.{octet}") for octet in range(40)]
    deployment.run(queries.stream_attack_sessions, telemetry=[failure(0)] * 5)
    (session_bucket,) = deployment.home.glob("output/failures/event_date=*/*")
    deployment.run(queries.stream_attack_sessions, telemetry=other_failures)
    for file in deployment.home.glob("output/failures/event_date=*/*/*"):
        if file.parent != session_bucket:
            file.unlink()

    attacks = deployment.run(queries.stream_attack_sessions, telemetry=[failure(9000)])

    assert collect_sorted_values(attacks, "failures") == [5]


def test_detection_job_reads_source_topic_once(spark, tmp_path):
    write_input_file(
        tmp_path,
        "topic_messages",
        [make_high_cpu_message("a"), message("plain"), message({"n": 1})],
    )
    raw_topic = FolderTopic(spark, table_path(str(tmp_path), "topic_messages"))
    run = StreamRun(f"{tmp_path}/progress")

    streams = detection.start_detections(
        raw_topic, open_topic(spark, str(tmp_path), "alerts"), run
    )
    run.wait(*streams)

    source_metrics = [
        source
        for stream in streams
        for progress in stream.recentProgress
        for source in progress.sources
    ]
    assert (
        sum(
            source.numInputRows
            for source in source_metrics
            if raw_topic.path in source.description
        )
        == 3
    )
    assert (
        sum(
            raw_topic.path in stream.lastProgress.sources[0].description
            for stream in streams
        )
        == 1
    )


def test_detection_job_does_not_duplicate_alerts_after_crash(deployment):
    deployment.run(
        queries.threat_detection_job, topic_messages=[make_high_cpu_message("a")]
    )
    deployment.crash()

    counts = deployment.run(
        queries.alert_batch_counts, topic_messages=[make_high_cpu_message("b")] * 2
    )

    assert collect_sorted_values(counts, *counts.columns) == [
        ("high_cpu", 0, 1),
        ("high_cpu", 1, 2),
    ]
    alert_topic = open_topic(
        deployment.spark, f"{deployment.home}/output", "security_alerts"
    )
    assert [
        json.loads(payload)
        for payload in collect_sorted_values(alert_topic.read(), "payload")
    ] == [
        {"alert_type": "HIGH_CPU", "command": command, "cpu_p": 99.0}
        for command in "abb"
    ]


def test_first_live_run_skips_backlog_and_terminates_when_any_stream_stops(
    spark, tmp_path
):
    write_input_file(tmp_path, "topic_messages", [make_high_cpu_message("old")])
    raw_topic = FolderTopic(spark, table_path(str(tmp_path), "topic_messages"))
    alert_topic = open_topic(spark, str(tmp_path), "alerts")
    run = StreamRun(f"{tmp_path}/progress", live=True, interval="200 milliseconds")

    streams = detection.start_detections(raw_topic, alert_topic, run)
    write_input_file(tmp_path, "topic_messages", [make_high_cpu_message("new")])
    for stream in streams:
        stream.processAllAvailable()
    streams[2].stop()
    run.wait(*streams)

    assert not spark.streams.active
    assert collect_sorted_values(detection.read_alerts(alert_topic), "command") == [
        "new"
    ]


def test_stream_failure_stops_other_streams(spark, tmp_path):
    def fail_batch(batch):
        raise OSError("made-up failure")

    write_input_file(tmp_path, "telemetry", [login(0)])
    events = stream_table(spark, str(tmp_path), "telemetry")
    run = StreamRun(f"{tmp_path}/p", True)

    with pytest.raises(StreamingQueryException, match="made-up failure"):
        run.wait(
            run.append("a", events, f"{tmp_path}/out"),
            run.each_batch("b", events, fail_batch),
        )

    assert not spark.streams.active


def test_live_enrichment_picks_up_new_registry_entry(spark, tmp_path):
    data_dir = str(tmp_path)
    topic = open_topic(spark, str(tmp_path), "alerts")
    write_input_file(tmp_path, "agents", [])
    write_input_file(tmp_path, "telemetry", [connection(1, "h:22")])
    query = notifications.start_enriched_alerts(
        stream_table(spark, data_dir, "telemetry"),
        lambda: read_table(spark, data_dir, "agents"),
        topic,
        StreamRun(f"{tmp_path}/progress", live=True, interval="200 milliseconds"),
    )

    query.processAllAvailable()
    write_input_file(tmp_path, "agents", [{"agent_ip": "10.0.0.1", "os": "linux"}])
    write_input_file(tmp_path, "telemetry", [connection(2, "h:22")])
    query.processAllAvailable()
    query.stop()

    alerts = detection.read_alerts(topic, notifications.ENRICHED_ALERT_FIELDS)
    assert collect_sorted_values(alerts, "event_time", "os") == [
        (at(1), None),
        (at(2), "linux"),
    ]


def test_search_hits_are_not_duplicated_after_crash(deployment):
    searches = [{"query_text": "disk error"}]
    job = queries.stream_search_alerts
    deployment.run(job, saved_searches=searches, syslog_docs=[doc(9000, "ERROR: disk")])
    deployment.crash()
    hits = deployment.run(job, syslog_docs=[doc(1, "disk error"), doc(2, "disk")])
    assert collect_sorted_values(hits, "event_time") == [at(1), at(9000)]


def test_batches_have_unique_names_across_checkpoints_and_use_aqe(spark, tmp_path):
    write_input_file(tmp_path, "telemetry", [login(0)])
    counts = stream_table(spark, str(tmp_path), "telemetry").groupBy("agent_ip").count()
    aqe_by_batch = {}

    def record_aqe_setting(batch):
        assert collect_sorted_values(batch.rows, "count") == [1]
        aqe_by_batch[batch.name] = batch.rows.sparkSession.conf.get(
            "spark.sql.adaptive.enabled"
        )

    for checkpoint in ("first", "second"):
        run = StreamRun(f"{tmp_path}/{checkpoint}")
        run.wait(run.each_batch("counts", counts, record_aqe_setting, "update"))

    assert list(aqe_by_batch.values()) == ["true", "true"]
