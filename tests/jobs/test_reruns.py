"""Tests for idempotent reruns and incremental loads of batch jobs."""

import json
from datetime import date

from fleetsentry.jobs import (
    backfill,
    event_store,
    login_summaries,
    queries,
    search_index,
)
from fleetsentry.jobs.archive_cleanup import (
    clean_archive,
    open_document_archive,
    load_documents,
)
from fleetsentry.jobs.auth_alerts import write_auth_alerts
from fleetsentry.jobs.registry import update_attribute_history, update_registry
from tests.builders import (
    at,
    make_registry_call,
    connection,
    write_input_file,
    doc,
    failure,
    login,
    message,
    sudo,
    table,
)
from tests.comparison import collect_sorted_values

DAY = 86_400


def test_store_events_appends_only_new_messages(spark, tmp_path):
    first_batch = [
        message({"type": "process", "timestamp": at(0)}, msg_offset=1),
        message({"type": "../" * 200}, msg_offset=2),
    ]
    second_batch = [message({"type": "process", "timestamp": at(0)}, msg_offset=3)]
    for rows in (first_batch * 2, first_batch + second_batch):
        event_store.store_events(table(spark, "topic_messages", rows), str(tmp_path))

    events = event_store.read_events(spark, str(tmp_path))

    kinds = collect_sorted_values(events, "msg_offset", "event_kind")
    assert kinds == [(1, "process"), (2, "other"), (3, "process")]
    assert (tmp_path / "event_kind=process" / "event_date=2024-01-01").is_dir()


def test_backfill_overwrites_only_partitions_in_date_range(spark, tmp_path):
    alert_table = backfill.open_alert_table(spark, str(tmp_path))
    original_rows = [connection(day * DAY, "h:22") for day in range(4)]
    backfill.backfill_alerts(table(spark, "telemetry", original_rows), alert_table)
    corrected_rows = [login(DAY - 119), sudo(DAY - 1), sudo(DAY)] + [
        failure(3 * DAY)
    ] * 5

    events = table(spark, "telemetry", corrected_rows)
    backfill.backfill_alerts(events, alert_table, date(2024, 1, 2), date(2024, 1, 3))

    assert collect_sorted_values(alert_table.read(), "alert_date", "alert_type") == [
        (date(2024, 1, 1), "SUSPICIOUS_PORT"),
        (date(2024, 1, 2), "PRIV_ESCALATION"),
        (date(2024, 1, 4), "SUSPICIOUS_PORT"),
    ]


def test_auth_alerts_are_written_idempotently_as_json_without_nulls(spark, tmp_path):
    # Synthetic log line.
    line = {"tag": "auth", "line": "Failed password for root from 203.0.113.7"}
    for _ in range(2):
        alerts = write_auth_alerts(table(spark, "raw_lines", [line] * 5), str(tmp_path))

    (alert_json,) = collect_sorted_values(spark.read.text(alerts.inputFiles()), "value")

    assert json.loads(alert_json) == {
        "alert_type": "BRUTE_FORCE",
        "source_ip": "203.0.113.7",
        "failures": 5,
        "start_time": "2024-01-01T00:00:00.000000Z",
        "end_time": "2024-01-01T00:05:00.000000Z",
    }


def test_registry_merges_new_calls_into_stored_state(spark, tmp_path):
    first_batch = [make_registry_call("register", 1, "a", hostname="old")]
    second_batch = [
        make_registry_call("register", 2, "a", hostname="new"),
        make_registry_call("heartbeat", 3, "a"),
    ]
    for calls in (first_batch, second_batch, second_batch):
        empty_agents = table(spark, "agents", [])
        agents = update_registry(
            str(tmp_path), empty_agents, table(spark, "agent_calls", calls)
        )
    assert collect_sorted_values(agents, "hostname", "last_heartbeat") == [
        ("old", at(3))
    ]


def test_incremental_loads_extend_close_and_correct_attribute_history(spark, tmp_path):
    def make_registration(second, hostname, agent_ip="a"):
        return make_registry_call(
            "register", second, agent_ip, hostname=hostname, seq=second
        )

    first_batch = [
        make_registration(1, "x"),
        make_registration(3, "x"),
        make_registration(9, "z", "b"),
    ]
    second_batch = [
        make_registration(4, "x"),
        make_registration(5, None),
        make_registration(2, "logged late"),
    ]
    for calls in (first_batch, second_batch, second_batch):
        history = update_attribute_history(
            str(tmp_path), table(spark, "agent_calls", calls)
        )

    assert collect_sorted_values(
        history, "agent_ip", "revision", "hostname", "valid_to", "n_calls"
    ) == [
        ("a", 1, "x", at(2), 1),
        ("a", 2, "logged late", at(3), 1),
        ("a", 3, "x", at(5), 2),
        ("a", 4, None, None, 1),
        ("b", 1, "z", None, 1),
    ]


def test_clean_archive_is_idempotent(spark, tmp_path):
    times = [0, DAY, DAY, 5 * DAY, None, None]
    docs = [doc(time, "text", doc_id=doc_id) for doc_id, time in enumerate(times)]
    load_documents(
        open_document_archive(spark, str(tmp_path)), table(spark, "syslog_docs", docs)
    )
    archive = open_document_archive(spark, str(tmp_path))

    report_df = clean_archive(archive)

    assert collect_sorted_values(
        report_df, "event_date", "n_expired", "n_copies", "last_kept_id"
    ) == [
        (date(2024, 1, 1), 1, 0, None),
        (date(2024, 1, 2), 0, 1, 1),
        (date(2024, 1, 6), 0, 0, 3),
        (None, 0, 1, 4),
    ]
    assert len(archive.unused_folders()) == 3
    files = sorted(tmp_path.rglob("*"))
    assert (
        collect_sorted_values(clean_archive(archive), "n_before", "n_kept")
        == [(1, 1)] * 3
    )
    assert sorted(tmp_path.rglob("*")) == files


def test_cleanup_job_deletes_obsolete_files_and_rerun_writes_nothing(spark, tmp_path):
    times = [0, DAY, DAY, 5 * DAY, None, None]
    write_input_file(
        tmp_path,
        "syslog_docs",
        [doc(time, "text", doc_id=n) for n, time in enumerate(times)],
    )
    archive_dir = tmp_path / "archive"

    def run_cleanup() -> list[tuple]:
        report_df = queries.archive_cleanup(spark, str(tmp_path), str(archive_dir))
        return [row[1:] for row in collect_sorted_values(report_df, *report_df.columns)]

    first_report = run_cleanup()
    files = sorted(archive_dir.rglob("*"))
    assert first_report == [
        (1, 1, 0, 0, None),
        (2, 0, 1, 1, 1),
        (1, 0, 0, 1, 3),
        (2, 0, 1, 1, 4),
    ]
    assert spark.read.parquet(*map(str, archive_dir.rglob("*.parquet"))).count() == 3
    assert run_cleanup() == first_report and sorted(archive_dir.rglob("*")) == files

    write_input_file(
        tmp_path,
        "syslog_docs",
        [doc(DAY, "text", doc_id=-1), doc(5 * DAY, "new", doc_id=9)],
    )
    assert run_cleanup()[1:3] == [(3, 0, 2, 1, -1), (2, 0, 0, 2, 9)]


def test_rules_and_backfill_read_decoded_events(spark, tmp_path):
    account = {"agent_ip": "a", "user": "bob"}
    payloads = [
        {"type": "auth_success", "timestamp": at(1), **account},
        {"type": "sudo_command", "timestamp": at(2), **account},
        {"type": "process", "cpu_p": 99},
    ]
    write_input_file(
        tmp_path,
        "topic_messages",
        [message(p, msg_offset=n) for n, p in enumerate(payloads)],
    )
    for _ in range(2):
        alerts = queries.decoded_event_alerts(spark, str(tmp_path), f"{tmp_path}/home")
        assert collect_sorted_values(alerts, "doc_id") == [
            "logs.raw-0-1",
            "logs.raw-0-2",
        ]

    alert_table = backfill.open_alert_table(spark, f"{tmp_path}/home/alerts")
    backfill.backfill_alerts(
        event_store.read_events(spark, f"{tmp_path}/home/events"), alert_table
    )
    assert collect_sorted_values(alert_table.read(), "login_id") == [
        "logs.raw-0-0",
        None,
    ]


def test_indexing_overlapping_batches_matches_single_load(spark, tmp_path):
    texts = ["b a B", "a", None, "c a"]
    docs = [doc(0, text, doc_id=doc_id) for doc_id, text in enumerate(texts)]
    for batch in (docs[:2], docs[1:], docs):
        search_index.index_documents(table(spark, "syslog_docs", batch), str(tmp_path))

    term_stats = search_index.compute_term_statistics(
        search_index.read_postings(spark, str(tmp_path))
    )

    assert collect_sorted_values(term_stats, *term_stats.columns) == [
        ("a", 3, 3, 0, 3),
        ("b", 1, 2, 0, 0),
        ("c", 1, 1, 3, 3),
    ]


def test_daily_login_summaries_merge_across_days(spark, tmp_path):
    summary_table = login_summaries.open_summary_table(spark, str(tmp_path))
    first_batch = [failure(0, "a", ""), failure(0, "b", None)]
    second_batch = [failure(DAY, "b", None)]
    for batch in (first_batch, second_batch, second_batch):
        login_summaries.summarize_logins(
            table(spark, "telemetry", batch), summary_table
        )

    estimates = login_summaries.estimate_distinct_counts(summary_table.read())

    assert collect_sorted_values(
        estimates, "span", "n_events", "est_sources", "est_users"
    ) == [
        ("2024-01-01", 2, 2, 1),
        ("2024-01-02", 1, 1, 0),
        ("all", 3, 2, 1),
    ]
