"""End-to-end tests for CLI commands, chained as an operator would run them."""

import pytest

from fleetsentry import cli
from fleetsentry.jobs.backfill import open_alert_table
from fleetsentry.sources.topics import open_topic
from fleetsentry.streaming.detection import read_alerts
from tests.builders import backdate, connection, write_input_file, doc
from tests.comparison import collect_sorted_values


@pytest.fixture
def command(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    return lambda command_line: cli.main(command_line.split())


def test_list_prints_query_descriptions(command, capsys):
    command("list")
    assert "Process samples above 50 percent CPU." in capsys.readouterr().out


def test_pipeline_processes_text_file_end_to_end(spark, command, tmp_path, capsys):
    (tmp_path / "files").mkdir()
    # Synthetic ps output.
    (tmp_path / "files" / "ps.txt").write_text(
        "bob 7 99.0 1.0 0 0 ? R 00:00 0:01 ./miner\n"
    )
    source_args = f"--source {tmp_path}/topics"
    stream_args = f"{source_args} --checkpoint {tmp_path}/progress"

    command(
        f"collect {stream_args} --files {tmp_path}/files --tag ps --host 10.0.0.7 web-7"
    )
    command(f"detect {stream_args}")
    command(f"archive {stream_args} --archive {tmp_path}")
    command(f"search MINER --archive {tmp_path} --field pid 7 --since 2020-01-01")
    command(f"replay {stream_args} --since 2020-01-01 --output {tmp_path}/replayed")
    command(f"decode --source {tmp_path} --topic replayed --output {tmp_path}/events")
    command(f"backfill --events {tmp_path}/events --output {tmp_path}/alerts")
    command(f"expire --archive {tmp_path} --retained-days 2")
    command(f"export --archive {tmp_path} --output {tmp_path}/bulk")

    alerts = read_alerts(open_topic(spark, f"{tmp_path}/topics", "security_alerts"))
    assert collect_sorted_values(alerts, "agent_ip", "command") == [
        ("10.0.0.7", "./miner")
    ]
    assert collect_sorted_values(spark.read.parquet(f"{tmp_path}/logs"), "is_json") == [
        True
    ]
    assert "./miner" in capsys.readouterr().out
    assert collect_sorted_values(
        spark.read.parquet(f"{tmp_path}/events"), "hostname"
    ) == ["web-7"]
    assert collect_sorted_values(
        open_alert_table(spark, f"{tmp_path}/alerts").read(), "command"
    ) == ["./miner"]
    assert (
        sum(
            file.read_text().count("./miner") for file in tmp_path.glob("bulk/*/part-*")
        )
        == 1
    )


def test_collect_reads_old_rotated_files_and_reports_lines_without_host(
    spark, command, tmp_path, caplog
):
    host_dir = tmp_path / "files" / "agent_ip=10.0.0.7"
    host_dir.mkdir(parents=True)
    collect_command = f"collect --source {tmp_path} --checkpoint {tmp_path}/progress --tag syslog --rotated"
    (host_dir.parent / "stray").write_text("one\ntwo\n")
    for filename, days_old in (("messages", 0), ("messages.1", 10)):
        # Synthetic log line.
        (host_dir / filename).write_text("Jan  1 00:00:05 web-7 started\n")
        backdate(host_dir / filename, days_old)
        command(f"{collect_command} --files {host_dir.parent}")

    assert open_topic(spark, str(tmp_path), "logs.raw").read().count() == 2
    assert "Skipped 2 lines" in caplog.text


def test_run_backfill_and_cleanup_on_data_directory(spark, command, tmp_path, capsys):
    write_input_file(
        tmp_path, "telemetry", [connection(0, "h:22"), connection(86_400, "h:23")]
    )
    write_input_file(tmp_path, "syslog_docs", [doc(0, "old"), doc(86_400, "new")])

    command(f"run suspicious_ports --data {tmp_path} --save {tmp_path}/saved")
    command(
        f"backfill --data {tmp_path} --output {tmp_path}/alerts --first-day 2024-01-02"
    )
    command(f"run archive_cleanup --data {tmp_path} --home {tmp_path}/archive")
    command(f"cleanup --archive {tmp_path}/archive --retained-days 1")

    assert collect_sorted_values(
        spark.read.parquet(f"{tmp_path}/saved"), "suspicious_port"
    ) == ["22", "23"]
    assert collect_sorted_values(
        open_alert_table(spark, f"{tmp_path}/alerts").read(), "suspicious_port"
    ) == ["23"]
    assert capsys.readouterr().out.rstrip().endswith("event_date=2024-01-01")


def test_batch_query_rejects_live_flag(command, tmp_path):
    with pytest.raises(SystemExit, match="not a streaming job"):
        command(f"run high_cpu --data {tmp_path} --live")
