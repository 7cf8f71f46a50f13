"""Tests for parsing raw lines into typed rows. All log lines, valid and malformed, are synthetic."""

from datetime import UTC, datetime
from functools import partial

import pytest

from fleetsentry.plans.ingest import command_output, log_lines
from tests.builders import START, at, table
from tests.comparison import collect_sorted_values


@pytest.fixture
def parse(spark):
    def run_parser(parser, tag: str, lines: list, *columns: str) -> list[tuple]:
        raw_df = table(
            spark, "raw_lines", [{"tag": tag, "line": line} for line in lines]
        )
        return [
            values[1:]
            for values in collect_sorted_values(parser(raw_df), "line_id", *columns)
        ]

    return run_parser


def test_syslog_infers_latest_year_with_timestamp_at_most_one_day_ahead(parse):
    lines = [
        "Jan  1 00:00:05 web-1 cron[7]:  started\nagain",
        "Dec 31 23:59:59 web-1 ",
        "Jan 2 00:00:00 web-1 a day ahead",
        "Jan 2 00:00:01 web-1 too far ahead",
        "Feb 30 00:00:00 web-1 no such day",
        "JAN 1 00:00:00 web-1 no such month",
        "Jan   1 00:00:05 web-1 too much padding",
        None,
    ]
    assert parse(
        log_lines.syslog_events, "syslog", lines, "event_time", "host", "message"
    ) == [
        (at(5), "web-1", "cron[7]:  started\nagain"),
        (at(-1), "web-1", ""),
        (at(86_400), "web-1", "a day ahead"),
        (datetime(2023, 1, 2, 0, 0, 1, tzinfo=UTC), "web-1", "too far ahead"),
        (None, "web-1", "no such day"),
        (None, "web-1", "no such month"),
        (None, None, lines[6]),
    ]


def test_rotated_logs_use_header_timestamp(parse):
    lines = ["Dec 30 00:00:05 web-1 Failed password", "Failed password"]
    timestamps = parse(log_lines.timed_by_header, "auth", lines, "collected_at")
    assert timestamps == [(at(5 - 2 * 86_400),), (START,)]
    assert (
        parse(log_lines.timed_by_header, "ps", lines, "collected_at") == [(START,)] * 2
    )


AUTH_LINES = [
    "sshd[9]: Failed password for root from 203.0.113.7 port 4022 ssh2",
    "sshd[9]: Failed password for invalid user bob from ::1 port x port 99999999999",
    "sshd[9]: Failed password for invalid user  Accepted password sudo: COMMAND=",
    "sshd[9]: Accepted password for alice from 203.0.113.7 port 4022 ssh2",
    "sshd[9]: Accepted publickey for alice from 203.0.113.7 port 4022 ssh2",
    'sudo:   alice : USER=root ; COMMAND=/bin/sh -c "COMMAND=id" ',
    "sudo: pam_unix(sudo:session): session closed for user root",
]


def test_auth_lines_are_classified_by_first_matching_type(parse):
    columns = ("user_name", "invalid_user", "source_ip", "source_port")
    assert parse(log_lines.auth_failures, "auth", AUTH_LINES, *columns) == [
        ("root", False, "203.0.113.7", 4022),
        ("bob", True, "::1", None),
        (None, True, None, None),
    ]
    logins = parse(
        log_lines.auth_successes, "auth", AUTH_LINES, "user_name", "source_ip"
    )
    assert logins == [("alice", "203.0.113.7")]
    sudo_commands = parse(
        log_lines.sudo_commands, "auth", AUTH_LINES, "user_name", "command"
    )
    assert sudo_commands == [("alice", '/bin/sh -c "COMMAND=id" ')]


def test_json_parser_ignores_payload_host_and_enforces_byte_limit(parse):
    lines = [
        '{"type":"process","agent_ip":"forged","timestamp":"2024-01-01T00:00:09Z","pid":7}',
        '{"type":"process","timestamp":"soon","pid":"7","cpu_p":2}',
        '{"type":"process","command":"say "hi""}',
        '{"a":"' + "é" * 255_996 + '"}',
        '{"a":"' + "é" * 255_996 + 'x"}',
    ]
    columns = ("agent_ip", "event_type", "event_time", "pid", "cpu_p")
    assert parse(log_lines.json_log_events, "agent", lines, *columns) == [
        ("10.0.0.1", "process", at(9), 7, None),
        ("10.0.0.1", "process", START, None, 2.0),
        ("10.0.0.1", None, START, None, None),
    ]


def test_parses_ps_output(parse):
    lines = [
        "USER PID %CPU %MEM VSZ RSS TTY STAT START TIME COMMAND",
        " root  42\t175.5  1. 1000 200 ?  R  00:00  0:01 /usr/bin/job   --id 7 ",
        "root x42 7,5",
        "root ",
    ]
    assert parse(
        command_output.process_snapshots, "ps", lines, "pid", "cpu_p", "command"
    ) == [
        (42, 175.5, "/usr/bin/job --id 7"),
        (None, None, ""),
    ]


def test_parses_ss_output(parse):
    lines = [
        'tcp ESTAB 0 0 10.0.0.1:40001 198.51.100.2:22 users:(("ssh",pid=5),("scp",pid=6))',
        'tcp ESTAB 0 0 10.0.0.1:40001 198.51.100.2:22 users:(("ssh",pid=5',
        "tcp ESTAB 0",
        'tcp\tLISTEN 0 128 0.0.0.0:22 0.0.0.0:* users:(("sshd",pid=1,fd=3))',
        "udp UNCONN 0 0 0.0.0.0:53 0.0.0.0:*",
    ]
    sockets = parse(
        command_output.network_connections, "ss", lines, "remote_address", "process"
    )
    assert sockets == [("198.51.100.2:22", "ssh"), ("198.51.100.2:22", ""), (None, "")]
    listeners = parse(
        command_output.listening_ports, "ss", lines, "local_address", "process"
    )
    assert listeners == [("0.0.0.0:22", "sshd")]


def test_parses_disk_usage_output(parse):
    lines = [
        "/dev/sda1  20G  15G  5.0G  75% /mnt/my disk",
        "/dev/sdb1 1G 1G 0 99%% /",
        "/dev/cut",
        "tmpfs  1G  0  1G  0% /dev/shm",
    ]
    actual = parse(
        command_output.disk_usage, "df", lines, "disk_available", "use_percent", "mount"
    )
    assert actual == [("5.0G", 75, "/mnt/my"), ("0", None, "/"), (None, None, None)]


@pytest.mark.parametrize(
    ("total", "available", "expected"),
    [
        (3000, 1000, (2000, 66)),
        (3000, 5000, (-2000, -66)),
        (0, 0, (0, None)),
        (3000, "n/a", (None, None)),
        (9 * 10**18, 1, (9 * 10**18 - 1, 99)),
    ],
)
def test_memory_percentage_truncates_toward_zero(parse, total, available, expected):
    lines = [f"MemAvailable: {available} kB", f"MemTotal: {total} kB", "MemTotal: 0 kB"]
    columns = ("mem_used_kb", "mem_used_percent")
    parser = partial(command_output.memory_usage, keep=["line_id"])
    assert parse(parser, "meminfo", lines, *columns) == [expected]
