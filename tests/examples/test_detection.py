"""Threshold boundary tests for password guessing, intrusion, triage and threat hunting queries."""

import math

from pytest import approx

from tests.builders import (
    at,
    connection,
    doc,
    make_event,
    failure,
    login,
    message,
    sudo,
)

DAY = 86_400


def verdict(source_ip: str, hostile: bool | None, seconds: int = 0) -> dict:
    return {"source_ip": source_ip, "hostile": hostile, "reviewed_at": at(seconds)}


def test_password_spraying(answer):
    users = ["", *"abcdefghA"]
    attempts = {
        "edge": [*users, "a", "a"],
        "few": [*users[1:], None],
        "insistent": [*users, *"aaa"],
    }
    events = [
        failure(3599, source, user) for source in attempts for user in attempts[source]
    ]
    events.append(failure(3600, "few", "z"))
    columns = "source_ip n_users failures max_per_user n_hosts"
    assert answer("password_spraying", columns, telemetry=events) == [
        ("edge", 10, 12, 3, 1)
    ]


def test_distributed_guessing(answer):
    events = [failure(0, source) for source in "eeddcba"]
    events += [failure(0, source, "bob") for source in [*"aabcd", None]]
    columns = "user_name n_sources failures top_source top_failures"
    assert answer("distributed_guessing", columns, telemetry=events) == [
        ("root", 5, 7, "d", 2)
    ]


def test_attack_campaigns(answer):
    events = [
        failure(0, "c"),
        failure(3599, "b"),
        failure(0, "b", "bob"),
        failure(9, "a", "bob"),
    ]
    events += [failure(3600, "later"), failure(0, "other", agent_ip="elsewhere")]
    columns = "source_ip campaign n_sources campaign_failures"
    assert answer("attack_campaigns", columns, telemetry=events) == [
        *[(source, "a", 3, 4) for source in "abc"],
        ("later", "later", 1, 1),
        ("other", "other", 1, 1),
    ]


def test_similar_attackers(answer):
    user_ids = {"a": range(17), "b": range(3, 20), "c": range(7, 24), "d": range(7, 24)}
    user_ids |= {"short": range(50, 59), "short too": range(50, 59)}
    events = [
        failure(0, source, f"user{n}") for source in user_ids for n in user_ids[source]
    ] * 2
    assert answer(
        "similar_attackers", "source_a source_b n_shared n_either", telemetry=events
    ) == [
        ("a", "b", 14, 20),
        ("c", "d", 17, 17),
    ]


def test_lateral_movement(answer):
    events = [failure(0, "x", agent_ip="a")] * 5 + [
        failure(-1, "x", agent_ip="too late")
    ] * 5
    hops = [
        (600, "x", "a"),
        (600, "x", "too late"),
        (600, "a", "same time"),
        (601, "a", "b"),
    ]
    hops += [(602, "b", "c"), (900, "a", "c")]
    events += [login(seconds, source, agent_ip=host) for seconds, source, host in hops]
    assert answer(
        "lateral_movement", "agent_ip reached_at min_hops", telemetry=events
    ) == [
        ("a", at(600), 0),
        ("b", at(601), 1),
        ("c", at(602), 1),
    ]


def test_sudo_attribution(answer):
    events = [
        login(0, event_id=-2),
        login(0, event_id=-1),
        login(0, user_name=None, event_id=-3),
    ]
    events += [sudo(-1), sudo(0), sudo(1, None), sudo(DAY // 2), sudo(DAY // 2 + 1)]
    actual = answer("sudo_attribution", "sudo_time login_id", telemetry=events)
    assert [login_id for _, login_id in actual] == [None, -1, None, -1, None]


def test_new_login_sources(answer):
    first_logins = {"home": 0, "soon": DAY - 1, "edge": DAY, "twin": DAY}
    events = [
        login(seconds + offset, source)
        for source, seconds in first_logins.items()
        for offset in (0, DAY)
    ]
    assert answer(
        "new_login_sources", "source_ip first_time known_sources", telemetry=events
    ) == [
        ("edge", at(DAY), 2),
        ("twin", at(DAY), 2),
    ]


def test_alert_throttling(answer):
    events = [
        make_event("process", seconds, cpu_p=51.0)
        for seconds in (0, 0, 1799, 1800, 3599, 3601)
    ]
    events += [make_event("process", -5, cpu_p=50.0), connection(1, "h:22")]
    assert answer(
        "alert_throttling", "alert_type notified_at n_suppressed", telemetry=events
    ) == [
        ("HIGH_CPU", at(0), 2),
        ("HIGH_CPU", at(1800), 1),
        ("HIGH_CPU", at(3601), 0),
        ("SUSPICIOUS_PORT", at(1), 0),
    ]


def test_alert_context(answer):
    alerts = [
        make_event("process", seconds, cpu_p=99.0, event_id=seconds)
        for seconds in (0, 1000, 5000)
    ]
    doc_times = [3, -3, -0.5, 4, 5, 6, 700, 1301]
    docs = [doc(seconds, "text", doc_id=n) for n, seconds in enumerate(doc_times)]
    columns = "event_id nearness doc_id offset_seconds"
    assert answer("alert_context", columns, telemetry=alerts, syslog_docs=docs) == [
        (0, 1, 2, -1),
        (0, 2, 0, 3),
        (0, 3, 1, -3),
        (0, 4, 3, 4),
        (0, 5, 4, 5),
        (1000, 1, 6, -300),
        (5000, 0, None, None),
    ]


def test_rare_programs(answer):
    events = [make_event("process", 0, command="ls", agent_ip=host) for host in "abc"]
    events += [
        make_event("process", 7, command="\tnc -l", agent_ip="b"),
        sudo(0, command=" "),
    ]
    events += [sudo(None, command="nc", agent_ip=host) for host in ("a", "a", None)]
    columns = "program hosts n_events first_seen via_sudo"
    assert answer("rare_programs", columns, telemetry=events) == [
        ("nc", ["a", "b"], 3, at(7), True)
    ]


def test_brute_force_backtest(answer):
    events = (
        [failure(0, "bad")] * 3 + [failure(300, "bad")] * 2 + [failure(0, "good")] * 2
    )
    events += [login(0, "quiet"), *[failure(0, "unjudged")] * 4]
    verdicts = [verdict("bad", True), verdict("quiet", True), verdict("good", False)]
    columns = "min_failures n_alerts precision recall"
    actual = answer(
        "brute_force_backtest", columns, telemetry=events, source_verdicts=verdicts
    )
    assert actual[:4] == [
        (2, 4, 0.5, 0.5),
        (3, 2, 1, 0.5),
        (4, 1, None, 0),
        (5, 0, None, 0),
    ]


def test_hostile_source_sweep(answer):
    verdicts = [verdict("::1", True), verdict("::1", None, 9), verdict("bare", True)]
    verdicts += [verdict("cleared", True), verdict("cleared", False)]
    events = [
        failure(5, "::1"),
        login(None, "::1", "bob"),
        login(7, "::1", None),
        login(0, "cleared"),
    ]
    events += [
        connection(-3, "[::1]:22"),
        connection(1, "::1"),
        connection(None, "bare", agent_ip=None),
    ]
    columns = (
        "source_ip agent_ip failures logins connections accounts first_seen last_seen"
    )
    assert answer(
        "hostile_source_sweep", columns, telemetry=events, source_verdicts=verdicts
    ) == [
        ("::1", "10.0.0.1", 1, 2, 1, ["bob"], at(-3), at(7)),
        ("bare", None, 0, 0, 1, [], None, None),
    ]


def test_decoded_event_alerts(answer):
    account = {"agent_ip": "a", "user": "bob", "source_ip": "x"}
    payloads = [
        {"type": "auth_success", "timestamp": at(1), **account},
        account
        | {
            "type": "sudo_command",
            "timestamp": at(120),
            "command": "id",
            "source_ip": "y",
        },
        {
            "type": "network_connection",
            "remote_address": "h:22",
            "command": "ssh",
            **account,
        },
        {
            "type": "process",
            "timestamp": at(2),
            "cpu_p": 51,
            "command": "mine",
            **account,
        },
        *[{"type": "auth_failure", "timestamp": at(299), "agent_ip": "a"}] * 5,
    ]
    messages = [
        message(payload, msg_offset=n) for n, payload in enumerate(payloads)
    ] * 2
    columns = (
        "alert_type event_time agent_ip source_ip detail failures doc_id login_doc_id"
    )
    assert answer("decoded_event_alerts", columns, topic_messages=messages) == [
        ("BRUTE_FORCE", at(0), None, None, None, 5, None, None),
        ("HIGH_CPU", at(2), "a", None, "mine", None, "logs.raw-0-3", None),
        (
            "PRIV_ESCALATION",
            at(120),
            "a",
            "x",
            "id",
            None,
            "logs.raw-0-1",
            "logs.raw-0-0",
        ),
        ("SUSPICIOUS_PORT", None, "a", None, "h:22", None, "logs.raw-0-2", None),
    ]


def test_unusual_sudo_commands(answer):
    baseline_events = [
        sudo(DAY - 1, command=command) for command in ("ab", "ab", "abb", "c")
    ]
    current_events = [sudo(DAY, command=command) for command in ("ab", "ab", "bax")]
    columns = "command n_events seen_before surprise"
    assert answer(
        "unusual_sudo_commands", columns, telemetry=baseline_events + current_events
    ) == [
        ("ab", 2, True, approx(math.log2(5 / 3))),
        ("bax", 1, False, approx((math.log2(4) + math.log2(5)) / 2)),
    ]
