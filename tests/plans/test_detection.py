"""Boundary tests for detection rules and alert correlation."""

from pyspark.sql.functions import lit

from fleetsentry.plans.detection import guessing, intrusions, logins, rules, triage
from tests.builders import at, connection, make_event, failure, login, sudo, table
from tests.comparison import collect_sorted_values


def test_brute_force_requires_five_failures_in_one_window(spark):
    rows = [failure(299, "four")] * 4 + [
        failure(299, "split"),
        failure(300, "split"),
    ] * 3
    rows += [failure(1, None)] * 5 + [failure(None, "untimed")] * 5
    users = ["b", "a", "a", None, "C"]
    rows += [
        failure(n, "spread", user, agent_ip=f"host {n}") for n, user in enumerate(users)
    ]

    alerts = rules.brute_force(table(spark, "telemetry", rows), alert_time=lit(at(9)))

    assert collect_sorted_values(
        alerts, "source_ip", "failures", "users_attempted", "window_end"
    ) == [
        ("spread", 5, ["C", "a", "a", "b"], at(300)),
        (None, 5, ["root"] * 5, at(300)),
    ]
    assert collect_sorted_values(alerts, "alert_time") == [at(9)] * 2


def test_escalation_alerts_on_every_pair_within_exclusive_bounds(spark):
    rows = [login(100), login(100), login(100, user_name=None), sudo(101, None)]
    rows += [sudo(100 + gap) for gap in (-1, 0, 1, 119, 120)]
    rows += [sudo(101, "Root"), sudo(101, agent_ip="elsewhere")]
    alerts = rules.privilege_escalation(table(spark, "telemetry", rows))
    assert collect_sorted_values(alerts, "sudo_time") == [
        at(101),
        at(101),
        at(219),
        at(219),
    ]


def test_high_cpu_alerts_only_on_process_samples_above_threshold(spark):
    rows = [make_event("process", None, cpu_p=cpu) for cpu in (50.0, 50.1, 194.0, None)]
    rows += [
        make_event(event_type, 0, cpu_p=194.0)
        for event_type in (None, "PROCESS", "process ")
    ]
    assert collect_sorted_values(
        rules.high_cpu(table(spark, "telemetry", rows)), "cpu_p"
    ) == [50.1, 194.0]


def test_sliding_brute_force_detects_burst_across_window_boundary(spark):
    rows = [failure(899, "split"), failure(900, "split")] * 3
    rows += [failure(0, "slow")] * 4 + [failure(300, "slow")]
    episodes = guessing.sliding_brute_force(table(spark, "telemetry", rows))
    assert collect_sorted_values(episodes, *episodes.columns) == [
        ("split", at(900), at(900), 3, 6)
    ]


def test_intrusion_stages(spark):
    rows = [failure(0)] * 5 + [
        login(0),
        login(1, event_id=-1),
        login(600, event_id=-2),
        login(601),
    ]
    rows += [sudo(121), sudo(719, event_id=-3), sudo(719, event_id=-4)]
    rows += [connection(719, "h:22"), connection(720, "h:80")]
    rows += [connection(1319, "h:22", event_id=-5)]
    chains = intrusions.intrusion_chains(table(spark, "telemetry", rows))
    assert collect_sorted_values(
        chains, "login_id", "sudo_id", "connection_id", "stage"
    ) == [
        (-2, -4, -5, 3),
        (-1, None, None, 1),
    ]


def test_login_chain_breaks_after_twelve_hours(spark):
    rows = [
        login(0, "outside", agent_ip="a"),
        login(43_200, "a", agent_ip="b"),
        login(43_201, "b", agent_ip="c"),
        login(43_201, "a", agent_ip="d"),
        login(43_202, "c", "someone else", agent_ip="e"),
    ]
    origins = logins.login_chain_origins(table(spark, "telemetry", rows))
    assert collect_sorted_values(origins, "agent_ip", "origin_source", "hops") == [
        ("a", "outside", 0),
        ("b", "outside", 1),
        ("c", "outside", 2),
        ("d", "a", 0),
        ("e", "c", 0),
    ]


def test_incidents_count_escalation_burst_without_materializing_pairs(spark):
    rows = [login(0)] * 20_000 + [sudo(1)] * 20_000
    rows += [connection(601, "h:22"), connection(1202, "h:22")]
    incidents = triage.alert_incidents(table(spark, "telemetry", rows))
    assert collect_sorted_values(incidents, "opened_at", "n_alerts", "alert_types") == [
        (at(1), 400_000_001, ["PRIV_ESCALATION", "SUSPICIOUS_PORT"]),
        (at(1202), 1, ["SUSPICIOUS_PORT"]),
    ]
