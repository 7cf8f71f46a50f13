"""Tests for events at or before the Unix epoch, which hosts send after a clock reset."""

from fleetsentry.streaming import queries
from tests.builders import START, at, failure, login, sample, sudo
from tests.comparison import collect_sorted_values

EPOCH_OFFSET_SECONDS = -START.timestamp()


def test_login_joins_sudo_at_and_before_epoch(deployment):
    events = [
        login(EPOCH_OFFSET_SECONDS),
        sudo(EPOCH_OFFSET_SECONDS + 10),
        login(EPOCH_OFFSET_SECONDS - 500),
        sudo(EPOCH_OFFSET_SECONDS - 499),
    ]
    alerts = deployment.run(queries.stream_privilege_escalation, telemetry=events)
    assert sorted(collect_sorted_values(alerts, "login_time", "sudo_time")) == [
        (at(EPOCH_OFFSET_SECONDS - 500), at(EPOCH_OFFSET_SECONDS - 499)),
        (at(EPOCH_OFFSET_SECONDS), at(EPOCH_OFFSET_SECONDS + 10)),
    ]


def test_pre_epoch_window_stays_open_until_watermark_advances(deployment):
    def run_detection(*events):
        alerts = deployment.run(queries.stream_brute_force, telemetry=events)
        return collect_sorted_values(alerts, "window_start", "window_end", "failures")

    start = EPOCH_OFFSET_SECONDS - 3600
    assert run_detection(*[failure(start)] * 5) == []
    assert run_detection(failure(start + 1), failure(0)) == [
        (at(start), at(start + 300), 6)
    ]


def test_pre_epoch_failures_trigger_early_warning(deployment):
    warnings = deployment.run(
        queries.stream_early_warnings, telemetry=[failure(EPOCH_OFFSET_SECONDS - 1)] * 5
    )
    assert collect_sorted_values(warnings, "window_start", "last_failure") == [
        (at(EPOCH_OFFSET_SECONDS - 300), at(EPOCH_OFFSET_SECONDS - 1))
    ]


def test_pre_epoch_attack_session_is_detected(deployment):
    events = [
        *(failure(EPOCH_OFFSET_SECONDS - 1000 + second) for second in range(5)),
        failure(0),
    ]
    attacks = deployment.run(queries.stream_attack_sessions, telemetry=events)
    actual = collect_sorted_values(attacks, "first_time", "last_time", "n_users")
    assert actual == [
        (at(EPOCH_OFFSET_SECONDS - 1000), at(EPOCH_OFFSET_SECONDS - 996), 1)
    ]


def test_pre_epoch_sample_is_assigned_to_five_sliding_windows(deployment):
    cpu_load = deployment.run(
        queries.stream_cpu_load, cpu_samples=[sample(EPOCH_OFFSET_SECONDS - 150, 40.0)]
    )
    expected_starts = [
        at(EPOCH_OFFSET_SECONDS - 420 + 60 * minute) for minute in range(5)
    ]
    assert sorted(collect_sorted_values(cpu_load, "window_start")) == expected_starts
