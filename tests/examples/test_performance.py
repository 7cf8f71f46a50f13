"""Tests for process ranking, rollup, threshold, baseline and forecast queries."""

from pytest import approx

from tests.builders import at, make_event, message, sample

DAY = 86_400


def process(seconds, cpu_p, **fields) -> dict:
    return make_event("process", seconds, cpu_p=cpu_p, **fields)


def test_rank_processes(answer):
    readings = [(None, 1), (5.0, None), (5.0, 9), (5.0, 9), (5.0, 2), (7.0, 50)]
    events = [
        process(0, cpu, pid=pid, event_id=n) for n, (cpu, pid) in enumerate(readings)
    ]
    events += [process(1, 0.0, event_id=6), process(None, 9.0, event_id=7)]
    assert answer("rank_processes", "event_id cpu_rank", telemetry=events) == list(
        enumerate([6, 5, 3, 4, 2, 1, 1])
    )


def test_metric_rollup(answer):
    cores = [{"core": 0, "p_user": 4.0}, {"core": None, "p_user": 9.0}]
    samples = [
        sample(0, 10.0),
        sample(0, 10.0),
        sample(299.9, 130.0, cores=cores),
        sample(300, 1.0),
    ]
    columns = "window_start metric core n_readings min_reading mean_reading max_reading"
    assert answer(
        "metric_rollup", columns, cpu_samples=[*samples, sample(None, 1.0)]
    ) == [
        (at(0), "cpu_p", None, 3, 10, 50, 130),
        (at(0), "p_user", 0, 1, 4, 4, 4),
        (at(300), "cpu_p", None, 1, 1, 1, 1),
    ]


def test_topic_metric_rollup(answer):
    readings = [
        {"cpu1.p_cpu": 2, "free": "9"},
        {"cpu1.p_cpu": 6, "free": 5},
        {"type": "x", "free": 1},
    ]
    messages = [
        message({"agent_ip": "a", "@timestamp": at(9), **fields}) for fields in readings
    ]
    columns = "metric core n_readings mean_reading"
    assert answer("topic_metric_rollup", columns, topic_messages=messages) == [
        ("free", None, 1, 5),
        ("p_cpu", 1, 2, 4),
    ]


def test_threshold_alerts(answer):
    conditions = [
        (">", 50.0),
        (">=", 50.0),
        ("<", 50.0),
        ("<=", 50.0),
        ("=", 50.0),
        (">", None),
    ]
    rules = [
        {
            "rule_id": n,
            "metric": "cpu_p",
            "comparator": comparator,
            "threshold": threshold,
        }
        for n, (comparator, threshold) in enumerate(conditions)
    ]
    rules.append({"rule_id": 9, "metric": "CPU_P", "comparator": ">", "threshold": 0.0})
    samples = [sample(0, 40.0), sample(299, 60.0), sample(299, None)]
    actual = answer(
        "threshold_alerts",
        "rule_id mean_reading",
        cpu_samples=samples,
        alert_rules=rules,
    )
    assert actual == [(1, 50), (3, 50)]


def test_sustained_high_cpu(answer):
    samples = [
        (0, 60),
        (15, 10),
        (15, 70),
        (30, 51),
        (46, 99),
        (50, 99),
        (55, 50),
        (60, 99),
    ]
    events = [
        process(seconds, cpu, pid=1, command=f"run {cpu}") for seconds, cpu in samples
    ]
    columns = "first_time last_time n_samples peak_cpu command"
    assert answer("sustained_high_cpu", columns, telemetry=events) == [
        (at(0), at(30), 3, 70, "run 10")
    ]


def test_busy_host_culprits(answer):
    readings = [(5, 99.0), (10, 20.0), (10, 20.0), (10, 3.0), (20, None)]
    events = [
        process(seconds, cpu, event_id=n) for n, (seconds, cpu) in enumerate(readings)
    ]
    samples = [sample(10, 80.0), sample(40, 10.0), sample(40, 81.0), sample(40.5, 90.0)]
    columns = "event_time host_cpu process_event_id"
    assert answer(
        "busy_host_culprits", columns, telemetry=events, cpu_samples=samples
    ) == [
        (at(40), 81, 1),
        (at(40.5), 90, None),
    ]


def test_disk_full_forecast(answer):
    def make_disk_events(mount: str, interval: int, percents: list[int]) -> list[dict]:
        points = enumerate(percents)
        return [
            make_event("disk_usage", n * interval, mount=mount, use_percent=percent)
            for n, percent in points
        ]

    events = make_disk_events(
        "/rising", DAY // 4, [50, 51, 52, 53, 54]
    ) + make_disk_events("/rising", 0, [1])
    events += make_disk_events("/flat", DAY, [7] * 5) + make_disk_events(
        "/full", DAY, [96, 97, 98, 99, 100]
    )
    events += make_disk_events(
        "/brief", DAY // 4 - 1, [1, 2, 3, 4, 5]
    ) + make_disk_events("/few", DAY, [1, 2, 3, 4])
    columns = "mount growth_per_day fitted_percent days_to_full"
    assert answer("disk_full_forecast", columns, telemetry=events) == [
        ("/flat", 0, approx(7), None),
        ("/full", approx(1), approx(100), 0),
        ("/rising", approx(4), approx(54), approx(11.5)),
    ]


def test_process_cpu_baseline(answer):
    baseline_events = [
        process(0, cpu, command=" db --x") for cpu in [8.0, 12.0] * 15 + [10.0]
    ]
    baseline_events += [process(0, 1.0, command="new")] * 29
    current_events = [
        process(DAY, cpu, command=name)
        for name in ("db", "new")
        for cpu in (16.0, 16.1)
    ]
    columns = "program cpu_p n_baseline baseline_mean baseline_sd"
    assert answer(
        "process_cpu_baseline", columns, telemetry=baseline_events + current_events
    ) == [("db", 16.1, 31, approx(10), approx(2))]
