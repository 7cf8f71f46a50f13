"""Tests for network connection and listening port queries."""

from pytest import approx

from tests.builders import at, connection, make_event


def make_listening_port_event(seconds: int, address: str, **fields) -> dict:
    return make_event("listening_port", seconds, local_address=address, **fields)


def test_connection_sessions(answer):
    observations = [(0, "ssh"), (0, ""), (30, "scp"), (61, None)]
    events = [
        connection(seconds, "h:22", local_address="l:1", process=name)
        for seconds, name in observations
    ]
    events.append(connection(45, "h:22", local_address="l:1", protocol="tcp"))
    columns = "first_seen last_seen protocol n_sightings process"
    assert answer("connection_sessions", columns, telemetry=events) == [
        (at(0), at(30), None, 2, "scp"),
        (at(45), at(45), "tcp", 1, None),
        (at(61), at(61), None, 1, None),
    ]


def test_connection_fanout(answer):
    addresses = [f"h{n}:22" for n in range(20)] + [f"[::1]:{n}" for n in range(20)]
    addresses += [f"h{n}:80" for n in range(19)] + [":80", "x:080"]
    events = [connection(299, address) for address in addresses * 2] + [
        connection(300, "x:80")
    ]
    assert answer(
        "connection_fanout", "sweep_type target n_distinct", telemetry=events
    ) == [
        ("HOST_SWEEP", "22", 20),
        ("PORT_SWEEP", "[::1]", 20),
    ]


def test_beaconing(answer):
    start_times = {
        "steady": range(0, 240, 30),
        "fast": range(0, 232, 29),
        "few": range(0, 210, 30),
    }
    start_times["uneven"] = [0, 30, 90, 120, 180, 210, 270, 300]
    events = [
        connection(seconds + offset, remote_address, local_address=f"l:{seconds}")
        for remote_address in start_times
        for seconds in start_times[remote_address]
        for offset in (0, 7)
    ]
    columns = "remote_address n_starts last_start mean_gap gap_sd"
    assert answer("beaconing", columns, telemetry=events) == [
        ("steady", 8, at(210), 30, approx(0))
    ]


def test_listening_port_changes(answer):
    snapshots = {0: "aab", 10: "ab", 90_000: "ac", 90_010: "abc"}
    events = [
        make_listening_port_event(seconds, address)
        for seconds in snapshots
        for address in snapshots[seconds]
    ]
    columns = "event_time local_address change_kind previous_time"
    assert answer("listening_port_changes", columns, telemetry=events) == [
        (at(90_000), "b", "closed", at(10)),
        (at(90_000), "c", "opened", at(10)),
        (at(90_010), "b", "opened", at(90_000)),
    ]


def test_exposed_services(answer):
    excluded_addresses = ["127.0.0.1:25", "[::1]:25", "*:*", "h:123456"]
    events = [
        make_listening_port_event(0, "*:23"),
        *(
            make_listening_port_event(9, address)
            for address in [*excluded_addresses, "*:8080"]
        ),
    ]
    events += [
        make_listening_port_event(9, "*:22", process="sshd"),
        make_listening_port_event(9, "[::]:022", process=""),
    ]
    events.append(
        make_listening_port_event(1, "*:22", process="Dropbear", agent_ip="other")
    )
    assert answer(
        "exposed_services", "port n_hosts processes watched", telemetry=events
    ) == [
        (22, 2, ["Dropbear", "sshd"], True),
        (8080, 1, [], False),
    ]
