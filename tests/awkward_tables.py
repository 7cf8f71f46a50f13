"""Random synthetic input tables with ties, boundary timestamps, nulls and malformed text.

Values are drawn from low-cardinality sets and timestamps from a coarse grid around a year boundary,
so rows often share keys and fall exactly on window boundaries and thresholds.
"""

import json
import random
from pathlib import Path

from fleetsentry.schemas import EVENT_TYPES, TABLES
from tests.builders import at, write_input_file

HOSTS = ["10.0.0.1"] * 4 + [
    "10.0.0.2",
    "10.0.0.3",
    "10.1.0.4",
    "010.1.0.5",
    "10.0.0.1 ",
    "",
]
USERS = ["root"] * 6 + ["Root", "é", "é", "😀", "ｚ", ""]
COMMANDS = ["/bin/a", "/bin/a -x", " \t/bin/b  c", "😀é😀", "a\nb", " ", "", "x"]
PORTS = ["22", "22", "5432", "022", "80", "22 ", "22\n", "*", "", "123456"]
WORDS = ["Disk", "disk", "ERROR", "é1", "x-y", "失敗", "7", "<*>", "\t", "\n", ""]
FRAGMENTS = [
    *[
        "Failed password",
        "Accepted password",
        "sudo:",
        "COMMAND=",
        "for",
        "for root",
        "root",
    ],
    *[
        "invalid user",
        "from",
        "from 10.0.0.2",
        "port",
        "port 22",
        "99999999999",
        "7.",
        "7,5",
    ],
    *["PID", "ESTAB", "LISTEN", 'users:(("a",1))', 'users:(("b', '"c"))', "5%", "%5"],
    *["\t", "", "a\nb"],
]
LINE_STARTS = {
    "syslog": [
        "Jan  1 00:00:05 h",
        "Dec 31 23:59:59 h",
        "Feb 29 01:02:03 h",
        "Jan 32 0 h",
        "",
    ],
    "auth": [
        "Jan 2 00:00:00 h",
        "Failed password",
        "Accepted password for root",
        "sudo: root",
    ],
    "ps": ["root 42 7.5 1", " USER", "a b c d e f g h i j"],
    "ss": ["tcp ESTAB", "tcp LISTEN", ""],
    "df": ["/dev/a 1G 2G 3G", " /dev/a", "/dev"],
    "meminfo": [
        "MemTotal: 3000",
        "MemTotal: 0",
        "MemAvailable: 1000",
        "MemFree:",
        "MemAvailable:",
    ],
    "other": ["Failed password"],
}
JSON_VALUES = {
    "type": [
        *EVENT_TYPES,
        *["auth_failure"] * 4,
        "auth_success",
        "sudo_command",
        "",
        None,
        5,
    ],
    "agent_ip": ["10.0.0.1", "10.0.0.1", "", None],
    "user": ["root", "root", "é", None],
    "source_ip": ["a", None],
    "remote_address": ["h:22", "h:022"],
    "cpu_p": [50, 50.5, "99", None, True],
    "cpu01.p_cpu": [1, 1e-7, [1], {"a": 1}],
    "log": ['{"type":"heartbeat","hostname":"h"}', "text", 5],
    "exec": [
        '{"agent_ip":"a","hostname":null,"timestamp":"2024-01-01T00:00:00Z"}',
        "{}",
    ],
}


class EdgeCaseTableGenerator:
    """Generates edge-case rows, with one method per input table."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def write(self, data_dir: Path) -> None:
        """Write each table in random row order, split across two files."""
        for table_name in TABLES:
            rows = getattr(self, table_name)()
            self.random.shuffle(rows)
            write_input_file(data_dir, table_name, rows[::2])
            write_input_file(data_dir, table_name, rows[1::2])

    def _any(self, values):
        return self.random.choice(values)

    def _maybe(self, values):
        return None if self.random.random() < 0.05 else self._any(values)

    def _second(self, step=30, steps=60, days=(0, 0, 0, 0, 0.5, 1, -1, -6)) -> float:
        jitter = self._any([0] * 18 + [0.000001, -0.000001])
        return (
            86_400 * self._any(days)
            + step * self.random.randrange(-steps, steps)
            + jitter
        )

    def _time(self, **grid_options):
        return self._maybe([at(self._second(**grid_options))])

    def _text(self, tokens, most: int) -> str:
        return " ".join(self.random.choices(tokens, k=self.random.randrange(most + 1)))

    def _json(self) -> str:
        timestamp = at(self._second(steps=30, days=[0]))
        timestamp_values = {
            "timestamp": [timestamp.isoformat(), "n/a"],
            "@timestamp": [timestamp.timestamp(), None],
        }
        members = [
            f"{json.dumps(key)}: {json.dumps(self._any(values))}"
            for key, values in (JSON_VALUES | timestamp_values).items()
            for _ in range(self._any([0, 1, 1, 1, 2]))
        ]
        text = "{" + ", ".join(members) + "}"
        return self._any(
            [text] * 12 + [f" {text}\n", text[:-1], text + "x", f"[{text}]", "{}", ""]
        )

    def telemetry(self) -> list[dict]:
        rows = []
        for _ in range(2500):
            event_type = self._maybe(
                [*EVENT_TYPES, "auth_failure", "process", "PROCESS"]
            )
            grid_options = {"step": 5, "steps": 12} if event_type == "process" else {}
            rows.append(
                {
                    "event_type": event_type,
                    "event_time": self._time(**grid_options),
                    "received_at": at(self._second()),
                    "agent_ip": self._maybe(HOSTS),
                    "user_name": self._maybe(USERS),
                    "source_ip": self._maybe(HOSTS),
                    "command": self._maybe(COMMANDS),
                    "pid": self._maybe([1, 1, 1, 2]),
                    "cpu_p": self._maybe([0.0, -0.0, 50.0, 50.5, 99.0] * 9 + [5000.0]),
                    "protocol": self._maybe(["tcp"]),
                    "local_address": self._maybe(
                        ["*:22", "*:022", "127.0.0.1:5", "[::1]:6", "7"]
                    ),
                    "remote_address": self._maybe(
                        [f"{self._any(HOSTS)}:{self._any(PORTS)}", "22"]
                    ),
                    "process": self._maybe(["sshd", "Sshd", ""]),
                    "mount": self._maybe(["/", ""]),
                    "use_percent": self._maybe([0, 50, 100, 130]),
                    "mem_used_percent": self._maybe([1, 2]),
                }
            )
        return rows + rows[:200] + self._sweeps()

    def _sweeps(self) -> list[dict]:
        """Generate event bursts with distinct counts near the detection thresholds."""
        rows = []
        for burst_id, size in enumerate([7, 8, 9, 10, 10, 14, 15, 19, 20, 21]):
            ip_fields = {
                "agent_ip": f"host {burst_id}",
                "source_ip": f"source {burst_id}",
            }
            auth_failure = {
                **ip_fields,
                "event_type": "auth_failure",
                "event_time": at(0),
            }
            connection = {
                **ip_fields,
                "event_type": "network_connection",
                "event_time": at(0),
            }
            rows.append(
                {
                    **ip_fields,
                    "event_type": "sudo_command",
                    "command": f"tool{size // 3}",
                }
            )
            for i in range(size):
                beacon_fields = {"event_time": at(30 * i), "local_address": str(i)}
                rows += [{**auth_failure, "user_name": f"user {i}"}] * self._any(
                    [1] * 20 + [3, 4]
                )
                rows += [
                    {**connection, "remote_address": address}
                    for address in (f"h{i}:1", f"h:{i + 2}")
                ]
                rows.append({**connection, **beacon_fields, "remote_address": "home:"})
        return rows

    def topic_messages(self) -> list[dict]:
        rows = [
            {
                "msg_offset": offset,
                "partition_id": self._any([0, 1]),
                "topic": self._any(["logs.raw", "other"]),
                "broker_time": at(self._second(days=[0])),
                "payload": self._maybe(
                    [self._json().encode()] * 20 + [b'{"type":"\xff"}']
                ),
            }
            for offset in range(99_600, 100_400)
        ]
        return rows + rows[:80]

    def raw_lines(self) -> list[dict]:
        rows = []
        for _ in range(1500):
            tag = self._any([*LINE_STARTS, "auth", "auth", "agent"])
            prefixes = LINE_STARTS.get(tag)
            line = (
                f"{self._any(prefixes)} {self._text(FRAGMENTS, 8)}"
                if prefixes
                else self._json()
            )
            metadata = {
                "agent_ip": self._maybe(HOSTS),
                "collected_at": self._time(steps=6),
            }
            content = {
                "tag": self._maybe([tag]),
                "line": self._maybe([line] * 20 + [""]),
            }
            rows.append(metadata | content)
        return rows

    def syslog_docs(self) -> list[dict]:
        rows = [
            {
                "event_time": self._time(),
                "agent_ip": self._maybe(HOSTS),
                "message": self._maybe([self._text(WORDS, 6)]),
            }
            for _ in range(700)
        ]
        return rows + rows[:100] + rows[:3] * 8

    def cpu_samples(self) -> list[dict]:
        def generate_reading() -> float | None:
            return self._maybe([0.0, 0.25, 1.0, 1.0] * 8 + [80.0, 150.0])

        def generate_core() -> dict | None:
            return self._maybe(
                [{"core": self._maybe([0, 1]), "p_cpu": generate_reading()}]
            )

        return [
            {
                "agent_ip": self._maybe(HOSTS),
                "event_time": self._time(step=15, steps=80),
                "cpu_p": generate_reading(),
                "user_p": generate_reading(),
                "cores": self._maybe([[], [generate_core(), generate_core()]]),
            }
            for _ in range(2000)
        ]

    def _attributes(self) -> dict:
        return {
            name: self._maybe(["x", "x", "x", ""])
            for name in ("hostname", "os", "os_version")
        }

    def agents(self) -> list[dict]:
        timestamps = {
            "registered_at": at(-0.0001),
            "last_heartbeat": at(self._second()),
        }
        addresses = ["10.0.0.1", "10.0.0.2", "", "retired", None]
        return [
            {"agent_ip": address, **timestamps, **self._attributes()}
            for address in addresses
        ]

    def agent_calls(self) -> list[dict]:
        return [
            {
                "kind": self._any(["register", "heartbeat", "other"]),
                "received_at": at(self._second(step=10, steps=100, days=[0])),
                "agent_ip": self._maybe(HOSTS),
                **self._attributes(),
            }
            for _ in range(400)
        ]

    def source_verdicts(self) -> list[dict]:
        return [
            {
                "source_ip": self._maybe(HOSTS),
                "hostile": hostile,
                "reviewed_at": at(day * 86_400),
            }
            for hostile in (True, False, None) * 2
            for day in (0, 1)
        ]

    def alert_rules(self) -> list[dict]:
        return [
            {
                "metric": self._maybe(["cpu_p", "user_p", "p_cpu", "CPU_P"]),
                "comparator": self._maybe([">", ">=", "<", "<=", "="]),
                "threshold": self._maybe([0.0, 0.25, 1.0, 80.0]),
                "hold_seconds": self._maybe([-5, 0, 15, 40, 2**31 - 1]),
            }
            for _ in range(30)
        ]

    def saved_searches(self) -> list[dict]:
        return [
            {
                "query_text": self._maybe([self._text(WORDS, 3)]),
                "agent_ip": self._any([None, None, self._any(HOSTS)]),
                "start_time": self._any([None, self._time()]),
                "end_time": self._any([None, self._time()]),
                "max_hits": self._any([None, -1, 0, 3, 2**31 - 1]),
            }
            for _ in range(30)
        ]

    def topic_searches(self) -> list[dict]:
        field_filters = [{"field_name": "type", "field_value": "process"}]
        return [
            search | {"field_filters": self._maybe([field_filters])}
            for search in self.saved_searches()
        ]

    def network_zones(self) -> list[dict]:
        prefix_lengths = ["7", "16", "31", "32", "33", "", "8/8"]
        return [
            {
                "cidr": self._maybe(
                    [f"{self._any(HOSTS)}/{self._any(prefix_lengths)}"]
                ),
                "zone_name": self._maybe(["a", "b", "c", "", "unknown"]),
            }
            for _ in range(14)
        ]
