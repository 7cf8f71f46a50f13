"""Test data builders. All hosts, accounts, addresses and log lines in the tests are synthetic."""

import json
import os
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetsentry.schemas import TABLES, to_ddl
from fleetsentry.sources.tables import table_path

START = datetime(2024, 1, 1, tzinfo=UTC)

_ids = count(1)
_DEFAULTS = {
    "telemetry": {"received_at": START, "agent_ip": "10.0.0.1"},
    "topic_messages": {"topic": "logs.raw", "partition_id": 0, "broker_time": START},
    "raw_lines": {"agent_ip": "10.0.0.1", "hostname": "web-1", "collected_at": START},
}


def at(seconds: float | None) -> datetime | None:
    """Return the timestamp `seconds` after 2024-01-01 00:00 UTC, or None if `seconds` is None."""
    return None if seconds is None else START + timedelta(seconds=seconds)


def _to_arrow_table(schema: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(schema)))


def make_df(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema."""
    column_names = StructType.fromDDL(schema).names
    records = [dict(zip(column_names, row, strict=True)) for row in rows]
    return spark.createDataFrame(_to_arrow_table(schema, records), schema)


def _build_table_with_defaults(table_name: str, rows: list[dict]) -> pa.Table:
    first_column, data_type = next(iter(TABLES[table_name].items()))
    rows_with_defaults = [
        {
            first_column: next(_ids) if data_type == "bigint" else None,
            **_DEFAULTS.get(table_name, {}),
            **row,
        }
        for row in rows
    ]
    return _to_arrow_table(to_ddl(TABLES[table_name]), rows_with_defaults)


def table(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Create an input table. Missing IDs auto-increment, and most other columns default to null."""
    return spark.createDataFrame(
        _build_table_with_defaults(table_name, rows), to_ddl(TABLES[table_name])
    )


def backdate(path: Path, days: int) -> None:
    """Set a file's modification time to `days` days ago."""
    mtime = (datetime.now(UTC) - timedelta(days)).timestamp()
    os.utime(path, (mtime, mtime))


def write_input_file(
    data_dir: Path, table_name: str, rows: list[dict], days_old: int = 0
) -> None:
    """Add a Parquet file, last modified `days_old` days ago, to a table in `data_dir`."""
    table_dir = Path(table_path(str(data_dir), table_name))
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _build_table_with_defaults(table_name, rows), table_dir / "_incomplete"
    )
    backdate(table_dir / "_incomplete", days_old)
    (table_dir / "_incomplete").rename(table_dir / f"{next(_ids):08d}.parquet")


def make_event(event_type: str | None, seconds: float | None, **fields) -> dict:
    """Build a telemetry event row."""
    return {"event_type": event_type, "event_time": at(seconds), **fields}


def failure(seconds, source_ip="203.0.113.7", user_name="root", **fields) -> dict:
    """Build a failed login event."""
    return make_event(
        "auth_failure", seconds, source_ip=source_ip, user_name=user_name, **fields
    )


def login(seconds, source_ip="203.0.113.7", user_name="root", **fields) -> dict:
    """Build a successful login event."""
    return make_event(
        "auth_success", seconds, source_ip=source_ip, user_name=user_name, **fields
    )


def sudo(seconds, user_name="root", command="/bin/id", **fields) -> dict:
    """Build a sudo command event."""
    return make_event(
        "sudo_command", seconds, user_name=user_name, command=command, **fields
    )


def connection(seconds, remote_address, **fields) -> dict:
    """Build a network connection event."""
    return make_event(
        "network_connection", seconds, remote_address=remote_address, **fields
    )


def make_registry_call(
    kind: str, seconds: float, agent_ip: str | None, **fields
) -> dict:
    """Build an agent registry call row."""
    return {"kind": kind, "received_at": at(seconds), "agent_ip": agent_ip, **fields}


def sample(
    seconds: float | None, cpu_p: float | None, agent_ip="10.0.0.1", **fields
) -> dict:
    """Build a host CPU sample."""
    return {"agent_ip": agent_ip, "event_time": at(seconds), "cpu_p": cpu_p, **fields}


def doc(
    seconds: float | None, message: str | None, agent_ip="10.0.0.1", **fields
) -> dict:
    """Build a syslog document."""
    return {
        "event_time": at(seconds),
        "message": message,
        "agent_ip": agent_ip,
        **fields,
    }


def message(payload: dict | str | bytes | None, **fields) -> dict:
    """Build a topic message, serializing a dict payload as JSON."""
    serialized = (
        json.dumps(payload, default=datetime.isoformat)
        if isinstance(payload, dict)
        else payload
    )
    return {
        "payload": serialized.encode() if isinstance(serialized, str) else serialized,
        **fields,
    }
