"""Schemas for the input tables and the typed events that agents send."""

from collections.abc import Mapping

# Fields of each event type, excluding the common type, time and host fields.
EVENT_FIELDS = {
    "auth_failure": {
        "user_name": "string",
        "source_ip": "string",
        "source_port": "int",
    },
    "auth_success": {"user_name": "string", "source_ip": "string"},
    "sudo_command": {"user_name": "string", "command": "string"},
    "process": {
        "user_name": "string",
        "pid": "bigint",
        "cpu_p": "double",
        "mem_p": "double",
        "command": "string",
    },
    "network_connection": {
        "protocol": "string",
        "local_address": "string",
        "remote_address": "string",
        "process": "string",
        "conn_state": "string",
    },
    "listening_port": {
        "protocol": "string",
        "local_address": "string",
        "process": "string",
    },
    "disk_usage": {
        "filesystem": "string",
        "disk_size": "string",
        "disk_used": "string",
        "disk_available": "string",
        "use_percent": "int",
        "mount": "string",
    },
    "memory_detail": {
        "mem_total_kb": "bigint",
        "mem_free_kb": "bigint",
        "mem_available_kb": "bigint",
        "mem_used_kb": "bigint",
        "mem_used_percent": "bigint",
    },
    "heartbeat": {},
}
EVENT_TYPES = tuple(EVENT_FIELDS)
ALL_EVENT_FIELDS = {
    name: dtype for fields in EVENT_FIELDS.values() for name, dtype in fields.items()
}
HOST_FIELDS = {"agent_ip": "string", "hostname": "string"}

# Maps column names to JSON message keys where the two differ.
JSON_KEYS = {
    "event_type": "type",
    "user_name": "user",
    "source_port": "port",
    "conn_state": "state",
    "disk_size": "size",
    "disk_used": "used",
    "disk_available": "available",
    "file_path": "file",
}

# Columns that uniquely identify a topic message.
POSITION_COLUMNS = ("topic", "partition_id", "msg_offset")

AGENT_ATTRIBUTES = ("hostname", "os", "os_version", "arch")
HOST_CPU_METRICS = ("cpu_p", "user_p", "system_p")
CORE_CPU_METRICS = ("p_cpu", "p_user", "p_system")

TABLES = {
    "telemetry": {
        "event_id": "bigint",
        "received_at": "timestamp",
        "event_time": "timestamp",
        "event_type": "string",
        **HOST_FIELDS,
        **ALL_EVENT_FIELDS,
    },
    "topic_messages": {
        "msg_offset": "bigint",
        "partition_id": "bigint",
        "topic": "string",
        "broker_time": "timestamp",
        "payload": "binary",
    },
    "raw_lines": {
        "line_id": "bigint",
        **HOST_FIELDS,
        "collected_at": "timestamp",
        "tag": "string",
        "file_path": "string",
        "line": "string",
    },
    "syslog_docs": {
        "doc_id": "bigint",
        "event_time": "timestamp",
        **HOST_FIELDS,
        "message": "string",
    },
    "cpu_samples": {
        "agent_ip": "string",
        "event_time": "timestamp",
        **dict.fromkeys(HOST_CPU_METRICS, "double"),
        "cores": "array<struct<core:int,p_cpu:double,p_user:double,p_system:double>>",
    },
    "agents": {
        "agent_ip": "string",
        **dict.fromkeys(AGENT_ATTRIBUTES, "string"),
        "registered_at": "timestamp",
        "last_heartbeat": "timestamp",
    },
    "agent_calls": {
        "seq": "bigint",
        "kind": "string",
        "received_at": "timestamp",
        "agent_ip": "string",
        **dict.fromkeys(AGENT_ATTRIBUTES, "string"),
    },
    "source_verdicts": {
        "verdict_id": "bigint",
        "source_ip": "string",
        "hostile": "boolean",
        "reviewed_at": "timestamp",
    },
    "alert_rules": {
        "rule_id": "bigint",
        "rule_name": "string",
        "metric": "string",
        "comparator": "string",
        "threshold": "double",
        "hold_seconds": "int",
    },
    "saved_searches": {
        "search_id": "bigint",
        "query_text": "string",
        "agent_ip": "string",
        "start_time": "timestamp",
        "end_time": "timestamp",
        "max_hits": "int",
    },
    "topic_searches": {
        "search_id": "bigint",
        "query_text": "string",
        "field_filters": "array<struct<field_name:string,field_value:string>>",
        "start_time": "timestamp",
        "end_time": "timestamp",
        "max_hits": "int",
    },
    "network_zones": {"zone_id": "bigint", "cidr": "string", "zone_name": "string"},
}


def json_key(column: str) -> str:
    """Return the JSON message key for a column."""
    return JSON_KEYS.get(column, column)


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())
