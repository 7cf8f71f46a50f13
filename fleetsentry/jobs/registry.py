"""Maintain the agent registry and the history of registered agent attributes."""

import uuid

from pyspark.sql import DataFrame

from fleetsentry.operators.joins import lookup_join
from fleetsentry.plans.fleet.registry import (
    apply_calls,
    build_attribute_history,
    filter_registrations,
)
from fleetsentry.sources.appends import append_once
from fleetsentry.sources.snapshots import SnapshotTable
from fleetsentry.sources.tables import read_parquet_or_empty


def open_registry(path: str, initial_agents: DataFrame) -> SnapshotTable:
    """Open the registry at `path`, initializing it with `initial_agents` if it does not exist."""
    registry = SnapshotTable(initial_agents.sparkSession, path)
    if not registry.exists():
        registry.replace(initial_agents)
    return registry


def update_registry(
    path: str, initial_agents: DataFrame, calls: DataFrame
) -> DataFrame:
    """Merge the calls into the registry at `path` and return the updated registry."""
    registry = open_registry(path, initial_agents)
    registry.replace(apply_calls(registry.read(), calls))
    return registry.read()


def update_attribute_history(path: str, calls: DataFrame) -> DataFrame:
    """Update the history at `path` with the registrations in `calls` and return it.

    The raw registrations, a tiny fraction of all calls, are logged alongside the history. The
    revisions of each affected IP address are rebuilt from this log, so late-arriving calls are
    ordered correctly and replaying a call is idempotent.
    """
    spark = calls.sparkSession
    log_path = f"{path}/registrations"
    history = SnapshotTable(spark, f"{path}/revisions")
    incoming = filter_registrations(calls)

    logged = read_parquet_or_empty(spark, log_path, incoming.schema)
    append_once(incoming.join(logged, "seq", "left_anti"), log_path, uuid.uuid4().hex)

    affected_ips = incoming.select("agent_ip").distinct()
    logged = read_parquet_or_empty(spark, log_path, incoming.schema)
    revisions = build_attribute_history(
        lookup_join(logged, affected_ips, ["agent_ip"], ["seq"], "left_semi")
    )
    # New calls can only add revisions for an IP address, so the upsert leaves no stale rows.
    history.upsert(revisions, ["agent_ip", "revision"])
    return history.read()
