"""Exposed network services and changes to listening ports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_distinct,
    lit,
    nullif,
    sort_array,
    when,
)

from fleetsentry.functions.addresses import WATCHED_PORTS, host_of, extract_port
from fleetsentry.functions.rows import has_event_type, all_not_null
from fleetsentry.operators.joins import salted_join
from fleetsentry.operators.lineage import materialize
from fleetsentry.operators.ordered import with_previous_time

_SNAPSHOT_KEYS = ["agent_ip", "event_time"]


def _get_listener_events(events: DataFrame) -> DataFrame:
    return events.filter(
        has_event_type("listening_port") & all_not_null(*_SNAPSHOT_KEYS)
    )


def listening_port_changes(events: DataFrame) -> DataFrame:
    """Return the listening addresses each host opened or closed between consecutive snapshots.

    For each pair of snapshots, a listener counts +1 in the current one and -1 in the previous one,
    so unchanged listeners sum to zero.
    """
    listeners = _get_listener_events(events).filter(all_not_null("local_address"))
    snapshot_pairs = (
        with_previous_time(
            listeners.select(_SNAPSHOT_KEYS).distinct(), ["agent_ip"], "event_time"
        )
        .filter(all_not_null("previous_time"))
        .selectExpr(
            "*", "stack(2, event_time, 1, previous_time, -1) AS (seen_at, sign)"
        )
    )
    observed = listeners.select(
        "agent_ip", col("event_time").alias("seen_at"), "local_address"
    )
    change_kind = when(col("sign") > 0, "opened").otherwise("closed")
    return (
        observed.distinct()
        .join(snapshot_pairs, ["agent_ip", "seen_at"])
        .groupBy(*_SNAPSHOT_KEYS, "local_address", "previous_time")
        .agg(F.sum("sign").alias("sign"))
        .filter(col("sign") != 0)
        .select(
            *_SNAPSHOT_KEYS,
            "local_address",
            change_kind.alias("change_kind"),
            "previous_time"
        )
    )


def exposed_services(events: DataFrame) -> DataFrame:
    """Count hosts and list processes per non-loopback port, using each host's latest snapshot."""
    listeners = _get_listener_events(events)
    latest_snapshots = listeners.groupBy("agent_ip").agg(
        F.max("event_time").alias("event_time")
    )
    bind_ip = host_of(col("local_address"))
    port = extract_port(col("local_address"))
    is_exposed = (
        port.rlike(r"\A[0-9]{1,5}\z")
        & ~bind_ip.startswith("127.")
        & (bind_ip != "[::1]")
    )
    exposed = materialize(
        salted_join(
            listeners, latest_snapshots, _SNAPSHOT_KEYS, ["event_id"], "left_semi"
        )
        .filter(is_exposed)
        .select(port.try_cast("int").alias("port"), "agent_ip", "process")
    )
    host_counts = exposed.groupBy("port").agg(
        count_distinct("agent_ip").alias("n_hosts")
    )
    processes = (
        exposed.select("port", nullif("process", lit("")).alias("process"))
        .distinct()
        .groupBy("port")
        .agg(sort_array(collect_list("process")).alias("processes"))
    )
    return host_counts.join(processes, "port").withColumn(
        "watched", col("port").isin(*WATCHED_PORTS)
    )
