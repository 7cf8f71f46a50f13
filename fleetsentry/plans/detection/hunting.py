"""Threat hunting leads: rare programs and contacts with known hostile addresses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    regexp_replace,
    sort_array,
    when,
)

from fleetsentry.functions.addresses import host_of
from fleetsentry.functions.rows import has_event_type, all_not_null
from fleetsentry.functions.text import extract_program
from fleetsentry.operators.joins import lookup_join
from fleetsentry.operators.lineage import materialize
from fleetsentry.plans.detection.tuning import get_latest_verdicts

_CONTACT_COUNTERS = {
    "failures": "auth_failure",
    "logins": "auth_success",
    "connections": "network_connection",
}


def rare_programs(events: DataFrame) -> DataFrame:
    """Find programs, run directly or through sudo, that appear on only one or two hosts.

    With at most two hosts, min and max give the full host list. This avoids collecting large host
    lists for common programs.
    """
    return (
        events.filter(
            has_event_type("process", "sudo_command") & all_not_null("agent_ip")
        )
        .filter(col("command").rlike(r"[^ \t]"))
        .groupBy(extract_program("command").alias("program"), "agent_ip")
        .agg(
            count("*").alias("n_events"),
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
            bool_or(has_event_type("sudo_command")).alias("via_sudo"),
        )
        .groupBy("program")
        .agg(
            count("*").alias("n_hosts"),
            array_distinct(array(F.min("agent_ip"), F.max("agent_ip"))).alias("hosts"),
            F.sum("n_events").alias("n_events"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            bool_or("via_sudo").alias("via_sudo"),
        )
        .filter(col("n_hosts") <= 2)
        .drop("n_hosts")
    )


def hostile_contacts(events: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Summarize failures, logins, accessed accounts and connections per hostile address and host.

    An address is hostile if its latest non-null verdict marks it as such. There is no time filter,
    because contacts that predate the verdict are the ones that went unreviewed.
    """
    hostile_ips = materialize(
        get_latest_verdicts(verdicts).filter("hostile").select("source_ip")
    )
    remote_host = coalesce(host_of(col("remote_address")), "remote_address")
    unbracketed_host = regexp_replace(remote_host, r"(?s)\A\[(.*)\]\z", "$1")
    peer_ip = when(has_event_type("network_connection"), unbracketed_host).otherwise(
        col("source_ip")
    )
    contacts = events.filter(has_event_type(*_CONTACT_COUNTERS.values())).withColumn(
        "source_ip", peer_ip
    )
    accounts = collect_set(when(has_event_type("auth_success"), col("user_name")))
    return (
        lookup_join(contacts, hostile_ips, ["source_ip"], ["event_id"], "left_semi")
        .groupBy("source_ip", "agent_ip")
        .agg(
            *(
                count_if(has_event_type(event_type)).alias(name)
                for name, event_type in _CONTACT_COUNTERS.items()
            ),
            sort_array(accounts).alias("accounts"),
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
        )
    )
