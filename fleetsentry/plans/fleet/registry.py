"""Agent registry: one row per IP address, built from registrations and heartbeats.

The first registration of an IP sets its attributes permanently. Later calls only update its last
heartbeat. Both operations are idempotent and independent of row order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, greatest, lit, struct, when

from fleetsentry.functions.clock import format_utc_timestamp
from fleetsentry.functions.rows import all_not_null
from fleetsentry.operators.joins import lookup_join
from fleetsentry.operators.lineage import materialize
from fleetsentry.operators.ranking import with_row_number, with_range_buckets
from fleetsentry.operators.sessions import TwoPhaseAggregate, runs
from fleetsentry.schemas import AGENT_ATTRIBUTES, TABLES

AGENT_COLUMNS = list(TABLES["agents"])


def is_known_call_type() -> Column:
    """Return a predicate that matches registration and heartbeat calls."""
    return col("kind").isin("register", "heartbeat")


def filter_registrations(calls: DataFrame) -> DataFrame:
    """Return the registration calls with a non-null `agent_ip`."""
    return calls.filter((col("kind") == "register") & all_not_null("agent_ip"))


def agents_from_calls(calls: DataFrame) -> DataFrame:
    """Build the registry from calls alone. Supports streaming in update mode.

    IPs that have only sent heartbeats are aggregated but excluded from the output, because their
    registration may arrive late.
    """
    registration = struct(
        col("received_at").alias("registered_at"), "seq", *AGENT_ATTRIBUTES
    )
    return (
        calls.filter(is_known_call_type() & all_not_null("agent_ip"))
        .groupBy("agent_ip")
        .agg(
            F.min(when(col("kind") == "register", registration)).alias("first"),
            F.max("received_at").alias("last_heartbeat"),
        )
        .filter(all_not_null("first"))
        .select("agent_ip", "first.*", "last_heartbeat")
        .select(AGENT_COLUMNS)
    )


def register_agents(agents: DataFrame, calls: DataFrame) -> DataFrame:
    """Upsert registrations: insert new IPs and update `last_heartbeat` for existing ones."""
    existing = agents.filter(all_not_null("agent_ip")).withColumn("is_new", lit(False))
    incoming = agents_from_calls(filter_registrations(calls)).withColumn(
        "is_new", lit(True)
    )
    return (
        existing.unionByName(incoming)
        .groupBy("agent_ip")
        .agg(
            F.min(struct("is_new", *AGENT_ATTRIBUTES, "registered_at")).alias("first"),
            F.max("last_heartbeat").alias("last_heartbeat"),
        )
        .select("agent_ip", "first.*", "last_heartbeat")
        .select(AGENT_COLUMNS)
    )


def apply_heartbeats(agents: DataFrame, calls: DataFrame) -> DataFrame:
    """Advance `last_heartbeat` to the latest heartbeat's `received_at`, ignoring unknown IPs."""
    latest_heartbeats = (
        calls.filter(col("kind") == "heartbeat")
        .groupBy("agent_ip")
        .agg(F.max("received_at").alias("heard_at"))
    )
    return (
        agents.join(latest_heartbeats, "agent_ip", "left")
        .withColumn("last_heartbeat", greatest("last_heartbeat", "heard_at"))
        .select(AGENT_COLUMNS)
    )


def apply_calls(agents: DataFrame, calls: DataFrame) -> DataFrame:
    """Apply all registrations and heartbeats to the registry."""
    return apply_heartbeats(register_agents(agents, calls), calls)


def list_agents(agents: DataFrame) -> DataFrame:
    """Format the agent inventory for the dashboard."""
    return agents.select(
        "hostname",
        concat_ws(" ", "os", "os_version").alias("os_label"),
        "arch",
        "agent_ip",
        format_utc_timestamp("registered_at", 3).alias("registered"),
        format_utc_timestamp("last_heartbeat", 3).alias("last_heartbeat"),
    )


def enrich_events(
    events: DataFrame, agents: DataFrame, salt_col: str = "event_id"
) -> DataFrame:
    """Join registry attributes onto events, keeping events from unregistered hosts."""
    agent_lookup = (
        agents.filter(all_not_null("agent_ip"))
        .select(
            "agent_ip",
            lit(True).alias("registered"),
            *AGENT_ATTRIBUTES,
            "registered_at",
        )
        .withColumnRenamed("hostname", "registry_hostname")
    )
    enriched = lookup_join(events, agent_lookup, ["agent_ip"], [salt_col], "left")
    return enriched.fillna({"registered": False}).select(
        *events.columns, *agent_lookup.columns[1:]
    )


def build_attribute_history(calls: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of the attributes registered under each IP.

    Hosts cloned from one image can register under the same IP simultaneously, so hot keys are
    bucketed by call count rather than by time.
    """
    revisions = runs(
        with_range_buckets(
            filter_registrations(calls), ["agent_ip"], ["received_at", "seq"]
        ),
        ["agent_ip"],
        "received_at",
        AGENT_ATTRIBUTES,
        tiebreak=["seq"],
        measures={
            "n_calls": TwoPhaseAggregate(count("*"), F.sum),
            "first_call": TwoPhaseAggregate(F.min(struct("received_at", "seq")), F.min),
        },
        part=col("piece"),
    )
    return with_row_number(
        materialize(revisions), ["agent_ip"], ["first_call"], "revision"
    ).select(
        "agent_ip",
        "revision",
        *AGENT_ATTRIBUTES,
        col("first_time").alias("valid_from"),
        col("next_time").alias("valid_to"),
        "n_calls",
    )
