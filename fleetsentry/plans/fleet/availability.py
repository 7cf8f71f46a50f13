"""Agent online status, availability history and gaps in monitoring coverage."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    coalesce,
    col,
    explode,
    floor,
    lit,
    sequence,
    size,
    timestamp_seconds,
    unix_micros,
    when,
)

from fleetsentry.functions.clock import (
    DAY,
    MICROS_PER_SECOND,
    seconds_between,
    add_seconds,
)
from fleetsentry.functions.rows import has_event_type, all_not_null
from fleetsentry.operators.lineage import materialize_with_metrics
from fleetsentry.operators.sessions import sessions
from fleetsentry.plans.fleet.registry import apply_calls, is_known_call_type

# An agent is considered offline after this long without a heartbeat.
TIMEOUT_SECONDS = 30

# The event types that every healthy host sends at regular intervals.
PERIODIC_TYPES = (
    "disk_usage",
    "listening_port",
    "memory_detail",
    "network_connection",
    "process",
)

TICKS_PER_TASK = 100_000


def agent_status(
    agents: DataFrame, calls: DataFrame, timeout_seconds: int = TIMEOUT_SECONDS
) -> DataFrame:
    """Return each registered agent's online status as of the latest call to the registry."""
    as_of_time = calls.filter(is_known_call_type()).agg(F.max("received_at")).scalar()
    status = when(col("silence") <= timeout_seconds, "online").otherwise("offline")
    return (
        apply_calls(agents, calls)
        .withColumn("silence", seconds_between("last_heartbeat", as_of_time))
        .select(
            "agent_ip",
            "last_heartbeat",
            floor("silence").alias("silent_seconds"),
            status.alias("status"),
        )
    )


def compute_presence_spans(
    calls: DataFrame, timeout_seconds: int = TIMEOUT_SECONDS
) -> DataFrame:
    """Sessionize each address's calls into presence spans from `first_time` to `last_time`."""
    return sessions(
        calls.filter(all_not_null("agent_ip")),
        ["agent_ip"],
        "received_at",
        timeout_seconds,
    )


def fleet_online_timeline(
    calls: DataFrame, tick_seconds: int = 10, timeout_seconds: int = TIMEOUT_SECONDS
) -> DataFrame:
    """Count how many of the addresses seen so far are online and offline at each tick.

    The counts change only when a presence span starts or ends, so the timeline is a running sum of
    those deltas.
    """
    tick_micros = tick_seconds * MICROS_PER_SECOND
    is_first_span = col("first_time") == F.min("first_time").over(
        Window.partitionBy("agent_ip")
    )
    spans, bounds = materialize_with_metrics(
        compute_presence_spans(calls, timeout_seconds).select(
            ceil(unix_micros("first_time") / tick_micros).alias("up"),
            floor(unix_micros("last_time") / tick_micros).alias("last_call"),
            floor(
                unix_micros(add_seconds("last_time", timeout_seconds)) / tick_micros + 1
            ).alias("down"),
            is_first_span.cast("int").alias("is_new"),
        ),
        first=coalesce(F.min("up"), lit(0)),
        last=coalesce(F.max("last_call"), lit(-1)),
    )
    deltas = spans.selectExpr(
        "stack(2, up, 1, is_new, down, -1, 0) AS (number, online, seen)"
    )
    ticks = calls.sparkSession.range(bounds["first"], bounds["last"] + 1).toDF("number")
    return _running_totals(ticks, deltas, bounds["last"]).select(
        timestamp_seconds(col("number") * tick_seconds).alias("tick"),
        col("online").alias("n_online"),
        (col("seen") - col("online")).alias("n_offline"),
    )


def _running_totals(ticks: DataFrame, deltas: DataFrame, last_tick: int) -> DataFrame:
    """Compute running totals per tick, partitioning by block and carrying earlier totals forward."""
    counters = ("online", "seen")
    sums = [F.sum(name).alias(name) for name in counters]
    block = floor(col("number") / TICKS_PER_TASK)
    last_block = last_tick // TICKS_PER_TASK
    block_offsets = (
        deltas.groupBy(block.alias("block"))
        .agg(*sums)
        .filter(col("block") < last_block)
        .withColumn("later", explode(sequence(col("block") + 1, lit(last_block))))
        .select((col("later") * TICKS_PER_TASK).alias("number"), *counters)
    )
    tick_deltas = deltas.unionByName(block_offsets).groupBy("number").agg(*sums)
    running_window = Window.partitionBy(block).orderBy("number")
    return ticks.join(tick_deltas, "number", "left").select(
        "number", *(F.sum(name).over(running_window).alias(name) for name in counters)
    )


def collector_coverage(
    events: DataFrame, agents: DataFrame, lookback_seconds: int = DAY
) -> DataFrame:
    """List the periodic event types not received recently from each registered or observed host."""
    received_at = col("received_at")
    latest_by_type = [
        F.max(when(has_event_type(name), received_at)).alias(name)
        for name in PERIODIC_TYPES
    ]
    last_received = events.groupBy("agent_ip").agg(
        F.max(received_at).alias("last_received"), *latest_by_type
    )
    registered = agents.select("agent_ip", lit(True).alias("registered"))
    cutoff = events.agg(add_seconds(F.max(received_at), -lookback_seconds)).scalar()
    missing_types = [
        when(col(name).isNull() | (col(name) < col("since")), name)
        for name in PERIODIC_TYPES
    ]
    n_missing = size("missing_types")
    coverage = (
        when(n_missing == 0, "complete")
        .when(n_missing == len(PERIODIC_TYPES), "silent")
        .otherwise("partial")
    )
    return (
        last_received.join(registered, "agent_ip", "full")
        .filter(all_not_null("agent_ip"))
        .withColumn("since", cutoff)
        .select(
            "agent_ip",
            all_not_null("registered").alias("registered"),
            "last_received",
            array_compact(array(*missing_types)).alias("missing_types"),
        )
        .withColumn("coverage", coverage)
    )
