"""Detect patterns in outbound connections. An open connection reappears in every snapshot."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    expr,
    inline,
    lit,
    spark_partition_id,
    stddev_pop,
)

from fleetsentry.functions.addresses import host_of, extract_port
from fleetsentry.functions.clock import time_bucket_start, seconds_between
from fleetsentry.functions.rows import has_event_type, all_not_null
from fleetsentry.functions.text import null_if_empty
from fleetsentry.operators.graphs import page_rank
from fleetsentry.operators.joins import lookup_join
from fleetsentry.operators.lineage import materialize
from fleetsentry.operators.ordered import with_previous_time
from fleetsentry.operators.sessions import TwoPhaseAggregate, sessions

_ADDRESS_COLUMNS = ("agent_ip", "local_address", "remote_address")

# Number of intermediate groups that per-task sketches are merged into before the final merge.
_SKETCH_GROUPS = 256


def get_connection_events(events: DataFrame, *required_cols: str) -> DataFrame:
    """Return the connection events in which all `required_cols` are non-null."""
    return events.filter(
        has_event_type("network_connection") & all_not_null(*required_cols)
    )


def connection_sessions(events: DataFrame, gap_seconds: int = 30) -> DataFrame:
    """Sessionize repeated observations of a socket into connections with start and end times."""
    measures = {
        "n_sightings": TwoPhaseAggregate(count_distinct("event_time"), F.sum),
        "process": TwoPhaseAggregate(F.min(null_if_empty("process")), F.min),
    }
    socket_keys = ["agent_ip", "protocol", "local_address", "remote_address"]
    connection_events = get_connection_events(events, *_ADDRESS_COLUMNS, "event_time")
    connections = sessions(
        connection_events, socket_keys, "event_time", gap_seconds, measures
    )
    return connections.withColumnsRenamed(
        {"first_time": "first_seen", "last_time": "last_seen"}
    )


def connection_fanout(
    events: DataFrame, window_seconds: int = 300, min_distinct: int = 20
) -> DataFrame:
    """Detect host sweeps (one port, many hosts) and port sweeps (the reverse) per time window."""
    remote = col("remote_address")
    sweep_expr = (
        "stack(2, 'HOST_SWEEP', port, 'PORT_SWEEP', host) AS (sweep_type, target)"
    )
    return (
        get_connection_events(events, "agent_ip", "event_time")
        .withColumn("window_start", time_bucket_start("event_time", window_seconds))
        .select("agent_ip", "window_start", remote)
        .distinct()
        .withColumns({"host": host_of(remote), "port": extract_port(remote)})
        .filter((col("host") != "") & col("port").rlike(r"\A[0-9]+\z"))
        .selectExpr("agent_ip", "window_start", sweep_expr)
        .groupBy("agent_ip", "window_start", "sweep_type", "target")
        .agg(count("*").alias("n_distinct"))
        .filter(col("n_distinct") >= min_distinct)
    )


def beaconing(
    events: DataFrame,
    min_starts: int = 8,
    min_gap_seconds: int = 30,
    max_jitter: float = 0.15,
) -> DataFrame:
    """Detect hosts that open new connections to one endpoint at nearly regular intervals."""
    channel_keys = ["agent_ip", "remote_address"]
    connection_starts = (
        get_connection_events(events, *_ADDRESS_COLUMNS, "event_time")
        .groupBy(*_ADDRESS_COLUMNS)
        .agg(F.min("event_time").alias("start"))
        .select(*channel_keys, "start")
        .distinct()
    )
    gap = seconds_between("previous_time", "start")
    return (
        with_previous_time(connection_starts, channel_keys, "start")
        .groupBy(channel_keys)
        .agg(
            count("*").alias("n_starts"),
            F.min("start").alias("first_start"),
            F.max("start").alias("last_start"),
            avg(gap).alias("mean_gap"),
            stddev_pop(gap).alias("gap_sd"),
        )
        .filter((col("n_starts") >= min_starts) & (col("mean_gap") >= min_gap_seconds))
        .filter(col("gap_sd") <= max_jitter * col("mean_gap"))
    )


def heavy_endpoints(
    events: DataFrame, min_share: float = 0.005, max_error: float = 0.001
) -> DataFrame:
    """Find heavy hitters: endpoints with at least `min_share` of all connection events.

    Counts are accurate to within `max_error` of the total. A frequent-items sketch avoids
    shuffling all distinct endpoints. With m tracked items its error is less than 3.5 / m of the
    total; m is chosen to keep that under half of `max_error`.
    """
    sketch_size = math.ceil(8 / max_error)
    top_k = math.ceil(1 / (min_share - max_error))
    top_k_expr = (
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {sketch_size}), {top_k})"
    )
    return (
        get_connection_events(events, "remote_address")
        .select(
            "remote_address", (spark_partition_id() % _SKETCH_GROUPS).alias("group")
        )
        .groupBy("group")
        .agg(
            expr(f"approx_top_k_accumulate(remote_address, {sketch_size})").alias(
                "sketch"
            ),
            count("*").alias("n_events"),
        )
        # Group by a constant so that empty input yields no rows instead of an undefined sketch.
        .groupBy(lit("all"))
        .agg(
            expr(top_k_expr).alias("heaviest"), F.sum("n_events").alias("total_events")
        )
        .select(
            inline("heaviest").alias("remote_address", "est_events"), "total_events"
        )
        .filter(col("est_events") >= (min_share - max_error / 2) * col("total_events"))
    )


def host_centrality(events: DataFrame) -> DataFrame:
    """Score how much the fleet depends on each host, using PageRank on the connection graph."""
    hosts = materialize(
        events.filter(all_not_null("agent_ip")).select("agent_ip").distinct()
    )
    connections = (
        get_connection_events(events, "agent_ip")
        .select(
            col("agent_ip").alias("source"),
            host_of(col("remote_address")).alias("target"),
        )
        .filter(col("source") != col("target"))
    )
    internal_connections = lookup_join(
        connections, hosts.toDF("target"), ["target"], ["source"], "left_semi"
    )
    edges = materialize(internal_connections.distinct())
    degrees = (
        edges.selectExpr("stack(2, target, 1, 0, source, 0, 1) AS (node, n_in, n_out)")
        .groupBy("node")
        .agg(F.sum("n_in").alias("n_in"), F.sum("n_out").alias("n_out"))
    )
    return (
        page_rank(hosts.toDF("node"), edges)
        .join(degrees, "node", "left")
        .fillna(0, ["n_in", "n_out"])
        .select(col("node").alias("agent_ip"), "n_in", "n_out", "score")
    )
