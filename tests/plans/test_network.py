"""Tests for network zones, heavy-hitter endpoints and host centrality."""

import pytest
from pyspark.sql.functions import col, lit, when

from fleetsentry.plans.network import connections, queries, zones
from fleetsentry.sources.tables import read_table
from tests.builders import connection, table
from tests.comparison import collect_rows, collect_sorted_values
from tests.operators.test_graphs import solve_page_rank


def test_zone_lookup_prefers_longest_prefix_then_lowest_id(spark):
    cidr_blocks = [
        ("0.0.0.0/0", "anywhere"),
        ("10.0.0.0/8", "fleet"),
        ("10.1.0.77/24", "first listed"),
        ("10.1.0.0/24", "listed again"),
        ("10.1.0.5/32", None),
        ("10.1.0.5/33", "malformed"),
    ]
    remote_addresses = ["10.1.0.5:22", "10.1.1.0", "198.51.100.1:443", "[::1]:22", None]
    traffic = zones.zone_traffic(
        table(
            spark, "telemetry", [connection(0, address) for address in remote_addresses]
        ),
        table(
            spark,
            "network_zones",
            [{"cidr": cidr, "zone_name": name} for cidr, name in cidr_blocks],
        ),
    )
    assert collect_sorted_values(traffic, "from_zone", "to_zone", "n_events") == [
        ("fleet", "anywhere", 1),
        ("fleet", "first listed", 1),
        ("fleet", "fleet", 1),
        ("fleet", "unknown", 2),
    ]


def test_detects_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = col("id") % 10_000
    remote_address = (
        when(bucket < 3000, "")
        .when(bucket < 3050, "just heavy")
        .when(bucket < 3089, "too light")
    )
    events = spark.range(400_000).select(
        lit("network_connection").alias("event_type"),
        remote_address.otherwise(col("id").cast("string")).alias("remote_address"),
    )

    heavy_hitters = collect_rows(connections.heavy_endpoints(events))

    assert {row["total_events"] for row in heavy_hitters} == {400_000}
    estimates = {row["remote_address"]: row["est_events"] for row in heavy_hitters}
    assert estimates == pytest.approx({"": 120_000, "just heavy": 2000}, abs=400)


def test_centrality_matches_reference_page_rank(spark, any_data_dir):
    events = collect_rows(
        read_table(spark, any_data_dir, "telemetry").dropna(subset="agent_ip")
    )
    hosts = {event["agent_ip"] for event in events}
    connection_pairs = {
        (event["agent_ip"], event["remote_address"].rpartition(":")[0])
        for event in events
        if event["event_type"] == "network_connection"
        and ":" in (event["remote_address"] or "")
    }
    edges = [(src, dst) for src, dst in connection_pairs if dst in hosts and src != dst]

    actual = collect_rows(queries.host_centrality(spark, any_data_dir))

    scores = {row["agent_ip"]: row["score"] for row in actual}
    assert scores == pytest.approx(solve_page_rank(list(hosts), edges), rel=1e-7)
    for row in actual:
        assert row["n_out"] == sum(src == row["agent_ip"] for src, _ in edges)
        assert row["n_in"] == sum(dst == row["agent_ip"] for _, dst in edges)
