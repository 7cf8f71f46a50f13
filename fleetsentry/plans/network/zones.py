"""Mapping of IP addresses to network zones by longest prefix match."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count_distinct,
    explode,
    get,
    lit,
    split,
    struct,
)

from fleetsentry.functions.addresses import host_of, ipv4_number, network_prefix
from fleetsentry.functions.rows import prevent_inlining, all_not_null
from fleetsentry.functions.text import parse_unsigned_int
from fleetsentry.operators.joins import lookup_join
from fleetsentry.operators.lineage import materialize
from fleetsentry.plans.network.connections import get_connection_events


def parse_cidr_blocks(zones: DataFrame) -> DataFrame:
    """Parse named, valid IPv4 CIDR blocks into `length` and `prefix`. Host bits are ignored."""
    address, length = (get(split("cidr", "/", 2), index) for index in range(2))
    return (
        zones.withColumn("length", parse_unsigned_int(length, "int"))
        .filter(col("length") <= 32)
        .withColumn("prefix", network_prefix(ipv4_number(address), col("length")))
        .filter(all_not_null("zone_name", "prefix"))
        .select("zone_id", "zone_name", "length", "prefix")
    )


def lookup_zones(addresses: DataFrame, zones: DataFrame) -> DataFrame:
    """Map each distinct `address` to a `zone_name` by longest prefix match.

    Each address is truncated to every prefix length in use (at most 33), so the lookup is an
    equi-join. Unmatched addresses are dropped.
    """
    blocks = parse_cidr_blocks(zones)
    prefix_lengths = blocks.agg(collect_set("length")).first()[0]
    prefixes = (
        addresses.distinct()
        .withColumn("number", prevent_inlining(ipv4_number(col("address"))))
        .filter(all_not_null("number"))
        .withColumn("length", explode(lit(prefix_lengths).cast("array<int>")))
        .withColumn("prefix", network_prefix(col("number"), col("length")))
    )
    longest_match = F.min(struct(-col("length"), "zone_id", "zone_name"))
    return (
        lookup_join(prefixes, blocks, ["length", "prefix"], ["address"])
        .groupBy("address")
        .agg(longest_match["zone_name"].alias("zone_name"))
    )


def zone_traffic(events: DataFrame, zones: DataFrame) -> DataFrame:
    """Count connection events and source hosts per zone pair. Unmatched addresses are 'unknown'."""
    remote = col("remote_address")
    traffic = materialize(
        get_connection_events(events)
        .groupBy("agent_ip", coalesce(host_of(remote), remote).alias("remote_host"))
        .count()
    )
    addresses = traffic.select(
        explode(array("agent_ip", "remote_host")).alias("address")
    )
    ip_zones = materialize(lookup_zones(addresses, zones))
    for ip_col, zone_col in {"agent_ip": "from_zone", "remote_host": "to_zone"}.items():
        traffic = lookup_join(
            traffic, ip_zones.toDF(ip_col, zone_col), [ip_col], traffic.columns, "left"
        )
    return (
        traffic.fillna("unknown", ["from_zone", "to_zone"])
        .groupBy("from_zone", "to_zone")
        .agg(
            F.sum("count").alias("n_events"),
            count_distinct("agent_ip").alias("n_hosts"),
        )
    )
