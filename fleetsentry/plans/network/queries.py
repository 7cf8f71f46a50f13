"""Connection and listener queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from fleetsentry.plans.network import connections, listeners, zones
from fleetsentry.sources.tables import read_table


def connection_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return connection sessions with their start time, end time and owner."""
    return connections.connection_sessions(read_table(spark, data_dir, "telemetry"))


def connection_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hosts that scan twenty or more machines or ports in five minutes."""
    return connections.connection_fanout(read_table(spark, data_dir, "telemetry"))


def beaconing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hosts that connect to one endpoint at regular intervals, a sign of malware beaconing."""
    return connections.beaconing(read_table(spark, data_dir, "telemetry"))


def heavy_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the remote endpoints that account for at least 0.5 percent of all connections."""
    return connections.heavy_endpoints(read_table(spark, data_dir, "telemetry"))


def host_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score hosts by how much the rest of the fleet depends on them."""
    return connections.host_centrality(read_table(spark, data_dir, "telemetry"))


def listening_port_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listeners opened or closed on each host."""
    return listeners.listening_port_changes(read_table(spark, data_dir, "telemetry"))


def exposed_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the currently exposed ports with their host counts and processes."""
    return listeners.exposed_services(read_table(spark, data_dir, "telemetry"))


def zone_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic between network zones."""
    events = read_table(spark, data_dir, "telemetry")
    return zones.zone_traffic(events, read_table(spark, data_dir, "network_zones"))
