"""Search and log summary queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from fleetsentry.plans.search import matching, patterns, relevance
from fleetsentry.sources.tables import read_table


def search_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest matches for each saved search."""
    docs = read_table(spark, data_dir, "syslog_docs")
    return matching.search_logs(docs, read_table(spark, data_dir, "saved_searches"))


def search_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most relevant documents for each saved search."""
    docs = read_table(spark, data_dir, "syslog_docs")
    return relevance.search_ranked(docs, read_table(spark, data_dir, "saved_searches"))


def log_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive's message patterns with their counts and first and last seen times."""
    return patterns.log_patterns(read_table(spark, data_dir, "syslog_docs"))


def log_rate_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours in which a host's log rate is far above its mean for the previous 24 hours."""
    return patterns.log_rate_anomalies(read_table(spark, data_dir, "syslog_docs"))
