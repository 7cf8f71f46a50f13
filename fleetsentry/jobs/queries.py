"""Run the batch jobs on the tables in a data directory and read back their output.

Each job writes to `output_dir`. If it is omitted, the job starts from scratch in a new directory.
"""

from pyspark.sql import DataFrame, SparkSession

from fleetsentry.jobs import (
    auth_alerts,
    backfill,
    bulk_export,
    event_store,
    login_summaries,
)
from fleetsentry.jobs.archive_cleanup import open_document_archive, load_and_clean
from fleetsentry.jobs.registry import update_attribute_history, update_registry
from fleetsentry.jobs.search_index import (
    index_documents,
    read_postings,
    search_index,
    compute_term_statistics,
)
from fleetsentry.schemas import POSITION_COLUMNS
from fleetsentry.session import new_run_path
from fleetsentry.sources.tables import read_table


def decode_events(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Decode the raw topic into the event table and return the fields used by the rules."""
    path = output_dir or new_run_path(spark, "events")
    event_store.store_events(read_table(spark, data_dir, "topic_messages"), path)
    string_cols = [
        "agent_ip",
        "user_name",
        "source_ip",
        "command",
        "remote_address",
        "local_address",
    ]
    events = event_store.read_events(spark, path)
    return events.select(
        *POSITION_COLUMNS, "event_type", "event_time", *string_cols, "cpu_p", "mem_p"
    )


def decoded_event_alerts(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Run all four rules on the decoded events and return alerts with source message lineage."""
    output_dir = output_dir or new_run_path(spark, "decoded_alerts")
    event_store.store_events(
        read_table(spark, data_dir, "topic_messages"), f"{output_dir}/events"
    )
    alerts = backfill.detect_all_alerts(
        event_store.read_events(spark, f"{output_dir}/events")
    )
    table = backfill.open_alert_table(spark, f"{output_dir}/alerts")
    table.replace(alerts, clear=lambda day: True)
    return backfill.normalize_alerts_with_lineage(table.read())


def detection_backfill(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Backfill all four rules over the stored history and count alerts per day and rule."""
    table = backfill.open_alert_table(
        spark, output_dir or new_run_path(spark, "alerts")
    )
    backfill.backfill_alerts(read_table(spark, data_dir, "telemetry"), table)
    return backfill.daily_alert_counts(table.read())


def auth_logs_to_alerts(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Generate brute-force and privilege escalation alerts from the raw authentication logs."""
    lines = read_table(spark, data_dir, "raw_lines")
    return auth_alerts.write_auth_alerts(
        lines, output_dir or new_run_path(spark, "auth_alerts")
    )


def agent_registry_job(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Apply all registrations and heartbeats and return the updated registry."""
    agents, calls = (
        read_table(spark, data_dir, name) for name in ("agents", "agent_calls")
    )
    return update_registry(output_dir or new_run_path(spark, "agents"), agents, calls)


def agent_attribute_history(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Return the history of names and systems registered for each IP address."""
    calls = read_table(spark, data_dir, "agent_calls")
    return update_attribute_history(
        output_dir or new_run_path(spark, "agent_history"), calls
    )


def archive_cleanup(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Clean the archive and return daily counts of expired, duplicate and retained documents."""
    archive = open_document_archive(spark, output_dir or new_run_path(spark, "archive"))
    return load_and_clean(archive, read_table(spark, data_dir, "syslog_docs"))


def bulk_index_export(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Export the documents as bulk-load files for a search engine and read them back."""
    path = output_dir or new_run_path(spark, "bulk")
    docs = read_table(spark, data_dir, "syslog_docs")
    bulk_export.export_bulk_files(bulk_export.serialize_syslog_documents(docs), path)
    exported = bulk_export.read_bulk_files(spark, path)
    parsed = bulk_export.with_source_fields(
        exported, timestamp_text="@timestamp", message="message"
    )
    return parsed.withColumn("doc_id", parsed.doc_id.cast("bigint")).drop("n_keys")


def _index(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    path = output_dir or new_run_path(spark, "index")
    index_documents(read_table(spark, data_dir, "syslog_docs"), path)
    return read_postings(spark, path)


def search_index_build(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Build the search index and return document and occurrence statistics for each term."""
    return compute_term_statistics(_index(spark, data_dir, output_dir))


def indexed_search(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Return the latest matches for each saved search, using the stored index."""
    docs = read_table(spark, data_dir, "syslog_docs")
    searches = read_table(spark, data_dir, "saved_searches")
    return search_index(_index(spark, data_dir, output_dir), docs, searches)


def approx_distinct_sources(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Estimate distinct login sources and users, per day and overall, from stored summaries."""
    table = login_summaries.open_summary_table(
        spark, output_dir or new_run_path(spark, "login_summaries")
    )
    login_summaries.summarize_logins(read_table(spark, data_dir, "telemetry"), table)
    return login_summaries.estimate_distinct_counts(table.read())
