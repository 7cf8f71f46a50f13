"""Typed event table. Events are decoded once so rules and reports do not need to parse JSON."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from fleetsentry.functions.clock import utc_date
from fleetsentry.functions.rows import has_event_type
from fleetsentry.plans.ingest.decoding import (
    decode_events,
    deduplicate_messages,
    prefilter_by_keywords,
    position_id,
)
from fleetsentry.schemas import (
    ALL_EVENT_FIELDS,
    EVENT_TYPES,
    HOST_FIELDS,
    POSITION_COLUMNS,
    TABLES,
    to_ddl,
)
from fleetsentry.sources.appends import append_new_messages
from fleetsentry.sources.tables import read_parquet_or_empty

_PARTITION_COLUMNS = {"event_kind": "string", "event_date": "date"}
_EVENT_COLUMNS = {
    **{
        name: TABLES["topic_messages"][name]
        for name in (*POSITION_COLUMNS, "broker_time")
    },
    "event_type": "string",
    "event_time": "timestamp",
    **HOST_FIELDS,
    **ALL_EVENT_FIELDS,
    **_PARTITION_COLUMNS,
}


def store_events(messages: DataFrame, path: str) -> None:
    """Decode messages and append events not already stored, partitioned by event type and date.

    The `event_kind` partition column maps unknown types to 'other', because senders control the
    type and must not be able to create arbitrary partitions. `event_type` keeps the original value.
    """
    event_kind = when(has_event_type(*EVENT_TYPES), col("event_type")).otherwise(
        "other"
    )
    events = decode_events(
        deduplicate_messages(prefilter_by_keywords(messages, "type"))
    ).withColumns({"event_kind": event_kind, "event_date": utc_date("event_time")})
    append_new_messages(events.select(*_EVENT_COLUMNS), path, list(_PARTITION_COLUMNS))


def read_events(spark: SparkSession, path: str) -> DataFrame:
    """Read stored events with all the `telemetry` columns that rules and reports expect.

    `event_id` matches the source message's `doc_id` in the topic archive. Filters on
    `event_kind` and `event_date` enable partition pruning.
    """
    ingest_cols = {"event_id": position_id(), "received_at": col("broker_time")}
    return read_parquet_or_empty(spark, path, to_ddl(_EVENT_COLUMNS)).withColumns(
        ingest_cols
    )
