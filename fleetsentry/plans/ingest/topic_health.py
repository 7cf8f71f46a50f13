"""Health checks for the raw topic: data quality, schema profiling and offset gaps."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    floor,
    lag,
    lit,
    nullif,
    octet_length,
    try_variant_get,
    when,
)

from fleetsentry.functions.clock import HOUR, parse_instant, time_bucket_start
from fleetsentry.functions.json_values import (
    is_missing_or_null,
    is_number,
    json_timestamp,
    json_string,
    json_type,
)
from fleetsentry.operators.joins import salted_join
from fleetsentry.operators.json_objects import (
    explode_json_object,
    with_json_fields,
    with_json_object,
)
from fleetsentry.operators.lineage import materialize
from fleetsentry.operators.ordered import with_lookback_columns
from fleetsentry.plans.ingest.decoding import deduplicate_messages, payload_text
from fleetsentry.schemas import EVENT_TYPES, POSITION_COLUMNS

_OFFSETS_PER_TASK = 100_000


def ingest_quality_report(messages: DataFrame) -> DataFrame:
    """Count rows, distinct messages and bytes by hour and `status` ('ok' or first failed check)."""
    record = col("record")
    payload_size = coalesce(octet_length("payload"), lit(0))
    is_known_type = json_string(record["type"]).isin(*EVENT_TYPES).eqNullSafe(True)
    has_host = (json_string(record["agent_ip"]) != "").eqNullSafe(True)
    event_time = coalesce(
        parse_instant(record["timestamp"]), json_timestamp(record["@timestamp"])
    )
    status = (
        when(payload_size == 0, "empty")
        .when(payload_text().isNull(), "bad_utf8")
        .when(record.isNull(), "not_object")
        .when(is_missing_or_null(record["type"]), "untyped")
        .when(~is_known_type, "unknown_type")
        .when(~has_host, "no_host")
        .when(~is_number(record["@timestamp"]) & event_time.isNull(), "no_time")
        .otherwise("ok")
    )
    fields = {
        "timestamp": "string",
        **dict.fromkeys(("type", "agent_ip", "@timestamp"), "variant"),
    }
    return (
        with_json_fields(messages, "record", payload_text(), fields)
        .groupBy(
            time_bucket_start("broker_time", HOUR).alias("hour_start"),
            status.alias("status"),
        )
        .agg(
            count("*").alias("n_rows"),
            count_distinct(*POSITION_COLUMNS).alias("n_messages"),
            F.sum(payload_size).alias("n_bytes"),
        )
    )


def field_catalog(messages: DataFrame) -> DataFrame:
    """Count messages by record type, top-level key and JSON type.

    A key is `conflicting` if it has multiple non-null types across the topic. A search index
    infers a field's type from its first value and rejects documents with a different type.
    """
    record_type = json_string(try_variant_get("record", "$.type", "variant"))
    records = with_json_object(
        deduplicate_messages(messages), "record", payload_text()
    ).select("record", coalesce(record_type, lit("(untyped)")).alias("record_type"))
    catalog = materialize(
        explode_json_object(records, "record")
        .groupBy(
            "record_type", "field_name", json_type(col("value")).alias("json_type")
        )
        .agg(count("*").alias("n_messages"))
    )
    n_types = count_distinct(nullif("json_type", lit("null")))
    conflicts = catalog.groupBy("field_name").agg((n_types > 1).alias("conflicting"))
    flagged = salted_join(catalog, conflicts, ["field_name"], ["record_type"])
    return flagged.select(*catalog.columns, "conflicting")


def topic_offset_gaps(messages: DataFrame) -> DataFrame:
    """Find missing offset ranges between consecutive messages in each topic partition."""

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "first_missing": lag("msg_offset").over(window) + 1,
            "time_before": lag("broker_time").over(window),
        }

    positions = deduplicate_messages(messages.select(*POSITION_COLUMNS, "broker_time"))
    offset_bucket = floor(col("msg_offset") / _OFFSETS_PER_TASK)
    return (
        with_lookback_columns(
            positions,
            ["topic", "partition_id"],
            "msg_offset",
            offset_bucket,
            1,
            build_lag_columns,
        )
        .filter(col("msg_offset") > col("first_missing"))
        .select(
            "topic",
            "partition_id",
            "first_missing",
            (col("msg_offset") - 1).alias("last_missing"),
            (col("msg_offset") - col("first_missing")).alias("n_missing"),
            "time_before",
            col("broker_time").alias("time_after"),
        )
    )
