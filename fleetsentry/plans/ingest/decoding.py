"""Decode topic messages into typed events, host metrics, heartbeats and archive documents.

Apart from deduplication, all transformations are stateless and support both batch and streaming.
"""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat_ws,
    json_object_keys,
    lit,
    make_valid_utf8,
    nullif,
    regexp_extract,
    sort_array,
    try_validate_utf8,
    try_variant_get,
    when,
)

from fleetsentry.functions.clock import parse_instant, utc_date
from fleetsentry.functions.json_values import (
    is_missing_or_null,
    is_number,
    json_timestamp,
    json_number,
    json_string,
)
from fleetsentry.functions.rows import has_event_type, all_not_null
from fleetsentry.operators.json_objects import (
    explode_json_object,
    with_json_fields,
    with_json_object,
)
from fleetsentry.schemas import (
    ALL_EVENT_FIELDS,
    EVENT_FIELDS,
    HOST_FIELDS,
    POSITION_COLUMNS,
    json_key,
)

_CORE_KEY_PATTERN = r"(?s)\Acpu([0-9]+)\.(.+)\z"
_HEARTBEAT_KEYS = ["agent_ip", "hostname", "timestamp"]


def payload_text() -> Column:
    """Return the payload as a string, or null if it is not valid UTF-8."""
    return try_validate_utf8(col("payload").cast("string"))


def position_id() -> Column:
    """Build a stable document and event ID from a message's topic, partition and offset."""
    return concat_ws("-", *POSITION_COLUMNS)


def deduplicate_messages(df: DataFrame) -> DataFrame:
    """Drop redelivered messages. These, and any rows derived from them, are exact duplicates."""
    return df.distinct()


def prefilter_by_keywords(messages: DataFrame, *keywords: str) -> DataFrame:
    """Keep messages that may contain a keyword as a JSON string, literal or Unicode-escaped.

    A substring search is much cheaper than parsing and has no false negatives.
    """
    text = col("payload").cast("string")
    literal_matches = (text.contains(f'"{keyword}"') for keyword in keywords)
    return messages.filter(reduce(operator.or_, literal_matches, text.contains("\\u")))


def decode_records(
    df: DataFrame,
    json_text: Column,
    keep: Sequence[Column | str],
    fields: Mapping[str, str] = ALL_EVENT_FIELDS,
) -> DataFrame:
    """Parse event `fields` from `json_text`. All are null unless it is a JSON object (`is_json`).

    The output also has the `keep` columns, `event_type`, `is_typed` (whether `type` is a JSON
    string), the host fields, the host's `reported_time` and the log shipper's `shipped_time`.
    """
    json_schema = {"type": "variant", "timestamp": "string", "@timestamp": "variant"}
    typed_cols = []
    for name, dtype in {**HOST_FIELDS, **fields}.items():
        json_schema[json_key(name)] = "string" if dtype == "string" else "variant"
        value = col("record")[json_key(name)]
        typed_cols.append(
            (value if dtype == "string" else json_number(value, dtype)).alias(name)
        )
    return with_json_fields(df, "record", json_text, json_schema).select(
        *keep,
        all_not_null("record").alias("is_json"),
        json_string(col("record.type")).isNotNull().alias("is_typed"),
        col("record.type").cast("string").alias("event_type"),
        parse_instant(col("record.timestamp")).alias("reported_time"),
        json_timestamp(col("record")["@timestamp"]).alias("shipped_time"),
        *typed_cols,
    )


def with_event_time(records: DataFrame) -> DataFrame:
    """Add `event_time`: `reported_time`, or `shipped_time` if the shipper removed the former."""
    return records.withColumn("event_time", coalesce("reported_time", "shipped_time"))


def drop_untyped(records: DataFrame) -> DataFrame:
    """Drop records without a string `type` field, such as syslog lines and host metrics."""
    return records.filter("is_typed").drop("is_json", "is_typed")


def decode_events(
    messages: DataFrame, fields: Mapping[str, str] = ALL_EVENT_FIELDS
) -> DataFrame:
    """Decode typed events from messages, with their position, broker time, host and fields."""
    records = decode_records(
        messages, payload_text(), [*POSITION_COLUMNS, "broker_time"], fields
    )
    return drop_untyped(with_event_time(records)).drop("reported_time", "shipped_time")


def route_by_type(events: DataFrame, event_type: str) -> DataFrame:
    """Filter events to one type and drop the columns specific to other types."""
    other_type_cols = ALL_EVENT_FIELDS.keys() - EVENT_FIELDS[event_type].keys()
    return events.filter(has_event_type(event_type)).drop(*other_type_cols)


def host_metrics(messages: DataFrame, once: bool = False) -> DataFrame:
    """Explode each untyped record into one reading per numeric field, regardless of its name.

    Typed records are excluded because process samples also have a `cpu_p`. A key like
    `cpu3.p_user` maps to the metric `p_user` of core 3. If `once` is set, redelivered messages
    are deduplicated, which shuffles one row per record.
    """

    def get_field(key: str, dtype: str = "variant") -> Column:
        return try_variant_get("record", f'$["{key}"]', dtype)

    def extract_key_part(group: int) -> Column:
        return nullif(regexp_extract("field_name", _CORE_KEY_PATTERN, group), lit(""))

    records = (
        with_json_object(messages, "record", payload_text())
        .filter(all_not_null("record") & is_missing_or_null(get_field("type")))
        .select(
            *POSITION_COLUMNS,
            "record",
            get_field("agent_ip", "string").alias("agent_ip"),
            json_timestamp(get_field("@timestamp")).alias("event_time"),
        )
    )
    return (
        explode_json_object(
            records.dropDuplicates(POSITION_COLUMNS) if once else records, "record"
        )
        .filter((col("field_name") != "@timestamp") & is_number(col("value")))
        .select(
            *POSITION_COLUMNS,
            "field_name",
            "agent_ip",
            "event_time",
            coalesce(extract_key_part(2), "field_name").alias("metric"),
            extract_key_part(1).try_cast("int").alias("core"),
            col("value").try_cast("double").alias("reading"),
        )
    )


def heartbeat_events(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Extract heartbeats, top-level or wrapped as JSON text in an untyped record's `log` or `exec`.

    A wrapped heartbeat without a type is identified by its keys. It may also be stale, so the
    outer record's host and timestamp take precedence.
    """
    inner_fields = {"type": "variant", **dict.fromkeys(_HEARTBEAT_KEYS, "string")}
    outer_fields = {
        **inner_fields,
        **dict.fromkeys(("@timestamp", "log", "exec"), "variant"),
    }
    outer, inner = col("outer"), col("inner")
    log = json_string(outer["log"])
    exec_output = json_string(outer["exec"])
    is_top_level = json_string(outer["type"]).eqNullSafe("heartbeat")

    candidates = (
        with_json_fields(messages, "outer", payload_text(), outer_fields)
        .withColumn(
            "wrapped",
            when(is_missing_or_null(outer["type"]), coalesce(log, exec_output)),
        )
        .filter(is_top_level | all_not_null("wrapped"))
    )
    inner_keys = sort_array(array_distinct(json_object_keys("wrapped")))
    is_wrapped = (json_string(inner["type"]) == "heartbeat") | (
        inner.isNotNull() & (inner_keys == lit(_HEARTBEAT_KEYS))
    )
    reported_time = parse_instant(
        when(is_top_level, outer["timestamp"]).otherwise(inner["timestamp"])
    )
    return (
        with_json_fields(candidates, "inner", col("wrapped"), inner_fields)
        .filter(is_top_level | is_wrapped)
        .select(
            *POSITION_COLUMNS,
            when(is_top_level, "none")
            .when(log.isNotNull(), "log")
            .otherwise("exec")
            .alias("wrapper"),
            *(coalesce(outer[name], inner[name]).alias(name) for name in HOST_FIELDS),
            coalesce(json_timestamp(outer["@timestamp"]), reported_time).alias(
                "event_time"
            ),
            reported_time.alias("reported_time"),
            *keep,
        )
    )


def to_log_docs(messages: DataFrame) -> DataFrame:
    """Build one document per message: JSON objects go to `body` unchanged, others to `message`.

    `doc_id` is derived from the message's position, so a replayed message gets the same ID.
    """
    is_json = all_not_null("record")
    text = col("payload").cast("string")
    return with_json_fields(
        messages, "record", payload_text(), {"@timestamp": "variant"}
    ).select(
        position_id().alias("doc_id"),
        *POSITION_COLUMNS,
        is_json.alias("is_json"),
        when(is_json, text).alias("body"),
        when(~is_json, make_valid_utf8(text)).alias("message"),
        json_timestamp(col("record")["@timestamp"]).alias("event_time"),
        "broker_time",
    )


def fill_missing_timestamps(
    docs: DataFrame, ingest_time: Column | str = "broker_time"
) -> DataFrame:
    """Fill null `event_time` values with `ingest_time` and add `event_date`."""
    filled_docs = docs.withColumn("event_time", coalesce("event_time", ingest_time))
    return filled_docs.withColumn("event_date", utc_date("event_time"))
