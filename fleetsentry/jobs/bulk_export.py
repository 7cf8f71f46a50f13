"""Export documents as search index bulk-load files, with alternating action and source lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    get,
    get_json_object,
    lit,
    replace,
    size,
    split,
    struct,
    substr,
    to_json,
    translate,
    trim,
    try_variant_get,
    when,
)

from fleetsentry.functions.json_values import JSON_OPTIONS, to_json_message, json_string
from fleetsentry.functions.rows import prevent_inlining
from fleetsentry.operators.json_objects import with_json_object
from fleetsentry.schemas import HOST_FIELDS
from fleetsentry.sources.appends import append_once
from fleetsentry.sources.storage import Storage

# Source lines never start with this prefix, so after a newline it always marks an action line.
_BULK_ACTION_PREFIX = '{"index":{"_index":'


def serialize_syslog_documents(docs: DataFrame) -> DataFrame:
    """Serialize stored syslog documents to `doc_id` and `source_line`, omitting null fields."""
    source = to_json_message(
        col("event_time").alias("@timestamp"), *HOST_FIELDS, "message"
    )
    return docs.select("doc_id", source.alias("source_line"))


def serialize_archived_messages(messages: DataFrame) -> DataFrame:
    """Serialize archived topic messages to `doc_id` and `source_line`.

    JSON objects keep all their keys, deduplicated, and get an `@timestamp` if it is missing. Other
    messages are wrapped in an envelope with their topic, partition and offset.
    """
    timestamp = col("event_time").alias("@timestamp")
    position = col("partition_id").alias("partition"), col("msg_offset").alias("offset")
    keep_nulls_options = JSON_OPTIONS | {"ignoreNullFields": "false"}
    envelope = to_json(
        struct(timestamp, "message", "topic", *position), keep_nulls_options
    )

    # A number that overflows a double would serialize as Infinity, so use the original body.
    reserialized = col("rewritten")
    has_overflow = reserialized.contains("Infinity") & ~col("body").contains("Infinity")
    line = when(has_overflow, trim(translate("body", "\r\n\t", "   "))).otherwise(
        reserialized
    )
    timestamp_prefix = replace(
        to_json_message(timestamp),
        lit("}"),
        when(reserialized == "{}", "").otherwise(","),
    )
    has_timestamp = try_variant_get("record", '$["@timestamp"]', "variant").isNotNull()
    prefix = when(has_timestamp, "{ ").otherwise(timestamp_prefix)
    members = substr(line, lit(2))
    source = when(col("is_json"), concat(prefix, members)).otherwise(envelope)
    return (
        with_json_object(messages, "record", col("body"))
        .withColumn("rewritten", prevent_inlining(to_json("record")))
        .select("doc_id", source.alias("source_line"))
    )


def export_bulk_files(
    docs: DataFrame, path: str, index: str = "logs", docs_per_file: int = 50_000
) -> None:
    """Atomically write unexported documents to the next numbered directory under `path`.

    Each `doc_id` is used as the `_id`, so loading a directory is idempotent. A document's action
    and source lines are written as one record, so they are never split across files.
    """
    spark = docs.sparkSession
    new_docs = docs.withColumn("doc_id", col("doc_id").cast("string"))
    load_ids = [
        int(name.removeprefix("load=")) for name in Storage(spark).names_in(path)
    ]
    if load_ids:
        new_docs = new_docs.join(read_bulk_files(spark, path), "doc_id", "left_anti")
    metadata = struct(lit(index).alias("_index"), col("doc_id").alias("_id"))
    records = new_docs.select(
        concat_ws("\n", to_json_message(metadata.alias("index")), "source_line")
    )
    next_load_id = f"{max(load_ids, default=0) + 1:06d}"
    append_once(
        records, path, next_load_id, file_format="text", maxRecordsPerFile=docs_per_file
    )


def read_bulk_files(spark: SparkSession, path: str) -> DataFrame:
    """Read exported documents as string columns `doc_id`, `action_line` and `source_line`."""
    records = spark.read.text(
        path, lineSep=f"\n{_BULK_ACTION_PREFIX}", recursiveFileLookup=True
    )
    action, source = (get(split("value", "\n"), i) for i in range(2))
    prefix = when(action.startswith(_BULK_ACTION_PREFIX), "").otherwise(
        _BULK_ACTION_PREFIX
    )
    lines = records.select(concat(prefix, action), source).toDF(
        "action_line", "source_line"
    )
    return lines.select(
        get_json_object("action_line", "$.index._id").alias("doc_id"), "*"
    )


def with_source_fields(exported: DataFrame, **json_keys: str) -> DataFrame:
    """Add the source line's key count as `n_keys`, and a string column for each of `json_keys`."""
    record = col("record")
    parsed = with_json_object(
        exported, "record", col("source_line"), "map<string,variant>"
    )
    string_cols = (
        json_string(record[key]).alias(name) for name, key in json_keys.items()
    )
    return parsed.select(*exported.columns, size(record).alias("n_keys"), *string_cols)
