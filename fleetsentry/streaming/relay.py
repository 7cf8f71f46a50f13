"""Relay job: merge record streams with different schemas and publish them to the raw topic."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, from_json, json_object_keys, size
from pyspark.sql.streaming import StreamingQuery

from fleetsentry.functions.clock import from_epoch_seconds
from fleetsentry.functions.rows import prevent_inlining, all_not_null
from fleetsentry.plans.ingest.records import merge_sources, to_raw_messages
from fleetsentry.sources.topics import Topic
from fleetsentry.streaming.runner import StreamRun


def publish_raw(
    name: str, records: DataFrame, topic: Topic, run: StreamRun
) -> StreamingQuery:
    """Publish each record of a stream as one flat JSON message."""
    messages = to_raw_messages(records)
    return run.each_batch(
        name, messages, lambda batch: batch.publish(batch.rows, topic)
    )


def start_relay(
    sources: Mapping[str, DataFrame], topic: Topic, untimed_path: str, run: StreamRun
) -> list[StreamingQuery]:
    """Publish all source streams, routing records with no event time to `untimed_path` unchanged."""
    records = merge_sources(sources)
    return [
        publish_raw("relay", records.filter(all_not_null("event_time")), topic, run),
        run.append("untimed", records.filter(col("event_time").isNull()), untimed_path),
    ]


def read_relayed_messages(topic: Topic) -> DataFrame:
    """Read published messages and parse each payload's agent IP, event time and JSON key count."""
    messages = topic.read().select("origin", col("payload").cast("string"))
    record = from_json("payload", "agent_ip string, `@timestamp` decimal(18,6)")
    return messages.withColumn("record", prevent_inlining(record)).select(
        "origin",
        "record.agent_ip",
        from_epoch_seconds(col("record")["@timestamp"]).alias("event_time"),
        size(json_object_keys("payload")).alias("n_keys"),
        "payload",
    )
