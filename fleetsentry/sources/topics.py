"""Message topics backed by Kafka or a directory.

Both backends return the columns `topic`, `partition_id`, `msg_offset`, `broker_time` and
`payload`. Publishing requires the string columns `payload` and `origin`, which names the
component that produced the message.
"""

import zlib
from dataclasses import dataclass, field
from datetime import datetime
from typing import Literal, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    current_timestamp,
    get,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from fleetsentry.operators.joins import lookup_join
from fleetsentry.schemas import TABLES, to_ddl
from fleetsentry.sources.appends import append_once
from fleetsentry.sources.storage import Storage
from fleetsentry.sources.tables import read_parquet_or_empty, stream_files

RAW_TOPIC = "logs.raw"
ALERT_TOPIC = "security_alerts"

StartPosition = Literal["earliest", "latest"] | datetime

_PARTITION_KEYS = ["topic", "partition_id"]


class Topic(Protocol):
    """Interface for reading from and publishing to a topic."""

    spark: SparkSession

    def read(self) -> DataFrame:
        """Read all currently available messages, including their `origin`."""

    def stream(
        self, start: StartPosition, checkpoint_dir: str, bounded: bool = False
    ) -> DataFrame:
        """Stream messages from `start`, limiting the micro-batch size if `bounded`.

        `start` only applies to the first run with this `checkpoint_dir`. Given a timestamp, each
        partition starts at its lowest offset with a broker time at or after it.
        """

    def publish(self, messages: DataFrame, producer: str, batch_id: int) -> None:
        """Publish a producer's batch of unkeyed messages."""


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files. Each producer batch is published exactly once."""

    spark: SparkSession
    path: str
    batch_bytes: int = 64 * 2**30

    def read(self) -> DataFrame:
        schema = to_ddl({**TABLES["topic_messages"], "origin": "string"})
        return read_parquet_or_empty(self.spark, self.path, schema)

    def stream(
        self, start: StartPosition, checkpoint_dir: str, bounded: bool = False
    ) -> DataFrame:
        Storage(self.spark).make_folder(self.path)
        rate_limit = {"maxBytesPerTrigger": self.batch_bytes} if bounded else {}
        schema = to_ddl(TABLES["topic_messages"])
        messages = stream_files(
            self.spark, self.path, schema, recursiveFileLookup=True, **rate_limit
        )
        if start == "earliest":
            return messages
        offsets = self._start_offsets(start)
        append_once(offsets, f"{checkpoint_dir}/start_offsets", "first")
        saved_offsets = read_parquet_or_empty(
            self.spark, f"{checkpoint_dir}/start_offsets", offsets.schema
        )
        return (
            lookup_join(
                messages, saved_offsets, _PARTITION_KEYS, ["msg_offset"], "left"
            )
            .filter("start_offset IS NULL OR msg_offset >= start_offset")
            .select(messages.columns)
        )

    def publish(self, messages: DataFrame, producer: str, batch_id: int) -> None:
        # Each producer task writes its own topic partition, with offsets increasing across batches.
        partition_id = spark_partition_id().cast("bigint") + (
            zlib.crc32(producer.encode()) << 24
        )
        offset = monotonically_increasing_id() % 2**33 + (batch_id << 33)
        records = messages.select(
            lit(self.path.rstrip("/").rpartition("/")[2]).alias("topic"),
            partition_id.alias("partition_id"),
            offset.alias("msg_offset"),
            current_timestamp().alias("broker_time"),
            col("payload").cast("binary"),
            "origin",
        )
        append_once(records, self.path, f"{producer}-{batch_id:010d}")

    def _start_offsets(self, start: StartPosition) -> DataFrame:
        offset = F.max("msg_offset") + 1
        if start != "latest":
            candidate_offset = when(col("broker_time") >= start, col("msg_offset"))
            offset = coalesce(F.min(candidate_offset), offset)
        return self.read().groupBy(_PARTITION_KEYS).agg(offset.alias("start_offset"))


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector, which has at-least-once delivery."""

    spark: SparkSession
    servers: str
    name: str
    batch_messages: int = 100_000_000
    options: dict[str, str] = field(default_factory=dict)

    def read(self) -> DataFrame:
        options = self.reader_options("earliest", bounded=False)
        return from_kafka(self.spark.read.load(format="kafka", **options))

    def stream(
        self, start: StartPosition, checkpoint_dir: str, bounded: bool = False
    ) -> DataFrame:
        options = self.reader_options(start, bounded)
        return from_kafka(self.spark.readStream.load(format="kafka", **options)).drop(
            "origin"
        )

    def publish(self, messages: DataFrame, producer: str, batch_id: int) -> None:
        to_kafka(messages).write.save(
            format="kafka", topic=self.name, **self._connection()
        )

    def reader_options(self, start: StartPosition, bounded: bool) -> dict[str, str]:
        """Build the Kafka connector options for reading from `start`."""
        options = {
            **self._connection(),
            "subscribe": self.name,
            "includeHeaders": "true",
        }
        if isinstance(start, datetime):
            options["startingTimestamp"] = str(int(start.timestamp() * 1000))
            options["startingOffsetsByTimestampStrategy"] = "latest"
        else:
            options["startingOffsets"] = start
        if bounded:
            options["maxOffsetsPerTrigger"] = str(self.batch_messages)
        return options

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}


def from_kafka(records: DataFrame) -> DataFrame:
    """Convert Kafka connector records to the topic message schema."""
    origin_header = get(
        F.filter("headers", lambda header: header["key"] == "origin"), 0
    )
    return records.select(
        col("offset").alias("msg_offset"),
        col("partition").cast("bigint").alias("partition_id"),
        "topic",
        col("timestamp").alias("broker_time"),
        col("value").alias("payload"),
        origin_header["value"].cast("string").alias("origin"),
    )


def to_kafka(messages: DataFrame) -> DataFrame:
    """Convert messages to unkeyed Kafka connector records with an `origin` header."""
    header = struct(
        lit("origin").alias("key"), col("origin").cast("binary").alias("value")
    )
    return messages.select(
        col("payload").cast("binary").alias("value"), array(header).alias("headers")
    )


def open_topic(spark: SparkSession, source: str, name: str) -> Topic:
    """Open topic `name` at `source`, either `kafka://host:port[,host:port]` or a directory."""
    if source.startswith("kafka://"):
        return KafkaTopic(spark, source.removeprefix("kafka://"), name)
    return FolderTopic(spark, f"{source.rstrip('/')}/{name}")
