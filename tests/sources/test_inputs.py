"""Tests for topic and log file sources. Kafka coverage is limited to what runs without a broker."""

import os

from pyspark.sql.functions import lit

from fleetsentry.schemas import POSITION_COLUMNS
from fleetsentry.sources.log_files import read_log_files
from fleetsentry.sources.tables import read_table
from fleetsentry.sources.topics import from_kafka, open_topic, to_kafka
from tests.builders import at, make_df
from tests.comparison import collect_rows, collect_sorted_values

MESSAGES_SCHEMA = "payload string, origin string"


def test_file_backed_topic_assigns_unique_message_positions(spark, tmp_path):
    topic = open_topic(spark, str(tmp_path), "logs.raw")
    messages = make_df(spark, MESSAGES_SCHEMA, [("{}", "test")] * 5).repartition(2)
    for producer, batch_id in [("a", 0), ("a", 1), ("a", 1), ("b", 0)]:
        topic.publish(messages, producer, batch_id)

    positions = collect_sorted_values(topic.read(), *POSITION_COLUMNS)

    assert len(positions) == len(set(positions)) == 15


def test_kafka_conversion_round_trips(spark):
    sent_df = to_kafka(make_df(spark, MESSAGES_SCHEMA, [("{}", "high_cpu")]))
    kafka_metadata = {"topic": "t", "partition": 2, "offset": 7, "timestamp": at(1)}
    received_df = sent_df.withColumns(
        {name: lit(value) for name, value in kafka_metadata.items()}
    )

    (actual,) = collect_rows(from_kafka(received_df))

    assert "key" not in sent_df.columns
    assert list(actual.values()) == [7, 2, "t", at(1), b"{}", "high_cpu"]


def test_kafka_reader_options(spark):
    topic = open_topic(spark, "kafka://broker.test:9092", "logs.raw")
    assert topic.reader_options("latest", bounded=False) == {
        "kafka.bootstrap.servers": "broker.test:9092",
        "subscribe": "logs.raw",
        "includeHeaders": "true",
        "startingOffsets": "latest",
    }
    replay_options = topic.reader_options(at(1), bounded=True)
    assert (
        replay_options["startingTimestamp"] == "1704067201000"
        and "maxOffsetsPerTrigger" in replay_options
    )


def test_log_file_metadata_comes_from_partition_directories(spark, tmp_path):
    partition_dir = (
        tmp_path
        / "tag=ps/agent_ip=fe80%3A%3A1/hostname=a+b c/collected_at=1704067205.5"
    )
    partition_dir.mkdir(parents=True)
    (partition_dir / "out.txt").write_text("first\n")
    (tmp_path / "secure").write_text("second")
    os.utime(tmp_path / "secure", (0, at(9).timestamp()))

    lines = read_log_files(spark, str(tmp_path), tag="auth")

    assert collect_sorted_values(
        lines, "line", "tag", "agent_ip", "hostname", "collected_at"
    ) == [
        ("first", "ps", "fe80::1", "a+b c", at(5.5)),
        ("second", "auth", None, None, at(9)),
    ]


def test_lines_round_trip_through_text_files(spark, data_dir, tmp_path):
    lines = read_table(spark, data_dir, "raw_lines").filter(
        "tag IN ('auth', 'ps', 'agent')"
    )
    lines = lines.select("tag", "line").dropna()
    lines.write.partitionBy("tag").text(f"{tmp_path}/files")
    actual_df = read_log_files(spark, f"{tmp_path}/files")
    assert collect_sorted_values(actual_df, "tag", "line") == collect_sorted_values(
        lines, "tag", "line"
    )
