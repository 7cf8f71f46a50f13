"""Tests for backlog deduplication: shuffles, output schema and data skew."""

import re

import pyarrow.parquet as pq
from pyspark.sql.functions import col, explode, lit, sequence, when

from fleetsentry.schemas import TABLES
from fleetsentry.session import default_settings
from fleetsentry.sources.tables import table_path
from fleetsentry.streaming import deduplication, queries
from tests.builders import make_event, login, table
from tests.comparison import collect_sorted_values


def test_events_are_shuffled_and_sorted_only_once(spark, deployment, monkeypatch):
    plans, dataframe_class = [], type(spark.range(0))
    original_write = dataframe_class.write.fget

    def capture_plan(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_write(df)

    monkeypatch.setattr(dataframe_class, "write", property(capture_plan))
    for seconds in (0, 1):
        plans.clear()
        deployment.run(
            queries.stream_dedup_events, telemetry=[login(0), login(seconds)]
        )

        plans_without_sample = re.sub(
            r"(?s)BroadcastExchange.*?Sample", "", "\n".join(plans)
        )
        assert re.findall(r"- (Sort|Exchange) ", plans_without_sample) == [
            "Sort",
            "Exchange",
        ]


def test_output_contains_only_telemetry_columns(deployment):
    deployment.run(queries.stream_dedup_events, telemetry=[login(0)])

    (file,) = deployment.home.glob("output/events/event_date=2024-01-01/*.parquet")
    assert pq.read_schema(file).names == list(TABLES["telemetry"])


def test_events_with_same_timestamp_are_distributed_across_tasks(spark, deployment):
    logins = [login(0, user_name=f"user-{i % 400}") for i in range(800)]
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        deployment.run(queries.stream_dedup_events, telemetry=logins)

    files = deployment.home.glob("output/events/*/*.parquet")
    row_counts = [pq.read_metadata(file).num_rows for file in files]
    assert sum(row_counts) == 400
    assert max(row_counts) < 200


def test_signed_zeros_and_nans_are_deduplicated_across_restarts(deployment):
    def make_cpu_events(first_id):
        loads = enumerate(
            [0.0, -0.0, float("nan"), -float("nan"), None, None], first_id
        )
        return [
            make_event("process", 0, event_id=event_id, cpu_p=load)
            for event_id, load in loads
        ]

    deployment.run(queries.stream_dedup_events, telemetry=make_cpu_events(10))
    deduplicated = deployment.run(
        queries.stream_dedup_events, telemetry=make_cpu_events(0)
    )

    assert collect_sorted_values(deduplicated, "event_id") == [10, 12, 14]


def test_hot_key_is_reduced_before_shuffle_and_fully_deduplicated(spark, deployment):
    rare_user = when(col("event_id") % 50_000 == 7, col("event_id").cast("string"))
    events = (
        table(spark, "telemetry", [login(0)])
        .withColumn("event_id", explode(sequence(lit(0), lit(149_999).cast("bigint"))))
        .withColumn("user_name", rare_user)
    )
    events.write.parquet(table_path(str(deployment.data_dir), "telemetry"))

    assert (
        deduplication._drop_hot_key_duplicates(events, events.columns[2:]).count()
        < 15_000
    )
    deduplicated = deployment.run(queries.stream_dedup_events)
    assert collect_sorted_values(deduplicated, "event_id") == [0, 7, 50_007, 100_007]
