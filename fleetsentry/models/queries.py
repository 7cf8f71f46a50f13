"""Queries that train each model on the tables in a data directory and then apply it to them.

Models that can be reused on later data are saved to a new directory under `home` on each run.
"""

import json
import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fleetsentry.functions.clock import DAY, add_seconds
from fleetsentry.models import (
    host_behaviour,
    hostile_sources,
    log_templates,
    sudo_language,
)
from fleetsentry.models.cpu_forecast import (
    forecast_cpu,
    build_forecast_examples,
    train_forecaster,
)
from fleetsentry.models.process_baselines import (
    filter_above_baseline,
    learn_baselines,
    get_program_samples,
)
from fleetsentry.models.splits import compute_cutoff_time, split_at_last_day
from fleetsentry.operators.lineage import materialize
from fleetsentry.session import new_run_path
from fleetsentry.sources.storage import Storage
from fleetsentry.sources.tables import read_parquet_or_empty, read_table

log = logging.getLogger(__name__)


def _new_model_path(spark: SparkSession, home: str, name: str) -> str:
    if not home:
        return new_run_path(spark, name)
    return f"{home}/{name}-{datetime.now(UTC):%Y%m%dT%H%M%S.%fZ}"


def _save_and_reload_model(model: DataFrame, home: str, name: str) -> DataFrame:
    model_path = _new_model_path(model.sparkSession, home, name)
    model.write.parquet(model_path)
    return read_parquet_or_empty(model.sparkSession, model_path, model.schema)


def process_cpu_baseline(
    spark: SparkSession, data_dir: str, home: str = ""
) -> DataFrame:
    """Return the last day's process samples that are far above their program's CPU baseline."""
    train_df, test_df = split_at_last_day(
        get_program_samples(read_table(spark, data_dir, "telemetry"))
    )
    return filter_above_baseline(
        test_df,
        _save_and_reload_model(learn_baselines(train_df), home, "process_baselines"),
    )


def unusual_sudo_commands(
    spark: SparkSession, data_dir: str, home: str = ""
) -> DataFrame:
    """Score the last day's sudo commands with a bigram model trained on earlier commands."""
    calls = sudo_language.get_sudo_calls(read_table(spark, data_dir, "telemetry"))
    train_df, test_df = split_at_last_day(calls)
    bigram_counts = _save_and_reload_model(
        sudo_language.learn_bigram_counts(train_df), home, "sudo_pair_counts"
    )
    return sudo_language.score_commands(test_df, bigram_counts, train_df)


def cpu_forecast(spark: SparkSession, data_dir: str, home: str = "") -> DataFrame:
    """Return actual and predicted CPU readings for the last 48 hours, training on earlier data."""
    samples = read_table(spark, data_dir, "cpu_samples").dropna(
        subset=["agent_ip", "cpu_p"]
    )
    is_train = col("event_time") < compute_cutoff_time(
        samples, lambda latest: add_seconds(latest, -2 * DAY)
    )
    examples = materialize(build_forecast_examples(samples))
    model_path = _new_model_path(spark, home, "cpu_forecaster")
    train_forecaster(examples.filter(is_train), model_path)
    return forecast_cpu(examples.filter(~is_train), model_path)


def host_peer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster hosts into six peer groups by behaviour."""
    return host_behaviour.host_peer_groups(read_table(spark, data_dir, "telemetry"))


def host_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how anomalous each host's daily activity is relative to the fleet."""
    return host_behaviour.host_anomaly_scores(read_table(spark, data_dir, "telemetry"))


def hostile_source_scores(
    spark: SparkSession, data_dir: str, home: str = ""
) -> DataFrame:
    """Estimate the probability that each login source is hostile. Log and save the test metrics."""
    source_features = hostile_sources.build_source_features(
        read_table(spark, data_dir, "telemetry")
    )
    verdicts = read_table(spark, data_dir, "source_verdicts")
    sources = materialize(hostile_sources.with_verdicts(source_features, verdicts))
    run_dir = _new_model_path(spark, home, "hostile_sources")
    hostile_sources.train_classifier(sources, f"{run_dir}/model")
    scored_df = hostile_sources.score_sources(sources, f"{run_dir}/model")
    metrics_json = json.dumps(hostile_sources.evaluate_on_test_set(scored_df))
    Storage(spark).create_text(f"{run_dir}/quality.json", metrics_json)
    log.info(
        "Quality of the model in %s on held-out sources: %s", run_dir, metrics_json
    )
    return scored_df


def log_template_mining(
    spark: SparkSession, data_dir: str, home: str = ""
) -> DataFrame:
    """Mine log templates and return each document's template and parameter values."""
    docs = read_table(spark, data_dir, "syslog_docs")
    templates = _save_and_reload_model(
        log_templates.learn_templates(docs), home, "log_templates"
    )
    return log_templates.assign_templates(docs, templates)
