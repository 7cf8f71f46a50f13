"""Streaming CPU spike detection for out-of-order samples."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, unix_micros
from pyspark.sql.streaming import StreamingQuery

from fleetsentry.functions.clock import MICROS_PER_SECOND, timestamp_literal
from fleetsentry.operators.lineage import cached
from fleetsentry.operators.ordered import SLICE_SECONDS
from fleetsentry.operators.ranking import top_n_per_key
from fleetsentry.plans.ingest.timeliness import LATENESS_SECONDS
from fleetsentry.plans.performance.cpu import HISTORY_SAMPLES, cpu_series, cpu_spikes
from fleetsentry.sources.appends import append_once
from fleetsentry.sources.snapshots import SnapshotTable
from fleetsentry.streaming.runner import MicroBatch, StreamRun

SPIKE_SCHEMA = """
    agent_ip string, event_time timestamp, cpu_p double,
    n_history int, history_mean double, history_sd double
"""

_SLICES_PER_BATCH = 500


def start_cpu_spikes(
    samples: DataFrame,
    output_path: str,
    run: StreamRun,
    lateness_seconds: int = LATENESS_SECONDS,
) -> StreamingQuery:
    """Append each spike to `output_path` once, after the watermark passes its sample.

    The watermark trails the fleet's latest event time by `lateness_seconds`. Samples before it are
    finalized, and late arrivals behind it are dropped. Pending samples and each host's latest
    finalized samples are kept in a state table alongside the checkpoint. Unlike per-key state, a
    table lets a hot host's backlog be processed by many tasks, using the same code as batch jobs.
    """
    query_name = "cpu_spikes"
    state_table = SnapshotTable(
        samples.sparkSession, f"{run.progress(query_name)}/samples"
    )

    def detect_spikes(batch: MicroBatch) -> None:
        if state_table.last_load() == batch.name:
            return
        input_df, prev_watermark = batch.rows, None
        if state_table.exists():
            prev_watermark = _compute_watermark(state_table.read(), lateness_seconds)
            input_df = state_table.read().unionByName(
                batch.rows.filter(~_is_before_watermark(prev_watermark))
            )
        with cached(cpu_series(input_df)) as series:
            watermark = _compute_watermark(series, lateness_seconds)
            finalized_df = series.filter(_is_before_watermark(watermark))
            pending_df = series.filter(~_is_before_watermark(watermark))
            spikes = cpu_spikes(
                finalized_df, slice_seconds=_slice_seconds(prev_watermark, watermark)
            )
            append_once(
                spikes.filter(~_is_before_watermark(prev_watermark)),
                output_path,
                batch.name,
            )
            history_df = top_n_per_key(
                finalized_df, ["agent_ip"], [desc("event_time")], HISTORY_SAMPLES, "age"
            )
            state_table.replace(
                pending_df.unionByName(history_df.drop("age")), load=batch.name
            )

    return run.each_batch(
        query_name, samples.select("agent_ip", "event_time", "cpu_p"), detect_spikes
    )


def _compute_watermark(series: DataFrame, lateness_seconds: int) -> int | None:
    """Return the watermark in epoch microseconds, or None if there are no samples."""
    return series.agg(
        unix_micros(F.max("event_time")) - lateness_seconds * MICROS_PER_SECOND
    ).first()[0]


def _is_before_watermark(watermark: int | None) -> Column:
    return (
        lit(False)
        if watermark is None
        else col("event_time") < timestamp_literal(watermark)
    )


def _slice_seconds(prev_watermark: int | None, watermark: int | None) -> int:
    """Choose a time slice duration based on how far the watermark advanced.

    A live batch finalizes less than one default slice, so it needs smaller slices for parallelism.
    """
    if prev_watermark is None:
        return SLICE_SECONDS
    return min(
        SLICE_SECONDS,
        1 + (watermark - prev_watermark) // (_SLICES_PER_BATCH * MICROS_PER_SECOND),
    )
