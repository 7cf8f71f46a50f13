"""Caching and checkpointing of intermediate results that are reused or must survive executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from fleetsentry.session import default_settings, new_run_path
from fleetsentry.sources.storage import OwnedPaths

# Lets AQE coalesce a small cached result instead of keeping every shuffle partition.
_ADAPTIVE_CACHE_CONF = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}
# Shuffle files are never read again once a step is written, so cleanup need not wait for GC.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def _write_and_reload(frame: DataFrame, path: str) -> DataFrame:
    with default_settings(frame.sparkSession, _SHUFFLE_CLEANUP_CONF):
        frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def _attach_observation(
    frame: DataFrame, measures: dict[str, Column]
) -> tuple[DataFrame, Observation]:
    observation = Observation()
    metric_exprs = (measure.alias(name) for name, measure in measures.items())
    return frame.observe(observation, *metric_exprs), observation


def materialize(frame: DataFrame) -> DataFrame:
    """Write the DataFrame to shared storage and read it back.

    This truncates the lineage and gives the planner accurate size statistics, since its estimates
    drift in iterative jobs.
    """
    return _write_and_reload(frame, new_run_path(frame.sparkSession, "step"))


def materialize_with_metrics(
    frame: DataFrame, **measures: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize the DataFrame and compute aggregate metrics in the same pass."""
    frame, observation = _attach_observation(frame, measures)
    return materialize(frame), observation.get


class IterationCheckpoint:
    """Checkpoints the state of an iterative algorithm to shared storage.

    Each checkpoint deletes the previous one, so only the latest returned DataFrame may be read.
    """

    def __init__(self, spark: SparkSession):
        self._paths = OwnedPaths(spark)

    def advance(self, frame: DataFrame) -> DataFrame:
        """Checkpoint the next iteration."""
        path = self._paths.claim(new_run_path(frame.sparkSession, "pass"))
        checkpointed = _write_and_reload(frame, path)
        self._paths.remove_owned(keep={path})
        return checkpointed

    def advance_measured(
        self, frame: DataFrame, **measures: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Checkpoint the next iteration and compute aggregate metrics over it."""
        frame, observation = _attach_observation(frame, measures)
        return self.advance(frame), observation.get


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache the DataFrame within a `with` block. Lost partitions are recomputed from lineage."""
    with default_settings(frame.sparkSession, _ADAPTIVE_CACHE_CONF):
        frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()
