"""Spark session creation, configuration and the shared checkpoint directory."""

import logging
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

# Parquet keeps min/max statistics for this timestamp type, so time filters can skip files.
PRUNABLE_TIMESTAMPS_CONF = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}

_DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every column makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    **PRUNABLE_TIMESTAMPS_CONF,
}


def build_session(
    app_name: str = "fleetsentry",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the library defaults. If omitted, spark-submit sets `master`."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**_DEFAULT_CONF, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if not is_local(spark) and spark.conf.get("spark.checkpoint.dir", "").startswith(
        "file:"
    ):
        log.warning(
            "spark.checkpoint.dir is a file: path, so every machine must mount it."
        )
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_target_partition_bytes(spark: SparkSession) -> int:
    """Return the advisory shuffle partition size for adaptive query execution, in bytes."""
    size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    return spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
        size
    )


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`, which every executor can reach.

    A local session without one gets a temporary folder. A cluster does not, because each machine
    would see a different folder under that name.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="fleetsentry-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_run_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/fleetsentry/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply `settings` without overriding values the user has already set."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
