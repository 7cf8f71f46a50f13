"""Idempotent appends to Parquet directories."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_micros

from fleetsentry.functions.clock import timestamp_literal
from fleetsentry.operators.lineage import cached
from fleetsentry.schemas import POSITION_COLUMNS
from fleetsentry.session import PRUNABLE_TIMESTAMPS_CONF, default_settings
from fleetsentry.sources.storage import Storage

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def append_once(
    df: DataFrame,
    path: str,
    load_id: str,
    partition_by: Sequence[str] = (),
    file_format: str = "parquet",
    **options: object,
) -> None:
    """Atomically write `df` to the `load=<load_id>` subdirectory, unless it already exists."""
    spark = df.sparkSession
    storage = Storage(spark)
    target_path = f"{path}/load={load_id}"
    if storage.exists(target_path):
        return
    staging_path = f"{path}/_drafts/{uuid.uuid4().hex}"
    with default_settings(spark, PRUNABLE_TIMESTAMPS_CONF):
        df.write.save(
            staging_path, file_format, partitionBy=list(partition_by) or None, **options
        )
    storage.move(staging_path, target_path)


def append_partitioned(
    df: DataFrame, path: str, partition_by: Sequence[str], rebalance: bool = True
) -> None:
    """Append `df` as evenly sized files, regardless of partition skew.

    Disable `rebalance` to avoid a shuffle if the input is already evenly range-partitioned on the
    partition columns.
    """
    with default_settings(df.sparkSession, PRUNABLE_TIMESTAMPS_CONF):
        balanced_df = df.hint("rebalance", *partition_by) if rebalance else df
        balanced_df.write.parquet(path, mode="append", partitionBy=list(partition_by))


def read_overlapping_rows(
    df: DataFrame, path: str, partition_by: Sequence[str], time_col: str
) -> DataFrame:
    """Read the existing rows in the partitions and `time_col` range covered by `df`.

    Only matching partition directories are listed, so the cost does not grow with table history.
    Partition values must be dates, numbers or strings that need no path escaping.
    """
    spark = df.sparkSession
    micros = unix_micros(time_col)
    if not Storage(spark).exists(path):
        return df.limit(0)
    partitions = df.groupBy(*partition_by).agg(F.min(micros), F.max(micros)).collect()

    def get_partition_path(partition: Row) -> str:
        values = (NULL_PARTITION if value is None else value for value in partition)
        return "/".join([path, *map("{}={}".format, partition_by, values)])

    partition_paths = list(
        filter(Storage(spark).exists, map(get_partition_path, partitions))
    )
    if not partition_paths:
        return df.limit(0)
    start = min(row[-2] for row in partitions)
    end = max(row[-1] for row in partitions)
    existing_df = spark.read.load(partition_paths, "parquet", df.schema, basePath=path)
    return existing_df.filter(
        col(time_col).between(timestamp_literal(start), timestamp_literal(end))
    )


def append_new_messages(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Append rows derived from topic messages, skipping offsets that are already stored.

    `df` must be unique on `POSITION_COLUMNS` and include `broker_time`. A duplicate message has the
    same table partition and broker time, so only that part of the table is scanned. Deduplicating
    against the table itself handles replays of any age and lets a retry complete a partial write.
    """
    if not Storage(df.sparkSession).names_in(path):
        append_partitioned(df, path, partition_by)
        return
    with cached(df):
        existing_df = read_overlapping_rows(
            df, path, partition_by, "broker_time"
        ).select(*POSITION_COLUMNS)
        new_df = df.join(existing_df, list(POSITION_COLUMNS), "left_anti").select(
            df.columns
        )
        append_partitioned(new_df, path, partition_by)
