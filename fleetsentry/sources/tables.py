"""Readers for input tables stored as `<name>.parquet` files or directories in a data directory."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fleetsentry.schemas import TABLES, to_ddl
from fleetsentry.sources.storage import Storage

# By default, a file stream skips new files modified over a week before the newest one it has seen.
# That could drop rotated logs copied with their modification time preserved.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "3650000d"}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(to_ddl(TABLES[name])).parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream an input table, starting with existing files and then picking up new ones."""
    return stream_files(spark, table_path(data_dir, name), to_ddl(TABLES[name]))


def stream_files(
    spark: SparkSession, path: str, schema: StructType | str, **options: object
) -> DataFrame:
    """Read a Parquet directory or a single Parquet file as a stream."""
    if Storage(spark).is_file(path):
        # The file source requires a directory or glob, so build a glob matching only this file.
        parent_dir, _, name = path.rpartition("/")
        escaped_name = re.sub(r"([,{}\[\]*?\\])", r"\\\1", name)
        path = f"{parent_dir or '.'}/{{{escaped_name}}}"
    return (
        spark.readStream.schema(schema)
        .options(**UNLIMITED_FILE_AGE_OPTIONS, **options)
        .parquet(path)
    )


def read_parquet_or_empty(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read the `schema` columns from Parquet, or return an empty DataFrame if there is no data."""
    empty_df = spark.createDataFrame([], schema).limit(0)
    if not Storage(spark).exists(path):
        return empty_df
    return spark.read.schema(schema).parquet(path).select(empty_df.columns)
