"""Ingestion of the fleet's log files and command output as raw lines."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    nullif,
    regexp_extract,
    replace,
    timestamp_seconds,
    try_url_decode,
    when,
)

from fleetsentry.functions.text import null_if_empty
from fleetsentry.schemas import TABLES, to_ddl
from fleetsentry.sources.appends import NULL_PARTITION, append_once
from fleetsentry.sources.storage import Storage
from fleetsentry.sources.tables import UNLIMITED_FILE_AGE_OPTIONS, stream_files

_KNOWN_TAGS = ("syslog", "auth", "agent", "ps", "ss", "df", "meminfo")


def _percent_decode(text: Column) -> Column:
    """Decode a percent-encoded path. Unlike in a query string, plus signs are literal."""
    return coalesce(try_url_decode(replace(text, lit("+"), lit("%2B"))), text)


def read_log_files(
    spark: SparkSession, path: str, tag: str | None = None, streaming: bool = False
) -> DataFrame:
    """Read the text files under a directory or glob pattern into the `raw_lines` schema.

    Source metadata comes from optional Hive-style partition directories, such as
    `tag=ps/agent_ip=10.0.0.7/hostname=web-1/collected_at=1735689600`. A missing tag defaults to
    `tag`, and a missing `collected_at` (epoch seconds) to the file's modification time. `line_id`
    is always null. A stream reads each file only once, so files must be complete when they appear,
    as rotated or uploaded files are.
    """
    reader = (
        spark.readStream.options(**UNLIMITED_FILE_AGE_OPTIONS)
        if streaming
        else spark.read
    )
    file_path = _percent_decode(col("_metadata.file_path"))

    def get_partition_value(name: str) -> Column:
        value = null_if_empty(regexp_extract("file_path", f"/{name}=([^/]*)/", 1))
        return _percent_decode(nullif(value, lit(NULL_PARTITION)))

    collected_at = timestamp_seconds(
        get_partition_value("collected_at").try_cast("decimal(17,6)")
    )
    return (
        reader.text(path, recursiveFileLookup=True)
        .select(
            "value", "_metadata.file_modification_time", file_path.alias("file_path")
        )
        .select(
            lit(None).cast("bigint").alias("line_id"),
            get_partition_value("agent_ip").alias("agent_ip"),
            get_partition_value("hostname").alias("hostname"),
            coalesce(collected_at, "file_modification_time").alias("collected_at"),
            coalesce(get_partition_value("tag"), lit(tag)).alias("tag"),
            "file_path",
            col("value").alias("line"),
        )
    )


def land_lines(lines: DataFrame, landing_dir: str, load_id: str) -> None:
    """Write a batch of raw lines to the landing directory, atomically and idempotently.

    Each known tag gets its own partition, so parsers can skip the files of other tags.
    """
    kind = when(col("tag").isin(*_KNOWN_TAGS), col("tag")).otherwise("other")
    append_once(lines.withColumn("kind", kind), landing_dir, load_id, ["kind"])


def stream_landed_lines(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Stream raw lines from each new file in the landing directory."""
    Storage(spark).make_folder(landing_dir)
    return stream_files(
        spark, landing_dir, to_ddl(TABLES["raw_lines"]), recursiveFileLookup=True
    )
