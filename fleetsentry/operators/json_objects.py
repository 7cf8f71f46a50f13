"""Strict parsing of a string column that should contain exactly one JSON object.

Spark's parsers stop after the first value, so they accept '{"a":1} junk'. To detect this, the input
is wrapped in an array with its own hash as a trailing checksum. The checksum is only parsed as the
second element if the input is one complete value, and an input cannot feasibly contain its own
hash. This validates and decodes in a single pass. Duplicate keys keep their last value. Input that
exceeds the parser's limits, such as 1000 levels of nesting, is treated as invalid.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    lit,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from fleetsentry.functions.rows import prevent_inlining
from fleetsentry.schemas import to_ddl


def with_json_object(
    df: DataFrame, name: str, text: Column, dtype: str = "variant"
) -> DataFrame:
    """Parse the JSON object in `text` into column `name` of type `dtype`, or null if invalid."""
    # Spark reads this setting at execution time, so it must stay enabled in the session.
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    checksum = xxhash64("_text")
    wrapped = concat(lit("["), "_text", lit(","), checksum, lit("]"))
    parsed = when(col("_text").rlike(r"\A\s*\{"), try_parse_json(wrapped))
    is_valid = try_variant_get("_parsed", "$[1]", "bigint") == checksum
    record = when(is_valid, try_variant_get("_parsed", "$[0]", dtype))
    return (
        df.withColumn("_text", prevent_inlining(text))
        .withColumn("_parsed", prevent_inlining(parsed))
        .withColumn(name, prevent_inlining(record))
        .drop("_text", "_parsed")
    )


def with_json_fields(
    df: DataFrame, name: str, text: Column, fields: Mapping[str, str]
) -> DataFrame:
    """Parse the top-level `fields` into struct `name`. A type mismatch only affects that field."""
    return with_json_object(df, name, text, f"struct<{to_ddl(fields)}>")


def explode_json_object(df: DataFrame, name: str) -> DataFrame:
    """Explode variant `name` into one row per top-level key: `field_name` and variant `value`."""
    entries = explode(col(name).cast("map<string,variant>")).alias(
        "field_name", "value"
    )
    return df.select("*", entries).drop(name)
