"""Strictly typed accessors for JSON variant values, and JSON message serialization.

A cast would coerce "42" to a number and 42 to a string. These accessors return null instead, so a
value of the wrong type never triggers a rule.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    is_variant_null,
    schema_of_variant,
    struct,
    substring_index,
    to_json,
    when,
)

from fleetsentry.functions.clock import from_epoch_seconds, parse_instant

# Serialize messages with microsecond-precision UTC timestamps and omit null fields.
JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "ignoreNullFields": "true",
}


def json_type(value: Column) -> Column:
    """Return the type name (string, boolean, null, object, array, number), or null if missing."""
    schema = schema_of_variant(value)
    return (
        when(schema == "STRING", "string")
        .when(schema == "BOOLEAN", "boolean")
        .when(schema == "VOID", "null")
        .when(schema.startswith("OBJECT"), "object")
        .when(schema.startswith("ARRAY"), "array")
        .when(value.isNotNull(), "number")
    )


def is_missing_or_null(value: Column) -> Column:
    """Check whether the value is missing or JSON null."""
    return value.isNull() | is_variant_null(value)


def is_number(value: Column) -> Column:
    """Check whether the value is a JSON number."""
    base_type = substring_index(schema_of_variant(value), "(", 1)
    return value.isNotNull() & base_type.isin("BIGINT", "DECIMAL", "DOUBLE")


def json_string(value: Column) -> Column:
    """Return the value if it is a JSON string, otherwise null."""
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def json_number(value: Column, data_type: str = "double") -> Column:
    """Return the value if it is a JSON number that fits in `data_type`, otherwise null."""
    return when(
        ~schema_of_variant(value).isin("STRING", "BOOLEAN"), value.try_cast(data_type)
    )


def json_timestamp(value: Column) -> Column:
    """Parse numeric epoch seconds or an ISO 8601 instant as a timestamp, or null if invalid."""
    from_epoch = from_epoch_seconds(value.try_cast("decimal(18,6)"))
    return when(is_number(value), from_epoch).otherwise(
        parse_instant(value.try_cast("string"))
    )


def to_json_message(*fields: Column | str) -> Column:
    """Serialize the fields as a single-line JSON object."""
    return to_json(struct(*fields), JSON_OPTIONS)
