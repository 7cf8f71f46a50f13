"""Search over archived topic messages, most of which are JSON objects."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    length,
    lit,
    map_entries,
    map_values,
    transform,
)

from fleetsentry.operators.json_objects import with_json_object
from fleetsentry.plans.search.matching import (
    RESULT_COLUMNS,
    get_latest_hits,
    search_hits,
    with_query_terms,
)


def to_searchable_docs(
    archive: DataFrame, filters: Mapping[str, str] | None = None
) -> DataFrame:
    """Convert archived documents that match all `filters` to the search input schema.

    Filters map top-level keys to exact string values. A JSON document's `message` contains only its
    values, so a search for 'user' or 'port' does not match every record with that key.
    """
    record = col("record")
    docs = with_json_object(archive, "record", col("body"), "map<string,string>")
    for key, value in (filters or {}).items():
        docs = docs.filter(record[key] == value)
    return docs.select(
        "doc_id",
        "event_time",
        "record",
        record["agent_ip"].alias("agent_ip"),
        coalesce("message", array_join(map_values(record), " ")).alias("message"),
    )


def search_fields(docs: DataFrame, searches: DataFrame) -> DataFrame:
    """Return the latest hits for searches with `field_filters` over `to_searchable_docs` output.

    Each filter specifies a top-level key and its exact string value, and is matched as an extra
    term. A search therefore needs at least one word or filter, and matches nothing if a filter has
    a null key or value.
    """

    def encode_field(key: Column, value: Column) -> Column:
        return concat(length(key), lit(":"), key, value)

    def encode_filter(field: Column) -> Column:
        return coalesce(encode_field(field.field_name, field.field_value), lit(":"))

    field_terms = transform(
        map_entries("record"), lambda kv: encode_field(kv.key, kv.value)
    )
    all_host_searches = searches.withColumn("agent_ip", lit(None).cast("string"))
    queries = with_query_terms(
        all_host_searches, [transform("field_filters", encode_filter)]
    )
    return get_latest_hits(search_hits(docs, queries, [field_terms])).select(
        *RESULT_COLUMNS
    )
