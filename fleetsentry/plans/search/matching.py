"""Saved search matching: documents must contain every term and pass the host and time filters."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_max,
    coalesce,
    col,
    concat,
    desc,
    desc_nulls_last,
    explode_outer,
    length,
    lit,
    size,
    struct,
    transform,
)

from fleetsentry.functions.clock import (
    MICROS_PER_SECOND,
    MINUTE,
    timestamp_literal,
    time_bucket_index,
)
from fleetsentry.functions.text import terms
from fleetsentry.operators.joins import lookup_join
from fleetsentry.operators.lineage import materialize_with_metrics
from fleetsentry.operators.ranking import top_n_per_key
from fleetsentry.schemas import TABLES, to_ddl

DEFAULT_MAX_HITS = 10
RESULT_COLUMNS = (
    "search_id",
    "hit_rank",
    "doc_id",
    "event_time",
    "message",
    "total_hits",
)

_NULL_MINUTE_SENTINEL = -(2**63)
_MAX_LISTED_MINUTES = 2000


def create_ad_hoc_search(
    spark: SparkSession,
    query_text: str,
    start_time: datetime | None = None,
    end_time: datetime | None = None,
    max_hits: int = DEFAULT_MAX_HITS,
) -> DataFrame:
    """Create a single-row DataFrame with the `saved_searches` schema for an ad hoc search."""
    search = {"search_id": 0, "query_text": query_text, "max_hits": max_hits}
    time_range = {"start_time": start_time, "end_time": end_time}
    return spark.createDataFrame(
        [search | time_range], to_ddl(TABLES["saved_searches"])
    )


def _distinct_terms(text_col: str, extra_terms: Sequence[Column]) -> Column:
    term_arrays = (
        coalesce(array, F.array()) for array in (terms(text_col), *extra_terms)
    )
    return array_distinct(concat(*term_arrays))


def with_query_terms(
    searches: DataFrame, extra_terms: Sequence[Column] = ()
) -> DataFrame:
    """Return each search's filters and distinct terms (`wanted`), dropping those with no terms."""
    return searches.select(
        "search_id",
        _distinct_terms("query_text", extra_terms).alias("wanted"),
        col("agent_ip").alias("wanted_host"),
        "start_time",
        "end_time",
        coalesce("max_hits", lit(DEFAULT_MAX_HITS)).alias("max_hits"),
    ).filter(size("wanted") > 0)


def passes_filters() -> Column:
    """Check whether a document passes every filter the search sets. Null document values fail."""
    return (
        (col("wanted_host").isNull() | (col("agent_ip") == col("wanted_host")))
        & (col("start_time").isNull() | (col("event_time") >= col("start_time")))
        & (col("end_time").isNull() | (col("event_time") < col("end_time")))
    )


def search_hits(
    docs: DataFrame, queries: DataFrame, extra_terms: Sequence[Column] = ()
) -> DataFrame:
    """Join batch or streaming documents to the matching queries from `with_query_terms`.

    A match must contain all terms, so each query uses just one as its join key: the longest, which
    tends to be the most selective. A document is compared only with the queries keyed on its terms,
    and with each of them once.
    """
    by_length = transform(
        "wanted", lambda term: struct(length(term), term.alias("term"))
    )
    keyed_queries = queries.withColumn("term", array_max(by_length)["term"])
    doc_terms = _distinct_terms("message", extra_terms).alias("held")
    tokenized_docs = docs.select(
        "doc_id", "agent_ip", "event_time", "message", doc_terms
    )
    postings = tokenized_docs.withColumn("term", explode_outer("held"))
    return (
        lookup_join(postings, keyed_queries, ["term"], ["doc_id"])
        .filter(passes_filters() & (size(array_except("wanted", "held")) == 0))
        .select("search_id", "doc_id", "agent_ip", "event_time", "message", "max_hits")
    )


def get_latest_hits(hits: DataFrame) -> DataFrame:
    """Return the latest `max_hits` hits per search, with `hit_rank` and `total_hits`.

    Hits are never materialized. The first pass counts them by search and minute to find the
    lookback each search needs, and the second pass ranks only the hits in those minutes.
    """
    minute = coalesce(
        time_bucket_index("event_time", MINUTE), lit(_NULL_MINUTE_SENTINEL)
    )
    hits = hits.withColumn("minute", minute)
    hit_minutes, metrics = materialize_with_metrics(
        get_latest_hit_minutes(hits), limit=F.max("max_hits"), first=F.min("minute")
    )
    if metrics["first"] not in (None, _NULL_MINUTE_SENTINEL):
        hits = hits.filter(
            col("event_time")
            >= timestamp_literal(metrics["first"] * MINUTE * MICROS_PER_SECOND)
        )
    minute_rows = hit_minutes.select("minute").distinct().take(_MAX_LISTED_MINUTES + 1)
    if 0 < len(minute_rows) <= _MAX_LISTED_MINUTES:
        # This predicate is pushed down to the scan, so other documents are never tokenized.
        hits = hits.filter(
            f"minute IN ({', '.join(str(row.minute) for row in minute_rows)})"
        )
    recent = lookup_join(
        hits, hit_minutes.drop("max_hits"), ["search_id", "minute"], ["doc_id"]
    )
    newest_first = [desc_nulls_last("event_time"), "doc_id"]
    ranked = top_n_per_key(
        recent, ["search_id"], newest_first, metrics["limit"] or 0, "hit_rank"
    )
    return ranked.filter(col("hit_rank") <= col("max_hits"))


def get_latest_hit_minutes(hits: DataFrame) -> DataFrame:
    """Return the minutes covering each search's latest `max_hits` hits, with its `total_hits`."""
    window = Window.partitionBy("search_id")
    n_newer_hits = F.sum("count").over(window.orderBy(desc("minute"))) - col("count")
    return (
        hits.groupBy("search_id", "max_hits", "minute")
        .count()
        .withColumns({"total_hits": F.sum("count").over(window), "newer": n_newer_hits})
        .filter(col("newer") < col("max_hits"))
        .drop("count", "newer")
    )


def search_logs(docs: DataFrame, searches: DataFrame) -> DataFrame:
    """Run all saved searches at once and return the latest hits for each."""
    return get_latest_hits(search_hits(docs, with_query_terms(searches))).select(
        *RESULT_COLUMNS
    )
