"""A persistent inverted index that lets a search read only the postings for its query terms."""

import math
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    count,
    explode,
    get,
    lit,
    octet_length,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    when,
    xxhash64,
    zeroifnull,
)

from fleetsentry.functions.rows import prevent_inlining
from fleetsentry.functions.text import term_count, terms
from fleetsentry.operators.joins import lookup_join
from fleetsentry.operators.lineage import materialize
from fleetsentry.plans.search.matching import (
    RESULT_COLUMNS,
    get_latest_hits,
    passes_filters,
    with_query_terms,
)
from fleetsentry.session import get_target_partition_bytes
from fleetsentry.sources.appends import append_once
from fleetsentry.sources.storage import Storage
from fleetsentry.sources.tables import read_parquet_or_empty

_POSTINGS_SCHEMA = """
    term string, doc_id bigint, agent_ip string, event_time timestamp, occurrences int, shard int
"""
_DOCUMENT_COLUMNS = ("doc_id", "agent_ip", "event_time")
_NUM_SHARDS = 16
_MAX_PUSHDOWN_TERMS = 1000
# Approximate posting size excluding the term: an id, an IP address, a timestamp and two integers.
_POSTING_BYTES = 32
# Keeps a small load from being written as many tiny files.
_MIN_TASK_BYTES = 4 * 2**20

# Every document is also indexed under the empty term, whose dedicated shard acts as a manifest.
_MANIFEST_SHARD = -1


def _shard_for_term(term: Column) -> Column:
    hash_bucket = pmod(xxhash64(term), lit(_NUM_SHARDS)).cast("int")
    return when(term == "", _MANIFEST_SHARD).otherwise(hash_bucket)


def _build_postings(docs: DataFrame) -> DataFrame:
    """Build postings without a shuffle by run-length encoding each document's sorted terms."""

    def is_run_end(index: Column) -> Column:
        return ~get("terms", index).eqNullSafe(get("terms", index + 1))

    run_ends = F.filter(sequence(lit(0), size("terms") - 1), is_run_end)
    previous_end = coalesce(get("ends", col("run") - 1), lit(-1))
    return (
        docs.withColumn(
            "terms", prevent_inlining(sort_array(array_append(terms("message"), "")))
        )
        .withColumn("ends", prevent_inlining(run_ends))
        .select(
            *_DOCUMENT_COLUMNS, "terms", "ends", posexplode("ends").alias("run", "end")
        )
        .select(
            get("terms", "end").alias("term"),
            *_DOCUMENT_COLUMNS,
            (col("end") - previous_end).alias("occurrences"),
        )
        .withColumn("shard", _shard_for_term(col("term")))
    )


def _get_unindexed_documents(docs: DataFrame, path: str) -> DataFrame:
    """Return the documents not yet indexed, materializing the anti join so it runs only once."""
    if not Storage(docs.sparkSession).exists(path):
        return docs
    postings = read_parquet_or_empty(docs.sparkSession, path, _POSTINGS_SCHEMA)
    new_docs = docs.join(
        postings.filter(col("shard") == _MANIFEST_SHARD), "doc_id", "left_anti"
    )
    return materialize(new_docs.select(*_DOCUMENT_COLUMNS, "message"))


def _estimate_task_count(docs: DataFrame) -> int:
    """Estimate the tasks needed for each to sort at most a partition's or shard's worth of postings.

    Adaptive query execution would size tasks by the documents, which are several times smaller.
    """
    row_bytes = (
        octet_length("message") + term_count("message").cast("bigint") * _POSTING_BYTES
    )
    total_bytes = (
        docs.agg(F.sum(zeroifnull(row_bytes) + _POSTING_BYTES)).first()[0] or 1
    )
    task_bytes = min(
        get_target_partition_bytes(docs.sparkSession),
        max(total_bytes / _NUM_SHARDS, _MIN_TASK_BYTES),
    )
    return math.ceil(total_bytes / task_bytes)


def _get_partition_columns(spark: SparkSession, path: str) -> list[str]:
    """Return `["shard"]` if the index is already partitioned by it; Spark cannot read mixed layouts."""
    storage = Storage(spark)
    manifest_dirs = (
        f"{path}/{batch_dir}/shard={_MANIFEST_SHARD}"
        for batch_dir in storage.names_in(path)
    )
    return ["shard"] if any(map(storage.exists, manifest_dirs)) else []


def index_documents(docs: DataFrame, path: str) -> None:
    """Atomically add the documents that are not yet indexed.

    Only documents are shuffled, since their postings repeat the id, host and time for every term.
    A task writes the postings of its own documents as one file, sorted by shard and term.
    """
    new_docs = _get_unindexed_documents(docs, path)
    postings = _build_postings(
        new_docs.repartition(_estimate_task_count(new_docs), "doc_id")
    )
    sorted_postings = postings.sortWithinPartitions("shard", "term", "doc_id")
    append_once(
        sorted_postings,
        path,
        uuid.uuid4().hex,
        _get_partition_columns(docs.sparkSession, path),
    )


def read_postings(spark: SparkSession, path: str) -> DataFrame:
    """Read one posting per term and document, with the term frequency in `occurrences`."""
    return read_parquet_or_empty(spark, path, _POSTINGS_SCHEMA).filter(
        col("shard") != _MANIFEST_SHARD
    )


def compute_term_statistics(postings: DataFrame) -> DataFrame:
    """Compute the document count, total occurrences and document id range for each term."""
    return postings.groupBy("term").agg(
        count("*").alias("n_docs"),
        F.sum("occurrences").alias("n_occurrences"),
        F.min("doc_id").alias("first_doc_id"),
        F.max("doc_id").alias("last_doc_id"),
    )


def _build_term_pushdown_filter(query_terms: DataFrame) -> Column:
    """Build a predicate that prunes shards and Parquet pages, unless there are too many terms."""
    term_rows = (
        query_terms.select("term", _shard_for_term(col("term")))
        .distinct()
        .take(_MAX_PUSHDOWN_TERMS + 1)
    )
    if len(term_rows) > _MAX_PUSHDOWN_TERMS:
        return lit(True)
    shard_by_term = dict(term_rows)
    return col("term").isin(list(shard_by_term)) & col("shard").isin(
        list(shard_by_term.values())
    )


def search_index(
    postings: DataFrame, docs: DataFrame, searches: DataFrame
) -> DataFrame:
    """Run the saved searches against the index, using `docs` only for the top hits' messages."""
    parsed_searches = with_query_terms(searches).withColumn("n_wanted", size("wanted"))
    query_terms = parsed_searches.withColumn("term", explode("wanted")).drop("wanted")
    hits = (
        lookup_join(
            postings.filter(_build_term_pushdown_filter(query_terms)),
            query_terms,
            ["term"],
            ["doc_id"],
        )
        .filter(passes_filters())
        .groupBy("search_id", "max_hits", "n_wanted", "doc_id", "event_time")
        .count()
        .filter(col("count") == col("n_wanted"))
    )
    latest_hits = materialize(get_latest_hits(hits))
    results = lookup_join(
        docs.select("doc_id", "message"), latest_hits, ["doc_id"], ["doc_id"]
    )
    return results.select(*RESULT_COLUMNS)
