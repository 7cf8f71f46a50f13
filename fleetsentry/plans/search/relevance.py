"""Full-text search with Okapi BM25 relevance ranking (Robertson and Zaragoza, 2009)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    explode_outer,
    log,
    nullifzero,
    size,
)

from fleetsentry.functions.text import term_count, terms
from fleetsentry.operators.joins import lookup_join
from fleetsentry.operators.lineage import materialize
from fleetsentry.operators.ranking import top_n_per_key
from fleetsentry.plans.search.matching import with_query_terms


def search_ranked(
    docs: DataFrame,
    searches: DataFrame,
    top_n: int = 10,
    k1: float = 1.2,
    b: float = 0.75,
) -> DataFrame:
    """Return each search's `top_n` documents by BM25 score among those containing any query term.

    `k1` controls term frequency saturation and `b` controls document length normalization.

    Search filters are not applied. Scores equal to six decimal places are ordered by `doc_id`, so
    floating-point summation order cannot change the ranking.
    """
    query_terms = with_query_terms(searches).select(
        "search_id", explode("wanted").alias("term")
    )
    occurrences = (
        docs.select("doc_id", terms("message").alias("terms"))
        .withColumn("length", size("terms"))
        .select("doc_id", "length", explode_outer("terms").alias("term"))
    )
    postings = materialize(
        lookup_join(
            occurrences, query_terms.select("term"), ["term"], ["doc_id"], "left_semi"
        )
        .groupBy("doc_id", "length", "term")
        .agg(count("*").alias("frequency"))
    )

    doc_length = nullifzero(term_count("message"))
    n_docs, mean_length = docs.agg(count(doc_length), avg(doc_length)).first()
    idf = log(1 + (n_docs - count("*") + 0.5) / (count("*") + 0.5))
    term_weights = query_terms.join(
        postings.groupBy("term").agg(idf.alias("rarity")), "term"
    )

    length_norm = k1 * (1 - b + b * col("length") / mean_length)
    term_score = (
        col("rarity") * (k1 + 1) * col("frequency") / (col("frequency") + length_norm)
    )
    scores = (
        lookup_join(postings, materialize(term_weights), ["term"], ["doc_id"])
        .groupBy("search_id", "doc_id")
        .agg(F.sum(term_score).alias("score"))
    )
    top_hits = top_n_per_key(
        scores, ["search_id"], [F.round("score", 6).desc(), "doc_id"], top_n, "hit_rank"
    )
    return top_hits.select("search_id", "hit_rank", "doc_id", "score")
