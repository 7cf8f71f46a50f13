"""Queries that run each operator on its full input table, replacing large outputs with digests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    char_length,
    col,
    lower,
    lpad,
    octet_length,
    sha2,
    substring_index,
    when,
    zeroifnull,
)

from fleetsentry.llm import corpus
from fleetsentry.llm.bpe import BytePairCodec, count_ids
from fleetsentry.llm.corpus import read_corpus_table
from fleetsentry.llm.embedding_dedup import group_similar_embeddings
from fleetsentry.llm.language import identify_languages
from fleetsentry.llm.main_text import extract_main_text, fit_block_classifier
from fleetsentry.llm.nearest import nearest_neighbours
from fleetsentry.llm.packing import pack_chunks
from fleetsentry.llm.quality import QUALITY_THRESHOLD, score_quality
from fleetsentry.llm.repeated_passages import with_deduplicated_bytes
from fleetsentry.llm.simhash import group_near_duplicates
from fleetsentry.llm.warc import read_archives, write_archives
from fleetsentry.session import new_run_path


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    codec = BytePairCodec.from_file(corpus.VOCABULARY_FILE)
    documents = read_corpus_table(spark, data_dir, "documents")
    return documents.select("doc_id", codec.encode("text").alias("ids")).select(
        "doc_id",
        count_ids("ids").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2(codec.decode("ids"), 256).alias("decoded_sha256"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its near-duplicate group."""
    groups = group_near_duplicates(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 2,048-token training sequences and return each chunk's position."""
    chunks = corpus.tokenize_into_chunks(
        read_corpus_table(spark, data_dir, "documents")
    )
    return pack_chunks(chunks.drop("ids"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing menus, adverts, comments and other boilerplate."""
    pages = read_corpus_table(spark, data_dir, "pages")
    extracted = extract_main_text(pages, fit_block_classifier(pages))
    n_chars = char_length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars)


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates earlier ones, with a digest of the remainder."""
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    n_bytes = zeroifnull(octet_length("text")).cast("long")
    return with_deduplicated_bytes(documents).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's same-label near-duplicate links, its group and whether it is kept."""
    return group_similar_embeddings(read_corpus_table(spark, data_dir, "embeddings"))


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, deduplicating payloads, and summarize the records read back.

    Size and digest are computed from the payload for response records and taken from the header
    for revisit records.
    """
    folder = new_run_path(spark, "warc")
    write_archives(read_corpus_table(spark, data_dir, "pages"), folder)
    is_revisit = col("record_type") == "revisit"
    size = when(is_revisit, col("stated_bytes")).otherwise(octet_length("payload"))
    header_digest = substring_index("stated_digest", ":", -1)
    digest = when(is_revisit, header_digest).otherwise(sha2("payload", 256))
    return read_archives(spark, folder).select(
        "page_id",
        size.alias("payload_bytes"),
        digest.alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest other vectors for each vector whose id is divisible by 50."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors.filter(col("vec_id") % 50 == 0), vectors, k=5)


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag the documents held out of training."""
    documents = read_corpus_table(spark, data_dir, "documents")
    predictions = identify_languages(documents, corpus.train_language_model(documents))
    is_holdout = corpus.is_language_holdout().alias("held_out")
    return predictions.select("doc_id", is_holdout, "lang_pred", "score")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality and flag those whose labels were held out of training."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return score_quality(
        documents, corpus.train_quality_classifier(documents, data_dir)
    ).select(
        "doc_id",
        corpus.is_quality_holdout().alias("held_out"),
        "score",
        (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )
