"""Corpus readers, holdout splits and helpers shared by the named queries and the pipeline."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from fleetsentry.llm.bpe import BytePairCodec
from fleetsentry.llm.byte_network import Weights
from fleetsentry.llm.language import LanguageModel, fit_languages
from fleetsentry.llm.packing import split_into_chunks
from fleetsentry.llm.quality import fit_quality
from fleetsentry.sources.tables import table_path

VOCABULARY_FILE = "word_bpe_49k.json"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `labels`, `pages` or `embeddings` table."""
    return spark.read.parquet(table_path(data_dir, name))


def _in_fold(n_folds: int, fold: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def is_quality_holdout() -> Column:
    """Match the third of the documents held out to evaluate the quality classifier."""
    return _in_fold(3, 1)


def is_language_holdout() -> Column:
    """Match the quarter of the documents held out when training the language prototypes."""
    return _in_fold(4, 2)


def train_quality_classifier(documents: DataFrame, data_dir: str) -> Weights:
    """Fit the quality classifier on the `labels` table, excluding the holdout set."""
    labels = read_corpus_table(documents.sparkSession, data_dir, "labels")
    return fit_quality(documents, labels.filter(~is_quality_holdout()))


def train_language_model(documents: DataFrame) -> LanguageModel:
    """Fit the language prototypes on the documents, excluding the holdout set."""
    return fit_languages(documents.filter(~is_language_holdout()))


def tokenize_into_chunks(documents: DataFrame) -> DataFrame:
    """Tokenize documents into chunks that fit in a sequence, with token `ids` and a checksum."""
    token_ids = BytePairCodec.from_file(VOCABULARY_FILE).encode("text")
    chunks = split_into_chunks(documents.select("doc_id", token_ids.alias("ids")))
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select("doc_id", "piece", "start", "length", checksum, "ids")
