"""Filter, deduplicate and pack raw documents into training sequences.

    spark-submit --py-files fleetsentry.zip corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER

Each stage consumes the full output of the previous one. Results are materialized as Parquet in the
shared directory, so a failure recomputes at most one stage. All stages except the last preserve
their input columns, regardless of name, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import char_length

from fleetsentry.llm import corpus
from fleetsentry.llm.language import filter_known_languages
from fleetsentry.llm.packing import assemble_sequences, pack_chunks
from fleetsentry.llm.quality import filter_by_quality_score
from fleetsentry.llm.repeated_passages import drop_repeats
from fleetsentry.llm.simhash import drop_near_duplicates
from fleetsentry.operators.lineage import materialize
from fleetsentry.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scored below 0.5 by a classifier trained on the `labels` table.

    Null text is scored as an empty string. If there are no usable labels, all documents are kept.
    """
    return filter_by_quality_score(docs, corpus.train_quality_classifier(docs, sf_dir))


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language in the corpus.

    Texts of one or two words are too short to classify and are kept. A null or incorrect `lang`
    does not determine whether a document is dropped. If no document has a `lang`, all are kept.
    """
    return filter_known_languages(docs, corpus.train_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest `doc_id` in each cluster of similar SimHash fingerprints.

    Duplicate rows form one cluster, as do all texts that are null or contain no words.
    """
    return drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 bytes or more found in an earlier document, and recompute `n_chars`.

    Documents left empty by the removal are dropped. Null and already empty texts are unchanged.
    """
    return drop_repeats(docs).withColumn("n_chars", char_length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each row's token `ids` into chunks and assign them positions in 2,048-token sequences.

    Null or empty text yields only the end token. Duplicate rows are each packed.
    """
    return pack_chunks(corpus.tokenize_into_chunks(docs))


STAGES = [
    ("quality classifier", filter_quality),
    ("language ID", filter_language),
    ("SimHash near-dedup", remove_near_duplicates),
    ("suffix-array dedup", remove_repeated_passages),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in a data directory."""
    docs = corpus.read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and pack a corpus."
    )
    parser.add_argument("data", help="folder with documents.parquet and labels.parquet")
    parser.add_argument("output", help="new folder for the training sequences")
    args = parser.parse_args()
    chunks = run(build_session("corpus pipeline"), args.data)
    assemble_sequences(chunks).write.parquet(args.output)


if __name__ == "__main__":
    main()
