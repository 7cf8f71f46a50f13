"""Document quality classifier, trained on labelled examples using the network in `byte_network`.

Training uses a bounded sample that executors extract from the labelled documents.
Scoring reads every byte of every document and is a narrow transformation with no shuffle.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, struct

from fleetsentry.llm.arrays import (
    to_binary_array,
    to_byte_buffer,
    lengths_to_offsets,
    ranges,
)
from fleetsentry.llm.byte_network import (
    CHUNK_BYTES,
    Weights,
    compute_chunk_bounds,
    predict_probabilities,
    read_chunks,
    train,
)
from fleetsentry.llm.frames import make_batched_udf, bounded_sample
from fleetsentry.operators.lineage import materialize

QUALITY_THRESHOLD = 0.5

_MAX_BATCH_BYTES = 2**20


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 8192,
    max_chunks: int = 16,
    steps: int = 1000,
) -> Weights:
    """Train the network on the `text` of documents whose `doc_id` has a `quality` label of 0 or 1.

    Samples up to `max_documents` documents by id hash and up to `max_chunks` evenly spaced chunks
    per document (at most 32 MB by default). Null ids, invalid labels and ids with conflicting
    labels are ignored, and duplicate rows count once. If the training set is empty, the network
    scores every text 0.5.
    """
    valid_labels = labels.filter(col("quality").isin(0, 1))
    valid_labels = valid_labels.join(documents.select("doc_id"), "doc_id", "left_semi")
    consistent_labels = (
        valid_labels.groupBy("doc_id")
        .agg(avg("quality").alias("label"))
        .filter("label IN (0, 1)")
    )
    sampled_labels = broadcast(
        bounded_sample(materialize(consistent_labels), "doc_id", max_documents)
    )

    sample_udf = make_batched_udf(
        lambda texts: _sample_chunks(texts, max_chunks), "binary", _MAX_BATCH_BYTES
    )
    examples = documents.select("doc_id", "text").join(sampled_labels, "doc_id")
    chunked = examples.select(
        "doc_id", "label", sample_udf(col("text").cast("binary")).alias("chunks")
    )
    sample = (
        chunked.groupBy("doc_id", "label")
        .agg(F.max("chunks").alias("chunks"))
        .toArrow()
    )
    sample = sample.sort_by("doc_id")

    data, offsets = to_byte_buffer(sample["chunks"])
    chunks = data.view(np.uint16).reshape(-1, CHUNK_BYTES)
    chunk_counts = np.diff(offsets) // (CHUNK_BYTES * chunks.itemsize)
    return train(
        chunks, chunk_counts, sample["label"].to_numpy().astype(np.int64), steps
    )


def score_quality(documents: DataFrame, weights: Weights) -> DataFrame:
    """Add or replace `score`, the probability that the full, untruncated `text` has quality 1.

    Null text is scored like empty text, as a single chunk of padding. Rows are scored
    independently, so duplicate rows get the same score and empty input gives empty output.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(predict_probabilities(weights, *to_byte_buffer(texts)))

    score_udf = make_batched_udf(score_batch, "double", _MAX_BATCH_BYTES)
    return documents.withColumn("score", score_udf(col("text").cast("binary")))


def filter_by_quality_score(
    documents: DataFrame, weights: Weights, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return the input rows, unchanged, whose quality score is at least `threshold`."""
    scored = score_quality(documents.select(struct("*").alias("row"), "text"), weights)
    return scored.filter(col("score") >= threshold).select("row.*")


def _sample_chunks(texts: pa.Array, max_chunks: int) -> pa.Array:
    """Sample up to `max_chunks` evenly spaced chunks from each text."""
    data, offsets = to_byte_buffer(texts)
    starts, ends, chunk_counts = compute_chunk_bounds(offsets)
    n_sampled = chunk_counts.clip(max=max_chunks)
    positions = (ranges(np.zeros_like(n_sampled), n_sampled) + 0.5) * np.repeat(
        chunk_counts / n_sampled, n_sampled
    )
    indices = np.repeat(
        lengths_to_offsets(chunk_counts)[:-1], n_sampled
    ) + positions.astype(np.int64)
    chunks = read_chunks(data, starts[indices], ends[indices])
    return to_binary_array(chunks.ravel(), lengths_to_offsets(n_sampled) * CHUNK_BYTES)
