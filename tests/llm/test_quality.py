"""Test the byte network's chunking, gradients and quality scores on held-out text."""

import random

import numpy as np
import pytest

from fleetsentry.llm.byte_network import (
    CHUNK_BYTES,
    FILTER_BYTES,
    Weights,
    compute_chunk_bounds,
    compute_gradient,
    initialize_weights,
    predict_probabilities,
    read_chunks,
)
from fleetsentry.llm.quality import fit_quality, filter_by_quality_score, score_quality
from tests.comparison import collect_rows, collect_sorted_values
from tests.llm.tables import (
    documents,
    junk,
    preserves_clashing_columns,
    prose,
    with_clashing_columns,
)

LABELS_SCHEMA = "doc_id long, quality int"


def make_documents(seed: int, count: int) -> list[tuple[int, str]]:
    """Generate (doc_id, text) rows, with junk text for IDs divisible by 4."""
    rng = random.Random(seed)
    return [
        (doc_id, (prose if doc_id % 4 else junk)(rng, rng.randint(10, 200)))
        for doc_id in range(count)
    ]


@pytest.fixture(scope="module")
def weights(spark):
    rows = make_documents(8, 300)
    labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id, _ in rows] + [
        (1, 0),
        (2, None),
        (3, 7),
        (None, 1),
    ]
    docs_df = with_clashing_columns(
        documents(spark, [*rows, rows[5], (None, "no id")]), "label"
    )
    return fit_quality(
        docs_df,
        spark.createDataFrame(labels, LABELS_SCHEMA),
        max_documents=200,
        steps=150,
    )


@pytest.mark.parametrize("length", [0, 1, CHUNK_BYTES, CHUNK_BYTES + 1, 1000])
def test_chunks_cover_every_filter_window(length):
    starts, ends, counts = compute_chunk_bounds(np.array([7, 7 + length]))
    assert counts.tolist() == [len(starts)] and (starts[0], ends[-1]) == (7, 7 + length)
    assert (ends[:-1] - starts[1:] >= FILTER_BYTES - 1).all()


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(9)
    weights = Weights(
        *(rng.normal(0, 0.3, param.shape) for param in initialize_weights(rng))
    )
    data = rng.integers(0, 256, 400).astype(np.uint8)
    offsets = np.array([0, 200, 400])
    chunks = read_chunks(data, *compute_chunk_bounds(offsets)[:2]).reshape(
        2, 2, CHUNK_BYTES
    )

    def compute_loss(name: str, delta: np.ndarray) -> float:
        perturbed = weights._replace(**{name: getattr(weights, name) + delta})
        negative_score, positive_score = predict_probabilities(perturbed, data, offsets)
        return -np.log(1 - negative_score) - np.log(positive_score)

    for name, gradient in (
        compute_gradient(weights, chunks, np.array([0, 1]), np.ones(2))
        ._asdict()
        .items()
    ):
        delta = rng.normal(0, 1e-7, gradient.shape)
        central_difference = (
            compute_loss(name, delta) - compute_loss(name, -delta)
        ) / 2
        assert (gradient * delta).sum() == pytest.approx(
            central_difference, rel=1e-4
        ), name


def test_filter_drops_unseen_junk_and_keeps_unseen_prose(spark, weights):
    docs_df = with_clashing_columns(documents(spark, make_documents(10, 200)), "score")
    filtered_df = filter_by_quality_score(docs_df, weights)
    assert collect_sorted_values(filtered_df, "doc_id", "score") == [
        (i, "score") for i in range(200) if i % 4
    ]


def test_detects_keyword_stuffing_with_new_keywords(spark):
    def make_rows(language: str) -> list[tuple[int, str]]:
        rng = random.Random(language)
        stuffed = [f"{prose(rng, 1, language)} " * 80 for _ in range(20)]
        clean = [prose(rng, 80, lang) for lang in ["north", "south"] * 20]
        return list(enumerate(stuffed + clean))

    labels_df = spark.createDataFrame(
        [(doc_id, int(doc_id >= 20)) for doc_id in range(60)], LABELS_SCHEMA
    )
    weights = fit_quality(documents(spark, make_rows("north")), labels_df, steps=150)
    filtered_df = filter_by_quality_score(documents(spark, make_rows("south")), weights)
    assert collect_sorted_values(filtered_df, "doc_id") == list(range(20, 60))


def test_detects_junk_after_long_clean_prefix(spark, weights):
    rng = random.Random(11)
    prefix = prose(rng, 20_000)
    docs_df = documents(spark, [(1, prefix), (2, f"{prefix} {junk(rng, 150_000)}")])
    assert collect_sorted_values(
        filter_by_quality_score(docs_df, weights), "doc_id"
    ) == [1]


def test_null_empty_and_duplicate_texts_get_valid_scores(spark, weights):
    rows = [(1, None), (2, ""), (3, "jor vin."), (3, "jor vin."), (None, "jor vin.")]
    scored_df = score_quality(
        with_clashing_columns(documents(spark, rows), "score"), weights
    )
    scores = [score for _, score in collect_sorted_values(scored_df, "doc_id", "score")]
    assert scores[0] == scores[1] and len(set(scores[2:])) == 1
    assert all(0 <= score <= 1 for score in scores) and preserves_clashing_columns(
        collect_rows(scored_df)
    )


def test_score_defaults_to_one_half_without_usable_labels(spark):
    docs_df = documents(spark, [(1, "text")])
    untrained_weights = fit_quality(
        docs_df, spark.createDataFrame([(1, 0), (1, 1), (2, 1)], LABELS_SCHEMA)
    )
    assert collect_sorted_values(
        score_quality(docs_df, untrained_weights), "score"
    ) == [0.5]
    assert collect_rows(score_quality(documents(spark, []), untrained_weights)) == []
