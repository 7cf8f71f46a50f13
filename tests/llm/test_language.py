"""Tests for language profile fitting and language identification on held-out texts."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from fleetsentry.llm.language import (
    _letter_vectors,
    fit_languages,
    identify_languages,
    filter_known_languages,
)
from tests.comparison import collect_rows, collect_sorted_values
from tests.llm.tables import (
    SYLLABLES,
    documents,
    preserves_clashing_columns,
    prose,
    with_clashing_columns,
)


def fit(spark, rows: list[tuple], n_partitions: int = 3):
    examples = spark.createDataFrame(rows, "lang string, text string")
    return fit_languages(examples.repartition(n_partitions))


@pytest.fixture(scope="module")
def examples():
    rng = random.Random(6)
    rows = [
        (language, prose(rng, 80, language))
        for language in SYLLABLES
        for _ in range(60)
    ]
    return [*rows, (None, "unlabelled"), ("north", None), ("digits", "123"), rows[0]]


@pytest.fixture(scope="module")
def model(spark, examples):
    return fit(spark, examples)


def test_prototype_is_weighted_sum_of_trigram_vectors(spark):
    def encode_letter(letter: str, shift: int) -> np.ndarray:
        bits = np.unpackbits(_letter_vectors(np.array([ord(letter)])))
        return np.roll(1 - 2 * bits.astype(int), 8 * shift)

    normalized_text = " abab ab é ab "
    counts = Counter(
        normalized_text[i : i + 3] for i in range(len(normalized_text) - 2)
    )
    expected = sum(
        math.ceil(math.sqrt(count))
        * np.prod(list(map(encode_letter, trigram, (2, 1, 0))), axis=0)
        for trigram, count in counts.items()
    )
    actual = fit(spark, [("x", "ABab, 42 ab É\nab!")]).prototypes[0]
    assert actual == pytest.approx(expected / np.linalg.norm(expected))


def test_model_is_independent_of_partitioning(spark, examples, model):
    assert model.languages == ("east", "north", "south")
    assert np.array_equal(fit(spark, examples, 1).prototypes, model.prototypes)


def test_identifies_language_of_held_out_documents_from_full_text(spark, model):
    rng = random.Random(7)
    languages = [*SYLLABLES] * 30 + ["south"]
    texts = [prose(rng, 8, language) for language in languages[:-1]]
    texts.append("sk jor vin " * 1000 + prose(rng, 100_000, "south"))
    predictions = identify_languages(documents(spark, list(enumerate(texts))), model)
    assert collect_sorted_values(predictions, "doc_id", "lang_pred") == list(
        enumerate(languages)
    )
    assert all(0 < score <= 1 for score in collect_sorted_values(predictions, "score"))


def test_texts_without_letters_are_undetermined(spark, model):
    df = documents(
        spark, [(1, None), (2, ""), (3, "12 + 3 = 15 😀"), (None, " "), (None, " ")]
    )
    predictions = identify_languages(
        with_clashing_columns(df, "score", "lang_pred"), model
    )
    assert (
        collect_sorted_values(predictions, "lang_pred", "score") == [("und", 0.0)] * 5
    )
    assert preserves_clashing_columns(collect_rows(predictions))


def test_filter_drops_unknown_scripts_and_texts_without_letters(spark, model):
    rows = [
        (1, "jorvin dalho rum"),
        (2, "αυτό είναι ένα άλλο κείμενο"),
        (3, None),
        (4, "404"),
    ]
    filtered_df = filter_known_languages(
        with_clashing_columns(documents(spark, rows), "score"), model
    )
    assert collect_sorted_values(filtered_df, "doc_id", "score") == [(1, "score")]


def test_filter_keeps_text_too_short_to_classify(spark, model):
    df = documents(spark, [(1, "Qx."), (2, "7.")])
    assert collect_sorted_values(filter_known_languages(df, model), "doc_id") == [1]
    assert collect_rows(filter_known_languages(df, model, conclusive_chars=0)) == []


def test_ties_are_broken_alphabetically(spark):
    tied_model = fit(spark, [("b", "same text"), ("a", "same text")])
    predictions = identify_languages(documents(spark, [(1, "same")]), tied_model)
    assert collect_sorted_values(predictions, "lang_pred") == ["a"]


def test_handles_empty_training_set_and_empty_input(spark, model):
    empty_model = fit(spark, [])
    df = documents(spark, [(1, "text")])
    assert collect_sorted_values(
        identify_languages(df, empty_model), "lang_pred", "score"
    ) == [("und", 0.0)]
    assert filter_known_languages(df, empty_model).count() == 1
    assert collect_rows(identify_languages(documents(spark, []), model)) == []
