"""Language identification with hyperdimensional profiles.

Follows Joshi et al., "Language Geometry Using Random Indexing" (2016). Each letter maps to a random
vector of +1 and -1. A trigram is the product of its letters' vectors, each rotated by its position,
and a text's profile is the sum over its trigrams. A language's prototype is the sum over all its
training texts, and the prediction is the prototype with the highest cosine similarity to the text.

Training shuffles one vector per language per task; prediction is map-only.
"""

import hashlib
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    char_length,
    col,
    collect_list,
    make_valid_utf8,
    posexplode,
    sort_array,
    struct,
)

from fleetsentry.llm.arrays import iter_bounded_slices
from fleetsentry.llm.frames import make_batched_udf, with_struct_fields

DIMENSIONS = 2048
UNDETERMINED = "und"
# More distinct labels than this cannot be languages, and the model would be too large to send to
# executors.
MAX_LANGUAGES = 4096
# Three standard deviations of the cosine similarity between unrelated profiles.
CHANCE_SCORE = 3 / DIMENSIONS**0.5
# Very short texts have too few trigrams to reliably score above chance, even in their own language.
MIN_CONCLUSIVE_CHARS = 24

_NGRAM_SIZE = 3
_CODE_POINT_BITS = 21
_SPACE = ord(" ")
_MAX_BATCH_BYTES = 2**18
_MAX_BATCH_ROWS = 48
_NGRAMS_PER_BATCH = 512


@dataclass(frozen=True)
class LanguageModel:
    """Sorted `languages` and a `prototypes` matrix with one unit-length row per language."""

    languages: tuple[str, ...]
    prototypes: np.ndarray

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return the predicted language (`lang_pred`) and its `score` for each text."""
        trigrams, weights = _compute_trigram_weights(texts)
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            has_letters = weights.any(axis=1)
            profiles = _normalize_rows(
                _bundle_trigram_vectors(trigrams, weights)[has_letters]
            )
            cosines = np.einsum("td,ld->tl", profiles, self.prototypes)
            predictions[has_letters] = np.array(self.languages, object)[
                cosines.argmax(axis=1)
            ]
            scores[has_letters] = cosines.max(axis=1).clip(0, 1)
        columns = [pa.array(predictions, pa.string()), pa.array(scores)]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])


def fit_languages(examples: DataFrame) -> LanguageModel:
    """Fit a prototype for each non-null `lang` from the full `text` of all its rows.

    Texts without letters are ignored, and duplicate rows count once per occurrence. All sums are
    integers, so the model does not depend on the partitioning.
    """
    labelled = examples.filter(col("lang").isNotNull()).select(
        col("lang").cast("string"), make_valid_utf8("text").alias("text")
    )
    partial_sums = labelled.mapInArrow(
        _sum_by_language, "lang string, profile array<long>"
    )
    by_dimension = partial_sums.select("lang", posexplode("profile")).groupBy(
        "lang", "pos"
    )
    totals = by_dimension.agg(F.sum("col").alias("total")).groupBy("lang")
    profile = sort_array(collect_list(struct("pos", "total")))["total"]
    table = (
        totals.agg(profile.alias("profile"))
        .orderBy("lang")
        .limit(MAX_LANGUAGES + 1)
        .toArrow()
    )
    if table.num_rows > MAX_LANGUAGES:
        raise ValueError(
            f"The column lang has more than {MAX_LANGUAGES} different values."
        )
    profiles = pc.list_flatten(table["profile"]).to_numpy().reshape(-1, DIMENSIONS)
    return LanguageModel(
        tuple(table["lang"].to_pylist()), _normalize_rows(profiles.astype(float))
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace `lang_pred` and `score` (cosine similarity floored at 0) from the full `text`.

    Texts that are null or have no letters get `und` and 0, as do all texts if the model has no
    languages. Ties go to the first language in sort order. Rows are scored independently, so
    duplicate rows get identical results and empty input returns no rows.
    """
    return_type = "struct<lang_pred: string, score: double>"
    predict = make_batched_udf(
        model.predict, return_type, _MAX_BATCH_BYTES, _MAX_BATCH_ROWS
    )
    return with_struct_fields(
        documents, predict(make_valid_utf8("text")), ["lang_pred", "score"]
    )


def filter_known_languages(
    documents: DataFrame,
    model: LanguageModel,
    min_score: float = CHANCE_SCORE,
    conclusive_chars: int = MIN_CONCLUSIVE_CHARS,
) -> DataFrame:
    """Keep rows whose text has letters and scores at least `min_score` for a known language.

    Rows are returned unchanged. Texts shorter than `conclusive_chars` characters are exempt from
    the score threshold. If the model has no languages to score against, all rows are kept.
    """
    if not model.languages:
        return documents
    scored = identify_languages(
        documents.select(struct("*").alias("row"), "text"), model
    )
    is_unknown = (col("score") < min_score) & (
        char_length("row.text") >= conclusive_chars
    )
    return scored.filter((col("lang_pred") != UNDETERMINED) & ~is_unknown).select(
        "row.*"
    )


def _sum_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum a partition's profiles by language. Bundling is linear, so weights are summed first."""
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        for language in pc.unique(batch["lang"]).to_pylist():
            texts = (
                batch["text"].filter(pc.equal(batch["lang"], language)).fill_null("")
            )
            for row_slice in iter_bounded_slices(
                pc.binary_length(texts).to_numpy(), _MAX_BATCH_BYTES, _MAX_BATCH_ROWS
            ):
                trigrams, weights = _compute_trigram_weights(texts[row_slice])
                if len(trigrams):
                    profile = _bundle_trigram_vectors(
                        trigrams, weights.sum(axis=0, keepdims=True)
                    )[0]
                    sums[language] = sums.get(language, 0) + profile.astype(np.int64)
    if sums:
        yield pa.record_batch({"lang": list(sums), "profile": list(sums.values())})


def _compute_trigram_weights(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct trigrams and a text-by-trigram weight matrix.

    Texts are lowercased, and each run of non-letters is collapsed to one space. A weight is the
    square root of the count, rounded up, so that repeated words do not dominate the profile.
    """
    padded = [
        f" {unicodedata.normalize('NFC', text).lower()} " for text in texts.to_pylist()
    ]
    codes = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    row_ids = np.repeat(
        np.arange(len(padded), dtype=np.int32), [len(text) for text in padded]
    )
    char_map = np.bincount(codes)
    alphabet = np.flatnonzero(char_map)
    char_map[alphabet] = [
        code if chr(code).isalpha() else _SPACE for code in alphabet.tolist()
    ]
    codes = char_map[codes]
    is_letter = codes != _SPACE
    keep_mask = np.append(
        True, is_letter[1:] | is_letter[:-1] | (row_ids[1:] != row_ids[:-1])
    )
    codes = codes[keep_mask]
    row_ids = row_ids[keep_mask]

    same_row = row_ids[2:] == row_ids[:-2]
    keys = (
        codes[:-2] << 2 * _CODE_POINT_BITS | codes[1:-1] << _CODE_POINT_BITS | codes[2:]
    )[same_row]
    encoded = pa.array(keys).dictionary_encode()
    trigrams = encoded.dictionary.to_numpy()
    flat_indices = row_ids[2:][same_row] * len(trigrams) + encoded.indices.to_numpy()
    counts = np.bincount(flat_indices, minlength=len(padded) * len(trigrams)).astype(
        np.float32
    )
    return trigrams, np.ceil(np.sqrt(counts)).reshape(len(padded), len(trigrams))


def _bundle_trigram_vectors(trigrams: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the weighted sum of the trigram vectors for each row of `weights`.

    Vectors are bit-packed, with a set bit representing -1, so binding reduces to XOR.
    """
    codes = (
        trigrams >> _CODE_POINT_BITS * np.arange(_NGRAM_SIZE)[:, None]
        & 2**_CODE_POINT_BITS - 1
    )
    alphabet, letter_ids = np.unique(codes, return_inverse=True)
    vectors = _letter_vectors(alphabet)
    rotated = [np.roll(vectors, shift, axis=1) for shift in range(_NGRAM_SIZE)]
    negative_sums = np.zeros((len(weights), DIMENSIONS))
    for start in range(0, len(trigrams), _NGRAMS_PER_BATCH):
        chunk = slice(start, start + _NGRAMS_PER_BATCH)
        packed = np.bitwise_xor.reduce(
            [rotated[i][letter_ids[i, chunk]] for i in range(_NGRAM_SIZE)]
        )
        negative_sums += weights[:, chunk] @ np.unpackbits(packed, axis=1).astype(
            np.float32
        )
    return weights.sum(axis=1, keepdims=True, dtype=float) - 2 * negative_sums


def _letter_vectors(codes: np.ndarray) -> np.ndarray:
    """Hash each code point to a pseudorandom bit vector, avoiding a shared lookup table."""
    digests = (
        hashlib.shake_128(code.to_bytes(4)).digest(DIMENSIONS // 8)
        for code in codes.tolist()
    )
    return np.frombuffer(b"".join(digests), np.uint8).reshape(
        len(codes), DIMENSIONS // 8
    )


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
