"""Byte-pair encoding and decoding of text columns, with vocabularies in the `tokenizers` format.

Token ids are stored as binary columns of little-endian unsigned 32-bit integers, which is how
training loaders read them and lets Spark hash and slice them without Python. Encoding and decoding
are both map-only, with no shuffle. A task splits a few megabytes of text into words, applies the
merges once per distinct word, and copies the ids to each occurrence.
"""

import heapq
import json
import os
from functools import cached_property
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import lit, make_valid_utf8, octet_length

from fleetsentry.llm.arrays import (
    to_binary_array,
    to_byte_buffer,
    lengths_to_offsets,
    ranges,
)
from fleetsentry.llm.frames import make_batched_udf
from fleetsentry.llm.word_splitting import WordSplitter

ID_BYTES = 4
# Scanning for the lowest rank is quadratic in a word's byte length, so longer words use a heap.
SHORT_WORD_BYTES = 64

_ID_TYPE = np.dtype("<u4")
_NO_MERGE = np.iinfo(np.uint32).max
# Encoding benefits from large batches, in which more words repeat. Decoding does not.
_TEXT_BYTES = 4 * 2**20
_ENCODE_BATCH_BYTES = 2**18
_UNSUPPORTED_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)


def _bytes_to_unicode() -> list[str]:
    """Map each byte to a character: itself if visible, otherwise a code point from U+0100 up."""
    fallback_code_points = iter(range(256, 512))
    visible = (chr(byte).isprintable() and byte != ord(" ") for byte in range(256))
    return [
        chr(byte if is_visible else next(fallback_code_points))
        for byte, is_visible in enumerate(visible)
    ]


class MergeTable:
    """Ranked BPE merge rules that map adjacent token pairs to merged tokens."""

    def __init__(self, vocab: dict[str, int], merges: list[tuple[str, str]]):
        self._pairs = np.array(
            [vocab[left] << 32 | vocab[right] for left, right in merges], np.int64
        )
        self._merged = np.array(
            [vocab[left + right] for left, right in merges], _ID_TYPE
        )

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self._pairs)

    @cached_property
    def _rank_by_pair(self) -> dict[int, int]:
        return {pair: rank for rank, pair in enumerate(self._pairs.tolist())}

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._index.get_indexer(left.astype(np.int64) << 32 | right).astype(
            np.uint32
        )

    def merge(
        self, tokens: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Merge each word's tokens in place, compacting to the left, and return the new lengths."""
        merged_lengths = lengths.copy()
        short_words = np.flatnonzero(lengths <= SHORT_WORD_BYTES)
        merged_lengths[short_words] = self._merge_short(
            tokens, starts[short_words], lengths[short_words]
        )
        for word in np.flatnonzero(lengths > SHORT_WORD_BYTES):
            start = starts[word]
            subwords = self._merge_long(tokens[start : start + lengths[word]].tolist())
            tokens[start : start + len(subwords)] = subwords
            merged_lengths[word] = len(subwords)
        return merged_lengths

    def _merge_short(
        self, tokens: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Apply merges with a rank scan, vectorized over all words with the same token count.

        Each row of `subwords` holds a word's tokens, and the same row of `ranks` holds the rank of
        the pair starting at each token. Each step merges the lowest-ranked pair in every row. This
        narrows the rows by one, so words that are one token shorter can be added to the batch.
        """
        max_width = int(lengths.max(initial=0))
        byte_ranks = np.append(
            self._ranks(tokens[:-1], tokens[1:]), np.uint32(_NO_MERGE)
        )
        merged_lengths = np.zeros_like(lengths)
        words = np.zeros(0, np.int64)
        subwords = ranks = np.zeros((0, max_width), np.uint32)
        for width in range(max_width, 0, -1):
            new_words = np.flatnonzero(lengths == width)
            token_indices = starts[new_words, None] + np.arange(width)
            words = np.concatenate((words, new_words))
            subwords = np.concatenate((subwords, tokens[token_indices]))
            ranks = np.concatenate((ranks, byte_ranks[token_indices]))
            ranks[:, -1] = _NO_MERGE

            merge_pos = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(words)), merge_pos]
            done = np.flatnonzero(min_ranks == _NO_MERGE)
            active = np.flatnonzero(min_ranks != _NO_MERGE)
            tokens[starts[words[done], None] + np.arange(width)] = subwords[done]
            merged_lengths[words[done]] = width

            keep_mask = np.ones(subwords.shape, dtype=bool)
            keep_mask[done] = False
            words = words[active]
            merge_pos = merge_pos[active]
            keep_mask[active, merge_pos + 1] = False
            subwords = subwords[keep_mask].reshape(len(words), width - 1)
            ranks = ranks[keep_mask].reshape(subwords.shape)
            subwords[np.arange(len(words)), merge_pos] = self._merged[min_ranks[active]]
            for boundary in (merge_pos - 1, merge_pos):
                rows = np.flatnonzero((boundary >= 0) & (boundary < width - 2))
                left = boundary[rows]
                ranks[rows, left] = self._ranks(
                    subwords[rows, left], subwords[rows, left + 1]
                )
        return merged_lengths

    def _merge_long(self, subwords: list[int | None]) -> list[int]:
        """Apply the same merges to one long word, using a heap to find the lowest-ranked pair."""
        size = len(subwords)
        prev_pos = list(range(-1, size))
        next_pos = list(range(1, size + 1))

        def get_pair_rank(left: int) -> int | None:
            if left < 0 or subwords[left] is None or next_pos[left] == size:
                return None
            return self._rank_by_pair.get(
                subwords[left] << 32 | subwords[next_pos[left]]
            )

        heap = sorted(
            (rank, pos)
            for pos in range(size)
            if (rank := get_pair_rank(pos)) is not None
        )
        while heap:
            rank, pos = heapq.heappop(heap)
            if rank != get_pair_rank(pos):
                continue
            right = next_pos[pos]
            subwords[pos], subwords[right] = int(self._merged[rank]), None
            next_pos[pos] = next_pos[right]
            prev_pos[next_pos[pos]] = pos
            for left in (prev_pos[pos], pos):
                if (rank := get_pair_rank(left)) is not None:
                    heapq.heappush(heap, (rank, left))
        return [subword for subword in subwords if subword is not None]


class BytePairCodec:
    """A byte-level BPE encoder and decoder, with an optional end-of-word suffix.

    Matches the output of the `tokenizers` library with no truncation or padding, no special tokens
    added when encoding and none skipped when decoding. Configurations that cannot be reproduced
    exactly are rejected.
    """

    def __init__(self, config: dict):
        model = config["model"]
        decoder = (config.get("decoder") or {}).get("type")
        unsupported = model["type"] != "BPE" or any(
            map(model.get, _UNSUPPORTED_OPTIONS)
        )
        if unsupported or decoder not in (None, "ByteLevel"):
            raise ValueError("Only plain byte-level BPE vocabularies are supported.")
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        merges = [
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in model["merges"]
        ]
        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        characters = _bytes_to_unicode()

        self._splitter = WordSplitter(config)
        self._merges = MergeTable(vocab, merges)
        self._inner_ids = np.array(
            [vocab[character] for character in characters], _ID_TYPE
        )
        self._final_ids = np.array(
            [vocab[character + suffix] for character in characters], _ID_TYPE
        )
        self._added_ids = np.array(list(added_tokens.values()), _ID_TYPE)

        # Without a decoder, the output is the raw vocabulary tokens joined by spaces.
        unicode_to_byte = {
            ord(character): byte for byte, character in enumerate(characters)
        }
        bytes_by_id = {
            token_id: (
                token.translate(unicode_to_byte).encode("latin-1")
                if decoder
                else token.encode()
            )
            for token, token_id in vocab.items()
            if token not in added_tokens
        } | {token_id: token.encode() for token, token_id in added_tokens.items()}
        self._spellings = pa.array(
            [bytes_by_id.get(i, b"") for i in range(max(bytes_by_id) + 1)]
        )
        self._separator = b"" if decoder else b" "

    @classmethod
    def from_file(cls, filename: str, folder: str | None = None) -> "BytePairCodec":
        """Load a tokenizer JSON file from `folder`, which defaults to `$TOKENIZER_DIR`."""
        path = Path(folder or os.environ["TOKENIZER_DIR"], filename)
        return cls(json.loads(path.read_text(encoding="utf-8")))

    def encode(self, text: Column | str) -> Column:
        """Encode each text as token ids, without truncation. Null and empty texts produce no ids.

        Invalid UTF-8 is replaced with U+FFFD. When ranks tie, the leftmost pair merges first.
        """
        return make_batched_udf(self._encode_batch, "binary", _TEXT_BYTES)(
            make_valid_utf8(text)
        )

    def decode(self, token_ids: Column | str) -> Column:
        """Decode token ids, which must be in the vocabulary. Null decodes to an empty string.

        Incomplete UTF-8 sequences are replaced with U+FFFD.
        """
        decoded = make_batched_udf(self._decode_batch, "binary", _ENCODE_BATCH_BYTES)(
            token_ids
        )
        return make_valid_utf8(decoded.cast("string"))

    def _encode_batch(self, texts: pa.Array) -> pa.Array:
        words, word_indices, text_offsets = self._splitter.split(texts)
        data, offsets = to_byte_buffer(words)
        tokens = self._inner_ids[data]
        tokens[offsets[1:] - 1] = self._final_ids[data[offsets[1:] - 1]]
        lengths = self._merges.merge(tokens, offsets[:-1], np.diff(offsets))

        n_added = len(self._added_ids)
        tokens = np.concatenate((self._added_ids, tokens))
        starts = np.concatenate((np.arange(n_added), offsets[:-1] + n_added))[
            word_indices
        ]
        lengths = np.concatenate((np.ones(n_added, np.int64), lengths))[word_indices]
        return to_binary_array(
            tokens[ranges(starts, lengths)], lengths_to_offsets(lengths)[text_offsets]
        )

    def _decode_batch(self, encoded: pa.Array) -> pa.Array:
        data, offsets = to_byte_buffer(encoded)
        tokens = self._spellings.take(data.view(_ID_TYPE))
        token_lists = pa.LargeListArray.from_arrays(offsets // ID_BYTES, tokens)
        return pc.binary_join(token_lists, self._separator)


def count_ids(token_ids: Column | str) -> Column:
    """Count the token ids in each value of a binary column."""
    return (octet_length(token_ids) / ID_BYTES).cast("long")


def id_literal(token_id: int) -> Column:
    """Return a token id as a binary literal that can be concatenated with other ids."""
    return lit(token_id.to_bytes(ID_BYTES, "little"))
