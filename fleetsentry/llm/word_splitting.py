"""Pre-tokenization for byte-pair encoding: added tokens, normalization and word splitting."""

import json
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from fleetsentry.llm.arrays import lengths_to_offsets, ranges

# The implicit split pattern of a ByteLevel pre-tokenizer with `use_regex` enabled.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# The split pattern and normalizer of lowercase tokenizers that discard whitespace.
_SPACELESS_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_LOWER_CASE_NORMALIZER = {
    "type": "Sequence",
    "normalizers": [
        {"type": "NFC"},
        {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
        {"type": "Lowercase"},
    ],
}

# Matches anything except visible Latin characters, whose categories and case mappings are stable
# across Unicode versions.
_NON_LATIN_PATTERN = r"[^\x{21}-\x{7E}\x{A1}-\x{17F}]"


def _build_split_pre_tokenizer(pattern: str) -> dict:
    """Build the config for a Split pre-tokenizer that emits each match of `pattern` as a word."""
    return {
        "type": "Split",
        "pattern": {"Regex": pattern},
        "behavior": "Removed",
        "invert": True,
    }


class WordSplitter:
    """Splits texts into words according to a tokenizer config.

    The `tokenizers` library applies the configured normalizer and patterns, so rare characters
    follow its Unicode tables. That is slow, so tokenizers that discard whitespace get two
    optimizations: each distinct whitespace-delimited segment is split only once, and all plain
    Latin segments are split in a single regex pass.
    """

    def __init__(self, config: dict):
        pre_tokenizer = config["pre_tokenizer"] or {}
        *steps, byte_level = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
        if byte_level.get("type") != "ByteLevel" or byte_level["add_prefix_space"]:
            raise ValueError(
                "The pre-tokenizer must end in a ByteLevel step that adds no space."
            )
        unsupported_options = ("single_word", "lstrip", "rstrip", "normalized")
        if any(
            token[option]
            for token in config["added_tokens"]
            for option in unsupported_options
        ):
            raise ValueError("Added tokens must match as they are written.")
        if byte_level["use_regex"]:
            steps.append(_build_split_pre_tokenizer(_BYTE_LEVEL_PATTERN))

        self._added = [token["content"] for token in config["added_tokens"]]
        longest_first = map(regex.escape, sorted(self._added, key=len, reverse=True))
        self._added_pattern = regex.compile(f"({'|'.join(longest_first) or '(?!)'})")
        is_lowercase = config["normalizer"] == _LOWER_CASE_NORMALIZER
        self._drops_space = is_lowercase and steps == [
            _build_split_pre_tokenizer(_SPACELESS_PATTERN)
        ]
        self._steps = {
            "normalizer": config["normalizer"],
            "pre_tokenizer": {"type": "Sequence", "pretokenizers": steps},
            "model": {"type": "BPE", "vocab": {}, "merges": []},
        }

    @cached_property
    def _library(self) -> Tokenizer:
        return Tokenizer.from_str(json.dumps(self._steps))

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return the distinct words, a flat array of word IDs, and each text's offset into it.

        IDs are assigned to the added tokens first, then to the distinct words.
        """
        if self._drops_space:
            segment_lists = pc.ascii_split_whitespace(texts)
            segments = segment_lists.flatten()
            text_offsets = lengths_to_offsets(segment_lists.value_lengths().to_numpy())
        else:
            segments = texts
            text_offsets = np.arange(len(texts) + 1)
        segments = segments.dictionary_encode()
        words, word_ids, starts, counts = self._split_stretches(segments.dictionary)
        segment_ids = segments.indices.to_numpy()
        counts = counts[segment_ids]
        return (
            words,
            word_ids[ranges(starts[segment_ids], counts)],
            lengths_to_offsets(counts)[text_offsets],
        )

    def _split_stretches(
        self, segments: pa.Array
    ) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
        """Return the distinct words, flat word IDs, and each segment's offset and word count."""
        is_plain = self._are_plain(segments)
        plain_words, plain_counts = self._split_plain(segments.filter(is_plain))
        fallback_splits = [
            self._split_any(text) for text in segments.filter(~is_plain).to_pylist()
        ]
        fallback_tokens = [token for tokens in fallback_splits for token in tokens]
        fallback_words = pa.array(
            [token for token in fallback_tokens if isinstance(token, str)], pa.string()
        )

        words = pa.concat_arrays([plain_words, fallback_words]).dictionary_encode()
        word_ids = np.full(len(plain_words) + len(fallback_tokens), -1, np.int32)
        word_ids[len(plain_words) :] = [
            -1 if isinstance(token, str) else token for token in fallback_tokens
        ]
        word_ids[word_ids < 0] = words.indices.to_numpy() + len(self._added)

        order = np.argsort(~is_plain, kind="stable")
        starts, counts = np.empty((2, len(segments)), np.int64)
        counts[is_plain], counts[~is_plain] = plain_counts, [
            len(tokens) for tokens in fallback_splits
        ]
        starts[order] = lengths_to_offsets(counts[order])[:-1]
        return words.dictionary, word_ids, starts, counts

    def _are_plain(self, segments: pa.Array) -> np.ndarray:
        if not self._drops_space:
            return np.zeros(len(segments), dtype=bool)
        needs_fallback = pc.match_substring_regex(segments, _NON_LATIN_PATTERN)
        for token in self._added:
            needs_fallback = pc.or_(needs_fallback, pc.match_substring(segments, token))
        return ~needs_fallback.to_numpy(zero_copy_only=False)

    @staticmethod
    def _split_plain(segments: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return all words and per-segment word counts, using newlines as segment delimiters."""
        joined_text = "\n".join([*segments.to_numpy(zero_copy_only=False), ""]).lower()
        matches = pa.array(
            regex.findall(f"\n|{_SPACELESS_PATTERN}", joined_text), pa.string()
        )
        is_delimiter = pc.equal(matches, "\n").to_numpy(zero_copy_only=False)
        return (
            matches.filter(~is_delimiter),
            np.diff(np.flatnonzero(is_delimiter), prepend=-1) - 1,
        )

    def _split_any(self, text: str) -> list[str | int]:
        """Split a text into words, replacing each added token with its index."""
        normalizer = self._library.normalizer
        pre_tokenizer = self._library.pre_tokenizer
        tokens: list[str | int] = []
        for index, part in enumerate(self._added_pattern.split(text)):
            if index % 2:
                tokens.append(self._added.index(part))
            elif part:
                normalized = normalizer.normalize_str(part) if normalizer else part
                tokens.extend(
                    word
                    for word, _ in pre_tokenizer.pre_tokenize_str(normalized)
                    if word
                )
        return tokens
