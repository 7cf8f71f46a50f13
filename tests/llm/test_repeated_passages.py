"""Test suffix arrays and passage deduplication against a brute-force sliding-window reference."""

import os
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import encode, length

from fleetsentry.llm.anchors import ShardSizes, find_candidate_segments
from fleetsentry.llm.frames import document_key
from fleetsentry.llm.repeated_passages import (
    with_deduplicated_bytes,
    drop_repeats,
    find_repeated_spans,
)
from fleetsentry.llm.suffix_array import compute_lcp_array, suffix_array
from tests.comparison import collect_rows, collect_sorted_values
from tests.llm.tables import (
    documents,
    preserves_clashing_columns,
    prose,
    with_clashing_columns,
)

PASSAGE = "Fifty bytes of text are needed, and this has them."


def reference_spans(
    rows: list[tuple], window: int = 50
) -> dict[tuple, list[tuple[int, int]]]:
    def extract_ngrams(text: str | None) -> list[bytes]:
        data = (text or "").encode()
        return [
            data[offset : offset + window] for offset in range(len(data) - window + 1)
        ]

    first_doc_by_ngram, spans = {}, {}
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        duplicate_mask = bytearray(len((text or "").encode()))
        for offset, ngram in enumerate(extract_ngrams(text)):
            if first_doc_by_ngram.setdefault(ngram, doc_id) != doc_id:
                duplicate_mask[offset : offset + window] = b"x" * window
        spans[doc_id, text] = [run.span() for run in re.finditer(b"x+", duplicate_mask)]
    return spans


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.sampled_from([0, 1, 2, 255]), max_size=60).map(bytes),
    st.integers(1, 70),
)
def test_suffix_and_lcp_arrays_match_reference(data, depth):
    text = np.frombuffer(data, np.uint8)
    order = suffix_array(text, depth)
    prefixes = [data[offset : offset + depth] for offset in order]
    assert sorted(order) == list(range(len(data))) and prefixes == sorted(prefixes)
    expected = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)
    ]
    assert compute_lcp_array(text, order, depth).tolist() == expected


def make_overlapping_documents(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    sources = [prose(rng, 60, language) for language in ("north", "south", "east")]
    sources += ["ab" * 150, "\0" * 200, PASSAGE * 3]

    def make_fragment() -> str:
        source = rng.choice(sources)
        start = rng.randrange(len(source))
        return source[start : start + rng.randrange(20, 150)] + prose(
            rng, rng.randrange(6)
        )

    texts = [
        "".join(make_fragment() for _ in range(rng.randrange(1, 5))) for _ in range(150)
    ]
    texts += [None, "", PASSAGE, PASSAGE[:-1], PASSAGE[:-1], *[sources[0]] * 60]
    texts.append(prose(rng, 3000) + sources[1] + prose(rng, 3000))
    rng.shuffle(texts)
    unique_text = prose(rng, 40)
    return [
        *enumerate(texts),
        (-5, unique_text),
        (-5, unique_text),
        (-5, f"{unique_text}!"),
        (None, unique_text),
    ]


@pytest.mark.parametrize(
    ("window", "sizes"),
    [
        (50, ShardSizes()),
        (50, ShardSizes(block=3000, shard=700, anchor=500)),
        (9, ShardSizes(block=9000, shard=5000, anchor=2000)),
    ],
)
def test_spans_match_reference_regardless_of_sharding(spark, window, sizes):
    rows = make_overlapping_documents(window)
    docs_df = with_clashing_columns(documents(spark, rows), "spans")
    actual = collect_rows(find_repeated_spans(docs_df, window, sizes))
    expected = reference_spans(rows, window)
    assert len(actual) == len(rows) and preserves_clashing_columns(actual)
    for row in actual:
        spans = [(span["start"], span["end"]) for span in row["spans"]]
        assert spans == expected[row["doc_id"], row["text"]]


def test_passage_in_every_document_does_not_skew_shards(spark):
    rng = random.Random(5)
    rows = [
        (doc_id, f"{prose(rng, 5)} {PASSAGE * 2} {prose(rng, 5)}")
        for doc_id in range(2000)
    ]
    texts_df = documents(spark, rows).select(
        *document_key(), encode("text", "utf-8").alias("text")
    )
    segments_df = find_candidate_segments(
        texts_df, 50, ShardSizes(block=8000, shard=4000, anchor=4000)
    )
    shard_bytes = collect_sorted_values(
        segments_df.groupBy("shard").agg(F.sum(length("text")).alias("n")), "n"
    )
    assert max(shard_bytes) < sum(shard_bytes) / 10


def test_ignores_matches_spanning_documents_or_within_one_document(spark):
    rows = [
        (1, PASSAGE[:25]),
        (2, PASSAGE[25:]),
        (3, PASSAGE * 2),
        (4, f"<{PASSAGE}>"),
        (5, None),
    ]
    assert collect_sorted_values(
        with_deduplicated_bytes(documents(spark, rows)), "doc_id", "kept"
    ) == [
        (1, PASSAGE[:25].encode()),
        (2, PASSAGE[25:].encode()),
        (3, PASSAGE.encode() * 2),
        (4, b"<>"),
        (5, b""),
    ]


def test_preserves_valid_utf8_and_drops_fully_duplicated_documents(spark):
    rows = [
        (1, f"{PASSAGE}é"),
        (2, f"{PASSAGE}è end"),
        (3, PASSAGE),
        (4, None),
        (5, ""),
    ]
    docs_df = with_clashing_columns(documents(spark, rows), "spans")
    deduped_df = drop_repeats(docs_df)
    assert collect_sorted_values(deduped_df, "doc_id", "text") == [
        rows[0],
        (2, " end"),
        (4, None),
        (5, ""),
    ]
    assert deduped_df.columns == docs_df.columns and preserves_clashing_columns(
        collect_rows(deduped_df)
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(with_deduplicated_bytes(documents(spark, []))) == []
