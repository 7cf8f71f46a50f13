"""Tests for document chunking, sequence planning and packing each chunk exactly once."""

import random
from collections import defaultdict
from itertools import combinations_with_replacement

import numpy as np
import pytest

from fleetsentry.llm.packing import assemble_sequences, split_into_chunks, pack_chunks
from fleetsentry.llm.packing_plan import (
    fit_pattern_counts,
    enumerate_full_patterns,
    plan_sequences,
)
from tests.comparison import collect_rows, collect_sorted_values
from tests.llm.tables import preserves_clashing_columns, with_clashing_columns


def encode_ids(ids) -> bytes:
    return np.array(ids, "<u4").tobytes()


def count_contiguous_sequences(rows: list[dict], capacity: int) -> int:
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row["offset"]):
        assert row["offset"] == sequence_lengths[row["sequence_id"]]
        sequence_lengths[row["sequence_id"]] += row["length"]
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def test_enumerates_all_full_patterns_of_up_to_three_chunks():
    expected = {sizes[::-1] for sizes in combinations_with_replacement(range(21), 3)}
    assert sorted(map(tuple, enumerate_full_patterns(20))) == sorted(
        s for s in expected if sum(s) == 20
    )


def test_pattern_counts_satisfy_nnls_optimality_conditions():
    patterns = enumerate_full_patterns(24)
    weights = np.arange(25) / 24
    demand = np.random.default_rng(1).integers(0, 100, 25) * (np.arange(25) % 5 > 1)
    counts = fit_pattern_counts(patterns, demand)
    matrix = (
        weights[:, None]
        * np.array([np.bincount(row, minlength=25) for row in patterns]).T
    )
    neg_gradient = matrix.T @ (weights * demand - matrix @ counts)
    assert (
        counts.min() >= 0
        and neg_gradient.max() < 1e-4
        and np.abs(neg_gradient[counts > 0]).max() < 1e-4
    )


def test_plan_finds_perfect_packing_that_best_fit_misses():
    histogram = np.bincount([51, 26, 23] * 600 + [40, 30, 30] * 300, minlength=101)
    assert sum(layout.count for layout in plan_sequences(histogram)) == 900


@pytest.mark.parametrize("capacity", [1, 7, 64, 1001])
@pytest.mark.parametrize("scale", [1, 10**10])
def test_plan_matches_histogram_with_bounded_layout_count(capacity, scale):
    lengths = np.random.default_rng(capacity).lognormal(-1.5, 1, 3000) * capacity
    histogram = (
        np.bincount(lengths.astype(int) % capacity + 1, minlength=capacity + 1) * scale
    )
    layouts = plan_sequences(histogram)
    planned_histogram = np.zeros_like(histogram)
    for free, runs, count in layouts:
        assert 0 <= free == capacity - sum(length * repeats for length, repeats in runs)
        for length, repeats in runs:
            planned_histogram[length] += repeats * count
    assert (
        planned_histogram.tolist() == histogram.tolist()
        and len(layouts) <= 4 * capacity
    )
    min_sequences = histogram @ np.arange(capacity + 1) / capacity
    assert sum(layout.count for layout in layouts) <= 1.01 * min_sequences + 1


def test_splits_only_documents_exceeding_capacity(spark):
    rows = [
        (1, None),
        (2, b""),
        (3, encode_ids([5, 6, 7])),
        (4, encode_ids([5, 6, 7, 8])),
    ]
    chunks = split_into_chunks(
        spark.createDataFrame(rows, "doc_id long, ids binary"), capacity=4
    )
    assert collect_sorted_values(
        chunks, "doc_id", "piece", "start", "length", "ids"
    ) == [
        (1, 0, 0, 1, encode_ids([0])),
        (2, 0, 0, 1, encode_ids([0])),
        (3, 0, 0, 4, encode_ids([5, 6, 7, 0])),
        (4, 0, 0, 4, encode_ids([5, 6, 7, 8])),
        (4, 1, 4, 1, encode_ids([0])),
    ]


def test_assembled_sequences_contain_each_chunk_at_its_offset(spark):
    rng = random.Random(2)
    sizes = [rng.randrange(90) for _ in range(200)] + [5] * 100 + [20_000]
    rows = [
        (doc_id, encode_ids(rng.choices(range(1, 999), k=size)))
        for doc_id, size in enumerate(sizes)
    ]
    rows += [rows[0], rows[0], (None, encode_ids([1]))]
    df = spark.createDataFrame(rows, "doc_id long, ids binary")
    df = with_clashing_columns(df, "length", "offset", "start")
    packed_df = pack_chunks(split_into_chunks(df, capacity=32), 32)

    chunks = collect_rows(packed_df)
    n_tokens = sum(len(ids) // 4 + 1 for _, ids in rows)
    assert sum(chunk["length"] for chunk in chunks) == n_tokens
    assert count_contiguous_sequences(chunks, 32) <= n_tokens / 32 + 3
    assert preserves_clashing_columns(chunks)
    sequences = dict(
        collect_sorted_values(assemble_sequences(packed_df), "sequence_id", "ids")
    )
    for chunk in chunks:
        assert sequences[chunk["sequence_id"]].startswith(
            chunk["ids"], 4 * chunk["offset"]
        )


def test_packing_is_independent_of_partitioning(spark):
    df = spark.createDataFrame(
        [(n, n % 9 + 1) for n in range(200)], "id long, length long"
    )
    first_df, second_df = (pack_chunks(df.repartition(n), 10) for n in (1, 5))
    assert collect_sorted_values(first_df, *first_df.columns) == collect_sorted_values(
        second_df, *second_df.columns
    )


def test_chunks_with_invalid_length_get_null_sequence_id_and_offset(spark):
    df = spark.createDataFrame([(None,), (0,), (3,), (11,)], "length long")
    assert collect_sorted_values(
        pack_chunks(df, 10), "length", "sequence_id", "offset"
    ) == [
        (0, None, None),
        (3, 0, 0),
        (11, None, None),
        (None, None, None),
    ]
    assert collect_rows(pack_chunks(df.limit(0), 10)) == []
