"""Test SimHash fingerprints and near-duplicate groups against an all-pairs reference."""

import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from fleetsentry.llm.simhash import (
    build_covering_masks,
    drop_near_duplicates,
    build_hamming_edges,
    group_near_duplicates,
)
from tests.comparison import collect_rows, collect_sorted_values
from tests.llm.brute_force import min_label_per_component
from tests.llm.tables import (
    documents,
    preserves_clashing_columns,
    prose,
    with_clashing_columns,
)

ALL_BITS = 2**64 - 1


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, bool(words)))]
    hashes = np.array(
        [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles], np.uint64
    )
    bit_counts = [
        int(np.count_nonzero(hashes & np.uint64(1 << bit))) for bit in range(64)
    ]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def plain_groups(rows: list[tuple]) -> list[tuple]:
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    pairs = combinations(range(len(rows)), 2)
    edges = [
        (a, b) for a, b in pairs if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    ]
    group_ids = min_label_per_component([doc_id for doc_id, _ in rows], edges)
    return sorted(
        (
            (row[0], *rest)
            for row, *rest in zip(rows, fingerprints, group_ids, strict=True)
        ),
        key=str,
    )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    texts = [
        None,
        "",
        " \n",
        "One",
        "one  TWO\tthree",
        "one two three",
        "a b c d e",
        "É",
        "é",
    ]
    for _ in range(8):
        words = prose(rng, 600).split()
        for _ in range(10):
            words[rng.randrange(600)] = "changed"
            texts.append(" ".join(words))
    texts += [texts[-1]] * 40 + [prose(rng, 80_000), "no break", "no break"]
    rng.shuffle(texts)
    return [
        *enumerate(texts),
        (0, texts[0]),
        (1, "same id"),
        (None, "one"),
        (None, "no id"),
    ]


@pytest.mark.parametrize("radius", [0, 1, 4])
def test_masks_cover_all_differences_within_hamming_radius(radius):
    bits = np.uint64(1) << np.array(list(combinations(range(64), radius)), np.uint64)
    differences = np.bitwise_or.reduce(bits, axis=1)
    masks = np.array(build_covering_masks(radius)).view(np.uint64)
    assert np.any([differences & mask == 0 for mask in masks], axis=0).all()
    assert np.bitwise_count(masks).min() >= 32


def test_groups_match_all_pairs_reference(spark, rows):
    groups_df = group_near_duplicates(
        with_clashing_columns(documents(spark, rows), "fingerprint")
    )
    actual = [
        (doc_id, fingerprint & ALL_BITS, group_id)
        for doc_id, fingerprint, group_id in groups_df.collect()
    ]
    assert sorted(actual, key=str) == plain_groups(rows)


def test_keeps_exactly_one_row_per_group(spark, rows):
    deduped = collect_rows(
        drop_near_duplicates(with_clashing_columns(documents(spark, rows)))
    )
    group_ids = {
        group_id
        for _, _, group_id in plain_groups([row for row in rows if row[1] != "same id"])
    }
    assert sorted((row["doc_id"] for row in deduped), key=str) == sorted(
        [*group_ids, 1], key=str
    )
    assert preserves_clashing_columns(deduped)


def test_splitting_oversized_buckets_preserves_connected_components(spark):
    rng = random.Random(4)
    nodes = sorted(
        {sum(1 << bit for bit in rng.sample(range(63), 3)) for _ in range(300)}
    )
    nodes_df = spark.createDataFrame([(node,) for node in nodes], "node long")
    edges = collect_sorted_values(
        build_hamming_edges(nodes_df, radius=2, bucket_limit=8), "source", "target"
    )

    pairs = combinations(range(len(nodes)), 2)
    expected = [(a, b) for a, b in pairs if (nodes[a] ^ nodes[b]).bit_count() <= 2]
    actual = [(nodes.index(source), nodes.index(target)) for source, target in edges]
    assert expected and min_label_per_component(
        nodes, actual
    ) == min_label_per_component(nodes, expected)


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(group_near_duplicates(documents(spark, []))) == []
