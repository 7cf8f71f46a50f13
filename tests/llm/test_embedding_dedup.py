"""Tests for embedding deduplication against a brute-force pairwise comparison."""

import math

import numpy as np

from fleetsentry.llm.embedding_dedup import group_similar_embeddings
from fleetsentry.llm.neighbour_descent import DescentSettings, build_neighbour_graph
from tests.comparison import collect_rows, collect_sorted_values
from tests.llm.brute_force import pairwise_cosine_similarity, min_label_per_component
from tests.llm.tables import embeddings, with_clashing_columns


def reference_groups(rows: list[tuple]) -> list[tuple]:
    ids, vectors, labels = map(list, zip(*rows, strict=True))
    labels = np.array(labels, float)
    adjacency = (pairwise_cosine_similarity(vectors) >= 0.93) & (
        labels[:, None] == labels
    )
    group_ids = min_label_per_component(
        ids, list(zip(*np.nonzero(adjacency), strict=True))
    )
    groups = zip(ids, adjacency.sum(axis=1).tolist(), group_ids, strict=True)
    return sorted(
        (
            (vec_id, degree, group_id, vec_id is not None and vec_id == group_id)
            for vec_id, degree, group_id in groups
        ),
        key=str,
    )


def make_clustered_vectors(
    rng: np.random.Generator, sizes: list[int], noise: float
) -> list[list[float]]:
    """Generate Gaussian clusters of the given sizes around random centres."""
    centres = np.repeat(rng.normal(size=(len(sizes), 24)), sizes, axis=0)
    return (centres + rng.normal(0, noise, centres.shape)).tolist()


def test_neighbour_counts_and_groups_match_brute_force(spark):
    rng = np.random.default_rng(16)
    chain = [
        [math.cos(step * 0.3), math.sin(step * 0.3), *[0.0] * 22] for step in range(15)
    ]
    vectors = make_clustered_vectors(
        rng, [1] * 300 + [2] * 60 + [20, 150], 0.27
    ) + make_clustered_vectors(rng, [300], 0.02)
    noisy_copies = (
        np.linspace(0.05, 0.5, 120)[:, None] * rng.normal(size=(120, 24)) + vectors[-1]
    )
    vectors += noisy_copies.tolist() + chain + [vectors[-1]] * 50 + [vectors[0]] * 3
    vectors += [[1.0, 1.0], [2.0, 2.1]]
    vectors += [None, [], [0.0] * 24, [1.0, None], [math.nan, 1.0], [math.inf, 1.0]] * 2
    rows = [
        (int(vec_id), vector, 1)
        for vec_id, vector in zip(rng.permutation(len(vectors)), vectors)
    ]
    rows += [
        (5000, chain[0], 2),
        (5001, chain[0], None),
        (5002, chain[0], None),
        rows[1],
    ]
    rows += [(None, vectors[2], 1), (None, chain[0], 3)]

    groups = group_similar_embeddings(
        with_clashing_columns(embeddings(spark, rows), "kept", "space")
    )
    assert sorted(map(tuple, groups.collect()), key=str) == reference_groups(rows)


def make_nodes_df(spark, vectors: list[list[float]]):
    rows = [(node_id, 0, vector) for node_id, vector in enumerate(vectors)]
    return spark.createDataFrame(rows, "node long, space long, embedding array<double>")


def test_nn_descent_expands_neighbour_lists_beyond_leaf_candidates(spark):
    vectors = make_clustered_vectors(np.random.default_rng(17), [25] * 8, 0.1)
    settings = DescentSettings(neighbours=4, trees=2, max_trees=2, leaf_size=4)
    graph = build_neighbour_graph(make_nodes_df(spark, vectors), 0.93, settings)
    edges = set(collect_sorted_values(graph.links, "node", "neighbour"))
    assert (
        edges == set(zip(*np.nonzero(pairwise_cosine_similarity(vectors) >= 0.93)))
        and graph.recall == 1
    )


def test_adds_trees_when_recall_is_below_target(spark, caplog):
    vectors = make_clustered_vectors(np.random.default_rng(18), [2] * 300, 0.2)
    settings = DescentSettings(neighbours=1, trees=1, leaf_size=8, recall=0.8)
    with caplog.at_level("INFO", "fleetsentry"):
        graph = build_neighbour_graph(make_nodes_df(spark, vectors), 0.93, settings)
    assert caplog.records[0].args[1] < 0.8 <= graph.recall


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(group_similar_embeddings(embeddings(spark, []))) == []
