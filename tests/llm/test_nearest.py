"""Tests for the k-means tree and for nearest neighbour search against brute force."""

import math

import numpy as np
import pytest

from fleetsentry.llm.kmeans_tree import KMeansTree
from fleetsentry.llm.nearest import SearchSettings, nearest_neighbours
from tests.comparison import collect_rows, collect_sorted_values
from tests.llm.brute_force import pairwise_cosine_similarity
from tests.llm.tables import embeddings, with_clashing_columns


def compute_recall(
    hits: list[dict], vectors: list, query_ids: range, k: int = 5
) -> float:
    """Return recall@k, asserting complete ranks and exact scores. IDs are indices into `vectors`."""
    similarities = pairwise_cosine_similarity(vectors)
    true_positives = 0
    valid_query_ids = [
        query_id for query_id in query_ids if similarities[query_id].max() > -np.inf
    ]
    assert sorted((hit["query_id"], hit["rank"]) for hit in hits) == [
        (query_id, rank) for query_id in valid_query_ids for rank in range(1, k + 1)
    ]
    for hit in hits:
        assert hit["score"] == pytest.approx(
            similarities[hit["query_id"], hit["vec_id"]], abs=1e-14
        )
        true_positives += (
            hit["vec_id"]
            in np.argsort(-similarities[hit["query_id"]], kind="stable")[:k]
        )
    return true_positives / len(hits)


def clustered(n_points: int) -> np.ndarray:
    rng = np.random.default_rng(14)
    centres = rng.normal(size=(40, 16))
    return centres[rng.integers(40, size=n_points)] + rng.normal(0, 0.2, (n_points, 16))


def test_traversal_starts_at_assigned_leaf_and_visits_each_leaf_once():
    points = clustered(500)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    tree = KMeansTree(points, branching=3, leaf_size=10)
    leaves = tree.leaves_of(points)
    assert np.bincount(leaves).max() <= 10
    for point, leaf in zip(points[:20], leaves):
        visited = list(tree.best_bins(point))
        assert visited[0] == leaf and sorted(visited) == sorted(set(leaves))


@pytest.mark.parametrize("kind", ["clustered", "uniform"])
def test_recall_target_holds_beyond_calibration_queries(spark, kind, caplog):
    rng = np.random.default_rng(15)
    matrix = clustered(2400) if kind == "clustered" else rng.normal(size=(2400, 16))
    matrix[:800:2] = matrix[0]
    matrix[1:800:2] = matrix[1] + rng.normal(0, 1e-3, (400, 16))
    df = embeddings(
        spark, [(vec_id, vector, 0) for vec_id, vector in enumerate(matrix.tolist())]
    )
    settings = SearchSettings(
        calibration_queries=80, sample_rows=900, branching=4, leaf_size=16
    )
    small_block_settings = SearchSettings(
        **vars(settings) | {"shard_rows": 300, "block_rows": 120}
    )
    with caplog.at_level("INFO", "fleetsentry"):
        hits = collect_rows(
            nearest_neighbours(df.filter("vec_id % 7 = 0"), df, 5, small_block_settings)
        )

    assert compute_recall(hits, matrix.tolist(), range(0, 2400, 7)) >= 0.9
    n_probes, n_leaves, *_ = caplog.records[-1].args
    assert n_probes < n_leaves * (0.25 if kind == "clustered" else 0.8)


def test_handles_ties_invalid_vectors_and_fewer_than_k_candidates(spark):
    rows = [
        (0, [1.0, 0.0]),
        (4, [2.0, 2.0]),
        (4, [2.0, 2.0]),
        (2, [2.0**600] * 2),
        (9, [-3.0, 0.0]),
    ]
    rows += [
        (10, None),
        (11, []),
        (12, [0.0, -0.0]),
        (13, [1.0, None]),
        (14, [1.0, math.nan]),
    ]
    rows += [
        (15, [math.inf, 0.0]),
        (None, [1.0, 0.0]),
        (20, [1.0] * 3),
        (21, [2.0] * 3),
        (30, [1.0]),
    ]
    df = with_clashing_columns(
        embeddings(spark, [(*row, None) for row in rows]), "score", "leaf"
    )
    hits = nearest_neighbours(df.filter("vec_id % 10 = 0 OR vec_id = 12"), df)
    assert collect_sorted_values(hits, "query_id", "rank", "vec_id", "score") == [
        (0, 1, 2, pytest.approx(0.5**0.5)),
        (0, 2, 4, pytest.approx(0.5**0.5)),
        (0, 3, 9, -1.0),
        (20, 1, 21, pytest.approx(1.0)),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_rows(nearest_neighbours(embeddings(spark, []), embeddings(spark, [])))
        == []
    )
