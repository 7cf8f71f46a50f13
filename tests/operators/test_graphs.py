"""Test graph algorithms and set similarity against reference results on small random inputs."""

import random
from itertools import combinations
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest

from fleetsentry.operators import graphs, set_similarity
from fleetsentry.operators.lineage import IterationCheckpoint
from fleetsentry.operators.set_similarity import find_similar_sets
from tests.builders import make_df
from tests.comparison import collect_sorted_values


def solve_page_rank(nodes: list, edges: list[tuple]) -> dict:
    """Compute PageRank by solving its linear system directly."""
    n_nodes = len(nodes)
    node_index = {node: i for i, node in enumerate(nodes)}
    adjacency = np.zeros((n_nodes, n_nodes))
    for source, target in edges:
        adjacency[node_index[target], node_index[source]] = 1
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    system = np.eye(n_nodes) - 0.85 * adjacency / adjacency.sum(axis=0)
    return dict(
        zip(
            nodes,
            np.linalg.solve(system, np.full(n_nodes, 0.15 / n_nodes)),
            strict=True,
        )
    )


def test_resolves_roots_in_chain_and_star_graphs(spark):
    chain = [(0, None)] + [(node, node - 1) for node in range(1, 150)]
    star = [(1000, None)] + [(node, 1000) for node in range(1001, 1100)]

    result_df = graphs.resolve_roots(
        make_df(spark, "node int, parent int", chain + star)
    )

    expected = [(node, 0, node) for node, _ in chain] + [
        (n, 1000, int(n > 1000)) for n, _ in star
    ]
    assert collect_sorted_values(result_df, "node", "root", "hops") == expected


def test_connected_components_match_reference(spark):
    rng = random.Random(5)
    path = rng.sample(range(120), 120)
    edges = (
        list(zip(path, path[1:]))
        + [(499, node) for node in range(400, 450)]
        + [(900, 900)]
    )
    edges += [tuple(rng.sample(range(200, 300), 2)) for _ in range(50)] * 2
    components = {node: {node} for edge in edges if edge[0] != edge[1] for node in edge}
    for a, b in edges:
        if a != b:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))

    result_df = graphs.connected_components(
        make_df(spark, "source int, target int", edges)
    )

    assert collect_sorted_values(result_df, "node", "component") == sorted(
        (n, min(c)) for n, c in components.items()
    )


def test_earliest_arrival_may_take_more_hops_than_shortest_path(spark):
    edges = [
        ("a", "b", 11, 2),
        ("b", "c", 12, 4),
        ("b", "c", 12, 3),
        ("a", "c", 50, 5),
        ("c", "d", 20, 6),
        ("d", "a", 21, 7),
        ("a", "same time", 10, 8),
        ("d", "too early", 19, 9),
    ]
    result_df = graphs.earliest_arrivals(
        make_df(spark, "node string, time int, id int", [("a", 10, 1)]),
        make_df(spark, "source string, target string, time int, id int", edges),
    )
    assert collect_sorted_values(result_df, "node", "time", "id", "hops") == [
        ("a", 10, 1, 0),
        ("b", 11, 2, 1),
        ("c", 12, 3, 1),
        ("d", 20, 6, 3),
    ]


@pytest.mark.parametrize("links_per_task", [graphs.LINKS_PER_TASK, 5])
def test_page_rank_with_hub_and_dangling_nodes(spark, links_per_task, monkeypatch):
    monkeypatch.setattr(graphs, "LINKS_PER_TASK", links_per_task)
    rng, nodes = random.Random(6), list(range(60))
    pairs = {(rng.randrange(30), rng.randrange(50)) for _ in range(90)}
    edges = [(a, b) for a, b in pairs | {(0, node) for node in range(40)} if a != b]

    result_df = graphs.page_rank(
        make_df(spark, "node int", [(node,) for node in nodes]),
        make_df(spark, "source int, target int", edges),
    )

    assert dict(collect_sorted_values(result_df, "node", "score")) == pytest.approx(
        solve_page_rank(nodes, edges)
    )


def test_similar_sets_match_brute_force_jaccard(spark):
    rng = random.Random(7)
    sets = {"large": set(range(3000)), "small": {1}, "small too": {1}}
    for group in range(8):
        base = rng.sample(range(300), rng.randrange(10, 40))
        for variant in range(6):
            sets[f"{group}-{variant}"] = set(base[rng.randrange(3) * 4 :])
    members = [(name, item) for name, items in sets.items() for item in items] * 2

    result_df = find_similar_sets(
        make_df(spark, "set_id string, item int", members), 70, 10
    )

    overlaps = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in combinations(
            sorted(name for name in sets if len(sets[name]) >= 10), 2
        )
    ]
    assert collect_sorted_values(result_df, *result_df.columns) == [
        row for row in overlaps if 10 * row[2] >= 7 * row[3]
    ]


def test_partially_overlapping_sets_avoid_all_pairs_comparison(spark):
    # Any two sets share 12 of 20 items. Comparing all 200 million pairs would take too long.
    item_expr = "if(id % 16 < 12, id % 16, -id) AS item"
    members_df = spark.range(20_000 * 16).selectExpr("id div 16 AS set_id", item_expr)
    assert find_similar_sets(members_df, 70, 10).isEmpty()


@pytest.mark.parametrize("n_sets", [1000, 4000])
def test_low_cardinality_items_produce_few_candidate_pairs(spark, monkeypatch, n_sets):
    rng = random.Random(8)
    candidate_counts = []
    original_overlaps = set_similarity._overlaps
    members = [(n, item) for n in range(n_sets) for item in rng.sample(range(50), 20)]

    def spy_overlaps(candidates, items):
        candidate_counts.append(candidates.count())
        return original_overlaps(candidates, items)

    monkeypatch.setattr(set_similarity, "_overlaps", spy_overlaps)
    find_similar_sets(make_df(spark, "set_id int, item int", members), 70, 10)
    assert candidate_counts[0] < n_sets / 20


def test_checkpoint_keeps_only_latest_iteration_on_disk(spark):
    checkpoint = IterationCheckpoint(spark)
    first_df = checkpoint.advance(spark.range(3))
    first_files = [Path(urlparse(uri).path) for uri in first_df.inputFiles()]
    second_df = checkpoint.advance(first_df.selectExpr("id + 1 AS id"))
    assert collect_sorted_values(second_df, "id") == [1, 2, 3] and not any(
        map(Path.exists, first_files)
    )
