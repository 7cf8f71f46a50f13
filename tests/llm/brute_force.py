"""Brute-force reference implementations shared by the operator tests."""

import numpy as np


def min_label_per_component(labels: list, edges: list[tuple[int, int]]) -> list:
    """Return the minimum non-null label in each node's connected component, or None if absent."""
    components = [{node} for node in range(len(labels))]
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            for node in components[dst]:
                components[node] = components[src]
    return [
        min({labels[node] for node in component} - {None}, default=None)
        for component in components
    ]


def is_valid_vector(vector: list | None) -> bool:
    """Return whether the vector is non-zero and contains only finite, non-null values."""
    return (
        bool(vector)
        and None not in vector
        and bool(np.isfinite(vector).all())
        and any(vector)
    )


def pairwise_cosine_similarity(vectors: list[list | None]) -> np.ndarray:
    """Return the cosine similarity matrix, with -inf on the diagonal and for undefined pairs."""
    similarities = np.full((len(vectors), len(vectors)), -np.inf)
    dims = np.array(
        [len(vector) if is_valid_vector(vector) else 0 for vector in vectors]
    )
    for dim in set(dims) - {0}:
        rows = np.flatnonzero(dims == dim)
        matrix = np.array([vectors[row] for row in rows])
        norms = np.sqrt((matrix * matrix).sum(axis=1))
        for i, row in enumerate(rows):
            similarities[row, rows] = (matrix * matrix[i]).sum(axis=1) / (
                norms * norms[i]
            )
    np.fill_diagonal(similarities, -np.inf)
    return similarities
