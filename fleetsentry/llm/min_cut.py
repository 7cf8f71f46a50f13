"""Optimal binary labelling of a small graph using a minimum cut."""

from collections.abc import Iterable, Sequence


def find_source_side(
    gains: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return a mask of the nodes that maximise total `gains` minus the weight of the cut `edges`.

    A positive gain is a source-to-node capacity, and a negative gain is a node-to-sink capacity.
    The maximum flow is computed by pushing excess flow along shortest paths to unused sink capacity
    until no more can reach it. If several cuts are optimal, the largest source side is returned.
    """
    excess = list(gains)
    residual: list[dict[int, int]] = [{} for _ in gains]
    for u, v, weight in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + weight

    while True:
        distances = _distances_to_sink(excess, residual)
        if all(excess[node] <= 0 for node in distances):
            return [node not in distances for node in range(len(gains))]
        for node in reversed(distances):
            for neighbour, capacity in residual[node].items():
                if excess[node] > 0 and distances.get(neighbour) == distances[node] - 1:
                    flow = min(excess[node], capacity)
                    excess[node] -= flow
                    excess[neighbour] += flow
                    residual[node][neighbour] -= flow
                    residual[neighbour][node] += flow


def _distances_to_sink(
    excess: list[int], residual: list[dict[int, int]]
) -> dict[int, int]:
    """Return the BFS distance of each node that can still reach the sink, nearest first."""
    queue = [node for node, amount in enumerate(excess) if amount < 0]
    distances = dict.fromkeys(queue, 0)
    for node in queue:
        for neighbour in residual[node]:
            if neighbour not in distances and residual[neighbour][node]:
                distances[neighbour] = distances[node] + 1
                queue.append(neighbour)
    return distances
