"""Single-machine reference implementations used to verify the distributed algorithms."""

from collections import defaultdict
from collections.abc import Iterable

import numpy as np


def edit_distance(left: str, right: str, cutoff: int = 3) -> int:
    """Return the Levenshtein distance, exiting early with `cutoff` once the distance is known to be at least that."""
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        previous_row, row = row, [i]
        for j, right_char in enumerate(right, 1):
            row.append(
                min(
                    previous_row[j] + 1,
                    row[-1] + 1,
                    previous_row[j - 1] + (left_char != right_char),
                )
            )
        if min(row) >= cutoff:
            return cutoff
    return row[-1]


def find_components(edges: Iterable[tuple]) -> list[set]:
    neighbours = defaultdict(set)
    for source, target in edges:
        neighbours[source].add(target)
        neighbours[target].add(source)
    components, unvisited = [], set(neighbours)
    while unvisited:
        component, frontier = set(), {unvisited.pop()}
        while frontier:
            component |= frontier
            frontier = {
                neighbour for node in frontier for neighbour in neighbours[node]
            } - component
        unvisited -= component
        components.append(component)
    return components


def exact_pagerank(
    nodes: list, edges: dict[tuple, float], damping: float
) -> np.ndarray:
    """Compute exact PageRank by solving its linear system."""
    node_index = {node: index for index, node in enumerate(nodes)}
    transitions = np.zeros((len(nodes), len(nodes)))
    for (source, target), weight in edges.items():
        transitions[node_index[source], node_index[target]] = weight
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    return np.linalg.solve(
        np.eye(len(nodes)) - damping * transitions.T,
        np.full(len(nodes), (1 - damping) / len(nodes)),
    )
