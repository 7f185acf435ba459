"""Brute-force reference implementations of the library's distributed algorithms."""

from collections.abc import Iterable

import numpy as np


def levenshtein(a: str, b: str) -> int:
    previous_row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        row = [i]
        for j, char_b in enumerate(b):
            row.append(
                min(
                    previous_row[j] + (char_a != char_b),
                    previous_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
        previous_row = row
    return previous_row[-1]


def component_labels(edges: Iterable[tuple]) -> dict:
    """Map each node in ``edges`` to the smallest node in its connected component."""
    components = {}
    for a, b in edges:
        if b not in components.get(a, ()):
            merged = components.get(a, {a}) | components.get(b, {b})
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.linalg.norm(points[:, None] - centroids, axis=2)


def best_k_means_cost(points: np.ndarray, k: int, runs: int = 10) -> float:
    """Return the lowest sum of squared distances over several random k-means restarts, each run to convergence."""
    rng = np.random.default_rng(0)
    costs = []
    for _ in range(runs):
        centroids = rng.choice(np.unique(points, axis=0), k, replace=False)
        prev_labels = None
        while not np.array_equal(
            labels := distances(points, centroids).argmin(axis=1), prev_labels
        ):
            centroids = np.array(
                [points[labels == n].mean(axis=0) for n in np.unique(labels)]
            )
            prev_labels = labels
        costs.append((distances(points, centroids).min(axis=1) ** 2).sum())
    return min(costs)
