"""Learn a partition of a vector space from a sample (Dong, Indyk, Razenshteyn and Wagner, 2020).

The sample's k-NN graph is split into balanced partitions, and a softmax classifier is trained to
predict from a normalised vector which partitions contain its neighbours.
"""

import math
from dataclasses import dataclass

import numpy as np

from barlake.llm.vector_blocks import chunks

_NUM_NEIGHBOURS = 10
_IMBALANCE = 1.05
_SEEDING_ROUNDS = 8
_PARTITIONING_ROUNDS = 8
_TRAINING_STEPS = 60


@dataclass(frozen=True)
class Router:
    """A linear softmax classifier. The last row of ``weights`` holds the biases."""

    weights: np.ndarray

    @property
    def width(self) -> int:
        return len(self.weights) - 1

    @property
    def parts(self) -> int:
        return self.weights.shape[1]

    def logits(self, vectors: np.ndarray) -> np.ndarray:
        return _l2_normalise(vectors) @ self.weights[:-1] + self.weights[-1]

    def ranking(self, vectors: np.ndarray) -> np.ndarray:
        """Rank all partitions for each vector by descending probability."""
        return np.argsort(-self.logits(vectors), axis=1, kind="stable")


def fit_router(sample: np.ndarray, n_partitions: int) -> Router:
    """Fit a router. The result is deterministic for a given sample and row order."""
    if n_partitions < 2:
        return Router(np.zeros((sample.shape[1] + 1, 1)))
    neighbours = build_knn_graph(sample)
    labels = partition_graph(sample, neighbours, n_partitions)
    # Soft targets: the distribution of partition labels over each point and its neighbours.
    neighbourhood_labels = np.column_stack([labels, labels[neighbours]])
    point_indices = np.repeat(np.arange(len(sample)), neighbourhood_labels.shape[1])
    targets = (
        _count_matrix(
            point_indices, neighbourhood_labels.ravel(), len(sample), n_partitions
        )
        / neighbourhood_labels.shape[1]
    )
    return Router(
        _fit_softmax_regression(_l2_normalise(sample).astype(np.float32), targets)
    )


def build_knn_graph(sample: np.ndarray) -> np.ndarray:
    """Return the indices of each point's nearest neighbours by inner product, excluding itself."""
    points = (sample / np.abs(sample).max()).astype(np.float32)
    degree = min(_NUM_NEIGHBOURS, len(points) - 1)
    neighbours = np.empty((len(points), degree), np.int64)
    for chunk in chunks(len(points), len(points)):
        scores = points[chunk] @ points.T
        np.fill_diagonal(scores[:, chunk], -np.inf)
        neighbours[chunk] = np.argpartition(scores, -degree, axis=1)[:, -degree:]
    return neighbours


def partition_graph(
    sample: np.ndarray, neighbours: np.ndarray, n_partitions: int
) -> np.ndarray:
    """Assign the points to roughly balanced partitions with a small edge cut.

    Partitions are initialised with capacity-constrained spherical k-means. Each round then moves
    every point to the partition containing most of its edges, subject to capacity. Returns the
    assignment with the smallest edge cut.
    """
    n_points = len(sample)
    unit_vectors = _l2_normalise(sample)
    capacity = math.ceil(_IMBALANCE * n_points / n_partitions)
    centroids = unit_vectors[:n_partitions]
    for _ in range(_SEEDING_ROUNDS):
        similarities = unit_vectors @ centroids.T
        labels = _assign_with_capacity(similarities.copy(), capacity)
        centroids = _l2_normalise(
            _count_matrix(labels, np.arange(n_points), n_partitions, n_points)
            @ unit_vectors
        )

    src, dst = np.repeat(np.arange(n_points), neighbours.shape[1]), neighbours.ravel()
    src, dst = np.concatenate([src, dst]), np.concatenate([dst, src])
    candidates = [labels]
    for _ in range(_PARTITIONING_ROUNDS):
        edge_counts = _count_matrix(src, labels[dst], n_points, n_partitions)
        edge_counts[np.arange(n_points), labels] += 0.5
        labels = _assign_with_capacity(edge_counts + similarities / 4, capacity)
        candidates.append(labels)
    return min(
        candidates, key=lambda labels: np.count_nonzero(labels[src] != labels[dst])
    )


def _assign_with_capacity(scores: np.ndarray, capacity: int) -> np.ndarray:
    """Greedily assign each point to its best non-full partition, prioritising higher scores."""
    labels = np.full(len(scores), -1)
    free_slots = np.full(scores.shape[1], capacity)
    while len(unassigned := np.flatnonzero(labels < 0)):
        scores[:, free_slots == 0] = -np.inf
        preferred = scores[unassigned].argmax(axis=1)
        order = np.lexsort((-scores[unassigned, preferred], preferred))
        unassigned = unassigned[order]
        preferred = preferred[order]
        within_capacity = (
            np.arange(len(preferred)) - np.searchsorted(preferred, preferred)
            < free_slots[preferred]
        )
        labels[unassigned[within_capacity]] = preferred[within_capacity]
        free_slots -= np.bincount(preferred[within_capacity], minlength=len(free_slots))
    return labels


def _fit_softmax_regression(points: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Minimise cross-entropy with Adam, initialising from the normalised partition centroids."""
    features = np.column_stack([points, np.ones(len(points), points.dtype)])
    initial_weights = math.sqrt(points.shape[1]) * _l2_normalise(targets.T @ points).T
    weights = np.vstack([initial_weights, np.zeros(targets.shape[1])]).astype(
        np.float32
    )
    moment1 = np.zeros_like(weights)
    moment2 = np.zeros_like(weights)
    for step in range(1, _TRAINING_STEPS + 1):
        logits = features @ weights
        probs = np.exp(logits - logits.max(axis=1, keepdims=True))
        probs /= probs.sum(axis=1, keepdims=True)
        gradient = features.T @ (probs - targets) / len(points)
        moment1 = 0.9 * moment1 + 0.1 * gradient
        moment2 = 0.99 * moment2 + 0.01 * gradient**2
        weights -= (
            0.1
            * moment1
            / (1 - 0.9**step)
            / (np.sqrt(moment2 / (1 - 0.99**step)) + 1e-8)
        )
    return weights.astype(np.float64)


def _count_matrix(
    rows: np.ndarray, columns: np.ndarray, n_rows: int, n_columns: int
) -> np.ndarray:
    counts = np.zeros((n_rows, n_columns), np.float32)
    np.add.at(counts, (rows, columns), 1)
    return counts


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise each row, scaling first so squaring cannot overflow. Zero vectors stay zero."""
    max_abs = np.abs(vectors).max(axis=1, keepdims=True)
    scaled = vectors / np.where(max_abs > 0, max_abs, 1)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1)
