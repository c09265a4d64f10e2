"""Brute-force reference implementations for validating the distributed algorithms."""

from __future__ import annotations

from collections import Counter

import numpy as np


def pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    squared_distances = (
        (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1) - 2 * left @ right.T
    )
    return np.sqrt(squared_distances.clip(0))


def standardise(values: np.ndarray) -> np.ndarray:
    return (values - values.mean(axis=0)) / np.where(
        np.ptp(values, axis=0) > 0, values.std(axis=0), np.inf
    )


def cluster_centroids(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )


def inertia(points: np.ndarray, labels: np.ndarray) -> float:
    return (
        (
            points
            - cluster_centroids(points, labels)[
                np.unique(labels, return_inverse=True)[1]
            ]
        )
        ** 2
    ).sum()


def best_kmeans_inertia(points: np.ndarray, k: int, num_runs: int = 20) -> float:
    rng, inertias = np.random.default_rng(k), []
    for _ in range(num_runs):
        labels = pairwise_distances(
            points, rng.choice(points, k, replace=False)
        ).argmin(axis=1)
        previous_labels = None
        while not np.array_equal(labels, previous_labels):
            labels, previous_labels = (
                pairwise_distances(points, cluster_centroids(points, labels)).argmin(
                    axis=1
                ),
                labels,
            )
        inertias.append(inertia(points, labels))
    return min(inertias)


def silhouette(points: np.ndarray, labels: np.ndarray) -> float:
    cluster_idx = np.unique(labels, return_inverse=True)[1]
    membership = np.eye(cluster_idx.max() + 1)[cluster_idx]
    row_idx = np.arange(len(points))
    distance_sums = np.vstack(
        [
            pairwise_distances(chunk, points) @ membership
            for chunk in np.array_split(points, 1 + len(points) // 500)
        ]
    )
    cluster_sizes = membership.sum(axis=0)
    intra_dist = distance_sums[row_idx, cluster_idx] / (
        cluster_sizes[cluster_idx] - 1
    ).clip(1)
    mean_distances = distance_sums / cluster_sizes
    mean_distances[row_idx, cluster_idx] = np.inf
    inter_dist = mean_distances.min(axis=1)
    return np.where(
        cluster_sizes[cluster_idx] > 1,
        (inter_dist - intra_dist) / np.maximum(inter_dist, intra_dist).clip(1e-12),
        0,
    ).mean()


def davies_bouldin(points: np.ndarray, labels: np.ndarray) -> float:
    centroids = dict(zip(np.unique(labels), cluster_centroids(points, labels)))
    dispersions = {
        label: np.linalg.norm(points[labels == label] - centroids[label], axis=1).mean()
        for label in centroids
    }

    def similarity(i, j) -> float:
        return (dispersions[i] + dispersions[j]) / np.linalg.norm(
            centroids[i] - centroids[j]
        )

    return np.mean(
        [max(similarity(i, j) for j in centroids if j != i) for i in centroids]
    )


def adjusted_rand_index(left: np.ndarray, right: np.ndarray) -> float:
    def count_pairs(labels) -> float:
        return sum(count * (count - 1) / 2 for count in Counter(labels).values())

    expected = count_pairs(left) * count_pairs(right) / count_pairs([0] * len(left))
    return (count_pairs(zip(left, right)) - expected) / (
        (count_pairs(left) + count_pairs(right)) / 2 - expected
    )


def components(num_nodes: int, edges) -> list[int]:
    """Label each node from 0 to num_nodes - 1 with the smallest node ID in its connected component."""
    parent = list(range(num_nodes))

    def find(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for src, dst in edges:
        min_root, max_root = sorted((find(src), find(dst)))
        parent[max_root] = parent[src] = parent[dst] = min_root
    return [find(node) for node in range(num_nodes)]


def dbscan(points: np.ndarray, radius: float, min_points: int) -> np.ndarray:
    """Return cluster labels, with -1 for noise. Border points take the label of their nearest core point."""
    distances = pairwise_distances(points, points)
    is_neighbour = distances <= radius
    is_core = is_neighbour.sum(axis=1) >= min_points
    labels = np.full(len(points), -1)
    for seed_idx in np.flatnonzero(is_core):
        frontier = [seed_idx] if labels[seed_idx] < 0 else []
        while len(frontier):
            labels[frontier] = seed_idx
            frontier = np.flatnonzero(
                is_neighbour[frontier].any(axis=0) & is_core & (labels < 0)
            )
    for border_idx in np.flatnonzero(~is_core & (is_neighbour & is_core).any(axis=1)):
        labels[border_idx] = labels[
            np.where(is_core, distances[border_idx], np.inf).argmin()
        ]
    return labels


def is_same_partition(left, right) -> bool:
    return len(set(zip(left, right))) == len(set(left)) == len(set(right))


def macro_f1(y_true: np.ndarray, y_pred: np.ndarray) -> float:
    masks = [(y_true == label, y_pred == label) for label in set(y_true) | set(y_pred)]
    return np.mean(
        [
            2 * (actual & predicted).sum() / (actual.sum() + predicted.sum())
            for actual, predicted in masks
        ]
    )
