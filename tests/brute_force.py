"""Brute-force reference implementations of the numeric operators, written directly from their definitions."""

from fractions import Fraction

import numpy as np


def build_flag_matrix(flag_sets, normalize=True):
    names = sorted({name for flags in flag_sets for name in flags})
    matrix = np.array([[name in flags for name in names] for flags in flag_sets], float)
    return l2_normalize(matrix) if normalize else matrix


def l2_normalize(matrix):
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms == 0, 1, norms)


def squared_distances(left, right):
    return np.array([np.square(right - row).sum(axis=1) for row in left])


def set_distance(metric, left, right, n_features):
    """Return an exact sort key that ranks candidates as the metric does, or ``None`` if the metric is undefined."""
    a = len(left)
    b = len(right)
    overlap = len(set(left) & set(right))
    mismatches = a + b - 2 * overlap
    covariance = n_features * overlap - a * b
    variance_product = a * (n_features - a) * b * (n_features - b)
    return {
        "cosine": -Fraction(overlap**2, a * b or 1),
        "euclidean": mismatches,
        "hamming": mismatches,
        "chebyshev": min(mismatches, 1),
        "jaccard": Fraction(mismatches, overlap + mismatches or 1),
        "dice": Fraction(mismatches, a + b or 1),
        "correlation": (
            -Fraction(covariance * abs(covariance), variance_product)
            if variance_product
            else None
        ),
    }[metric]


def nearest_sets(query, candidates, k, metric="cosine", n_features=0):
    distances = (
        (set_distance(metric, query, flags, n_features), key)
        for key, flags in candidates.items()
    )
    return [
        key for _, key in sorted(pair for pair in distances if pair[0] is not None)[:k]
    ]


def ward_merges(matrix):
    """Return the Ward merges in order as ``(source row, target row, size, cost)``. Ties go to the lowest indices."""
    sums = matrix.astype(np.longdouble)
    sizes = np.ones(len(matrix))
    merges = []
    costs = np.where(
        np.triu(np.ones((len(matrix),) * 2), 1),
        squared_distances(sums, sums) / 2,
        np.inf,
    )
    for _ in range(len(matrix) - 1):
        target, source = divmod(
            int(np.argmax(costs <= costs.min() * (1 + 1e-13) + 1e-28)), len(matrix)
        )
        sums[target] += sums[source]
        sizes[target] += sizes[source]
        merges.append(
            (source, target, int(sizes[target]), float(costs[target, source]))
        )
        costs[source, :] = costs[:, source] = np.inf
        means = sums / sizes[:, None]
        new_costs = (
            sizes
            * sizes[target]
            / (sizes + sizes[target])
            * np.square(means - means[target]).sum(axis=1)
        )
        for cost_slice in (costs[target, :], costs[:, target]):
            cost_slice[np.isfinite(cost_slice)] = new_costs[np.isfinite(cost_slice)]
    return merges


def ward_labels(matrix, k):
    labels = np.arange(len(matrix))
    for source, target, _, _ in ward_merges(matrix)[: len(matrix) - k]:
        labels[labels == source] = target
    return np.unique(labels, return_inverse=True)[1]


def silhouettes(matrix, labels):
    labels, scores = np.asarray(labels), []
    for distances, label in zip(np.sqrt(squared_distances(matrix, matrix)), labels):
        a = distances[labels == label].sum() / max((labels == label).sum() - 1, 1)
        b = min(
            distances[labels == other_label].mean()
            for other_label in set(labels) - {label}
        )
        scores.append(
            (b - a) / max(a, b)
            if (labels == label).sum() > 1 and max(a, b) > 0
            else 0.0
        )
    return np.array(scores)


def cluster_means(matrix, labels):
    return np.array(
        [matrix[labels == label].mean(axis=0) for label in np.unique(labels)]
    )


def inertia(matrix, labels):
    return np.square(
        matrix
        - cluster_means(matrix, labels)[np.unique(labels, return_inverse=True)[1]]
    ).sum()


def nearest_centroid_agreement(matrix, labels):
    sq_distances = squared_distances(matrix, cluster_means(matrix, labels))
    assigned_sq_distances = sq_distances[
        np.arange(len(matrix)), np.unique(labels, return_inverse=True)[1]
    ]
    return (assigned_sq_distances <= sq_distances.min(axis=1) + 1e-12).mean()


def run_lloyd(matrix, centroids):
    """Run Lloyd's algorithm to convergence and return the labels and centroids."""
    centroids, labels = centroids.copy(), None
    while True:
        sq_distances = squared_distances(centroids, matrix).T
        previous_labels = labels
        labels = (
            sq_distances <= sq_distances.min(axis=1, keepdims=True) + 1e-12
        ).argmax(axis=1)
        centroids[np.unique(labels)] = cluster_means(matrix, labels)
        if np.array_equal(labels, previous_labels):
            return labels, centroids


def median_kmeans_inertia(matrix, k, n_runs=9):
    """Return the median inertia of converged k-means++ runs."""
    inertias = []
    for rng in map(np.random.default_rng, range(n_runs)):
        centroids = matrix[[rng.integers(len(matrix))]]
        while len(centroids) < k:
            sq_distances = squared_distances(centroids, matrix).min(axis=0)
            centroids = np.vstack(
                [
                    centroids,
                    matrix[
                        rng.choice(len(matrix), p=sq_distances / sq_distances.sum())
                    ],
                ]
            )
        inertias.append(inertia(matrix, run_lloyd(matrix, centroids)[0]))
    return np.median(inertias)


def adjusted_rand_index(labels_a, labels_b):
    a, b = (
        np.equal.outer(labels, labels)[np.triu_indices(len(labels), 1)]
        for labels in (labels_a, labels_b)
    )
    expected = a.sum() * b.sum() / len(a)
    return ((a & b).sum() - expected) / ((a.sum() + b.sum()) / 2 - expected)


def connected_components(edges):
    component_ids = {node: node for edge in edges for node in edge}
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids
