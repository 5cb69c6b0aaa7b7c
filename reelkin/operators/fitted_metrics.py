"""Distance metrics fitted to the covariance of the data: standardised Euclidean and Mahalanobis."""

import numpy as np
import pyarrow as pa

from reelkin.functions.vector_metrics import EUCLIDEAN, VectorMetric
from reelkin.operators.centres import distributed_sum_by_key
from reelkin.operators.vectors import VectorTable

FITTED_METRICS = ("seuclidean", "mahalanobis")

# Directions with less than this fraction of the largest variance are treated as constant and ignored.
_VARIANCE_TOLERANCE = 1e-10


def compute_covariance(vectors: VectorTable) -> np.ndarray:
    """Compute the sample covariance matrix in a single pass, with partial aggregation in each task."""
    width = vectors.space.width

    def compute_partial_moments(
        _: pa.RecordBatch, matrix: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        augmented = np.column_stack([matrix, np.ones(len(matrix))])
        return np.arange(width + 1), augmented.T @ augmented

    moments = np.zeros((width + 1, width + 1))
    row_indices, totals = distributed_sum_by_key(
        vectors.rows.select("vector"), vectors.space, compute_partial_moments, width + 1
    )
    moments[row_indices] = totals
    sums, n = moments[-1, :-1], moments[-1, -1]
    return (moments[:-1, :-1] - np.outer(sums, sums) / max(n, 1)) / max(n - 1, 1)


def fit_metrics(vectors: VectorTable) -> dict[str, VectorMetric]:
    """Fit the ``seuclidean`` and ``mahalanobis`` metrics.

    ``seuclidean`` scales each coordinate to unit variance; ``mahalanobis`` also decorrelates the coordinates.
    The flags of a one-hot block always sum to 1, so their covariance is singular; its pseudo-inverse is used.
    """
    covariance = compute_covariance(vectors)
    eigenvalues, eigenvectors = np.linalg.eigh(covariance)
    # Rotating back to the original axes (ZCA whitening) preserves distances and lets a search distinguish items by
    # individual coordinates.
    scale = _safe_inverse_sqrt(np.diag(covariance))
    whitening = (eigenvectors * _safe_inverse_sqrt(eigenvalues)) @ eigenvectors.T
    return {
        "seuclidean": EUCLIDEAN.after(lambda matrix: matrix * scale),
        "mahalanobis": EUCLIDEAN.after(lambda matrix: matrix @ whitening),
    }


def _safe_inverse_sqrt(variances: np.ndarray) -> np.ndarray:
    has_variance = variances > _VARIANCE_TOLERANCE * variances.max(initial=0)
    return has_variance / np.sqrt(np.where(has_variance, variances, 1))
