"""Set similarity scores computed from intersection size ``shared``, set sizes ``a`` and ``b``, and dimension ``width``.

Higher scores mean more similar sets: cosine is a similarity, and every other score is a negated distance. Formulas
accept doubles as either Spark columns or NumPy arrays. Each performs a single division of integer values before taking
any root, so mathematically equal scores produce identical doubles and ties can be broken by id.

Search relies on monotonicity: scores are non-decreasing in ``shared`` and non-increasing in ``b``.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

Counts = Column | np.ndarray


@dataclass(frozen=True)
class SetMetric:
    """A set similarity metric. ``score(shared, a, b, width)`` returns null or NaN where the metric is undefined."""

    score: Callable[[Counts, Counts, Counts, int], Counts]

    def between(self, left: Column | str, right: Column | str, width: int) -> Column:
        """Compute the score between two flag array columns."""
        shared, a, b = (
            F.size(flags).cast("double")
            for flags in (F.array_intersect(left, right), left, right)
        )
        return self.score(shared, a, b, width)


def _signed_sqrt(value: Counts) -> Counts:
    """Return the square root of the absolute value, preserving the sign."""
    if isinstance(value, Column):
        return F.signum(value) * F.sqrt(F.abs(value))
    return np.sign(value) * np.sqrt(np.abs(value))


def _safe_divide(
    numerator: Counts, denominator: Counts, undefined: float | None = 0.0
) -> Counts:
    if isinstance(numerator, Column):
        return F.coalesce(F.try_divide(numerator, denominator), F.lit(undefined))
    return np.where(
        denominator == 0,
        np.nan if undefined is None else undefined,
        numerator / np.where(denominator == 0, 1, denominator),
    )


def _cosine(shared: Counts, a: Counts, b: Counts, width: int) -> Counts:
    return _signed_sqrt(_safe_divide(shared * shared, a * b))


def _manhattan(shared: Counts, a: Counts, b: Counts, width: int) -> Counts:
    return 2 * shared - a - b


def _euclidean(shared: Counts, a: Counts, b: Counts, width: int) -> Counts:
    return _signed_sqrt(2 * shared - a - b)


def _chebyshev(shared: Counts, a: Counts, b: Counts, width: int) -> Counts:
    return _safe_divide(2 * shared - a - b, a + b - 2 * shared)


def _hamming(shared: Counts, a: Counts, b: Counts, width: int) -> Counts:
    return (2 * shared - a - b) / max(width, 1)


def _jaccard(shared: Counts, a: Counts, b: Counts, width: int) -> Counts:
    return _safe_divide(2 * shared - a - b, a + b - shared)


def _dice(shared: Counts, a: Counts, b: Counts, width: int) -> Counts:
    return _safe_divide(2 * shared - a - b, a + b)


def _correlation(shared: Counts, a: Counts, b: Counts, width: int) -> Counts:
    covariance = width * shared - a * b
    magnitude = (
        F.abs(covariance) if isinstance(covariance, Column) else np.abs(covariance)
    )
    return (
        _signed_sqrt(
            _safe_divide(
                covariance * magnitude,
                a * (width - a) * b * (width - b),
                undefined=None,
            )
        )
        - 1
    )


COSINE = SetMetric(_cosine)

# Several standard distances are equivalent on binary vectors.
SET_METRICS = {
    "cosine": COSINE,
    **dict.fromkeys(["euclidean", "l2", "minkowski"], SetMetric(_euclidean)),
    **dict.fromkeys(
        ["manhattan", "l1", "cityblock", "sqeuclidean", "canberra"],
        SetMetric(_manhattan),
    ),
    "chebyshev": SetMetric(_chebyshev),
    "hamming": SetMetric(_hamming),
    "jaccard": SetMetric(_jaccard),
    **dict.fromkeys(["dice", "braycurtis"], SetMetric(_dice)),
    "correlation": SetMetric(_correlation),
}
