"""Euclidean k-means over the distinct vectors of a table, each weighted by its row count.

Unlike MLlib's implementation, the fit does not depend on row order or partitioning, and can start from given centres.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.functions.distances import make_squared_distance_fn
from reelkin.functions.spaces import VectorSpace
from reelkin.operators.centres import (
    MAX_DIRECT_COLLECT_TASKS,
    MAX_DIRECT_COLLECT_VALUES,
    TIE_MARGIN,
    Centres,
    distributed_sum_by_key,
    find_nearest_points,
    sum_by_key,
)
from reelkin.operators.ranking import take_ordered
from reelkin.operators.vectors import Groups, VectorTable

MAX_ITERATIONS = 300

# A fit has converged when another iteration would reassign at most this fraction of the rows.
TOLERANCE = 0.002

# Initial centres are the best of several trials on a sample, which reduces the number of passes over the full table.
INIT_SAMPLE_SIZE = 8192
INIT_TRIALS = 3
_INIT_ITERATIONS = 30
_INIT_CANDIDATES = 4


@dataclass(frozen=True, eq=False)
class IterationResult:
    """The result of assigning every row to its nearest centre."""

    means: Centres
    weights: np.ndarray
    moved: float
    inertia: float


@dataclass(frozen=True)
class Points:
    """The distinct vectors of a table with their weights, materialized for repeated passes."""

    groups: Groups
    space: VectorSpace

    @classmethod
    def of(cls, vectors: VectorTable) -> "Points":
        return cls(Groups.of(vectors.rows, ["vector"]).on_all_cores(), vectors.space)

    def sample(
        self, min_size: int, target_size: int, seed: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a representative sample of vectors and their weights.

        The requested size is ``target_size``, capped at one block but never below ``min_size``.
        """
        sampled = priority_sample(
            self.groups.table,
            max(min_size, min(target_size, self.space.block_rows)),
            seed,
        )
        return self.space.matrix(sampled["vector"]), sampled["weight"].to_numpy()

    def step(
        self, centres: Centres, previous_centres: Centres | None = None
    ) -> IterationResult:
        """Run one Lloyd iteration. An empty cluster keeps its centre.

        ``moved`` counts the rows whose assignment differs from that under ``previous_centres``.
        """

        def compute_weighted_stats(
            batch: pa.RecordBatch, vectors: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            labels, sq_distances = find_nearest_points(vectors, centres.points)
            ones = np.ones(len(vectors))
            reassigned = (
                labels != find_nearest_points(vectors, previous_centres.points)[0]
                if previous_centres
                else ones
            )
            return (
                labels,
                np.column_stack([ones, reassigned, sq_distances, vectors])
                * batch["weight"].to_numpy()[:, None],
            )

        is_small = (
            centres.points.size <= MAX_DIRECT_COLLECT_VALUES
            and self.groups.count <= MAX_DIRECT_COLLECT_TASKS * self.space.block_rows
        )
        cluster_ids, totals = distributed_sum_by_key(
            self.groups.table,
            self.space,
            compute_weighted_stats,
            3 + self.space.width,
            is_small,
        )
        weights = np.zeros(len(centres.points))
        means = centres.points.copy()
        weights[cluster_ids], means[cluster_ids] = (
            totals[:, 0],
            totals[:, 3:] / totals[:, :1],
        )
        inertia = totals[:, 2].sum() - weights @ np.square(means - centres.points).sum(
            axis=1
        )
        return IterationResult(
            replace(centres, points=means),
            weights,
            totals[:, 1].sum(),
            max(float(inertia), 0.0),
        )

    def farthest(self, centres: Centres, n: int) -> np.ndarray:
        """Return the ``n`` vectors farthest from their nearest centre."""
        outliers_df = (
            centres.assign(self.groups.table)
            .orderBy(F.desc("distance"), "vector")
            .limit(n)
        )
        return self.space.matrix(outliers_df.toArrow()["vector"])

    def starting_centres(self, k: int, seed: int) -> Centres:
        """Return ``k`` distinct initial centres, or one per distinct vector if there are fewer.

        If scaling turns sampled vectors into duplicates, outliers are used for the remaining centres.
        """
        initial_points = initialize_centres(
            *self.sample(k, INIT_SAMPLE_SIZE, seed), k, seed
        )
        while len(initial_points) < min(k, self.groups.count):
            n_centres = len(initial_points)
            for outlier in self.farthest(
                Centres(np.arange(n_centres), initial_points, self.space), k - n_centres
            ):
                if (
                    find_nearest_points(outlier[None], initial_points)[1][0]
                    > 2 * TIE_MARGIN
                ):
                    initial_points = np.vstack([initial_points, outlier])
            if len(initial_points) == n_centres:
                break
        return Centres(np.arange(len(initial_points)), initial_points, self.space)


@dataclass(frozen=True)
class KMeansFit:
    """A fitted k-means model.

    Use ``centres.assign`` to get labels. ``inertia`` is the sum of squared distances from rows to their cluster mean.
    """

    centres: Centres
    inertia: float


def fit_kmeans(points: Points, k: int, seed: int) -> KMeansFit:
    """Fit clusters 0 to ``k - 1``, or one per distinct vector if there are fewer. Requires at least ``k`` rows."""
    if not 1 <= k <= points.groups.total_weight:
        raise ValueError(
            f"cannot make {k} clusters of {points.groups.total_weight} rows"
        )
    centres = points.starting_centres(k, seed)
    result = points.step(centres)
    for _ in range(MAX_ITERATIONS - 1):
        next_centres = result.means
        empty_clusters = np.flatnonzero(result.weights == 0)
        if len(empty_clusters):
            next_centres.points[empty_clusters] = points.farthest(
                next_centres, len(empty_clusters)
            )
        next_result = points.step(next_centres, centres)
        if (
            not len(empty_clusters)
            and next_result.moved <= TOLERANCE * points.groups.total_weight
        ):
            break
        centres, result = next_centres, next_result
    return KMeansFit(centres, result.inertia)


def refine_centres(points: Points, centres: Centres) -> tuple[Centres, Centres]:
    """Iterate from the given centres until no row is reassigned.

    Returns the centres used for the final assignment and the resulting cluster means.
    """
    result = points.step(centres)
    for _ in range(MAX_ITERATIONS - 1):
        centres, result = result.means, points.step(result.means, centres)
        if not result.moved:
            break
    return centres, result.means


def priority_sample(weighted_vectors: DataFrame, n: int, seed: int) -> pa.Table:
    """Sample at most ``n`` distinct vectors, adjusting ``weight`` so that weighted sums are unbiased.

    Vectors weighted above the priority threshold are always sampled and keep their weight. Other sampled vectors
    have their weight raised to the threshold to account for those left out.
    """
    uniform_sql = f"(shiftrightunsigned(xxhash64({seed}, vector), 11) + 1) / pow(2, 53)"
    prioritized_df = weighted_vectors.selectExpr(
        "*", f"weight / ({uniform_sql}) AS priority"
    )
    sampled = take_ordered(
        prioritized_df, [F.desc("priority"), "vector"], n + 1
    ).toArrow()
    threshold = sampled["priority"][n].as_py() if sampled.num_rows > n else 0.0
    weights = pa.array(np.maximum(sampled["weight"].to_numpy(), threshold))
    return sampled.drop_columns(["weight", "priority"]).append_column(
        "weight", weights
    )[:n]


def initialize_centres(
    sample: np.ndarray,
    weights: np.ndarray,
    k: int,
    seed: int,
    trials: int = INIT_TRIALS,
) -> np.ndarray:
    """Return up to ``k`` distinct centres for a weighted sample, from the best of several k-means++ runs."""
    rng = np.random.default_rng(seed % 2**64)
    fits = [
        _run_local_kmeans(sample, weights, _kmeans_plus_plus(sample, weights, k, rng))
        for _ in range(trials)
    ]
    return min(fits, key=lambda fit: fit[0])[1]


def _kmeans_plus_plus(
    sample: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    sq_distance_fn = make_squared_distance_fn(sample)
    centre_indices = [rng.choice(len(sample), p=weights / weights.sum())]
    sq_distances = sq_distance_fn(sample[centre_indices])[0]
    while (
        len(centre_indices) < k
        and (
            sampling_weights := weights * sq_distances * (sq_distances > 2 * TIE_MARGIN)
        ).any()
    ):
        candidates = rng.choice(
            len(sample), _INIT_CANDIDATES, p=sampling_weights / sampling_weights.sum()
        )
        candidate_sq_distances = np.minimum(
            sq_distance_fn(sample[candidates]), sq_distances
        )
        best = (candidate_sq_distances @ weights).argmin()
        centre_indices.append(candidates[best])
        sq_distances = candidate_sq_distances[best]
    return sample[centre_indices]


def _run_local_kmeans(
    sample: np.ndarray, weights: np.ndarray, centres: np.ndarray
) -> tuple[float, np.ndarray]:
    weighted_sample = np.column_stack([weights, sample * weights[:, None]])
    previous_labels = np.full(len(sample), -1)
    for _ in range(_INIT_ITERATIONS):
        labels, sq_distances = find_nearest_points(sample, centres)
        if weights[labels != previous_labels].sum() <= TOLERANCE * weights.sum():
            break
        cluster_ids, totals = sum_by_key(labels, weighted_sample)
        centres[cluster_ids], previous_labels = totals[:, 1:] / totals[:, :1], labels
    return weights @ sq_distances, centres
