"""Cluster centres: distributed per-cluster vector sums, and distances from rows to the centres."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.functions.distances import make_squared_distance_fn
from reelkin.functions.hits import spans
from reelkin.functions.spaces import (
    DenseSpace,
    FlagSpace,
    VectorSpace,
    split_into_lists,
)
from reelkin.operators.vectors import VectorTable

# Squared distances within this tolerance of the minimum count as ties, which go to the lowest cluster id.
TIE_MARGIN = 1e-12

# Limits on tasks, and on values per task, for collecting partial sums directly to the driver without a shuffle.
MAX_DIRECT_COLLECT_TASKS = 32
MAX_DIRECT_COLLECT_VALUES = 1 << 15

_TILE_CELLS = 1 << 17
_SMALL_KEY_COUNT = 32

# Maps a block of rows and its vectors to keys, each with one row of values to add to that key's sum.
ContributionFn = Callable[[pa.RecordBatch, np.ndarray], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True, eq=False)
class Centres:
    """One centre in ``space`` per cluster, in ascending order of cluster id."""

    clusters: np.ndarray
    points: np.ndarray
    space: VectorSpace

    @classmethod
    def means_of(cls, labelled: VectorTable) -> "Centres":
        """Compute the unweighted mean vector of each cluster, ignoring rows whose ``cluster`` is null."""
        clusters, totals = distributed_sum_by_key(
            labelled.rows.where("cluster IS NOT NULL").select("vector", "cluster"),
            labelled.space,
            lambda batch, vectors: (
                batch["cluster"].to_numpy(),
                np.column_stack([vectors, np.ones(len(vectors))]),
            ),
            labelled.space.width + 1,
        )
        return cls(clusters, totals[:, :-1] / totals[:, -1:], labelled.space)

    def assign(self, df: DataFrame, vector_column: str = "vector") -> DataFrame:
        """Add the nearest ``cluster`` and the Euclidean ``distance`` to it; both are null if there are no centres."""
        if not len(self.clusters):
            return df.withColumns(
                {
                    "cluster": F.lit(None).cast("int"),
                    "distance": F.lit(None).cast("double"),
                }
            )

        @F.arrow_udf("cluster int, distance double")
        def find_nearest_centre(vectors: pa.Array) -> pa.Array:
            clusters = np.empty(len(vectors), np.int32)
            sq_dists = np.empty(len(vectors))
            for span, matrix in self.space.blocks(vectors):
                nearest_indices, sq_dists[span] = find_nearest_points(
                    matrix, self.points
                )
                clusters[span] = self.clusters[nearest_indices]
            return pa.StructArray.from_arrays(
                [clusters, np.sqrt(sq_dists)], ["cluster", "distance"]
            )

        assignment = find_nearest_centre(vector_column)
        return df.withColumns(
            {"cluster": assignment["cluster"], "distance": assignment["distance"]}
        )

    def measure(self, labelled_df: DataFrame) -> DataFrame:
        """Add each row's Euclidean ``distance`` to the centre of its own ``cluster``."""

        @F.arrow_udf("double")
        def distance_to_centre(vectors: pa.Array, clusters: pa.Array) -> pa.Array:
            distances = np.empty(len(vectors))
            centre_indices = np.searchsorted(self.clusters, clusters.to_numpy())
            for span, matrix in self.space.blocks(vectors):
                distances[span] = np.linalg.norm(
                    matrix - self.points[centre_indices[span]], axis=1
                )
            return pa.array(distances)

        return labelled_df.withColumn(
            "distance", distance_to_centre("vector", "cluster")
        )

    def to_document(self) -> dict:
        """Return the centres and their feature names as a JSON-serializable dict."""
        return {
            "feature_names": (
                self.space.names if isinstance(self.space, FlagSpace) else None
            ),
            "width": self.space.width,
            "unit_length": self.space.unit,
            "clusters": self.clusters.tolist(),
            "points": self.points.tolist(),
        }

    @classmethod
    def from_document(cls, document: dict) -> "Centres":
        feature_names = document["feature_names"]
        clusters = np.array(document["clusters"], np.int64)
        space = (
            DenseSpace(document["width"])
            if feature_names is None
            else FlagSpace(tuple(feature_names))
        )
        points = np.array(document["points"], np.float64).reshape(
            len(clusters), space.width
        )
        return cls(clusters, points, space.scaled(document["unit_length"]))


def find_nearest_points(
    vectors: np.ndarray, points: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each vector's nearest point and the squared distance to it. Ties go to the lowest index."""
    sq_dist_fn = make_squared_distance_fn(points)
    nearest_indices = np.empty(len(vectors), np.int64)
    sq_dists = np.empty(len(vectors))
    for span in spans(len(vectors), max(_TILE_CELLS // len(points), 1)):
        sq_dist_matrix = sq_dist_fn(vectors[span])
        nearest_indices[span] = (
            sq_dist_matrix <= sq_dist_matrix.min(axis=1, keepdims=True) + TIE_MARGIN
        ).argmax(axis=1)
        sq_dists[span] = sq_dist_matrix[
            np.arange(len(sq_dist_matrix)), nearest_indices[span]
        ]
    return nearest_indices, sq_dists


def sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys in ascending order and the sum of the rows of ``values`` for each key."""
    unique_keys, key_indices = np.unique(keys, return_inverse=True)
    if len(unique_keys) <= _SMALL_KEY_COUNT:
        return (
            unique_keys,
            (key_indices == np.arange(len(unique_keys))[:, None]).astype(np.float64)
            @ values,
        )
    flat_indices = key_indices[:, None] * values.shape[1] + np.arange(values.shape[1])
    sums = np.bincount(
        flat_indices.ravel(), values.ravel(), len(unique_keys) * values.shape[1]
    )
    return unique_keys, sums.reshape(len(unique_keys), values.shape[1])


def distributed_sum_by_key(
    df: DataFrame,
    space: VectorSpace,
    contribution_fn: ContributionFn,
    width: int,
    skip_shuffle: bool = False,
) -> tuple[np.ndarray, np.ndarray]:
    """Sum rows of ``width`` values by integer key. Each task emits one partial sum per key, merged after a shuffle.

    Set ``skip_shuffle`` when there are few keys, and few enough rows for ``MAX_DIRECT_COLLECT_TASKS`` tasks.
    """
    totals_space = DenseSpace(width)
    schema = "key bigint, totals array<double>"

    def sum_chunks(
        chunks: Iterable[tuple[np.ndarray, np.ndarray]],
    ) -> Iterator[pa.RecordBatch]:
        keys = np.empty(0, np.int64)
        totals = np.empty((0, width))
        for chunk_keys, chunk_totals in starmap(sum_by_key, chunks):
            keys, totals = sum_by_key(
                np.concatenate([keys, chunk_keys]), np.vstack([totals, chunk_totals])
            )
        yield pa.record_batch(
            {
                "key": keys,
                "totals": split_into_lists(
                    pa.array(totals.ravel()), np.full(len(keys), width)
                ),
            }
        )

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (
            (batch[span], vectors)
            for batch in batches
            for span, vectors in space.blocks(batch["vector"])
        )
        return sum_chunks(starmap(contribution_fn, blocks))

    def unpack(totals: pa.RecordBatch | pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return totals["key"].to_numpy(), totals_space.matrix(totals["totals"])

    if skip_shuffle:
        return sum_by_key(
            *unpack(
                df.coalesce(MAX_DIRECT_COLLECT_TASKS)
                .mapInArrow(sum_partition, schema)
                .toArrow()
            )
        )
    partial_sums = df.mapInArrow(sum_partition, schema).repartition("key")
    return sum_by_key(
        *unpack(
            partial_sums.mapInArrow(
                lambda batches: sum_chunks(map(unpack, batches)), schema
            ).toArrow()
        )
    )
