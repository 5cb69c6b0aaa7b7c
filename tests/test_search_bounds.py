"""Test that a large exact search passes known distance bounds to its tiles."""

import numpy as np
import pytest

from reelkin.functions.vector_metrics import VECTOR_METRICS, VectorIndex
from reelkin.operators import exact
from reelkin.operators.neighbors import find_neighbors
from reelkin.operators.search import Search
from tests.builders import make_dense_df


@pytest.mark.parametrize("metric, power", [("euclidean", 1), ("sqeuclidean", 2)])
def test_tile_returns_only_hits_within_distance_bounds(metric, power):
    matrix = np.random.default_rng(0).integers(0, 2, (3000, 14)).astype(float)
    distances = np.linalg.norm(matrix[:50, None] - matrix, axis=2) ** power
    hits = VectorIndex(VECTOR_METRICS[metric], matrix, np.zeros(3000)).closest(
        matrix[:50], 30, -1, np.ones(50)
    )
    assert sorted(zip(hits.probes, hits.items)) == list(
        zip(*np.nonzero(distances <= 1))
    )


def test_fitted_metric_scan_uses_bounds_from_same_cell_neighbors(spark, monkeypatch):
    bounds, original_scan = [], Search.scan

    def scan_spy(search, probes, n_probes):
        bounds.extend(row.bound for row in probes.collect())
        return original_scan(search, probes, n_probes)

    monkeypatch.setattr(Search, "scan", scan_spy)
    monkeypatch.setattr(exact, "MAX_SCANNED_PAIRS", 0)
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(500, 8)) @ rng.normal(size=(8, 8))
    table = make_dense_df(spark, matrix)
    diffs = matrix[:, None] - matrix
    actual = (
        find_neighbors(table.rows, table, 4, ["mahalanobis"])
        .select("vec_id", "rank", "neighbor_id")
        .collect()
    )
    squared_distances = (diffs @ np.linalg.inv(np.cov(matrix.T)) * diffs).sum(axis=2)
    assert [row.neighbor_id for row in sorted(actual)] == np.argsort(squared_distances)[
        :, 1:5
    ].ravel().tolist()
    assert np.isfinite(bounds).sum() > 450
