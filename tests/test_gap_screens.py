"""Tests for the Manhattan and Chebyshev distance prefilters."""

import numpy as np
import pytest

from reelkin.functions.distances import (
    make_chebyshev_prefilter,
    make_manhattan_prefilter,
)

SCREENS = [(make_manhattan_prefilter, 1), (make_chebyshev_prefilter, np.inf)]


def run_screen(screen_for, order, matrix):
    """Query with the first 40 rows and return two masks: the exact 3 nearest neighbours and the prefilter's candidates."""
    queries, items = matrix[:40], matrix[20:]
    distances = np.array(
        [np.linalg.norm(items - query, order, axis=1) for query in queries]
    )
    bounds = np.sort(distances)[:, 2]
    return distances <= bounds[:, None], screen_for(items)(queries, bounds)


@pytest.mark.parametrize("screen_for, order", SCREENS)
def test_prefilter_prunes_nearly_all_high_dimensional_pairs(screen_for, order):
    neighbour_mask, candidate_mask = run_screen(
        screen_for, order, np.random.default_rng(0).normal(size=(1021, 64))
    )
    assert candidate_mask[neighbour_mask].all() and candidate_mask.mean() < 0.02


@pytest.mark.parametrize("screen_for, order", SCREENS)
@pytest.mark.parametrize("width", [1, 13, 1100])
def test_prefilter_has_no_false_negatives_on_edge_case_vectors(
    screen_for, order, width
):
    noise = np.random.default_rng(1).normal(size=(203, width))
    for matrix in (
        1e9 + noise * 1e-3,
        np.rint(noise),
        noise**9,
        np.sign(noise[:, :1]) + noise * 1e-4,
        noise * 0,
    ):
        neighbour_mask, candidate_mask = run_screen(screen_for, order, matrix)
        assert candidate_mask[neighbour_mask].all()
        assert screen_for(matrix)(matrix[:3] + 1, np.full(3, np.inf)).all()
