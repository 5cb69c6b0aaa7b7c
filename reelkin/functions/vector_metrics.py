"""Named distance metrics for numeric vectors, and nearest-neighbour search within a block of items."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
from pyspark.sql import Column

from reelkin.functions.boxes import BoundingBoxIndex
from reelkin.functions.distances import (
    TILE_COLUMNS,
    TILE_ROWS,
    DistanceFn,
    CandidateFilter,
    make_coordinate_distance_fn,
    abs_diff,
    make_abs_diff_filter,
    make_chebyshev_prefilter,
    probe_batch_size,
    make_squared_distance_fn,
    make_manhattan_prefilter,
)
from reelkin.functions.hits import Hits, TopKBuffer, spans, sparse_nonzero
from reelkin.functions.spaces import normalize_rows

# Distances that are equal when rounded to this many decimals are ties, broken by ascending id.
TIE_DECIMALS = 9


@dataclass(frozen=True)
class VectorMetric:
    """A distance metric: ``ruler`` builds an item block's distance function, optional ``sieve`` a faster candidate filter.

    ``radius(cost, width)``, if set, is an upper bound on the Euclidean distance between transformed vectors within that
    cost, which lets large searches prune distant items. If ``power`` is set, the cost is that distance to this power.
    """

    ruler: Callable[[np.ndarray], DistanceFn]
    sieve: Callable[[np.ndarray], CandidateFilter] | None = None
    radius: Callable[[Column, int], Column] | None = None
    transform: Callable[[np.ndarray], np.ndarray] = np.asarray
    power: int | None = None

    @classmethod
    def pairwise(
        cls, distance_fn: Callable[[np.ndarray, np.ndarray], np.ndarray]
    ) -> "VectorMetric":
        """Create a metric from a function that maps two matrices to an ``(n_probes, n_items)`` distance matrix.

        Pairs with a NaN distance are excluded from search results.
        """
        return cls(
            lambda items: lambda probes: np.asarray(
                distance_fn(probes, items), np.float64
            )
        )

    def after(self, transform: Callable[[np.ndarray], np.ndarray]) -> "VectorMetric":
        """Return a copy of this metric that applies ``transform`` to the vectors first."""
        return replace(self, transform=lambda matrix: self.transform(transform(matrix)))


class VectorIndex:
    """Index over a block of items, partitioned into bounding boxes for Euclidean metrics and into tiles otherwise.

    A probe's own box, or the first tile, provides the initial cost bound used to prune the remaining items.
    """

    def __init__(self, metric: VectorMetric, items: np.ndarray, owners: np.ndarray):
        self.metric = metric
        self.owners = owners
        self.items = metric.transform(items)
        self.boxes = (
            BoundingBoxIndex(self.items) if metric.power and len(items) else None
        )
        make_filter = metric.sieve or (
            lambda tile_items: _make_brute_force_filter(metric.ruler(tile_items))
        )
        tiles = () if self.boxes else spans(len(items), TILE_COLUMNS)
        self.sieves = [(tile.start, make_filter(self.items[tile])) for tile in tiles]

    def closest(
        self,
        probes: np.ndarray,
        need: int,
        owner: int,
        bounds: np.ndarray | float = np.inf,
    ) -> Hits:
        """Return each probe's ``need`` nearest items, excluding those of ``owner``. Ties are broken by item index.

        Items whose cost exceeds the probe's entry in ``bounds`` may be omitted.
        """
        probes, bounds, results = (
            self.metric.transform(probes),
            np.full(len(probes), bounds, float),
            [],
        )
        bounds[np.isinf(bounds)] = self._first_bounds(
            probes[np.isinf(bounds)], need, owner
        )
        for batch in spans(
            len(probes), probe_batch_size(need) if self.boxes else TILE_ROWS
        ):
            top_k = TopKBuffer(bounds[batch], need, round_costs)
            for hits in self._within(probes[batch], top_k.bounds):
                top_k.offer(hits.take(self.owners[hits.items] != owner))
            hits = top_k.hits()
            results.append(hits._replace(probes=hits.probes + batch.start))
        return Hits.joined(results)

    def _within(self, probes: np.ndarray, bounds: np.ndarray) -> Iterator[Hits]:
        tolerance = 2 * 10.0**-TIE_DECIMALS
        power = self.metric.power
        if self.boxes:
            for hits in self.boxes.within(
                probes, lambda rows: (bounds[rows] + tolerance) ** (2 / power)
            ):
                yield hits._replace(costs=hits.costs ** (power / 2))
        for offset, candidate_filter in self.sieves:
            hits = candidate_filter(probes, bounds + tolerance)
            yield hits._replace(items=hits.items + offset)

    def _first_bounds(self, probes: np.ndarray, need: int, owner: int) -> np.ndarray:
        bounds = np.full(len(probes), np.inf)
        if need > min(len(self.items), TILE_COLUMNS):
            return bounds
        first_tile_batches = (
            (batch, slice(TILE_COLUMNS)) for batch in spans(len(probes), TILE_ROWS)
        )
        for rows, candidates in (
            self.boxes.homes(probes, need) if self.boxes else first_tile_batches
        ):
            costs = self.metric.ruler(self.items[candidates])(probes[rows])
            costs[:, self.owners[candidates] == owner] = np.inf
            bounds[rows] = np.fmin(
                np.partition(costs, need - 1, axis=1)[:, need - 1], np.inf
            )
        return bounds


def round_costs(hits: Hits) -> np.ndarray:
    return np.round(hits.costs, TIE_DECIMALS)


def minkowski(p: float) -> VectorMetric:
    """Create a Minkowski distance metric of order ``p``."""
    return VectorMetric.pairwise(
        lambda x, y: make_coordinate_distance_fn(y, lambda a, b: abs_diff(a, b) ** p)(x)
        ** (1 / p)
    )


def _make_brute_force_filter(distance_fn: DistanceFn) -> CandidateFilter:
    def filter_candidates(probes: np.ndarray, bounds: np.ndarray) -> Hits:
        costs = distance_fn(probes)
        rows, columns = sparse_nonzero(costs <= bounds[:, None])
        return Hits(rows, columns, costs[rows, columns])

    return filter_candidates


def _make_euclidean_distance_fn(items: np.ndarray) -> DistanceFn:
    squared_distance_fn = make_squared_distance_fn(items)
    return lambda probes: np.sqrt(squared_distance_fn(probes))


def _make_boolean_metric(formula: Callable[..., np.ndarray]) -> VectorMetric:
    """Create a metric from the counts of coordinates non-zero in both vectors, probe only, item only, and neither."""

    def compute_distances(probes: np.ndarray, items: np.ndarray) -> np.ndarray:
        both = probes @ items.T
        probe_only = probes.sum(axis=1)[:, None] - both
        item_only = items.sum(axis=1) - both
        return formula(
            both, probe_only, item_only, probes.shape[1] - both - probe_only - item_only
        )

    return VectorMetric.pairwise(compute_distances).after(
        lambda matrix: (matrix != 0).astype(np.float64)
    )


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.where(denominator == 0, 1, denominator)


def _canberra(probes: np.ndarray, items: np.ndarray) -> np.ndarray:
    return make_coordinate_distance_fn(
        items, lambda x, y: _safe_divide(abs_diff(x, y), np.abs(x) + np.abs(y))
    )(probes)


def _bray_curtis(probes: np.ndarray, items: np.ndarray) -> np.ndarray:
    return _safe_divide(
        make_coordinate_distance_fn(items, abs_diff)(probes),
        make_coordinate_distance_fn(-items, abs_diff)(probes),
    )


def _center_and_normalize_rows(matrix: np.ndarray) -> np.ndarray:
    normalized = normalize_rows(matrix - matrix.mean(axis=1, keepdims=True))
    return np.where(np.ptp(matrix, axis=1, keepdims=True) > 0, normalized, np.nan)


EUCLIDEAN = VectorMetric(
    _make_euclidean_distance_fn, radius=lambda cost, width: cost, power=1
)
MANHATTAN = VectorMetric(
    partial(make_coordinate_distance_fn, term=abs_diff),
    partial(make_abs_diff_filter, combine=np.add, screen_for=make_manhattan_prefilter),
    radius=lambda cost, width: cost,
)
CHEBYSHEV = VectorMetric(
    partial(make_coordinate_distance_fn, term=abs_diff, combine=np.maximum),
    partial(
        make_abs_diff_filter, combine=np.maximum, screen_for=make_chebyshev_prefilter
    ),
    radius=lambda cost, width: cost * width**0.5,
)
# The cosine cost is the negated similarity, so that score = -cost holds for every metric.
NEGATIVE_COSINE = VectorMetric(
    lambda items: lambda probes: -probes @ items.T,
    radius=lambda cost, width: (2 + 2 * cost) ** 0.5,
    transform=normalize_rows,
)

VECTOR_METRICS = {
    "cosine": NEGATIVE_COSINE,
    **dict.fromkeys(["euclidean", "l2", "minkowski"], EUCLIDEAN),
    "sqeuclidean": VectorMetric(
        make_squared_distance_fn, radius=lambda cost, width: cost**0.5, power=2
    ),
    **dict.fromkeys(["manhattan", "l1", "cityblock"], MANHATTAN),
    "chebyshev": CHEBYSHEV,
    "canberra": VectorMetric.pairwise(_canberra),
    "braycurtis": VectorMetric.pairwise(_bray_curtis),
    "correlation": VectorMetric.pairwise(
        lambda probes, items: 1 - probes @ items.T
    ).after(_center_and_normalize_rows),
    "hamming": VectorMetric.pairwise(
        lambda x, y: make_coordinate_distance_fn(y, np.not_equal)(x) / x.shape[1]
    ),
    "jaccard": _make_boolean_metric(
        lambda both, x, y, neither: _safe_divide(x + y, both + x + y)
    ),
    "dice": _make_boolean_metric(
        lambda both, x, y, neither: _safe_divide(x + y, 2 * both + x + y)
    ),
    **dict.fromkeys(
        ["rogerstanimoto", "sokalmichener"],
        _make_boolean_metric(
            lambda both, x, y, neither: 2 * (x + y) / (both + neither + 2 * (x + y))
        ),
    ),
    "russellrao": _make_boolean_metric(
        lambda both, x, y, neither: (x + y + neither) / (both + x + y + neither)
    ),
    "sokalsneath": _make_boolean_metric(
        lambda both, x, y, neither: _safe_divide(2 * (x + y), both + 2 * (x + y))
    ),
    "yule": _make_boolean_metric(
        lambda both, x, y, neither: _safe_divide(2 * x * y, both * neither + x * y)
    ),
}
