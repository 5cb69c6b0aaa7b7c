"""Bounding-box tree (k-d tree) over the items of one tile, so that each probe is compared only with nearby items."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

from reelkin.functions.distances import (
    TILE_COLUMNS,
    compute_pair_distances,
    squared_norms,
)
from reelkin.functions.hits import Hits, spans, sparse_nonzero

# Maximum leaf size. A larger box is split in two, and each child gets at least an eighth of its items.
ITEMS_PER_BOX = 384

# When descending into a child box: the number of axes along which probe-to-box distances are updated, and the
# approximate number of probes sampled to choose those axes.
_REFINED_AXES = 6
_SAMPLE_PROBES = 48


class Box(NamedTuple):
    """A tree node: a contiguous range of items and their bounding box.

    The first child in ``parts`` holds the items up to ``cut`` along ``axis``.
    """

    span: slice
    low: np.ndarray
    high: np.ndarray
    slack: float
    parts: tuple["Box", ...] = ()
    axis: int = 0
    cut: float = 0.0

    def starts_of(self, points: np.ndarray) -> np.ndarray:
        """Route each point to a leaf box and return the start offset of that leaf's item range."""
        starts = np.zeros(len(points), np.int64)
        stack = [(self, np.arange(len(points)))]
        while stack:
            box, rows = stack.pop()
            starts[rows] = box.span.start
            if box.parts:
                is_left = points[rows, box.axis] <= box.cut
                stack += zip(box.parts, (rows[is_left], rows[~is_left]))
        return starts


class BoundingBoxIndex:
    """Index for range search, where a pair's cost is its squared distance divided by the sum of its two ``slacks``.

    Boxes and pairs are pruned in single precision, with a margin for rounding error. Costs for the remaining
    candidates are computed exactly.
    """

    def __init__(self, items: np.ndarray, slacks: np.ndarray | float = 0.0):
        self.items = items
        self.slacks = np.broadcast_to(slacks, len(items))
        self.order = np.arange(len(items))
        self.middle = np.median(items[:: len(items) // 64 + 1], axis=0)
        self.scale = (
            np.abs([items.min(axis=0), items.max(axis=0)] - self.middle).max(initial=0)
            or 1.0
        )
        self.error = (items.shape[1] + 4) * 2.0**-22
        self.terms = np.ones((len(items), items.shape[1] + 3), np.float32)
        self.root = self._box(0, len(items))

    def homes(
        self, probes: np.ndarray, min_items: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of probe rows with the items of the box they are routed to.

        Descent stops at a leaf, or when either child has fewer than ``min_items`` items.
        """
        stack = (
            [(self.root, np.arange(len(probes)))]
            if len(self.items) >= min_items
            else []
        )
        while stack:
            box, rows = stack.pop()
            if box.parts and all(
                len(self.order[child.span]) >= min_items for child in box.parts
            ):
                is_left = probes[rows, box.axis] <= box.cut
                stack += zip(box.parts, (rows[is_left], rows[~is_left]))
            else:
                yield from (
                    (rows[batch], self.order[box.span])
                    for batch in spans(len(rows), ITEMS_PER_BOX)
                )

    def within(
        self,
        probes: np.ndarray,
        get_bounds: Callable[[np.ndarray], np.ndarray],
        slacks: np.ndarray | float = 1.0,
    ) -> Iterator[Hits]:
        """Yield a superset of the hits within the bounds, box by box. The caller may tighten bounds while iterating."""
        slacks = np.broadcast_to(slacks, len(probes))
        # Clipping probes and bounds to fit single precision can only add candidates, never lose hits.
        scaled = np.clip((probes - self.middle) / self.scale, -1e12, 1e12)
        points = scaled.astype(np.float32)
        sq_norms = squared_norms(scaled)
        factors = np.ones((len(probes), self.terms.shape[1]), np.float32)
        factors[:, :-3] = -2 * points
        points_by_axis = np.ascontiguousarray(points.T)
        rows = np.arange(len(probes))
        stack = [
            (
                self.root,
                rows,
                _squared_distances_to_box(points, self.root),
                np.array([self.root.low, self.root.high]),
            )
        ]
        while stack:
            box, rows, sq_dists, corners = stack.pop()
            thresholds = np.clip(
                get_bounds(rows) * (1 + 1e-3) / self.scale**2, 1e-24, 1e36
            )
            in_range = np.flatnonzero(
                sq_dists - self.error * sq_norms[rows]
                <= thresholds * (slacks[rows] + box.slack)
            )
            rows = rows[in_range]
            thresholds = thresholds[in_range]
            sq_dists = sq_dists[in_range]
            if box.parts and len(rows):
                for child in box.parts:
                    deltas, child_corners = _clamp_corners_to_box(
                        points, points_by_axis, rows, corners, child
                    )
                    stack.append((child, rows, sq_dists + deltas, child_corners))
                continue
            for batch in spans(len(rows), ITEMS_PER_BOX):
                batch_rows = rows[batch]
                batch_factors = factors.take(batch_rows, axis=0)
                batch_factors[:, -2], batch_factors[:, -1] = (
                    1 - self.error
                ) * sq_norms[batch_rows] - thresholds[batch] * slacks[
                    batch_rows
                ], -thresholds[
                    batch
                ]
                probe_idx, item_idx = sparse_nonzero(
                    batch_factors @ self.terms[box.span].T <= 0
                )
                hits = compute_pair_distances(
                    probes,
                    self.items,
                    batch_rows[probe_idx],
                    self.order[box.span][item_idx],
                    squared_norms,
                )
                yield hits._replace(
                    costs=hits.costs / (slacks[hits.probes] + self.slacks[hits.items])
                )

    def _box(self, start: int, stop: int) -> Box:
        """Build the subtree for a range of items, reordering them and splitting at the mean of the most spread axis."""
        span = slice(start, stop)
        rows = self.order[start:stop]
        if len(rows) <= ITEMS_PER_BOX or not self.items.shape[1]:
            scaled = (self.items[rows] - self.middle) / self.scale
            terms = self.terms[span]
            terms[:, :-3], terms[:, -3] = scaled, (1 - self.error) * squared_norms(
                scaled
            )
            terms[:, -1] = self.slacks[rows]
            return Box(
                span,
                terms[:, :-3].min(axis=0),
                terms[:, :-3].max(axis=0),
                self.slacks[rows].max(),
            )
        sample = self.items[rows[:: len(rows) // ITEMS_PER_BOX + 1]]
        axis = np.abs(sample - sample.mean(axis=0)).sum(axis=0).argmax()
        rows[:] = rows[np.argsort(self.items[rows, axis])]
        values = self.items[rows, axis]
        n_left = np.clip(
            np.searchsorted(values, values.mean()),
            len(rows) // 8,
            len(rows) - len(rows) // 8,
        )
        left = self._box(start, start + n_left)
        right = self._box(start + n_left, stop)
        low = np.minimum(left.low, right.low)
        high = np.maximum(left.high, right.high)
        split_value = values[n_left - 1 : n_left + 1].mean()
        return Box(
            span,
            low,
            high,
            max(left.slack, right.slack),
            (left, right),
            axis,
            split_value,
        )


def _clamp_corners_to_box(
    points: np.ndarray,
    points_by_axis: np.ndarray,
    rows: np.ndarray,
    corners: np.ndarray,
    box: Box,
) -> tuple[np.ndarray, np.ndarray]:
    """Clamp ``corners`` to ``box`` along the axes that most increase the distance to a sample of the points.

    Return the increase in each point's squared distance, and the new corners.
    """
    sample = points[rows[:: len(rows) // _SAMPLE_PROBES + 1]]
    gains = (
        _squared_axis_distances(sample, box.low, box.high)
        - _squared_axis_distances(sample, *corners)
    ).sum(axis=0)
    axes = np.argsort(gains)[-_REFINED_AXES:]
    clamped = corners.copy()
    clamped[:, axes] = box.low[axes], box.high[axes]
    values = np.array([points_by_axis[axis].take(rows) for axis in axes])
    deltas = _squared_axis_distances(
        values, *clamped[:, axes, None]
    ) - _squared_axis_distances(values, *corners[:, axes, None])
    return deltas.sum(axis=0), clamped


def _squared_distances_to_box(points: np.ndarray, box: Box) -> np.ndarray:
    sq_dists = np.empty(len(points))
    for batch in spans(len(points), TILE_COLUMNS):
        sq_dists[batch] = _squared_axis_distances(points[batch], box.low, box.high).sum(
            axis=1
        )
    return sq_dists


def _squared_axis_distances(
    values: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    diffs = np.maximum(values, low)
    np.minimum(diffs, high, out=diffs)
    diffs -= values
    return np.square(diffs, out=diffs)
