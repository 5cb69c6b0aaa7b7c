"""Probe-item pairs within one tile, and top-k selection per probe."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np


class Hits(NamedTuple):
    """Parallel arrays of probe and item row indices within their blocks, and each pair's cost. Lower is closer."""

    probes: np.ndarray
    items: np.ndarray
    costs: np.ndarray

    @classmethod
    def joined(cls, batches: Iterable["Hits"]) -> "Hits":
        empty = cls(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
        return cls(*map(np.concatenate, zip(empty, *batches)))

    def take(self, indexer: np.ndarray) -> "Hits":
        return Hits(self.probes[indexer], self.items[indexer], self.costs[indexer])

    def of_probes(self, probes: np.ndarray) -> "Hits":
        """Select the hits for the given probes. Hits must be sorted as returned by ``best``."""
        starts, stops = (
            np.searchsorted(self.probes, probes, side) for side in ("left", "right")
        )
        counts = stops - starts
        return self.take(
            np.repeat(stops - np.cumsum(counts), counts) + np.arange(counts.sum())
        )

    def best(self, need: int, levels: np.ndarray) -> "Hits":
        """Return the top ``need`` hits per probe, ordered by ``levels`` and then by item index."""
        order = np.lexsort((self.items, levels, self.probes))
        return self.take(order[rank_within_groups(self.probes[order]) < need])

    def at_place(self, rank: int) -> "Hits":
        """Return each probe's hit at the 0-based ``rank``, if any. Hits must be sorted as returned by ``best``."""
        return self.take(rank_within_groups(self.probes) == rank)


class TopKBuffer:
    """Running top-k hits for a batch of probes. ``bounds`` holds the maximum cost at which a new hit can qualify."""

    def __init__(
        self, bounds: np.ndarray, need: int, levels: Callable[[Hits], np.ndarray]
    ):
        self.bounds = bounds
        self.need = need
        self.levels = levels
        self.offered: list[Hits] = []
        self.unsorted = 0

    def offer(self, hits: Hits) -> None:
        self.offered.append(hits)
        self.unsorted += len(hits.costs)
        if self.unsorted > 2 * self.need * len(self.bounds):
            top_hits = self.hits()
            kth_hits = top_hits.at_place(self.need - 1)
            self.bounds[kth_hits.probes] = kth_hits.costs
            self.offered, self.unsorted = [top_hits], 0

    def hits(self) -> Hits:
        hits = Hits.joined(self.offered)
        return hits.best(self.need, self.levels(hits))


def spans(length: int, step: int) -> Iterator[slice]:
    return (slice(start, start + step) for start in range(0, length, step))


def rank_within_groups(keys: np.ndarray) -> np.ndarray:
    """Return each entry's 0-based rank among entries with the same key. ``keys`` must be sorted ascending."""
    return np.arange(len(keys)) - np.searchsorted(keys, keys)


def group_row_indices(*keys: np.ndarray) -> list[np.ndarray]:
    """Return the sorted row indices for each distinct combination of keys."""
    order = np.lexsort(keys[::-1])
    is_boundary = np.any([key[order][1:] != key[order][:-1] for key in keys], axis=0)
    return np.split(order, np.flatnonzero(is_boundary) + 1) if len(order) else []


def sparse_nonzero(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of true entries. Several times faster than ``np.nonzero`` on sparse masks."""
    if mask.size % 8:
        return np.divmod(np.flatnonzero(mask), mask.shape[1])
    chunks = np.ascontiguousarray(mask).reshape(-1, 8)
    nonzero_chunks = np.flatnonzero(chunks.view(np.uint64) != 0)
    offsets = np.flatnonzero(chunks[nonzero_chunks])
    return np.divmod(nonzero_chunks[offsets >> 3] * 8 + (offsets & 7), mask.shape[1])
