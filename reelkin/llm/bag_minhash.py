"""BagMinHash (Ertl, 2018) signatures over the word shingles of a batch of texts.

Each text is a bag (multiset) of shingles weighted by occurrence count. Weights are discretized into unit steps, which
is lossless. Each step of each shingle has its own Poisson process, seeded only by the shingle, whose points are
assigned to random signature slots. Each slot keeps its earliest point, so the probability that two bags match in a slot
is exactly their weighted Jaccard similarity: the sum of the minimum weights divided by the sum of the maximum weights.

Processes are hierarchical. Each covers a range of steps and is split in half only while its next point is early enough
to affect the signature, so the time per shingle is logarithmic in its weight.
"""

from collections import deque
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from reelkin.llm.batches import Tokens, mix64, positions_within_runs, find_run_starts

# When few processes remain, each draws several points per iteration, up to roughly this many in total.
_POINTS_PER_STEP = 1 << 16
_MAX_BURST_LENGTH = 64

# Seed offsets, one for each kind of random number derived from a seed.
_GAP, _SIDE, _HEIR, _SIBLING, _POINTS = range(1, 6)


class Bags(NamedTuple):
    """The distinct elements and weights of ``n_bags`` non-empty bags, flattened in bag order."""

    n_bags: int
    owners: np.ndarray
    elements: np.ndarray
    weights: np.ndarray

    @classmethod
    def of_shingles(cls, texts: pa.Array, shingle_size: int) -> "Bags":
        """Build one bag of ``shingle_size``-word shingles per text. A shorter or empty text forms a single shingle."""
        tokens = Tokens.of(texts)
        ((_, keys),) = deque(tokens.ngrams(shingle_size), maxlen=1)
        shingles = [
            (
                np.sort(text_keys[shingle_size - 1 : -1])
                if len(text_keys) > shingle_size
                else text_keys[-1:]
            )
            for text_keys in np.split(keys, tokens.offsets[1:-1])
        ]
        bag_ids = np.repeat(np.arange(len(texts)), list(map(len, shingles)))
        elements = np.concatenate(shingles)
        starts = find_run_starts(elements + bag_ids.view(np.uint64))
        return cls(
            len(texts),
            bag_ids[starts],
            elements[starts],
            np.diff(starts, append=len(elements)),
        )

    def sizes(self) -> np.ndarray:
        """Return the total weight of each bag."""
        return np.add.reduceat(self.weights, find_run_starts(self.owners))

    def occurrences(self) -> np.ndarray:
        """Return one key per occurrence of each element, so that bag intersection reduces to set intersection."""
        return np.repeat(self.elements, self.weights) + positions_within_runs(
            self.weights
        ).view(np.uint64)


class _Processes(NamedTuple):
    """Poisson processes over the weight steps in ``(low, high]``, each with the arrival time of its next point."""

    owner: np.ndarray
    weight: np.ndarray
    low: np.ndarray
    high: np.ndarray
    time: np.ndarray
    seed: np.ndarray

    @classmethod
    def start(cls, bag_ids, weight, low, high, start_time, seed) -> "_Processes":
        return cls(
            bag_ids,
            weight,
            low,
            high,
            start_time + _to_exponential(mix64(seed + _GAP)) / (high - low),
            seed,
        )

    def where(self, mask: np.ndarray) -> "_Processes":
        return _Processes(*(values[mask] for values in self))

    def halves(self) -> "_Processes":
        """Split each process in two. A random half inherits the next point, and the other restarts from its time."""
        midpoint = (self.low + self.high) // 2
        lower_inherits = mix64(self.seed + _SIDE) & 1 == 0
        low = np.where(lower_inherits, self.low, midpoint)
        high = np.where(lower_inherits, midpoint, self.high)
        inheriting_half = self._replace(
            low=low, high=high, seed=mix64(self.seed + _HEIR)
        )
        low = np.where(lower_inherits, midpoint, self.low)
        high = np.where(lower_inherits, self.high, midpoint)
        restarted_half = self.start(
            self.owner, self.weight, low, high, self.time, mix64(self.seed + _SIBLING)
        )
        return inheriting_half.plus(restarted_half)

    def plus(self, other: "_Processes") -> "_Processes":
        return _Processes(*map(np.concatenate, zip(self, other)))


def compute_signatures(bags: Bags, n_slots: int) -> np.ndarray:
    """Return one signature row per bag, holding the 64-bit hash of the earliest point in each slot."""
    min_times = np.full((bags.n_bags, n_slots), np.inf)
    signatures = np.zeros((bags.n_bags, n_slots), np.uint64)
    # Most bags fill every slot by this time. For the rest, the limit is increased on each iteration.
    time_limit = n_slots * (np.log(n_slots) + 1) / bags.sizes()

    # The first weight step gets its own process because most shingles occur once. Subsequent ranges double in size.
    _draw_points(
        min_times,
        signatures,
        bags.owners,
        _to_exponential(mix64(bags.elements + _GAP)),
        bags.elements,
    )
    n_ranges = np.frexp(bags.weights - 1)[1]
    element_idx = np.repeat(np.arange(len(n_ranges)), n_ranges)
    low = 1 << positions_within_runs(n_ranges)
    seeds = mix64(bags.elements[element_idx] ^ mix64(low.view(np.uint64)))
    pending = _Processes.start(
        bags.owners[element_idx], bags.weights[element_idx], low, 2 * low, 0.0, seeds
    )

    while len(
        (
            pending := pending.where(
                pending.time < min_times.max(axis=1)[pending.owner]
            )
        ).time
    ):
        while (
            should_split := (pending.high - pending.low > 1)
            & (pending.time < time_limit[pending.owner])
        ).any():
            halves = pending.where(should_split).halves()
            pending = pending.where(~should_split).plus(
                halves.where(halves.low < halves.weight)
            )
        is_leaf = pending.high - pending.low == 1
        _draw_points(
            min_times,
            signatures,
            pending.owner[is_leaf],
            pending.time[is_leaf],
            pending.seed[is_leaf],
        )
        pending = pending.where(~is_leaf)
        time_limit = time_limit * 1.5
    return signatures


def _draw_points(
    min_times: np.ndarray,
    signatures: np.ndarray,
    bag_ids: np.ndarray,
    time: np.ndarray,
    seed: np.ndarray,
) -> None:
    """Update slots in place with points from single-step processes, starting at ``time``, until no slot can improve."""
    n_slots, seed_offset = min_times.shape[1], _POINTS
    while len(bag_ids):
        burst_length = int(
            np.clip(_POINTS_PER_STEP // len(bag_ids), 1, _MAX_BURST_LENGTH)
        )
        points = mix64(
            seed
            + np.arange(seed_offset, seed_offset + burst_length, dtype=np.uint64)[
                :, None
            ]
        )
        arrivals = np.vstack([time, _to_exponential(points)])
        for step in range(burst_length):
            arrivals[step + 1] += arrivals[step]
        slots = (
            bag_ids * n_slots
            + ((points & 0xFFFFFF) * np.uint64(n_slots) >> 24).view(np.int64)
        ).ravel()
        np.minimum.at(min_times.ravel(), slots, arrivals[:-1].ravel())
        earliest = np.flatnonzero(min_times.ravel()[slots] == arrivals[:-1].ravel())
        signatures.ravel()[slots[earliest]] = points.ravel()[earliest]
        active = np.flatnonzero(arrivals[-1] < min_times.max(axis=1)[bag_ids])
        bag_ids = bag_ids[active]
        time = arrivals[-1][active]
        seed = seed[active]
        seed_offset = seed_offset + burst_length


def _to_exponential(random_bits: np.ndarray) -> np.ndarray:
    """Convert the upper 40 bits of each value to an exponentially distributed sample with rate 1."""
    return -np.log(((random_bits >> 24).view(np.int64) + 0.5) * 2.0**-40)
