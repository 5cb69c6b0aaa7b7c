"""Bitmap index for counting the flags shared between probes and a block of items, 64 items per word."""

from collections.abc import Iterator

import numpy as np

from reelkin.functions.hits import (
    Hits,
    group_row_indices,
    rank_within_groups,
    spans,
    sparse_nonzero,
)
from reelkin.functions.set_metrics import SetMetric
from reelkin.functions.spaces import BLOCK_BYTES, ArrowColumn, FlagSpace

WORD_BITS = 64

# Bit-sliced shared-flag counts, least significant bit first. Each plane has one row per probe and one bit per item.
BitPlanes = list[np.ndarray]

# Number of counter words processed at once, sized to fit in the CPU cache.
_TILE_WORDS = 1 << 15

_MAX_BLOCK_ROWS = 1 << 19


def bitmap_block_rows(space: FlagSpace) -> int:
    """Return the number of items per bitmap block."""
    return min(_MAX_BLOCK_ROWS, 8 * BLOCK_BYTES // max(space.width, 1))


class BitmapIndex:
    """Index over a block of items, with one bitmap per feature.

    Items are grouped into segments by set size and ``segment_keys``, preserving their order within each segment.
    Segments are word-aligned, so all items in a word map a given shared count to the same score.
    """

    def __init__(
        self, space: FlagSpace, vectors: ArrowColumn, *segment_keys: np.ndarray
    ):
        sizes, features = space.active(vectors, np.min_scalar_type(space.width))
        segments = group_row_indices(*segment_keys, sizes)
        word_counts = np.array([-(-len(members) // WORD_BITS) for members in segments])
        self.space = space
        self.segment_starts = np.cumsum(word_counts) - word_counts
        self.segment_items = np.array([members[0] for members in segments])
        self.segment_sizes = sizes[self.segment_items]
        self.word_segments = np.repeat(np.arange(len(segments)), word_counts)
        self.slots = np.empty(len(sizes), np.int32)
        for start, members in zip(self.segment_starts, segments):
            self.slots[members] = start * WORD_BITS + np.arange(len(members))
        self.slot_items = np.zeros(word_counts.sum() * WORD_BITS, np.int32)
        self.slot_items[self.slots] = np.arange(len(sizes))
        self.features = self._bitmaps(
            space.width, features, np.repeat(self.slots, sizes)
        )
        self.everyone = self.bitmap_of(np.arange(len(sizes)))

    def bitmap_of(self, items: np.ndarray) -> np.ndarray:
        return self._bitmaps(1, np.zeros(len(items), np.int64), self.slots[items])[0]

    def shared_counts(
        self, probes: ArrowColumn
    ) -> Iterator[tuple[np.ndarray, int, BitPlanes]]:
        """Yield the row indices, set size and shared-flag counts for each batch of probes with the same set size."""
        sizes, features = self.space.active(probes)
        offsets = np.cumsum(sizes) - sizes
        for rows in group_row_indices(sizes):
            size = int(sizes[rows[0]])
            for batch in spans(len(rows), max(_TILE_WORDS // len(self.everyone), 1)):
                planes = []
                for n_added in range(1, size + 1):
                    carry = self.features[features[offsets[rows[batch]] + n_added - 1]]
                    for plane in planes:
                        next_carry = plane & carry
                        plane ^= carry
                        carry = next_carry
                    if n_added.bit_length() > len(planes):
                        planes.append(carry)
                yield rows[batch], size, planes

    def cost_table(self, metric: SetMetric, size: int) -> np.ndarray:
        """Return negated scores for a probe of this size, by segment and shared count. Undefined scores become inf."""
        shared_counts, item_sizes = np.meshgrid(
            np.arange(size + 1.0), self.segment_sizes.astype(np.float64)
        )
        scores = metric.score(
            np.minimum(shared_counts, item_sizes),
            np.float64(size),
            item_sizes,
            self.space.width,
        )
        return np.where(np.isnan(scores), np.inf, -scores)

    def closest(
        self, planes: BitPlanes, allowed: np.ndarray, table: np.ndarray, need: int
    ) -> Hits:
        """Return the ``need`` lowest-cost allowed items per probe, breaking ties by item index.

        Only words that can contain such an item are unpacked.
        """
        word_costs = self._cheapest_in_words(planes, allowed, table)
        if need > word_costs.shape[1]:
            bounds = np.full(len(allowed), np.inf)
        else:
            bounds = np.partition(word_costs, need - 1, axis=1)[:, need - 1]
        rows, words = sparse_nonzero(word_costs <= bounds[:, None])
        # Among words tied with the bound, the first ones in each segment hold the smallest ids, so drop the rest.
        ties = np.flatnonzero(word_costs[rows, words] == bounds[rows])
        excess_ties = ties[
            rank_within_groups(
                rows[ties] * len(table) + self.word_segments[words[ties]]
            )
            >= need
        ]
        hits = self._unpack(
            planes,
            allowed,
            table,
            np.delete(rows, excess_ties),
            np.delete(words, excess_ties),
            bounds,
        )
        return hits.best(need, hits.costs)

    def within(
        self, planes: BitPlanes, allowed: np.ndarray, table: np.ndarray, bound: float
    ) -> Hits:
        """Return all allowed items with a cost of at most ``bound``."""
        rows, words = sparse_nonzero(
            self._cheapest_in_words(planes, allowed, table) <= bound
        )
        return self._unpack(
            planes, allowed, table, rows, words, np.full(len(allowed), bound)
        )

    def histogram(self, planes: BitPlanes, n_probes: int, size: int) -> np.ndarray:
        """Count items by probe, segment and number of shared flags."""
        buckets = {0: np.tile(self.everyone, (n_probes, 1))}
        for bit in reversed(range(len(planes))):
            for count, members in list(buckets.items()):
                if count + (1 << bit) <= size:
                    buckets[count + (1 << bit)] = members & planes[bit]
                    members ^= buckets[count + (1 << bit)]
        popcounts = (np.bitwise_count(buckets[count]) for count in range(size + 1))
        return np.stack(
            [
                np.add.reduceat(popcount, self.segment_starts, axis=1, dtype=np.int32)
                for popcount in popcounts
            ],
            2,
        )

    def _cheapest_in_words(
        self, planes: BitPlanes, allowed: np.ndarray, table: np.ndarray
    ) -> np.ndarray:
        """Return the minimum cost in each word.

        The word's maximum shared count is found by narrowing the candidates one bit plane at a time, highest first.
        """
        candidates = allowed
        max_counts = np.zeros(allowed.shape, np.min_scalar_type(table.shape[1]))
        for plane in reversed(planes):
            none_set = (candidates & plane) == 0
            candidates = candidates & (plane | -none_set.astype(np.uint64))
            max_counts += max_counts
            max_counts += ~none_set
        costs = table.ravel().take(self.word_segments * table.shape[1] + max_counts)
        costs[allowed == 0] = np.inf
        return costs

    def _unpack(
        self,
        planes: BitPlanes,
        allowed: np.ndarray,
        table: np.ndarray,
        rows: np.ndarray,
        words: np.ndarray,
        bounds: np.ndarray,
    ) -> Hits:
        """Unpack the given (probe row, word) pairs and return the allowed items within each probe's bound."""

        def unpack_bits(matrix: np.ndarray) -> np.ndarray:
            return np.unpackbits(
                matrix[rows, words].astype("<u8").view(np.uint8), bitorder="little"
            ).reshape(-1, WORD_BITS)

        shared_counts = np.zeros(
            (len(rows), WORD_BITS), np.min_scalar_type(table.shape[1])
        )
        for plane in reversed(planes):
            shared_counts += shared_counts + unpack_bits(plane)
        word_tables = table[self.word_segments[words]]
        min_counts = (
            ((word_tables > bounds[rows, None]) | np.isinf(word_tables))
            .sum(axis=1)
            .astype(shared_counts.dtype)
        )
        selected, bit_offsets = sparse_nonzero(
            (shared_counts >= min_counts[:, None]) & unpack_bits(allowed).view(bool)
        )
        items = self.slot_items[words[selected] * WORD_BITS + bit_offsets]
        return Hits(
            rows[selected],
            items,
            word_tables[selected, shared_counts[selected, bit_offsets]],
        )

    def _bitmaps(
        self, count: int, bitmap_indices: np.ndarray, slots: np.ndarray
    ) -> np.ndarray:
        bitmaps = np.zeros((count, len(self.word_segments)), np.uint64)
        for batch in spans(len(slots), _TILE_WORDS):
            bits = np.uint64(1) << (slots[batch] % WORD_BITS).astype(np.uint64)
            words = (
                bitmap_indices[batch].astype(np.int64) * bitmaps.shape[1]
                + slots[batch] // WORD_BITS
            )
            np.bitwise_or.at(bitmaps.ravel(), words, bits)
        return bitmaps
