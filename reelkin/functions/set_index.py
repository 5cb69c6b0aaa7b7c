"""Top-k search over flag sets within one block of items, using an inverted index to prune most candidates."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from reelkin.functions.bitmaps import BitmapIndex
from reelkin.functions.hits import Hits, group_row_indices
from reelkin.functions.set_metrics import SetMetric
from reelkin.functions.spaces import BLOCK_BYTES, FlagSpace

# A flag gets its own bitmap index if at most this fraction of items have it and it saves at least this many comparisons.
RARE_FLAG_FRACTION = 0.25
MIN_SPARED_PAIRS = 20_000_000

# Per-flag bitmap indexes are cached for later probes up to this many bytes. The rest are rebuilt on every use.
MAX_CACHE_BYTES = BLOCK_BYTES // 2

_ALL_ITEMS = -1


class SetIndex:
    """Inverted index that searches the posting lists of each probe's flags, rarest flag first.

    A probe terminates early once its top-k beats any item lacking all the searched flags, usually after two or three.
    """

    def __init__(self, space: FlagSpace, vectors: pa.ChunkedArray, owners: np.ndarray):
        self.space = space
        self.vectors = vectors
        self.owners = owners
        self.postings = {
            _ALL_ITEMS: (
                np.arange(len(vectors), dtype=np.int32),
                BitmapIndex(space, vectors),
            )
        }
        self.kept_bytes = 0
        sizes, self.flags = space.active(vectors, np.min_scalar_type(space.width))
        self.frequencies = np.bincount(self.flags, minlength=space.width)
        self.flag_items = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)

    def closest(
        self, probes: pa.ChunkedArray, metric: SetMetric, need: int, owner: int
    ) -> Hits:
        """Return each probe's ``need`` nearest items, excluding those of ``owner``. Ties are broken by item index."""
        sizes, flags = self.space.active(probes)
        rarest_first = flags[
            np.lexsort(
                (
                    flags,
                    self.frequencies[flags],
                    np.repeat(np.arange(len(sizes)), sizes),
                )
            )
        ]
        offsets = np.cumsum(sizes) - sizes
        pending = np.arange(len(sizes))
        top_k = Hits.joined([])
        n_searched = 0
        kth_costs = np.full(len(sizes), np.inf)
        while len(pending):
            next_flags = np.full(len(pending), _ALL_ITEMS)
            has_more = sizes[pending] > n_searched
            next_flags[has_more] = self._worthwhile(
                rarest_first[offsets[pending[has_more]] + n_searched]
            )
            # Merge top-k results one flag at a time to avoid sorting the hits of all probes at once.
            results = [top_k.take(~np.isin(top_k.probes, pending))]
            for group in group_row_indices(next_flags):
                new_hits = self._search(
                    int(next_flags[group[0]]),
                    probes,
                    pending[group],
                    metric,
                    need,
                    owner,
                )
                merged = Hits.joined([top_k.of_probes(pending[group]), *new_hits])
                merged = merged.take(
                    np.unique(
                        merged.probes * len(self.owners) + merged.items,
                        return_index=True,
                    )[1]
                )
                results.append(merged.best(need, merged.costs))
                kth_hits = results[-1].at_place(need - 1)
                kth_costs[kth_hits.probes] = kth_hits.costs
            top_k = Hits.joined(results)
            results.clear()
            top_k = top_k.take(np.argsort(top_k.probes, kind="stable"))
            pending = pending[next_flags != _ALL_ITEMS]
            n_searched = n_searched + 1
            pending = pending[
                kth_costs[pending]
                >= self._least_costs(metric, sizes[pending], lacking=n_searched)
            ]
        return top_k

    def _worthwhile(self, flags: np.ndarray) -> np.ndarray:
        n_probes = np.bincount(flags, minlength=self.space.width)
        n_items = len(self.owners)
        use_posting = (self.frequencies <= RARE_FLAG_FRACTION * n_items) & (
            n_probes * n_items >= MIN_SPARED_PAIRS
        )
        return np.where(use_posting[flags], flags, _ALL_ITEMS)

    def _least_costs(
        self, metric: SetMetric, sizes: np.ndarray, lacking: int
    ) -> np.ndarray:
        """Return, per probe size, a lower bound on the cost of an item missing ``lacking`` of the probe's flags."""
        unique_sizes, inverse = np.unique(sizes, return_inverse=True)
        _, full_index = self.postings[_ALL_ITEMS]
        return np.array(
            [
                full_index.cost_table(metric, size)[:, size - lacking].min()
                for size in unique_sizes
            ]
        )[inverse]

    def _search(
        self,
        flag: int,
        probes: pa.ChunkedArray,
        rows: np.ndarray,
        metric: SetMetric,
        need: int,
        owner: int,
    ) -> Iterator[Hits]:
        if flag != _ALL_ITEMS and not self.frequencies[flag]:
            return
        members, bitmaps = self.postings.get(flag) or self._build_posting(flag)
        allowed = bitmaps.everyone ^ bitmaps.bitmap_of(
            np.flatnonzero(self.owners[members] == owner)
        )
        cost_tables = {}
        for batch, size, count_bits in bitmaps.shared_counts(probes.take(rows)):
            if size not in cost_tables:
                cost_tables[size] = bitmaps.cost_table(metric, size)
            hits = bitmaps.closest(
                count_bits, np.tile(allowed, (len(batch), 1)), cost_tables[size], need
            )
            yield Hits(rows[batch][hits.probes], members[hits.items], hits.costs)

    def _build_posting(self, flag: int) -> tuple[np.ndarray, BitmapIndex]:
        members = self.flag_items[self.flags == flag]
        bitmaps = BitmapIndex(self.space, self.vectors.take(members))
        n_bytes = sum(
            array.nbytes
            for array in (members, bitmaps.features, bitmaps.slots, bitmaps.slot_items)
        )
        if self.kept_bytes + n_bytes <= MAX_CACHE_BYTES:
            self.postings[flag] = members, bitmaps
            self.kept_bytes += n_bytes
        return members, bitmaps
