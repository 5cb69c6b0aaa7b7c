"""Pairwise distances between two blocks of numeric vectors, either for all pairs or for those within a bound."""

from collections.abc import Callable

import numpy as np

from reelkin.functions.hits import Hits, spans, sparse_nonzero

# Both are built for a fixed set of items. A DistanceFn returns the distance from each probe to every item. A
# CandidateFilter takes probes and per-probe bounds, prunes most pairs in low precision, and returns a superset of the
# hits within the bounds, with exact costs.
DistanceFn = Callable[[np.ndarray], np.ndarray]
CandidateFilter = Callable[[np.ndarray, np.ndarray], Hits]

# A Prefilter takes the same arguments as a CandidateFilter, but only returns a mask of the pairs it cannot prune.
Prefilter = Callable[[np.ndarray, np.ndarray], np.ndarray]

# Distances are computed in tiles of this shape, sized to fit in the CPU cache.
TILE_ROWS = 128
TILE_COLUMNS = 1024

# Below this fraction of a vector's squared norm, a squared distance computed from dot products has lost too much
# precision to cancellation.
_CANCELLATION_THRESHOLD = 1e-3

_INT16_MAX = 2**15 - 1

# Number of coordinates a prefilter processes per group, and quantization levels per coordinate in its bitmaps.
_COORDINATES_PER_GROUP = 8
_QUANTIZATION_LEVELS = 32


def probe_batch_size(k: int) -> int:
    """Return the number of probes per batch, so that their top-k lists together are about the size of one tile."""
    return max(TILE_ROWS * TILE_COLUMNS // max(k, 8), TILE_ROWS)


def squared_norms(matrix: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", matrix, matrix)


def make_squared_distance_fn(items: np.ndarray) -> DistanceFn:
    """Build a function that computes squared Euclidean distances with a single matrix product.

    Very close pairs are recomputed from their differences to avoid cancellation error.
    """
    augmented_items = np.vstack(
        [-2 * items.T, squared_norms(items), np.ones(len(items))]
    )

    def compute_distances(probes: np.ndarray) -> np.ndarray:
        sq_norms = squared_norms(probes)
        sq_dists = (
            np.column_stack([probes, np.ones(len(probes)), sq_norms]) @ augmented_items
        )
        close_pairs = compute_pair_distances(
            probes,
            items,
            *sparse_nonzero(sq_dists < _CANCELLATION_THRESHOLD * sq_norms[:, None]),
            squared_norms
        )
        sq_dists[close_pairs.probes, close_pairs.items] = close_pairs.costs
        return sq_dists

    return compute_distances


def make_coordinate_distance_fn(
    items: np.ndarray, term: Callable[..., np.ndarray], combine: np.ufunc = np.add
) -> DistanceFn:
    """Build a distance function that reduces one ``term`` per coordinate with ``combine``, in the items' dtype."""
    coordinates = np.ascontiguousarray(items.T)

    def compute_distances(probes: np.ndarray) -> np.ndarray:
        totals = np.zeros((len(probes), len(items)), items.dtype)
        for batch in spans(len(probes), TILE_ROWS // items.itemsize):
            for probe_values, item_values in zip(probes[batch].T, coordinates):
                combine(
                    totals[batch],
                    term(probe_values[:, None], item_values),
                    out=totals[batch],
                )
        return totals

    return compute_distances


def abs_diff(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    difference = x - y
    return np.abs(difference, out=difference)


def make_abs_diff_filter(
    items: np.ndarray, combine: np.ufunc, screen_for: Callable[[np.ndarray], Prefilter]
) -> CandidateFilter:
    """Build a candidate filter for the sum (Manhattan) or maximum (Chebyshev) of absolute differences.

    A coarse prefilter runs first. Probes left with many candidates are filtered again on int16-quantized distances.
    """
    low, high = items.min(axis=0), items.max(axis=0)
    # Quantization changes each coordinate's difference by under one step; clipping to the item range only reduces it.
    max_error = combine.reduce(np.ones(items.shape[1]))
    step = combine.reduce(high - low) / _INT16_MAX or 1.0

    def quantize(matrix: np.ndarray) -> np.ndarray:
        return ((np.clip(matrix, low, high) - low) / step).astype(np.int16)

    prefilter = screen_for(items)
    quantized_distance_fn = make_coordinate_distance_fn(
        quantize(items), abs_diff, combine
    )

    def filter_candidates(probes: np.ndarray, bounds: np.ndarray) -> Hits:
        candidate_mask = prefilter(probes, bounds)
        rows, columns = sparse_nonzero(candidate_mask)
        needs_refinement = np.bincount(rows, minlength=len(probes)) > len(items) // 8
        if needs_refinement.any():
            thresholds = np.minimum(
                bounds[needs_refinement] / step + max_error + 1, _INT16_MAX
            ).astype(np.int16)
            candidate_mask[needs_refinement] &= (
                quantized_distance_fn(quantize(probes[needs_refinement]))
                <= thresholds[:, None]
            )
            rows, columns = sparse_nonzero(candidate_mask)
        hits = compute_pair_distances(
            probes,
            items,
            rows,
            columns,
            lambda diffs: combine.reduce(np.abs(diffs), axis=1),
        )
        return hits.take(hits.costs <= bounds[rows])

    return filter_candidates


def make_manhattan_prefilter(items: np.ndarray) -> Prefilter:
    """Build a prefilter on uint8-quantized vectors that sums absolute differences as ``x + y - 2 * min(x, y)``.

    Each group of coordinates is summed in a single byte. Overflow only underestimates the distance, so no hit is lost.
    """
    low, high = items.min(axis=0), items.max(axis=0)
    step = (
        max((high - low).max(), 2 * _COORDINATES_PER_GROUP * items.std(axis=0).mean())
        / 255
        or 1.0
    )

    def quantize(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the quantized codes, indexed by (position in group, group, row), and each row's rounding error."""
        scaled = (np.clip(matrix, low, high) - low) / step
        rounded = np.rint(scaled)
        codes = np.zeros(
            (
                -(-len(low) // _COORDINATES_PER_GROUP) * _COORDINATES_PER_GROUP,
                len(matrix),
            ),
            np.uint8,
        )
        codes[: len(low)] = rounded.T
        return codes.reshape(_COORDINATES_PER_GROUP, -1, len(matrix)), abs_diff(
            scaled, rounded
        ).sum(axis=1)

    item_codes, item_errors = quantize(items)
    total_dtype = np.min_scalar_type(-256 * len(item_codes[0]))
    item_sums, item_errors = item_codes.sum(axis=0, dtype=np.uint8), np.ceil(
        item_errors
    ).astype(total_dtype)

    def prefilter(probes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        probe_codes, probe_errors = quantize(probes)
        probe_sums = probe_codes.sum(axis=0, dtype=np.uint8)
        totals = np.tile(-item_errors, (len(probes), 1))
        min_sums, buffer = np.empty((2, *totals.shape), np.uint8)
        for group in range(len(item_sums)):
            np.minimum(
                probe_codes[0, group, :, None], item_codes[0, group], out=min_sums
            )
            for probe_values, item_values in zip(
                probe_codes[1:, group], item_codes[1:, group]
            ):
                min_sums += np.minimum(probe_values[:, None], item_values, out=buffer)
            min_sums += min_sums
            totals += np.subtract(
                np.add(probe_sums[group, :, None], item_sums[group], out=buffer),
                min_sums,
                out=buffer,
            )
        thresholds = np.minimum(
            bounds / step + probe_errors + 1, np.iinfo(total_dtype).max
        )
        return totals <= thresholds.astype(total_dtype)[:, None]

    return prefilter


def make_chebyshev_prefilter(items: np.ndarray) -> Prefilter:
    """Build a prefilter that keeps the items close to a probe in every coordinate.

    It uses range-encoded bitmaps: one per coordinate and quantization level, marking the items below that level.
    """
    low = items.min(axis=0)
    extent = np.ptp(items, axis=0)
    step = np.where(extent / _QUANTIZATION_LEVELS > 0, extent / _QUANTIZATION_LEVELS, 1)

    def quantize(matrix: np.ndarray) -> np.ndarray:
        return (
            np.clip((matrix - low) / step, 0, _QUANTIZATION_LEVELS - 1)
            .astype(np.uint8)
            .T
        )

    is_below = (
        np.ascontiguousarray(quantize(items))[:, None]
        < np.arange(_QUANTIZATION_LEVELS + 1, dtype=np.uint8)[:, None]
    )
    bitmaps = np.packbits(is_below.reshape(-1, len(items)), axis=1)
    offsets = np.arange(len(low))[:, None] * (_QUANTIZATION_LEVELS + 1)

    def prefilter(probes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        radii = bounds[:, None] * (1 + 1e-9)
        starts = offsets + quantize(probes - radii)
        stops = offsets + quantize(probes + radii) + 1
        candidate_bits = np.full((len(probes), bitmaps.shape[1]), 255, np.uint8)
        for group in spans(len(low), _COORDINATES_PER_GROUP):
            candidate_bits &= np.bitwise_and.reduce(bitmaps.take(stops[group], axis=0))
            candidate_bits &= ~np.bitwise_or.reduce(bitmaps.take(starts[group], axis=0))
        return np.unpackbits(candidate_bits, axis=1, count=len(items)).view(bool)

    return prefilter


def compute_pair_distances(
    probes: np.ndarray,
    items: np.ndarray,
    rows: np.ndarray,
    columns: np.ndarray,
    norm_fn: Callable[..., np.ndarray],
) -> Hits:
    """Return the given (probe, item) pairs as hits, with ``norm_fn`` of each pair's difference as the cost."""
    costs = np.empty(len(rows))
    for batch in spans(len(rows), TILE_COLUMNS):
        costs[batch] = norm_fn(probes[rows[batch]] - items[columns[batch]])
    return Hits(rows, columns, costs)
