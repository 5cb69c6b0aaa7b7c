"""A log-frequency Bloom filter (Talbot and Osborne, 2007), which approximates counts using only membership tests.

Each count is quantized to a logarithmic level, and the events (key, 1) through (key, level) are inserted. A lookup
probes successive levels until the first miss, so it can overestimate a level but never underestimate it.

The filter is partitioned into segments, each built by one task and sized for its own events. The upper 32 bits of a key
select the segment, and the lower 32 bits (the tag) identify the key within it. An event's bits share one machine word.
"""

from dataclasses import dataclass
from itertools import pairwise
from math import ceil, log
from typing import NamedTuple

import numpy as np

from reelkin.llm.batches import mix64, find_run_starts

_MAX_COUNT = 2**62

# Bits needed to index all 64**3 ways to pick three bits of a word. Each event sets two such patterns.
_PATTERN_BITS = 18


@dataclass(frozen=True)
class LogFrequencyCode:
    """Quantizes counts into levels that each span a factor of ``base``. 16 bits per event give ~0.4% false positives."""

    base: float = 1.5
    bits_per_event: int = 16

    def __post_init__(self):
        if self.base <= 1 or self.bits_per_event < 1:
            raise ValueError("base must be above 1 and bits_per_event at least 1")

    def steps(self) -> np.ndarray:
        """Return the minimum count of each level, starting at level 1."""
        return np.unique(
            np.ceil(
                self.base
                ** np.arange(ceil(log(_MAX_COUNT, self.base)) + 1, dtype=float)
            )
        )

    def estimates(self) -> np.ndarray:
        """Return the estimated count of each level (the geometric mean of its bounds), starting at level 0."""
        thresholds = self.steps()
        return np.append(0, np.sqrt(thresholds[:-1] * (thresholds[1:] - 1)))

    def level_type(self) -> np.dtype:
        """Return the smallest dtype that can represent every level."""
        return np.min_scalar_type(len(self.steps()))

    def build_segment(
        self, tags: np.ndarray, counts_by_field: list[np.ndarray]
    ) -> np.ndarray:
        """Build a segment's bit array, as 64-bit words, storing one count per tag and field."""
        levels_by_field = [
            np.searchsorted(self.steps(), counts, "right") for counts in counts_by_field
        ]
        words = np.zeros(
            sum(int(levels.sum()) for levels in levels_by_field)
            * self.bits_per_event
            // 64
            + 1,
            np.uint64,
        )
        patterns = _patterns()
        for field, levels in enumerate(levels_by_field):
            active = np.arange(len(tags))
            for level in range(1, levels.max(initial=0) + 1):
                active = active[levels[active] >= level]
                np.bitwise_or.at(
                    words,
                    *_hash_events(tags[active], field, level, len(words), patterns)
                )
        return words


class LogFrequencyFilter:
    """A filter whose segments are concatenated in ``words``. ``sizes`` holds the number of words in each segment."""

    def __init__(self, code: LogFrequencyCode, words: np.ndarray, sizes: np.ndarray):
        self._estimates = code.estimates()
        self._level_type = code.level_type()
        self._patterns = _patterns()
        self._words = words
        self._sizes = sizes.astype(np.uint64)
        self._starts = np.cumsum(sizes) - sizes

    def counts(self, keys: np.ndarray, field: int) -> np.ndarray:
        """Return the estimated count of each key in a field, or 0 if the key is not found."""
        return self._estimates[self.levels(keys, field)]

    def levels(self, keys: np.ndarray, field: int) -> np.ndarray:
        """Return the level of each key in a field, as an index into ``LogFrequencyCode.estimates``."""
        segments = get_segments(keys, len(self._sizes))
        levels = np.zeros(len(keys), self._level_type)
        active = np.flatnonzero(self._sizes[segments])
        tags = get_tags(keys[active])
        segments = segments[active]
        for level in range(1, len(self._estimates)):
            if not len(active):
                break
            word_indices, masks = _hash_events(
                tags, field, level, self._sizes[segments], self._patterns
            )
            matched = np.flatnonzero(
                self._words[self._starts[segments] + word_indices] & masks == masks
            )
            active = active[matched]
            tags = tags[matched]
            segments = segments[matched]
            levels[active] = level
        return levels


class LevelCache(NamedTuple):
    """Cached filter levels for a subset of keys. ``tags`` is sorted per segment; ``starts`` holds segment offsets."""

    tags: np.ndarray
    levels: np.ndarray
    starts: np.ndarray

    def find(self, addresses: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up sorted addresses, returning a mask of cache hits and the levels of those hits."""
        segments = addresses >> 32
        tags = addresses.astype(np.uint32)
        indices = np.empty_like(addresses)
        for run_start, run_stop in pairwise(
            [*find_run_starts(segments), len(segments)]
        ):
            start, stop = self.starts[segments[run_start] : segments[run_start] + 2]
            indices[run_start:run_stop] = start + self.tags[start:stop].searchsorted(
                tags[run_start:run_stop]
            )
        is_cached = indices < self.starts[segments + 1]
        is_cached[np.flatnonzero(is_cached)] = (
            self.tags[indices[is_cached]] == tags[is_cached]
        )
        return is_cached, self.levels[indices[is_cached]]


def get_segments(keys: np.ndarray, n_segments: int) -> np.ndarray:
    """Return the segment index of each key. The mapping preserves sort order."""
    return ((keys >> 32) * np.uint64(n_segments) >> 32).view(np.int64)


def get_tags(keys: np.ndarray) -> np.ndarray:
    """Return the lower 32 bits of each key, which identify it within its segment."""
    return keys.astype(np.uint32).view(np.int32)


def get_addresses(keys: np.ndarray, n_segments: int) -> np.ndarray:
    """Pack each key's segment and tag into the upper and lower 32 bits of one integer."""
    return get_segments(keys, n_segments) << 32 | keys.astype(np.uint32)


def _hash_events(
    tags: np.ndarray, field: int, level: int, n_words, patterns: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    hashes = mix64(tags.view(np.uint32) | np.uint64(level << 40 | field << 32))
    signed_hashes = hashes.view(np.int64)
    index_mask = len(patterns) - 1
    word_indices = (hashes >> 2 * _PATTERN_BITS) * n_words >> 64 - 2 * _PATTERN_BITS
    return (
        word_indices.view(np.int64),
        patterns[signed_hashes & index_mask]
        | patterns[signed_hashes >> _PATTERN_BITS & index_mask],
    )


def _patterns() -> np.ndarray:
    bits = np.uint64(1) << np.arange(64, dtype=np.uint64)
    return (bits[:, None, None] | bits[:, None] | bits).ravel()
