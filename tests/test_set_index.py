"""Test how much memory is retained after searching one block of flag sets."""

import tracemalloc

import numpy as np
import pyarrow as pa

from reelkin.functions import set_index
from reelkin.functions.set_metrics import COSINE
from reelkin.functions.spaces import BLOCK_BYTES, FlagSpace, split_into_lists


def test_search_with_many_rare_flags_is_exact_and_retains_bounded_memory(monkeypatch):
    monkeypatch.setattr(set_index, "MIN_SPARED_PAIRS", 0)
    flags = np.random.default_rng(0).integers(0, 100, (100_000, 10)) + 100 * np.arange(
        10
    )
    vectors = pa.chunked_array(
        [split_into_lists(pa.array(flags.ravel(), pa.int16()), np.full(len(flags), 10))]
    )
    tracemalloc.start()
    try:
        index = set_index.SetIndex(
            FlagSpace(tuple(map(str, range(1000)))), vectors, np.zeros(len(flags), int)
        )
        hits = index.closest(vectors[:300], COSINE, 5, -1)
        retained_bytes, _ = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert retained_bytes < BLOCK_BYTES
    assert hits.probes.tolist() == np.repeat(np.arange(300), 5).tolist()
    for probe_idx in range(0, 300, 10):
        expected = np.argsort(-(flags == flags[probe_idx]).sum(axis=1), kind="stable")[
            :5
        ]
        assert hits.items[hits.probes == probe_idx].tolist() == expected.tolist()
