"""Tests for near-duplicate detection on many large, highly similar flag sets."""

from fractions import Fraction
from itertools import combinations

import pyarrow as pa

from reelkin.functions.spaces import FlagSpace
from reelkin.operators import near_duplicates
from tests.builders import make_flag_df


def make_similar_sets(prefix):
    """Return all 780 sets of 38 out of 40 flags. Every pair has a cosine similarity above 0.9."""
    flags = [f"{prefix}{index:02d}" for index in range(40)]
    return {
        f"{prefix}{set_id:03d}": list(flag_set)
        for set_id, flag_set in enumerate(combinations(flags, 38))
    }


def test_tile_yields_pairs_in_batches_and_only_spanning_edges_for_families():
    sets = make_similar_sets("a")
    block = pa.table(
        {"name": list(sets), "weight": [1] * 780, "vector": list(sets.values())}
    )
    space = FlagSpace(tuple({flag for flag_set in sets.values() for flag in flag_set}))
    pair_batch_sizes, edge_batch_sizes = (
        list(
            map(
                len,
                near_duplicates._find_similar_pairs_in_tile(
                    space, Fraction(81, 100), 21, spanning, block, block
                ),
            )
        )
        for spanning in (False, True)
    )
    assert (
        sum(pair_batch_sizes) == 780 * 779 // 2
        and max(pair_batch_sizes) <= near_duplicates.PAIRS_PER_BATCH
    )
    assert sum(edge_batch_sizes) == 779


def test_families_of_large_sets_stay_connected_across_tiles(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "bitmap_block_rows", lambda space: 600)
    sets = make_similar_sets("a") | make_similar_sets("b")
    family_rows = near_duplicates.find_similarity_families(
        make_flag_df(spark, sets)
    ).collect()
    assert sorted(map(tuple, family_rows)) == [
        (key, f"{key[0]}000", 780) for key in sets
    ]
