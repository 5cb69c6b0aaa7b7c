"""Test how large tables are encoded and partitioned into per-task tiles."""

from itertools import combinations

import numpy as np
import pytest

from reelkin.functions.spaces import FlagSpace
from reelkin.operators import neighbors, subset_search, tiles
from reelkin.operators.vectors import VectorTable
from tests.builders import make_dense_df, make_flag_df, random_sets


class ScanIntercepted(Exception):
    """Raised instead of running a scan, with the scan's tiling and items as its args."""


@pytest.fixture
def first_scan(monkeypatch):
    def intercept_scan(tiling, probes, items, kernel, schema):
        raise ScanIntercepted(tiling, items)

    def run_until_scan(operator, *args):
        with pytest.raises(ScanIntercepted) as exc_info:
            operator(*args)
        return exc_info.value.args

    monkeypatch.setattr(tiles.Tiling, "scan", intercept_scan)
    return run_until_scan


@pytest.fixture(scope="module")
def vectors(spark):
    return make_dense_df(
        spark,
        np.random.default_rng(0).normal(size=(20_000, 2)),
        cluster=[0, 1] * 10_000,
    )


def test_flags_are_encoded_as_smallints_before_tile_scan(spark, first_scan):
    sets = random_sets(20, seed=1)
    table = make_flag_df(spark, sets)
    _, items_df = first_scan(neighbors.find_neighbors, table.rows, table)
    assert dict(items_df.dtypes)["vector"] == "array<smallint>"
    assert {
        row.id: [table.space.names[flag_idx] for flag_idx in row.vector]
        for row in items_df.collect()
    } == sets


def test_dense_search_partitions_items_across_tasks(first_scan, vectors):
    tiling, _ = first_scan(neighbors.find_neighbors, vectors.rows, vectors)
    assert tiling.item_blocks == tiling.probe_blocks == (2,)


def test_scan_with_few_probes_partitions_flag_sets_instead_of_replicating(
    spark, first_scan, monkeypatch
):
    monkeypatch.setattr(subset_search, "SUBSET_BUDGETS", ())
    flag_names = tuple(f"flag {i:02d}" for i in range(52))
    df = spark.createDataFrame(
        enumerate(map(list, combinations(flag_names, 3))),
        "key long, vector array<string>",
    )
    tiling, _ = first_scan(
        neighbors.find_neighbors,
        df.where("key < 300"),
        VectorTable(df, "key", FlagSpace(flag_names)),
    )
    assert tiling.item_blocks == tiling.probe_blocks == (2,)
