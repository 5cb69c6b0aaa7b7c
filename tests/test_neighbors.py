"""Test exact and approximate nearest neighbour search against brute-force results."""

from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from reelkin.functions import bitmaps, set_index, set_metrics, spaces
from reelkin.functions.spaces import FlagSpace
from reelkin.functions.vector_metrics import (
    VECTOR_METRICS,
    VectorIndex,
    VectorMetric,
    minkowski,
)
from reelkin.operators import exact, near_duplicates, skew, subset_search, tiles
from reelkin.operators.approximate import approximate_search
from reelkin.operators.catalog import build_catalog
from reelkin.operators.features import FeatureBundle
from reelkin.operators.fitted_metrics import fit_metrics
from reelkin.operators.neighbors import (
    run_knn_queries,
    find_neighbors,
    find_neighbors_for_key,
)
from reelkin.operators.search import Search, SearchableItems
from reelkin.sources.tables import create_local_df
from tests import brute_force
from tests.builders import make_dense_df, make_flag_df, listings, random_sets, update

SET_METRICS = [
    "cosine",
    "euclidean",
    "hamming",
    "chebyshev",
    "jaccard",
    "dice",
    "correlation",
]


def collect_neighbor_lists(neighbors_df, key_col, value_col="neighbor_id"):
    neighbor_lists = defaultdict(list)
    for row in sorted(neighbors_df.toArrow().to_pylist(), key=lambda row: row["rank"]):
        neighbor_lists[row["metric"], row[key_col]].append(row[value_col])
    return neighbor_lists


@pytest.fixture
def many_tiles(monkeypatch):
    monkeypatch.setattr(bitmaps, "_MAX_BLOCK_ROWS", 70)
    monkeypatch.setattr(spaces, "BLOCK_BYTES", 4000)
    monkeypatch.setattr(tiles, "FAN_IN", 2)
    monkeypatch.setattr(skew, "ROWS_PER_SLICE", 20)


@pytest.fixture
def scanned(monkeypatch):
    """Record the fraction of a search's probes passed to each full scan."""
    probe_fractions, original_scan = [], Search.scan

    def scan_spy(search, probes, n_probes):
        probe_fractions.append(n_probes / search.probes.count)
        return original_scan(search, probes, n_probes)

    monkeypatch.setattr(Search, "scan", scan_spy)
    return probe_fractions


@pytest.mark.parametrize("with_owners", [False, True])
@pytest.mark.parametrize(
    "method", ["one tile", "many tiles", "subsets", "deeper subsets"]
)
def test_set_search_matches_brute_force_for_all_metrics(
    request, spark, monkeypatch, scanned, method, with_owners
):
    if method == "many tiles":
        request.getfixturevalue("many_tiles")
    if "tile" in method:
        monkeypatch.setattr(subset_search, "SUBSET_BUDGETS", ())
    if method == "deeper subsets":
        monkeypatch.setattr(subset_search, "PAIRS_PER_SUBSET", 0)
        monkeypatch.setattr(subset_search, "SUBSET_BUDGETS", (7, 30))
    sets = random_sets(240, seed=2, width=10)
    owners = {key: min(i % 5, 2) if with_owners else key for i, key in enumerate(sets)}
    table = make_flag_df(
        spark, sets, **({"owner": owners.values()} if with_owners else {})
    )
    actual = collect_neighbor_lists(
        find_neighbors(table.rows, table, 4, SET_METRICS), "title_id"
    )
    for key, vector in sets.items():
        candidates = {
            item_id: flags
            for item_id, flags in sets.items()
            if owners[item_id] != owners[key]
        }
        for metric in SET_METRICS:
            assert actual[metric, key] == brute_force.nearest_sets(
                vector, candidates, 4, metric, 10
            ), (metric, vector)
    most_probes_skipped_scan = scanned[0] < 0.5
    assert most_probes_skipped_scan == ("subsets" in method)


def test_large_k_queries_run_separately_and_subset_index_is_reused(spark, many_tiles):
    sets = random_sets(240, seed=2, width=10)
    items = SearchableItems.of(make_flag_df(spark, sets), 5)
    keys = list(sets)[:3]
    query_rows = [
        (key, sets[key], "cosine", k, key) for key, k in zip(keys, (4, 150, 2**31 - 1))
    ]
    queries_df = create_local_df(
        spark,
        query_rows,
        "id string, vector array<string>, metric string, k int, skip string",
    )
    actual = collect_neighbor_lists(
        run_knn_queries(queries_df, items, ["cosine"]), "id"
    )
    for key, vector, _, k, _ in query_rows:
        candidates = {
            item_id: flags for item_id, flags in sets.items() if item_id != key
        }
        assert actual["cosine", key] == brute_force.nearest_sets(vector, candidates, k)
    (index,) = items.subset_indexes.values()
    run_knn_queries(queries_df.where("k = 4"), items, ["cosine"])
    assert list(items.subset_indexes.values()) == [index]


def test_one_off_search_indexes_only_queried_subsets(spark, monkeypatch):
    subset_counts = []
    original_shortlist = subset_search.shortlist

    def shortlist_spy(entries_df, *args):
        subset_counts.append(entries_df.select("subset").distinct().count())
        return original_shortlist(entries_df, *args)

    monkeypatch.setattr(subset_search, "shortlist", shortlist_spy)
    sets = random_sets(240, seed=2, width=10)
    table = make_flag_df(spark, sets)
    key = next(key for key, flags in sets.items() if len(flags) == 4)
    actual = collect_neighbor_lists(
        find_neighbors(
            table.rows.where(f"title_id = '{key}'"), table, 4, include_self=True
        ),
        "title_id",
    )
    assert actual["cosine", key] == brute_force.nearest_sets(sets[key], sets, 4)
    assert 0 < subset_counts[0] < 2**4


@pytest.mark.parametrize("metric", SET_METRICS)
@pytest.mark.parametrize("need", [1, 5, 500])
def test_rare_flag_pruning_matches_brute_force(monkeypatch, metric, need):
    monkeypatch.setattr(set_index, "MIN_SPARED_PAIRS", 0)
    items = list(random_sets(400, seed=9, width=20).values())
    probes = [*random_sets(40, seed=10, width=20).values(), ["f00", "unused"]]
    space = FlagSpace((*items[-1], "unused"))
    owners = np.arange(400) % 3
    index = set_index.SetIndex(space, pa.array(items), owners)
    hits = index.closest(
        pa.array(probes), set_metrics.SET_METRICS[metric], need, owner=1
    )
    candidates = {i: flags for i, flags in enumerate(items) if owners[i] != 1}
    for i, vector in enumerate(probes):
        assert hits.items[hits.probes == i].tolist() == brute_force.nearest_sets(
            vector, candidates, need, metric, 21
        )


def test_dense_search_excludes_items_with_same_owner(spark):
    table = make_dense_df(spark, [[0], [1], [3], [7]], owner=[1, 1, 2, 3])
    actual = collect_neighbor_lists(
        find_neighbors(table.rows, table, 3, ["l1"]), "vec_id"
    )
    assert [actual["l1", vec_id] for vec_id in range(4)] == [
        [2, 3],
        [2, 3],
        [1, 0, 3],
        [2, 1, 0],
    ]


def test_set_search_handles_hundreds_of_flags(spark):
    sets = random_sets(20, seed=3, width=700, largest=600)
    table = make_flag_df(spark, sets)
    actual = collect_neighbor_lists(
        find_neighbors(table.rows, table, 30, include_self=True), "title_id"
    )
    assert all(
        actual["cosine", key] == brute_force.nearest_sets(sets[key], sets, 30)
        for key in sets
    )


def test_single_key_search_matches_brute_force_for_all_metrics(spark):
    sets = random_sets(40, seed=4)
    key = list(sets)[5]
    for metric in SET_METRICS:
        actual = find_neighbors_for_key(
            make_flag_df(spark, sets), key, 50, metric, include_self=True
        ).collect()
        assert [row.neighbor_id for row in actual] == brute_force.nearest_sets(
            sets[key], sets, 50, metric, 12
        )


def test_dense_search_supports_builtin_fitted_and_custom_metrics(spark, many_tiles):
    rng = np.random.default_rng(5)
    matrix = rng.normal(size=(110, 5)) @ rng.normal(size=(5, 5))
    table = make_dense_df(spark, matrix)
    precision = np.linalg.inv(np.cov(matrix.T))
    reference_metrics = {
        "sqeuclidean": lambda x, y: np.square(x - y).sum(axis=1),
        "canberra": lambda x, y: (abs(x - y) / (abs(x) + abs(y))).sum(axis=1),
        "braycurtis": lambda x, y: abs(x - y).sum(axis=1) / abs(x + y).sum(axis=1),
        "correlation": lambda x, y: 1 - np.corrcoef(x, y)[0, 1:],
        "seuclidean": lambda x, y: np.sqrt(
            (np.square(x - y) / matrix.var(axis=0, ddof=1)).sum(axis=1)
        ),
        "mahalanobis": lambda x, y: np.sqrt(
            ((x - y) @ precision * (x - y)).sum(axis=1)
        ),
        "cubic": lambda x, y: np.cbrt((abs(x - y) ** 3).sum(axis=1)),
        "first coordinate": lambda x, y: abs(x[0] - y[:, 0]),
    }
    metrics = VECTOR_METRICS | fit_metrics(table)
    metrics["cubic"] = minkowski(3)
    metrics["first coordinate"] = VectorMetric.pairwise(
        lambda probes, items: abs(probes[:, :1] - items[:, 0])
    )
    neighbors_df = find_neighbors(
        table.rows, table, 3, {name: metrics[name] for name in reference_metrics}
    )
    scores = collect_neighbor_lists(neighbors_df, "vec_id", "score")
    for name, distance_fn in reference_metrics.items():
        for vec_id, vector in enumerate(matrix):
            assert scores[name, vec_id] == pytest.approx(
                -np.sort(distance_fn(vector, matrix))[1:4]
            ), name


@pytest.mark.parametrize(
    "metric, order, is_grouped",
    [
        ("cosine", 2, True),
        ("l2", 2, True),
        ("l1", 1, True),
        ("chebyshev", np.inf, True),
        ("l2", 2, False),
    ],
)
def test_large_dense_search_prunes_cells_and_stays_exact(
    spark, monkeypatch, scanned, metric, order, is_grouped
):
    monkeypatch.setattr(exact, "MAX_SCANNED_PAIRS", 0)
    rng = np.random.default_rng(11)
    matrix = (
        rng.normal(size=(500, 8))
        + is_grouped * 6 * rng.normal(size=(9, 8))[np.arange(500) % 9]
    )
    matrix[:20], matrix[20] = matrix[0], 0
    table = make_dense_df(spark, matrix)
    normalized = brute_force.l2_normalize(matrix)
    actual = collect_neighbor_lists(
        find_neighbors(table.rows, table, 6, [metric], include_self=True), "vec_id"
    )
    for i in range(500):
        costs = (
            -normalized @ normalized[i]
            if metric == "cosine"
            else np.linalg.norm(matrix - matrix[i], order, axis=1)
        )
        assert (
            actual[metric, i] == np.argsort(costs.round(9), kind="stable")[:6].tolist()
        )
    assert scanned == ([] if is_grouped else [1])


def test_boolean_distance_metrics():
    # Nonzero positions: 2 in both vectors, 1 in the probe only, 2 in the item only, 3 in neither.
    probe = np.array([[1.0, 2, 1, 0, 0, 0, 0, 0]])
    item = np.array([[1.0, 1, 0, 1, 1, 0, 0, 0]])
    expected = {
        "jaccard": 3 / 5,
        "dice": 3 / 7,
        "rogerstanimoto": 6 / 11,
        "russellrao": 6 / 8,
        "sokalsneath": 6 / 8,
    }
    expected |= {"yule": 4 / 8, "hamming": 4 / 8}
    for name, distance in expected.items():
        assert VectorIndex(VECTOR_METRICS[name], item, np.zeros(1)).closest(
            probe, 1, -1
        ).costs == [distance], name


@pytest.mark.parametrize(
    "metric, order", [("euclidean", 2), ("manhattan", 1), ("chebyshev", np.inf)]
)
@pytest.mark.parametrize(
    "data",
    ["far from the origin", "two distant clouds", "ties", "wild scales", "all equal"],
)
def test_low_precision_prefilter_preserves_exact_neighbors(data, metric, order):
    rng = np.random.default_rng(6)
    noise = rng.normal(size=(3073, 4))
    matrix = {
        "far from the origin": 1e6 + noise * 1e-3,
        "two distant clouds": 1e5 * np.sign(noise[:, :1]) + noise * 1e-2,
        "ties": np.rint(noise * 2),
        "wild scales": noise
        * 10.0 ** np.sort(rng.integers(-30, 30, (3073, 1)), axis=0),
        "all equal": noise * 0 + 7,
    }[data]
    probes, owners = matrix[::50], np.arange(3073) % 4
    hits = VectorIndex(VECTOR_METRICS[metric], matrix, owners).closest(
        probes, need=5, owner=3
    )
    for i, probe in enumerate(probes):
        distances = np.where(
            owners == 3, np.inf, np.linalg.norm(matrix - probe, order, axis=1)
        )
        assert (
            hits.items[hits.probes == i].tolist()
            == np.argsort(distances.round(9), kind="stable")[:5].tolist()
        )


@pytest.mark.parametrize("n_blobs", [1, 40])
def test_approximate_search_meets_recall_target_on_clustered_and_unclustered_data(
    spark, n_blobs
):
    rng = np.random.default_rng(7)
    matrix = (
        rng.normal(size=(3000, 16))
        + (n_blobs > 1) * 4 * rng.normal(size=(40, 16))[np.arange(3000) % 40]
    )
    matrix[:500], matrix[500] = matrix[0], 0
    table = make_dense_df(spark, matrix)
    actual = (
        find_neighbors(table.rows, table, strategy=approximate_search)
        .drop("vector")
        .toPandas()
    )
    similarities = brute_force.l2_normalize(matrix) @ brute_force.l2_normalize(matrix).T
    np.fill_diagonal(similarities, -2)
    assert (
        len(actual) == len(actual.drop_duplicates(["vec_id", "neighbor_id"])) == 30_000
    )
    np.testing.assert_allclose(
        actual.score, similarities[actual.vec_id, actual.neighbor_id], atol=1e-12
    )
    assert (
        actual.score >= np.sort(similarities)[actual.vec_id, -10] - 1e-6
    ).mean() >= 0.93


def test_approximate_search_returns_k_neighbors_for_outliers(spark):
    # Vectors in the twelve tight clusters only need to search one cell, while the four outliers get their own cells.
    matrix = np.eye(16)[
        [*(np.arange(480) % 12), 12, 13, 14, 15]
    ] + np.random.default_rng(8).normal(0, 1e-3, (484, 16))
    table = make_dense_df(spark, matrix)
    ranks = collect_neighbor_lists(
        find_neighbors(table.rows, table, strategy=approximate_search), "vec_id", "rank"
    )
    assert list(ranks.values()) == [list(range(1, 11))] * 484


@pytest.mark.parametrize("max_subsets", [8, 2048])
def test_near_duplicate_pairs_match_brute_force(spark, monkeypatch, max_subsets):
    monkeypatch.setattr(near_duplicates, "MAX_SUBSETS", max_subsets)
    sets = random_sets(200, seed=8, largest=12)
    group_ids = {
        frozenset(flags): key
        for key, flags in sorted(sets.items(), reverse=True)
        if flags
    }
    similar_pairs = [
        (a, b)
        for a, b in combinations(group_ids, 2)
        if 16 * len(a & b) ** 2 >= 9 * len(a) * len(b)
    ]
    actual = near_duplicates.find_near_duplicate_pairs(
        make_flag_df(spark, sets), threshold=0.75
    ).collect()
    assert sorted([row.group_a, row.group_b] for row in actual) == sorted(
        sorted([group_ids[a], group_ids[b]]) for a, b in similar_pairs
    )
