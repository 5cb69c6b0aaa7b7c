"""Test cluster and vocabulary reports against hand-computed results."""

import pytest

from reelkin.operators import cluster_reports, tokens
from reelkin.operators.catalog import build_catalog
from reelkin.operators.centres import Centres
from reelkin.operators.labels import attach_labels
from reelkin.plans.live_clusters import ClusteredCatalog
from reelkin.sources.tables import create_local_df
from tests.builders import make_dense_df, listings, update

TITLES = [
    ("t1", "A", 0, ["x", "y"]),
    ("t2", "A", 0, ["x"]),
    ("t3", "B", 0, []),
    ("t4", "B", 1, ["y", "z"]),
]


@pytest.fixture
def labelled(spark):
    return create_local_df(
        spark,
        TITLES,
        "title_id string, platform string, cluster int, features array<string>",
    )


def assert_rows(df, expected):
    assert [tuple(row) for row in sorted(df.collect())] == [
        pytest.approx(row) for row in expected
    ]


def test_cluster_sizes_and_profiles(labelled):
    assert_rows(
        cluster_reports.cluster_sizes(labelled), [(0, 1, 3, 0.75), (1, 2, 1, 0.25)]
    )
    expected = [
        (0, 1, "x", 2 / 3),
        (0, 2, "y", 1 / 3),
        (0, 3, "w", 0),
        (1, 1, "y", 1),
        (1, 2, "z", 1),
        (1, 3, "w", 0),
    ]
    assert_rows(cluster_reports.profiles(labelled, ["w", "x", "y", "z"], 3), expected)


def test_distinctive_features_and_platform_distribution(labelled):
    expected = [(0, 1, "x", 2 / 3, 1 / 2, 4 / 3), (1, 1, "z", 1, 1 / 4, 4)]
    assert_rows(cluster_reports.distinctive_features(labelled, 1), expected)
    expected = [
        (0, "A", 2, 2 / 3, 1, 4 / 3),
        (0, "B", 1, 1 / 3, 1 / 2, 2 / 3),
        (1, "B", 1, 1, 1 / 2, 2),
    ]
    assert_rows(cluster_reports.platform_distribution(labelled), expected)


def test_cluster_separation_stats(spark):
    points = make_dense_df(spark, [[0], [2], [10], [13]], cluster=[0, 0, 1, 2])
    stats_df = cluster_reports.cluster_separation_stats(
        points.rows, Centres.means_of(points)
    )
    assert_rows(stats_df, [(0, 2, 2, 1, 9), (1, 1, 0, 2, 3), (2, 1, 0, 1, 3)])


def test_vocabulary_coverage_and_drift(labelled):
    catalog_df = labelled.withColumnRenamed("features", "genres")
    expected = [("genres", 1, 1, 2 / 5, 1, 1, 1, 1), ("genres", 9, 3, 1, 1, 3, 0, 0)]
    assert_rows(tokens.vocabulary_coverage(catalog_df, [1, 9], ["genres"]), expected)
    drift_df = tokens.vocabulary_drift(
        catalog_df, catalog_df.where("title_id <> 't2'"), {"genres": 1}
    )
    assert_rows(
        drift_df,
        [
            ("genres", "x", "left", 1, None, 2, 1),
            ("genres", "y", "entered", None, 1, 2, 2),
        ],
    )
