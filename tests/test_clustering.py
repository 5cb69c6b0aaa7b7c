"""Tests for k-means, Ward's method and silhouette scores against brute-force implementations."""

from dataclasses import replace

import numpy as np
import pytest
from reelkin.operators.labels import adjusted_rand_index, align_labels
from reelkin.sources.tables import create_local_df
from tests import brute_force
from tests.builders import random_sets

COLLINEAR_POINTS = [[0], [1], [4], [6]]


def collect_in_key_order(df, column):
    return np.array([row[column] for row in sorted(df.collect())])


def sorted_sets(n, seed):
    return dict(sorted(random_sets(n, seed).items()))


def test_adjusted_rand_index_is_invariant_to_relabelling(spark):
    labels_df = create_local_df(
        spark,
        [(n % 3, 9 - n % 3, n % 4 // 2, 0) for n in range(20)],
        "a int, b int, c int, d int",
    )
    expected = brute_force.adjusted_rand_index(
        np.arange(20) % 3, np.arange(20) % 4 // 2
    )
    assert [adjusted_rand_index(labels_df, *pair) for pair in ("ab", "ac")] == [
        1,
        pytest.approx(expected),
    ]
    assert adjusted_rand_index(labels_df.withColumn("e", labels_df.d), "d", "e") == 1


def test_strict_alignment_rejects_unlabelled_title(spark):
    titles_df = create_local_df(spark, ["a", "b"], "title_id string")
    labels_df = create_local_df(
        spark, [("a", 1), ("b", None), ("c", 2)], "title_id string, cluster int"
    )
    with pytest.raises(ValueError, match="such as b"):
        align_labels(titles_df, labels_df, strict=True)
    assert (
        align_labels(titles_df.limit(1), labels_df, strict=True)
        .where("status = 'extra'")
        .count()
        == 2
    )
