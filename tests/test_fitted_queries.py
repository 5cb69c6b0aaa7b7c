"""Tests for queries with no SQL equivalent, checked against brute force on the edge-case tables."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelkin.operators import tokens
from reelkin.operators.classification import predict_labels
from reelkin.queries import inputs, labels
from reelkin.queries.dense_sql import DENSE_NEIGHBORS
from reelkin.queries.exports_sql import CATALOG_FROM_CSV
from reelkin.queries.features_sql import CAST_FEATURES, CONFIGURED_FEATURES
from reelkin.queries.inputs_sql import SHARED_CTES
from reelkin.queries.labels_sql import SILHOUETTE_BY_TITLE
from tests import brute_force
from tests.compare import run_sql


@pytest.fixture(scope="module")
def sql(awkward_dir):
    return lambda statement: sort_by_keys(run_sql(statement, awkward_dir).to_pandas())


@pytest.fixture(scope="module")
def titles(sql):
    return sql(f"{SHARED_CTES} FROM core LEFT JOIN labelled USING (title_id)")


@pytest.fixture(scope="module")
def matrix(titles):
    return brute_force.build_flag_matrix(titles.features)


def sort_by_keys(pdf):
    return pdf.sort_values(
        [key for key in ("title_id", "vec_id", "rank") if key in pdf], ignore_index=True
    )


def test_sketches_stay_within_error_bounds_on_long_tailed_data(spark):
    cast_list_expr = (
        "array(concat('extra ', id), concat('star ', int(log2(id + 1)))) AS cast_list"
    )
    catalog_df = spark.range(2**18 - 1).selectExpr("'A' AS platform", cast_list_expr)
    cardinality = tokens.estimate_cardinality(
        catalog_df, ["platform"], ["cast_list"]
    ).first()
    assert cardinality.n_distinct == pytest.approx(2**18 + 17, rel=0.02)
    top_tokens = sorted(
        tokens.estimate_top_tokens(catalog_df, "cast_list", 5).collect()
    )
    assert [row.token for row in top_tokens] == [
        f"star {power}" for power in range(17, 12, -1)
    ]
    assert [row.occurrences for row in top_tokens] == pytest.approx(
        [2**power for power in range(17, 12, -1)], abs=8
    )


def test_predictions_outperform_nearest_centroid_baseline_on_held_out_titles(
    spark, sample_dir
):
    predictions = sort_by_keys(labels.predict_labels(spark, sample_dir).toPandas())
    matrix = brute_force.build_flag_matrix(
        sort_by_keys(
            run_sql(f"{SHARED_CTES} FROM core", sample_dir).to_pandas()
        ).features
    )
    train = predictions[predictions.usage == "train"]
    test = predictions[predictions.usage == "test"]
    centroids = brute_force.cluster_means(matrix[train.index], train.label.to_numpy())
    baseline_labels = np.unique(train.label)[
        brute_force.squared_distances(matrix[test.index], centroids).argmin(axis=1)
    ]
    assert set(test.title_id.str[-1]) == set("0123") and set(
        predictions.predicted
    ) <= set(train.label)
    assert (
        (test.predicted == test.label).mean()
        > (baseline_labels == test.label).mean()
        > 0.5
    )


def test_held_out_labels_do_not_leak_into_training(spark, awkward_dir):
    bundle = inputs.fit_feature_bundle(spark, awkward_dir)
    labels_df = inputs.labels(spark, awkward_dir)
    is_held_out = F.col("title_id").rlike("[0-3]$")
    altered_labels_df = labels_df.withColumn(
        "cluster", F.when(is_held_out, 55).otherwise(F.col("cluster"))
    )
    expected_df, actual_df = (
        predict_labels(bundle, df).rows.select("title_id", "predicted")
        for df in (labels_df, altered_labels_df)
    )
    assert sorted(expected_df.collect()) == sorted(actual_df.collect())
    assert (
        predict_labels(bundle, labels_df.where(is_held_out))
        .rows.where("predicted IS NOT NULL")
        .isEmpty()
    )
