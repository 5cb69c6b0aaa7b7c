"""Test the skew-handling operators that spread hot keys across tasks."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelkin.operators import components, profiling, skew
from reelkin.operators.ranking import (
    collect_bounded,
    add_row_numbers,
    seeded_sample,
    top_n_per_group,
)
from reelkin.queries import inputs
from reelkin.sources.tables import create_local_df
from tests import brute_force
from tests.builders import temporary_spark_conf
from tests.compare import physical_plan


@pytest.fixture
def facts(spark):
    """Return a skewed 30,000-row fact table in which a third of the keys are 0 and some are null."""
    return spark.range(30_000).selectExpr(
        "id", "nullif(IF(id % 3 = 0, 0, id % 500), 7) AS key"
    )


@pytest.fixture
def plain_shuffles(spark):
    """Disable auto-broadcast and AQE so small test tables are partitioned like large ones."""
    with temporary_spark_conf(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        yield


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_spreads_hot_key_and_matches_plain_join(
    spark, facts, plain_shuffles, monkeypatch, how
):
    monkeypatch.setattr(skew, "ROWS_PER_SLICE", 300)
    lookup_df = spark.range(400).selectExpr("id AS key", "-id AS value")
    actual = (
        skew.salted_join(facts, lookup_df, ["key"], how)
        .withColumn("task", F.spark_partition_id())
        .toPandas()
    )
    assert actual[actual.key == 0].task.value_counts().max() < 3000
    expected = facts.join(lookup_df, "key", how).orderBy("id").toPandas()
    assert (
        actual.drop(columns="task")
        .sort_values("id", ignore_index=True)
        .equals(expected)
    )


@pytest.mark.parametrize("limit, is_broadcast", [(400, True), (399, False)])
def test_dimension_join_broadcasts_only_within_row_limit(
    spark, facts, plain_shuffles, monkeypatch, limit, is_broadcast
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", limit)
    joined_df = skew.dimension_join(facts, spark.range(400).toDF("key"), ["key"])
    assert joined_df.count() == facts.where("key < 400").count()
    assert ("Broadcast" in physical_plan(joined_df)) == is_broadcast


@pytest.mark.parametrize("n", [3, 1500])
def test_top_n_per_group(facts, n):
    top_rows = (
        top_n_per_group(facts, ["key"], [F.desc("id")], n)
        .where("key = 0")
        .orderBy("rank")
        .collect()
    )
    expected = sorted(
        (row.id for row in facts.where("key = 0").collect()), reverse=True
    )[:n]
    assert [(row.rank, row.id) for row in top_rows] == list(
        enumerate(expected, start=1)
    )


def test_catalog_deduplicates_before_shuffle_and_prunes_unused_columns(
    spark, sample_dir
):
    plan = physical_plan(
        inputs.build_lazy_catalog(spark, sample_dir).select("title_id", "genres")
    )
    assert "row_number(), 1, Partial" in plan
    assert "cast_txt" not in plan and "description" not in plan


def test_row_numbers_are_consecutive_across_range_partitions(facts, plain_shuffles):
    assert (
        add_row_numbers(facts, [F.desc("id")]).where("position <> 30000 - id").isEmpty()
    )
    three_keys_df = facts.withColumn("key", F.col("id") % 3)
    assert (
        add_row_numbers(three_keys_df, ["id"], within="key")
        .where("position = id DIV 3 + 1")
        .count()
        == 30_000
    )


def test_quartiles_are_exact_across_partitions(facts, plain_shuffles):
    df = facts.selectExpr("IF(key = 0, NULL, id % 2) AS source", "id * id % 9973 AS x")
    pandas_df = df.toPandas().fillna(-1)
    summary = profiling.describe(df, ["x"], ["source"]).fillna(-1, "source").collect()
    assert sorted(row.source for row in summary) == [-1, 0, 1]
    for row in summary:
        values = pandas_df.x[pandas_df.source == row.source]
        expected = [
            len(values),
            values.mean(),
            values.std(),
            *np.percentile(values, [0, 25, 50, 75, 100]),
        ]
        assert list(row)[2:] == pytest.approx(expected)


def test_seeded_sample_has_exact_size_and_is_uniform_and_deterministic(facts):
    sampled_rows = seeded_sample(facts, "id").collect()
    assert len(set(sampled_rows)) == 5000
    assert sum(row.key == 0 for row in sampled_rows) / 5000 == pytest.approx(
        1 / 3, abs=0.02
    )
    assert seeded_sample(facts.repartition(3), "id").collect() == sampled_rows
    assert (
        len(set(seeded_sample(facts, "id", seed=1).collect()) & set(sampled_rows))
        < 1000
    )


def test_collect_bounded_raises_above_row_limit(facts):
    with pytest.raises(ValueError, match="more than 10 facts"):
        collect_bounded(facts, 10, "facts")


@pytest.mark.parametrize("partitions", [1, 40])
def test_connected_components_of_path_and_star_graphs(spark, partitions):
    nodes = random.Random(3).sample(range(1000), 400)
    edges = [
        *zip(nodes[:199], nodes[1:200]),
        *((nodes[200], node) for node in nodes[200:380]),
    ]
    edges += [*zip(nodes[380::2], nodes[381::2])] * 2
    components_df = components.connected_components(
        create_local_df(spark, edges, "x int, y int").repartition(partitions)
    )
    assert sorted(components_df.collect()) == sorted(
        brute_force.connected_components(edges).items()
    )
