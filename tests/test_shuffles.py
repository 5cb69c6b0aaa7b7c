"""Test how much data is shuffled when sorting and joining large tables."""

import re

import pytest

from reelkin.operators import skew, tokens
from reelkin.operators.catalog import RAW_COLUMNS, build_catalog
from reelkin.operators.centres import Centres
from reelkin.operators.features import CoreEncoder
from reelkin.plans import live_clusters


def get_query_plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


def make_raw_listings(spark, n_rows: int, title_expr: str):
    column_exprs = dict.fromkeys(RAW_COLUMNS, "'2000'") | {
        "title": title_expr,
        "duration": "concat(id, ' min')",
    }
    select_exprs = (f"{expr} AS {name}" for name, expr in column_exprs.items())
    return spark.range(n_rows).selectExpr(
        "id AS row_id", "'north' AS platform", *select_exprs
    )


@pytest.mark.parametrize("count", [200, 2 * skew.ROWS_PER_SLICE])
def test_catalog_sorted_by_id_adds_second_shuffle_only_for_skewed_titles(
    spark, capsys, count
):
    raw_df = make_raw_listings(spark, count, "IF(id < 150, id % 100, 7)")
    catalog_df = build_catalog(raw_df, sort_by=["title_id"])
    assert re.findall(
        r"Exchange (\w+)partitioning", get_query_plan(catalog_df, capsys)
    ) == ["range"] + ["hash"] * (count > 200)
    assert catalog_df.collect() == sorted(build_catalog(raw_df).collect())


@pytest.mark.parametrize("key_type", ["bigint", "int"])
def test_lookup_join_matches_int_and_bigint_keys(spark, key_type):
    facts_df = spark.createDataFrame([(3,), (3,), (None,), (-1,)], f"key {key_type}")
    joined_df = skew.lookup_join(
        facts_df, spark.range(100).selectExpr("id AS key", "2 * id AS value"), "key"
    )
    assert list(map(tuple, joined_df.orderBy("key").collect())) == [
        (None, None),
        (-1, None),
        (3, 6),
        (3, 6),
    ]


def test_upsert_joins_only_existing_rows_of_updated_titles(
    spark, workspace, monkeypatch
):
    match_counts = []

    def possible_matches_spy(*args):
        matches_df = skew.possible_matches(*args)
        match_counts.append(matches_df.count())
        return matches_df

    raw_df = make_raw_listings(spark, 50, "id")
    catalog_df = workspace.save_catalog(build_catalog(raw_df))
    vectors = (
        workspace.save_encoded(catalog_df, CoreEncoder.fit(catalog_df))
        .vectors()
        .scaled()
    )
    labelled_df = vectors.rows.selectExpr("*", "0 AS cluster")
    workspace.save_labels("given", labelled_df)
    workspace.save_centres("given", Centres.means_of(vectors.with_rows(labelled_df)))
    live_catalog = live_clusters.ClusteredCatalog(spark, workspace.path("live"))
    live_catalog.adopt(workspace, "given")
    monkeypatch.setattr(live_clusters, "possible_matches", possible_matches_spy)
    cdc_exprs = (
        "row_id AS update_id",
        "CAST(NULL AS timestamp_ntz) AS changed_at",
        "true AS removed",
    )
    live_catalog.upsert(raw_df.where("row_id < 2").selectExpr("*", *cdc_exprs))
    assert (
        match_counts == [2, 2]
        and live_catalog.labels().count() == live_catalog.features().count() == 48
    )


def test_top_tokens_sorts_only_occurrences_of_tied_top_tokens(spark, monkeypatch):
    sorted_tokens = set()

    def possible_matches_spy(df, *args):
        matches_df = skew.possible_matches(df, *args)
        if "position" in df.columns:
            sorted_tokens.update(row.token for row in matches_df.collect())
        return matches_df

    monkeypatch.setattr(tokens, "possible_matches", possible_matches_spy)
    titles = [
        ("t2", None, list("aaxyzb")),
        ("t1", None, list("zayx")),
        ("t3", "north", ["c"]),
    ]
    catalog_df = spark.createDataFrame(
        titles, "title_id string, platform string, genres array<string>"
    )
    top_df = (
        tokens.top_tokens(catalog_df, {"genres": 2}, ["platform"])
        .drop("list_name")
        .orderBy("platform", "rank")
    )
    assert list(map(tuple, top_df.collect())) == [
        (None, 1, "a", 3, 2),
        (None, 2, "z", 2, 2),
        ("north", 1, "c", 1, 1),
    ]
    assert sorted_tokens == set("xyz")
