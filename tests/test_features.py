"""Tests for vocabularies, encoders, feature table views and descriptive statistics."""

from itertools import combinations

import pytest

from reelkin.functions import flags
from reelkin.operators import cooccurrence, features, profiling, tokens
from reelkin.operators.catalog import (
    build_catalog,
    deduplicate_listings,
    with_parsed_details,
)
from reelkin.operators.features import CastEncoder, CoreEncoder, FeatureBundle
from reelkin.operators.vectors import normalize_vector
from reelkin.queries import features_sql
from reelkin.queries.features import encode_pinned, source_order_features
from reelkin.settings import CastSettings, CoreSettings
from reelkin.sources.scratch import materialize
from reelkin.sources.tables import create_local_df
from tests import builders
from tests.builders import collect_as_dict, listings
from tests.compare import assert_same_rows, run_sql


@pytest.fixture(scope="module")
def catalog(spark):
    return materialize(build_catalog(listings(spark)))


@pytest.fixture(scope="module")
def bundle(catalog):
    return FeatureBundle.build(
        catalog, CoreEncoder, CoreSettings(top_genres=2, top_countries=2)
    )


def test_core_features(bundle):
    assert bundle.encoder.vocabularies == {
        "genres": ("Drama", "Comedy"),
        "countries": ("US", "IN"),
    }
    assert len(bundle.encoder.feature_names) == 33
    encoded = {title_id: "|".join(names) for title_id, names in bundle.table.collect()}
    assert encoded == {
        builders.ALPHA: "Country:US|Genre:Comedy|Genre:Drama|MovieMins:80_100|NCast:1_3|Type_Movie|Year:2010_2020",
        builders.BETA: "Country:US|Genre:Comedy|Genre:Drama|MovieMins:80_100|NCast:1_3|Type_Movie|Year:2010_2020",
        builders.GAMMA: "Country:IN|Country:US|Genre:Drama|Genre:Other|NCast:0_1|TVSeasons:2_3|Type_TV Show"
        "|Year:2020_2030",
        builders.ALPHA_ON_B: "Country:IN|Genre:Comedy|MovieMins:0_60|NCast:3_6|Type_Movie|Year:2010_2020",
        builders.DELTA: "NCast:1_3|TVSeasons:0_1|Type_TV Show|Year:0_1980",
        builders.EPSILON: "Country:Other|Genre:Other|NCast:1_3|Type_Movie",
        builders.ZETA: "Country:US|Genre:Drama|NCast:0_1|Type_Special|Year:1980_1990",
    }


def test_vocabulary_ties_are_broken_by_first_occurrence(spark, catalog):
    assert CastEncoder.fit(catalog, CastSettings(top_actors=3)).actors == (
        "Ann",
        "Bob",
        "Ph.D.",
    )
    source_order_df = with_parsed_details(
        deduplicate_listings(listings(spark)), ["row_id"]
    )
    vocabularies = tokens.fit_vocabularies(
        source_order_df, {"cast_list": 3}, order="row_id"
    )
    assert list(vocabularies["cast_list"].items()) == [
        ("Ann", 4),
        ("Bob", 3),
        ("Cy", 1),
    ]


def test_encoders_handle_large_vocabularies(spark):
    rows = [
        ("A", "Work", f"Kind {number}", None, None, None, None, f"Actor {number}")
        for number in range(60_000)
    ]
    catalog_df = materialize(build_catalog(listings(spark, rows)))
    core_df = CoreEncoder.fit(catalog_df).encode(catalog_df, ("type",))
    cast_df = CastEncoder.fit(catalog_df, CastSettings(60_000)).encode(
        catalog_df, ("cast_txt",)
    )
    assert (
        sum(
            f"Type_{row['type']}" in row["features"]
            for row in core_df.toArrow().to_pylist()
        )
        == 60_000
    )
    assert (
        sum(
            f"Actor:{row['cast_txt']}" in row["features"]
            for row in cast_df.toArrow().to_pylist()
        )
        == 60_000
    )


def test_vocabulary_tie_breaking_compares_full_title_id(spark):
    rows = [("0" * 39 + "2", ["a"]), ("0" * 39 + "1", ["b"])]
    df = create_local_df(spark, rows, "title_id string, genres array<string>")
    assert list(tokens.fit_vocabularies(df, {"genres": 1})["genres"]) == ["b"]
    assert tokens.top_tokens(df, {"genres": 1}).first().token == "b"


def test_source_order_breaks_ties_and_features_are_ordered_by_block(spark, tmp_path):
    listings(spark).write.parquet(str(tmp_path / "title_exports.parquet"))
    features_df = source_order_features(spark, str(tmp_path)).where(
        f"title_id = '{builders.ALPHA_ON_B}'"
    )
    # Genres: Drama, Comedy, Kids, Horror, Other. Countries: US, IN, FR, Other. Three types. Actors: Ann, Bob, Cy, Ph.D.
    assert collect_as_dict(features_df, "bundle", "positions") == {
        "X_core": [1, 6, 9, 16, 18, 32],
        "X_cast": [0, 1, 3, 6],
    }
    expected = [
        "Genre:Comedy",
        "Country:IN",
        "Type_Movie",
        "Year:2010_2020",
        "MovieMins:0_60",
        "NCast:3_6",
    ]
    assert collect_as_dict(features_df, "bundle", "features")["X_core"] == expected


def test_token_matching_out_of_vocabulary_label_shares_its_flag(spark):
    tokens_df = create_local_df(
        spark,
        enumerate([["Other"], ["x", "Other"], [], None]),
        "id int, tokens array<string>",
    )
    encoded_df = tokens_df.withColumn(
        "flags", flags.merge_flags(flags.multi_hot("tokens", ["Other"], "G:", "Other"))
    )
    assert collect_as_dict(encoded_df, "id", "flags") == {
        0: ["G:Other"],
        1: ["G:Other"],
        2: [],
        3: [],
    }


def test_pinned_vocabulary_above_inline_limit_matches_reference_sql(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(features, "INLINE_PINNED_TOKENS", 5)
    assert_same_rows(
        encode_pinned(spark, awkward_dir).toArrow(),
        run_sql(features_sql.ENCODE_PINNED, awkward_dir),
    )


def test_normalizes_nonzero_vectors_to_unit_length(spark):
    vectors_df = create_local_df(
        spark, enumerate([[3, 4], [0, 0]]), "id int, vector array<float>"
    )
    assert collect_as_dict(
        vectors_df.withColumn("unit", normalize_vector("vector")), "id", "unit"
    ) == {0: [0.6, 0.8], 1: [0, 0]}


def test_quartiles_interpolate_and_undefined_statistics_are_null(spark):
    rows = [(0, 5, None), (1, None, None), (4, None, None), (6, None, None)]
    df = create_local_df(spark, rows, "x bigint, y bigint, z bigint")
    assert {
        row.measure: tuple(row)[1:] for row in profiling.describe(df, "xyz").collect()
    } == {
        "x": (4, 2.75, pytest.approx(2.753785), 0, 0.75, 2.5, 4.5, 6),
        "y": (1, 5, None, 5, 5, 5, 5, 5),
        "z": (0, *[None] * 7),
    }
    assert collect_as_dict(
        profiling.describe(df.limit(0), "xy"), "measure", "n_values"
    ) == {"x": 0, "y": 0}


def test_nan_counts_as_null_but_empty_values_do_not(spark):
    df = create_local_df(
        spark,
        [(float("nan"), "", []), (1.0, None, [])],
        "x double, text string, list array<int>",
    )
    assert collect_as_dict(profiling.null_rates(df), "column_name", "null_share") == {
        "x": 0.5,
        "text": 0.5,
        "list": 0,
    }
    assert profiling.describe(df, "x").first().mean == 1


def test_cooccurrence_counts_are_correct_when_large_sets_are_chunked(
    spark, monkeypatch
):
    monkeypatch.setattr(cooccurrence, "PART_LENGTH", 3)
    sets = list(builders.random_sets(30, seed=1).values())
    pairs_df, n_sets = cooccurrence.count_cooccurring_pairs(
        create_local_df(spark, zip(sets), "members array<string>"), "members"
    )
    expected_pairs = [pair for members in sets for pair in combinations(members, 2)]
    assert n_sets == 30
    assert {(row.a, row.b): row.n_both for row in pairs_df.collect()} == {
        pair: expected_pairs.count(pair) for pair in expected_pairs
    }
