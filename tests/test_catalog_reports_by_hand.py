"""Tests for platform, duplicate and change reports, using hand-computed results for the small catalog."""

import pytest

from reelkin.operators import audit, cooccurrence, profiling, tokens
from reelkin.operators.catalog import build_catalog
from reelkin.operators.platform_similarity import compare_platforms
from reelkin.sources.tables import create_local_df
from tests.builders import ALPHA, SMALL_CATALOG, listings


def rows(df, *columns):
    return [tuple(row) for row in sorted(df.select(*columns or "*").collect())]


def test_null_rates_per_platform(spark):
    rates_df = profiling.null_rates(build_catalog(listings(spark)), ["platform"])
    rates_df = rates_df.where("column_name IN ('release_year', 'genres')")
    assert rows(
        rates_df, "platform", "column_name", "n_rows", "n_null", "null_share"
    ) == [
        ("A", "genres", 3, 0, 0),
        ("A", "release_year", 3, 0, 0),
        ("B", "genres", 4, 0, 0),
        ("B", "release_year", 4, 1, 0.25),
    ]


def test_release_year_statistics_per_platform(spark):
    summary_df = profiling.describe(
        build_catalog(listings(spark)), ["release_year"], ["platform"]
    )
    assert rows(
        summary_df,
        "platform",
        "n_values",
        "mean",
        "std",
        "min_value",
        "p25",
        "p50",
        "p75",
        "max_value",
    ) == [
        pytest.approx(
            ("A", 3, 6058 / 3, (1 / 3) ** 0.5, 2019, 2019, 2019, 2019.5, 2020)
        ),
        pytest.approx(
            ("B", 3, 6029 / 3, (2071 / 3) ** 0.5, 1980, 1999.5, 2019, 2024.5, 2030)
        ),
    ]


def test_top_tokens_per_platform(spark):
    top_tokens_df = tokens.top_tokens(
        build_catalog(listings(spark)), {"genres": 2}, ["platform"]
    ).where("platform = 'A'")
    assert rows(top_tokens_df, "rank", "token", "occurrences", "n_titles") == [
        (1, "Drama", 4, 3),
        (2, "Comedy", 2, 2),
    ]


def test_platform_overlap(spark):
    assert rows(cooccurrence.platform_overlap(build_catalog(listings(spark)))) == [
        ("A", "B", 1, 3, 4, 1 / 6)
    ]


def test_platform_cosine_similarity_by_feature_distribution(spark):
    titles = [("A", ["x", "y"]), ("A", ["x"]), ("B", ["y", "z"]), ("C", [])]
    similarity_df = compare_platforms(
        create_local_df(spark, titles, "platform string, features array<string>"),
        ["x", "y", "z"],
    )
    assert rows(similarity_df) == [
        pytest.approx(("A", "B", 10**-0.5, 2, 1)),
        ("A", "C", 0, 2, 1),
        ("B", "C", 0, 1, 1),
    ]


def test_dropped_duplicate_references_retained_row(spark):
    dropped = sorted(
        audit.find_dropped_duplicates(
            listings(spark, [*SMALL_CATALOG, SMALL_CATALOG[0]])
        ).collect()
    )
    assert [row[:3] for row in dropped] == [(3, ALPHA, 1), (9, ALPHA, 1)]
    assert dropped[0].differing == ["duration_mins", "listed_in", "country", "cast_txt"]
    assert dropped[1].differing == []
