"""Tests for cell parsing, title ID generation and listing deduplication."""

import sys

import pytest
from pyspark.sql import functions as F

from reelkin.functions import cells
from reelkin.operators import audit
from reelkin.operators.catalog import (
    CATALOG_TYPES,
    ID_WIDTH_CONF_KEY,
    build_catalog,
    union_sources,
)
from reelkin.plans.ingest import (
    CATALOG_REPORT_FILE,
    PlatformTablesSource,
    build_and_save_catalog,
)
from reelkin.sources.tables import create_local_df
from tests import builders
from tests.builders import collect_as_dict, listings, temporary_spark_conf
from tests.compare import read_column_in_file_order


def evaluate(spark, expression, values):
    return collect_as_dict(
        create_local_df(spark, zip(values), "cell string").withColumn(
            "result", expression
        ),
        "cell",
        "result",
    )


def test_parses_years(spark):
    expected = {
        "2019": 2019,
        "2019.00": 2019,
        "\u3000+02019\n": 2019,
        "-1": -1,
        str(-(2**63)): -(2**63),
    }
    expected |= dict.fromkeys(
        [
            "2019.5",
            "2019.",
            "2019d",
            "1e3",
            "NaN",
            "２０１９",
            "20 19",
            str(2**63),
            "",
            None,
        ]
    )
    assert evaluate(spark, cells.parse_year_cell("cell"), expected) == expected


def test_detects_fractional_years(spark):
    expected = {
        "2019.5": True,
        " -1.050 ": True,
        "2019.00": False,
        ".5": False,
        "2019": False,
        "1.5 min": False,
    }
    assert evaluate(spark, cells.has_fractional_part("cell"), expected) == expected


def test_parses_durations(spark):
    expected = {
        "0 min": [0, None],
        "007 MINUTES": [7, None],
        " 90\xa0mins\t": [90, None],
        "1Season": [None, 1],
    }
    unparseable = [
        "1.5 min",
        "-5 min",
        "90",
        "1h 30m",
        "2 ſeasons",
        "9" * 20 + " min",
        "",
        None,
    ]
    expected |= dict.fromkeys(unparseable, [None, None])
    minutes_and_seasons = F.array(
        *(
            cells.parse_duration("cell", units)
            for units in (cells.MINUTE_UNITS, cells.SEASON_UNITS)
        )
    )
    assert evaluate(spark, minutes_and_seasons, expected) == expected


def test_split_list_trims_all_unicode_whitespace(spark):
    spaces = [
        character
        for character in map(chr, range(sys.maxunicode))
        if character.isspace()
    ]
    texts = [f"{space}é{space}x{space},{space},b{space}, {space}b" for space in spaces]
    texts += [
        ",,,",
        "",
        "\u200bz\u200b",
        "à, Å",
        "a;b",
        ", ".join(map(str, range(20_000))),
    ]
    expected = {
        text: [part.strip() for part in text.split(",") if part.strip()]
        for text in texts
    } | {None: []}
    assert evaluate(spark, cells.split_list("cell"), expected) == expected


def test_deduplication_keeps_entire_first_listing_per_title(spark):
    catalog_df = build_catalog(
        listings(spark)
        .withColumn("extra", F.lit(1))
        .orderBy(F.desc("row_id"))
        .repartition(5)
    )
    assert catalog_df.dtypes == list(CATALOG_TYPES.items())
    assert collect_as_dict(catalog_df, "title_id", "genres") == {
        builders.ALPHA: ["Drama", "Comedy"],
        builders.BETA: ["Drama", "Comedy", "Drama"],
        builders.GAMMA: ["Drama", "Kids"],
        builders.ALPHA_ON_B: ["Comedy"],
        builders.DELTA: [],
        builders.EPSILON: ["Horror", "Kids"],
        builders.ZETA: ["Drama"],
    }


def test_title_id_supports_null_key_columns_and_configurable_width(spark):
    untitled_df = listings(spark, [("A", None, "Movie", None, None, None, None, None)])
    assert build_catalog(untitled_df).first().title_id == "ea62569fa237"
    with temporary_spark_conf(spark, {ID_WIDTH_CONF_KEY: "20"}):
        wide_id = build_catalog(untitled_df).first().title_id
    assert len(wide_id) == 20 and wide_id.startswith("ea62569fa237")


def test_union_sources_ranks_sources_in_order_and_validates_column_names(spark):
    export_df = listings(spark).drop("platform").withColumnRenamed("cast_txt", "cast")
    unioned_df = union_sources(
        {"Y": export_df, "X": export_df.select(*reversed(export_df.columns))}
    )
    assert collect_as_dict(unioned_df, "platform", "source_rank") == {"Y": 1, "X": 2}
    assert build_catalog(unioned_df, ["source_rank", "row_id"]).count() == 12
    with pytest.raises(ValueError, match="from X: duration, cast"):
        union_sources({"Y": export_df, "X": export_df.drop("cast", "duration")})


def test_ingests_catalog_from_one_table_per_platform(spark, workspace, tmp_path):
    listings(spark).drop("platform").write.parquet(str(tmp_path / "table"))
    PlatformTablesSource(dict.fromkeys("XY", str(tmp_path / "table"))).ingest(workspace)
    assert collect_as_dict(
        workspace.load_catalog().groupBy("platform").count(), "platform", "count"
    ) == {"X": 6, "Y": 6}


def test_saved_catalog_is_sorted_and_overwrites_previous_output(spark, workspace):
    build_and_save_catalog(workspace, listings(spark))
    rows = [
        ("A", f"Work {number}", "Movie", f"2019.{number % 2}", None, None, None, None)
        for number in range(50)
    ]
    build_and_save_catalog(workspace, listings(spark, rows))
    ids = read_column_in_file_order(workspace.path("catalog.parquet"), "title_id")
    assert len(ids) == 50 and ids == sorted(ids)
    assert workspace.load_json(CATALOG_REPORT_FILE) == {"years_with_a_fraction": 25}


def test_strict_mode_rejects_fractional_year(spark):
    assert audit.find_unparsed_values(listings(spark), strict=True).count() == 2
    with pytest.raises(ValueError, match="2019.5"):
        audit.find_unparsed_values(
            listings(spark, [("A", "Half", "Movie", "2019.5", None, None, None, None)]),
            strict=True,
        )


def test_counts_id_collisions_and_handles_empty_input(spark):
    listings_df = listings(
        spark, [("A", f"Work {number % 200}", *[None] * 6) for number in range(300)]
    )
    assert tuple(audit.count_id_collisions(listings_df, [1]).first()) == (
        1,
        200,
        16,
        16,
        184,
    )
    assert [
        tuple(row)
        for row in audit.count_id_collisions(listings_df.limit(0), [6]).collect()
    ] == [(6, 0, 0, 0, 0)]
