"""Audit data loss in the catalog build: unparseable values, dropped duplicates and title id collisions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.functions import cells
from reelkin.operators.catalog import (
    CATALOG_COLUMNS,
    LIST_COLUMNS,
    LIST_SIZE_COLUMNS,
    differing_columns,
    parse_listings,
)
from reelkin.operators.skew import find_hot_keys, salted_join
from reelkin.sources.scratch import materialize

ID_WIDTHS = (6, 8, 10, 12, 16)

_COMPARED_COLUMNS = tuple(
    name
    for name in CATALOG_COLUMNS
    if name not in ("title_id", *LIST_COLUMNS, *LIST_SIZE_COLUMNS.values())
)


def count_fractional_years(raw_df: DataFrame, strict: bool = False) -> int:
    """Count fractional release years, which parse to null. In strict mode, raise ``ValueError`` if there are any."""
    year = F.col("release_year").cast("string")
    count, example = (
        raw_df.where(cells.has_fractional_part(year))
        .agg(F.count("*"), F.min(year))
        .first()
    )
    if strict and count:
        raise ValueError(f"{count} release years have a fraction, such as {example!r}")
    return count


def find_unparsed_values(raw_df: DataFrame, strict: bool = False) -> DataFrame:
    """Return each distinct unparseable year or duration per platform, with its row count and first row id."""
    if strict:
        count_fractional_years(raw_df, strict=True)
    unparsed_df = raw_df.select(
        "platform",
        "row_id",
        F.when(
            cells.parse_year_cell("release_year").isNull(), F.col("release_year")
        ).alias("release_year"),
        F.when(
            cells.parse_duration(
                "duration", cells.MINUTE_UNITS + cells.SEASON_UNITS
            ).isNull(),
            F.col("duration"),
        ).alias("duration"),
    )
    return (
        unparsed_df.unpivot(
            ["platform", "row_id"],
            ["release_year", "duration"],
            "column_name",
            "raw_value",
        )
        .where("raw_value IS NOT NULL")
        .groupBy("platform", "column_name", "raw_value")
        .agg(F.count("*").alias("n_rows"), F.min("row_id").alias("first_row_id"))
        .withColumn(
            "fractional",
            (F.col("column_name") == "release_year")
            & cells.has_fractional_part("raw_value"),
        )
    )


def find_dropped_duplicates(raw_df: DataFrame) -> DataFrame:
    """Return each row dropped by deduplication, with the id of the retained row and the columns that differ."""
    listings = parse_listings(raw_df, ["row_id"]).select(
        "row_id", "title_id", F.struct(*_COMPARED_COLUMNS).alias("listing")
    )
    duplicate_keys = materialize(
        listings.groupBy("title_id")
        .agg(F.min("row_id").alias("row_id"), F.count("*").alias("n"))
        .where("n > 1")
    )
    retained_df = listings.join(duplicate_keys, "row_id", "left_semi").selectExpr(
        "title_id", "row_id AS kept_row_id", "listing AS kept"
    )
    return (
        salted_join(
            listings,
            retained_df,
            ["title_id"],
            hot_keys=find_hot_keys(duplicate_keys, ["title_id"], "n"),
        )
        .where("row_id <> kept_row_id")
        .select(
            "row_id",
            "title_id",
            "kept_row_id",
            differing_columns("listing", "kept", _COMPARED_COLUMNS).alias("differing"),
        )
    )


def count_id_collisions(
    raw_df: DataFrame, widths: Sequence[int] = ID_WIDTHS
) -> DataFrame:
    """For each id width, count the distinct titles that would be dropped as duplicates because of hash collisions."""
    title_key = cells.build_title_key(
        "platform", "title", cells.parse_year_cell("release_year"), "type"
    )
    digests = (
        raw_df.select(title_key.alias("key"))
        .distinct()
        .select(F.sha1("key").alias("digest"))
    )
    id_counts = (
        digests.withColumn("width", F.explode(F.lit(list(widths))))
        .groupBy("width", F.left("digest", "width"))
        .agg(F.count("*").alias("n"))
    )
    # Use one global aggregate so that every width gets a row even when the input is empty.
    width_exprs = (
        f"struct({width} AS width, coalesce(sum(n) FILTER (WHERE width = {width}), 0) AS n_keys,"
        f" count_if(width = {width}) AS n_ids, count_if(width = {width} AND n > 1) AS n_shared_ids)"
        for width in widths
    )
    totals = id_counts.selectExpr(f"array({', '.join(width_exprs)}) AS widths").select(
        F.inline("widths")
    )
    return totals.withColumn("n_lost", F.expr("n_keys - n_ids"))
