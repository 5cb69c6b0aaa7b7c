"""Build the catalog from raw listings: one typed row per title, keyed by a content-derived id."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.functions import cells
from reelkin.operators.ranking import SortOrder, first_per_key
from reelkin.operators.skew import find_hot_keys

# The seven required listing fields, mapped from export header name to table column name.
RAW_COLUMN_MAPPING = {
    "title": "title",
    "type": "type",
    "release_year": "release_year",
    "duration": "duration",
    "listed_in": "listed_in",
    "country": "country",
    "cast": "cast_txt",
}
RAW_COLUMNS = tuple(RAW_COLUMN_MAPPING.values())

# The catalog's columns and their types.
CATALOG_TYPES = {
    "title_id": "string",
    "platform": "string",
    "title": "string",
    "type": "string",
    "release_year": "bigint",
    "duration_mins": "bigint",
    "duration_seasons": "bigint",
    "listed_in": "string",
    "country": "string",
    "cast_txt": "string",
    "genres": "array<string>",
    "countries": "array<string>",
    "cast_list": "array<string>",
    "n_genres": "int",
    "n_countries": "int",
    "n_cast": "int",
}
CATALOG_COLUMNS = tuple(CATALOG_TYPES)
CATALOG_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in CATALOG_TYPES.items()
)

# Map each array column to the raw column it is split from, and to the column that holds its size.
LIST_SOURCE_COLUMNS = {
    "genres": "listed_in",
    "countries": "country",
    "cast_list": "cast_txt",
}
LIST_SIZE_COLUMNS = {
    "genres": "n_genres",
    "countries": "n_countries",
    "cast_list": "n_cast",
}
LIST_COLUMNS = tuple(LIST_SOURCE_COLUMNS)
NUMERIC_COLUMNS = ("release_year", "duration_mins", "duration_seasons")

# Columns displayed for a title in examples and search results.
DISPLAY_COLUMNS = ("title", "platform", "type", "release_year")

ID_WIDTH_CONF_KEY = "spark.reelkin.idWidth"


def conform(
    raw_df: DataFrame,
    extra_columns: Sequence[str] = (),
    source_name: str = "the listings",
) -> DataFrame:
    """Select ``extra_columns``, plus the platform and raw columns as strings. Raise ``ValueError`` if any is missing."""
    if "cast_txt" not in raw_df.columns:
        raw_df = raw_df.withColumnRenamed("cast", "cast_txt")
    string_columns = ("platform", *RAW_COLUMNS)
    missing_columns = [
        name for name in (*extra_columns, *string_columns) if name not in raw_df.columns
    ]
    if missing_columns:
        raise ValueError(
            f"required columns are absent from {source_name}: {', '.join(missing_columns)}"
        )
    return raw_df.selectExpr(
        *extra_columns,
        *(f"CAST({name} AS STRING) AS {name}" for name in string_columns),
    )


def union_sources(
    sources: Mapping[str, DataFrame], extra_columns: Sequence[str] = ("row_id",)
) -> DataFrame:
    """Union the per-platform DataFrames, adding ``platform`` and ``source_rank``, its position in the mapping."""
    tagged_dfs = (
        conform(
            df.withColumn("platform", F.lit(platform)), extra_columns, platform
        ).withColumn("source_rank", F.lit(rank))
        for rank, (platform, df) in enumerate(sources.items(), start=1)
    )
    return reduce(DataFrame.unionByName, tagged_dfs)


def get_id_width(spark: SparkSession) -> int:
    """Return the title id length. It is a session setting because a catalog and all its updates must agree on it."""
    return int(spark.conf.get(ID_WIDTH_CONF_KEY, str(cells.ID_WIDTH)))


def with_title_id(listings: DataFrame) -> DataFrame:
    """Parse the year and add ``title_id``."""
    title_key = cells.build_title_key(
        "platform", "title", F.col("release_year"), "type"
    )
    with_year = listings.withColumn(
        "release_year", cells.parse_year_cell("release_year")
    )
    return with_year.withColumn(
        "title_id", cells.stable_id(title_key, get_id_width(listings.sparkSession))
    )


def with_parsed_details(
    listings: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Parse durations and lists, and return the catalog columns followed by ``extra_columns``."""
    parsed_df = listings.withColumns(
        {
            "duration_mins": cells.parse_duration("duration", cells.MINUTE_UNITS),
            "duration_seasons": cells.parse_duration("duration", cells.SEASON_UNITS),
            **{
                name: cells.split_list(source_column)
                for name, source_column in LIST_SOURCE_COLUMNS.items()
            },
        }
    )
    with_sizes = parsed_df.withColumns(
        {size_column: F.size(name) for name, size_column in LIST_SIZE_COLUMNS.items()}
    )
    return with_sizes.selectExpr(*CATALOG_COLUMNS, *extra_columns)


def parse_listings(raw_df: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
    """Parse every raw row into the catalog schema, without deduplicating."""
    return with_parsed_details(
        with_title_id(conform(raw_df, extra_columns)), extra_columns
    )


def deduplicate_listings(
    raw_df: DataFrame, dedup_order: Sequence[str] = ("row_id",)
) -> DataFrame:
    """Keep the first raw row per title by ``dedup_order``. Add ``title_id``, but leave durations and lists unparsed."""
    return first_per_key(
        with_title_id(conform(raw_df, dedup_order)), ["title_id"], dedup_order
    )


def build_catalog(
    raw_df: DataFrame, dedup_order: Sequence[str] = ("row_id",), sort_by: SortOrder = ()
) -> DataFrame:
    """Build the catalog from raw listings, keeping the entire first row per title id by ``dedup_order``.

    Lists are split last, so neither the deduplication nor the optional sort shuffles both the arrays and their raw text.
    """
    if len(sort_by) == 1 and isinstance(sort_by[0], str) and sort_by[0] == "title_id":
        return with_parsed_details(_deduplicate_sorted_by_id(raw_df, dedup_order))
    deduplicated_df = deduplicate_listings(raw_df, dedup_order)
    return with_parsed_details(
        deduplicated_df.orderBy(*sort_by) if sort_by else deduplicated_df
    )


def differing_columns(left: str, right: str, field_names: Sequence[str]) -> Column:
    """Return an array of the ``field_names`` that differ between two struct columns, using null-safe equality."""
    comparisons = ", ".join(
        f"IF({left}.{name} <=> {right}.{name}, NULL, '{name}')" for name in field_names
    )
    return F.expr(f"array_compact(array({comparisons}))")


def _deduplicate_sorted_by_id(
    raw_df: DataFrame, dedup_order: Sequence[str]
) -> DataFrame:
    """Return ``deduplicate_listings`` sorted by id in one shuffle: range partitioning also co-locates each title's rows.

    Hot keys are deduplicated beforehand, so that a title with very many rows does not skew one partition.
    """
    listings = with_title_id(conform(raw_df, dedup_order))
    if hot_keys := find_hot_keys(listings, ["title_id"]):
        is_hot = F.xxhash64("title_id").isin(list(hot_keys))
        listings = listings.where(~is_hot).unionByName(
            first_per_key(listings.where(is_hot), ["title_id"], dedup_order)
        )
    return first_per_key(
        listings.repartitionByRange("title_id"), ["title_id"], dedup_order
    ).sortWithinPartitions("title_id")
