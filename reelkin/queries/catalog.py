"""Queries that build, audit and update the catalog."""

from pyspark.sql import DataFrame, SparkSession

from reelkin.operators import audit, profiling, tokens
from reelkin.operators.updates import IS_LISTED, compare_catalogs, latest_updates
from reelkin.queries import inputs
from reelkin.sources.scratch import materialize


def build_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save the typed, deduplicated catalog, then read it back."""
    return inputs.create_workspace_with_catalog(spark, data_dir).load_catalog()


def catalog_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first rows of the saved catalog with its total row count."""
    return profiling.preview(build_catalog(spark, data_dir))


def title_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per genre, country and actor of each title, for lookups by token."""
    return tokens.explode_list_entries(inputs.build_lazy_catalog(spark, data_dir))


def unparsed_values(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return the raw year and duration values that fail to parse and become null in the catalog, per platform."""
    return audit.find_unparsed_values(inputs.listings(spark, data_dir), strict)


def dropped_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw row dropped by deduplication, with the retained row and the columns that differ."""
    return audit.find_dropped_duplicates(inputs.listings(spark, data_dir))


def id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count title id hash collisions at several id widths, to help choose a safe width."""
    return audit.count_id_collisions(inputs.listings(spark, data_dir))


def catalog_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved catalog after appending the incoming titles it does not already contain."""
    live_catalog = inputs.create_live_catalog(spark, data_dir)
    live_catalog.append(inputs.read_updates(spark, data_dir))
    return live_catalog.read()


def catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved catalog after merging inserts, updates and deletes."""
    live_catalog = inputs.create_live_catalog(spark, data_dir)
    live_catalog.upsert(inputs.read_updates(spark, data_dir))
    return live_catalog.read()


def catalog_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the titles that the updates add, remove or change. Only titles with an update need to be compared."""
    latest = materialize(latest_updates(inputs.read_updates(spark, data_dir)))
    before = inputs.build_lazy_catalog(spark, data_dir).join(
        latest, "title_id", "left_semi"
    )
    return compare_catalogs(before, latest.where(IS_LISTED))
