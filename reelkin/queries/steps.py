"""Individual steps of the larger jobs, each run on its full input, for tracing the lineage of a result value."""

from pyspark.sql import DataFrame, SparkSession

from reelkin.functions import cells, flags
from reelkin.operators import catalog, profiling, tokens
from reelkin.operators.features import CastEncoder, CoreEncoder
from reelkin.operators.vectors import normalize_vector
from reelkin.plans.similar import similar_to_first
from reelkin.queries import inputs
from reelkin.settings import CoreSettings

# Bin edges come from the settings, so this encoder does not need to be fitted.
_BINS_ONLY_ENCODER = CoreEncoder(
    genres=(), countries=(), types=(), settings=CoreSettings()
)


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the raw rows onto the required columns, in schema order."""
    return catalog.conform(inputs.listings(spark, data_dir), ["row_id"])


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw row's release year alongside its parsed numeric value."""
    parsed_year = cells.parse_year_cell("release_year").alias("parsed_year")
    return inputs.listings(spark, data_dir).select(
        "row_id", "release_year", parsed_year
    )


def parse_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw row's duration into minutes or seasons."""
    return _select_parsed_columns(spark, data_dir, "duration_mins", "duration_seasons")


def split_multi_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each raw row's genres, countries and cast into arrays."""
    return _select_parsed_columns(spark, data_dir, *catalog.LIST_COLUMNS)


def list_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of genres, countries and actors for each title."""
    return inputs.build_lazy_catalog(spark, data_dir).select(
        "title_id", *catalog.LIST_SIZE_COLUMNS.values()
    )


def stable_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the title ID of each raw row."""
    return _select_parsed_columns(spark, data_dir, "title_id")


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ID of the raw row retained for each title after deduplication."""
    return catalog.deduplicate_listings(inputs.listings(spark, data_dir)).select(
        "title_id", "row_id"
    )


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count titles per platform and per type."""
    return profiling.ranked_value_counts(
        inputs.build_lazy_catalog(spark, data_dir), ["platform", "type"]
    )


def null_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog columns with the highest null rates."""
    return profiling.top_null_columns(inputs.build_lazy_catalog(spark, data_dir))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute catalog-wide summary statistics for release year, running time and number of seasons."""
    return profiling.describe(inputs.build_lazy_catalog(spark, data_dir))


def token_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog's twenty most frequent genres and countries."""
    return tokens.top_tokens(
        inputs.build_lazy_catalog(spark, data_dir), profiling.REPORT_TOKEN_LIMITS
    )


def multi_hot_other(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multi-hot encode each title's genres and countries, with one out-of-vocabulary flag per vocabulary."""
    titles_df = inputs.materialize_catalog(spark, data_dir, *CoreEncoder.FITTED_COLUMNS)
    encoder = CoreEncoder.fit(titles_df)
    flag_columns = (
        flags.merge_flags(encoder.list_flags(name)).alias(name)
        for name in encoder.vocabularies
    )
    return titles_df.select("title_id", *flag_columns)


def multi_hot_closed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multi-hot encode each title's actors, ignoring out-of-vocabulary names."""
    titles_df = inputs.materialize_catalog(spark, data_dir, "cast_list")
    return titles_df.withColumn(
        "cast_list",
        flags.merge_flags(CastEncoder.fit(titles_df).list_flags("cast_list")),
    )


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each title's type."""
    titles_df = inputs.materialize_catalog(spark, data_dir, *CoreEncoder.FITTED_COLUMNS)
    return titles_df.select(
        "title_id", CoreEncoder.fit(titles_df).type_flag().alias("type_flag")
    )


def bin_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin each title's numeric columns, regardless of the title's type."""
    bin_columns = (
        _BINS_ONLY_ENCODER.bin_flag(column).alias(column)
        for column in _BINS_ONLY_ENCODER.bins
    )
    return inputs.build_lazy_catalog(spark, data_dir).select("title_id", *bin_columns)


def mask_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duration flag that applies to each title's type."""
    return inputs.build_lazy_catalog(spark, data_dir).select(
        "title_id", _BINS_ONLY_ENCODER.duration_flag().alias("duration_flag")
    )


def l2_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the valid dense vectors to unit length."""
    return inputs.read_embeddings(spark, data_dir).rows.select(
        "vec_id", normalize_vector("vector").alias("unit")
    )


def metric_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten nearest neighbors of the catalog's first title by Jaccard distance."""
    return similar_to_first(
        inputs.create_workspace_with_bundles(spark, data_dir, CoreEncoder),
        columns=(),
        metric="jaccard",
    )


def _select_parsed_columns(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return catalog.parse_listings(inputs.listings(spark, data_dir), ["row_id"]).select(
        "row_id", *columns
    )
