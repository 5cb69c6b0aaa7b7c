"""Queries that profile the catalog and compare platforms."""

from pyspark.sql import DataFrame, SparkSession

from reelkin.operators import cooccurrence, profiling, tokens
from reelkin.operators.catalog import DISPLAY_COLUMNS, LIST_COLUMNS
from reelkin.operators.platform_similarity import compare_platforms
from reelkin.operators.ranking import seeded_sample
from reelkin.queries import inputs
from reelkin.settings import DEFAULT_SEED, VOCABULARY_SIZES


def explore_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the saved catalog: size, platforms, types, null rates, distributions and top tokens."""
    return profiling.build_catalog_report(
        inputs.create_workspace_with_catalog(spark, data_dir).load_catalog()
    )


def sample_titles(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return a reproducible uniform sample of 5,000 titles for diagnostics too expensive to run on the full catalog."""
    return seeded_sample(
        inputs.build_lazy_catalog(spark, data_dir).select("title_id", *DISPLAY_COLUMNS),
        "title_id",
        seed=seed,
    )


def platform_null_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the null rate of each catalog column per platform."""
    return profiling.null_rates(
        inputs.build_lazy_catalog(spark, data_dir), ["platform"]
    ).withColumnRenamed("n_rows", "n_titles")


def platform_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for release year, running time and season count per platform."""
    return profiling.describe(
        inputs.build_lazy_catalog(spark, data_dir), by=["platform"]
    )


def platform_top_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent genres, countries and actors per platform."""
    top_k_by_column = dict.fromkeys(LIST_COLUMNS, profiling.TOP_TOKENS)
    return tokens.top_tokens(
        inputs.build_lazy_catalog(spark, data_dir), top_k_by_column, ["platform"]
    )


def list_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of genre, country and actor counts per title."""
    return profiling.list_size_distribution(inputs.build_lazy_catalog(spark, data_dir))


def genre_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute co-occurrence counts and lift for genre pairs."""
    return cooccurrence.genre_cooccurrence(inputs.build_lazy_catalog(spark, data_dir))


def platform_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the titles shared by each pair of platforms."""
    return cooccurrence.platform_overlap(inputs.build_lazy_catalog(spark, data_dir))


def platform_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pairwise cosine similarity of the platforms' mean feature vectors."""
    bundle = inputs.fit_feature_bundle(spark, data_dir, "platform")
    return compare_platforms(bundle.table, bundle.encoder.feature_names)


def token_cardinality_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct genres, countries and actors per platform."""
    return tokens.estimate_cardinality(
        inputs.build_lazy_catalog(spark, data_dir), ["platform"]
    )


def top_actors_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent actors with a sketch, for when cardinality is too high for exact counts."""
    top_actors_df = tokens.estimate_top_tokens(
        inputs.build_lazy_catalog(spark, data_dir),
        "cast_list",
        VOCABULARY_SIZES["cast_list"],
    )
    return top_actors_df.withColumnRenamed("token", "actor")
