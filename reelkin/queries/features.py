"""Queries that fit vocabularies and encode titles."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.operators import feature_views, features, tokens
from reelkin.operators.catalog import (
    LIST_COLUMNS,
    deduplicate_listings,
    with_parsed_details,
)
from reelkin.operators.features import CastEncoder, CoreEncoder
from reelkin.operators.updates import apply_updates, latest_updates, new_titles
from reelkin.plans import sweep
from reelkin.queries import inputs
from reelkin.session import run_concurrently
from reelkin.sources.scratch import materialize
from reelkin.sources.tables import read_input
from reelkin.sources.workspace import Workspace


def top_vocabularies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the genre, country and actor vocabularies with their token counts."""
    return tokens.top_tokens(inputs.build_lazy_catalog(spark, data_dir))


def vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute catalog coverage for several candidate vocabulary sizes."""
    return tokens.vocabulary_coverage(
        inputs.materialize_catalog(spark, data_dir, *LIST_COLUMNS)
    )


def vocabulary_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how the vocabularies would change if refitted after applying the updates."""
    catalog_df, latest_updates_df = run_concurrently(
        spark,
        [
            partial(inputs.materialize_catalog, spark, data_dir, *LIST_COLUMNS),
            partial(materialize, latest_updates(inputs.read_updates(spark, data_dir))),
        ],
    )
    return tokens.vocabulary_drift(
        catalog_df, apply_updates(catalog_df, latest_updates_df)
    )


def core_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return each title's binary features for genre, country, type, year, duration and cast size."""
    return inputs.create_workspace_with_catalog(
        spark, data_dir, CoreEncoder
    ).load_features(CoreEncoder.NAME)


def cast_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return each title's binary features for the most frequent actors and cast size."""
    return inputs.create_workspace_with_catalog(
        spark, data_dir, CastEncoder
    ).load_features(CastEncoder.NAME)


def build_feature_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload the core and cast bundles, then return their feature spaces."""
    workspace = inputs.create_workspace_with_catalog(
        spark, data_dir, CoreEncoder, CastEncoder
    )
    feature_space_dfs = (
        feature_views.feature_space(workspace.load_bundle(name)).select(
            F.lit(name).alias("bundle"), "*"
        )
        for name in features.ENCODERS
    )
    return reduce(DataFrame.union, feature_space_dfs)


def source_order_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode both bundles, breaking vocabulary ties by source order, and return their features in block order."""
    workspace = Workspace.temporary(spark)
    ordered_df = deduplicate_listings(inputs.listings(spark, data_dir)).orderBy(
        "row_id"
    )
    catalog_df = workspace.save_catalog(with_parsed_details(ordered_df, ["row_id"]))

    def encode(encoder_cls: type[features.Encoder]) -> DataFrame:
        encoder = encoder_cls.fit(catalog_df, order="row_id")
        saved_bundle = workspace.save_bundle(
            features.FeatureBundle(encoder.encode(catalog_df), encoder)
        )
        return feature_views.in_block_order(saved_bundle).select(
            F.lit(encoder_cls.NAME).alias("bundle"), "*"
        )

    return DataFrame.union(
        *run_concurrently(
            spark, [partial(encode, CoreEncoder), partial(encode, CastEncoder)]
        )
    )


def wide_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the core features in wide format (one 0/1 column each) and read them back as one bit string per title."""
    wide_df = feature_views.to_wide(inputs.fit_feature_bundle(spark, data_dir))
    return feature_views.flag_strings(
        Workspace.temporary(spark).save_table("X_core_wide", wide_df)
    )


def configured_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the catalog with each parameter set in ``run_configs``."""
    catalog_df = inputs.materialize_catalog(
        spark, data_dir, *CoreEncoder.INPUT_COLUMNS, *CastEncoder.INPUT_COLUMNS
    )
    configurations = sweep.read_configurations(
        read_input(spark, data_dir, "run_configs")
    )
    return sweep.encode_configurations(
        Workspace.temporary(spark), catalog_df, configurations
    )


def encode_pinned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the list columns with a manually maintained vocabulary so features stay consistent across runs."""
    return features.encode_with_pinned_vocabulary(
        inputs.build_lazy_catalog(spark, data_dir),
        read_input(spark, data_dir, "pinned_tokens"),
    )


def encode_new_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode new titles with the saved encoder metadata so they match the existing feature space."""
    catalog_df = inputs.materialize_catalog(
        spark, data_dir, *CoreEncoder.FITTED_COLUMNS
    )
    encoder = Workspace.temporary(spark).save_encoder(CoreEncoder.fit(catalog_df))
    new_titles_df = new_titles(
        catalog_df, latest_updates(inputs.read_updates(spark, data_dir))
    )
    return encoder.encode(
        new_titles_df.withColumn("unseen_type", encoder.has_unseen_type()),
        keep=("unseen_type",),
    )


def normalize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each title's core features as L2-normalized weights."""
    return feature_views.unit_weights(inputs.fit_feature_bundle(spark, data_dir).table)


def identical_feature_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of titles with identical core features."""
    return feature_views.identical_groups(
        inputs.fit_feature_bundle(spark, data_dir, "platform").table
    )
