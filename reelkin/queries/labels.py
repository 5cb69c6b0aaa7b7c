"""Queries that validate, profile and predict editor-assigned cluster labels (content groups)."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.operators import classification, cluster_reports, labels, silhouette
from reelkin.operators.centres import Centres
from reelkin.operators.features import CastEncoder, CoreEncoder
from reelkin.plans import archetypes
from reelkin.plans.live_clusters import ClusteredCatalog
from reelkin.queries import inputs
from reelkin.queries.inputs import INPUT_LABELS_TABLE
from reelkin.sources.workspace import Workspace

logger = logging.getLogger(__name__)


def align_labels(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Join labels to titles by ID, flag missing, extra and conflicting labels, and save the matched ones.

    Every catalog title has a feature row, so catalog IDs can be used in place of the feature table's IDs.
    """
    workspace = Workspace.temporary(spark)
    aligned_df = labels.align_labels(
        inputs.build_lazy_catalog(spark, data_dir),
        inputs.labels(spark, data_dir),
        strict,
    )
    aligned_df = workspace.save_table("label_alignment", aligned_df)
    workspace.save_labels(INPUT_LABELS_TABLE, aligned_df.where("status = 'matched'"))
    return aligned_df


def attach_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join cluster labels to the saved catalog. Unlabelled titles get a null cluster."""
    catalog_df = inputs.create_workspace_with_catalog(spark, data_dir).load_catalog()
    return labels.attach_labels(catalog_df, inputs.labels(spark, data_dir))


def cluster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the titles in each cluster, largest first."""
    return cluster_reports.cluster_sizes(
        _labelled(inputs.build_lazy_catalog(spark, data_dir), data_dir)
    )


def cluster_feature_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean of each core feature per cluster."""
    bundle = inputs.fit_feature_bundle(spark, data_dir)
    return cluster_reports.feature_means(
        _labelled(bundle.table, data_dir), bundle.encoder.feature_names
    )


def cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cluster's 12 most frequent core features and save them to the summary."""
    workspace = inputs.create_workspace_with_bundles(spark, data_dir, CoreEncoder)
    workspace.save_labels(INPUT_LABELS_TABLE, inputs.labels(spark, data_dir))
    return archetypes.save_profiles(workspace, INPUT_LABELS_TABLE)


def cluster_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 10 example titles per cluster and save them for inspection."""
    workspace = inputs.create_workspace_with_catalog(spark, data_dir)
    workspace.save_labels(INPUT_LABELS_TABLE, inputs.labels(spark, data_dir))
    return archetypes.save_examples(workspace, INPUT_LABELS_TABLE)


def cluster_cast_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cluster's most frequent cast features (top actors and cast size bins)."""
    bundle = inputs.fit_feature_bundle(spark, data_dir, kind=CastEncoder)
    return cluster_reports.profiles(
        _labelled(bundle.table, data_dir), bundle.encoder.feature_names
    )


def cluster_distinctive_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the features that are overrepresented in each cluster relative to their overall frequency."""
    return cluster_reports.distinctive_features(
        _labelled(inputs.fit_feature_bundle(spark, data_dir).table, data_dir)
    )


def cluster_platform_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of each cluster's titles across platforms."""
    return cluster_reports.platform_distribution(
        _labelled(inputs.build_lazy_catalog(spark, data_dir), data_dir)
    )


def cluster_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the titles nearest to and farthest from their cluster's centroid."""
    labelled_vectors = inputs.build_labelled_vectors(spark, data_dir, "title")
    extremes_df = cluster_reports.get_nearest_and_farthest(
        labelled_vectors.rows, Centres.means_of(labelled_vectors)
    )
    return extremes_df.select(
        "cluster", "side", "rank", "title_id", "title", "distance"
    )


def cluster_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cluster's compactness and find its nearest neighboring cluster."""
    labelled_vectors = inputs.build_labelled_vectors(spark, data_dir)
    return cluster_reports.cluster_separation_stats(
        labelled_vectors.rows, Centres.means_of(labelled_vectors)
    )


def assign_nearest_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each unlabelled title to the cluster with the nearest saved centroid."""
    vectors = inputs.build_labelled_vectors(spark, data_dir, how="left")
    centroids = Workspace.temporary(spark).save_centres(
        INPUT_LABELS_TABLE, Centres.means_of(vectors)
    )
    return centroids.assign(vectors.rows.where("cluster IS NULL")).select(
        "title_id", "cluster", "distance"
    )


def refresh_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply updates, assign new and changed titles to the nearest centroid, and return all labels with profiles."""
    workspace = inputs.create_workspace_with_catalog(spark, data_dir, CoreEncoder)
    vectors = workspace.load_bundle().vectors().scaled()
    labels_df = workspace.save_labels(
        INPUT_LABELS_TABLE, inputs.labels(spark, data_dir)
    )
    workspace.save_centres(
        INPUT_LABELS_TABLE,
        Centres.means_of(
            vectors.with_rows(labels.attach_labels(vectors.rows, labels_df))
        ),
    )
    live_catalog = ClusteredCatalog(spark, workspace.path("live"))
    live_catalog.adopt(workspace, INPUT_LABELS_TABLE)
    live_catalog.refresh(inputs.read_updates(spark, data_dir))
    return cluster_reports.add_cluster_profile(
        live_catalog.labels(), live_catalog.profiles()
    )


def predict_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier and predict a label for every title. Test set accuracy is logged and saved."""
    prediction = classification.predict_labels(
        inputs.fit_feature_bundle(spark, data_dir), inputs.labels(spark, data_dir)
    )
    report = {"model": prediction.model, "test_accuracy": prediction.test_accuracy}
    Workspace.temporary(spark).save_json("prediction_report.json", report)
    logger.info("label prediction: %s", report)
    return prediction.rows


def silhouette_sampled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute silhouette scores and their mean within a seeded sample of 5,000 labelled titles."""
    vectors = inputs.fit_feature_bundle(spark, data_dir).vectors().scaled()
    scores_df, mean_score = silhouette.sampled_silhouettes(
        vectors.with_rows(_labelled(vectors.rows, data_dir))
    )
    return scores_df.withColumn("mean_silhouette", F.lit(mean_score).cast("double"))


def silhouette_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each labelled title's exact silhouette score. A negative score suggests the title is mislabelled."""
    return silhouette.silhouettes(inputs.build_labelled_vectors(spark, data_dir))


def _labelled(titles_df: DataFrame, data_dir: str) -> DataFrame:
    return labels.attach_labels(
        titles_df, inputs.labels(titles_df.sparkSession, data_dir), "inner"
    )
