"""Queries that replay an input table as a stream of micro-batches and return the streaming job's saved output."""

from pyspark.sql import DataFrame, SparkSession

from reelkin.operators.centres import Centres
from reelkin.operators.features import CoreEncoder
from reelkin.operators.labels import attach_labels
from reelkin.operators.requests import REQUESTS_SCHEMA
from reelkin.operators.updates import UPDATES_SCHEMA
from reelkin.plans.live_catalog import TokenCountingCatalog
from reelkin.queries import inputs
from reelkin.sources.replay import files_per_batch, write_replay_files
from reelkin.sources.scratch import scratch_folder
from reelkin.sources.workspace import Workspace
from reelkin.streaming.exports import build_export_ingest_job
from reelkin.streaming.requests import build_search_request_job
from reelkin.streaming.runner import read_parquet_stream
from reelkin.streaming.updates import (
    build_cluster_assignment_job,
    build_catalog_upsert_job,
    build_vocabulary_miss_job,
)


def stream_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the catalog from a stream of CSV files, including each row's source file and record number."""
    export_dir, n_files = inputs.export_folder(spark, data_dir)
    output_dir = scratch_folder(spark, "catalog")
    job = build_export_ingest_job(
        spark,
        export_dir,
        inputs.platforms(spark, data_dir),
        output_dir,
        files_per_batch(n_files),
    )
    return job.drain().read("catalog").drop("source_rank")


def stream_catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog after applying a stream of upserts and deletes."""
    catalog = inputs.create_live_catalog(spark, data_dir)
    build_catalog_upsert_job(_replay_updates(spark, data_dir), catalog).drain()
    return catalog.read()


def stream_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return genre, country and actor frequencies, maintained incrementally over a stream of upserts and deletes."""
    catalog = inputs.create_live_catalog(spark, data_dir, TokenCountingCatalog)
    build_catalog_upsert_job(_replay_updates(spark, data_dir), catalog).drain()
    return catalog.token_counts()


def stream_assign_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each incoming listing's features and assign it to the nearest existing cluster."""
    workspace = Workspace.temporary(spark)
    bundle = inputs.fit_feature_bundle(spark, data_dir)
    title_vectors = bundle.vectors().scaled()
    labelled_vectors = title_vectors.with_rows(
        attach_labels(title_vectors.rows, inputs.labels(spark, data_dir))
    )
    workspace.save_encoder(bundle.encoder)
    workspace.save_centres(
        inputs.INPUT_LABELS_TABLE, Centres.means_of(labelled_vectors)
    )
    job = build_cluster_assignment_job(
        _replay_updates(spark, data_dir),
        workspace,
        inputs.INPUT_LABELS_TABLE,
        workspace.path("arrivals"),
    )
    return job.drain().read("assignments")


def stream_vocabulary_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incoming listings with values missing from the saved vocabularies, per day and platform."""
    workspace = Workspace.temporary(spark)
    workspace.save_encoder(
        CoreEncoder.fit(
            inputs.materialize_catalog(spark, data_dir, *CoreEncoder.FITTED_COLUMNS)
        )
    )
    job = build_vocabulary_miss_job(
        _replay_updates(spark, data_dir), workspace, workspace.path("misses")
    )
    return job.drain().read("misses")


def stream_search_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results for a stream of cosine similarity requests, processing each request once."""
    workspace = inputs.create_workspace_with_catalog(spark, data_dir, CoreEncoder)
    request_stream = _replay_as_stream(
        inputs.read_requests(spark, data_dir), "requested_at", REQUESTS_SCHEMA
    )
    return (
        build_search_request_job(request_stream, workspace, workspace.path("requests"))
        .drain()
        .read("answers")
    )


def _replay_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return _replay_as_stream(
        inputs.read_updates(spark, data_dir), "arrived_at", UPDATES_SCHEMA
    )


def _replay_as_stream(df: DataFrame, arrival_column: str, schema: str) -> DataFrame:
    spark = df.sparkSession
    replay_dir = scratch_folder(spark, "arrivals")
    return read_parquet_stream(
        spark,
        replay_dir,
        schema,
        files_per_batch(write_replay_files(df, replay_dir, arrival_column)),
    )
