"""Shared helpers that build query inputs from the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from reelkin.operators.catalog import build_catalog
from reelkin.operators.features import CoreEncoder, Encoder, FeatureBundle
from reelkin.operators.labels import attach_labels
from reelkin.operators.requests import REQUESTS_SCHEMA
from reelkin.operators.updates import UPDATES_SCHEMA
from reelkin.operators.vectors import VectorTable, build_dense_vectors
from reelkin.plans.batch_run import save_bundles
from reelkin.plans.ingest import build_and_save_catalog
from reelkin.plans.live_catalog import LiveCatalog
from reelkin.sources.replay import write_export_files
from reelkin.sources.scratch import materialize, scratch_folder
from reelkin.sources.tables import read_input
from reelkin.sources.workspace import Workspace

# Name used to save the editor-assigned labels and their centroids.
INPUT_LABELS_TABLE = "content_groups"


def listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "title_exports")


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "title_labels")


def read_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "title_updates", UPDATES_SCHEMA)


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "search_requests", REQUESTS_SCHEMA)


def platforms(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "platforms")


def read_embeddings(spark: SparkSession, data_dir: str) -> VectorTable:
    return build_dense_vectors(
        read_input(spark, data_dir, "embeddings"), "vec_id", "embedding"
    )


def export_folder(spark: SparkSession, data_dir: str) -> tuple[str, int]:
    """Write the archived exports to a scratch directory as CSV files and return its path and the file count."""
    export_dir = scratch_folder(spark, "exports")
    return export_dir, write_export_files(
        read_input(spark, data_dir, "export_files"), export_dir
    )


def build_lazy_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the catalog lazily for single-pass queries. Column pruning avoids reading and parsing unused columns."""
    return build_catalog(listings(spark, data_dir))


def materialize_catalog(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Materialize ``title_id`` and the given catalog columns for queries that read them multiple times."""
    return materialize(
        build_lazy_catalog(spark, data_dir).select(
            *dict.fromkeys(["title_id", *columns])
        )
    )


def fit_feature_bundle(
    spark: SparkSession,
    data_dir: str,
    *keep_cols: str,
    kind: type[Encoder] = CoreEncoder
) -> FeatureBundle:
    """Fit a feature bundle on the full catalog, retaining the catalog columns in ``keep_cols``."""
    return FeatureBundle.build(
        materialize_catalog(spark, data_dir, *kind.INPUT_COLUMNS, *keep_cols),
        kind,
        keep=keep_cols,
    )


def build_labelled_vectors(
    spark: SparkSession, data_dir: str, *keep_cols: str, how: str = "inner"
) -> VectorTable:
    """Build L2-normalized core vectors joined with the editor-assigned ``cluster`` label."""
    vectors = fit_feature_bundle(spark, data_dir, *keep_cols).vectors().scaled()
    return vectors.with_rows(
        materialize(attach_labels(vectors.rows, labels(spark, data_dir), how))
    )


def create_workspace_with_catalog(
    spark: SparkSession, data_dir: str, *encoder_classes: type[Encoder]
) -> Workspace:
    """Create a temporary workspace containing the catalog and a feature bundle for each given encoder."""
    workspace = Workspace.temporary(spark)
    save_bundles(
        workspace,
        build_and_save_catalog(workspace, listings(spark, data_dir)),
        dict.fromkeys(encoder_classes),
    )
    return workspace


def create_workspace_with_bundles(
    spark: SparkSession, data_dir: str, *encoder_classes: type[Encoder]
) -> Workspace:
    """Create a temporary workspace containing only the feature bundles for the given encoders."""
    workspace = Workspace.temporary(spark)
    columns = [
        name for encoder_cls in encoder_classes for name in encoder_cls.INPUT_COLUMNS
    ]
    save_bundles(
        workspace,
        materialize_catalog(spark, data_dir, *columns),
        dict.fromkeys(encoder_classes),
    )
    return workspace


def create_live_catalog(
    spark: SparkSession, data_dir: str, kind: type[LiveCatalog] = LiveCatalog
) -> LiveCatalog:
    """Initialize a live catalog in a new scratch directory, ready for incremental updates."""
    live_catalog = kind(spark, scratch_folder(spark, "catalog"))
    live_catalog.create(build_catalog(listings(spark, data_dir), sort_by=["title_id"]))
    return live_catalog
