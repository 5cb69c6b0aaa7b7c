"""Queries on the platforms' CSV exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.operators.delivery import Delivery
from reelkin.operators.skew import salted_join
from reelkin.plans import batch_run, ingest
from reelkin.plans.archetypes import labels_name
from reelkin.queries import inputs
from reelkin.settings import RunSettings
from reelkin.sources.exports import read_export_folder
from reelkin.sources.workspace import Workspace


def scan_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all valid export records as string columns, tagged with their source file and platform."""
    delivery = _load_delivery(spark, data_dir, platforms=None)
    ingest.report_delivery_problems(Workspace.temporary(spark), delivery)
    return delivery.listings().drop("source_rank")


def check_export_files(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Validate exports before loading, reporting missing, empty or unexpected files and missing columns."""
    return _load_delivery(
        spark, data_dir, inputs.platforms(spark, data_dir)
    ).file_report(strict)


def catalog_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save the catalog from the configured platforms' exports, numbering rows in source order."""
    delivery = _load_delivery(spark, data_dir, inputs.platforms(spark, data_dir))
    return ingest.save_catalog_in_source_order(Workspace.temporary(spark), delivery)


def run_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on the CSV exports and return each title's saved features, cluster and cluster profile."""
    workspace = Workspace.temporary(spark)
    settings = RunSettings()
    source = ingest.ExportFolderSource(
        inputs.export_folder(spark, data_dir)[0], inputs.platforms(spark, data_dir)
    )
    batch_run.run(spark, source, workspace.folder, settings)
    features_by_rank = F.sort_array(F.collect_list(F.struct("rank", "feature")))[
        "feature"
    ]
    profiles_df = (
        workspace.load_profiles()
        .groupBy("cluster")
        .agg(features_by_rank.alias("profile"))
    )
    labels_df = salted_join(
        workspace.load_labels(labels_name(settings.clustering)),
        profiles_df,
        ["cluster"],
    )
    titles_df = (
        workspace.load_catalog()
        .join(workspace.load_features(), "title_id")
        .join(labels_df, "title_id")
    )
    return titles_df.select("title_id", "platform", "features", "cluster", "profile")


def _load_delivery(
    spark: SparkSession, data_dir: str, platforms: DataFrame | None
) -> Delivery:
    export_dir, _ = inputs.export_folder(spark, data_dir)
    return Delivery.parse(read_export_folder(spark, export_dir), platforms)
