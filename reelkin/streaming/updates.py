"""Streaming jobs for title updates, which may be late, out of order or duplicated."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.functions.flags import count_unknown
from reelkin.operators.catalog import parse_listings
from reelkin.operators.updates import IS_LISTED
from reelkin.plans.live_catalog import LiveCatalog
from reelkin.sources.journal import Appended, Journal, Summed
from reelkin.sources.workspace import Workspace
from reelkin.streaming.runner import StreamJob, first_seen

ASSIGNMENT_TABLES = {
    "assignments": Appended(
        "update_id bigint, title_id string, features array<string>, cluster int, distance double"
    )
}
MISS_TABLES = {
    "misses": Summed(
        "change_day date, platform string, n_updates bigint, n_genre_misses bigint, n_country_misses bigint,"
        " n_unseen_types bigint",
        ["change_day", "platform"],
    ),
    "counted": Appended("update_id bigint"),
}


def build_catalog_upsert_job(updates_df: DataFrame, catalog: LiveCatalog) -> StreamJob:
    """Upsert each batch into a live catalog. With a ``TokenCountingCatalog``, token counts are updated too."""
    return StreamJob(updates_df, catalog.journal, catalog.upsert)


def build_cluster_assignment_job(
    updates_df: DataFrame, workspace: Workspace, centres_name: str, output_folder: str
) -> StreamJob:
    """Append each listing's features and nearest saved centroid to the ``assignments`` table, once per update."""
    encoder = workspace.load_encoder()
    centres = workspace.load_centres(centres_name)
    journal = Journal(workspace.spark, output_folder, ASSIGNMENT_TABLES)
    encoded_df = encoder.encode(
        parse_listings(updates_df.where(IS_LISTED), ["update_id"]), keep=("update_id",)
    )

    def append_assignments(batch_df: DataFrame, commit_name: str) -> None:
        new_updates_df = first_seen(batch_df, journal.read("assignments"), "update_id")
        journal.commit(
            commit_name, assignments=centres.assign(new_updates_df, "features")
        )

    return StreamJob(encoded_df, journal, append_assignments)


def build_vocabulary_miss_job(
    updates_df: DataFrame, workspace: Workspace, output_folder: str
) -> StreamJob:
    """Count listings with out-of-vocabulary values per day and platform in the ``misses`` table."""
    encoder = workspace.load_encoder()
    journal = Journal(workspace.spark, output_folder, MISS_TABLES)
    conditions = {
        "n_updates": F.lit(True),
        "n_genre_misses": count_unknown("genres", encoder.genres) > 0,
        "n_country_misses": count_unknown("countries", encoder.countries) > 0,
        "n_unseen_types": encoder.has_unseen_type(),
    }
    flagged_df = parse_listings(
        updates_df.where(IS_LISTED), ["update_id", "changed_at", "arrived_at"]
    ).select(
        "update_id",
        F.coalesce("changed_at", "arrived_at").cast("date").alias("change_day"),
        "platform",
        *(condition.alias(name) for name, condition in conditions.items()),
    )

    def count_misses(batch_df: DataFrame, commit_name: str) -> None:
        new_updates_df = first_seen(batch_df, journal.read("counted"), "update_id")
        misses_df = new_updates_df.groupBy("change_day", "platform").agg(
            *(F.count_if(name).alias(name) for name in conditions)
        )
        journal.commit(commit_name, misses=misses_df, counted=new_updates_df)

    return StreamJob(flagged_df, journal, count_misses)
