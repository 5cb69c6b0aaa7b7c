"""Exactly-once processing of a stream of similar-title requests."""

from pyspark.sql import DataFrame

from reelkin.operators.neighbors import MAX_ARRAY_K
from reelkin.operators.requests import OUTCOME_SCHEMA
from reelkin.operators.search import SearchableItems
from reelkin.plans.similar import serve_cosine_requests
from reelkin.sources.journal import Appended, Journal
from reelkin.sources.workspace import Workspace
from reelkin.streaming.runner import StreamJob, first_seen

TABLES = {
    "answers": Appended(
        "request_id bigint, rank int, neighbor_title_id string, cosine_similarity double, title string,"
        " platform string, type string, release_year bigint"
    ),
    "outcomes": Appended(OUTCOME_SCHEMA),
}


def build_search_request_job(
    requests_df: DataFrame, workspace: Workspace, output_folder: str
) -> StreamJob:
    """Append cosine neighbours to ``answers`` and record every request in ``outcomes``, with a reason if unserved."""
    journal = Journal(workspace.spark, output_folder, TABLES)
    search_index = SearchableItems.of(
        workspace.load_bundle().vectors(), MAX_ARRAY_K + 1
    )
    catalog_df = workspace.load_catalog()

    def serve_batch(batch_df: DataFrame, commit_name: str) -> None:
        new_requests_df = first_seen(batch_df, journal.read("outcomes"), "request_id")
        answers_df, outcomes_df = serve_cosine_requests(
            new_requests_df, search_index, catalog_df
        )
        journal.commit(commit_name, answers=answers_df, outcomes=outcomes_df)

    return StreamJob(requests_df, journal, serve_batch)
