"""Search request processing. Each request references a title and may set ``k``, ``metric`` and ``include_self``."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.functions.literals import sql_in_list
from reelkin.operators.skew import lookup_join, possible_matches
from reelkin.settings import DEFAULT_NEIGHBORS

REQUESTS_SCHEMA = "request_id bigint, requested_at timestamp_ntz, title_id string, k int, metric string, include_self boolean"

# The recorded outcome of a request. ``reason`` is the rejection reason, or null if the request was served.
OUTCOME_SCHEMA = "request_id bigint, title_id string, metric string, reason string"
OUTCOME_COLUMNS = ("request_id", "title_id", "metric", "reason")


def attach_request_features(
    requests_df: DataFrame, features_df: DataFrame
) -> DataFrame:
    """Deduplicate requests and left join each title's ``features``, adding a ``found`` flag."""
    joined_df = lookup_join(
        requests_df.distinct(), features_df.select("title_id", "features"), "title_id"
    )
    return joined_df.withColumn("found", F.col("features").isNotNull())


def build_search_queries(
    requests_df: DataFrame, features_df: DataFrame, supported_metrics: Collection[str]
) -> DataFrame:
    """Convert requests to deduplicated search queries, applying defaults.

    ``reason`` holds the rejection reason for invalid requests and is null for valid ones.
    """
    normalized_df = requests_df.selectExpr(
        "request_id",
        "title_id",
        f"coalesce(k, {DEFAULT_NEIGHBORS}) AS k",
        "coalesce(metric, 'cosine') AS metric",
        "IF(include_self, NULL, title_id) AS skip",
    )
    reason_sql = (
        "CASE WHEN title_id IS NULL THEN 'no_title_id' WHEN NOT found THEN 'unknown_title'"
        f" WHEN NOT {sql_in_list('metric', supported_metrics)} THEN 'unsupported_metric' WHEN k < 1 THEN 'k_below_one' END"
    )
    return attach_request_features(normalized_df, features_df).selectExpr(
        *normalized_df.columns, "features AS vector", f"{reason_sql} AS reason"
    )


def filter_requested_titles(titles_df: DataFrame, requests_df: DataFrame) -> DataFrame:
    """Return the titles referenced by at least one request."""
    requested_ids_df = requests_df.select("title_id")
    return possible_matches(titles_df, requested_ids_df, "title_id").join(
        requested_ids_df.distinct(), "title_id", "left_semi"
    )
