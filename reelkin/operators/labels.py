"""Join cluster labels to titles by id, and compare two clusterings."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.functions.literals import typed_literal
from reelkin.operators.ranking import collect_bounded

LABELS_SCHEMA = "title_id string, cluster int"


def resolve_labels(labels: DataFrame) -> DataFrame:
    """Deduplicate labels, keeping the smallest non-null cluster for each title."""
    return (
        labels.where("cluster IS NOT NULL")
        .groupBy("title_id")
        .agg(F.min("cluster").alias("cluster"))
    )


def attach_labels(
    titles: DataFrame, labels: DataFrame, how: str = "left", resolved: bool = False
) -> DataFrame:
    """Join ``cluster`` onto titles without duplicating rows. ``how="inner"`` drops unlabelled titles.

    Set ``resolved`` to skip deduplication when there is already one non-null label per title, as after a fit.
    """
    return titles.join(labels if resolved else resolve_labels(labels), "title_id", how)


def add_cluster_size(labels: DataFrame, k: int) -> DataFrame:
    """Add ``cluster_size`` to materialized labels numbered 0 to ``k - 1``, without shuffling them."""
    counts = dict(collect_bounded(labels.groupBy("cluster").count(), k, "clusters"))
    sizes = typed_literal(
        [counts.get(cluster, 0) for cluster in range(k)], "array<bigint>"
    )
    return labels.withColumn("cluster_size", sizes[F.col("cluster")])


def require_labels(
    titles: DataFrame, labels: DataFrame, resolved: bool = False
) -> None:
    """Raise ``ValueError`` if any title lacks a label."""
    unlabelled_df = attach_labels(titles, labels, "left_anti", resolved)
    count, example_id = unlabelled_df.agg(F.count("*"), F.min("title_id")).first()
    if count:
        raise ValueError(f"{count} titles lack a label, such as {example_id}")


def align_labels(
    titles: DataFrame, labels: DataFrame, strict: bool = False
) -> DataFrame:
    """Reconcile titles with labels, marking every id as ``matched``, ``missing`` or ``extra``.

    ``n_clusters`` above 1 indicates conflicting labels.
    """
    if strict:
        require_labels(titles, labels)
    label_stats_df = labels.groupBy("title_id").agg(
        F.min("cluster").alias("cluster"),
        F.count("*").alias("n_rows"),
        F.count_distinct("cluster").alias("n_clusters"),
    )
    return (
        titles.selectExpr("title_id", "true AS is_title")
        .join(label_stats_df, "title_id", "full")
        .selectExpr(
            "title_id",
            "CASE WHEN is_title IS NULL THEN 'extra' WHEN cluster IS NULL THEN 'missing' ELSE 'matched' END AS status",
            "cluster",
            "coalesce(n_rows, 0) AS n_rows",
            "coalesce(n_clusters, 0) AS n_clusters",
        )
    )


def adjusted_rand_index(
    df: DataFrame, left_col: str, right_col: str, weight_col: str | None = None
) -> float:
    """Compute the adjusted Rand index of two label columns: 1 for identical clusterings, about 0 for unrelated ones."""
    contingency_df = df.cube(left_col, right_col).agg(
        F.grouping_id().alias("level"),
        (F.sum(weight_col) if weight_col else F.count("*"))
        .cast("decimal(18, 0)")
        .alias("n"),
    )
    pair_counts = dict(
        contingency_df.groupBy("level").agg(F.expr("sum(n * (n - 1))")).collect()
    )
    shared_pairs, left_pairs, right_pairs, total_pairs = (
        int(pair_counts.get(level, 0)) for level in range(4)
    )
    expected_index = Fraction(left_pairs * right_pairs, total_pairs or 1)
    max_index = Fraction(left_pairs + right_pairs, 2)
    return (
        1.0
        if max_index == expected_index
        else float((shared_pairs - expected_index) / (max_index - expected_index))
    )
