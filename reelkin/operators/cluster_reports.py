"""Cluster summary reports. A ``labelled_df`` argument holds titles with a non-null ``cluster``."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelkin.functions.literals import typed_literal, quote_identifier
from reelkin.functions.vector_metrics import EUCLIDEAN, TIE_DECIMALS, VectorIndex
from reelkin.operators.catalog import DISPLAY_COLUMNS
from reelkin.operators.centres import Centres
from reelkin.operators.neighbors import find_neighbors, add_neighbor_columns
from reelkin.operators.ranking import add_row_numbers, top_n_per_group
from reelkin.operators.skew import dimension_join
from reelkin.operators.vectors import VectorTable
from reelkin.sources.scratch import materialize_with_metrics
from reelkin.sources.tables import create_local_df

NUM_PROFILE_FEATURES = 12
NUM_EXAMPLE_TITLES = 10


def cluster_sizes(labelled_df: DataFrame) -> DataFrame:
    """Return each cluster's rank by size, title count and share of all titles."""
    counts = labelled_df.groupBy("cluster").agg(F.count("*").alias("n_titles"))
    ranked = add_row_numbers(counts, [F.desc("n_titles"), "cluster"], "rank")
    total = ranked.agg(F.sum("n_titles")).first()[0] or 1
    return ranked.selectExpr(
        "cluster", "int(rank) AS rank", "n_titles", f"n_titles / {total} AS share"
    )


def count_features_by_group(features_df: DataFrame, group_column: str) -> DataFrame:
    """Return each group's title count (``size``) and a map from each active feature to its title count (``counts``).

    A null sentinel is appended to every feature array so that the same aggregation also counts the titles.
    """
    exploded = features_df.select(
        group_column,
        F.explode(F.array_append("features", F.lit(None).cast("string"))).alias(
            "feature"
        ),
    )
    return (
        exploded.groupBy(group_column, "feature")
        .agg(F.count("*").alias("n"))
        .groupBy(group_column)
        .agg(
            F.max("n").alias("size"),
            F.expr(
                "map_from_entries(collect_list((feature, n)) FILTER (WHERE feature IS NOT NULL)) AS counts"
            ),
        )
    )


def feature_means(labelled_df: DataFrame, feature_names: Sequence[str]) -> DataFrame:
    """For every cluster and every feature in ``feature_names``, return the count and share of titles that have it."""
    return (
        count_features_by_group(labelled_df, "cluster")
        .withColumn("feature", F.explode(typed_literal(feature_names, "array<string>")))
        .withColumn("n_titles", F.expr("coalesce(counts[feature], 0)"))
        .selectExpr("cluster", "feature", "n_titles", "n_titles / size AS mean")
    )


def profiles(
    labelled_df: DataFrame, feature_names: Sequence[str], n: int = NUM_PROFILE_FEATURES
) -> DataFrame:
    """Return each cluster's ``n`` most common features, breaking ties by name and padding with zero-count features."""
    top_features = top_n_per_group(
        feature_means(labelled_df, feature_names),
        ["cluster"],
        [F.desc("n_titles"), "feature"],
        n,
    )
    return top_features.select("cluster", "rank", "feature", "mean")


def numeric_profiles(
    labelled_df: DataFrame,
    feature_names: Sequence[str] | None = None,
    n: int = NUM_PROFILE_FEATURES,
) -> DataFrame:
    """Return each cluster's top ``n`` ``vector`` dimensions by signed mean, labelled by index or ``feature_names``."""
    exploded = labelled_df.select(
        "cluster", F.posexplode("vector").alias("feature", "value")
    )
    means = exploded.groupBy("cluster", "feature").agg(
        F.avg(F.col("value").cast("double")).alias("mean")
    )
    if feature_names is not None:
        means = means.withColumn(
            "feature", typed_literal(feature_names, "array<string>")[F.col("feature")]
        )
    top_features = top_n_per_group(
        means, ["cluster"], [F.round("mean", TIE_DECIMALS).desc(), "feature"], n
    )
    return top_features.select("cluster", "rank", "feature", "mean")


def add_cluster_profile(labels_df: DataFrame, profiles_df: DataFrame) -> DataFrame:
    """Add ``profile``, an array of the features that describe each row's cluster, ordered by rank."""
    ranked_features = F.sort_array(F.collect_list(F.struct("rank", "feature")))[
        "feature"
    ]
    joined = dimension_join(
        labels_df,
        profiles_df.groupBy("cluster").agg(ranked_features.alias("profile")),
        ["cluster"],
        "left",
    )
    return joined.select(*map(quote_identifier, labels_df.columns), "profile")


def distinctive_features(
    labelled_df: DataFrame, n: int = NUM_PROFILE_FEATURES
) -> DataFrame:
    """Return each cluster's ``n`` features whose share most exceeds their share among all labelled titles."""
    counts, metrics = materialize_with_metrics(
        count_features_by_group(labelled_df, "cluster"), total=F.sum("size")
    )
    total = metrics["total"] or 1
    feature_counts = counts.selectExpr(
        "cluster", "size", "explode(counts) AS (feature, n)"
    ).withColumn("overall", F.sum("n").over(Window.partitionBy("feature")))
    # Rank by the exact decimal numerator of the difference in shares, so that equal differences tie.
    share_diff = F.expr(
        f"CAST(n AS DECIMAL(18)) * {total} - CAST(overall AS DECIMAL(18)) * size"
    )
    return top_n_per_group(
        feature_counts, ["cluster"], [share_diff.desc(), "feature"], n
    ).selectExpr(
        "cluster",
        "rank",
        "feature",
        "n / size AS mean",
        f"overall / {total} AS overall_mean",
        f"(n / size) / (overall / {total}) AS lift",
    )


def get_cluster_examples(
    labelled_df: DataFrame, n: int = NUM_EXAMPLE_TITLES
) -> DataFrame:
    """Return the first ``n`` catalog titles of each cluster, ordered by id."""
    return top_n_per_group(labelled_df, ["cluster"], ["title_id"], n).select(
        "title_id", *DISPLAY_COLUMNS, "cluster"
    )


def platform_distribution(labelled_df: DataFrame) -> DataFrame:
    """Return each cluster's distribution over platforms. A lift far from 1 indicates platform bias in the cluster."""
    counts = labelled_df.groupBy("cluster", "platform").agg(
        F.count("*").alias("n_titles")
    )
    materialized_counts, metrics = materialize_with_metrics(
        counts, total=F.sum("n_titles")
    )
    cluster_total, platform_total = (
        F.sum("n_titles").over(Window.partitionBy(key))
        for key in ("cluster", "platform")
    )
    return materialized_counts.withColumns(
        {
            "share_of_cluster": F.col("n_titles") / cluster_total,
            "share_of_platform": F.col("n_titles") / platform_total,
            "lift": F.col("n_titles")
            / cluster_total
            / (platform_total / (metrics["total"] or 1)),
        }
    )


def get_nearest_and_farthest(
    labelled_df: DataFrame, centres: Centres, n: int = NUM_EXAMPLE_TITLES
) -> DataFrame:
    """Return each cluster's ``n`` rows nearest to its centre and ``n`` farthest from it, with ``side`` and ``rank``."""
    candidates = (
        centres.measure(labelled_df)
        .drop("vector")
        .withColumn("side", F.explode(F.lit(["nearest", "farthest"])))
    )
    sort_key = F.expr(
        f"IF(side = 'nearest', 1, -1) * rint(distance * 1e{TIE_DECIMALS})"
    )
    return top_n_per_group(candidates, ["cluster", "side"], [sort_key, "title_id"], n)


def cluster_separation_stats(labelled_df: DataFrame, centres: Centres) -> DataFrame:
    """Return each cluster's size, inertia and nearest other cluster by distance between centres."""
    index = VectorIndex(EUCLIDEAN, centres.points, np.zeros(len(centres.points)))
    nearest_by_probe = {}
    for probe, item, distance in zip(*index.closest(centres.points, need=2, owner=-1)):
        if probe != item:
            nearest_by_probe.setdefault(
                probe,
                (
                    int(centres.clusters[probe]),
                    int(centres.clusters[item]),
                    float(distance),
                ),
            )
    nearest_df = create_local_df(
        labelled_df.sparkSession,
        nearest_by_probe.values(),
        "cluster int, nearest_cluster int, center_distance double",
    )
    cluster_stats = centres.measure(labelled_df).groupBy("cluster")
    cluster_stats = cluster_stats.agg(
        F.count("*").alias("n_titles"), F.expr("sum(distance * distance) AS inertia")
    )
    return cluster_stats.join(nearest_df, "cluster", "left")


def neighbor_agreement(titles: VectorTable) -> DataFrame:
    """Per cluster, return the share of labelled cosine neighbours in the same cluster and on the same platform.

    ``titles`` is the whole catalog, with ``platform`` and a nullable ``cluster``.
    """
    labelled_df = titles.rows.where("cluster IS NOT NULL")
    neighbors = find_neighbors(labelled_df, titles.scaled(False)).select(
        "cluster", "platform", "neighbor_id", "score"
    )
    neighbor_attrs = labelled_df.selectExpr(
        "title_id", "cluster AS their_cluster", "platform AS their_platform"
    )
    agreement = (
        add_neighbor_columns(
            neighbors, neighbor_attrs, "title_id", neighbor_attrs.columns
        )
        .where("their_cluster IS NOT NULL")
        .groupBy("cluster")
        .agg(
            F.count("*").alias("n_pairs"),
            F.expr(
                "count_if(cluster = their_cluster) / count(*) AS same_cluster_share"
            ),
            F.expr(
                "count_if(platform = their_platform) / count(*) AS same_platform_share"
            ),
            F.avg("score").alias("mean_similarity"),
        )
    )
    sizes = labelled_df.groupBy("cluster").agg(F.count("*").alias("n_titles"))
    return sizes.join(agreement, "cluster", "left").fillna({"n_pairs": 0})
