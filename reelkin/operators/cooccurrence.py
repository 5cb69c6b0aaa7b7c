"""Pairwise co-occurrence counts within sets, such as the genres of a title or the platforms that carry a work."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.session import get_shuffle_partitions
from reelkin.sources.scratch import materialize_with_metrics

# Longer sets are split into chunks of this length, and the chunk pairs are distributed across tasks.
PART_LENGTH = 256


def count_cooccurring_pairs(sets_df: DataFrame, column: str) -> tuple[DataFrame, int]:
    """Return ``a, b, n_both, n_a, n_b`` for each co-occurring pair with ``a < b``, and the total number of sets.

    Identical sets are aggregated first, so each distinct set is exploded only once.
    """
    members = F.sort_array(F.array_distinct(column)).alias("members")
    distinct_sets, metrics = materialize_with_metrics(
        sets_df.groupBy(members).agg(F.count("*").alias("n")),
        n_sets=F.sum("n"),
        longest=F.max(F.size("members")),
    )
    if (metrics["longest"] or 0) > PART_LENGTH:
        chunk_pairs = _generate_chunk_pairs(distinct_sets)
    else:
        chunk_pairs = distinct_sets.selectExpr(
            "n", "members AS first", "members AS second"
        )
    pairs = (
        chunk_pairs.withColumn("a", F.explode("first"))
        .withColumn("b", F.explode("second"))
        .where("a < b")
        .groupBy("a", "b")
        .agg(F.sum("n").alias("n_both"))
    )
    member_counts = (
        distinct_sets.selectExpr("explode(members) AS member", "n")
        .groupBy("member")
        .agg(F.sum("n"))
    )
    pair_counts = pairs.join(member_counts.toDF("a", "n_a"), "a").join(
        member_counts.toDF("b", "n_b"), "b"
    )
    return pair_counts, metrics["n_sets"] or 0


def genre_cooccurrence(catalog: DataFrame) -> DataFrame:
    """Return co-occurring genre pairs with their lift, the ratio of the observed count to that expected by chance."""
    pairs, n_titles = count_cooccurring_pairs(catalog, "genres")
    lift = f"CAST(n_both AS DOUBLE) * {n_titles} / (CAST(n_a AS DOUBLE) * n_b) AS lift"
    return pairs.selectExpr(
        "a AS genre_a", "b AS genre_b", "n_both", "n_a", "n_b", lift
    )


def platform_overlap(catalog: DataFrame) -> DataFrame:
    """Return the shared work count and Jaccard index per platform pair. A work is keyed by title, year and type."""
    works = catalog.where("title IS NOT NULL").groupBy("title", "release_year", "type")
    pairs, _ = count_cooccurring_pairs(
        works.agg(F.collect_set("platform").alias("platforms")), "platforms"
    )
    jaccard = "n_both / (n_a + n_b - n_both) AS jaccard"
    return pairs.selectExpr(
        "a AS platform_a",
        "b AS platform_b",
        "n_both AS n_shared",
        "n_a",
        "n_b",
        jaccard,
    )


def _generate_chunk_pairs(sets_df: DataFrame) -> DataFrame:
    return (
        sets_df.where("size(members) > 1")
        .selectExpr("*", f"explode(sequence(1, size(members), {PART_LENGTH})) AS i")
        .selectExpr("*", f"explode(sequence(i, size(members), {PART_LENGTH})) AS j")
        .selectExpr(
            "n",
            f"slice(members, i, {PART_LENGTH}) AS first",
            f"slice(members, j, {PART_LENGTH}) AS second",
        )
        .repartition(get_shuffle_partitions(sets_df.sparkSession), "first", "second")
    )
