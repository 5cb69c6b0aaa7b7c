"""Exact nearest-neighbor search for sets using a join on shared subsets, scaling linearly with catalog size.

Two similar sets share a subset that each can reach by deleting a few flags. Among the items containing a subset, the
smallest score highest, so the index stores only the top few by (size, id) per subset, however many match. Each probe
looks up its own subsets. Its result is *proven* exact when the last hit outscores anything more deletions could find.
"""

import logging
from collections.abc import Callable, Mapping
from math import inf
from uuid import uuid4

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkin.functions.literals import typed_literal
from reelkin.functions.set_metrics import SetMetric
from reelkin.functions.spaces import FlagSpace
from reelkin.functions.subsets import (
    max_deletions_for_budget,
    deletion_combinations,
    encode_set,
    delete_positions,
)
from reelkin.operators.search import Search, shortlist
from reelkin.operators.skew import possible_matches, salted_join
from reelkin.session import get_shuffle_partitions
from reelkin.sources import files
from reelkin.sources.scratch import materialize, materialize_with_metrics
from reelkin.sources.tables import create_local_df

logger = logging.getLogger(__name__)

# Maximum subsets per set in each successive pass. Each pass processes only the probes that are still unproven.
SUBSET_BUDGETS = (48, 256, 1024, 4096)

# Probes that need more hits fall back to the scan, so that a few large requests do not inflate the index.
MAX_INDEXED_HITS = 64

# Run another pass only if the scan would compare more than this many pairs per subset that the pass would process.
PAIRS_PER_SUBSET = 60_000


def search_by_subsets(search: Search) -> DataFrame:
    """Return exact results, running subset joins with growing budgets while cost-effective, then scanning the rest."""
    pending_df = search.probes.table.drop("weight")
    n_pending = search.probes.count
    proven_dfs = []
    for budget in SUBSET_BUDGETS:
        join_cost = (
            PAIRS_PER_SUBSET * budget * (n_pending + search.n_items)
            if proven_dfs
            else 0
        )
        if n_pending * search.n_items <= join_cost:
            break
        attempt_df, stats = materialize_with_metrics(
            _run_subset_join(search, pending_df, budget),
            left=F.count_if(~F.col("proven")),
        )
        proven_dfs.append(attempt_df.where("proven").drop("proven"))
        pending_df = attempt_df.where("NOT proven").drop("hits", "proven")
        n_pending = stats["left"]
    logger.info("%d of %d probes are left to the scan", n_pending, search.probes.count)
    results_df = search.scan(pending_df, n_pending)
    for proven_df in proven_dfs:
        results_df = results_df.unionByName(proven_df)
    return results_df


def _run_subset_join(search: Search, probes: DataFrame, budget: int) -> DataFrame:
    """Return the probes with the ``hits`` found by the subset join and a ``proven`` flag marking exact results."""
    owner_cols = [name for name in search.probes.keys if name == "owner"]
    probe_sizes = search.probes.measured["sizes"]
    max_deletions = [
        max_deletions_for_budget(size, budget)
        for size in range(max(*probe_sizes, *search.item_sizes) + 1)
    ]

    def prune_entries(entries_df: DataFrame) -> DataFrame:
        return shortlist(entries_df, ["subset"], ["size", "id"], index_depth)

    def get_candidate_entries(lookups_df: DataFrame) -> DataFrame:
        """Return index entries for the queried subsets whose items are small enough to exceed a probe's ``ceiling``.

        The full index is built only when the items are shared between searches.
        """
        overlap = F.length("subset")
        with_sizes_df = lookups_df.withColumn(
            "size", F.explode(F.sequence(overlap, overlap + max(max_deletions)))
        )
        lookup_keys_df = with_sizes_df.where(compute_score(overlap) > F.col("ceiling"))
        entries_df = _explode_subsets(
            search.items,
            search.space,
            {size: max_deletions[size] for size in search.item_sizes},
        )
        entries_df = entries_df.selectExpr(
            "subset", "length(text) AS size", "id", *owner_cols
        )
        if not search.shares_items:
            return prune_entries(
                possible_matches(entries_df, lookup_keys_df, "subset", "size")
            )
        if budget not in search.prepared.subset_indexes:
            path = files.join_path(search.prepared.index_folder, uuid4().hex)
            search.prepared.subset_indexes[budget] = materialize(
                prune_entries(entries_df), path
            )
        return possible_matches(
            search.prepared.subset_indexes[budget], lookup_keys_df, "subset", "size"
        )

    def build_inverted_index(lookups_df: DataFrame) -> DataFrame:
        sorted_entries = F.sort_array(
            F.collect_list(F.struct("size", "id", *owner_cols))
        )
        return (
            get_candidate_entries(lookups_df)
            .groupBy("subset")
            .agg(sorted_entries.alias("entries"))
        )

    def map_by_metric_and_size(
        value_fn: Callable[[Search, SetMetric, int, list[int]], float], data_type: str
    ) -> Column:
        values = {
            name: {
                size: value_fn(search, metric, size, max_deletions)
                for size in probe_sizes
            }
            for name, metric in search.metrics.items()
        }
        values_by_size = typed_literal(
            values, f"map<string, map<string, {data_type}>>"
        )[F.col("metric")]
        return values_by_size[F.size("vector").cast("string")]

    def compute_score(overlap: Column) -> Column:
        counts = [
            count.cast("double") for count in (overlap, F.length("text"), F.col("size"))
        ]
        scores = {
            name: metric.score(*counts, search.space.width)
            for name, metric in search.metrics.items()
        }
        return F.coalesce(
            *(F.when(F.col("metric") == name, score) for name, score in scores.items())
        )

    index_depth = min(search.prepared.depth, MAX_INDEXED_HITS)
    probe_keys = ["text", "metric", *owner_cols, "need"]
    eligible_df = probes.where(f"need <= {index_depth}").withColumn(
        "ceiling", map_by_metric_and_size(_unseen_score_upper_bound, "double")
    )
    max_probe_deletions = {
        size: max(
            _max_useful_drops(search, metric, size, max_deletions)
            for metric in search.metrics.values()
        )
        for size in probe_sizes
    }
    lookups_df = _explode_subsets(
        eligible_df.withColumn(
            "most", map_by_metric_and_size(_max_useful_drops, "int")
        ),
        search.space,
        max_probe_deletions,
    )
    lookups_df = materialize(
        lookups_df.where("dropped <= most").select(*probe_keys, "ceiling", "subset")
    )
    entries_sql = (
        "filter(entries, entry -> entry.owner <> owner)" if owner_cols else "entries"
    )
    pairs_df = (
        salted_join(
            lookups_df, build_inverted_index(lookups_df).hint("merge"), ["subset"]
        )
        .select(
            *probe_keys,
            "ceiling",
            "subset",
            F.expr(f"explode(slice({entries_sql}, 1, need)) AS entry"),
        )
        .select(
            *probe_keys,
            "ceiling",
            "entry.id",
            "entry.size",
            F.length("subset").alias("shared"),
        )
        # Filter before the shuffle: a hit must exceed the upper bound for unseen items to be in a proven result.
        .where(compute_score(F.col("shared")) > F.col("ceiling"))
        .repartition(*probe_keys)
        .groupBy(*probe_keys, "id", "size")
        .agg(F.max("shared").alias("shared"))
    )
    hits_df = (
        pairs_df.withColumn("score", compute_score(F.col("shared")))
        .groupBy(*probe_keys)
        .agg(
            F.expr(
                "slice(sort_array(collect_list(struct(0 - score AS level, id, score))), 1, need) AS hits"
            )
        )
    )
    results_df = (
        probes.withColumn("text", _serialize_vector(probes, search.space))
        .join(hits_df, probe_keys, "left")
        .drop("text")
    )
    return results_df.withColumn("proven", F.expr("size(hits) <=> need"))


def _explode_subsets(
    df: DataFrame, space: FlagSpace, max_deletions: Mapping[int, int]
) -> DataFrame:
    """Serialize each ``vector`` to ``text`` and emit one row per ``subset`` within the deletion limit for its size.

    ``dropped`` is the number of deleted flags. Deletion combinations depend only on set size, so they are joined from
    a small broadcast table, which avoids evaluating a lambda per set.
    """
    position_cols = [
        f"place_{index}" for index in range(max(max_deletions.values(), default=0))
    ]
    deletion_rows = [
        (size, sum(position <= size for position in positions), *positions)
        for size, limit in max_deletions.items()
        for positions in deletion_combinations(size, limit, len(position_cols))
    ]
    deletions_df = create_local_df(
        df.sparkSession,
        deletion_rows,
        ", ".join(f"{name} int" for name in ["n_flags", "dropped", *position_cols]),
    )
    serialized_df = df.withColumns(
        {"text": _serialize_vector(df, space), "n_flags": F.size("vector")}
    ).drop("vector")
    joined_df = serialized_df.repartition(
        get_shuffle_partitions(df.sparkSession), "text"
    ).join(F.broadcast(deletions_df), "n_flags")
    return joined_df.withColumn("subset", delete_positions("text", position_cols)).drop(
        "n_flags", *position_cols
    )


def _serialize_vector(df: DataFrame, space: FlagSpace) -> Column:
    return encode_set(
        "vector", space, by_position=dict(df.dtypes)["vector"] != "array<string>"
    )


def _max_useful_drops(
    search: Search, metric: SetMetric, size: int, max_deletions: list[int]
) -> int:
    """Return the most flags a probe of this size can delete and still match an item that outscores all unseen items."""
    item_sizes, deletions = np.meshgrid(
        np.array(search.item_sizes, np.float64), np.arange(max_deletions[size] + 1)
    )
    scores = metric.score(
        np.minimum(size - deletions, item_sizes),
        np.float64(size),
        item_sizes,
        search.space.width,
    )
    return int(
        deletions[
            scores > _unseen_score_upper_bound(search, metric, size, max_deletions)
        ].max(initial=0)
    )


def _unseen_score_upper_bound(
    search: Search, metric: SetMetric, size: int, max_deletions: list[int]
) -> float:
    """Return the highest possible score of an item that shares no indexed subset with a probe of this size."""
    item_sizes = np.array(search.item_sizes, np.float64)
    min_item_subset_sizes = item_sizes - np.take(max_deletions, search.item_sizes)
    min_indexed_overlap = np.maximum(
        min_item_subset_sizes, max(size - max_deletions[size], 1)
    )
    max_unseen_overlap = np.minimum(
        min_indexed_overlap - 1, np.minimum(item_sizes, size)
    )
    scores = metric.score(
        max_unseen_overlap, np.float64(size), item_sizes, search.space.width
    )
    return float(np.max(scores, initial=-inf, where=~np.isnan(scores)))
