"""Nearest-neighbour search for a single row, a table of queries, or every row."""

from collections.abc import Callable, Collection, Mapping, Sequence
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.functions.literals import typed_literal
from reelkin.functions.set_metrics import SET_METRICS, SetMetric
from reelkin.functions.spaces import FlagSpace
from reelkin.functions.subsets import flags_to_positions
from reelkin.functions.vector_metrics import VECTOR_METRICS
from reelkin.operators.exact import exact_search
from reelkin.operators.fitted_metrics import FITTED_METRICS, fit_metrics
from reelkin.operators.ranking import add_row_numbers, top_n_with_rank
from reelkin.operators.search import Metric, Search
from reelkin.operators.skew import dimension_join, lookup_join
from reelkin.operators.vectors import VectorTable
from reelkin.session import run_concurrently
from reelkin.settings import DEFAULT_NEIGHBORS
from reelkin.sources.scratch import materialize

# Results of up to this many neighbours are held in a single array. Queries with a larger k run separately, so they
# do not increase the search depth of other queries.
MAX_ARRAY_K = 100

SearchStrategy = Callable[[Search], DataFrame]

# Either built-in metric names, or a mapping from caller-defined names to custom metrics.
Metrics = Collection[str] | Mapping[str, Metric]


def resolve_metrics(items: VectorTable, metrics: Metrics) -> Mapping[str, Metric]:
    """Resolve metric names, fitting data-dependent metrics on the items. Raises ``ValueError`` for an unknown name."""
    if isinstance(metrics, Mapping):
        return metrics
    # For unnormalised flags, prefer the set-based implementation of a metric where one exists.
    available = VECTOR_METRICS | (
        SET_METRICS
        if isinstance(items.space, FlagSpace) and not items.space.unit
        else {}
    )
    if unknown := set(metrics) - {*available, *FITTED_METRICS}:
        raise ValueError(
            f"unknown metric {min(unknown)!r}; choose from {', '.join([*available, *FITTED_METRICS])}"
        )
    if set(metrics) & set(FITTED_METRICS):
        available |= fit_metrics(items)
    return {name: available[name] for name in metrics}


def run_knn_queries(
    queries: DataFrame,
    items: VectorTable,
    metrics: Metrics,
    strategy: SearchStrategy = exact_search,
) -> DataFrame:
    """Return each query's nearest items, as the query's columns plus ``rank``, ``neighbor_id`` and ``score``.

    A query has a ``vector``, a ``metric`` name, a neighbour count ``k``, and ``skip``: an id to exclude, or null.
    If the queries have an ``owner`` column, the items need one too, and only items of other owners are candidates.
    A higher score is closer, and ties are broken by ascending id.
    """
    metrics = resolve_metrics(items, metrics)
    small_k_df = queries.where(F.col("k").between(1, MAX_ARRAY_K))
    large_k_df = queries.where(F.col("k") > MAX_ARRAY_K)
    run_small_k = partial(_run_knn_with_arrays, small_k_df, items, metrics, strategy)
    if large_k_df.isEmpty():
        return run_small_k()
    run_large_k = partial(_run_knn_with_rows, large_k_df, items, metrics)
    return DataFrame.unionByName(
        *run_concurrently(queries.sparkSession, [run_small_k, run_large_k])
    )


def find_neighbors(
    query_vectors: DataFrame,
    items: VectorTable,
    k: int = DEFAULT_NEIGHBORS,
    metrics: Metrics = ("cosine",),
    include_self: bool = False,
    strategy: SearchStrategy = exact_search,
) -> DataFrame:
    """Return ``k`` neighbours per metric for each row of ``query_vectors``.

    ``query_vectors`` must have the items' key column and a ``vector`` column.
    """
    queries = query_vectors.withColumns(
        {
            "k": F.lit(k),
            "skip": (
                F.lit(None).cast(items.key_type) if include_self else F.col(items.key)
            ),
        }
    ).withColumn("metric", F.explode(F.lit(list(metrics))))
    return run_knn_queries(queries, items, metrics, strategy)


def get_vector(items: VectorTable, key: Any) -> list:
    """Return the vector for ``key``. Raises ``KeyError`` for an unknown key."""
    rows = items.rows.where(F.col(items.key) == key).select("vector").collect()
    if not rows:
        raise KeyError(f"unknown {items.key}: {key}")
    return rows[0].vector


def find_neighbors_for_key(
    items: VectorTable,
    key: Any,
    k: int = DEFAULT_NEIGHBORS,
    metric: Metric | str = "cosine",
    include_self: bool = False,
) -> DataFrame:
    """Return ``rank``, ``neighbor_id`` and ``score`` for the neighbours of one row.

    With a set metric, the search is a single scan and does not shuffle the items.
    """
    if isinstance(metric, str):
        metric = resolve_metrics(items, [metric])[metric]
    vector = get_vector(items, key)
    if not isinstance(metric, SetMetric):
        neighbors_df = find_neighbors(
            items.rows.where(F.col(items.key) == key),
            items,
            k,
            {"given": metric},
            include_self,
        )
        return neighbors_df.select("rank", "neighbor_id", "score")
    candidates_df = (
        items.rows if include_self else items.rows.where(F.col(items.key) != key)
    )
    scored_df = candidates_df.select(
        F.col(items.key).alias("neighbor_id"),
        metric.between(
            typed_literal(vector, "array<string>"), "vector", items.space.width
        ).alias("score"),
    )
    top_k_df = top_n_with_rank(
        scored_df, [F.desc_nulls_last("score"), "neighbor_id"], k
    )
    return top_k_df.where("score IS NOT NULL").select("rank", "neighbor_id", "score")


def add_neighbor_columns(
    neighbors: DataFrame, lookup_table: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Join ``columns`` from a lookup table. Unknown columns are ignored, and unmatched neighbours get nulls."""
    selected_columns = [
        name
        for name in dict.fromkeys(columns)
        if name in lookup_table.columns and name != key
    ]
    details_df = lookup_table.select(F.col(key).alias("neighbor_id"), *selected_columns)
    return (
        lookup_join(neighbors, details_df, "neighbor_id")
        if selected_columns
        else neighbors
    )


def _run_knn_with_arrays(
    queries: DataFrame,
    items: VectorTable,
    metrics: Mapping[str, Metric],
    strategy: SearchStrategy,
) -> DataFrame:
    # Encode flags as positions for the search. Their names are shuffled only if the caller reads them.
    has_flag_names = (
        isinstance(items.space, FlagSpace)
        and dict(queries.dtypes)["vector"] == "array<string>"
    )
    encoded_vector = (
        flags_to_positions("vector", items.space) if has_flag_names else F.col("vector")
    )
    queries = queries.withColumns({"_given": F.col("vector"), "vector": encoded_vector})
    search = Search.of(queries, items, metrics)
    return (
        search.probes.spread(strategy(search).drop("need"), queries)
        .withColumn("vector", F.col("_given"))
        .drop("_given")
        .selectExpr(
            "*",
            "posexplode(slice(filter(hits, hit -> NOT hit.id <=> skip), 1, k)) AS (place, hit)",
        )
        .selectExpr(
            "* EXCEPT (k, skip, hits, place, hit)",
            "place + 1 AS rank",
            "hit.id AS neighbor_id",
            "hit.score",
        )
    )


def _run_knn_with_rows(
    queries: DataFrame, items: VectorTable, metrics: Mapping[str, Metric]
) -> DataFrame:
    """Explode each tile's hits into rows and rank them with a sort, so no row has to hold a query's full result."""
    queries = materialize(queries.withColumn("query", F.monotonically_increasing_id()))
    search = Search.of(queries, items, metrics)
    join_keys = list(search.probes.keys)
    tiling = search.tiling([(search.probes.count, search.n_items)])
    hits_df = materialize(search.scan_tiles(search.probes.table, search.items, tiling))
    candidates_df = (
        hits_df.join(queries, join_keys)
        .withColumn("hit", F.explode("hits"))
        .where("NOT hit.id <=> skip")
    )
    ranked_df = add_row_numbers(
        candidates_df.select("query", "hit"),
        ["hit.level", "hit.id"],
        "place",
        within="query",
    )
    return (
        dimension_join(ranked_df, queries, ["query"])
        .where("place <= k")
        .selectExpr(
            "* EXCEPT (k, skip, query, place, hit)",
            "int(place) AS rank",
            "hit.id AS neighbor_id",
            "hit.score",
        )
    )
