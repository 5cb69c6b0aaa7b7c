"""Token statistics for list columns: frequency counts, vocabulary selection and vocabulary coverage."""

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import pairwise, starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkin.functions.literals import sql_in_list
from reelkin.operators.catalog import LIST_COLUMNS
from reelkin.operators.ranking import SortOrder, top_n_per_group, top_n_with_rank
from reelkin.operators.skew import possible_matches
from reelkin.settings import VOCABULARY_SIZES
from reelkin.sources.scratch import materialize
from reelkin.sources.tables import create_local_df

COVERAGE_SIZES = (10, 25, 30, 100, 200, 1000)

_COUNT_EXPRS = ("count_if(is_entry) AS occurrences", "count_if(is_title) AS n_titles")
_FIRST_SEEN_EXPR = "min((place, position)) FILTER (WHERE is_entry) AS first_seen"


def unpivot_lists(
    catalog: DataFrame,
    list_cols: Sequence[str] = LIST_COLUMNS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot to one row per title and list column, with the ``keep`` columns, ``list_name`` and ``tokens``."""
    structs = ", ".join(
        f"struct('{name}' AS list_name, coalesce({name}, array()) AS tokens)"
        for name in list_cols
    )
    return catalog.selectExpr(*keep, f"inline(array({structs}))")


def explode_list_entries(
    catalog: DataFrame, list_cols: Sequence[str] = LIST_COLUMNS
) -> DataFrame:
    """Explode the list columns to one row per entry, with its zero-based position and the list size."""
    return unpivot_lists(catalog, list_cols, ["title_id"]).selectExpr(
        "title_id",
        "list_name",
        "posexplode(tokens) AS (position, token)",
        "size(tokens) AS list_size",
    )


def token_counts(
    catalog: DataFrame,
    list_cols: Sequence[str] = LIST_COLUMNS,
    by: Sequence[str] = (),
    order: str | None = None,
) -> DataFrame:
    """Compute ``occurrences``, ``n_titles`` and ``first_seen`` per list column and token.

    ``first_seen`` is a sort key for first appearance, with titles ordered by id or by the ``order`` column.
    Both counts come from a single aggregation: a list without duplicates contributes to both, while a list
    with duplicates is exploded a second time, deduplicated, for ``n_titles``.
    """
    entries = _explode_tokens(catalog, list_cols, by, order)
    return entries.groupBy(*by, "list_name", "token").agg(
        *map(F.expr, [*_COUNT_EXPRS, _FIRST_SEEN_EXPR])
    )


def rank_tokens(
    counts: DataFrame, sizes: Mapping[str, int], by: Sequence[str] = ()
) -> DataFrame:
    """Rank ``token_counts`` output and keep the top ``sizes[list]`` tokens, breaking ties by first appearance."""
    ranked = top_n_per_group(
        counts, [*by, "list_name"], _token_rank_order(), max(sizes.values())
    )
    within_size = " OR ".join(
        f"list_name = '{name}' AND rank <= {size}" for name, size in sizes.items()
    )
    return ranked.where(within_size).select(
        *by, "list_name", "rank", "token", "occurrences", "n_titles"
    )


def top_tokens(
    catalog: DataFrame,
    sizes: Mapping[str, int] = VOCABULARY_SIZES,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the most frequent tokens of each list column in ``sizes``, overall or per ``by`` group.

    Counting needs no sort, but computing ``first_seen`` does. Since it is only a tie-breaker, it is computed in a
    second pass restricted to the top tokens with tied counts.
    """
    group_keys = [*by, "list_name"]
    token_keys = [*group_keys, "token"]
    freq_keys = [*group_keys, "occurrences"]
    entries = _explode_tokens(catalog, list(sizes), by)
    counts = materialize(entries.groupBy(*token_keys).agg(*map(F.expr, _COUNT_EXPRS)))
    # Fetch one extra token to detect a tie at the cutoff.
    top_counts = top_n_per_group(
        counts.select(*freq_keys),
        group_keys,
        [F.desc("occurrences")],
        max(sizes.values()) + 1,
    )
    top_freqs = materialize(
        top_counts.groupBy(*freq_keys).agg(F.expr("count(*) > 1 AS is_tied"))
    )
    tied_tokens = possible_matches(counts, top_freqs.where("is_tied"), *freq_keys)
    first_seen = (
        possible_matches(entries, tied_tokens, *token_keys)
        .groupBy(*token_keys)
        .agg(F.expr(_FIRST_SEEN_EXPR))
    )
    candidates = (
        possible_matches(counts, top_freqs, *freq_keys)
        .unionByName(first_seen, allowMissingColumns=True)
        .groupBy(*token_keys)
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("occurrences", "n_titles", "first_seen")
            )
        )
    )
    return rank_tokens(candidates.where("occurrences IS NOT NULL"), sizes, by)


def fit_vocabularies(
    catalog: DataFrame, sizes: Mapping[str, int | None], order: str | None = None
) -> dict[str, dict[str, int]]:
    """Return each list column's top tokens and counts, most frequent first. A size of ``None`` keeps all tokens."""

    def count_top_tokens(name: str, size: int | None) -> DataFrame:
        counts = (
            catalog.select(
                F.col(order or "title_id").alias("place"),
                F.posexplode(name).alias("position", "token"),
            )
            .groupBy(F.lit(name).alias("list_name"), "token")
            .agg(
                F.expr("count(*) AS occurrences"),
                F.expr("min((place, position)) AS first_seen"),
            )
        )
        return (
            counts
            if size is None
            else counts.orderBy(*_token_rank_order()).limit(max(size, 0))
        )

    vocabularies = {name: {} for name in sizes}
    rows = reduce(DataFrame.union, starmap(count_top_tokens, sizes.items())).collect()
    for row in sorted(
        rows, key=lambda row: (-row.occurrences, row.first_seen, row.token)
    ):
        vocabularies[row.list_name][row.token] = row.occurrences
    return vocabularies


def vocabulary_coverage(
    catalog: DataFrame,
    sizes: Sequence[int] = COVERAGE_SIZES,
    list_cols: Sequence[str] = LIST_COLUMNS,
) -> DataFrame:
    """Compute, per vocabulary size, the share of entries covered and title counts by full, partial or no coverage.

    Each title reduces to two values: the smallest size covering any of its tokens and the smallest covering all.
    """
    sizes = sorted(sizes)
    vocabularies = fit_vocabularies(catalog, dict.fromkeys(list_cols, sizes[-1]))
    min_sizes = catalog.withColumns(
        {
            name: _min_covering_vocabulary_size(name, list(vocabularies[name]), sizes)
            for name in list_cols
        }
    )
    title_counts = (
        unpivot_lists(min_sizes, list_cols)
        .groupBy(
            "list_name",
            F.array_min("tokens").alias("for_any"),
            F.array_max("tokens").alias("for_all"),
        )
        .agg(F.count("*").alias("n"), F.sum(F.size("tokens")).alias("entries"))
    )
    candidates = create_local_df(
        catalog.sparkSession,
        [
            (name, k, min(k, len(tokens)), sum(list(tokens.values())[:k]))
            for name, tokens in vocabularies.items()
            for k in sizes
        ],
        "list_name string, k int, n_tokens int, covered bigint",
    )
    conditions = {
        "n_empty": "for_any IS NULL",
        "n_full": "for_all <= k",
        "n_partial": "for_any <= k AND for_all > k",
        "n_none": "for_any > k",
    }
    return (
        candidates.join(title_counts, "list_name", "left")
        .groupBy("list_name", "k", "n_tokens")
        .agg(
            F.expr("try_divide(max(covered), sum(entries)) AS occurrence_share"),
            *(
                F.expr(f"coalesce(sum(n) FILTER (WHERE {cond}), 0) AS {name}")
                for name, cond in conditions.items()
            ),
        )
    )


def vocabulary_drift(
    old: DataFrame, new: DataFrame, sizes: Mapping[str, int] = VOCABULARY_SIZES
) -> DataFrame:
    """Return the tokens in either catalog's vocabularies, with their rank and exact count in each catalog."""
    combined = old.selectExpr("'old' AS side", "title_id", *sizes).union(
        new.selectExpr("'new'", "title_id", *sizes)
    )
    counts = materialize(token_counts(combined, list(sizes), ["side"]))
    ranks = (
        rank_tokens(counts, sizes, ["side"])
        .groupBy("list_name", "token")
        .agg(
            F.expr("max(rank) FILTER (WHERE side = 'old') AS old_rank"),
            F.expr("max(rank) FILTER (WHERE side = 'new') AS new_rank"),
        )
    )
    status = F.expr(
        "CASE WHEN old_rank IS NULL THEN 'entered' WHEN new_rank IS NULL THEN 'left' ELSE 'stayed' END"
    )
    return (
        # The limit drops nothing: the row count of ranks is at most twice the sum of the vocabulary sizes.
        counts.join(ranks.limit(2 * sum(sizes.values())), ["list_name", "token"])
        .groupBy("list_name", "token", status.alias("status"), "old_rank", "new_rank")
        .agg(
            F.expr("sum(IF(side = 'old', occurrences, 0)) AS old_occurrences"),
            F.expr("sum(IF(side = 'new', occurrences, 0)) AS new_occurrences"),
        )
    )


def estimate_cardinality(
    catalog: DataFrame, by: Sequence[str], list_cols: Sequence[str] = LIST_COLUMNS
) -> DataFrame:
    """Compute the exact entry count and approximate distinct token count (about 1% error) per group and list column.

    Each task keeps one HyperLogLog sketch per group and list column, so tokens are never shuffled.
    """
    entries = unpivot_lists(catalog, list_cols, by).withColumn(
        "token", F.explode_outer("tokens")
    )
    agg_structs = ", ".join(
        f"struct('{name}' AS list_name, count(token) FILTER (WHERE list_name = '{name}') AS occurrences,"
        f" hll_sketch_estimate(hll_sketch_agg(token, 15) FILTER (WHERE list_name = '{name}')) AS n_distinct)"
        for name in list_cols
    )
    return (
        entries.groupBy(*by)
        .agg(F.expr(f"array({agg_structs}) AS lists"))
        .select(*by, F.inline("lists"))
    )


def estimate_top_tokens(
    catalog: DataFrame, column: str, k: int, max_items_tracked: int = 150_000
) -> DataFrame:
    """Estimate the top ``k`` tokens with a mergeable frequent-items sketch, without shuffling the long tail.

    The error in each count is at most 3.5 / (sketch size) of the total entry count, or 1 in 74,000 by default.
    """
    top_k = (
        catalog.select(F.explode(column).alias("token"))
        .selectExpr(f"approx_top_k(token, {k}, {max_items_tracked}) AS top")
        .selectExpr("inline(top) AS (token, occurrences)")
    )
    return top_n_with_rank(top_k, [F.desc("occurrences"), "token"], k).select(
        "rank", "token", "occurrences"
    )


def _explode_tokens(
    catalog: DataFrame,
    list_cols: Sequence[str],
    by: Sequence[str],
    order: str | None = None,
) -> DataFrame:
    """Explode the list columns to one row per ``token``, with its ``place`` and ``position``.

    ``is_entry`` and ``is_title`` flag whether the row counts toward ``occurrences``, ``n_titles`` or both.
    """
    flagged_lists = (
        unpivot_lists(
            catalog.withColumn("place", F.col(order or "title_id")),
            list_cols,
            [*by, "place"],
        )
        .withColumn("once", F.array_distinct("tokens"))
        .selectExpr(
            *by,
            "place",
            "list_name",
            "inline(IF(size(once) = size(tokens),"
            " array(struct(tokens, true AS is_entry, true AS is_title)),"
            " array(struct(tokens, true AS is_entry, false AS is_title),"
            "       struct(once AS tokens, false AS is_entry, true AS is_title))))",
        )
    )
    return flagged_lists.selectExpr("*", "posexplode(tokens) AS (position, token)")


def _token_rank_order() -> SortOrder:
    return [F.desc("occurrences"), "first_seen", "token"]


def _min_covering_vocabulary_size(
    column: str, ranked_tokens: list[str], sizes: Sequence[int]
) -> Column:
    """Map each list entry to the smallest vocabulary size that includes it, or the largest size + 1 if none does."""
    branches = " ".join(
        f"WHEN {sql_in_list('token', ranked_tokens[low:high])} THEN {high}"
        for low, high in pairwise([0, *sizes])
    )
    return F.expr(
        f"transform({column}, token -> CASE {branches} ELSE {sizes[-1] + 1} END)"
    )
