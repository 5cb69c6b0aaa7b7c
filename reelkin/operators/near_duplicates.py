"""Find near-duplicate pairs of flag sets and group them into families (connected components)."""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.functions.bitmaps import BitmapIndex, bitmap_block_rows
from reelkin.functions.hits import Hits, spans
from reelkin.functions.set_metrics import COSINE
from reelkin.functions.spaces import FlagSpace
from reelkin.functions.subsets import (
    max_deletions_for_budget,
    encode_set,
    enumerate_subsets,
)
from reelkin.operators.components import connected_components, spanning_edge_mask
from reelkin.operators.skew import salted_join
from reelkin.operators.tiles import Tiling
from reelkin.operators.vectors import Groups, VectorTable, group_identical_vectors
from reelkin.sources.scratch import materialize

NEAR_DUPLICATE_COSINE = 0.9

# Sets that would generate more subsets than this are compared in tiles instead of joined on subsets.
MAX_SUBSETS = 2048

# Approximate number of pairs a tile compares before emitting a batch of matches.
PAIRS_PER_BATCH = 1 << 17


def find_near_duplicate_pairs(
    vectors: VectorTable, threshold: float = NEAR_DUPLICATE_COSINE
) -> DataFrame:
    """Return every pair of distinct flag sets with a cosine similarity of at least ``threshold``.

    Each set is identified by the smallest key among its rows.
    """
    return _find_similar_group_pairs(
        group_identical_vectors(vectors), vectors.space, threshold
    )


def find_similarity_families(
    vectors: VectorTable, threshold: float = NEAR_DUPLICATE_COSINE
) -> DataFrame:
    """Return the ``family_id`` and ``family_size`` of each key.

    A family is a connected component of the near-duplicate graph, identified by its smallest key.
    """
    groups = group_identical_vectors(vectors)
    edges_df = _find_similar_group_pairs(
        groups, vectors.space, threshold, spanning=True
    ).select("group_a", "group_b")
    members_df = materialize(
        groups.table.where("size(vector) > 0")
        .join(connected_components(edges_df).toDF("name", "component"), "name", "left")
        .selectExpr("vector", "weight", "coalesce(component, name) AS family_id")
    )
    sizes_df = members_df.groupBy("family_id").agg(F.sum("weight").alias("family_size"))
    families_df = salted_join(members_df, sizes_df, ["family_id"])
    return groups.spread(
        families_df, vectors.rows.select(vectors.key, "vector"), "left"
    ).selectExpr(
        vectors.key,
        f"coalesce(family_id, {vectors.key}) AS family_id",
        "coalesce(family_size, 1) AS family_size",
    )


def _find_similar_group_pairs(
    groups: Groups, space: FlagSpace, threshold: float, spanning: bool = False
) -> DataFrame:
    """Return the group pairs that meet ``threshold``. With ``spanning``, transitively implied pairs may be omitted."""
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, not {threshold}"
        )
    # A pair qualifies if shared^2 >= threshold_sq * a * b, which is evaluated exactly in integer arithmetic.
    threshold_sq = Fraction(str(threshold)) ** 2
    longest = 1
    while longest < space.width and (1 - threshold_sq) * (
        longest + 1
    ) // 1 <= max_deletions_for_budget(longest + 1, MAX_SUBSETS):
        longest += 1
    pairs_df = _join_on_subsets(
        groups.on_all_cores().table.where(f"size(vector) BETWEEN 1 AND {longest}"),
        space,
        threshold_sq,
    )

    is_long = f"size(vector) > {longest}"
    is_candidate = f"size(vector) >= {ceil(threshold_sq * (longest + 1))}"
    n_long, n_candidates = groups.table.selectExpr(
        f"count_if({is_long})", f"count_if({is_candidate})"
    ).first()
    if n_long:
        tiling = Tiling.plan(
            pairs_df.sparkSession, [(n_long, n_candidates)], bitmap_block_rows(space)
        )
        kernel = partial(
            _find_similar_pairs_in_tile, space, threshold_sq, longest, spanning
        )
        sides = groups.table.where(is_long), groups.table.where(is_candidate)
        pairs_df = pairs_df.union(tiling.stream(*sides, kernel, pairs_df.schema))

    shared, a, b = (F.col(column).cast("double") for column in ("shared", "a", "b"))
    return pairs_df.where(
        f"{threshold_sq.denominator}L * shared * shared >= {threshold_sq.numerator}L * a * b"
    ).select(
        F.least("name", "other").alias("group_a"),
        F.greatest("name", "other").alias("group_b"),
        COSINE.score(shared, a, b, space.width).alias("cosine_similarity"),
        F.expr("IF(name < other, weight, other_weight) AS n_a"),
        F.expr("IF(name < other, other_weight, weight) AS n_b"),
    )


def _join_on_subsets(
    groups: DataFrame, space: FlagSpace, threshold_sq: Fraction
) -> DataFrame:
    """Find similar sets with a self-join on their subsets.

    A subset is a join key only if it is large enough for both set sizes, so there are no false positives.
    """
    numerator = threshold_sq.numerator
    denominator = threshold_sq.denominator
    encoded_df = groups.select(
        "name",
        "weight",
        encode_set("vector", space).alias("text"),
        F.expr("bigint(size(vector)) a"),
    )
    subsets_df = (
        materialize(
            encoded_df.withColumn(
                "subset",
                F.explode(
                    enumerate_subsets(
                        "text", f"(a * {denominator - numerator} DIV {denominator})"
                    )
                ),
            )
        )
        .withColumn("shared", F.expr("bigint(length(subset))"))
        .withColumn(
            "b",
            F.expr(
                f"explode(sequence(shared, {denominator} * shared * shared DIV ({numerator} * a)))"
            ),
        )
    )
    larger_sets_df = subsets_df.where("a >= b").selectExpr(
        "subset",
        "a AS b",
        "b AS a",
        "name AS other",
        "weight AS other_weight",
        "text AS other_text",
    )
    return (
        salted_join(
            subsets_df.where("a <= b"),
            larger_sets_df.hint("merge"),
            ["subset", "a", "b"],
        )
        # Deduplicate pairs by keeping only the match whose subset is their full intersection.
        .where(
            "(a < b OR name < other) AND a - length(translate(text, other_text, '')) = shared"
        ).select("name", "weight", "other", "other_weight", "shared", "a", "b")
    )


def _find_similar_pairs_in_tile(
    space: FlagSpace,
    threshold_sq: Fraction,
    longest: int,
    spanning: bool,
    probes: pa.Table,
    items: pa.Table,
) -> Iterator[pa.RecordBatch]:
    """Yield a tile's similar pairs in batches, since their number can grow quadratically.

    A pair of sets that are both larger than ``longest`` is emitted only once, in name order.
    """
    names = pa.concat_arrays(
        [side["name"].combine_chunks() for side in (probes, items)]
    )
    weights = np.concatenate([side["weight"] for side in (probes, items)])
    sizes = np.concatenate(
        [pc.list_value_length(side["vector"]) for side in (probes, items)],
        dtype=np.int64,
    )
    node_ids = pc.rank(names, tiebreaker="dense").to_numpy().astype(np.int64)
    bitmap_index = BitmapIndex(space, items["vector"])
    roots = np.arange(node_ids.max() + 1)
    for probe_indices, probe_size, bit_planes in bitmap_index.shared_counts(
        probes["vector"]
    ):
        all_items_mask = np.tile(bitmap_index.everyone, (len(probe_indices), 1))
        # The cost is the negated overlap, or infinity where the overlap is too small for the two set sizes.
        overlaps = np.arange(probe_size + 1)
        meets_threshold = overlaps**2 >= np.array(
            [
                [ceil(threshold_sq * probe_size * item_size)]
                for item_size in bitmap_index.segment_sizes.tolist()
            ]
        )
        costs = np.where(meets_threshold, -overlaps, np.inf)
        for batch in spans(
            len(probe_indices), max(PAIRS_PER_BATCH // items.num_rows, 1)
        ):
            hits = bitmap_index.within(
                [plane[batch] for plane in bit_planes], all_items_mask[batch], costs, 0
            )
            hits = Hits(
                probe_indices[batch][hits.probes],
                hits.items + probes.num_rows,
                hits.costs,
            )
            hits = hits.take(
                (sizes[hits.items] <= longest)
                | (node_ids[hits.probes] < node_ids[hits.items])
            )
            if spanning:
                hits = hits.take(
                    spanning_edge_mask(
                        node_ids[hits.probes], node_ids[hits.items], roots
                    )
                )
            if len(hits.costs):
                probe_columns = {
                    "name": names.take(hits.probes),
                    "weight": weights[hits.probes],
                }
                item_columns = {
                    "other": names.take(hits.items),
                    "other_weight": weights[hits.items],
                }
                overlap_columns = {
                    "shared": -hits.costs.astype(np.int64),
                    "a": sizes[hits.probes],
                    "b": sizes[hits.items],
                }
                yield pa.record_batch(probe_columns | item_columns | overlap_columns)
