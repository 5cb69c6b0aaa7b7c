"""Nearest-neighbor search over deduplicated queries and pruned candidates, with an exact brute-force scan."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelkin.functions.bitmaps import bitmap_block_rows
from reelkin.functions.hits import group_row_indices
from reelkin.functions.set_index import SetIndex
from reelkin.functions.set_metrics import SetMetric
from reelkin.functions.spaces import FlagSpace, VectorSpace, split_into_lists
from reelkin.functions.subsets import positions_to_flags, flags_to_positions
from reelkin.functions.vector_metrics import VectorIndex, VectorMetric, round_costs
from reelkin.operators.ranking import SortOrder, top_n_per_group
from reelkin.operators.tiles import (
    Tiling,
    balanced_block_rows,
    merge_partial_hits,
    square_block_rows,
)
from reelkin.operators.vectors import Groups, VectorTable
from reelkin.sources.scratch import materialize_with_metrics, scratch_folder

Metric = SetMetric | VectorMetric

_MAX_HITS_PER_PROBE = 2**31 - 2
_HIT_FIELDS = ["level", "id", "score"]


@dataclass(frozen=True)
class SearchableItems(VectorTable):
    """Items with a materialized candidate list, reusable by any search that needs at most ``depth`` hits.

    Identical vectors have the same score, so only the smallest IDs per vector can be returned. ``subset_indexes`` caches
    the materialized flag set indexes by subset budget. Each is built on first use and shared with later searches.
    """

    depth: int
    listed: DataFrame
    count: int
    sizes: Sequence[int]
    index_folder: str
    subset_indexes: dict[int, DataFrame] = field(default_factory=dict)

    @classmethod
    def of(
        cls, items: VectorTable, depth: int, by_owner: bool = False
    ) -> "SearchableItems":
        if (
            isinstance(items, cls)
            and items.depth >= depth
            and by_owner == ("owner" in items.listed.columns)
        ):
            return items
        candidates_df = items.rows.select(
            F.col(items.key).alias("id"), "vector", *(["owner"] if by_owner else [])
        )
        has_flag_names = (
            isinstance(items.space, FlagSpace)
            and dict(candidates_df.dtypes)["vector"] == "array<string>"
        )
        if has_flag_names:
            candidates_df = candidates_df.withColumn(
                "vector", flags_to_positions("vector", items.space)
            )
        # Use the hash as the leading key so the sort rarely has to compare full arrays.
        pruned_df = shortlist(
            candidates_df.withColumn("hash", F.hash("vector")),
            ["hash", "vector"],
            ["id"],
            depth,
        )
        if has_flag_names:
            pruned_df = pruned_df.withColumn(
                "vector", positions_to_flags("vector", items.space)
            )
        shortlist_df, stats = materialize_with_metrics(
            pruned_df.drop("hash"),
            count=F.count("*"),
            sizes=F.collect_set(F.size("vector")),
        )
        index_folder = scratch_folder(shortlist_df.sparkSession, "subsets")
        return cls(
            items.rows,
            items.key,
            items.space,
            depth,
            shortlist_df,
            index_folder=index_folder,
            **stats,
        )


@dataclass(frozen=True)
class Search:
    """Deduplicated queries (probes) and the candidate items to search.

    A probe has a ``vector``, a ``metric`` name, an optional ``owner`` whose items are excluded, and the required number
    of hits (``need``). A result is a probe with ``hits``, an array of (level, id, score) in ascending order.
    ``shares_items`` is true if the caller prepared the items, in which case other searches may reuse their indexes.
    """

    probes: Groups
    items: DataFrame
    n_items: int
    item_sizes: Sequence[int]
    space: VectorSpace
    metrics: Mapping[str, Metric]
    prepared: SearchableItems
    shares_items: bool

    @classmethod
    def of(
        cls, queries_df: DataFrame, items: VectorTable, metrics: Mapping[str, Metric]
    ) -> "Search":
        owner_cols = ["owner"] if "owner" in queries_df.columns else []
        probes = Groups.of(
            queries_df,
            ["vector", "metric", *owner_cols],
            F.expr(
                f"max(CAST(least(k, {_MAX_HITS_PER_PROBE}) AS INT) + IF(skip IS NULL, 0, 1)) AS need"
            ),
            most_needed=F.expr("coalesce(max(need), 1)"),
            metrics=F.collect_set("metric"),
            sizes=F.collect_set(F.size("vector")),
        )
        if unknown_metrics := set(probes.measured["metrics"]) - metrics.keys():
            raise ValueError(
                f"unknown metric {min(unknown_metrics)!r}; choose from {', '.join(metrics)}"
            )
        prepared = SearchableItems.of(
            items, probes.measured["most_needed"], by_owner=bool(owner_cols)
        )
        used_metrics = {name: metrics[name] for name in probes.measured["metrics"]}
        return cls(
            probes,
            prepared.listed,
            prepared.count,
            prepared.sizes,
            items.space,
            used_metrics,
            prepared,
            prepared is items,
        )

    @property
    def is_on_sets(self) -> bool:
        return isinstance(self.space, FlagSpace) and all(
            isinstance(metric, SetMetric) for metric in self.metrics.values()
        )

    def tiling(self, cells: Sequence[tuple[int, int]]) -> Tiling:
        spark = self.items.sparkSession
        if self.is_on_sets:
            n_probes = sum(count for count, _ in cells)
            max_block_rows = bitmap_block_rows(self.space)
            return Tiling.plan(
                spark,
                cells,
                balanced_block_rows(spark, n_probes, self.n_items, max_block_rows),
            )
        return Tiling.plan(
            spark, cells, square_block_rows(spark, self.n_items, self.space.block_rows)
        )

    def scan(self, probes: DataFrame, n_probes: int) -> DataFrame:
        """Return exact results for the given probes by scanning all items."""
        tiling = self.tiling([(n_probes, self.n_items)])
        return self.merge(
            self.scan_tiles(probes, self.items, tiling), sum(tiling.item_blocks)
        )

    def scan_tiles(
        self, probes: DataFrame, items: DataFrame, tiling: Tiling
    ) -> DataFrame:
        """Search each tile, returning the probe columns, ``tile`` and the ``hits`` found in that tile.

        Probes may have a ``bound`` column: a cost threshold known to yield enough hits across all items.
        """
        hits_ddl = f"hits array<struct<level: double, id: {items.schema['id'].dataType.simpleString()}, score: double>>"
        schema = StructType(
            [*probes.schema, *StructType.fromDDL(f"tile bigint, {hits_ddl}")]
        )
        if isinstance(self.space, FlagSpace):
            items = items.withColumn("vector", flags_to_positions("vector", self.space))
        return tiling.scan(
            probes, items, partial(_search_tile, self.space, self.metrics), schema
        )

    def merge(self, partial_results_df: DataFrame, tiles_per_probe: int) -> DataFrame:
        """Merge each probe's hits from up to ``tiles_per_probe`` tiles into a final result."""
        partial_hits_df = partial_results_df.select(
            *self.probes.keys, "need", "tile", "hits"
        )
        return merge_partial_hits(
            partial_hits_df,
            tiles_per_probe,
            lambda hits: F.slice(F.sort_array(hits), 1, F.col("need")),
        )


def shortlist(
    items: DataFrame, keys: Sequence[str], order: SortOrder, need: int
) -> DataFrame:
    """Keep enough top items per group that ``need`` remain after excluding any single owner."""
    if "owner" in items.columns:
        items = top_n_per_group(items, [*keys, "owner"], order, need).drop("rank")
        need *= 2
    return top_n_per_group(items, keys, order, need).drop("rank")


def _search_tile(
    space: VectorSpace, metrics: Mapping[str, Metric], probes: pa.Table, items: pa.Table
) -> pa.Table:
    items = items.sort_by("id")
    item_ids = items["id"].combine_chunks()
    hit_limits = probes["need"].to_numpy()
    probe_owners, item_owners = _encode_owner_ids(probes, items)
    has_set_metric = any(isinstance(metric, SetMetric) for metric in metrics.values())
    set_index = (
        SetIndex(space, items["vector"], item_owners) if has_set_metric else None
    )
    results = []
    for name, metric in metrics.items():
        probe_indices = np.flatnonzero(pc.equal(probes["metric"], name))
        is_set_metric = isinstance(metric, SetMetric)
        vector_index = (
            None
            if is_set_metric
            else VectorIndex(metric, space.matrix(items["vector"]), item_owners)
        )
        for group in group_row_indices(
            hit_limits[probe_indices], probe_owners[probe_indices]
        ):
            batch = probes.take(probe_indices[group])
            need = int(hit_limits[probe_indices[group[0]]])
            owner = probe_owners[probe_indices[group[0]]]
            if is_set_metric:
                hits = set_index.closest(batch["vector"], metric, need, owner)
                levels = hits.costs
            else:
                bounds = (
                    batch["bound"].to_numpy()
                    if "bound" in batch.column_names
                    else np.inf
                )
                hits = vector_index.closest(
                    space.matrix(batch["vector"]), need, owner, bounds
                )
                levels = round_costs(hits)
            hit_structs = pa.StructArray.from_arrays(
                [levels, item_ids.take(hits.items), 0 - hits.costs], _HIT_FIELDS
            )
            hit_lists = split_into_lists(
                hit_structs, np.bincount(hits.probes, minlength=batch.num_rows)
            )
            results.append(batch.append_column("hits", hit_lists))
    return pa.concat_tables(results)


def _encode_owner_ids(
    probes: pa.Table, items: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Encode owners as integers that match when a probe and an item have the same owner."""
    if "owner" not in items.column_names:
        return np.full(probes.num_rows, -1), np.zeros(items.num_rows, np.int64)
    distinct_owners = pc.unique(items["owner"])
    return tuple(
        pc.index_in(table["owner"], distinct_owners).fill_null(-1).to_numpy()
        for table in (probes, items)
    )
