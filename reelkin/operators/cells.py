"""Partition search items into Voronoi cells around pivots, so that each probe scans only a subset of the cells."""

from collections.abc import Callable
from dataclasses import dataclass
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkin.functions.distances import TILE_COLUMNS, make_squared_distance_fn
from reelkin.functions.hits import spans
from reelkin.functions.spaces import ArrowColumn, split_into_lists
from reelkin.operators.kmeans import INIT_SAMPLE_SIZE, initialize_centres
from reelkin.operators.ranking import seeded_sample
from reelkin.operators.search import Search
from reelkin.settings import DEFAULT_SEED
from reelkin.sources.scratch import materialize

# n items are partitioned into about sqrt(n) / CELL_DIVISOR cells, subject to these limits.
CELL_DIVISOR = 8
MIN_CELLS = 16
MAX_CELLS = 8192
MIN_ITEMS_PER_CELL = 24

Embedding = Callable[[ArrowColumn], np.ndarray]


@dataclass(frozen=True, eq=False)
class Cells:
    """An index that assigns each item to the ``cell`` of its nearest pivot, by Euclidean distance between embeddings."""

    search: Search
    embed: Embedding
    pivots: np.ndarray
    items: DataFrame
    sizes: list[int]

    @classmethod
    def of(cls, search: Search, embed: Embedding, seed: int = DEFAULT_SEED) -> "Cells":
        """Build the index, using k-means centres of a sample as pivots. The search must have at least one item."""
        n_cells = max(ceil(sqrt(search.n_items) / CELL_DIVISOR), MIN_CELLS)
        n_cells = min(n_cells, MAX_CELLS, ceil(search.n_items / MIN_ITEMS_PER_CELL))
        sample_size = max(
            n_cells, min(max(INIT_SAMPLE_SIZE, 16 * n_cells), search.space.block_rows)
        )
        sample = embed(
            seeded_sample(search.items, "id", sample_size, seed).toArrow()["vector"]
        )
        pivots = initialize_centres(
            sample, np.ones(len(sample)), n_cells, seed, trials=1
        )
        assign_cell = _make_pivot_distance_udf(
            embed,
            pivots,
            "int",
            lambda sq_dists: pa.array(sq_dists.argmin(axis=1), pa.int32()),
        )
        items = materialize(search.items.withColumn("cell", assign_cell("vector")))
        return cls(
            search, embed, pivots, items, _count_rows_per_cell(items, len(pivots))
        )

    def nearest(self, n_visits: int) -> Column:
        """Return each probe's ``n_visits`` nearest cells in order, or more if they hold fewer than ``need`` items."""
        sizes = np.array(self.sizes)

        def select_cells(sq_dists: np.ndarray, n_needed: np.ndarray) -> pa.Array:
            cell_order = np.argsort(sq_dists, axis=1, kind="stable")
            too_few_items = np.cumsum(sizes[cell_order], axis=1) < n_needed[:, None]
            mask = (
                np.arange(len(sizes))
                < np.maximum(too_few_items.sum(axis=1) + 1, n_visits)[:, None]
            )
            return split_into_lists(
                pa.array(cell_order[mask], pa.int32()), mask.sum(axis=1)
            )

        return _make_pivot_distance_udf(
            self.embed, self.pivots, "array<int>", select_cells
        )("vector", "need")

    def within(self, radius: Column) -> Column:
        """Return the cells that may contain an item within a Euclidean radius of each probe.

        Pruning relies on each cell lying entirely beyond the hyperplane bisecting its pivot and the probe's nearest pivot.
        """
        pivots = self.pivots

        def select_cells(sq_dists: np.ndarray, radii: np.ndarray) -> pa.Array:
            pivot_dists = np.sqrt(
                make_squared_distance_fn(pivots)(pivots[sq_dists.argmin(axis=1)])
            )
            sq_dist_gaps = (
                sq_dists
                - sq_dists.min(axis=1, keepdims=True)
                - 1e-5 * (sq_dists + radii[:, None] ** 2)
            )
            mask = sq_dist_gaps <= 2 * pivot_dists * radii[:, None]
            return split_into_lists(
                pa.array(np.nonzero(mask)[1], pa.int32()), mask.sum(axis=1)
            )

        return _make_pivot_distance_udf(self.embed, pivots, "array<int>", select_cells)(
            "vector", radius
        )

    def visit(self, probes: DataFrame, max_visits: int) -> DataFrame:
        """Search the cells listed in each probe's ``cells`` column. ``probes`` should already be materialized."""
        probe_cells = probes.withColumn("cell", F.explode("cells")).drop("cells")
        tiling = self.search.tiling(
            list(zip(_count_rows_per_cell(probe_cells, len(self.sizes)), self.sizes))
        )
        partial_results = self.search.scan_tiles(probe_cells, self.items, tiling)
        return self.search.merge(
            partial_results, max(max_visits, 2) * max(tiling.item_blocks)
        )


def _make_pivot_distance_udf(
    embed: Embedding,
    pivots: np.ndarray,
    return_type: str,
    select_fn: Callable[..., pa.Array],
) -> Callable[..., Column]:
    """Build a UDF that applies ``select_fn`` to each vector's squared pivot distances and any extra numeric columns."""

    @F.arrow_udf(return_type)
    def select_by_pivot_distance(*columns: pa.Array) -> pa.Array:
        (vectors, *extra_columns), sq_dist_fn = columns, make_squared_distance_fn(
            pivots
        )
        results = []
        for span in spans(len(vectors), TILE_COLUMNS):
            # Round to seven digits, or floating-point noise would break ties by a row's position in its batch.
            mantissas, exponents = np.frexp(sq_dist_fn(embed(vectors[span])))
            sq_dists = np.ldexp(np.round(mantissas, 7), exponents)
            results.append(
                select_fn(
                    sq_dists, *(column[span].to_numpy() for column in extra_columns)
                )
            )
        return pa.concat_arrays(results)

    return select_by_pivot_distance


def _count_rows_per_cell(df: DataFrame, n_cells: int) -> list[int]:
    counts = dict(df.groupBy("cell").count().collect())
    return [counts.get(cell, 0) for cell in range(n_cells)]
