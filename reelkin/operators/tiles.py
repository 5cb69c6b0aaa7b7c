"""Exact pairwise computation between two DataFrames, partitioned into tiles of bounded size.

A tile pairs one block of probes with one block of items. Its task reduces the tile to a few values per probe, such as
nearest neighbors or distance sums, so pairs exist only as matrix entries in the cache and are never materialized as
rows. Rows are assigned to blocks by a hash of the full row to avoid skew, and nothing is broadcast or collected.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate
from math import ceil, sqrt

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelkin.functions.literals import typed_literal

# Minimum pairs per tile when splitting tiles to use idle cores.
MIN_TILE_PAIRS = 1 << 20

# Minimum rows per item block when splitting items further than the block size limit requires.
MIN_ITEM_ROWS = 1 << 14

# A probe and its hit list take roughly as many bytes as this many flag sets.
ITEMS_PER_PROBE = 8

MAX_PROBE_ROWS = 1 << 17
MAX_TASKS = 1 << 17

# Number of partial hit lists merged per probe in each aggregation step.
FAN_IN = 64

TileKernel = Callable[[pa.Table, pa.Table], pa.Table]
StreamingTileKernel = Callable[[pa.Table, pa.Table], Iterator[pa.RecordBatch]]


@dataclass(frozen=True)
class Tiling:
    """The number of probe and item blocks per cell. Probes are compared only with items in the same cell."""

    probe_blocks: tuple[int, ...]
    item_blocks: tuple[int, ...]

    @classmethod
    def plan(
        cls, spark: SparkSession, cells: Sequence[tuple[int, int]], block_rows: int
    ) -> "Tiling":
        """Plan a tiling for cells given as (probe count, item count) pairs."""
        n_cores = spark.sparkContext.defaultParallelism
        pairs_per_tile = max(
            ceil(sum(n_probes * n_items for n_probes, n_items in cells) / n_cores),
            MIN_TILE_PAIRS,
        )
        item_blocks = [max(ceil(n_items / block_rows), 1) for _, n_items in cells]
        probe_blocks = [
            max(
                ceil(n_probes / min(block_rows, MAX_PROBE_ROWS)),
                ceil(n_probes * n_items / n_item_blocks / pairs_per_tile),
                1,
            )
            for (n_probes, n_items), n_item_blocks in zip(cells, item_blocks)
        ]
        if len(cells) == 1 and (n_tiles := probe_blocks[0] * item_blocks[0]) > n_cores:
            # Equal-sized tasks run in waves, so add probe blocks to keep cores busy during the last wave.
            probe_blocks = [ceil(n_tiles / n_cores) * n_cores // item_blocks[0]]
        return cls(tuple(probe_blocks), tuple(item_blocks))

    def scan(
        self,
        probes: DataFrame,
        items: DataFrame,
        kernel: TileKernel,
        schema: StructType | str,
    ) -> DataFrame:
        """Apply the kernel to every tile that has both probes and items.

        With multiple cells, both inputs need a ``cell`` column. The kernel's tables have an additional ``tile`` column.
        """

        def apply_kernel(probe_block: pa.Table, item_block: pa.Table) -> pa.Table:
            if not probe_block.num_rows or not item_block.num_rows:
                return pa.table({})
            return kernel(
                *(
                    block.drop_columns("task").combine_chunks()
                    for block in (probe_block, item_block)
                )
            )

        # Re-alias the columns to avoid ambiguous references, since probes and items often come from the same DataFrame.
        items = items.selectExpr(*(f"{name} AS {name}" for name in items.columns))
        cogrouped = self._by_tile(self._placed(probes, True)).cogroup(
            self._by_tile(self._placed(items, False))
        )
        return cogrouped.applyInArrow(apply_kernel, schema)

    def stream(
        self,
        probes: DataFrame,
        items: DataFrame,
        kernel: StreamingTileKernel,
        schema: StructType | str,
    ) -> DataFrame:
        """Like ``scan``, but stream kernel output too large to hold in memory. Both inputs need the same columns."""

        def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            tile = pa.Table.from_batches(batches).drop_columns("task")
            blocks = [
                tile.filter(pc.field("is_probe") == is_probe).drop_columns("is_probe")
                for is_probe in (True, False)
            ]
            if all(block.num_rows for block in blocks):
                yield from kernel(*(block.combine_chunks() for block in blocks))

        tiled_probes_df = self._placed(probes, True).withColumn("is_probe", F.lit(True))
        tiled_items_df = self._placed(items, False).withColumn("is_probe", F.lit(False))
        return self._by_tile(tiled_probes_df.unionByName(tiled_items_df)).applyInArrow(
            apply_kernel, schema
        )

    def _first_tiles(self) -> list[int]:
        """Return the ID of each cell's first tile, followed by the total tile count."""
        return list(
            accumulate(
                (p * i for p, i in zip(self.probe_blocks, self.item_blocks)), initial=0
            )
        )

    def _placed(self, table: DataFrame, is_probe_side: bool) -> DataFrame:
        """Replicate each row to every ``tile`` that includes its block."""
        cell = F.col("cell") if len(self.item_blocks) > 1 else F.lit(0)
        cell_layouts = self._first_tiles(), self.probe_blocks, self.item_blocks
        tile_offset, n_probe_blocks, n_item_blocks = (
            typed_literal(counts, "array<bigint>")[cell] for counts in cell_layouts
        )
        n_blocks, n_replicas = (
            (n_probe_blocks, n_item_blocks)
            if is_probe_side
            else (n_item_blocks, n_probe_blocks)
        )
        block_id = F.pmod(F.xxhash64(*table.columns), n_blocks)
        replicated_df = table.withColumn(
            "tile", F.explode(F.sequence(F.lit(0), n_replicas - 1))
        )
        probe_block_id, item_block_id = (
            (block_id, F.col("tile")) if is_probe_side else (F.col("tile"), block_id)
        )
        return replicated_df.withColumn(
            "tile", tile_offset + probe_block_id * n_item_blocks + item_block_id
        )

    def _by_tile(self, tiled_df: DataFrame) -> GroupedData:
        # Tiles are small but compute-heavy, so assign partitions explicitly to keep AQE from coalescing them.
        n_tasks = min(self._first_tiles()[-1], MAX_TASKS)
        assigned_df = tiled_df.withColumn(
            "task", F.expr(f"CAST(tile % {n_tasks} AS INT)")
        )
        return assigned_df.repartitionById(n_tasks, "task").groupBy("task", "tile")


def square_block_rows(spark: SparkSession, n_items: int, max_block_rows: int) -> int:
    """Choose a block size for large vectors that partitions items across cores instead of copying them all to each."""
    grid_size = ceil(sqrt(spark.sparkContext.defaultParallelism))
    return min(max(ceil(n_items / grid_size), MIN_ITEM_ROWS), max_block_rows)


def balanced_block_rows(
    spark: SparkSession, n_probes: int, n_items: int, max_block_rows: int
) -> int:
    """Choose a block size that partitions the larger side across cores, so mainly the smaller side is replicated."""
    n_cores = spark.sparkContext.defaultParallelism
    n_probe_blocks = max(
        round(sqrt(n_cores * n_probes * ITEMS_PER_PROBE / max(n_items, 1))), 1
    )
    return min(
        max(ceil(n_items / ceil(n_cores / n_probe_blocks)), MIN_ITEM_ROWS),
        max_block_rows,
    )


def merge_partial_hits(
    hits_df: DataFrame, tiles_per_probe: int, truncate_fn: Callable[[Column], Column]
) -> DataFrame:
    """Merge each probe's ``hits`` from up to ``tiles_per_probe`` tiles using tree aggregation with bounded fan-in.

    All columns except ``hits`` and ``tile`` form the probe key. ``truncate_fn`` trims each concatenated hit list.
    """
    probe_keys = [name for name in hits_df.columns if name not in ("hits", "tile")]
    while tiles_per_probe > 1:
        tiles_per_probe = ceil(tiles_per_probe / FAN_IN)
        hits_df = hits_df.groupBy(
            *probe_keys,
            F.pmod(F.xxhash64("tile"), F.lit(tiles_per_probe)).alias("tile"),
        ).agg(truncate_fn(F.flatten(F.collect_list("hits"))).alias("hits"))
    return hits_df.drop("tile")
