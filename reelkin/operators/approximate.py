"""Approximate cosine search, in which each probe scans only its nearest cells (an IVF-style index).

The number of cells to scan depends on the data, so it is calibrated: a sample of the queries is searched against
every cell, and all probes then scan as many cells as that sample needed to reach the target recall.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelkin.operators.cells import Cells
from reelkin.operators.kmeans import priority_sample
from reelkin.operators.search import Search
from reelkin.settings import DEFAULT_SEED
from reelkin.sources.scratch import materialize

TARGET_RECALL = 0.95
CALIBRATION_PROBES = 512


def approximate_search(
    search: Search, target_recall: float = TARGET_RECALL, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Run an approximate search. Scores are exact, and about ``target_recall`` of the hits are as good as exact hits."""
    if not search.n_items or not search.probes.count:
        return search.scan(search.probes.table, search.probes.count)
    cells = Cells.of(search, search.space.scaled().matrix, seed)
    n_visits = _calibrate_cells_to_visit(search, cells, target_recall, seed)
    return cells.visit(
        materialize(search.probes.table.withColumn("cells", cells.nearest(n_visits))),
        n_visits,
    )


def _calibrate_cells_to_visit(
    search: Search, cells: Cells, target_recall: float, seed: int
) -> int:
    sample = priority_sample(search.probes.table, CALIBRATION_PROBES, seed)
    sample_df = search.items.sparkSession.createDataFrame(
        sample.append_column("probe", pa.array(range(sample.num_rows)))
    )
    probe_cells = sample_df.select(
        "*", F.posexplode(cells.nearest(len(cells.sizes))).alias("visit", "cell")
    )
    results = search.scan_tiles(
        probe_cells,
        cells.items,
        search.tiling([(sample.num_rows, size) for size in cells.sizes]),
    )
    # A neighbour with an equal score counts as correct, so ties are broken by the earliest visit. The top hit is
    # excluded from the recall estimate because it may be the query itself.
    hit_rank = F.row_number().over(
        Window.partitionBy("probe").orderBy("level", "visit")
    )
    hits = results.selectExpr(
        "probe", "weight", "need", "visit", "explode(hits.level) AS level"
    )
    exact_hits = hits.withColumn("place", hit_rank).where(
        "place BETWEEN least(need, 2) AND need"
    )
    weight_by_visit = dict(exact_hits.groupBy("visit").sum("weight").collect())
    cumulative_weight = np.cumsum(
        [weight_by_visit.get(visit, 0.0) for visit in range(len(cells.sizes))]
    )
    return (
        int(np.searchsorted(cumulative_weight, target_recall * cumulative_weight[-1]))
        + 1
    )
