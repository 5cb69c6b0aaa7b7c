"""Exact nearest-neighbour search: a full scan for small inputs, and per-probe candidate pruning for large ones."""

from functools import reduce
from math import inf

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.functions.vector_metrics import TIE_DECIMALS, VectorMetric
from reelkin.operators.cells import Cells
from reelkin.operators.search import Search
from reelkin.operators.subset_search import search_by_subsets
from reelkin.sources.scratch import materialize, materialize_with_metrics

# Up to this many pairs of numeric vectors, a full scan is cheaper than partitioning the items into cells.
MAX_SCANNED_PAIRS = 2 * 10**10


def exact_search(search: Search) -> DataFrame:
    """Return the exact nearest neighbours of every probe."""
    if search.is_on_sets:
        return search_by_subsets(search)
    can_prune = all(
        isinstance(metric, VectorMetric) and metric.radius
        for metric in search.metrics.values()
    )
    if not can_prune or search.probes.count * search.n_items <= MAX_SCANNED_PAIRS:
        return search.scan(search.probes.table, search.probes.count)
    return reduce(
        DataFrame.unionByName,
        (_search_with_cell_pruning(search, name) for name in search.metrics),
    )


def _search_with_cell_pruning(search: Search, name: str) -> DataFrame:
    """Search under the metric ``name``, skipping cells that cannot contain a closer neighbour.

    Searching a probe's nearest cell gives an initial top-k and therefore a search radius. Only cells that intersect
    that radius can improve the result. On unclustered data few cells are pruned, so this falls back to a full scan.
    Either way, every tile uses the initial k-th best cost as its upper bound.
    """
    space, metric = search.space, search.metrics[name]
    cells = Cells.of(search, lambda vectors: metric.transform(space.matrix(vectors)))
    probes_df = search.probes.table.where(F.col("metric") == name)
    initial_hits_df = cells.visit(
        materialize(probes_df.withColumn("cells", cells.nearest(1))), 1
    )

    cost_bound = F.expr(f"get(hits, need - 1).level + 2e-{TIE_DECIMALS}")
    radius = F.coalesce(metric.radius(cost_bound, space.width), F.lit(1e150))
    routed_df, stats = materialize_with_metrics(
        initial_hits_df.withColumns(
            {"cells": cells.within(radius), "bound": F.coalesce(cost_bound, F.lit(inf))}
        ).drop("hits"),
        count=F.count("*"),
        mean_visits=F.avg(F.size("cells")),
        most_visits=F.max(F.size("cells")),
    )
    if stats["mean_visits"] > len(cells.sizes) / 2:
        return search.scan(routed_df.drop("cells"), stats["count"])
    return cells.visit(routed_df, stats["most_visits"])
