"""Connected components by iterative graph contraction."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.operators.skew import ROWS_PER_SLICE, salted_join
from reelkin.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` of a two-column edge list with its ``component``, the smallest node connected to it.

    In each iteration every node is labelled with the first, in a pseudo-random order, of itself and its neighbours,
    and the labels become the nodes of the contracted graph. Each iteration removes a constant fraction of the nodes,
    regardless of path length. Before the shuffle, each batch of edges is rewritten as star graphs to shorten the paths.
    """
    edges = edges.toDF("a", "b")
    label_history = []
    while True:
        hashed_edges = edges.select(
            "a",
            "b",
            *(
                F.xxhash64(F.lit(len(label_history)), endpoint).alias(
                    f"{endpoint}_order"
                )
                for endpoint in "ab"
            ),
        )
        star_edges = materialize(
            hashed_edges.mapInArrow(
                _to_star_edges, hashed_edges.drop("a_order").schema.toNullable()
            )
        )
        candidates = star_edges.select(
            F.explode(F.array("a", "b")).alias("node"), "b", "b_order"
        )
        min_labels = candidates.groupBy("node").agg(
            F.min_by("b", "b_order").alias("label"), F.count("*").alias("degree")
        )
        labels, metrics = materialize_with_metrics(min_labels, degree=F.max("degree"))
        label_history.append(labels.drop("degree"))
        hot_keys = None if (metrics["degree"] or 0) > ROWS_PER_SLICE else {}
        contracted = _relabel(
            _relabel(star_edges, "a", label_history[-1], hot_keys),
            "b",
            label_history[-1],
            hot_keys,
        ).where("a <> b")
        edges, n_edges = materialize_with_count(
            contracted.selectExpr("least(a, b) a", "greatest(a, b) b").distinct()
        )
        if not n_edges:
            break

    labels = label_history.pop()
    for previous_labels in reversed(label_history):
        labels = materialize(_relabel(previous_labels, "label", labels))
    return _relabel(labels, "label", labels.groupBy("label").agg(F.min("node"))).toDF(
        "node", "component"
    )


def find_component_roots(src: np.ndarray, dst: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return the smallest node in each node's component, given one batch of edges over nodes numbered from 0."""
    roots = np.arange(n_nodes)
    while (roots[src] != roots[dst]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def spanning_edge_mask(
    src: np.ndarray, dst: np.ndarray, roots: np.ndarray
) -> np.ndarray:
    """Return a mask of the edges in a batch that extend the spanning forest built from earlier batches.

    ``roots`` holds the smallest node in each node's component so far, and is updated in place.
    """
    mask = np.zeros(len(src), bool)
    cross_edges = np.arange(len(src))
    while len(
        cross_edges := cross_edges[roots[src[cross_edges]] != roots[dst[cross_edges]]]
    ):
        endpoint_roots = roots[src[cross_edges]], roots[dst[cross_edges]]
        min_edge_keys = np.full(len(roots), len(roots) * len(src))
        np.minimum.at(
            min_edge_keys,
            np.maximum(*endpoint_roots),
            np.minimum(*endpoint_roots) * len(src) + cross_edges,
        )
        merged_roots = np.flatnonzero(min_edge_keys < len(roots) * len(src))
        roots[merged_roots], selected_edges = np.divmod(
            min_edge_keys[merged_roots], len(src)
        )
        mask[selected_edges] = True
        while (roots != roots[roots]).any():
            roots[:] = roots[roots]
    return mask


def _to_star_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one edge from each node to the first node, by hash order, of its component within the batch."""
    for batch in batches:
        endpoints = pa.concat_arrays([batch["a"], batch["b"]]).dictionary_encode()
        node_hashes = np.empty(len(endpoints.dictionary), np.int64)
        node_hashes[endpoints.indices.to_numpy()] = np.concatenate(
            [batch["a_order"], batch["b_order"]]
        )
        sorted_indices = np.argsort(node_hashes)
        src, dst = np.argsort(sorted_indices)[endpoints.indices.to_numpy()].reshape(
            2, -1
        )
        roots = sorted_indices[find_component_roots(src, dst, len(node_hashes))]
        nodes = endpoints.dictionary
        yield pa.record_batch(
            {
                "a": nodes.take(sorted_indices),
                "b": nodes.take(roots),
                "b_order": node_hashes[roots],
            }
        )


def _relabel(
    df: DataFrame,
    column: str,
    labels: DataFrame,
    hot_keys: dict[int, int] | None = None,
) -> DataFrame:
    joined = salted_join(df, labels.toDF(column, "_new"), [column], "left", hot_keys)
    return joined.withColumn(column, F.coalesce("_new", column)).select(*df.columns)
