"""Group near-duplicate documents into classes by the weighted Jaccard similarity of their bags of word shingles.

1. Compute a BagMinHash signature for each text and split it into LSH bands. Exact duplicates are collapsed.
2. Texts that match in a band share a bucket. Buckets around the same text are merged into a cell, so each bag is
   shuffled roughly once rather than once per band. Only texts assigned to a cell are re-read.
3. Tasks verify the exact multiset overlap within bounded-size blocks and emit a spanning forest instead of all pairs.
4. An oversized cell is split into blocks, with its most central texts replicated to each block as pivots. Texts left
   outside the cell's largest class are then verified against the whole cell, block by block, unless too many of their
   shingles are unique within the cell. Comparisons between large classes are pruned when an upper bound on their
   overlap rules out an edge. No bucket is capped and no candidate is skipped.
5. Classes are the connected components of the verified edges.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkin.llm.bag_minhash import Bags, compute_signatures
from reelkin.llm.batches import to_list_array, iter_chunks, mix64
from reelkin.llm.columns import indices, null_to_empty, row_as_struct
from reelkin.operators.components import connected_components, find_component_roots
from reelkin.operators.ranking import first_per_key, top_n_per_group
from reelkin.operators.skew import find_hot_keys, salted_join
from reelkin.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

# Bytes of text per chunk when computing signatures, sized to keep the working arrays in the CPU cache.
SKETCH_CHUNK_BYTES = 512 << 10

# Number of an oversized cell's most central texts that are replicated to each of its blocks.
NUM_PIVOTS = 4

# Up to this many, the texts to re-read are selected with a broadcast semi join on their hashes (8 bytes each).
MAX_BROADCAST_HASHES = 1_000_000

_MAX_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class DedupSettings:
    """Deduplication parameters. With 32 bands of 5 slots, about 3 in a million pairs of similarity 0.8 are missed.

    ``block_shingles`` and ``block_texts`` are approximate limits on the number of shingles and texts per block.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_slots: int = 5
    block_shingles: int = 1 << 19
    block_texts: int = 512

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("threshold must be above 0 and at most 1")


def find_duplicate_classes(
    docs: DataFrame, settings: DedupSettings = DedupSettings()
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` and ``class_size`` for every row.

    A class is a connected component of pairs whose similarity is at least the threshold, identified by its smallest
    ``doc_id``. Words are compared with A-Z lowercased. A text shorter than one shingle only matches texts with the same
    words, so null, empty and blank texts form one class. Duplicate rows are each returned and counted. ``class_id`` is
    null only if every id in the class is null.
    """
    doc_digests, classes = _assign_classes(docs, settings)
    return salted_join(doc_digests, classes, ["digest"]).select(
        "doc_id", "class_id", "class_size"
    )


def drop_near_duplicates(
    docs: DataFrame, settings: DedupSettings = DedupSettings()
) -> DataFrame:
    """Keep the full row with the smallest id in each ``find_duplicate_classes`` class, once even if it is repeated."""
    _, classes = _assign_classes(docs, settings)
    canonical_keys = classes.where("digest = class_digest").select(
        _row_key("class_id", "digest").alias("key")
    )
    keyed_docs = docs.select(
        _row_key("doc_id", _text_digest()).alias("key"),
        row_as_struct(docs).alias("row"),
    )
    return first_per_key(
        keyed_docs.join(canonical_keys, "key", "left_semi"), ["key"], [_tie_breaker()]
    ).select("row.*")


def _assign_classes(
    docs: DataFrame, settings: DedupSettings
) -> tuple[DataFrame, DataFrame]:
    """Return ``doc_id`` and ``digest`` per row, and ``class_id``, ``class_digest`` and ``class_size`` per digest."""
    docs = docs.select(
        "doc_id", _text_digest().alias("digest"), null_to_empty("text").alias("text")
    )
    sketches = materialize(_compute_sketches(docs, settings))
    texts = sketches.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"),
        F.count("*").alias("copies"),
        F.first("size").alias("size"),
        F.first("buckets").alias("buckets"),
    )
    texts = materialize(texts.withColumn("node", F.monotonically_increasing_id()))
    components = _find_duplicate_components(docs, texts, settings)

    labelled = texts.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    labelled = materialize(labelled.select("digest", "doc_id", "copies", "component"))
    canonical = F.min(F.struct(F.isnull("doc_id"), "doc_id", "digest"))
    class_info = labelled.groupBy("component").agg(
        canonical["doc_id"].alias("class_id"),
        canonical["digest"].alias("class_digest"),
        F.sum("copies").alias("class_size"),
    )
    classes = salted_join(
        labelled.select("digest", "component"), class_info, ["component"]
    )
    return sketches.select("doc_id", "digest"), classes


def _compute_sketches(docs: DataFrame, settings: DedupSettings) -> DataFrame:
    """Compute each row's bag ``size`` and LSH ``buckets`` (one hash per signature band)."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, SKETCH_CHUNK_BYTES):
            bags = Bags.of_shingles(chunk["text"], settings.shingle_words)
            signatures = compute_signatures(bags, settings.bands * settings.band_slots)
            buckets = mix64(
                signatures.reshape(-1, settings.band_slots).sum(axis=1)
            ).view(np.int64)
            with_size = chunk.drop_columns("text").append_column(
                "size", pa.array(bags.sizes())
            )
            yield with_size.append_column(
                "buckets", to_list_array(buckets, np.full(len(chunk), settings.bands))
            )

    return docs.mapInArrow(
        sketch_batches,
        f"{docs.drop('text').schema.toNullable().toDDL()}, size long, buckets array<long>",
    )


def _assign_cells(texts: DataFrame) -> DataFrame:
    """Map each ``node`` to cells so that texts sharing a bucket share a ``cell``. ``company`` is a centrality score."""
    entries = texts.select("node", F.explode("buckets").alias("bucket"))
    shared_buckets = (
        entries.groupBy("bucket")
        .agg(F.min("node").alias("first"), F.count("*").alias("n"))
        .where("n > 1")
    )
    shared_buckets = materialize(shared_buckets)
    hot_buckets = find_hot_keys(shared_buckets, ["bucket"], weight="n")
    by_node = salted_join(
        entries, shared_buckets, ["bucket"], hot_keys=hot_buckets
    ).groupBy("node")
    by_node = by_node.agg(
        F.min("first").alias("hub"),
        F.sum("n").alias("company"),
        F.collect_list("bucket").alias("own"),
    )
    entries = materialize(by_node).select(
        "node", "hub", "company", F.explode("own").alias("bucket")
    )
    cells = entries.groupBy("bucket").agg(F.min("hub").alias("cell"))
    return (
        salted_join(entries, cells, ["bucket"], hot_keys=hot_buckets)
        .select("cell", "node", "company")
        .distinct()
    )


def _build_shingle_bags(
    docs: DataFrame, members: DataFrame, n_members: int, settings: DedupSettings
) -> DataFrame:
    """Add a ``bag`` column to ``members``, containing one key per shingle occurrence."""

    def add_bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            bags = Bags.of_shingles(chunk["text"], settings.shingle_words)
            occurrences = to_list_array(bags.occurrences().view(np.int64), bags.sizes())
            yield chunk.drop_columns("text").append_column("bag", occurrences)

    texts = docs.select(_row_key("doc_id", "digest").alias("key"), "text")
    if n_members <= MAX_BROADCAST_HASHES:
        hashes = F.broadcast(members.select(F.xxhash64("key").alias("wanted")))
        texts = texts.join(hashes, F.xxhash64("key") == F.col("wanted"), "left_semi")
    member_texts = (
        first_per_key(texts, ["key"], ["key"]).join(members, "key").drop("key")
    )
    return member_texts.mapInArrow(
        add_bags,
        f"{member_texts.drop('text').schema.toNullable().toDDL()}, bag array<long>",
    )


def _find_duplicate_components(
    docs: DataFrame, texts: DataFrame, settings: DedupSettings
) -> DataFrame:
    """Return ``node`` and ``component`` for the texts that have a near duplicate."""
    node_info = texts.select("node", "size", _row_key("doc_id", "digest").alias("key"))
    members, n_members = materialize_with_count(
        _assign_cells(texts).join(node_info, "node")
    )
    hot_cells = find_hot_keys(members, ["cell"])
    cells = members.groupBy("cell").agg(
        _required_block_count(settings).alias("n_blocks")
    )
    bags = _build_shingle_bags(
        docs,
        salted_join(members, cells, ["cell"], hot_keys=hot_cells),
        n_members,
        settings,
    )
    bags, metrics = materialize_with_metrics(bags, most_blocks=F.max("n_blocks"))

    blocks = bags.withColumn("block", _assign_block("n_blocks"))
    if (metrics["most_blocks"] or 1) == 1:
        return connected_components(
            _verify(blocks, ["cell"], "node", settings.threshold)
        )
    oversized_cells = bags.where("n_blocks > 1")
    pivots = top_n_per_group(
        oversized_cells, ["cell"], [F.desc("company"), "node"], NUM_PIVOTS
    ).drop("rank")
    blocks = blocks.unionByName(
        pivots.withColumn("block", F.explode(indices(F.col("n_blocks"))))
    )
    components = materialize(
        connected_components(
            _verify(blocks, ["cell", "block"], "node", settings.threshold)
        )
    )
    cross_block_edges = _find_cross_block_edges(
        oversized_cells, components, hot_cells, settings
    )
    return (
        components
        if cross_block_edges.isEmpty()
        else connected_components(components.union(cross_block_edges))
    )


def _find_cross_block_edges(
    oversized_cells: DataFrame,
    components: DataFrame,
    hot_cells: dict[int, int],
    settings: DedupSettings,
) -> DataFrame:
    """Find the edges between components that per-block verification missed in oversized cells."""
    by_shingle = oversized_cells.select(
        "cell", "node", F.explode("bag").alias("shingle")
    ).groupBy("cell", "shingle")
    unique_shingles = by_shingle.agg(
        F.min("node").alias("node"), F.count("*").alias("n")
    ).where("n = 1")
    unique_shingles = unique_shingles.groupBy("cell", "node").agg(
        F.count("*").alias("n_private")
    )
    # A text's similarity to any other is at most the fraction of its shingles that occur elsewhere in the cell.
    candidates = oversized_cells.join(unique_shingles, ["cell", "node"], "left")
    candidates = candidates.where(
        F.expr("(size - coalesce(n_private, 0)) / size") >= settings.threshold
    )
    candidates = candidates.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    candidates = materialize(
        candidates.select("cell", "node", "component", "size", "bag")
    )

    candidates = _mark_skippable_texts(candidates, hot_cells, settings)
    is_inside = F.col("inside")
    block_counts = candidates.groupBy("cell").agg(
        _required_block_count(settings, ~is_inside).alias("n_outside"),
        _required_block_count(settings, is_inside).alias("n_inside"),
    )
    # Outside blocks are numbered first and paired with every block. Inside blocks are paired only with outside blocks.
    block = F.when(is_inside, F.col("n_outside") + _assign_block("n_inside")).otherwise(
        _assign_block("n_outside")
    )
    partner_blocks = indices(
        F.col("n_outside") + F.when(is_inside, 0).otherwise(F.col("n_inside"))
    )
    block_pairs = (
        salted_join(candidates, block_counts, ["cell"], hot_keys=hot_cells)
        .withColumn("partner", F.explode(partner_blocks))
        .withColumns(
            {"low": F.least(block, "partner"), "high": F.greatest(block, "partner")}
        )
    )
    return _verify(
        block_pairs, ["cell", "low", "high"], "component", settings.threshold
    )


def _mark_skippable_texts(
    texts: DataFrame, hot_cells: dict[int, int], settings: DedupSettings
) -> DataFrame:
    """Flag as ``inside`` the texts of each cell that cannot produce a new edge with each other.

    These are the cell's largest class, plus the texts of any large class (one that exceeds a block, counted in
    ``n_families``) that cannot match another large class.
    """
    loads = texts.groupBy("cell", "component").agg(_block_load(settings).alias("load"))
    is_large_class = F.col("load") > settings.block_shingles
    cells = loads.groupBy("cell").agg(
        F.max(F.struct("load", "component"))["component"].alias("largest"),
        F.count_if(is_large_class).alias("n_families"),
    )
    cells, metrics = materialize_with_metrics(
        cells, contested=F.count_if(F.col("n_families") > 1)
    )
    flagged = salted_join(texts, cells, ["cell"], hot_keys=hot_cells).withColumn(
        "inside", F.expr("component = largest")
    )
    if not metrics["contested"]:
        return flagged
    large_classes = loads.where(is_large_class).join(
        cells.where("n_families > 1"), "cell", "left_semi"
    )
    prunable = _find_prunable_texts(
        materialize(salted_join(texts, large_classes, ["cell", "component"])),
        settings.threshold,
    )
    flagged = flagged.join(
        prunable.withColumn("apart", F.lit(True)), ["cell", "node"], "left"
    )
    return flagged.withColumn("inside", F.expr("inside OR apart IS NOT NULL"))


def _find_prunable_texts(texts: DataFrame, threshold: float) -> DataFrame:
    """Return ``cell`` and ``node`` of the texts whose shingle counts alone rule out a match in another component.

    The intersection of such a pair is at most the text's number of cross-component shingles. The union is at least the
    text's size plus the number of the other text's shingles that are exclusive to its own component.
    """
    keys = ["cell", "shingle"]
    entries = texts.select(
        "cell", "node", "component", "size", F.explode("bag").alias("shingle")
    )
    shared_shingles = entries.groupBy(*keys).agg(
        F.expr("min(component) < max(component) crosses"), F.count("*").alias("n")
    )
    shared_shingles = materialize(shared_shingles.where("crosses"))
    shared_entries = salted_join(
        entries,
        shared_shingles,
        keys,
        hot_keys=find_hot_keys(shared_shingles, keys, weight="n"),
    )
    counts = texts.drop("bag").join(
        shared_entries.groupBy("cell", "node").count(), ["cell", "node"], "left"
    )
    counts = materialize(counts.withColumn("n_crossing", F.coalesce("count", F.lit(0))))

    min_exclusive = counts.groupBy("cell", "component").agg(
        F.expr("min(size - n_crossing) AS n_own")
    )
    lowest_two = top_n_per_group(
        min_exclusive, ["cell"], ["n_own", "component"], 2
    ).groupBy("cell")
    lowest_two = lowest_two.agg(
        F.min(F.struct("n_own", "component")).alias("best"),
        F.max("n_own").alias("runner_up"),
    )
    upper_bound = F.expr(
        "n_crossing / (size + IF(component = best.component, runner_up, best.n_own))"
    )
    return materialize(
        salted_join(counts, lowest_two, ["cell"])
        .where(upper_bound < threshold)
        .select("cell", "node")
    )


def _verify(
    members: DataFrame, block: list[str], label: str, threshold: float
) -> DataFrame:
    """Return spanning-forest edges connecting the labels of similar bags in each block (fewer edges than labels)."""

    def build_spanning_forest(table: pa.Table) -> pa.Table:
        labels, label_indices = np.unique(table[label].to_numpy(), return_inverse=True)
        a, b = np.nonzero(
            _pairwise_similarities(table["bag"].combine_chunks()) >= threshold
        )
        roots = labels[
            find_component_roots(label_indices[a], label_indices[b], len(labels))
        ]
        return pa.table({"a": labels[labels != roots], "b": roots[labels != roots]})

    # Materialize here so that a task does not hold Python workers for both this step and the next at once.
    blocks = members.select(*block, label, "bag").groupBy(*block)
    return materialize(blocks.applyInArrow(build_spanning_forest, "a long, b long"))


def _pairwise_similarities(bags: pa.ListArray) -> np.ndarray:
    """Compute the exact weighted Jaccard similarity of each pair of rows in a block. The diagonal is not meaningful."""
    sizes = bags.value_lengths().to_numpy().astype(np.int64)
    _, keys, doc_freqs = np.unique(
        bags.flatten().to_numpy(), return_inverse=True, return_counts=True
    )
    is_shared = (doc_freqs > 1)[keys]
    rows = np.repeat(np.arange(len(bags)), sizes)[is_shared]
    columns = (np.cumsum(doc_freqs > 1) - 1)[keys[is_shared]]
    n_columns = int((doc_freqs > 1).sum())
    tile_width = max(_MAX_MATRIX_CELLS // len(bags), 1)
    overlaps = np.zeros((len(bags), len(bags)))
    for start in range(0, n_columns, tile_width):
        tile = np.zeros((len(bags), min(tile_width, n_columns - start)), np.float32)
        in_tile = (columns >= start) & (columns < start + tile_width)
        tile[rows[in_tile], columns[in_tile] - start] = 1
        overlaps += tile @ tile.T
    return overlaps / (sizes[:, None] + sizes - overlaps)


def _block_load(settings: DedupSettings, counted: Column | bool = True) -> Column:
    """Sum the block capacity that texts use. Each has a minimum cost, which also bounds the texts per block."""
    cost = F.greatest("size", F.lit(settings.block_shingles // settings.block_texts))
    return F.sum(F.when(F.lit(counted), cost).otherwise(0))


def _required_block_count(
    settings: DedupSettings, counted: Column | bool = True
) -> Column:
    return F.ceil(_block_load(settings, counted) / settings.block_shingles)


def _assign_block(n_blocks: str) -> Column:
    return F.pmod(F.xxhash64("node"), n_blocks)


def _text_digest() -> Column:
    return F.unhex(F.sha2(null_to_empty("text"), 256))


def _row_key(doc_id: str, digest: Column | str) -> Column:
    """Build a non-null join key that is equal for rows with the same id and text."""
    return F.concat(digest, null_to_empty(F.col(doc_id).cast("string")).cast("binary"))


def _tie_breaker() -> Column:
    """Return a sort key that breaks ties between rows with the same id and text."""
    return F.col("row").dropFields("text").cast("string")
