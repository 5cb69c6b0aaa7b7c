"""Length-bucketed training batches that minimise padding for a given number of buckets.

Documents are split into sequences that fit the model. Dynamic programming chooses the bucket boundaries from the
sequence length histogram, which has at most ``max_length`` rows. Each bucket's sequences are then shuffled by hash and
assigned to batches that fill the token budget, so only a bucket's last batch can be partial.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelkin.functions.literals import typed_literal
from reelkin.llm.columns import indices
from reelkin.operators.skew import dimension_join
from reelkin.session import get_shuffle_partitions
from reelkin.sources.scratch import materialize


@dataclass(frozen=True)
class PackingSettings:
    """Bucketing and batching settings. A batch holds at most ``batch_tokens`` tokens, including padding."""

    max_length: int = 2048
    n_buckets: int = 16
    batch_tokens: int = 65_536
    seed: int = 0

    def __post_init__(self):
        if not 1 <= self.max_length <= self.batch_tokens or self.n_buckets < 1:
            raise ValueError(
                "there must be a bucket, and max_length must be from 1 to batch_tokens"
            )


def find_optimal_boundaries(histogram: dict[int, int], n_buckets: int) -> list[int]:
    """Return up to ``n_buckets`` ascending bucket lengths that minimise total padding.

    ``cost[j]`` is the padded size of the ``j`` shortest lengths, and each iteration adds one bucket. The optimal start
    of the last bucket is non-decreasing in ``j``, so each iteration uses divide and conquer over the range of ``j``.
    """
    lengths = np.array([0, *sorted(histogram)], np.int64)
    cum_counts = np.cumsum([0, *(histogram[length] for length in lengths[1:])])
    cost, backpointers = lengths * cum_counts, []
    for _ in range(min(n_buckets, len(histogram)) - 1):
        next_cost = np.zeros_like(cost)
        starts = np.zeros_like(cost)
        stack = [(1, len(histogram), 0, len(histogram) - 1)]
        while stack:
            min_end, max_end, min_start, max_start = stack.pop()
            if min_end <= max_end:
                end = (min_end + max_end) // 2
                candidates = slice(min_start, min(max_start, end - 1) + 1)
                totals = cost[candidates] + lengths[end] * (
                    cum_counts[end] - cum_counts[candidates]
                )
                starts[end], next_cost[end] = min_start + totals.argmin(), totals.min()
                stack += [
                    (min_end, end - 1, min_start, starts[end]),
                    (end + 1, max_end, starts[end], max_start),
                ]
        cost = next_cost
        backpointers.append(starts)
    ends = [len(histogram)]
    for starts in reversed(backpointers):
        ends.append(starts[ends[-1]])
    return [int(lengths[end]) for end in reversed(ends) if end]


def plan_batches(
    lengths: DataFrame, settings: PackingSettings = PackingSettings()
) -> DataFrame:
    """Assign every sequence to a batch and slot, given rows of ``doc_id`` and ``n_tokens`` from any tokenizer.

    A sequence is ``n_tokens`` tokens of ``doc_id`` starting at ``token_start``. It occupies row ``slot`` of
    ``batch_id`` and is padded to ``bucket_length``. Long documents are split into several sequences without truncation.
    A null, zero or negative length yields one empty sequence. Duplicate rows each get their own slots, and null ids are
    passed through. The plan is independent of row order and partitioning.
    """
    total = F.greatest(F.col("n_tokens").cast("long"), F.lit(0))
    starts = F.sequence(
        F.lit(0), F.greatest(F.col("total") - 1, F.lit(0)), F.lit(settings.max_length)
    )
    sequences = materialize(
        lengths.select("doc_id", total.alias("total"))
        .select("*", F.explode(starts).alias("token_start"))
        .groupBy(
            "doc_id",
            "token_start",
            F.expr(f"least(total - token_start, {settings.max_length}) AS n_tokens"),
        )
        .agg(F.count("*").alias("copies"))
    )
    histogram = dict(sequences.groupBy("n_tokens").agg(F.sum("copies")).collect())
    boundaries = find_optimal_boundaries(histogram, settings.n_buckets)
    capacities = settings.batch_tokens // np.maximum(np.array(boundaries, np.int64), 1)
    bucket_sizes = np.zeros_like(capacities)
    np.add.at(
        bucket_sizes,
        np.searchsorted(boundaries, list(histogram)),
        np.array(list(histogram.values()), np.int64),
    )
    n_batches = -(-bucket_sizes // capacities)

    def lookup_by_bucket(values) -> Column:
        return typed_literal([int(value) for value in values], "array<long>")[
            F.col("bucket")
        ]

    bucket = F.size(
        F.filter(
            typed_literal(boundaries, "array<long>"),
            lambda boundary: boundary < F.col("n_tokens"),
        )
    )
    ranked = _rank_within_buckets(sequences.withColumn("bucket", bucket), settings.seed)
    return ranked.withColumn("capacity", lookup_by_bucket(capacities)).select(
        "doc_id",
        "token_start",
        "n_tokens",
        "bucket",
        lookup_by_bucket(boundaries).alias("bucket_length"),
        (
            lookup_by_bucket(np.cumsum(n_batches) - n_batches)
            + F.expr("place div capacity")
        ).alias("batch_id"),
        F.expr("place % capacity").alias("slot"),
        (lookup_by_bucket(boundaries) - F.col("n_tokens")).alias("padding"),
    )


def fill_batches(plan: DataFrame, encoded: DataFrame, pad_id: int) -> DataFrame:
    """Return one row per planned batch, with its ``doc_ids``, their ``lengths`` and a padded ``input_ids`` matrix.

    ``encoded`` has ``doc_id`` and ``ids``, and is deduplicated on ``doc_id`` by keeping the largest ``ids``. A
    sequence whose tokens are missing is filled with padding.
    """
    tokens = encoded.groupBy(F.col("doc_id").alias("source_id")).agg(
        F.max("ids").alias("ids")
    )
    ids = F.coalesce(
        F.slice("ids", F.col("token_start") + 1, F.col("n_tokens")), F.array()
    )
    padded = F.concat(
        ids,
        F.array_repeat(
            F.lit(pad_id), (F.col("bucket_length") - F.size(ids)).cast("int")
        ),
    )
    sequence = F.struct(
        "slot", "doc_id", F.size(ids).alias("length"), padded.alias("ids")
    )
    return (
        plan.join(tokens, F.col("doc_id").eqNullSafe(F.col("source_id")), "left")
        .groupBy("batch_id", "bucket_length")
        .agg(F.sort_array(F.collect_list(sequence)).alias("rows"))
        .selectExpr(
            "batch_id",
            "bucket_length",
            "rows.doc_id doc_ids",
            "rows.length lengths",
            "rows.ids input_ids",
        )
    )


def _rank_within_buckets(sequences: DataFrame, seed: int) -> DataFrame:
    """Return one row per copy with ``place``, its 0-based bucket rank. Each hash range is ranked alone, then offset."""
    key_cols = ["doc_id", "token_start", "n_tokens"]
    range_bits = (4 * get_shuffle_partitions(sequences.sparkSession)).bit_length()
    hashed = sequences.withColumn("lot", F.xxhash64(F.lit(seed), *key_cols))
    hashed = hashed.withColumn("range", F.shiftright("lot", 64 - range_bits))

    def count_preceding(window) -> Column:
        return F.sum("copies").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - F.col("copies")

    range_counts = hashed.groupBy("bucket", "range").agg(
        F.sum("copies").alias("copies")
    )
    offset = count_preceding(Window.partitionBy("bucket").orderBy("range"))
    offsets = materialize(
        range_counts.select("bucket", "range", offset.alias("offset"))
    )
    local_rank = count_preceding(
        Window.partitionBy("bucket", "range").orderBy("lot", *key_cols)
    )
    ranked = dimension_join(hashed, offsets, ["bucket", "range"]).withColumn(
        "first", F.col("offset") + local_rank
    )
    return ranked.withColumn("copy", F.explode(indices(F.col("copies")))).withColumn(
        "place", F.expr("first + copy")
    )
