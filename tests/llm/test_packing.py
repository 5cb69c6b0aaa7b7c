import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from reelkin.llm.packing import (
    PackingSettings,
    fill_batches,
    find_optimal_boundaries,
    plan_batches,
)
from reelkin.sources.tables import create_local_df
from tests.llm.corpus import collect_row_counts

SETTINGS = PackingSettings(max_length=64, n_buckets=4, batch_tokens=200)
SCHEMA = "doc_id long, n_tokens long, bucket string, copies string"


def padding(histogram, boundaries) -> int:
    return sum(
        n * (min(b for b in boundaries if b >= length) - length)
        for length, n in histogram.items()
    )


@pytest.mark.parametrize("seed", range(30))
def test_optimal_boundaries_minimize_padding(seed):
    rng = random.Random(seed)
    histogram = {
        length: rng.choice([1, 1, 2, 50])
        for length in rng.sample(range(40), rng.randint(1, 12))
    }
    *shorter_lengths, max_length = sorted(histogram)
    for n_buckets in (1, 2, 3, 5, 20):
        candidates = combinations(
            shorter_lengths, min(n_buckets - 1, len(shorter_lengths))
        )
        boundaries = find_optimal_boundaries(histogram, n_buckets)
        assert boundaries == sorted(set(boundaries)) and len(boundaries) <= n_buckets
        assert padding(histogram, boundaries) == min(
            padding(histogram, [*candidate, max_length]) for candidate in candidates
        )


def test_plan_assigns_each_token_once_and_fills_token_budget(spark):
    rng = random.Random(0)
    rows = [(doc_id, rng.randint(1, 90)) for doc_id in range(300)] + [
        (doc_id, 7) for doc_id in range(300, 500)
    ]
    rows += [
        (500, 10_000),
        (501, 128),
        (502, None),
        (503, 0),
        (504, -3),
        (None, 5),
        *[(505, 9)] * 40,
    ]
    lengths_df = create_local_df(spark, rows, SCHEMA)
    plan = plan_batches(lengths_df, SETTINGS).collect()

    lengths = [(doc_id, max(n or 0, 0)) for doc_id, n in rows]
    expected = Counter(
        (doc_id, start, min(n - start, 64))
        for doc_id, n in lengths
        for start in range(0, n or 1, 64)
    )
    assert (
        Counter((row.doc_id, row.token_start, row.n_tokens) for row in plan) == expected
    )
    histogram = Counter(row.n_tokens for row in plan)
    assert sum(row.padding for row in plan) == padding(
        histogram, find_optimal_boundaries(histogram, 4)
    )

    batches = defaultdict(list)
    partial_batch_counts = Counter()
    for row in plan:
        batches[row.batch_id].append(row)
    assert sorted(batches) == list(range(len(batches)))
    for batch in batches.values():
        (length,) = {row.bucket_length for row in batch}
        assert (
            sorted(row.slot for row in batch) == list(range(len(batch)))
            and len(batch) * length <= 200
        )
        partial_batch_counts[length] += (len(batch) + 1) * length <= 200
    assert max(partial_batch_counts.values()) == 1
    assert collect_row_counts(
        plan_batches(lengths_df.repartition(7), SETTINGS)
    ) == Counter(map(tuple, plan))


def test_fill_batches_returns_padded_token_ids(spark):
    encoded_df = create_local_df(
        spark,
        [(1, [1, 2, 3, 4, 5, 6, 7]), (2, [8]), (None, None)],
        "doc_id long, ids array<int>",
    )
    plan_df = plan_batches(
        encoded_df.selectExpr("doc_id", "size(ids) AS n_tokens"),
        PackingSettings(4, 2, 8),
    )
    batch_rows = fill_batches(plan_df, encoded_df, 0).collect()
    batches = {
        row.bucket_length: sorted(zip(row.input_ids, row.lengths)) for row in batch_rows
    }
    assert batches == {
        1: [([0], 0), ([8], 1)],
        4: [([1, 2, 3, 4], 4), ([5, 6, 7, 0], 3)],
    }


def test_plan_batches_handles_empty_input(spark):
    assert plan_batches(create_local_df(spark, [], SCHEMA)).isEmpty()


def test_rejects_max_length_above_batch_tokens():
    with pytest.raises(ValueError):
        PackingSettings(max_length=100, batch_tokens=99)
