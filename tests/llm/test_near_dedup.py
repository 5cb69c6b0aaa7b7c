from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from reelkin.llm import near_dedup
from reelkin.llm.bag_minhash import Bags, compute_signatures
from reelkin.llm.batches import mix64
from reelkin.llm.near_dedup import (
    DedupSettings,
    drop_near_duplicates,
    find_duplicate_classes,
)
from reelkin.sources.tables import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    split_lowercase_words,
    generate_text,
    collect_row_counts,
)


def count_shingles(text) -> Counter:
    words = split_lowercase_words(text)
    return Counter(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )


def weighted_jaccard(a: Counter, b: Counter) -> float:
    overlap = sum(min(a[key], b[key]) for key in a.keys() & b.keys())
    return overlap / (a.total() + b.total() - overlap)


def brute_force_duplicate_clusters(rows) -> Counter:
    bags = [count_shingles(text) for _, text in rows]
    clusters = [{index} for index in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        if b not in clusters[a] and weighted_jaccard(bags[a], bags[b]) >= 0.8:
            for index in (merged := clusters[a] | clusters[b]):
                clusters[index] = merged
    cluster_ids = [
        min(
            (rows[index][0] for index in cluster if rows[index][0] is not None),
            default=None,
        )
        for cluster in clusters
    ]
    return Counter(
        (doc_id, cluster_id, len(cluster))
        for (doc_id, _), cluster_id, cluster in zip(rows, cluster_ids, clusters)
    )


def make_bags(*weights) -> Bags:
    bag_indices, elements = np.nonzero(weights)
    return Bags(
        len(weights),
        bag_indices,
        mix64(elements.astype(np.uint64)),
        np.array(weights)[bag_indices, elements],
    )


@pytest.mark.parametrize(
    ("a", "b"),
    [
        ([1] * 90 + [0] * 10, [0] * 10 + [1] * 90),
        ([1], [2]),
        ([3, 0, 7], [5, 1, 6]),
        ([100_000, 1, 1], [70_001, 1, 0]),
        (list(range(60)), list(range(60, 0, -1))),
    ],
)
def test_signature_match_rate_estimates_weighted_jaccard(a, b):
    n_hashes = 4096
    expected = np.minimum(a, b).sum() / np.maximum(a, b).sum()
    signature_a, signature_b = compute_signatures(make_bags(a, b), n_hashes)
    assert (
        abs(np.mean(signature_a == signature_b) - expected)
        < 4 * (expected * (1 - expected) / n_hashes) ** 0.5
    )


def test_signature_is_independent_of_other_texts_in_batch():
    texts = pa.array([text or "" for text in EDGE_CASE_TEXTS])
    batch_signatures = compute_signatures(Bags.of_shingles(texts, 5), 160)
    for index, signature in enumerate(batch_signatures):
        assert (
            compute_signatures(Bags.of_shingles(texts[index : index + 1], 5), 160)
            == signature
        ).all()
    assert list(Bags.of_shingles(texts, 5).sizes()) == [
        count_shingles(text).total() for text in EDGE_CASE_TEXTS
    ]


def mixed_rows():
    edit_chain = [generate_text(50, 200)]
    for step in range(12):
        edit_chain.append(replace_random_words(edit_chain[-1], 3, step))
    shared_prefix = generate_text(51, 100)
    texts = [
        *edit_chain,
        *(
            replace_random_words(generate_text(52, 150), seed % 6, seed)
            for seed in range(90)
        ),
        *(
            f"{shared_prefix} {generate_text(seed, 4 + seed % 40)}"
            for seed in range(100, 160)
        ),
        *(generate_text(seed) for seed in range(200, 220)),
        *["exactly the same"] * 30,
        generate_text(3).upper().replace(" ", "\n "),
        # Same shingle set with different frequencies.
        "spam " * 250,
        "spam " * 150,
        # One pair exactly at the similarity threshold, and one pair a word short of it.
        *(generate_text(53, n_words) for n_words in (104, 84)),
        *(generate_text(54, n_words) for n_words in (104, 83)),
    ]
    return [
        *EDGE_CASE_ROWS,
        *((1000 - index, text) for index, text in enumerate(texts)),
    ]


@pytest.mark.parametrize(
    "settings", [DedupSettings(), DedupSettings(block_shingles=700, block_texts=6)]
)
def test_clusters_match_brute_force_for_any_block_size(spark, settings):
    rows = mixed_rows()
    assert collect_row_counts(
        find_duplicate_classes(make_documents_df(spark, rows), settings)
    ) == brute_force_duplicate_clusters(rows)


def test_large_clusters_verify_only_candidates_that_could_link_them(spark, monkeypatch):
    def make_member_row(cluster_id: int, node: int, n_cluster_shingles: int):
        return (
            0,
            node,
            100 + n_cluster_shingles,
            [
                *range(100),
                *range(1000 * cluster_id, 1000 * cluster_id + n_cluster_shingles),
            ],
        )

    # Bags from different clusters have a similarity of 100 / 140, except for one pair at exactly 100 / 125.
    rows = [
        make_member_row(cluster_id, 100 * cluster_id + offset, 20)
        for cluster_id in (1, 2, 3)
        for offset in range(40)
    ]
    rows += [make_member_row(1, 199, 12), make_member_row(2, 299, 13)]
    oversized_cell_df = create_local_df(
        spark, rows, "cell long, node long, size long, bag array<long>"
    )
    components_df = oversized_cell_df.selectExpr("node", "node div 100 AS component")
    original_verify = near_dedup._verify
    verified_row_counts = []

    def spy_verify(members, *args):
        verified_row_counts.append(members.count())
        return original_verify(members, *args)

    monkeypatch.setattr(near_dedup, "_verify", spy_verify)
    edges_df = near_dedup._find_cross_block_edges(
        oversized_cell_df,
        components_df,
        {},
        DedupSettings(block_shingles=700, block_texts=6),
    )
    assert set(map(tuple, edges_df.collect())) == {(2, 1)}
    assert sum(verified_row_counts) < 2 * len(rows)


def test_drop_near_duplicates_keeps_one_full_row_per_cluster(spark):
    docs_df = make_documents_df(
        spark,
        [
            *EDGE_CASE_ROWS,
            (30, replace_random_words(generate_text(4), 1, 0)),
            (-1, generate_text(2)),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [
        EDGE_CASE_ROWS[0],
        *EDGE_CASE_ROWS[3 : len(EDGE_CASE_TEXTS)],
        (-1, generate_text(2)),
        (20, generate_text(3)),
        (20, generate_text(4)),
    ]
    assert collect_row_counts(deduplicated_df, "doc_id", "text") == Counter(expected)


@pytest.mark.parametrize("rows", [[], [(1, generate_text(1)), (2, generate_text(2))]])
def test_handles_input_without_duplicates(spark, rows):
    assert collect_row_counts(
        find_duplicate_classes(make_documents_df(spark, rows))
    ) == brute_force_duplicate_clusters(rows)
