from collections import Counter, defaultdict
from math import log10

import numpy as np
import pyarrow as pa
import pytest

from reelkin.llm import ngram_model
from reelkin.llm.batches import Tokens, iter_chunks, pack_integers, unpack_integers
from reelkin.llm.bloom import LogFrequencyCode, LogFrequencyFilter, get_tags
from reelkin.llm.ngram_model import NgramModel, NgramSettings
from reelkin.llm.unigram_model import UnigramModel
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    split_lowercase_words,
    generate_text,
)

TRAINING_ROWS = [
    (100 + seed, replace_random_words(generate_text(seed % 10), 5, seed))
    for seed in range(40)
] + EDGE_CASE_ROWS[:7]

# Counts are exact up to 100 and within 1% above that; the false positive rate is negligible.
HIGH_PRECISION_CODE = LogFrequencyCode(base=1.01, bits_per_event=4096)


def tokenize(text):
    return [*split_lowercase_words(text), ""]


def fit_reference_witten_bell(texts, order: int, min_count: int):
    """Return a function that computes the Witten-Bell smoothed P(word | context) from exact counts."""
    counts_by_context = defaultdict(Counter)
    for text in texts:
        padded = [None] * (order - 1) + tokenize(text)
        for end in range(order - 1, len(padded)):
            for length in range(order):
                counts_by_context[tuple(padded[end - length : end])][padded[end]] += 1
    denominator = counts_by_context[()].total() + len(counts_by_context[()]) + 1

    def probability(context, word):
        padded = [None] * order + context
        result = (counts_by_context[()][word] + 1) / denominator
        for length in range(1, order):
            counts = counts_by_context[tuple(padded[-length:])]
            retained = {
                next_word: n for next_word, n in counts.items() if n >= min_count
            }
            escape_count = max(
                len(retained) + counts.total() - sum(retained.values()), 1
            )
            result = (retained.get(word, 0) + escape_count * result) / (
                sum(retained.values()) + escape_count
            )
        return result

    return probability


def sort_by_id_and_length(rows):
    return sorted(rows, key=lambda row: (row[0] is None, row[0] or 0, *row[1:]))


def test_tokens_are_lowercase_words_plus_end_token():
    tokens = Tokens.of(pa.array([text or "" for text in EDGE_CASE_TEXTS]))
    decoded = tokens.distinct.take(tokens.codes).to_pylist()
    assert [
        decoded[start:end] for start, end in zip(tokens.offsets, tokens.offsets[1:])
    ] == list(map(tokenize, EDGE_CASE_TEXTS))


def test_iter_chunks_preserves_whole_texts():
    batch = pa.record_batch({"text": [text or "" for text in EDGE_CASE_TEXTS]})
    chunks = list(iter_chunks([batch.slice(0, 0), batch], size=1000))
    assert len(chunks) > 2 and pa.Table.from_batches(chunks).equals(pa.table(batch))


def test_bloom_filter_never_underestimates_levels_and_has_few_false_positives():
    rng = np.random.default_rng(0)
    code = LogFrequencyCode()
    keys, absent_keys = rng.integers(0, 2**64, (2, 20_000), np.uint64)
    counts = rng.zipf(1.5, len(keys))
    words = code.build_segment(get_tags(keys), [counts])
    bloom_filter = LogFrequencyFilter(code, words, np.array([len(words)]))
    ratios = bloom_filter.counts(keys, 0) / counts
    assert ratios.min() >= code.base**-0.5 and np.mean(ratios > code.base**0.5) < 0.01
    assert (
        np.mean(bloom_filter.counts(absent_keys, 0) > 0) < 0.01
        and np.mean(bloom_filter.counts(keys, 1) > 0) < 0.01
    )


@pytest.mark.parametrize("broadcast_words", [0, 20, 500_000])
def test_unigram_scores_are_exact_for_any_broadcast_limit(spark, broadcast_words):
    counts = Counter(token for _, text in TRAINING_ROWS for token in tokenize(text))
    denominator = counts.total() + len(counts) + 1
    expected = sort_by_id_and_length(
        (
            doc_id,
            len(tokens),
            sum(t in counts for t in tokens),
            sum(log10((counts[t] + 1) / denominator) for t in tokens),
        )
        for doc_id, tokens in (
            (doc_id, tokenize(text)) for doc_id, text in EDGE_CASE_ROWS
        )
    )
    scored_df = UnigramModel.fit(make_documents_df(spark, TRAINING_ROWS)).score(
        make_documents_df(spark, EDGE_CASE_ROWS), broadcast_words
    )
    assert sort_by_id_and_length(map(tuple, scored_df.collect())) == [
        pytest.approx(row) for row in expected
    ]


@pytest.mark.parametrize(("order", "min_count"), [(1, 1), (2, 2), (3, 1), (3, 3)])
def test_high_precision_filter_matches_exact_count_scores(spark, order, min_count):
    probability = fit_reference_witten_bell(
        [text for _, text in TRAINING_ROWS], order, min_count
    )
    expected = sort_by_id_and_length(
        (
            doc_id,
            len(tokens),
            sum(
                log10(probability(tokens[max(i - 3, 0) : i], word))
                for i, word in enumerate(tokens)
            ),
        )
        for doc_id, tokens in (
            (doc_id, tokenize(text)) for doc_id, text in EDGE_CASE_ROWS
        )
    )
    model = NgramModel.fit(
        make_documents_df(spark, TRAINING_ROWS),
        NgramSettings(order, min_count, HIGH_PRECISION_CODE),
    )
    actual = sort_by_id_and_length(
        map(tuple, model.score(make_documents_df(spark, EDGE_CASE_ROWS)).collect())
    )
    assert actual == [pytest.approx(row, abs=0.003 * row[1]) for row in expected]


def test_singleton_bigram_scores_higher_than_unseen_by_default(spark):
    model = NgramModel.fit(make_documents_df(spark, [(1, "a b"), (2, "c d")]))
    seen, unseen = sorted(
        model.score(make_documents_df(spark, [(1, "a b"), (2, "a d")])).collect()
    )
    probability = fit_reference_witten_bell(["a b", "c d"], 2, 1)
    assert seen.score > unseen.score
    expected_log_ratio = log10(probability(["a"], "b") / probability(["a"], "d"))
    assert seen.score - unseen.score == pytest.approx(expected_log_ratio)


def test_smoothed_probabilities_sum_to_one():
    texts = [text for _, text in TRAINING_ROWS]
    vocabulary = {token for text in texts for token in tokenize(text)} | {"unseen"}
    probability = fit_reference_witten_bell(texts, 3, 2)
    for context in ([], ["the"], tokenize(texts[0])[:2], ["unseen"]):
        assert sum(probability(context, word) for word in vocabulary) == pytest.approx(
            1
        )


def test_shuffle_scoring_matches_broadcast_scoring(spark):
    model = NgramModel.fit(
        make_documents_df(spark, TRAINING_ROWS), NgramSettings(order=3)
    )
    docs_df = make_documents_df(spark, EDGE_CASE_ROWS)
    shuffle_scores, broadcast_scores = (
        sort_by_id_and_length(model.score(docs_df, limit).collect())
        for limit in (0, model.n_bytes)
    )
    assert shuffle_scores == broadcast_scores


@pytest.mark.parametrize(
    "key", ["struct(doc_id, xxhash64(text) AS hash)", "array(xxhash64(text))"]
)
def test_shuffle_scoring_supports_ids_with_non_nullable_nested_fields(spark, key):
    model = NgramModel.fit(make_documents_df(spark, TRAINING_ROWS))
    docs_df = make_documents_df(
        spark, [(1, "a b"), (None, generate_text(3)), (2, None)]
    ).selectExpr(f"{key} AS doc_id", "text")
    shuffle_scores, broadcast_scores = (
        model.score(docs_df, limit).orderBy("n_tokens").collect()
        for limit in (0, model.n_bytes)
    )
    assert len(shuffle_scores) == 3 and shuffle_scores == broadcast_scores


def test_multi_block_scoring_does_not_materialize_texts(spark, monkeypatch):
    monkeypatch.setattr(ngram_model, "TEXT_BYTES_PER_BLOCK", 30_000)
    model = NgramModel.fit(make_documents_df(spark, TRAINING_ROWS))
    docs_df = make_documents_df(spark, EDGE_CASE_ROWS)
    scored_df = model.score(docs_df, 0)
    assert set(scored_df.inputFiles()) == set(model.segments.inputFiles())
    assert sort_by_id_and_length(scored_df.collect()) == sort_by_id_and_length(
        model.score(docs_df).collect()
    )


def test_large_filter_scoring_reads_texts_once_without_shuffling_them(spark, capsys):
    model = NgramModel.fit(make_documents_df(spark, TRAINING_ROWS))
    scored_df = model.score(
        make_documents_df(spark, EDGE_CASE_ROWS).localCheckpoint(), model.n_bytes - 1
    )
    scored_df.collect()
    scored_df.explain()
    plan_lines = capsys.readouterr().out.split("== Initial Plan ==")[0].splitlines()
    text_operators = [
        line for line in plan_lines if "InArrow" in line and "text#" in line
    ]
    assert len(text_operators) == 1 and "MapInArrow" in text_operators[0]


@pytest.mark.parametrize(
    "settings",
    [NgramSettings(1), NgramSettings(), NgramSettings(3, 2, HIGH_PRECISION_CODE)],
)
def test_scores_are_independent_of_hot_key_broadcast_limit(
    spark, monkeypatch, settings
):
    monkeypatch.setattr(ngram_model, "TEXT_BYTES_PER_BLOCK", 5000)
    model = NgramModel.fit(make_documents_df(spark, TRAINING_ROWS), settings)
    docs_df = make_documents_df(
        spark,
        TRAINING_ROWS
        + EDGE_CASE_ROWS
        + [(7, generate_text(1))] * 20
        + [(8, None)] * 60,
    )
    expected = sort_by_id_and_length(model.score(docs_df).collect())
    for limit in (500, model.n_bytes - 1):
        assert sort_by_id_and_length(model.score(docs_df, limit).collect()) == expected


def test_only_rare_keys_require_segment_lookups(spark):
    model = NgramModel.fit(
        make_documents_df(spark, [(1, "a b"), (2, "a b"), (3, "a a b")])
    )
    cached_levels = model._known_levels(ngram_model.MAX_BROADCAST_BYTES)

    def count_lookups(text):
        block = pa.record_batch({"doc_id": [1], "text": [text]})
        result = ngram_model._score_block_from_cache(
            block, 0, model.smoothing, cached_levels, model.n_segments
        )
        return (
            sum(map(len, result["gaps"].drop_null().to_pylist()))
            // ngram_model.TAG_BYTES
        )

    assert [count_lookups(text) for text in ("a b", "a a b", "a a a b b")] == [0, 1, 2]


def test_packed_integers_round_trip_and_small_values_compress_to_one_byte():
    values = np.append(np.random.default_rng(0).integers(0, 256, 5000), [-1, 2**62])
    packed = pack_integers(values, np.array([5000, 2]))
    assert unpack_integers(packed, np.int64).tolist() == values.tolist()
    assert len(pa.compress(packed[0].as_py(), "lz4")) < 1.1 * 5000


def test_word_order_affects_held_out_scores(spark):
    held_out_text = replace_random_words(generate_text(3), 5, 999)
    docs_df = make_documents_df(
        spark, [(1, held_out_text), (2, " ".join(sorted(held_out_text.split())))]
    )
    original, reordered = sorted(
        NgramModel.fit(make_documents_df(spark, TRAINING_ROWS)).score(docs_df).collect()
    )
    baseline = (
        UnigramModel.fit(make_documents_df(spark, TRAINING_ROWS)).score(docs_df).first()
    )
    assert original.score > baseline.score > reordered.score


def test_fit_and_score_handle_empty_input(spark):
    empty_df = make_documents_df(spark, [])
    single_doc_df = make_documents_df(spark, [(1, "a b")])
    for model in (UnigramModel.fit(empty_df), NgramModel.fit(empty_df)):
        assert model.score(single_doc_df).first().score == 0
        assert model.score(single_doc_df, -1).first().score == 0
        assert model.score(empty_df).isEmpty()
