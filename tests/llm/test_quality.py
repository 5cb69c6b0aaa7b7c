from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelkin.llm.quality import (
    drop_low_quality,
    jensen_shannon_distance,
    evaluate_quality,
)
from tests.llm.corpus import (
    FUNCTION_WORDS,
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    collect_row_counts,
    split_words,
)

CLEAN_ROWS = [(100 + seed, generate_text(seed, 50 + 10 * seed)) for seed in range(40)]

# Synthetic low-quality documents: symbol noise, all caps, a navigation menu, a keyword list, and numbers only.
LOW_QUALITY_ROWS = [
    (200, generate_text(90).replace(" ", "### ")),
    (201, generate_text(91).upper()),
    (
        202,
        " | ".join(
            word for word in generate_text(92).split() if word not in FUNCTION_WORDS
        ),
    ),
    (
        203,
        " ".join(
            word
            for word in generate_text(93, 400).split()
            if word not in FUNCTION_WORDS
        ),
    ),
    (204, " ".join(str(7919 * n) for n in range(100))),
]


def compute_reference_metrics(text: str) -> tuple:
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeated_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    failed = len(words) < 50 or 100 * n_repeated_words > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_words,
        failed,
    )


def test_base_metrics_match_reference(spark):
    # Include enough distinct trigrams to cause 32-bit hash collisions.
    rows = [
        *EDGE_CASE_ROWS,
        (30, " ".join(map(str, range(200_000)))),
        (31, "a b c a b c d " + generate_text(5, 42)),
    ]
    quality_df = evaluate_quality(make_documents_df(spark, rows))
    expected = Counter(
        (doc_id, *compute_reference_metrics(text or "")) for doc_id, text in rows
    )
    assert collect_row_counts(quality_df, *quality_df.columns[:7]) == expected
    assert quality_df.where("base_failed AND kept OR kept IS NULL").isEmpty()


def test_jensen_shannon_distance_matches_definition(spark):
    p = np.array([0.5, 0.5, 0])
    q = np.array([0.1, 0.3, 0.6])

    def entropy(probs):
        return -sum(prob * np.log2(prob) for prob in probs if prob)

    pairs = [
        ([5, 5, 0], [1, 3, 6]),
        ([1, 2], [2, 4]),
        ([1, 0], [0, 9]),
        ([0, 0], [1, 1]),
    ]
    distances = (
        spark.range(1)
        .select(*(jensen_shannon_distance(F.lit(a), F.lit(b)) for a, b in pairs))
        .first()
    )
    assert list(distances) == [
        pytest.approx((entropy((p + q) / 2) - (entropy(p) + entropy(q)) / 2) ** 0.5),
        0,
        1,
        None,
    ]


def test_drops_low_quality_text_missed_by_base_rules_and_keeps_clean_text(spark):
    assert not any(compute_reference_metrics(text)[-1] for _, text in LOW_QUALITY_ROWS)
    docs_df = make_documents_df(
        spark,
        [
            *CLEAN_ROWS,
            CLEAN_ROWS[0],
            *LOW_QUALITY_ROWS,
            (300, None),
            (301, "too short"),
        ],
    )
    filtered_df = drop_low_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert collect_row_counts(filtered_df, "doc_id", "text") == Counter(
        [*CLEAN_ROWS, CLEAN_ROWS[0]]
    )


def test_reference_distribution_is_per_language_and_skips_rare_languages(spark):
    reversed_text_rows = [(doc_id + 1000, text[::-1]) for doc_id, text in CLEAN_ROWS]
    docs_df = make_documents_df(
        spark,
        [
            *CLEAN_ROWS,
            *reversed_text_rows,
            (2000, generate_text(7, 800)),
            (3000, LOW_QUALITY_ROWS[0][1]),
        ],
    )
    language = F.expr(
        "CASE WHEN doc_id < 1000 THEN 'en' WHEN doc_id = 3000 THEN 'xx' END"
    )
    quality_df = evaluate_quality(docs_df.withColumn("lang", language))
    assert [row.doc_id for row in quality_df.where("NOT kept").collect()] == [2000]
    assert [
        row.doc_id for row in quality_df.where("word_distance IS NULL").collect()
    ] == [3000]


def test_evaluate_quality_handles_empty_input(spark):
    assert evaluate_quality(make_documents_df(spark, [])).isEmpty()
