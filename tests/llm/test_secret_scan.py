"""Tests for secret detection and redaction. All credentials are dummy values."""

import random
import re
from collections import Counter
from string import ascii_letters, ascii_uppercase, digits

import pytest
from pyspark.sql import functions as F

from reelkin.llm.secret_scan import (
    RANDOM_KIND,
    SecretModel,
    bootstrap_samples,
    find_secrets,
    redact_secrets,
)
from reelkin.sources.tables import create_local_df
from tests.compare import physical_plan
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    collect_row_counts,
)

KEY = "q7Zr2LxV9bKd0TfW4nYh8JsC"
HEX = "0123456789abcdef" * 2

EDGE_CASE_TEXTS = [
    f'😀 é token = "{HEX}" and Api_Key:{KEY}.',
    "token=short password='long-enough' PASSWD  :  abc.def secret=token=abcdef token=token: abcdefg",
    f"AKIA{'A' * 15} xAKIA{'B7' * 8}z AKIAAKIA{'1' * 30} {HEX[:23]} G{HEX[:24]}G",
    "ſecret=abcdefgh toKen=abcdefgh token\t=abcdefgh",
    f"\ufeff{HEX} \ufeff{HEX}\n" * 700,
]


def find_pattern_spans(text, group=2):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *m.span(group))
        for m in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(m[2]) >= 6
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24
    ]
    return tuple(sorted(spans, key=lambda span: span[1]))


@pytest.fixture(scope="module")
def model(spark):
    return SecretModel.fit(
        bootstrap_samples(
            make_documents_df(
                spark,
                [*EDGE_CASE_ROWS, *((30 + n, generate_text(n)) for n in range(80))],
            )
        )
    )


def flagged_fraction(spark, model, tokens) -> float:
    tokens_df = create_local_df(spark, [(token,) for token in tokens], "token string")
    return tokens_df.agg(F.avg(model.is_secret(F.col("token")).cast("int"))).first()[0]


def test_pattern_spans_match_reference_regexes(spark, model):
    rows = [*EDGE_CASE_ROWS, *enumerate(EDGE_CASE_TEXTS, 100)]
    secrets_df = find_secrets(make_documents_df(spark, rows), model)
    pattern_spans = Counter(
        (
            row.doc_id,
            tuple((s.kind, s.start, s.end) for s in row.spans if s.kind != RANDOM_KIND),
        )
        for row in secrets_df.collect()
    )
    assert pattern_spans == Counter(
        (doc_id, find_pattern_spans(text or "")) for doc_id, text in rows
    )
    assert not re.search("Python|Arrow|Exchange", physical_plan(secrets_df))


@pytest.mark.parametrize(
    "alphabet",
    [
        ascii_letters + digits,
        ascii_letters + digits + "+/",
        ascii_uppercase + digits,
        digits + "abcdef",
    ],
)
def test_held_out_random_strings_are_flagged(spark, model, alphabet):
    rng = random.Random(0)
    assert (
        flagged_fraction(
            spark, model, ["".join(rng.choices(alphabet, k=32)) for _ in range(300)]
        )
        >= 0.97
    )


def test_held_out_identifiers_are_not_flagged(spark, model):
    vocabulary = "get user account settings http request handler max retry count default json parse buffer size".split()
    rng = random.Random(0)
    phrases = [rng.sample(vocabulary, 4) for _ in range(100)]
    naming_styles = [
        "_".join,
        "/".join,
        lambda p: "".join(map(str.title, p)),
        lambda p: "_".join(p).upper() + "_2",
    ]
    assert (
        flagged_fraction(
            spark,
            model,
            [style(phrase) for phrase in phrases for style in naming_styles],
        )
        <= 0.01
    )
    assert (
        flagged_fraction(
            spark, model, ["1700000000000000", "-" * 40, "internationalization"]
        )
        == 0
    )


def test_model_detects_key_missed_by_patterns(spark, model):
    (span,) = (
        find_secrets(make_documents_df(spark, [(1, f"é use {KEY} to log in")]), model)
        .first()
        .spans
    )
    assert (span.kind, span.start, span.end) == (RANDOM_KIND, 6, 6 + len(KEY))


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark, model):
    docs_df = make_documents_df(
        spark,
        [
            *EDGE_CASE_ROWS[:7],
            (100, EDGE_CASE_TEXTS[0]),
            (101, KEY),
            (102, EDGE_CASE_TEXTS[-1]),
        ],
    )
    redacted_df = redact_secrets(docs_df, model, "?")
    assert redacted_df.columns == docs_df.columns
    expected = [
        *EDGE_CASE_ROWS[:7],
        (100, '😀 é token = "?" and Api_Key:?'),
        (101, "?"),
        (102, "\ufeff? \ufeff?\n" * 700),
    ]
    assert collect_row_counts(redacted_df, "doc_id", "text") == Counter(expected)


@pytest.mark.parametrize("n_words", [1, 74, 600])
def test_bootstrap_samples_cover_every_word_of_sampled_document(spark, n_words):
    text = generate_text(5, n_words)
    samples = {
        row.sample
        for row in bootstrap_samples(make_documents_df(spark, [(1, text)]))
        .where("NOT is_secret")
        .collect()
    }
    assert {
        "_".join(text.split()[start : start + 3]) for start in range(0, n_words, 3)
    } <= samples


def test_falls_back_to_patterns_without_valid_samples(spark):
    rows = [(None, True), ("abc", None), ("", False), ("é", True)]
    invalid_samples_df = create_local_df(
        spark, rows, "sample string, is_secret boolean"
    )
    for samples_df in (
        invalid_samples_df,
        bootstrap_samples(make_documents_df(spark, [])),
    ):
        untrained_model = SecretModel.fit(samples_df)
        spans = (
            find_secrets(
                make_documents_df(spark, [(1, f"{KEY} {HEX}")]), untrained_model
            )
            .first()
            .spans
        )
        assert [span.kind for span in spans] == ["hex"]
    assert find_secrets(make_documents_df(spark, []), untrained_model).isEmpty()
