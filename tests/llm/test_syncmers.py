import re
import struct
from base64 import b64decode
from collections import Counter
from itertools import accumulate, product

import pytest
import xxhash
from pyspark.sql import functions as F

from reelkin.llm.syncmers import (
    Syncmers,
    fingerprint_documents,
    serialize_fingerprint,
    fingerprint_similarity,
)
from reelkin.sources.tables import create_local_df
from tests.compare import physical_plan
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_text


def spark_hash(text: str) -> int:
    return int.from_bytes(
        xxhash.xxh64_digest(text.encode("utf-32-be"), 42), signed=True
    )


def compute_reference_anchors(text: str, k: int, s: int) -> tuple:
    smer_hashes = [
        spark_hash(text[start : start + s]) for start in range(len(text) - s + 1)
    ]
    windows = (smer_hashes[pos : pos + k - s + 1] for pos in range(len(text) - k + 1))
    syncmer_positions = [
        pos
        for pos, window in enumerate(windows)
        if min(window) in (window[0], window[-1])
    ]
    return tuple(
        (spark_hash(text[pos : pos + k]), pos) for pos in syncmer_positions
    ) or ((spark_hash(text), 0),)


def compare_texts(spark, text: str, other_text: str):
    pair_df = create_local_df(spark, [(text, other_text)], "a string, b string")
    a, b = F.col("a"), F.col("b")
    return (
        pair_df.select(*(Syncmers().anchors(name).alias(name) for name in "ab"))
        .select(
            fingerprint_similarity(a, b),
            Syncmers().shared_passages(a, b),
            serialize_fingerprint(a) == serialize_fingerprint(b),
        )
        .first()
    )


@pytest.mark.parametrize(("k", "s"), [(40, 8), (16, 8), (12, 3), (2, 1)])
def test_anchors_match_reference_closed_syncmers(spark, k, s):
    rows = [
        *EDGE_CASE_ROWS,
        *((100 + n, ("😀é" + generate_text(n))[:n]) for n in range(90)),
    ]
    fingerprints_df = fingerprint_documents(
        make_documents_df(spark, rows), Syncmers(k, s)
    )
    expected = Counter(
        (doc_id, compute_reference_anchors(text or "", k, s)) for doc_id, text in rows
    )
    assert (
        Counter(
            (row.doc_id, tuple(map(tuple, row.anchors)))
            for row in fingerprints_df.collect()
        )
        == expected
    )
    assert not re.search("Python|Arrow|Exchange", physical_plan(fingerprints_df))


@pytest.mark.parametrize("syncmers", [Syncmers(), Syncmers(40, 8)])
def test_spliced_fingerprint_matches_full_recomputation(spark, syncmers):
    lengths = (0, 1, 15, 16, 17, 22, 32, 33, 34, 39, 40, 41, 55, 70, 80, 81, 82, 300)
    rows = [
        (
            head,
            tail,
            head[:head_length] + tail[:tail_length],
            min(head_length, len(head)),
        )
        for seed, (head_length, tail_length) in enumerate(product(lengths, repeat=2))
        for head, tail in [
            (generate_text(seed), "😀" + generate_text(999)),
            (generate_text(seed)[:head_length], generate_text(998)[:tail_length]),
            ("a" * 99,) * 2,
        ]
    ]
    df = create_local_df(spark, rows, "head string, tail string, text string, seam int")
    spliced = syncmers.spliced(
        F.col("text"), F.col("seam"), syncmers.anchors("head"), syncmers.anchors("tail")
    )
    assert all(
        row[0] == row[1]
        for row in df.select(spliced, syncmers.anchors("text")).collect()
    )


@pytest.mark.parametrize(("k", "characters"), [(16, 12), (40, 15)])
def test_serialized_fingerprint_is_compact_and_lossless(spark, k, characters):
    serialized_df = make_documents_df(spark, EDGE_CASE_ROWS).select(
        "text", serialize_fingerprint(Syncmers(k, 8).anchors("text"))
    )
    for text, fingerprint in serialized_df.collect():
        expected = compute_reference_anchors(text or "", k, 8)
        assert len(fingerprint) <= characters * len(expected) + 3
        deltas, encoded_hashes = fingerprint.split(":")
        positions = accumulate(
            int(delta.strip("()")) for delta in re.findall(r"\(\d+\)|\d", deltas)
        )
        hashes = struct.unpack(
            f">{len(expected)}q", b64decode(encoded_hashes, validate=True)
        )
        assert tuple(zip(hashes, positions, strict=True)) == expected


def test_similarity_reflects_text_overlap(spark):
    text = generate_text(1, 900)
    assert (
        compare_texts(spark, text, text)[::2]
        == compare_texts(spark, None, "")[::2]
        == (1, True)
    )
    assert tuple(compare_texts(spark, text, generate_text(2, 900))) == (0, [], False)
    assert compare_texts(
        spark, text, f"{generate_text(1, 600)} {generate_text(2, 300)}"
    )[0] == pytest.approx(0.5, abs=0.07)


def test_moved_passages_are_located_in_both_texts(spark):
    first = generate_text(1, 60)
    second = generate_text(2, 80)
    text, other_text = (
        f"{first}|{generate_text(3)}|{second}",
        f"😀{second}#{generate_text(4, 30)}#{first}",
    )
    passages = compare_texts(spark, text, other_text)[1]
    assert len(passages) == 2
    for passage, moved_text in zip(passages, (first, second)):
        matched_text = text[passage.start :][: passage.length]
        assert matched_text == other_text[passage.other_start :][: passage.length]
        assert (
            matched_text in moved_text and len(matched_text) > len(moved_text) - 2 * 32
        )


def test_fingerprint_documents_handles_empty_input(spark):
    assert fingerprint_documents(make_documents_df(spark, [])).isEmpty()
