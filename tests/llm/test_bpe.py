import os
import random
import time
from base64 import b64decode
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from reelkin.llm.bpe import (
    SPLIT_PATTERN,
    BytePairCodec,
    decode_documents,
    encode_documents,
)
from reelkin.llm.queries import RANK_FILE
from reelkin.sources.tables import create_local_df
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, collect_row_counts


def build_reference_encoding(ranks) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def codec():
    return BytePairCodec.load(RANK_FILE)


@pytest.fixture(scope="module")
def merging():
    lines = (Path(os.environ["TOKENIZER_DIR"]) / RANK_FILE).read_bytes().splitlines()
    return build_reference_encoding(
        {b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    )


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(text=st.text() | st.text("ab e'stl\n\r\t\x1c\x85 1é数😀"))
def test_encode_matches_tiktoken_for_arbitrary_text(codec, merging, text):
    ids = codec.encode(pa.array([text]))
    assert ids.to_pylist() == [merging.encode_ordinary(text)]
    assert codec.decode(ids).to_pylist() == [text.encode()]


def test_encode_matches_tiktoken_across_code_points(codec, merging):
    characters = [
        chr(code_point)
        for code_point in range(0x34000)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        "".join(f"{char}'s" for char in characters[start : start + 512])
        for start in range(0, len(characters), 512)
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == [
        merging.encode_ordinary(text) for text in texts
    ]


@pytest.mark.parametrize("seed", range(20))
def test_encode_supports_arbitrary_rank_order(seed):
    rng = random.Random(seed)
    multibyte_tokens = dict.fromkeys(
        "".join(rng.choices("abc", k=rng.randint(2, 5))).encode() for _ in range(80)
    )
    ranks = {
        token: rank
        for rank, token in enumerate(
            [*(bytes([byte]) for byte in range(256)), *multibyte_tokens]
        )
    }
    texts = ["".join(rng.choices("abc", k=rng.randint(1, 40))) for _ in range(200)]
    expected = list(map(build_reference_encoding(ranks).encode_ordinary, texts))
    assert BytePairCodec(ranks).encode(pa.array(texts)).to_pylist() == expected


def test_encode_time_is_linear_in_pretoken_length(codec):
    def time_encode(length: int) -> float:
        start_time = time.process_time()
        codec.encode(pa.array(["ab" * length, "=" * length]))
        return time.process_time() - start_time

    assert time_encode(400_000) < 40 * max(time_encode(40_000), 0.01)


def test_encode_decode_documents_round_trip(spark, codec, merging):
    encoded_df = encode_documents(
        make_documents_df(spark, [*EDGE_CASE_ROWS, (30, "<|endoftext|>")]),
        codec,
        round_trip=True,
    )
    texts = [
        (doc_id, text or "")
        for doc_id, text in [*EDGE_CASE_ROWS, (30, "<|endoftext|>")]
    ]
    expected = Counter(
        (doc_id, tuple(merging.encode_ordinary(text)), text.encode())
        for doc_id, text in texts
    )
    assert (
        Counter(
            (row.doc_id, tuple(row.ids), row.decoded) for row in encoded_df.collect()
        )
        == expected
    )
    assert collect_row_counts(decode_documents(encoded_df, codec)) == Counter(
        (doc_id, text.encode()) for doc_id, text in texts
    )


def test_unknown_ids_decode_to_null(spark, codec):
    rows = [(0, None), (1, [None]), (2, [5, -1]), (3, [10**6]), (4, [])]
    decoded_df = decode_documents(
        create_local_df(spark, rows, "doc_id long, ids array<int>"), codec
    )
    assert [row.decoded for row in sorted(decoded_df.collect())] == [
        None,
        None,
        None,
        None,
        b"",
    ]


def test_encode_decode_handles_empty_input(spark, codec):
    assert decode_documents(
        encode_documents(make_documents_df(spark, []), codec), codec
    ).isEmpty()


def test_rejects_vocabulary_with_missing_bytes():
    with pytest.raises(ValueError, match="every byte"):
        BytePairCodec({b"a": 0})
