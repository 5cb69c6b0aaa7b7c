"""Byte-level BPE encoding (using backtracking) and decoding.

A token sequence is the BPE encoding of its bytes if and only if each adjacent pair is the encoding of that pair's
bytes (van Antwerpen and Neubeck, 2024). Instead of merging, the encoder therefore takes the longest matching token and
falls back to shorter ones when it is incompatible with the previous token. Each prefix has a unique encoding, so a
dead-end position is never revisited and the running time is linear in the length of a piece.

Tokens are matched with an Aho-Corasick automaton. It operates on strings, so bytes are represented as Latin-1.
"""

import os
import pickle
import sys
from array import array
from base64 import b64decode
from collections.abc import Callable, Iterator, Mapping
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame

from reelkin.llm.batches import to_list_array, iter_chunks
from reelkin.llm.columns import select_texts

# Pre-tokenization pattern: splits a text into pieces that are encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Limits for the per-worker piece and token-pair caches. A cache is cleared when it is full.
MAX_CACHE_ENTRIES = 500_000
MAX_CACHED_PIECE_LENGTH = 64

# A character that is not a letter, a number or whitespace.
_PLACEHOLDER_CHAR = "\ue000"

_NO_TOKEN = -1
_NO_MERGE = 1 << 62


class _MemoCache(dict):
    """Size-bounded cache that memoizes a function of a short string or tuple."""

    def __init__(self, compute: Callable):
        self._compute = compute

    def __missing__(self, key):
        result = self._compute(key)
        if len(self) >= MAX_CACHE_ENTRIES:
            self.clear()
        if len(key) <= MAX_CACHED_PIECE_LENGTH:
            self[key] = result
        return result


class BytePairCodec:
    """Byte-level BPE tokenizer in which a token's rank is both its id and its merge priority."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        self._pattern = regex.compile(pattern)
        self._too_new = _find_newer_unicode_characters()
        self._ranks = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        self._spellings = [None] * (max(ranks.values()) + 1)
        for token_str, rank in self._ranks.items():
            self._spellings[rank] = token_str
        self._bytes = pa.array(
            [
                token_str and token_str.encode("latin-1")
                for token_str in self._spellings
            ],
            pa.binary(),
        )

        # A token that is unreachable by merging is only used when it matches an entire piece.
        reachable = {
            token_str: rank
            for token_str, rank in self._ranks.items()
            if len(self._merged(token_str)) == 1
        }
        self._automaton = ahocorasick.Automaton()
        self._next_shorter = [_NO_TOKEN] * len(self._spellings)
        for token_str, rank in reachable.items():
            self._automaton.add_word(token_str, (len(token_str) - 1, rank))
            prefixes = (
                token_str[:length] for length in range(len(token_str) - 1, 0, -1)
            )
            self._next_shorter[rank] = next(
                (reachable[p] for p in prefixes if p in reachable), _NO_TOKEN
            )
        self._automaton.make_automaton()

    @classmethod
    def load(
        cls, name: str, directory: str | None = None, pattern: str = SPLIT_PATTERN
    ) -> "BytePairCodec":
        """Load a vocabulary file (one base64 token and its rank per line) from ``directory`` or ``$TOKENIZER_DIR``."""
        with open(
            os.path.join(directory or os.environ["TOKENIZER_DIR"], name), "rb"
        ) as lines:
            return cls(
                {
                    b64decode(token): int(rank)
                    for token, rank in map(bytes.split, lines)
                },
                pattern,
            )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        encode_piece = self._pieces.__getitem__
        packed = [b"".join(map(encode_piece, pieces)) for pieces in self._split(texts)]
        return to_list_array(
            np.frombuffer(b"".join(packed), np.int32),
            np.array(list(map(len, packed))) // 4,
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes, or to null if it is null or contains a null or out-of-vocabulary id."""
        flat_ids = ids.flatten()
        valid_ids = pc.if_else(
            pc.and_(pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._bytes))),
            flat_ids,
            None,
        )
        token_bytes = to_list_array(
            self._bytes.take(valid_ids), ids.value_lengths().fill_null(0).to_numpy()
        )
        return pc.if_else(
            ids.is_valid(), pc.binary_join(token_bytes, pa.scalar(b"")), None
        )

    @cached_property
    def _masks(self) -> dict[int, str]:
        return dict.fromkeys(map(ord, self._too_new), _PLACEHOLDER_CHAR)

    @cached_property
    def _pieces(self) -> _MemoCache:
        return _MemoCache(self._encode_piece)

    @cached_property
    def _compatible(self) -> _MemoCache:
        return _MemoCache(self._survives_merging)

    def _split(self, texts: pa.Array) -> Iterator[list[str]]:
        masking_flags = pc.match_substring_regex(
            texts, f"[{_PLACEHOLDER_CHAR}{self._too_new}]"
        )
        for text, needs_masking in zip(texts.to_pylist(), masking_flags.to_pylist()):
            if needs_masking:
                yield [
                    text[slice(*match.span())]
                    for match in self._pattern.finditer(text.translate(self._masks))
                ]
            else:
                yield self._pattern.findall(text)

    def _encode_piece(self, piece: str) -> bytes:
        byte_str = piece.encode().decode("latin-1")
        exact_match = self._ranks.get(byte_str)
        return array(
            "i", self._backtrack(byte_str) if exact_match is None else [exact_match]
        ).tobytes()

    def _backtrack(self, byte_str: str) -> list[int]:
        longest_match = [_NO_TOKEN] * (len(byte_str) + 1)
        for last_index, (offset, token) in self._automaton.iter(byte_str):
            longest_match[last_index - offset] = token
        vocab = self._spellings
        next_shorter = self._next_shorter
        compatible = self._compatible
        tokens = []
        dead_ends = set()
        position = 0
        token = longest_match[0]
        while position < len(byte_str):
            if token == _NO_TOKEN:
                dead_ends.add(position)
                position -= len(vocab[tokens[-1]])
                token = next_shorter[tokens.pop()]
            elif (
                (end := position + len(vocab[token])) in dead_ends
                or tokens
                and not compatible[tokens[-1], token]
            ):
                token = next_shorter[token]
            else:
                tokens.append(token)
                position, token = end, longest_match[end]
        return tokens

    def _survives_merging(self, pair: tuple[int, int]) -> bool:
        left = self._spellings[pair[0]]
        right = self._spellings[pair[1]]
        return self._merged(left + right) == [left, right]

    def _merged(self, byte_str: str) -> list[str]:
        """Apply naive BPE, repeatedly merging the leftmost lowest-rank pair. Meant for inputs of at most two tokens."""
        get_rank, parts = self._ranks.get, list(byte_str)
        ranks = [
            get_rank(byte_str[i : i + 2], _NO_MERGE) for i in range(len(byte_str) - 1)
        ]
        while ranks and (min_rank := min(ranks)) != _NO_MERGE:
            i = ranks.index(min_rank)
            parts[i] += parts[i + 1]
            del parts[i + 1], ranks[i]
            if i:
                ranks[i - 1] = get_rank(parts[i - 1] + parts[i], _NO_MERGE)
            if i < len(ranks):
                ranks[i] = get_rank(parts[i] + parts[i + 1], _NO_MERGE)
        return parts


def encode_documents(
    docs: DataFrame, codec: BytePairCodec, round_trip: bool = False
) -> DataFrame:
    """Tokenize each row into ``doc_id`` and ``ids``. With ``round_trip``, also return the ``decoded`` bytes.

    A null or empty text yields no token ids, and special-token strings are treated as ordinary text. Null and
    duplicate document ids are passed through.
    """
    broadcast_codec = _broadcast_codec(docs, codec)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            encoded = pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "ids": broadcast_codec.value.encode(chunk["text"]),
                }
            )
            yield (
                encoded.append_column(
                    "decoded", broadcast_codec.value.decode(encoded["ids"])
                )
                if round_trip
                else encoded
            )

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids array<int>"
    return select_texts(docs).mapInArrow(
        encode_batches, f"{schema}, decoded binary" if round_trip else schema
    )


def decode_documents(encoded: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Decode each row's ``ids``, returning ``doc_id`` and the ``decoded`` bytes (null if any token id is unknown).

    The result is binary because a token sequence may start or end in the middle of a multi-byte character.
    """
    broadcast_codec = _broadcast_codec(encoded, codec)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "decoded": broadcast_codec.value.decode(batch["ids"]),
                }
            )

    schema = (
        f"doc_id {encoded.schema['doc_id'].dataType.simpleString()}, decoded binary"
    )
    return encoded.select("doc_id", "ids").mapInArrow(decode_batches, schema)


def _find_newer_unicode_characters() -> str:
    """Return the letters and numbers that ``regex`` recognizes from a newer Unicode version than Arrow and tiktoken.

    tiktoken treats them as unassigned, so they must be split like punctuation for the token ids to match.
    """
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )
    alnum = pa.array(regex.findall(r"[\p{L}\p{N}]", all_chars))
    return "".join(
        alnum.filter(
            pc.invert(pc.or_(pc.utf8_is_alpha(alnum), pc.utf8_is_numeric(alnum)))
        ).to_pylist()
    )


class _PickleByValue:
    """Serializes a value and its class with cloudpickle, like task code, for workers without this package installed."""

    def __init__(self, value):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self._pickled,)


def _broadcast_codec(df: DataFrame, codec: BytePairCodec) -> Broadcast:
    """Broadcast the vocabulary-sized codec so each worker deserializes it once and reuses its caches across tasks."""
    return df.sparkSession.sparkContext.broadcast(_PickleByValue(codec))
