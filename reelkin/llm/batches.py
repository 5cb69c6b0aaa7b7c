"""Tokenization and n-gram hashing for Arrow batches of text, used by operators that run in Python workers."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Approximate amount of text a task processes at a time. Each row adds a fixed overhead to account for derived data.
CHUNK_BYTES = 4 << 20
ROW_BYTES = 256

# Hash key of the empty context.
NO_CONTEXT = 0


class Tokens(NamedTuple):
    """Flattened tokens of several texts. Tokens are ASCII-lowercased words, and an empty token terminates each text."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Tokens":
        space = pa.scalar(" ", texts.type)
        empty = pa.scalar("", texts.type)
        terminated = pc.ascii_ltrim_whitespace(
            pc.binary_join_element_wise(pc.ascii_lower(texts), empty, space)
        )
        token_lists = pc.ascii_split_whitespace(terminated)
        encoded = token_lists.flatten().dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            token_lists.offsets.to_numpy(),
        )

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-token values within each text."""
        return np.add.reduceat(values, self.offsets[:-1])

    def ngrams(self, order: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For n from 1 to ``order``, yield hash keys for each token's n - 1 preceding tokens and the n-gram it ends.

        N-grams never cross text boundaries; a start-of-text marker replaces any missing context.
        """
        vocab_bytes = self.distinct.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )[self.codes]
        contexts = np.full(len(hashes), NO_CONTEXT, np.uint64)
        for n in range(1, order + 1):
            keys = mix64(contexts + hashes)
            yield contexts, keys
            contexts = np.roll(keys, 1)
            contexts[self.offsets[:-1]] = n


def iter_chunks(
    batches: Iterable[pa.RecordBatch], size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices containing roughly ``size`` bytes of ``text``. Individual texts are never split."""
    for batch in filter(len, batches):
        chunk_ids = (
            np.cumsum(pc.binary_length(batch["text"]).to_numpy() + ROW_BYTES) // size
        )
        for start, stop in pairwise([*find_run_starts(chunk_ids), len(batch)]):
            yield batch.slice(start, stop - start)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """Return the 0-based position of each element within its run, given the run lengths."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split a flat array into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(np.append(0, np.cumsum(lengths)), pa.int32()), values
    )


def pack_integers(values: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    """Pack integers into byte strings of ``lengths`` values each, using a byte-stream-split layout.

    The unused high bytes of small values form long runs of zeros, which compress to almost nothing in a shuffle.
    """
    byte_planes = values.view(np.uint8).reshape(len(values), values.itemsize).T
    return pa.array(
        [
            byte_planes[:, start:stop].tobytes()
            for start, stop in pairwise([0, *np.cumsum(lengths)])
        ],
        pa.binary(),
    )


def unpack_integers(column: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Decode one or more byte strings produced by ``pack_integers`` into a flat array."""
    byte_planes = [
        np.frombuffer(data, np.uint8).reshape(np.dtype(dtype).itemsize, -1)
        for data in column.to_pylist()
    ]
    return np.concatenate(byte_planes, axis=1).T.copy().view(dtype).ravel()


def compress_table(table: pa.Table) -> bytes:
    """Serialize a table as zstd-compressed Arrow IPC, far smaller than shuffle compression for skewed values."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def decompress_table(data: bytes) -> pa.Table:
    """Deserialize a table produced by ``compress_table``."""
    return pa.ipc.open_stream(
        data, options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash to unsigned 64-bit integers, using the SplitMix64 constants."""
    mixed = values + np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> 30
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed
