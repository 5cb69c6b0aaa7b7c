"""An n-gram language model whose counts are stored in a log-frequency Bloom filter.

Probabilities are smoothed by Witten-Bell interpolation, from the uniform distribution up to the longest context::

    P(word | context) = (count + escapes * P(word | shorter context)) / (mass + escapes)

``mass`` is the total count of the stored n-grams that extend a context. ``escapes`` is the number of those n-grams plus
the occurrences of those too rare to be stored, so the probabilities still sum to one before counts are quantised.

N-grams are shuffled as hashes, in one row of packed integers per text chunk and filter segment. They are pre-aggregated
before every shuffle and partitioned by their own hash, so frequent words and contexts do not cause skew.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import cycle, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelkin.llm.batches import (
    NO_CONTEXT,
    Tokens,
    iter_chunks,
    compress_table,
    decompress_table,
    pack_integers,
    find_run_starts,
    unpack_integers,
)
from reelkin.llm.bloom import (
    LevelCache,
    LogFrequencyCode,
    LogFrequencyFilter,
    get_addresses,
    get_segments,
    get_tags,
)
from reelkin.llm.columns import select_texts
from reelkin.sources.scratch import materialize_with_metrics

# The counts that the filter stores for a key, both as an n-gram and as a context.
FIELDS = ("count", "mass", "escapes")
COUNT, MASS, ESCAPES = range(len(FIELDS))

# Allocate one segment per n-gram order for this much text, which keeps each under a million distinct n-grams.
TEXT_BYTES_PER_SEGMENT = 8 << 20

# A filter above this size stays distributed. Only the levels of its most frequent keys are broadcast, and each block
# of texts looks up its remaining keys by shuffling them to their segments.
MAX_BROADCAST_BYTES = 128 << 20
TEXT_BYTES_PER_BLOCK = 4 << 20

TAG_BYTES = np.uint32().itemsize

Arrays = dict[str, np.ndarray]


@dataclass(frozen=True)
class NgramSettings:
    """Model settings. All n-grams are stored by default; a higher ``min_count`` prunes rare ones of order 2 and up."""

    order: int = 2
    min_count: int = 1
    code: LogFrequencyCode = LogFrequencyCode()

    def __post_init__(self):
        if self.order < 1 or self.min_count < 1:
            raise ValueError("order and min_count must be at least 1")


@dataclass(frozen=True)
class SmoothingParams:
    """The parameters a task needs for scoring, apart from the filter itself. Both totals are exact."""

    settings: NgramSettings
    n_tokens: int
    n_words: int

    def log_probabilities(self, levels: np.ndarray) -> np.ndarray:
        """Return each token's log10 probability, given one row of levels per field in ``_required_lookups``.

        An n-gram counts only if its context and its lower-order suffix are both stored, and its count is capped at
        theirs. This removes most of the filter's false positives.
        """
        backoff_counts, *higher_orders = self.settings.code.estimates()[levels]
        probabilities = (np.minimum(backoff_counts, self.n_tokens) + 1) / (
            self.n_tokens + self.n_words + 1
        )
        for mass, escapes, excess in zip(
            higher_orders[::3], higher_orders[1::3], higher_orders[2::3]
        ):
            counts = np.where(excess > 0, excess + self.settings.min_count - 1, 0)
            backoff_counts = np.minimum(counts, np.minimum(mass, backoff_counts))
            escapes = np.maximum(escapes, 1)
            probabilities = (backoff_counts + escapes * probabilities) / (
                mass + escapes
            )
        return np.log10(probabilities)

    def score_parts(
        self, levels: np.ndarray, text_indices: np.ndarray, n_texts: int
    ) -> np.ndarray:
        """Sum the tokens' log probabilities per text, returning a coarse and a fine row of partial scores.

        Both are rounded so that floating-point addition is exact, which makes scores independent of summation order.
        """
        log_probs = self.log_probabilities(levels)
        coarse = np.round(log_probs * 2.0**20) / 2.0**20
        fine = np.round((log_probs - coarse) * 2.0**46) / 2.0**46
        return np.array(
            [np.bincount(text_indices, part, n_texts) for part in (coarse, fine)], float
        )


@dataclass(frozen=True)
class NgramModel:
    """A fitted model. ``segments`` holds the filter as rows of ``segment`` and ``bits``, and grows with the corpus.

    Its ``frequent`` column lists the tags of each segment's top keys by descending frequency; their total is bounded.
    """

    segments: DataFrame
    n_segments: int
    n_bytes: int
    smoothing: SmoothingParams

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        settings: NgramSettings = NgramSettings(),
        n_segments: int | None = None,
    ) -> "NgramModel":
        """Count the n-grams of all rows, including duplicates. With empty input, every text gets probability 1."""
        texts = select_texts(docs).select("text")
        if n_segments is None:
            text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
            n_segments = settings.order * (text_bytes // TEXT_BYTES_PER_SEGMENT + 4)
        segments, totals = materialize_with_metrics(
            _build_segments(texts, settings, n_segments),
            bytes=F.sum(F.length("bits")),
            tokens=F.sum("n_tokens"),
            words=F.sum("n_words"),
        )
        smoothing = SmoothingParams(
            settings, totals["tokens"] or 0, totals["words"] or 0
        )
        return cls(
            segments.select("segment", "bits", "frequent"),
            n_segments,
            totals["bytes"] or 0,
            smoothing,
        )

    def score(
        self, docs: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
    ) -> DataFrame:
        """Return ``doc_id``, ``n_tokens`` and ``score`` (the log10 probability of the whole text) for every row.

        A null or empty text has only its end-of-text token. Null and duplicate ids are passed through. Scores are the
        same whether the filter is broadcast or, when too large for that, queried through a shuffle.
        """
        # Use the id's DataType object, because its string form loses the nullability of nested fields.
        schema = StructType().add("doc_id", docs.schema["doc_id"].dataType)
        schema = schema.add("n_tokens", "long").add("score", "double")
        if self.n_bytes <= max_broadcast_bytes:
            return self._score_by_broadcast(select_texts(docs), schema)
        return self._score_by_shuffle(select_texts(docs), schema, max_broadcast_bytes)

    def _score_by_broadcast(self, texts: DataFrame, schema: StructType) -> DataFrame:
        sizes = np.zeros(self.n_segments, np.int64)
        for segment, n_bytes in self.segments.select(
            "segment", F.length("bits")
        ).collect():
            sizes[segment] = n_bytes // 8
        words = np.empty(sizes.sum(), np.uint64)
        ends = np.cumsum(sizes)
        for segment, bits in self.segments.select("segment", "bits").toLocalIterator():
            words[ends[segment] - sizes[segment] : ends[segment]] = np.frombuffer(
                bits, np.uint64
            )
        filter_bc = texts.sparkSession.sparkContext.broadcast((words, sizes))
        smoothing = self.smoothing

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            bloom_filter = LogFrequencyFilter(smoothing.settings.code, *filter_bc.value)
            for chunk in iter_chunks(batches):
                tokens, levels = Tokens.of(chunk["text"]), []
                for keys, fields in _required_lookups(tokens, smoothing.settings.order):
                    unique_keys, inverse = _unique_with_inverse(keys)
                    levels += [
                        bloom_filter.levels(unique_keys, field)[inverse]
                        for field in fields
                    ]
                lengths = np.diff(tokens.offsets).astype(np.int64)
                parts = smoothing.score_parts(
                    np.array(levels),
                    np.repeat(np.arange(len(chunk)), lengths),
                    len(chunk),
                )
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"],
                        "n_tokens": lengths,
                        "score": parts.sum(axis=0),
                    }
                )

        return texts.mapInArrow(score_batches, schema)

    def _score_by_shuffle(
        self, texts: DataFrame, schema: StructType, max_broadcast_bytes: int
    ) -> DataFrame:
        """Score texts in one read without shuffling them. Only tokens with an uncached key are deferred for a lookup.

        ``place`` is the partition key: the target segment of a lookup request, or the negative id of a block.
        """
        smoothing = self.smoothing
        n_segments = self.n_segments
        block_bytes = TEXT_BYTES_PER_BLOCK
        cache_bc = texts.sparkSession.sparkContext.broadcast(
            self._known_levels(max_broadcast_bytes)
        )

        def score_cached(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for index, block in enumerate(
                iter_chunks(batches, block_bytes), TaskContext.get().partitionId() << 32
            ):
                yield from _score_block_from_cache(
                    block, index, smoothing, cache_bc.value, n_segments
                ).to_batches()

        def lookup_levels(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return _lookup_levels(batches, smoothing.settings.code)

        def score_deferred(block: pa.Table, answers: pa.Table) -> pa.Table:
            return _score_deferred_tokens(block, answers, smoothing)

        partial = texts.mapInArrow(
            score_cached,
            "place long, block long, gaps binary, begun binary, waiting binary",
        )
        segments = self.segments.selectExpr("segment AS place", "bits")
        shuffled = partial.unionByName(segments, allowMissingColumns=True).repartition(
            "place"
        )
        sorted_rows = shuffled.sortWithinPartitions("place", F.isnull("bits"))
        responses = sorted_rows.mapInArrow(
            lookup_levels, "asker long, segment long, levels binary"
        )
        # `place` is never null. The rand() fallback blocks predicate pushdown, so both branches reuse one shuffle.
        blocks = shuffled.where(F.coalesce("place", F.rand(0)) < 0)
        return (
            blocks.groupBy("place")
            .cogroup(responses.groupBy("asker"))
            .applyInArrow(score_deferred, schema)
        )

    def _known_levels(self, max_bytes: int) -> LevelCache:
        """Build a cache of the levels of each segment's most frequent keys, limited to ``max_bytes``."""
        code = self.smoothing.settings.code
        max_keys = _keys_per_segment(max_bytes, code, self.n_segments)

        def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for segment, bits, frequent in (
                row for batch in batches for row in zip(*batch.columns)
            ):
                tags = np.sort(np.frombuffer(frequent.as_py(), np.uint32)[:max_keys])
                levels = _lookup_all_fields(
                    _load_segment_filter(code, bits.as_py()), tags
                )
                yield pa.record_batch(
                    {
                        "segment": [segment],
                        "tags": [tags.tobytes()],
                        "levels": [levels.T.tobytes()],
                    }
                )

        table = (
            self.segments.mapInArrow(probe, "segment long, tags binary, levels binary")
            .toArrow()
            .sort_by("segment")
        )
        tags, levels = (
            b"".join(value.as_buffer() for value in table[name])
            for name in ("tags", "levels")
        )
        sizes = np.zeros(self.n_segments, np.int64)
        sizes[table["segment"].to_numpy()] = (
            pc.binary_length(table["tags"]).to_numpy() // TAG_BYTES
        )
        levels = np.frombuffer(levels, code.level_type()).reshape(-1, len(FIELDS))
        return LevelCache(
            np.frombuffer(tags, np.uint32), levels, np.append(0, np.cumsum(sizes))
        )


def _required_lookups(tokens: Tokens, order: int) -> list[tuple[np.ndarray, list[int]]]:
    """Return the keys and fields needed to score each token: its unigram, then each higher-order context and n-gram."""
    pairs = (
        ((contexts, [MASS, ESCAPES]), (keys, [COUNT]))
        for contexts, keys in tokens.ngrams(order)
    )
    return [lookup for pair in pairs for lookup in pair][1:]


def _score_block_from_cache(
    block: pa.RecordBatch,
    block_index: int,
    smoothing: SmoothingParams,
    cache: LevelCache,
    n_segments: int,
) -> pa.Table:
    """Score fully cached tokens. Return one lookup request row per segment, plus one row of the block's partial state.

    Requests are sorted tags, delta-encoded in ``gaps``. Each missing level is replaced by a placeholder until its
    response arrives: the index of the requested key, offset by the number of levels.
    """
    tokens = Tokens.of(block["text"])
    n_levels = len(smoothing.settings.code.estimates())
    keys, fields = zip(*_required_lookups(tokens, smoothing.settings.order))
    addresses, inverse = _unique_with_inverse(
        np.concatenate([get_addresses(k, n_segments) for k in keys])
    )
    is_cached, cached_levels = cache.find(addresses)
    misses = addresses[~is_cached]
    key_levels = np.empty((len(FIELDS), len(addresses)), np.int32)
    key_levels[:, is_cached], key_levels[:, ~is_cached] = (
        cached_levels.T,
        n_levels + np.arange(len(misses)),
    )
    levels = np.array(
        [
            key_levels[f][idx]
            for idx, group in zip(np.split(inverse, len(keys)), fields)
            for f in group
        ]
    )

    lengths = np.diff(tokens.offsets).astype(np.int64)
    text_indices = np.repeat(np.arange(len(block), dtype=np.int32), lengths)
    resolved = levels.max(axis=0) < n_levels
    coarse, fine = smoothing.score_parts(
        levels[:, resolved], text_indices[resolved], len(block)
    )
    partial_scores = pa.table(
        {"doc_id": block["doc_id"], "n_tokens": lengths, "coarse": coarse, "fine": fine}
    )
    # Small values compress well, so delta-encode the sorted last row and store escapes as their difference from mass.
    deferred = np.vstack([text_indices[~resolved], levels[:, ~resolved]])
    deferred = deferred.take(np.argsort(deferred[-1]), axis=1)
    deferred[-1], deferred[3::3] = (
        np.diff(deferred[-1], prepend=0),
        deferred[2::3] - deferred[3::3],
    )
    packed = pa.table(
        {
            "row": pack_integers(
                deferred.ravel(), np.full(len(deferred), deferred.shape[1])
            )
        }
    )

    # Derive the block id from the requested keys, so a block is never matched with responses to different requests.
    block_id = ~(xxhash.xxh3_64_intdigest(misses.tobytes(), block_index) >> 1)
    tags = misses.astype(np.uint32)
    starts = find_run_starts(misses >> 32)
    deltas = tags - np.roll(tags, 1)
    deltas[starts] = tags[starts]
    segments, deltas = _pack_by_segment(misses >> 32, gaps=deltas).columns
    requests = pa.table(
        {"place": segments, "block": np.full(len(segments), block_id), "gaps": deltas}
    )
    state = pa.table(
        {
            "place": [block_id],
            "begun": [compress_table(partial_scores)],
            "waiting": [compress_table(packed)],
        }
    )
    return pa.concat_tables([requests, state], promote_options="default")


def _lookup_levels(
    batches: Iterator[pa.RecordBatch], code: LogFrequencyCode
) -> Iterator[pa.RecordBatch]:
    """Yield the levels for each lookup request row, preserving the order of its keys."""
    segment_id = None
    for batch in (
        batch.filter(pc.greater_equal(batch["place"], 0)) for batch in batches
    ):
        for start, stop in pairwise(
            [*find_run_starts(batch["place"].to_numpy()), len(batch)]
        ):
            requests = batch.slice(start, stop - start)
            if requests["place"][0].as_py() != segment_id:
                # A segment's bits row sorts before its requests, but is absent if the segment has no n-grams.
                segment_id = requests["place"][0].as_py()
                bits = requests["bits"][0].as_py()
                segment = _load_segment_filter(code, bits or b"")
                requests = requests if bits is None else requests[1:]
            if not len(requests):
                continue
            lengths = pc.binary_length(requests["gaps"]).to_numpy() // TAG_BYTES
            deltas, starts = (
                unpack_integers(requests["gaps"], np.uint32),
                np.cumsum(lengths) - lengths,
            )
            prefix_sums = np.cumsum(deltas, dtype=np.uint32)
            levels = _lookup_all_fields(
                segment,
                prefix_sums - np.repeat((prefix_sums - deltas)[starts], lengths),
            )
            compressed = [
                zlib.compress(levels[:, a:b].tobytes(), 1)
                for a, b in pairwise([*starts, len(deltas)])
            ]
            yield pa.record_batch(
                {
                    "asker": requests["block"],
                    "segment": requests["place"],
                    "levels": compressed,
                }
            )


def _score_deferred_tokens(
    block: pa.Table, answers: pa.Table, smoothing: SmoothingParams
) -> pa.Table:
    """Score a block's deferred tokens from the lookup responses and add them to its partial scores."""
    code = smoothing.settings.code
    n_levels = len(smoothing.settings.code.estimates())
    if len(block) != 1:
        raise RuntimeError(
            "the texts came in another order when a lost task was repeated; save them before scoring"
        )
    partial, packed = (
        decompress_table(block[name][0].as_py()) for name in ("begun", "waiting")
    )
    deferred = unpack_integers(packed["row"], np.int32).reshape(len(packed), -1)
    deferred[-1], deferred[3::3] = (
        np.cumsum(deferred[-1]),
        deferred[2::3] - deferred[3::3],
    )
    text_indices, *deferred = deferred
    payloads = map(zlib.decompress, answers.sort_by("segment")["levels"].to_pylist())
    fetched = [np.frombuffer(payload, code.level_type()) for payload in payloads]
    lookup = np.hstack(
        [
            arr.reshape(len(FIELDS), -1)
            for arr in [np.tile(np.arange(n_levels), len(FIELDS)), *fetched]
        ]
    )
    levels = np.array(
        [
            lookup[field][indices]
            for field, indices in zip(cycle([COUNT, MASS, ESCAPES]), deferred)
        ]
    )
    parts = smoothing.score_parts(levels, text_indices, len(partial)) + [
        partial["coarse"].to_numpy(),
        partial["fine"].to_numpy(),
    ]
    return partial.select(["doc_id", "n_tokens"]).append_column(
        "score", pa.array(parts.sum(axis=0))
    )


def _load_segment_filter(code: LogFrequencyCode, bits: bytes) -> LogFrequencyFilter:
    words = np.frombuffer(bits, np.uint64)
    return LogFrequencyFilter(code, words, np.array([len(words)]))


def _lookup_all_fields(segment: LogFrequencyFilter, tags: np.ndarray) -> np.ndarray:
    """Look up the levels of ``tags``, returning one row per field."""
    return np.array(
        [segment.levels(tags.astype(np.uint64), field) for field in range(len(FIELDS))]
    )


def _keys_per_segment(max_bytes: int, code: LogFrequencyCode, n_segments: int) -> int:
    """Return how many keys per segment, with their levels, fit in a total of ``max_bytes``."""
    return (
        max(max_bytes, 0)
        // (TAG_BYTES + len(FIELDS) * code.level_type().itemsize)
        // n_segments
    )


def _build_segments(
    texts: DataFrame, settings: NgramSettings, n_segments: int
) -> DataFrame:
    """Build the filter in two shuffles: one counts n-grams, the next aggregates by context and fills the segments."""
    n_frequent = _keys_per_segment(MAX_BROADCAST_BYTES, settings.code, n_segments)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            for contexts, keys in Tokens.of(chunk["text"]).ngrams(settings.order):
                keys, contexts, n = _sum_by_tag(
                    {"tag": keys, "context": contexts, "n": np.ones(len(keys), int)}
                ).values()
                # Later stages need only the segment and tag of each context.
                addresses = get_addresses(contexts, n_segments)
                yield _pack_by_segment(
                    get_segments(keys, n_segments),
                    tag=get_tags(keys),
                    context=addresses,
                    n=n,
                )

    def aggregate_counts(
        segment: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        tags, contexts, counts = _aggregate_segment(batches).values()
        # Levels below min_count would be set for every stored n-gram, so store only the excess.
        excess = np.where(
            contexts == NO_CONTEXT, counts, counts - settings.min_count + 1
        )
        is_stored = excess > 0
        zeros = np.zeros(is_stored.sum(), np.int64)
        segment_ids = zeros + segment[0].as_py()
        yield _pack_by_segment(
            segment_ids,
            tag=tags[is_stored],
            count=excess[is_stored],
            mass=zeros,
            escapes=zeros,
        )
        context_counts = {
            "tag": contexts,
            "mass": counts * is_stored,
            "escapes": np.where(is_stored, 1, counts),
        }
        addresses, mass, escapes = _sum_by_tag(context_counts).values()
        yield _pack_by_segment(
            addresses >> 32,
            tag=get_tags(addresses),
            count=np.zeros_like(mass),
            mass=mass,
            escapes=escapes,
        )

    def build_filter(
        segment: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        tags, counts, mass, escapes = _aggregate_segment(batches).values()
        words = settings.code.build_segment(tags, [counts, mass, escapes * (mass > 0)])
        is_root = (tags == NO_CONTEXT) & (segment[0].as_py() == NO_CONTEXT)
        totals = {
            "n_tokens": [mass[is_root].sum()],
            "n_words": [escapes[is_root].sum()],
        }
        frequency = np.maximum(counts, mass)
        frequent = tags[frequency > 1][
            np.argsort(-frequency[frequency > 1], kind="stable")[:n_frequent]
        ].tobytes()
        yield pa.record_batch(
            {
                "segment": [segment[0]],
                "bits": [words.tobytes()],
                "frequent": [frequent],
                **totals,
            }
        )

    counts_schema = "segment long, tag binary, " + ", ".join(
        f"{name} binary" for name in FIELDS
    )
    return (
        texts.mapInArrow(
            count_ngrams, "segment long, tag binary, context binary, n binary"
        )
        .groupBy("segment")
        .applyInArrow(aggregate_counts, counts_schema)
        .groupBy("segment")
        .applyInArrow(
            build_filter,
            "segment long, bits binary, frequent binary, n_tokens long, n_words long",
        )
    )


def _unique_with_inverse(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique keys and each input key's index into them. Deduplicates before sorting."""
    encoded = pa.array(keys).dictionary_encode()
    order = np.argsort(encoded.dictionary.to_numpy())
    ranks = np.empty(len(order), np.int32)
    ranks[order] = np.arange(len(order))
    return encoded.dictionary.to_numpy()[order], ranks[encoded.indices.to_numpy()]


def _pack_by_segment(segments: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Pack entries into one row of packed integers per segment. The input must be sorted by segment."""
    starts = find_run_starts(segments)
    lengths = np.diff(starts, append=len(segments))
    return pa.record_batch(
        {"segment": segments[starts]}
        | {name: pack_integers(arr, lengths) for name, arr in columns.items()}
    )


def _sum_by_tag(*parts: Arrays) -> Arrays:
    """Group by ``tag`` in ascending order, keeping each tag's ``context`` and summing all other arrays."""
    combined = {
        name: np.concatenate([part[name] for part in parts]) for name in parts[0]
    }
    order = np.argsort(combined["tag"])
    starts = find_run_starts(combined["tag"][order])
    return {
        name: (
            values[order[starts]]
            if name in ("tag", "context")
            else np.add.reduceat(values[order], starts)
        )
        for name, values in combined.items()
    }


def _aggregate_segment(batches: Iterator[pa.RecordBatch]) -> Arrays:
    """Aggregate a segment's rows incrementally, so memory use scales with the number of distinct tags."""
    parts = []
    for batch in batches:
        names = [name for name in batch.schema.names if name != "segment"]
        parts.append(
            {
                name: unpack_integers(
                    batch[name], np.int32 if name == "tag" else np.int64
                )
                for name in names
            }
        )
        if sum(len(part["tag"]) for part in parts) > 2 * len(parts[0]["tag"]):
            parts = [_sum_by_tag(*parts)]
    return _sum_by_tag(*parts)
