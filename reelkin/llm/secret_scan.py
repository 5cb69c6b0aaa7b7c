"""Detect credentials in text using three regex patterns and a token randomness score.

Two character-level Markov chains are trained on labelled samples, one on random strings and one on ordinary
identifiers. A long token is flagged as a secret when its log-likelihood ratio is high enough, regardless of context.
The model is a 68 x 68 literal and the scan is a single projection of built-in expressions, with no shuffle.
"""

from codecs import BOM_UTF32_BE
from collections import Counter
from dataclasses import dataclass
from math import log2
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkin.functions.literals import typed_literal
from reelkin.llm.columns import (
    indices,
    let,
    extract_match_spans,
    extract_matches,
    null_to_empty,
    select_texts,
)
from reelkin.operators.ranking import take_ordered

# (kind, regex, capture group of the secret, minimum secret length). Order breaks ties between spans with equal starts.
SECRET_PATTERNS = (
    (
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
)
RANDOM_KIND = "random"
SECRET_KINDS = [*(kind for kind, *_ in SECRET_PATTERNS), RANDOM_KIND]

# Token characters grouped by class. Each Markov chain has one state per character, plus a start-of-token state.
CHARACTER_CLASSES = (ascii_lowercase, ascii_uppercase, digits, "_-/", "+=")
TOKEN_CHARACTERS = "A-Za-z0-9_/+=-"

REDACTION_PLACEHOLDER = "[SECRET]"

_ALPHABET = "".join(CHARACTER_CLASSES)
_CLASS_OF_STATE = [
    None,
    *(char_class for char_class in CHARACTER_CLASSES for _ in char_class),
]
_N_STATES = len(_CLASS_OF_STATE)


@dataclass(frozen=True)
class SecretModel:
    """Markov chain classifier that distinguishes random strings from ordinary identifiers.

    ``log_ratios`` holds the log-likelihood ratio of each state transition in bits; positive values favour a random
    string. A token is a secret if it has at least ``min_length`` characters, contains a letter, and its ratio reaches
    both ``min_bits`` in total and ``min_bits_per_character`` on average.
    """

    log_ratios: tuple[float, ...]
    min_length: int = 16
    min_bits: float = 12.0
    min_bits_per_character: float = 0.5

    @classmethod
    def fit(cls, samples: DataFrame, class_weight: float = 0.5) -> "SecretModel":
        """Train on the ``sample`` and ``is_secret`` columns, ignoring rows where either is null.

        Each chain is interpolated with a character-class chain, weighted by ``class_weight``, so that unseen bigrams
        alone do not make an identifier look random. A label with no samples gets a uniform chain.
        """
        token = F.regexp_replace("sample", f"[^{TOKEN_CHARACTERS}]", "")
        transitions = samples.where(token != "").select(
            "is_secret", F.explode(_transition_indices(token)).alias("step")
        )
        counts = {True: Counter(), False: Counter(), None: Counter()}
        for is_secret, transition, n in (
            transitions.groupBy("is_secret", "step").count().collect()
        ):
            counts[is_secret][divmod(transition, _N_STATES)] = n
        secret_probs, identifier_probs = (
            _transition_probabilities(counts[is_secret], class_weight)
            for is_secret in (True, False)
        )
        return cls(
            tuple(round(log2(p / q), 3) for p, q in zip(secret_probs, identifier_probs))
        )

    def log_ratio(self, token: Column) -> Column:
        """Return the log-likelihood ratio (random vs. identifier) in bits for a token of ``TOKEN_CHARACTERS``."""
        ratios = typed_literal(self.log_ratios, "array<double>")
        return F.aggregate(
            _transition_indices(token),
            F.lit(0.0),
            lambda acc, transition: acc + ratios[transition],
        )

    def is_secret(self, token: Column) -> Column:
        threshold = F.greatest(
            F.lit(self.min_bits), self.min_bits_per_character * F.length(token)
        )
        return token.rlike("[A-Za-z]") & (self.log_ratio(token) >= threshold)

    def spans(self, text: Column, whole_matches: bool = False) -> Column:
        """Return the ``kind``, ``start`` and ``end`` of every secret, sorted by start and then kind.

        Spans of different kinds may overlap. An assignment's span covers only the value, unless ``whole_matches`` is
        set, in which case it starts at the variable name.
        """
        spans_by_kind = [
            _find_pattern_spans(text, *rule, whole_matches)
            for _, *rule in SECRET_PATTERNS
        ]
        tokens = extract_match_spans(
            text, f"(?<![{TOKEN_CHARACTERS}])[{TOKEN_CHARACTERS}]{{{self.min_length},}}"
        )
        spans_by_kind.append(
            F.filter(tokens, lambda token: self.is_secret(token["value"]))
        )
        ranked = F.concat(
            *(
                _tag_spans_with_rank(spans, rank)
                for rank, spans in enumerate(spans_by_kind)
            )
        )
        return F.transform(F.sort_array(ranked), lambda span: span.dropFields("rank"))


def bootstrap_samples(docs: DataFrame, max_documents: int = 1000) -> DataFrame:
    """Generate labelled samples from an unlabelled corpus, using at most ``max_documents`` ids sampled by hash.

    Each sampled text is split in full into three-word phrases; the last may be shorter. Negative samples join a
    phrase's words in common identifier and path styles. Positive samples are digests of the same words, encoded in
    the alphabets commonly used for keys.
    """
    sampled_ids = take_ordered(
        docs.select("doc_id").distinct(),
        [F.xxhash64("doc_id"), "doc_id"],
        max_documents,
    )
    words = extract_matches(F.lower("text"), "[a-z]+")
    phrases = let(
        words,
        lambda doc_words: F.transform(
            _phrase_starts(doc_words), lambda start: F.slice(doc_words, start, 3)
        ),
    )
    texts = select_texts(docs).join(F.broadcast(sampled_ids), "doc_id", "left_semi")
    phrases_df = texts.select("doc_id", F.explode(phrases).alias("words"))
    # Repartition because the sampled texts may all be in one input split, and each phrase expands into many samples.
    phrases_df = phrases_df.repartition(
        docs.sparkSession.sparkContext.defaultParallelism
    )
    phrases_df = phrases_df.withColumn(
        "digest", F.sha2(F.concat_ws(" ", "doc_id", "words"), 256)
    )

    snake_case = F.array_join("words", "_")
    suffix = F.pmod(F.hash("digest"), 2100).cast("string")
    pascal_case = F.array_join(F.transform("words", lambda word: F.initcap(word)), "")
    identifiers = [
        *(F.array_join("words", separator) for separator in ("", "_", "-", "/")),
        pascal_case,
        F.upper(snake_case),
        F.concat_ws("_", snake_case, suffix),
        F.concat(F.col("words")[0], pascal_case, F.right(suffix, F.lit(1))),
    ]
    base64 = F.left(F.base64(F.unhex("digest")), F.lit(40))
    alphanumeric = F.translate(base64, "+/", "")
    random_strings = [
        base64,
        F.translate(F.reverse(base64), "+/", "-_"),
        *(
            F.left(variant, F.lit(20))
            for variant in (F.lower(alphanumeric), F.upper(alphanumeric))
        ),
        *(
            F.left(variant, F.lit(20))
            for variant in (F.col("digest"), F.upper("digest"))
        ),
    ]
    labelled = [
        F.struct(sample.alias("sample"), F.lit(is_secret).alias("is_secret"))
        for is_secret, samples in ((False, identifiers), (True, random_strings))
        for sample in samples
    ]
    return phrases_df.select(F.inline(F.array(*labelled)))


def find_secrets(
    docs: DataFrame, model: SecretModel, whole_matches: bool = False
) -> DataFrame:
    """Return ``doc_id`` and the secret ``spans`` for every row, as end-exclusive code point offsets.

    Null or empty text has no spans. Null and duplicate ids are passed through. With ``whole_matches``, an assignment's
    span covers the variable name as well as the value.
    """
    return docs.select(
        "doc_id", model.spans(null_to_empty("text"), whole_matches).alias("spans")
    )


def redact_secrets(
    docs: DataFrame, model: SecretModel, replacement: str = REDACTION_PLACEHOLDER
) -> DataFrame:
    """Replace each secret in ``text`` with ``replacement``, merging overlapping spans. Null text stays null."""
    return docs.withColumn(
        "text",
        let(
            model.spans(null_to_empty("text")),
            lambda spans: _redact_spans(spans, replacement),
        ),
    )


def _redact_spans(spans: Column, replacement: str) -> Column:
    """Replace the given spans of the ``text`` column, merging overlaps.

    Starts and ends are sorted independently, so there is a gap to keep wherever the i-th end precedes the next start.
    """

    def redact(utf32: Column) -> Column:
        ends = F.array_prepend(F.sort_array(spans["end"]), 0)
        starts = F.array_append(spans["start"], F.length("text"))

        def extract_gap(end: Column, start: Column) -> Column:
            # The decoder strips one leading byte-order mark, so prepend one to preserve any BOM in the text itself.
            with_bom = F.concat(
                F.lit(BOM_UTF32_BE), F.substring(utf32, 4 * end + 1, 4 * (start - end))
            )
            return F.when(end <= start, F.decode(with_bom, "UTF-32"))

        return F.array_join(F.zip_with(ends, starts, extract_gap), replacement)

    utf32_text = F.encode(F.make_valid_utf8("text"), "UTF-32")
    return F.when(F.size(spans) > 0, let(utf32_text, redact)).otherwise(F.col("text"))


def _find_pattern_spans(
    text: Column, pattern: str, group: int, min_length: int, whole_matches: bool
) -> Column:
    def is_long_enough(span: Column) -> Column:
        secret = (
            F.regexp_extract(span["value"], pattern, group)
            if whole_matches and group
            else span["value"]
        )
        return F.length(secret) >= min_length

    return F.filter(
        extract_match_spans(text, pattern, 0 if whole_matches else group),
        is_long_enough,
    )


def _tag_spans_with_rank(spans: Column, rank: int) -> Column:
    tags = F.lit(rank).alias("rank"), F.lit(SECRET_KINDS[rank]).alias("kind")
    return F.transform(
        spans,
        lambda span: F.struct(
            span["start"].alias("start"), *tags, span["end"].alias("end")
        ),
    )


def _phrase_starts(words: Column) -> Column:
    return F.transform(
        indices(F.ceil(F.size(words) / 3).cast("int")), lambda index: 3 * index + 1
    )


def _transition_indices(token: Column) -> Column:
    """Return the flattened transition matrix index (previous state, current state) of each ASCII token character."""

    def to_states(token_bytes: Column) -> Column:
        # Indexing into binary takes constant time, unlike indexing into a string.
        positions = F.sequence(F.lit(1), F.length(token_bytes))
        return F.transform(
            positions,
            lambda pos: F.instr(
                F.lit(_ALPHABET), F.substring(token_bytes, pos, 1).cast("string")
            ),
        )

    def to_transitions(states: Column) -> Column:
        return F.transform(
            states,
            lambda state, i: F.coalesce(F.get(states, i - 1), F.lit(0)) * _N_STATES
            + state,
        )

    return let(let(token.cast("binary"), to_states), to_transitions)


def _transition_probabilities(counts: Counter, class_weight: float) -> list[float]:
    """Return the flattened transition matrix, interpolating add-one smoothed character and class probabilities."""
    state_totals = Counter()
    class_counts = Counter()
    class_totals = Counter()
    for (source, target), n in counts.items():
        state_totals[source] += n
        class_counts[_CLASS_OF_STATE[source], _CLASS_OF_STATE[target]] += n
        class_totals[_CLASS_OF_STATE[source]] += n

    def probability(source: int, target: int) -> float:
        source_class = _CLASS_OF_STATE[source]
        target_class = _CLASS_OF_STATE[target]
        char_prob = (counts[source, target] + 1) / (
            state_totals[source] + len(_ALPHABET)
        )
        class_prob = (
            class_counts[source_class, target_class] / len(target_class) + 1
        ) / (class_totals[source_class] + len(_ALPHABET))
        return (1 - class_weight) * char_prob + class_weight * class_prob

    return [
        probability(source, target) if target else 1.0
        for source in range(_N_STATES)
        for target in range(_N_STATES)
    ]
