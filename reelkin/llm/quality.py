"""Document quality filtering: two base rules, then each document's divergence from its language's reference.

Each document is profiled by two histograms: character classes, and the common words of its language. Each is compared
with the language's reference by Jensen-Shannon distance. Symbol noise and all-caps text distort the first; menus,
keyword lists and gibberish distort the second. References are fitted on the corpus itself, from medians and pooled
counts that are robust to a minority of junk. Only built-in expressions are used, and no text is shuffled.
"""

from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkin.llm.columns import indices, let, null_to_empty, row_as_struct, split_words
from reelkin.operators.ranking import top_n_per_group
from reelkin.operators.skew import dimension_join
from reelkin.sources.scratch import materialize

# Each character of a word belongs to the first matching class. Whitespace between words is an additional class.
CHARACTER_CLASSES = {
    "letter": r"[a-z]+|[\p{Ll}\p{Lo}\p{Lm}\p{M}]+",
    "capital": r"[\p{Lu}\p{Lt}]+",
    "digit": r"\p{N}+",
    "symbol": r"[#*$%&|<>]+",
    "punctuation": r"\p{P}+",
    "other": r"(?s).+",
}

# Join key for documents whose language is null, so that they share one reference.
_UNKNOWN_LANGUAGE = ""


@dataclass(frozen=True)
class QualitySettings:
    """Quality thresholds. A document is rejected if one distance (0 to 1) exceeds its limit, or both come close.

    Common words are the top ``common_words`` by document frequency among words of up to ``common_word_length``
    characters, which excludes topic-specific words. Distance checks skip histograms with fewer than ``min_histogram``
    characters or words, and languages with fewer than ``min_reference_documents`` documents that pass the base rules.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    common_words: int = 20
    common_word_length: int = 4
    max_character_distance: float = 0.27
    max_word_distance: float = 0.36
    min_histogram: int = 50
    min_reference_documents: int = 10


def evaluate_quality(
    docs: DataFrame, settings: QualitySettings = QualitySettings()
) -> DataFrame:
    """Return quality metrics and a ``kept`` flag for every row of ``doc_id``, ``text`` and ``lang``.

    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts words covered by
    repeated trigrams. ``base_failed`` flags texts that are too short or too repetitive, including null and empty ones.
    A distance is null when there is too little data to compute it, and then never causes a rejection. Documents without
    a language are compared with each other. Null and duplicate ids are passed through.
    """
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return _compute_verdicts(docs, F.col("doc_id"), settings).select(
        F.col("carried").alias("doc_id"),
        *metric_cols,
        "base_failed",
        "kept",
        "character_distance",
        "word_distance",
    )


def drop_low_quality(
    docs: DataFrame, settings: QualitySettings = QualitySettings()
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with all their original columns."""
    return (
        _compute_verdicts(docs, row_as_struct(docs), settings)
        .where("kept")
        .select("carried.*")
    )


def jensen_shannon_distance(counts: Column, reference: Column) -> Column:
    """Return the base-2 distance (0 to 1) between two histograms with the same bins, or null if either sums to zero."""

    def normalize(weights: Column) -> Column:
        return let(
            _array_sum(weights),
            lambda total: F.transform(
                weights, lambda weight: F.try_divide(weight, total)
            ),
        )

    def kl_term(p: Column, q: Column) -> Column:
        return F.when(p == 0, 0.0).otherwise(p * F.log2(2 * p / (p + q)))

    kl_sum = _array_sum(
        F.zip_with(
            normalize(counts),
            normalize(reference),
            lambda p, q: kl_term(p, q) + kl_term(q, p),
        )
    )
    return F.sqrt(F.abs(kl_sum) / 2)


def _compute_verdicts(
    docs: DataFrame, passthrough: Column, settings: QualitySettings
) -> DataFrame:
    language = F.coalesce("lang", F.lit(_UNKNOWN_LANGUAGE))
    texts = docs.select(
        passthrough.alias("carried"),
        language.alias("lang"),
        null_to_empty("text").alias("text"),
    )
    profiles = materialize(
        _build_document_profiles(texts, _find_common_words(texts, settings), settings)
    )
    with_references = dimension_join(
        profiles, _build_language_references(profiles, settings), ["lang"], "left"
    )

    def distance(kind: str) -> Column:
        counts = F.col(f"{kind}_counts")
        return F.when(
            _array_sum(counts) >= settings.min_histogram,
            jensen_shannon_distance(counts, F.col(f"usual_{kind}s")),
        )

    def scaled_divergence(kind: str, limit: float) -> Column:
        # Short texts diverge more by chance, so subtract a sample's expected divergence from its own distribution.
        sampling_bias = F.try_divide(
            F.size(f"{kind}_counts") - 1,
            8 * log(2) * _array_sum(F.col(f"{kind}_counts")),
        )
        return (
            F.greatest(F.col(f"{kind}_distance") ** 2 - sampling_bias, F.lit(0.0))
            / limit**2
        )

    outlier_score = scaled_divergence("character", settings.max_character_distance)
    outlier_score += scaled_divergence("word", settings.max_word_distance)
    with_distances = with_references.withColumns(
        {f"{kind}_distance": distance(kind) for kind in ("character", "word")}
    )
    return with_distances.withColumn(
        "kept", ~F.col("base_failed") & (outlier_score <= 1)
    )


def _find_common_words(texts: DataFrame, settings: QualitySettings) -> DataFrame:
    """Return each language's top short words by document frequency, breaking ties in code point order."""
    short_words = F.array_distinct(
        _filter_short_words(split_words(F.col("text")), settings)
    )
    doc_freqs = (
        texts.select("lang", F.explode(short_words).alias("word"))
        .groupBy("lang", "word")
        .count()
    )
    top_words = top_n_per_group(
        doc_freqs, ["lang"], [F.desc("count"), "word"], settings.common_words
    )
    return materialize(
        top_words.groupBy("lang").agg(
            F.sort_array(F.collect_list("word")).alias("common")
        )
    )


def _build_document_profiles(
    texts: DataFrame, common_words: DataFrame, settings: QualitySettings
) -> DataFrame:
    text, words = F.col("text"), F.col("words")
    tokenized = dimension_join(texts, common_words, ["lang"], "left").withColumn(
        "words", split_words(text)
    )
    metrics = tokenized.withColumn("windows", _sorted_trigram_hashes(words)).select(
        "carried",
        "lang",
        F.length(text).alias("n_chars"),
        F.size(words).cast("long").alias("n_words"),
        _count_character_classes(F.array_join(words, "")).alias("in_words"),
        _count_common_words(words, F.col("common"), settings).alias("word_counts"),
        _count_duplicate_lines(text).cast("long").alias("n_dup_lines"),
        _count_repeated_words(words, F.col("windows"))
        .cast("long")
        .alias("n_repeat_words"),
    )
    word_chars = _array_sum(F.col("in_words")).cast("long")
    too_repetitive = 100 * F.col(
        "n_repeat_words"
    ) > settings.max_repeat_percent * F.col("n_words")
    return metrics.withColumns(
        {
            "word_chars": word_chars,
            "n_symbols": F.col("in_words")[
                list(CHARACTER_CLASSES).index("symbol")
            ].cast("long"),
            "character_counts": F.array_append(
                "in_words", (F.col("n_chars") - word_chars).cast("int")
            ),
            "base_failed": (F.col("n_words") < settings.min_words) | too_repetitive,
        }
    ).drop("in_words")


def _build_language_references(
    profiles: DataFrame, settings: QualitySettings
) -> DataFrame:
    """Build each language's reference histograms. Ratios are rounded so exact medians need at most 1,001 counters."""
    char_ratios = [
        F.col("character_counts")[index] / F.col("n_chars")
        for index in range(len(CHARACTER_CLASSES) + 1)
    ]
    word_totals = [
        F.sum(F.get("word_counts", index)) for index in range(settings.common_words + 1)
    ]
    references = (
        profiles.where("NOT base_failed AND n_chars > 0")
        .groupBy("lang")
        .agg(
            F.count("*").alias("n_documents"),
            F.array(*(F.median(F.round(ratio, 3)) for ratio in char_ratios)).alias(
                "usual_characters"
            ),
            F.array_compact(F.array(*word_totals)).alias("usual_words"),
        )
    )
    return materialize(
        references.where(F.col("n_documents") >= settings.min_reference_documents)
    )


def _filter_short_words(words: Column, settings: QualitySettings) -> Column:
    return F.filter(words, lambda word: F.length(word) <= settings.common_word_length)


def _count_common_words(
    words: Column, common_words: Column, settings: QualitySettings
) -> Column:
    """Return the count of each common word, followed by the total count of all other words."""

    def build_histogram(hits: Column) -> Column:
        counts = F.transform(
            common_words,
            lambda _, index: F.size(hits) - F.size(F.array_remove(hits, index + 1)),
        )
        return F.array_append(counts, F.size(words) - F.size(hits))

    positions = F.transform(
        _filter_short_words(words, settings),
        lambda word: F.array_position(common_words, word),
    )
    return let(F.array_remove(positions, 0), build_histogram)


def _count_character_classes(text: Column) -> Column:
    """Count characters per class. Classes are stripped in turn, so only the first pattern scans the whole text."""

    def strip_class(acc: Column, pattern: Column) -> Column:
        def append_count(remaining: Column) -> Column:
            counts = F.array_append(
                acc["counts"], F.length(acc["rest"]) - F.length(remaining)
            )
            return F.struct(remaining.alias("rest"), counts.alias("counts"))

        return let(F.regexp_replace(acc["rest"], pattern, F.lit("")), append_count)

    initial = F.struct(text.alias("rest"), F.array().cast("array<int>").alias("counts"))
    return F.aggregate(F.lit(list(CHARACTER_CLASSES.values())), initial, strip_class)[
        "counts"
    ]


def _count_duplicate_lines(text: Column) -> Column:
    non_blank_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
    return let(
        non_blank_lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))
    )


def _sorted_trigram_hashes(words: Column) -> Column:
    """Encode each trigram as a long (high bits: hash, low bits: position) and sort; much faster than with strings."""

    def encode_trigram(start: Column) -> Column:
        return F.shiftleft(F.xxhash64(*_trigram_at(words, start)), 32).bitwiseOR(start)

    return F.sort_array(F.transform(indices(F.size(words) - 2), encode_trigram))


def _count_repeated_words(words: Column, trigram_hashes: Column) -> Column:
    """Count the words covered by repeated trigrams. Hash matches are compared by text to rule out collisions."""

    def same_hash(left: Column, right: Column) -> Column:
        return F.shiftright(left.bitwiseXOR(right), 32) == 0

    def decode_trigram(encoded: Column) -> Column:
        start = encoded.bitwiseAND(2**31 - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *_trigram_at(words, start)).alias("words"),
            start.alias("start"),
        )

    def count_covered(candidates: Column) -> Column:
        starts = _filter_adjacent_duplicates(
            candidates, lambda left, right: left["words"] == right["words"]
        )["start"]
        return F.size(
            F.array_distinct(
                F.flatten(
                    F.transform(starts, lambda start: F.sequence(start, start + 2))
                )
            )
        )

    return let(
        F.sort_array(
            F.transform(
                _filter_adjacent_duplicates(trigram_hashes, same_hash), decode_trigram
            )
        ),
        count_covered,
    )


def _trigram_at(words: Column, start: Column) -> list[Column]:
    return [words[start], words[start + 1], words[start + 2]]


def _filter_adjacent_duplicates(values: Column, is_equal) -> Column:
    """Keep the elements of a sorted array that match an adjacent element according to ``is_equal``."""
    return F.filter(
        values,
        lambda x, i: is_equal(x, F.get(values, i - 1))
        | is_equal(x, F.get(values, i + 1)),
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
