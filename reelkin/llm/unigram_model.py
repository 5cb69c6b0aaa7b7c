"""Unigram language model with exact counts and add-one smoothing, used as the baseline for other language models."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.llm.batches import Tokens, to_list_array, iter_chunks
from reelkin.llm.columns import select_texts
from reelkin.sources.scratch import materialize, materialize_with_metrics

# Maximum number of the most frequent words to broadcast. The rest are joined, and none of them is a hot key.
MAX_BROADCAST_WORDS = 500_000


@dataclass(frozen=True)
class UnigramModel:
    """Word ``counts`` (columns ``word`` and ``n``) for a corpus of ``n_tokens`` tokens, ``n_words`` of them distinct."""

    counts: DataFrame
    n_tokens: int
    n_words: int

    @classmethod
    def fit(cls, docs: DataFrame) -> "UnigramModel":
        """Count tokens across all rows, including duplicate rows. Empty input produces an empty vocabulary."""
        partial_counts = (
            select_texts(docs)
            .select("text")
            .mapInArrow(_count_words, "word string, n long")
        )
        counts, totals = materialize_with_metrics(
            partial_counts.groupBy("word").agg(F.sum("n").alias("n")),
            tokens=F.sum("n"),
            words=F.count("*"),
        )
        return cls(counts, totals["tokens"] or 0, totals["words"])

    def score(
        self, docs: DataFrame, max_broadcast_words: int = MAX_BROADCAST_WORDS
    ) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known`` and ``score`` (the text's log10 probability) for every row.

        Null or empty text has only the end-of-text token. Null and duplicate ids are passed through.
        """
        broadcast_counts = docs.sparkSession.sparkContext.broadcast(
            self._most_frequent(max_broadcast_words).toArrow()
        )

        def score_frequent_words(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            words = broadcast_counts.value["word"].combine_chunks()
            word_counts = broadcast_counts.value["n"]
            for chunk in iter_chunks(batches):
                tokens = Tokens.of(chunk["text"])
                counts = (
                    word_counts.take(pc.index_in(tokens.distinct, words))
                    .fill_null(0)
                    .to_numpy()
                )
                is_rare = (counts == 0)[tokens.codes]
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"],
                        "n_tokens": np.diff(tokens.offsets).astype(np.int64),
                        "log_counts": tokens.sum_by_text(
                            np.log10(counts + 1)[tokens.codes]
                        ),
                        "rare": to_list_array(
                            tokens.distinct.take(tokens.codes[is_rare]),
                            tokens.sum_by_text(is_rare),
                        ),
                    }
                )

        id_type = docs.schema["doc_id"].dataType.simpleString()
        schema = (
            f"doc_id {id_type}, n_tokens long, log_counts double, rare array<string>"
        )
        partial_scores = select_texts(docs).mapInArrow(score_frequent_words, schema)
        partial_scores = materialize(
            partial_scores.withColumns(
                {"row": F.monotonically_increasing_id(), "n_rare": F.size("rare")}
            )
        )
        rare_scores = (
            partial_scores.select("row", F.explode("rare").alias("word"))
            .join(self.counts, "word")
            .groupBy("row")
            .agg(
                F.count("*").alias("rare_known"),
                F.sum(F.log10(F.col("n") + 1)).alias("rare_log_counts"),
            )
        )
        log_total = F.log10(F.lit(self.n_tokens + self.n_words + 1))
        return partial_scores.join(rare_scores, "row", "left").select(
            "doc_id",
            "n_tokens",
            F.expr("n_tokens - n_rare + coalesce(rare_known, 0)").alias("n_known"),
            (
                F.expr("log_counts + coalesce(rare_log_counts, 0)")
                - F.col("n_tokens") * log_total
            ).alias("score"),
        )

    def _most_frequent(self, limit: int) -> DataFrame:
        """Return the most frequent words, using the lowest power-of-two count threshold that keeps at most ``limit``."""
        log2_count = F.floor(F.log2("n"))
        cumulative_words = 0
        for bucket, bucket_size in sorted(
            self.counts.groupBy(log2_count).count().collect(), reverse=True
        ):
            cumulative_words += bucket_size
            if cumulative_words > limit:
                return self.counts.where(log2_count > bucket)
        return self.counts


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        tokens = Tokens.of(chunk["text"])
        yield pa.record_batch({"word": tokens.distinct, "n": np.bincount(tokens.codes)})
