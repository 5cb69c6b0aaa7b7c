"""Predefined corpus queries. Each takes a session and a directory of Parquet tables, and processes a whole table."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.llm import warc
from reelkin.llm.bpe import BytePairCodec, encode_documents
from reelkin.llm.columns import null_to_empty, split_words
from reelkin.llm.near_dedup import find_duplicate_classes
from reelkin.llm.ngram_model import NgramModel
from reelkin.llm.packing import plan_batches
from reelkin.llm.quality import evaluate_quality
from reelkin.llm.secret_scan import (
    SECRET_PATTERNS,
    RANDOM_KIND,
    SecretModel,
    bootstrap_samples,
    find_secrets,
)
from reelkin.llm.unigram_model import UnigramModel
from reelkin.llm.url_filter import (
    ALLOW,
    BLOCK,
    ListedRule,
    apply_listed_rules,
    classify_urls,
    mine_rules,
)
from reelkin.sources.scratch import materialize, scratch_folder
from reelkin.sources.tables import read_input

# One document in seven is held out from training.
FOLDS, HELD_OUT_FOLD = 7, 2

RANK_FILE = "byte_bpe_multi_50k.tiktoken"

URL_RULES = (
    ListedRule(ALLOW, "org", "/"),
    ListedRule(BLOCK, "example.org", "/es/"),
    ListedRule(BLOCK, "example.org", "/en/1"),
    ListedRule(ALLOW, "com", "/fr/"),
    ListedRule(BLOCK, "com", "/de/"),
)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a Bloom-filter n-gram model and an exact unigram baseline, both fitted on the corpus.

    ``perplexity`` is high for unusual text. The ``held_out`` documents show how the models perform on unseen text.
    """
    held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % FOLDS == HELD_OUT_FOLD, F.lit(False)
    )
    docs = read_input(spark, data_dir, "documents")
    unigram_model = UnigramModel.fit(docs.where(~held_out))
    ngram_model = NgramModel.fit(docs.where(~held_out))
    # Include the text hash in the join key to distinguish rows with null or duplicate ids.
    keyed = docs.select(
        F.struct("doc_id", F.xxhash64("text").alias("hash")).alias("doc_id"), "text"
    )
    # Materialize so that Spark can free these shuffle files before the n-gram model writes its own.
    baseline = materialize(unigram_model.score(keyed)).withColumnRenamed(
        "score", "base_score"
    )
    scored = baseline.join(
        ngram_model.score(keyed).groupBy("doc_id").agg(F.max("score").alias("score")),
        "doc_id",
    )
    return scored.withColumn("doc_id", F.col("doc_id.doc_id")).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(unigram_model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        F.expr("pow(10, -score / n_tokens)").alias("perplexity"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact and near-duplicate documents into classes, and flag the representative to keep from each."""
    classes = find_duplicate_classes(read_input(spark, data_dir, "documents"))
    return classes.withColumn("kept", F.expr("doc_id <=> class_id"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for credentials, returning counts and a digest of the pattern matches, plus all spans."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    docs = read_input(spark, data_dir, "documents")
    return find_secrets(
        docs, SecretModel.fit(bootstrap_samples(docs)), whole_matches=True
    ).select(
        "doc_id",
        *(count_spans(kind) for kind, *_ in SECRET_PATTERNS),
        F.sha2(
            format_spans(F.filter("spans", lambda span: span["kind"] != RANDOM_KIND)),
            256,
        ).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def length_bucket_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document sequence to a batch and slot, using length buckets that minimise padding."""
    return plan_batches(count_word_tokens(read_input(spark, data_dir, "documents")))


def count_word_tokens(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``n_tokens``, counting one token per word plus an end-of-text token."""
    return docs.select(
        "doc_id", (F.size(split_words(null_to_empty("text"))) + 1).alias("n_tokens")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the length, repetition and divergence checks."""
    return evaluate_quality(read_input(spark, data_dir, "documents"))


def byte_pair_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count, with digests of its token ids and of the decoded bytes."""
    encoded = encode_documents(
        read_input(spark, data_dir, "documents"),
        BytePairCodec.load(RANK_FILE),
        round_trip=True,
    )
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page. URLs matched by ``URL_RULES`` provide the labels used to mine rules for the rest."""
    pages = read_input(spark, data_dir, "pages")
    labelled = apply_listed_rules(pages, URL_RULES).select(
        "url", (F.col("verdict") == BLOCK).alias("blocked")
    )
    return classify_urls(pages, URL_RULES, mine_rules(labelled))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives, deduplicating large payloads, then read them back with revisits resolved."""
    archive_dir = scratch_folder(spark, "archives")
    warc.write_archives(
        warc.pages_to_captures(read_input(spark, data_dir, "pages"), datetime.now(UTC)),
        archive_dir,
    )
    return warc.resolve_revisits(warc.read_archives(spark, archive_dir))
