"""Pipeline from raw documents to a training batch plan: filter, deduplicate, redact, pack.

Each stage takes a Spark session, the previous stage's output, and the input table directory. Its result is
checkpointed as Parquet under ``spark.checkpoint.dir``, so losing an executor does not recompute completed stages.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.llm.near_dedup import drop_near_duplicates
from reelkin.llm.packing import plan_batches
from reelkin.llm.quality import drop_low_quality
from reelkin.llm.queries import count_word_tokens
from reelkin.llm.secret_scan import SecretModel, bootstrap_samples, redact_secrets
from reelkin.sources.scratch import materialize, scratch_folder, scratch_scope
from reelkin.sources.tables import read_input


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive, or atypical for their language, including null and empty texts."""
    return drop_low_quality(docs)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of exact or near duplicates, including duplicate rows."""
    return drop_near_duplicates(docs)


def redact_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars``. No documents are dropped, and null text stays null."""
    return redact_secrets(docs, SecretModel.fit(bootstrap_samples(docs))).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document's sequences to batches and slots. Null or empty text counts as one end-of-document token."""
    return plan_batches(count_word_tokens(docs))


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_dedup", deduplicate_documents),
    ("secret_scan", redact_documents),
    ("packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Empty input produces an empty result."""
    docs = read_input(spark, sf_dir, "documents")
    for name, stage in STAGES:
        output_dir = scratch_folder(spark, name)
        with scratch_scope(spark):
            docs = materialize(stage(spark, docs, sf_dir), output_dir)
    return docs
