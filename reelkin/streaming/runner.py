"""Shared streaming utilities: file sources, exactly-once micro-batches, and deduplication of redelivered rows."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelkin.sources import files
from reelkin.sources.journal import Journal
from reelkin.sources.scratch import materialize_with_metrics, scratch_scope

FILES_PER_BATCH = 1000


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame and the callback that commits each of its micro-batches to a journal.

    ``commit_batch`` receives the batch and a commit name built from the query id and batch id. Both are stable
    across restarts, so a replayed batch that was already committed is skipped. Jobs keep their state in their
    tables and use no watermark, so late rows are never dropped.
    """

    stream: DataFrame
    journal: Journal
    commit_batch: Callable[[DataFrame, str], None]

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Trigger a batch every ``interval``, e.g. ``"1 minute"``; if omitted, process available input and stop."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            commit_name = f"{batch_df.sparkSession.sparkContext.getLocalProperty('sql.streaming.queryId')}-{batch_id}"
            if not self.journal.has(commit_name):
                with scratch_scope(self.journal.spark):
                    self.commit_batch(batch_df, commit_name)

        writer = self.stream.writeStream.foreachBatch(process_batch)
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        return writer.option(
            "checkpointLocation", files.join_path(self.journal.folder, "progress")
        ).start()

    def drain(self) -> Journal:
        """Process all available input and return the journal that holds the results."""
        self.start().awaitTermination()
        return self.journal


def read_file_stream(
    spark: SparkSession,
    folder: str,
    file_format: str,
    schema: str,
    files_per_batch: int,
) -> DataFrame:
    """Stream files from a folder. Overrides ``maxFileAge``, whose default skips files a week older than the newest."""
    files.require_exists(spark, folder, "stream folder")
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
    return reader.load(files.escape_glob(folder), file_format, schema)


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream rows from Parquet files as they arrive in a folder."""
    return read_file_stream(spark, folder, "parquet", schema, files_per_batch)


def first_seen(batch_df: DataFrame, seen_df: DataFrame, key_col: str) -> DataFrame:
    """Deduplicate the batch and drop keys already in ``seen_df``. Rows that share a key must be exact duplicates.

    The lookup is filtered to the batch's key range, so Parquet statistics prune all but the most recent files.
    """
    distinct_df, key_range = materialize_with_metrics(
        batch_df.distinct(), low=F.min(key_col), high=F.max(key_col)
    )
    return distinct_df.join(
        seen_df.where(F.col(key_col).between(key_range["low"], key_range["high"])),
        key_col,
        "left_anti",
    )
