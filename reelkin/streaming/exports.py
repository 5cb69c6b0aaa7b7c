"""Streaming ingestion of CSV exports from a folder into the catalog."""

from time import monotonic

from pyspark.sql import DataFrame, SparkSession

from reelkin.operators.catalog import (
    CATALOG_SCHEMA,
    deduplicate_listings,
    with_parsed_details,
)
from reelkin.operators.delivery import REJECTS_SCHEMA, SOURCE_ORDER, Delivery
from reelkin.sources import files
from reelkin.sources.exports import read_export_files
from reelkin.sources.journal import Journal, Keyed
from reelkin.streaming.runner import FILES_PER_BATCH, StreamJob, read_file_stream

TABLES = {
    "catalog": Keyed(
        f"{CATALOG_SCHEMA}, source_rank int, file_id bigint, record_no bigint",
        "title_id",
    ),
    "rejects": Keyed(REJECTS_SCHEMA, "file_id"),
}

# The file source skips zero-byte files, so scan for them in the first batch of a run and then at this interval.
EMPTY_FILE_SCAN_INTERVAL_SECONDS = 3600

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def build_export_ingest_job(
    spark: SparkSession,
    folder: str,
    platforms_df: DataFrame,
    output_folder: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamJob:
    """Build a job that upserts new exports into the ``catalog`` table and quarantines invalid input in ``rejects``.

    Each title keeps its first record in source order regardless of arrival time, so a late file can replace a row.
    """
    journal = Journal(spark, output_folder, TABLES)
    file_stream = read_file_stream(
        spark, folder, "binaryFile", _FILE_SCHEMA, files_per_batch
    ).select("path", "length")

    next_scan_times: dict[str, float] = {}

    def poll_empty_files() -> list[files.FileEntry]:
        run_id = spark.sparkContext.getLocalProperty("spark.jobGroup.id")
        if monotonic() < next_scan_times.get(run_id, 0):
            return []
        next_scan_times[run_id] = monotonic() + EMPTY_FILE_SCAN_INTERVAL_SECONDS
        return files.list_entries(spark, folder, sized=lambda size: size == 0)

    def upsert_batch(batch_df: DataFrame, commit_name: str) -> None:
        # Safe to collect: the batch holds only file metadata, at most files_per_batch rows.
        new_files = [
            files.FileEntry(path, length, 0) for path, length in batch_df.collect()
        ]
        delivery = Delivery.parse(
            read_export_files(spark, new_files + poll_empty_files()), platforms_df
        )
        incoming_df = deduplicate_listings(delivery.listings(), SOURCE_ORDER)
        sort_key = f"({', '.join(SOURCE_ORDER)})"
        incoming_keys_df = incoming_df.selectExpr("title_id", f"{sort_key} AS offered")
        unchanged_df = (
            journal.read("catalog")
            .join(incoming_keys_df, "title_id")
            .where(f"{sort_key} <= offered")
        )
        upserts_df = with_parsed_details(
            incoming_df.join(unchanged_df.select("title_id"), "title_id", "left_anti"),
            SOURCE_ORDER,
        )
        journal.commit(commit_name, catalog=upserts_df, rejects=delivery.rejects())

    return StreamJob(file_stream, journal, upsert_batch)
