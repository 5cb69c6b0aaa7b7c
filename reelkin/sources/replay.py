"""Backfill helpers that replay archived rows, unchanged, into a folder to simulate live producers."""

from collections.abc import Iterator
from math import ceil
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame

from reelkin.sources import files
from reelkin.sources.exports import export_file_name

REPLAY_BATCHES = 3


def write_export_files(archive_df: DataFrame, folder: str) -> int:
    """Write each archive row (file_id, platform, content) as an export file and return the file count.

    Files are written on the executors and renamed once complete, so task retries and concurrent reads are safe.
    """
    spark = archive_df.sparkSession
    files.make_folder(spark, folder)
    uri = quote(files.qualify_path(spark, folder), safe="/:@").replace(
        "s3a://", "s3://", 1
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = arrow_fs.FileSystem.from_uri(uri)
        for batch in batches:
            for file_id, platform, content in zip(*batch.columns):
                temp_path = f"{root}/.{uuid4().hex}"
                with file_system.open_output_stream(temp_path) as stream:
                    stream.write(content.as_buffer() if content.is_valid else b"")
                file_system.move(
                    temp_path,
                    f"{root}/{export_file_name(file_id.as_py(), platform.as_py())}",
                )
            yield batch.select(["file_id"])

    return (
        archive_df.select("file_id", "platform", "content")
        .mapInArrow(write_partition, "file_id bigint")
        .count()
    )


def write_replay_files(archive_df: DataFrame, folder: str, arrival_col: str) -> int:
    """Append Parquet files range-partitioned by ``arrival_col`` and return the folder's data file count."""
    spark = archive_df.sparkSession
    num_partitions = max(spark.sparkContext.defaultParallelism, REPLAY_BATCHES)
    archive_df.repartitionByRange(num_partitions, arrival_col).write.mode(
        "append"
    ).parquet(folder)
    return sum(
        not files.is_hidden(entry.name) for entry in files.list_entries(spark, folder)
    )


def files_per_batch(n_files: int, n_batches: int = REPLAY_BATCHES) -> int:
    """Return the batch size needed to process ``n_files`` files in at most ``n_batches`` micro-batches."""
    return max(ceil(n_files / n_batches), 1)
