"""Readers for the platforms' CSV exports.

Every reader returns *chunks*: ``file_id, platform, header, first_record, records``. A chunk holds consecutive raw
records from one file along with that file's header fields; ``first_record`` is the number of its first record. A small
file is a single chunk. A large file is read by input split, so there is no limit on file size.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from reelkin.functions import csv_text
from reelkin.operators.skew import dimension_join, salted_join
from reelkin.sources import files
from reelkin.sources.scratch import materialize
from reelkin.sources.tables import create_local_df

# Files up to this size are read whole by a single task.
WHOLE_FILE_BYTES = 32 << 20

_EXPORT_NAME_PATTERN = r"/(-?[0-9]+)_([^/]*)\.csv\z"


def export_file_name(file_id: int, platform: str) -> str:
    """Build an export file name from its delivery sequence number and percent-encoded platform."""
    return f"{file_id}_{quote(platform, safe='')}.csv"


def read_export_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read all files in a folder as chunks. File names must follow the ``export_file_name`` format."""
    files.require_exists(spark, folder, "export folder")
    empty_or_large_files = files.list_entries(
        spark, folder, sized=lambda size: not 0 < size <= WHOLE_FILE_BYTES
    )
    return _add_file_metadata(_read_chunks(spark, [folder], empty_or_large_files))


def read_export_files(
    spark: SparkSession, entries: Sequence[files.FileEntry]
) -> DataFrame:
    """Read the given files from an export folder as chunks."""
    return _add_file_metadata(
        _read_chunks(spark, [entry.path for entry in entries], entries)
    )


def read_platform_files(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Read one arbitrarily named file per platform as chunks. ``file_id`` is its 1-based position in the mapping."""
    platform_dfs = []
    for file_id, (platform, path) in enumerate(paths.items(), start=1):
        files.require_exists(spark, path, f"the export of {platform}")
        chunks_df = _read_chunks(spark, [path], files.list_entries(spark, path))
        platform_dfs.append(
            chunks_df.withColumns(
                {"file_id": F.lit(file_id).cast("bigint"), "platform": F.lit(platform)}
            )
        )
    return reduce(DataFrame.unionByName, platform_dfs).drop("path")


def texts_to_chunks(texts_df: DataFrame) -> DataFrame:
    """Convert each row's ``content``, a complete CSV document, into one chunk. Other columns are preserved."""
    lines_df = texts_df.withColumn(
        "lines", csv_text.split_records(csv_text.strip_bom("content"))
    )
    return lines_df.withColumns(
        {
            "header": csv_text.split_cells(F.get("lines", 0)),
            "first_record": F.lit(1).cast("bigint"),
            "records": F.slice("lines", 2, F.size("lines")),
        }
    ).drop("content", "lines")


def _add_file_metadata(chunks_df: DataFrame) -> DataFrame:
    invalid_name_error = F.raise_error(
        F.concat(F.lit("export is not named <file_id>_<platform>.csv: "), "path")
    )
    file_id = F.when(
        F.col("path").rlike(_EXPORT_NAME_PATTERN),
        F.regexp_extract("path", _EXPORT_NAME_PATTERN, 1),
    ).otherwise(invalid_name_error)
    platform = _percent_decode(F.regexp_extract("path", _EXPORT_NAME_PATTERN, 2))
    return chunks_df.withColumns(
        {"file_id": file_id.cast("bigint"), "platform": platform}
    ).drop("path")


def _percent_decode(text: Column | str) -> Column:
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def _read_chunks(
    spark: SparkSession, source_paths: Sequence[str], entries: Sequence[files.FileEntry]
) -> DataFrame:
    """Read chunks with a ``path`` column. ``entries`` must include every empty or large file in ``source_paths``."""
    visible_entries = [entry for entry in entries if not files.is_hidden(entry.name)]
    texts_df = (
        spark.read.format("binaryFile")
        .load([files.escape_glob(path) for path in source_paths])
        .where(f"length BETWEEN 1 AND {WHOLE_FILE_BYTES}")
        .selectExpr("path", "make_valid_utf8(CAST(content AS STRING)) AS content")
    )
    # Spark's file sources skip zero-byte files, but these must still be reported as empty.
    if empty_file_rows := [
        (entry.path, "") for entry in visible_entries if entry.size == 0
    ]:
        texts_df = texts_df.union(
            create_local_df(spark, empty_file_rows, "path string, content string")
        )
    chunks_df = texts_to_chunks(texts_df)
    if large_paths := [
        entry.path for entry in visible_entries if entry.size > WHOLE_FILE_BYTES
    ]:
        chunks_df = chunks_df.unionByName(_read_large_file_chunks(spark, large_paths))
    return chunks_df


def _read_large_file_chunks(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Return one chunk per record, reassembling multiline records, plus one header-only chunk per file."""
    sorted_lines = F.sort_array(F.collect_list(F.struct("split", "place", "line")))[
        "line"
    ]
    records_df = materialize(
        _read_lines_with_record_numbers(spark, paths)
        .groupBy("path", "record_no")
        .agg(
            F.regexp_replace(F.array_join(sorted_lines, "\n"), r"\r\z", "").alias(
                "record"
            )
        )
    )
    headers_df = records_df.where("record_no = 0").select(
        "path", csv_text.split_cells("record").alias("header")
    )
    all_files_df = create_local_df(spark, zip(paths), "path string").join(
        headers_df, "path", "left"
    )
    data_records_df = salted_join(
        records_df.where("record_no > 0"), headers_df, ["path"]
    )
    return data_records_df.selectExpr(
        "path", "header", "record_no AS first_record", "array(record) AS records"
    ).union(all_files_df.selectExpr("path", "header", "1", "array()"))


def _read_lines_with_record_numbers(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read the files line by line and assign each line its record number. The header is record 0.

    An input split may start inside a quoted field, so each split is evaluated for both initial quote states. A prefix
    scan over one summary row per split then resolves the actual state and the number of preceding records.
    """
    lines_df = spark.read.text(
        [files.escape_glob(path) for path in paths], lineSep="\n"
    ).select(
        _percent_decode("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("place"),
        F.make_valid_utf8("value").alias("line"),
        csv_text.is_blank_line("value").alias("blank"),
        csv_text.has_unpaired_quote("value").alias("unpaired"),
    )
    lines_df = _with_quote_transitions(materialize(lines_df))
    split_window = Window.partitionBy("path", "split").orderBy("place")
    lines_df = materialize(
        _accumulate_quote_state(lines_df, split_window).withColumns(
            {
                "ended_if_outside": F.expr(
                    "count_if(NOT open_if_outside AND NOT blank)"
                ).over(split_window),
                "ended_if_inside": F.expr(
                    "count_if(NOT open_if_inside AND NOT blank)"
                ).over(split_window),
                "is_last": F.lead("place").over(split_window).isNull(),
            }
        )
    )
    file_window = Window.partitionBy("path").orderBy("split")
    n_completed_records = F.expr("IF(starts_inside, ended_if_inside, ended_if_outside)")
    splits_df = (
        _accumulate_quote_state(lines_df.where("is_last"), file_window)
        .withColumn(
            "starts_inside", F.lag("open_if_outside", 1, False).over(file_window)
        )
        .select(
            "path",
            "split",
            "starts_inside",
            (F.sum(n_completed_records).over(file_window) - n_completed_records).alias(
                "ended_before"
            ),
        )
    )
    is_quote_open = F.expr("IF(starts_inside, open_if_inside, open_if_outside)")
    return (
        lines_df.join(splits_df, ["path", "split"])
        .where(is_quote_open | ~F.col("blank"))
        .withColumn(
            "record_no",
            F.col("ended_before") + n_completed_records - (~is_quote_open).cast("int"),
        )
    )


def _with_quote_transitions(lines_df: DataFrame) -> DataFrame:
    """Add flags for whether each line ends inside a quoted field, one for each possible initial quote state.

    As in the whole-file reader, a quote that is never closed is treated as a literal character, so no field stays open
    from a file's last unpaired quote onward.
    """
    position = F.struct("split", "place")
    last_unpaired_df = materialize(
        lines_df.where("unpaired")
        .groupBy("path")
        .agg(F.max(position).alias("last_unpaired"))
    )
    has_later_unpaired_quote = F.coalesce(
        position < F.col("last_unpaired"), F.lit(False)
    )
    return dimension_join(lines_df, last_unpaired_df, ["path"], "left").withColumns(
        {
            "open_if_outside": has_later_unpaired_quote
            & csv_text.ends_inside_quotes("line"),
            "open_if_inside": has_later_unpaired_quote
            & csv_text.ends_inside_quotes(F.concat(F.lit('"'), "line")),
        }
    )


def _accumulate_quote_state(transitions_df: DataFrame, window: WindowSpec) -> DataFrame:
    """Compose per-row quote state transitions into a cumulative transition over the window, up to the current row.

    Each row preserves, toggles or resets the state, so the result is the last reset value toggled once per later toggle.
    """
    parity_df = transitions_df.withColumn(
        "flipped",
        F.expr("count_if(open_if_outside > open_if_inside)").over(window) % 2 == 1,
    )
    last_reset = F.last(
        F.expr(
            "IF(open_if_outside = open_if_inside, open_if_outside <> flipped, NULL)"
        ),
        True,
    ).over(window)
    return parity_df.withColumns(
        {
            "open_if_outside": F.coalesce(last_reset, F.lit(False)) != F.col("flipped"),
            "open_if_inside": F.coalesce(last_reset, F.lit(True)) != F.col("flipped"),
        }
    ).drop("flipped")
