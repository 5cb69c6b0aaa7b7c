"""Read and write deduplicated WARC 1.1 archives, storing a payload once and its duplicates as revisit records.

Only headers are shuffled by payload digest, and they are pre-aggregated to one per digest, so even a payload that makes
up a third of the crawl causes no skew. Each record is a separate gzip member, as in any ``.warc.gz`` file. Archives are
written with Spark's text writer, so any file system is supported and retried tasks leave no partial output; the files
are named ``part-*.txt``.
"""

import gzip
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from io import BytesIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.llm.batches import CHUNK_BYTES
from reelkin.llm.columns import null_to_empty
from reelkin.operators.ranking import first_per_key
from reelkin.operators.skew import salted_join
from reelkin.sources import files
from reelkin.sources.scratch import materialize

RESPONSE, REVISIT = "response", "revisit"

# Below this payload size, a revisit record saves too little space to justify the lookup.
MIN_REVISIT_BYTES = 1000

# Readers load a whole archive into memory, so its size is capped. Each is written as up to RUNS_PER_ARCHIVE chunks.
ARCHIVE_BYTES = 32 << 20
RUNS_PER_ARCHIVE = 8
COMPRESSION_LEVEL = 3

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTML_RESPONSE_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"

# Base32 alphabets used by Spark's conv and by RFC 4648, respectively.
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

_BLANK_LINE = b"\r\n\r\n"
_FRAME_SCHEMA = pa.schema(
    [("header", pa.string()), ("http_head", pa.binary()), ("payload", pa.binary())]
)


def pages_to_captures(pages: DataFrame, captured_at: datetime) -> DataFrame:
    """Convert ``page_id``, ``url``, ``html`` rows to ``write_archives`` captures. Null html gives an empty payload."""
    payload = null_to_empty("html").cast("binary")
    return pages.select(
        "page_id",
        "url",
        F.lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}").alias("date"),
        F.format_string(HTML_RESPONSE_HEAD, F.length(payload))
        .cast("binary")
        .alias("http_head"),
        payload.alias("payload"),
    )


def write_archives(
    captures: DataFrame,
    folder: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
) -> None:
    """Write one record per row of ``page_id``, ``url``, ``date``, ``http_head`` and ``payload`` to a new folder.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the capture with the largest id becomes the response
    and the others become revisits. Null ids rank lowest, and ties are broken by latest date, then largest URL. Rows
    with the same payload, id, date and URL are the same capture, which is written once per input row. A null id or URL
    omits that header, and line breaks in URLs are percent-encoded. Empty input produces a folder with no records. Each
    archive is at most ``archive_bytes``, unless it contains a compressed record larger than an eighth of that limit.
    """
    payload = F.coalesce("payload", F.lit(b""))
    captures = captures.select(
        "page_id", "url", "date", "http_head", payload.alias("payload")
    )
    captures = captures.withColumn("digest", F.sha1("payload"))
    captures = captures.withColumn(
        "record_id",
        _name_based_uuid(F.to_json(F.struct("page_id", "url", "date", "digest"))),
    )

    capture_key = F.struct("page_id", "date", "url", "record_id")
    large_captures = captures.where(F.length("payload") >= min_revisit_bytes)
    headers = materialize(
        large_captures.select("digest", "record_id", capture_key.alias("capture"))
    )
    originals = headers.groupBy("digest").agg(
        F.max("capture").alias("original"), F.count("*").alias("n")
    )
    revisits = salted_join(headers, originals.where("n > 1"), ["digest"]).where(
        "record_id <> original.record_id"
    )
    revisits = materialize(revisits.select("record_id", "original").distinct())

    records = captures.join(revisits, "record_id", "left").select(
        _build_record().alias("record")
    )
    chunks = records.mapInArrow(
        partial(_compress_records, archive_bytes // RUNS_PER_ARCHIVE), "run binary"
    )
    writer = chunks.select(F.col("run").cast("string")).write
    writer.options(
        lineSep="\0", compression="none", maxRecordsPerFile=RUNS_PER_ARCHIVE
    ).text(folder)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the response and revisit records from all archives in a folder, gzipped or not.

    Returns the capture columns plus ``record_type``, ``record_id``, ``refers_to_id`` and ``stated_digest``. Missing
    headers are null. Each task holds one archive in memory at a time. A corrupt or truncated archive fails the job.
    """
    archives = (
        spark.read.format("binaryFile")
        .load(files.escape_glob(folder))
        .select("content")
    )
    raw_records = archives.mapInArrow(
        _parse_archives, "header string, http_head binary, payload binary"
    )

    def get_header(name: str) -> Column:
        return F.get(
            F.regexp_extract_all("header", F.lit(rf"(?i)\n{name}: ?([^\r\n]*)")), 0
        )

    return raw_records.select(
        get_header("WARC-Page-ID").try_cast("long").alias("page_id"),
        get_header("WARC-Target-URI").alias("url"),
        get_header("WARC-Date").alias("date"),
        "http_head",
        "payload",
        get_header("WARC-Type").alias("record_type"),
        get_header("WARC-Record-ID").alias("record_id"),
        get_header("WARC-Refers-To").alias("refers_to_id"),
        get_header("WARC-Payload-Digest").alias("stated_digest"),
    ).where(F.col("record_type").isin(RESPONSE, REVISIT))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Resolve each revisit record to its original response, without shuffling payloads.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to`` and ``url`` for every
    record. Size and SHA-1 are computed from the stored payload. A revisit takes them, along with ``refers_to``, from
    the response with the same digest and the largest id; they are null if there is no such response.
    """
    payload_info = F.struct(
        "page_id",
        F.length("payload").cast("long").alias("bytes"),
        F.sha1("payload").alias("digest"),
    )
    headers = materialize(
        records.select(
            "page_id",
            "url",
            "record_type",
            "stated_digest",
            payload_info.alias("stored"),
        )
    )
    responses, revisits = (
        headers.where(F.col("record_type") == record_type)
        for record_type in (RESPONSE, REVISIT)
    )
    originals = responses.groupBy("stated_digest").agg(F.max("stored").alias("stored"))
    return responses.unionByName(
        salted_join(revisits.drop("stored"), originals, ["stated_digest"], "left")
    ).select(
        "page_id",
        F.col("stored.bytes").alias("payload_bytes"),
        F.col("stored.digest").alias("payload_digest"),
        "record_type",
        F.when(F.col("record_type") == REVISIT, F.col("stored.page_id")).alias(
            "refers_to"
        ),
        "url",
    )


def restore_captures(records: DataFrame) -> DataFrame:
    """Convert records back to captures with full payloads. A revisit with no matching response gets a null payload.

    Pass the captures of several crawls to ``write_archives`` to deduplicate across all of them.
    """
    records = materialize(records)
    responses, revisits = (
        records.where(F.col("record_type") == record_type)
        for record_type in (RESPONSE, REVISIT)
    )
    referenced_responses = responses.join(
        revisits.select("stated_digest").distinct(), "stated_digest", "left_semi"
    )
    originals = first_per_key(
        referenced_responses, ["stated_digest"], ["record_id"]
    ).select("stated_digest", "payload")
    restored = salted_join(
        revisits.drop("payload"), originals, ["stated_digest"], "left"
    )
    return responses.unionByName(restored).select(
        "page_id", "url", "date", "http_head", "payload"
    )


def _build_record() -> Column:
    """Serialize a record with new WARC headers. A revisit keeps its own HTTP headers and omits the payload."""
    is_revisit = F.col("original").isNotNull()
    block = F.concat(
        F.coalesce("http_head", F.lit(_BLANK_LINE)),
        F.when(is_revisit, b"").otherwise(F.col("payload")),
    )
    fields = {
        "WARC-Type": F.when(is_revisit, REVISIT).otherwise(RESPONSE),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": _escape_newlines("date"),
        "WARC-Target-URI": _escape_newlines("url"),
        "WARC-Page-ID": F.col("page_id").cast("string"),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": F.col("original.record_id"),
        "WARC-Refers-To-Target-URI": _escape_newlines("original.url"),
        "WARC-Refers-To-Date": _escape_newlines("original.date"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), _base32(F.col("digest"))),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.length(block).cast("string"),
    }
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in fields.items()]
    header = F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines).cast("binary")
    return F.concat(header, F.lit(_BLANK_LINE), block, F.lit(_BLANK_LINE))


def _escape_newlines(column_name: str) -> Column:
    return F.replace(
        F.replace(column_name, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")
    )


def _name_based_uuid(name: Column) -> Column:
    """Return a deterministic name-based UUID, so that a retried task writes the same record."""
    return F.regexp_replace(
        F.sha1(name),
        "(.{8})(.{4}).(.{3}).(.{3})(.{12}).*",
        "<urn:uuid:$1-$2-5$3-8$4-$5>",
    )


def _base32(sha1: Column) -> Column:
    groups = [
        F.lpad(F.conv(F.substring(sha1, start, 10), 16, 32), 8, "0")
        for start in range(1, 40, 10)
    ]
    return F.translate(F.concat(*groups), _CONV_DIGITS, _BASE32_DIGITS)


def _compress_records(
    max_chunk_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Gzip each record and yield the members in chunks, each without its trailing zero byte.

    The text writer restores that byte as its line separator. It is the most significant byte of the record's
    uncompressed size, so it is nonzero for records of 16 MiB or more; an empty gzip member is appended in that case.
    """
    buffer = bytearray()
    for record in (record for batch in batches for record in batch["record"]):
        member = gzip.compress(record.as_py(), COMPRESSION_LEVEL, mtime=0)
        if member[-1]:
            member += gzip.compress(b"", mtime=0)
        if buffer and len(buffer) + len(member) > max_chunk_bytes:
            yield pa.record_batch({"run": [bytes(buffer[:-1])]})
            buffer.clear()
        buffer += member
    if buffer:
        yield pa.record_batch({"run": [bytes(buffer[:-1])]})


def _parse_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for batch in batches:
        for content in batch["content"]:
            for header, block in _iter_records(content.as_py()):
                http_head, blank_line, payload = block.partition(_BLANK_LINE)
                rows.append(
                    {
                        "header": header,
                        "http_head": http_head + blank_line,
                        "payload": payload,
                    }
                )
                buffered_bytes += len(header) + len(block)
                if buffered_bytes >= CHUNK_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _FRAME_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _FRAME_SCHEMA)


def _iter_records(archive: bytes) -> Iterator[tuple[str, bytes]]:
    """Yield each record's header and block. Blocks are read by Content-Length, so they may contain arbitrary bytes."""
    stream = (
        gzip.open(BytesIO(archive))
        if archive.startswith(b"\x1f\x8b")
        else BytesIO(archive)
    )
    for version in filter(bytes.strip, stream):
        lines, length = [version], None
        while (line := stream.readline()).strip():
            lines.append(line)
            if line[:15].lower() == b"content-length:":
                length = int(line[15:])
        if (
            not version.startswith(b"WARC/")
            or length is None
            or len(block := stream.read(length)) != length
        ):
            raise ValueError(f"damaged WARC record: {b''.join(lines)[:200]!r}")
        yield b"".join(lines).decode(errors="replace"), block
