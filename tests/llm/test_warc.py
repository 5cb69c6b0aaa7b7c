"""Tests for reading and writing WARC archives. All pages and archives are synthetic."""

import re
import zlib
from base64 import b32encode
from collections import Counter
from datetime import UTC, datetime
from hashlib import sha1

import pytest
from pyspark.errors import PythonException

from reelkin.llm.warc import (
    pages_to_captures,
    read_archives,
    resolve_revisits,
    restore_captures,
    write_archives,
)
from reelkin.sources.tables import create_local_df
from tests.llm.corpus import generate_text, collect_row_counts

LARGE, SMALL = "é" * 500, "é" * 499 + "e"
FAKE_WARC_HEADERS = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\x00" * 40

PAGES = [
    *((page_id, f"http://a.example/{page_id}", LARGE) for page_id in (1, 9, 5, None)),
    *((page_id, "http://a.example/small", SMALL) for page_id in (10, 11)),
    *[(12, "http://a.example/twice", FAKE_WARC_HEADERS)] * 2,
    (13, None, None),
    (14, "http://a.example/\r\nWARC-Page-ID: 666", ""),
]


def round_trip_archives(spark, output_dir, pages, **options):
    pages_df = create_local_df(
        spark,
        pages,
        "page_id long, url string, html string, payload string, digest string",
    )
    write_archives(
        pages_to_captures(pages_df, datetime(2020, 1, 2, 3, 4, 5, tzinfo=UTC)),
        str(output_dir),
        **options,
    )
    return read_archives(spark, str(output_dir))


def iter_gzip_members(data: bytes):
    while data:
        decompressor = zlib.decompressobj(wbits=31)
        yield decompressor.decompress(data)
        assert decompressor.eof
        data = decompressor.unused_data


def test_large_duplicate_payloads_become_revisits_of_max_page_id(spark, tmp_path):
    expected = Counter()
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        type_and_ref = (
            ("revisit", 9) if html == LARGE and page_id != 9 else ("response", None)
        )
        expected[page_id, len(payload), sha1(payload).hexdigest(), *type_and_ref] += 1
    assert (
        collect_row_counts(
            resolve_revisits(round_trip_archives(spark, tmp_path / "out", PAGES)).drop(
                "url"
            )
        )
        == expected
    )


def test_archives_are_split_by_size_at_record_boundaries(spark, tmp_path):
    pages = [
        (page_id, f"http://a.example/{page_id}", generate_text(page_id, page_id % 200))
        for page_id in range(600)
    ]
    restored_df = restore_captures(
        round_trip_archives(spark, tmp_path / "out", pages, archive_bytes=16_000)
    )
    assert collect_row_counts(restored_df, "page_id", "payload") == Counter(
        (page_id, html.encode()) for page_id, _, html in pages
    )
    assert (
        8000
        < max(part.stat().st_size for part in (tmp_path / "out").glob("part-*"))
        <= 16_000
    )


def test_each_record_is_a_gzip_member_in_standard_warc_format(spark, tmp_path):
    round_trip_archives(spark, tmp_path / "out", PAGES[:2])
    records = {}
    for part in (tmp_path / "out").glob("part-*"):
        for member in iter_gzip_members(part.read_bytes()):
            header, _, body = member.partition(b"\r\n\r\n")
            version, *lines = header.decode().split("\r\n")
            fields = dict(line.split(": ", 1) for line in lines)
            assert (
                version == "WARC/1.1"
                and body[int(fields["Content-Length"]) :] == b"\r\n\r\n"
            )
            assert re.fullmatch(
                r"<urn:uuid:\w{8}(-\w{4}){3}-\w{12}>", fields["WARC-Record-ID"]
            )
            assert (
                fields["WARC-Payload-Digest"]
                == f"sha1:{b32encode(sha1(LARGE.encode()).digest()).decode()}"
            )
            assert (LARGE.encode() in body) == (fields["WARC-Type"] == "response")
            records[fields["WARC-Type"]] = fields
    for revisit_suffix, response_suffix in [
        ("", "Record-ID"),
        ("-Target-URI", "Target-URI"),
        ("-Date", "Date"),
    ]:
        assert (
            records["revisit"][f"WARC-Refers-To{revisit_suffix}"]
            == records["response"][f"WARC-{response_suffix}"]
        )


def test_payloads_are_restored_and_deduplicated_across_crawls(spark, tmp_path):
    second_crawl_pages = [
        (20, "http://b.example/", LARGE),
        (21, "http://b.example/huge", "0123456789" * 1_700_000),
    ]
    crawls_df = round_trip_archives(spark, tmp_path / "first", PAGES).union(
        round_trip_archives(spark, tmp_path / "second", second_crawl_pages)
    )
    write_archives(restore_captures(crawls_df), str(tmp_path / "merged"))
    merged_df = read_archives(spark, str(tmp_path / "merged"))
    revisits_df = resolve_revisits(merged_df).where("record_type = 'revisit'")
    assert collect_row_counts(revisits_df, "page_id", "refers_to") == Counter(
        (page_id, 20) for page_id in (1, 9, 5, None)
    )
    restored_df = restore_captures(merged_df).selectExpr("page_id", "sha1(payload)")
    assert collect_row_counts(restored_df) == Counter(
        (n, sha1((html or "").encode()).hexdigest())
        for n, _, html in PAGES + second_crawl_pages
    )


def test_uncompressed_third_party_archives_with_orphan_revisit_or_truncated_record(
    spark, tmp_path
):
    warcinfo_record = (
        b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
    )
    orphan_revisit = b"WARC/1.0\r\nwarc-type: revisit\r\nWARC-Payload-Digest: sha1:A\r\ncontent-length: 0\r\n\r\n\r\n\r\n"
    (tmp_path / "other.warc").write_bytes(warcinfo_record + orphan_revisit)
    resolved_df = resolve_revisits(read_archives(spark, str(tmp_path)))
    assert list(collect_row_counts(resolved_df)) == [
        (None, None, None, "revisit", None, None)
    ]
    (tmp_path / "cut.warc").write_bytes(warcinfo_record[:-5])
    with pytest.raises(PythonException, match="damaged WARC record"):
        read_archives(spark, str(tmp_path)).count()


def test_empty_input_produces_no_records(spark, tmp_path):
    assert resolve_revisits(round_trip_archives(spark, tmp_path / "out", [])).isEmpty()
