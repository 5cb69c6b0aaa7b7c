"""Tests for reading CSV exports. All malformed files are synthetic."""

import csv
import io
import random

import pytest

from reelkin.operators.catalog import RAW_COLUMNS
from reelkin.operators.delivery import Delivery
from reelkin.sources import exports
from reelkin.sources.tables import create_local_df
from tests.builders import HEADER, collect_as_dict, temporary_spark_conf


def write_and_parse_exports(spark, export_dir, csv_texts, platforms=None):
    for file_id, text in enumerate(csv_texts, start=1):
        (export_dir / exports.export_file_name(file_id, "Zhö+ TV")).write_bytes(
            text.encode()
        )
    platforms_df = platforms and create_local_df(
        spark, [(name, 1) for name in platforms], "platform string, source_rank int"
    )
    return Delivery.parse(
        exports.read_export_folder(spark, str(export_dir)), platforms_df
    )


def collect_cells(delivery):
    rows = delivery.listings().collect()
    return {
        (row.file_id, row.record_no): [row[name] for name in RAW_COLUMNS]
        for row in rows
    }


def random_export(seed, n):
    rng, buffer = random.Random(seed), io.StringIO()
    fragments = ["x", "é", '"', ",", "\n", "\r\n", "\n\n", " ", "\\", "\n" + "y" * 90]
    records = [
        ["".join(rng.choices(fragments, k=rng.randrange(4))) for _ in RAW_COLUMNS]
        for _ in range(n)
    ]
    csv.writer(buffer, lineterminator=["\n", "\r\n"][seed % 2]).writerows(
        [HEADER.split(","), *records]
    )
    return buffer.getvalue(), [[cell or None for cell in record] for record in records]


@pytest.fixture(params=["whole", "in splits"])
def reading(request, spark, monkeypatch):
    """Run a test with whole-file reads, then again with every file read in splits as if too large for one task."""
    if request.param == "in splits":
        monkeypatch.setattr(exports, "WHOLE_FILE_BYTES", 0)
    with temporary_spark_conf(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "173",
            "spark.sql.files.maxPartitionNum": "8",
        },
    ):
        yield


def test_cells_round_trip_through_csv_quoting(spark, tmp_path, reading):
    csv_texts, records_per_file = zip(*(random_export(seed, 60) for seed in range(4)))
    expected = {
        (file_id, record_no): record
        for file_id, records in enumerate(records_per_file, start=1)
        for record_no, record in enumerate(records, start=1)
    }
    assert (
        collect_cells(write_and_parse_exports(spark, tmp_path, csv_texts)) == expected
    )


def test_malformed_records_are_numbered_and_null_padded_or_rejected(
    spark, tmp_path, reading
):
    malformed_csv = f'\ufeff\n{HEADER},title\r\n \t\r\nNA,"null", None,12" reel\n1,2,3,4,5,6,7,8,\n" "\n\n,,,,,,last,ignored'
    delivery = write_and_parse_exports(
        spark,
        tmp_path,
        [malformed_csv, "", "\n \n", "title,Type,cast\n1,2,3\n", HEADER],
    )
    assert collect_cells(delivery) == {
        (1, 1): [None, None, " None", '12" reel', None, None, None],
        (1, 3): [" ", *[None] * 6],
        (1, 4): [*[None] * 6, "last"],
    }
    assert sorted(tuple(row) for row in delivery.rejects().collect()) == [
        ("Zhö+ TV", 1, 2, "too_many_cells", "1,2,3,4,5,6,7,8,"),
        ("Zhö+ TV", 2, None, "empty", None),
        ("Zhö+ TV", 3, None, "empty", None),
        (
            "Zhö+ TV",
            4,
            None,
            "missing_columns",
            "type, release_year, duration, listed_in, country",
        ),
    ]
    assert collect_as_dict(delivery.file_report(), "file_id", "n_records") == {
        1: 4,
        2: None,
        3: None,
        4: None,
        5: 0,
    }


def test_very_long_cell_is_parsed_alongside_malformed_file(spark, tmp_path):
    long_cell = 'a "b",\n' * 100_000
    escaped_cell = long_cell.replace('"', '""')
    delivery = write_and_parse_exports(
        spark,
        tmp_path,
        [f'{HEADER}\n"{escaped_cell}"\n', f'{HEADER}\n"never closed,x\nnext\n'],
    )
    assert collect_cells(delivery)[1, 1][0] == long_cell


def test_unterminated_quote_does_not_consume_subsequent_records(
    spark, tmp_path, reading
):
    valid_lines = "".join(f'film {number},"",2019\n' for number in range(1000))
    cells = collect_cells(
        write_and_parse_exports(
            spark,
            tmp_path,
            [f'{HEADER}\n"two\nlines",Movie\n"stray,Movie\n{valid_lines}'],
        )
    )
    expected = [
        ["two\nlines", "Movie"],
        ["stray", "Movie"],
        *([f"film {number}", None] for number in range(1000)),
    ]
    assert [cells[key][:2] for key in sorted(cells)] == expected


def test_strict_mode_reports_missing_exports_and_columns(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="Silent"):
        write_and_parse_exports(
            spark, tmp_path, [HEADER], ["Zhö+ TV", "Silent"]
        ).file_report(strict=True)
    with pytest.raises(ValueError, match=r"Zhö\+ TV lacks cast"):
        write_and_parse_exports(
            spark, tmp_path, [HEADER.removesuffix(",cast")], ["Zhö+ TV"]
        ).file_report(strict=True)


def test_missing_paths_raise_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        exports.read_export_folder(spark, str(tmp_path / "absent"))
    with pytest.raises(FileNotFoundError, match="export of A"):
        exports.read_platform_files(spark, {"A": str(tmp_path / "absent.csv")})
