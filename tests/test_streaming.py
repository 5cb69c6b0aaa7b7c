"""Test streaming jobs with restarts, late-arriving data and duplicate records."""

import os
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from reelkin.operators.catalog import build_catalog
from reelkin.operators.centres import Centres
from reelkin.operators.features import CoreEncoder
from reelkin.operators.requests import REQUESTS_SCHEMA
from reelkin.sources.tables import create_local_df
from reelkin.sources.workspace import Workspace
from reelkin.streaming.exports import build_export_ingest_job
from reelkin.streaming.requests import build_search_request_job
from reelkin.streaming.runner import StreamJob, read_parquet_stream
from tests import builders
from tests.builders import HEADER, listings, update


@pytest.fixture(scope="module")
def saved(spark, tmp_path_factory):
    workspace = Workspace(spark, str(tmp_path_factory.mktemp("saved")))
    catalog_df = workspace.save_catalog(build_catalog(listings(spark)))
    vectors = (
        workspace.save_encoded(catalog_df, CoreEncoder.fit(catalog_df))
        .vectors()
        .scaled()
    )
    labelled_df = vectors.rows.selectExpr(
        "*", "IF(array_contains(vector, 'Type_Movie'), 4, 2) AS cluster"
    )
    workspace.save_centres("types", Centres.means_of(vectors.with_rows(labelled_df)))
    return workspace


class ParquetTestSource:
    def __init__(self, spark, folder, schema):
        self.spark = spark
        self.folder = str(folder)
        self.schema = schema

    def send(self, *rows):
        create_local_df(self.spark, rows, self.schema).coalesce(1).write.mode(
            "append"
        ).parquet(self.folder)
        return read_parquet_stream(self.spark, self.folder, self.schema)


def crash_after_commit(job):
    """Fail the job after a batch is committed to the tables but before Spark checkpoints it, forcing a replay."""

    def commit_and_fail(batch_df, batch_name):
        job.commit_batch(batch_df, batch_name)
        raise RuntimeError("stopped by the test")

    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        StreamJob(job.stream, job.journal, commit_and_fail).drain()


def test_requests_are_answered_exactly_once_or_rejected(spark, tmp_path, saved):
    source = ParquetTestSource(spark, tmp_path / "in", REQUESTS_SCHEMA)
    output_dir = str(tmp_path / "out")
    valid_request = (1, None, builders.ALPHA, 1, None, None)
    crash_after_commit(
        build_search_request_job(source.send(valid_request), saved, output_dir)
    )
    invalid_requests = {
        "no_title_id": (2, None, None, 1, None, None),
        "unknown_title": (3, None, "nobody", 1, None, None),
        "unsupported_metric": (4, None, builders.ALPHA, 1, "dice", None),
        "k_below_one": (5, None, builders.ALPHA, 0, None, None),
    }
    tables = build_search_request_job(
        source.send(valid_request, *invalid_requests.values()), saved, output_dir
    ).drain()
    assert [
        (row.request_id, row.title) for row in tables.read("answers").collect()
    ] == [(1, "Beta")]
    assert [
        row.reason for row in tables.read("outcomes").orderBy("request_id").collect()
    ] == [None, *invalid_requests]


def test_earlier_export_takes_precedence_even_when_it_arrives_late(spark, tmp_path):
    input_dir = tmp_path / "in"
    output_dir = str(tmp_path / "out")
    input_dir.mkdir()
    platforms_df = create_local_df(
        spark, [("A", 1)], "platform string, source_rank int"
    )
    Path(input_dir, "5_A.csv").write_text(f"{HEADER}\nOne\nTwo\n")
    Path(input_dir, "6_A.csv").touch()
    crash_after_commit(
        build_export_ingest_job(spark, str(input_dir), platforms_df, output_dir)
    )
    new_files = {
        "2_A.csv": f"{HEADER}\nTwo",
        "7_A.csv": f"{HEADER}\nOne",
        "8_B.csv": HEADER,
        "9_A.csv": "x",
    }
    for filename, content in new_files.items():
        Path(input_dir, filename).write_text(content)
    os.utime(input_dir / "2_A.csv", (1e9, 1e9))
    tables = build_export_ingest_job(
        spark, str(input_dir), platforms_df, output_dir
    ).drain()
    assert sorted(tables.read("catalog").select("title", "file_id").collect()) == [
        ("One", 5),
        ("Two", 2),
    ]
    rejects_df = tables.read("rejects").select("file_id", "reason")
    assert sorted(rejects_df.collect()) == [
        (6, "empty"),
        (8, "unknown_platform"),
        (9, "missing_columns"),
    ]
