"""Test persisted outputs and scratch storage."""

import os
import random
from pathlib import Path

import pytest
from pyspark import TaskContext

from reelkin.operators.catalog import build_catalog
from reelkin.operators.features import CastEncoder, CoreEncoder
from reelkin.session import run_concurrently
from reelkin.sources import files
from reelkin.sources.replay import write_export_files
from reelkin.sources.scratch import (
    materialize,
    materialize_with_count,
    scratch_folder,
    scratch_scope,
)
from reelkin.sources.tables import create_local_df, read_report, write_report
from tests.builders import listings, update
from tests.compare import read_column_in_file_order

KEY_COUNT_SCHEMA = "key string, n bigint"


def test_report_round_trip_is_lossless(spark, tmp_path):
    rng = random.Random(0)
    texts = [
        None,
        "",
        " ",
        "\r",
        "\n",
        "#x",
        "001280e10677",
        "null",
        "\\N",
        '""',
        "\ufeff",
        "x" * 2_000_000,
    ]
    texts += [
        "".join(rng.choices('a,"\\\r\n \t😀', k=rng.randint(1, 5))) for _ in range(500)
    ]
    doubles = (i / 7 for i in range(len(texts)))
    df = create_local_df(
        spark, zip(texts, doubles, texts), "a string, x double, b string"
    )
    write_report(df, str(tmp_path / "report"))
    assert (
        read_report(spark, str(tmp_path / "report"), df.schema).orderBy("x").collect()
        == df.collect()
    )


@pytest.mark.parametrize("kind", [CoreEncoder, CastEncoder])
def test_feature_bundle_round_trip(spark, workspace, kind):
    catalog_df = build_catalog(listings(spark))
    encoder = kind.fit(catalog_df)
    workspace.save_encoded(catalog_df, encoder)
    loaded_bundle = workspace.load_bundle(kind.NAME)
    assert loaded_bundle.encoder == encoder
    assert sorted(loaded_bundle.table.collect()) == sorted(
        encoder.encode(catalog_df).collect()
    )
    title_ids = read_column_in_file_order(
        workspace.path(f"{kind.NAME}.parquet"), "title_id"
    )
    assert title_ids == sorted(title_ids)


def test_loading_missing_or_zero_byte_outputs_raises(workspace):
    for loader in (
        workspace.load_catalog,
        workspace.load_features,
        workspace.load_encoder,
        workspace.load_profiles,
    ):
        with pytest.raises(FileNotFoundError):
            loader()
    Path(workspace.path("catalog.parquet")).mkdir(parents=True)
    for name in (
        "catalog.parquet/part-0.parquet",
        "X_core.parquet",
        "X_core_meta.json",
    ):
        Path(workspace.path(name)).touch()
    for loader in (
        workspace.load_catalog,
        workspace.load_features,
        workspace.load_encoder,
    ):
        with pytest.raises(ValueError):
            loader()


def test_scratch_tables_use_checkpoint_dir(spark):
    scratch_dir = scratch_folder(spark, "probe")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert scratch_dir.startswith(checkpoint_dir)
    assert materialize_with_count(spark.range(5))[1] == 5
    assert (
        materialize_with_count(spark.range(5).groupBy("id").count().where("count > 1"))[
            1
        ]
        == 0
    )


def test_task_retry_does_not_duplicate_writes_or_counts(spark, tmp_path):
    def fail_on_first_attempt(batches):
        yield from batches
        if not TaskContext.get().attemptNumber():
            raise OSError("lost by the test")

    archive_df = spark.range(0, 30, 1, 3).selectExpr(
        "id AS file_id", "'A' AS platform", "string(id) AS content"
    )
    flaky_df = archive_df.mapInArrow(fail_on_first_attempt, archive_df.schema)
    materialized_df, row_count = materialize_with_count(flaky_df)
    assert (
        row_count
        == materialized_df.count()
        == write_export_files(flaky_df, str(tmp_path))
        == 30
    )
    assert {path.name: path.read_text() for path in tmp_path.glob("*.csv")} == {
        f"{n}_A.csv": str(n) for n in range(30)
    }


def test_scratch_scope_cleans_up_only_its_own_files(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        [inner_df] = run_concurrently(spark, [lambda: materialize(outer_df)])
        [path, *_] = inner_df.inputFiles()
        assert files.exists(spark, path)
    assert not files.exists(spark, path)
    assert outer_df.count() == 3
