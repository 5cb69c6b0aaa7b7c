"""End-to-end tests for the batch job, its resume behaviour and the CLI."""

import json
import shutil
from dataclasses import replace

import pytest

from reelkin import cli
from reelkin.plans import batch_run
from reelkin.plans.ingest import PlatformFilesSource
from reelkin.settings import RunSettings
from reelkin.sources.workspace import Workspace
from tests import builders

SETTINGS = RunSettings(k=3, top_genres=2, top_countries=2, build_cast=True)


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    export_dir = tmp_path_factory.mktemp("exports")
    for platform in "AB":
        rows = (row[1:] for row in builders.SMALL_CATALOG if row[0] == platform)
        lines = [
            builders.HEADER,
            *(",".join(f'"{cell or ""}"' for cell in row) for row in rows),
        ]
        (export_dir / f"{platform} titles [1].csv").write_text(
            "\n".join(lines), encoding="utf-8"
        )
    return PlatformFilesSource(
        {platform: str(export_dir / f"{platform} titles [1].csv") for platform in "AB"}
    )


@pytest.fixture(scope="module")
def finished(spark, source, tmp_path_factory):
    """Run the job to completion through the CLI and return its output directory."""
    output_dir = tmp_path_factory.mktemp("finished")
    export_args = [arg for pair in source.paths.items() for arg in ("--export", *pair)]
    cli.main(
        [
            "run",
            str(output_dir),
            *export_args,
            "--k",
            "3",
            "--top-genres",
            "2",
            "--top-countries",
            "2",
            "--build-cast",
        ]
    )
    return output_dir


@pytest.fixture
def copy(finished, tmp_path):
    return shutil.copytree(finished, tmp_path / "copy {a,b}")


def load_results(spark, output_dir):
    workspace = Workspace(spark, str(output_dir))
    return sorted(workspace.load_labels("clusters_kmeans_k3").collect()), sorted(
        workspace.load_profiles().collect()
    )


def test_run_saves_all_outputs(spark, finished):
    assert (
        RunSettings(**json.loads((finished / "run_config.json").read_text()))
        == SETTINGS
    )
    labels, profiles = load_results(spark, finished)
    assert len(labels) == 7 and len(profiles) == 36
    assert Workspace(spark, str(finished)).load_bundle("X_cast").table.count() == 7


def test_cli_prints_similar_titles_and_rejects_unknown_id(finished, capsys):
    cli.main(["similar", str(finished), builders.ALPHA, "1"])
    assert builders.BETA in capsys.readouterr().out
    with pytest.raises(SystemExit):
        cli.main(["similar", str(finished), "no such id"])
    assert "unknown title_id" in capsys.readouterr().err


def test_resume_skips_completed_stages(spark, source, copy):
    assert batch_run.run(spark, source, str(copy), SETTINGS, resume=True) == []


def test_resume_rebuilds_corrupt_output_and_downstream_stages(
    spark, source, finished, copy
):
    next((copy / "clusters_kmeans_k3.parquet").glob("part-*")).write_bytes(b"")
    assert batch_run.run(spark, source, str(copy), SETTINGS, resume=True) == [
        "labels",
        "profiles",
    ]
    assert load_results(spark, copy) == load_results(spark, finished)


def test_resume_reruns_stages_when_settings_or_inputs_change(spark, source, copy):
    changed_settings = replace(SETTINGS, top_genres=3)
    assert batch_run.run(
        spark, source, str(copy), changed_settings, resume=True, until="features"
    ) == ["features"]
    single_platform_source = PlatformFilesSource({"A": source.paths["A"]})
    assert batch_run.run(
        spark,
        single_platform_source,
        str(copy),
        changed_settings,
        resume=True,
        until="catalog",
    ) == ["catalog"]


def test_full_rerun_is_idempotent(spark, source, finished, copy):
    assert batch_run.run(spark, source, str(copy), SETTINGS) == list(batch_run.STAGES)
    assert load_results(spark, copy) == load_results(spark, finished)
