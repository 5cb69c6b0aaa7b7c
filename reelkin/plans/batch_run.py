"""Resumable end-to-end batch pipeline that builds the catalog, features, labels and profiles from listings."""

import hashlib
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from reelkin.operators.catalog import get_id_width
from reelkin.operators.features import CastEncoder, CoreEncoder, Encoder, FeatureBundle
from reelkin.plans.archetypes import labels_name, save_clustering, save_profiles
from reelkin.plans.ingest import ListingSource
from reelkin.session import run_concurrently
from reelkin.settings import CastSettings, CoreSettings, RunSettings
from reelkin.sources import files
from reelkin.sources.scratch import scratch_scope
from reelkin.sources.workspace import (
    CATALOG_TABLE,
    PROFILES_FILE,
    Workspace,
    centres_file,
    metadata_file,
    table_file,
)

logger = logging.getLogger(__name__)

RUN_CONFIG_FILE = "run_config.json"
STAGES = ("catalog", "features", "labels", "profiles")


@dataclass(frozen=True)
class Stage:
    """A pipeline stage: its dependencies other than upstream stages, its outputs, and the callable that runs it."""

    name: str
    parameters: Any
    outputs: Sequence[str]
    work: Callable[[], Any]


def run(
    spark: SparkSession,
    source: ListingSource,
    output_folder: str,
    settings: RunSettings | None = None,
    resume: bool = False,
    until: str = STAGES[-1],
) -> list[str]:
    """Run the stages through ``until``, overwriting existing outputs, and return the names of those executed.

    Each completed stage saves a fingerprint of its parameters, the upstream fingerprint, and its output file names
    and sizes. With ``resume``, a stage is skipped if its fingerprint still matches, so a missing, truncated,
    partially written or stale output is rebuilt, along with all downstream stages.
    """
    settings = settings or RunSettings()
    workspace = Workspace(spark, output_folder)
    workspace.save_json(RUN_CONFIG_FILE, asdict(settings))
    executed, upstream_fingerprint = [], ""
    for stage in _build_stages(workspace, source, settings)[: STAGES.index(until) + 1]:
        file = f"receipts/{stage.name}.json"
        if resume and _load_stage_fingerprint(
            workspace, file
        ) == _compute_stage_fingerprint(workspace, stage, upstream_fingerprint):
            logger.info("stage %s is already done", stage.name)
        else:
            workspace.save_json(file, None)
            with scratch_scope(spark):
                stage.work()
            workspace.save_json(
                file, _compute_stage_fingerprint(workspace, stage, upstream_fingerprint)
            )
            executed.append(stage.name)
        upstream_fingerprint = workspace.load_json(file)
    return executed


def save_bundles(
    workspace: Workspace,
    catalog: DataFrame,
    encoders: Mapping[type[Encoder], CoreSettings | CastSettings | None],
) -> list[FeatureBundle]:
    """Fit each encoder on a saved catalog, using its settings or the defaults, and save its feature bundle."""

    def fit_and_save(encoder_cls: type[Encoder]) -> FeatureBundle:
        return workspace.save_encoded(
            catalog, encoder_cls.fit(catalog, encoders[encoder_cls])
        )

    return run_concurrently(
        workspace.spark,
        [partial(fit_and_save, encoder_cls) for encoder_cls in encoders],
    )


def _build_stages(
    workspace: Workspace, source: ListingSource, settings: RunSettings
) -> list[Stage]:
    encoders = {CoreEncoder: settings.core} | (
        {CastEncoder: settings.cast} if settings.build_cast else {}
    )
    labels_table = labels_name(settings.clustering)
    return [
        Stage(
            "catalog",
            [source.state(workspace.spark), get_id_width(workspace.spark)],
            [table_file(CATALOG_TABLE)],
            lambda: source.ingest(workspace),
        ),
        Stage(
            "features",
            [asdict(encoder_settings) for encoder_settings in encoders.values()],
            [
                path_fn(encoder_cls.NAME)
                for encoder_cls in encoders
                for path_fn in (table_file, metadata_file)
            ],
            lambda: save_bundles(workspace, workspace.load_catalog(), encoders),
        ),
        Stage(
            "labels",
            asdict(settings.clustering),
            [
                path_fn(labels_table)
                for path_fn in (table_file, centres_file, metadata_file)
            ],
            lambda: save_clustering(workspace, settings.clustering),
        ),
        Stage(
            "profiles",
            None,
            [PROFILES_FILE],
            lambda: save_profiles(workspace, labels_table),
        ),
    ]


def _compute_stage_fingerprint(
    workspace: Workspace, stage: Stage, upstream_fingerprint: str
) -> str:
    output_files = {
        output: [
            (entry.name, entry.size)
            for entry in files.list_entries(workspace.spark, workspace.path(output))
        ]
        for output in stage.outputs
    }
    return hashlib.sha256(
        json.dumps([stage.parameters, upstream_fingerprint, output_files]).encode()
    ).hexdigest()


def _load_stage_fingerprint(workspace: Workspace, file: str) -> str | None:
    try:
        return workspace.load_json(file)
    except (FileNotFoundError, ValueError):
        return None
