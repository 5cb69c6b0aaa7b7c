"""Parameter sweeps that encode and cluster one catalog, saving each configuration's outputs in its own folder."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from reelkin.operators.features import CastEncoder, CoreEncoder
from reelkin.plans.archetypes import labels_name, save_clustering
from reelkin.session import run_concurrently
from reelkin.settings import CastSettings, ClusterSettings, CoreSettings
from reelkin.sources import files
from reelkin.sources.scratch import scratch_folder
from reelkin.sources.workspace import Workspace

logger = logging.getLogger(__name__)

# Append results to one table in batches so that query plans do not grow with the number of configurations.
CONFIGURATIONS_PER_BATCH = 32

REJECTED_CONFIGURATIONS_FILE = "refused_configurations.json"


@dataclass(frozen=True)
class Configuration:
    """One row of the sweep's parameter table. ``cast`` is ``None`` if cast features are disabled."""

    config_id: int
    core: CoreSettings
    cast: CastSettings | None
    k: int
    random_state: int
    use_cosine: bool

    @classmethod
    def from_row(cls, row: Row) -> "Configuration":
        bins = (row.year_bins, row.movie_mins_bins, row.tv_seasons_bins)
        core = CoreSettings(
            row.top_genres, row.top_countries, *bins, row.include_n_cast
        )
        cast = (
            CastSettings(row.top_actors, row.include_n_cast) if row.build_cast else None
        )
        return cls(row.config_id, core, cast, row.k, row.random_state, row.use_cosine)

    def workspace(self, parent: Workspace) -> Workspace:
        return parent.within(f"config_{self.config_id}")

    def tag(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(f"{self.config_id}L AS config_id", "*")


def read_configurations(df: DataFrame) -> list[Configuration]:
    return [Configuration.from_row(row) for row in df.toLocalIterator()]


def encode_configurations(
    workspace: Workspace, catalog: DataFrame, configs: Sequence[Configuration]
) -> DataFrame:
    """Save each configuration's feature bundles and return them as ``config_id, bundle, title_id, features``."""

    def save_bundle(
        config: Configuration, encoder: CoreEncoder | CastEncoder
    ) -> DataFrame:
        bundle = config.workspace(workspace).save_encoded(catalog, encoder)
        return config.tag(bundle.table.select(F.lit(encoder.NAME).alias("bundle"), "*"))

    cast_configs = [config for config in configs if config.cast]
    core_encoders, cast_encoders = run_concurrently(
        workspace.spark,
        [
            partial(CoreEncoder.fit_each, catalog, [config.core for config in configs]),
            partial(
                CastEncoder.fit_each, catalog, [config.cast for config in cast_configs]
            ),
        ],
    )
    jobs = [
        partial(save_bundle, *pair)
        for pair in zip([*configs, *cast_configs], [*core_encoders, *cast_encoders])
    ]
    schema = "config_id bigint, bundle string, title_id string, features array<string>"
    return _run_and_union(workspace.spark, jobs, schema)


def cluster_configurations(
    workspace: Workspace, catalog: DataFrame, configs: Sequence[Configuration]
) -> DataFrame:
    """Run k-means for each configuration and return its labels with ``inertia`` and ``silhouette``.

    Configurations whose ``k`` is below 1 or above the number of titles are reported and skipped.
    """

    def run_clustering(config: Configuration, encoder: CoreEncoder) -> DataFrame:
        config_workspace = config.workspace(workspace)
        settings = ClusterSettings(
            "kmeans", config.k, config.random_state, config.use_cosine
        )
        config_workspace.save_encoded(catalog, encoder)
        clustering = save_clustering(config_workspace, settings)
        scores = {
            "inertia": F.lit(clustering.model.inertia),
            "silhouette": F.lit(clustering.silhouette).cast("double"),
        }
        return config.tag(
            config_workspace.load_labels(labels_name(settings))
        ).withColumns(scores)

    for config in configs:
        config.workspace(workspace).save_json("run_config.json", asdict(config))
    n_titles = catalog.count()
    rejected = {
        config.config_id: config.k
        for config in configs
        if not 1 <= config.k <= n_titles
    }
    workspace.save_json(
        REJECTED_CONFIGURATIONS_FILE, {"n_titles": n_titles, "k_by_config_id": rejected}
    )
    if rejected:
        logger.warning(
            "configurations refused because k is not between 1 and %d: %s",
            n_titles,
            rejected,
        )
    valid_configs = [config for config in configs if config.config_id not in rejected]
    encoders = CoreEncoder.fit_each(catalog, [config.core for config in valid_configs])
    jobs = [partial(run_clustering, *pair) for pair in zip(valid_configs, encoders)]
    schema = "config_id bigint, title_id string, cluster int, inertia double, silhouette double"
    return _run_and_union(workspace.spark, jobs, schema)


def _run_and_union(
    spark: SparkSession, jobs: Sequence[Callable[[], DataFrame]], schema: str
) -> DataFrame:
    path = scratch_folder(spark, "sweep")
    files.make_folder(spark, path)
    for start in range(0, len(jobs), CONFIGURATIONS_PER_BATCH):
        results = run_concurrently(
            spark, jobs[start : start + CONFIGURATIONS_PER_BATCH]
        )
        reduce(DataFrame.union, results).write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(files.escape_glob(path))
