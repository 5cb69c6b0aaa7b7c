"""Incrementally update the catalog, features, labels and profiles of a completed run, without refitting."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.functions.spaces import FlagSpace
from reelkin.functions.subsets import positions_to_flags, flags_to_positions
from reelkin.operators import cluster_reports
from reelkin.operators.features import FEATURES_SCHEMA
from reelkin.operators.labels import attach_labels
from reelkin.operators.skew import possible_matches
from reelkin.operators.updates import IS_LISTED
from reelkin.plans.live_catalog import LiveCatalog
from reelkin.sources.journal import Keyed
from reelkin.sources.scratch import materialize
from reelkin.sources.tables import create_local_df
from reelkin.sources.workspace import Workspace

_CENTRES_NAME = "fixed"


class ClusteredCatalog(LiveCatalog):
    """A live catalog that also maintains features, cluster labels and profiles.

    The catalog, features and labels are updated in a single commit. Profiles are written to a new folder and then
    published by committing a pointer to it.
    """

    TABLES = LiveCatalog.TABLES | {
        "features": Keyed(FEATURES_SCHEMA, "title_id"),
        "labels": Keyed(
            "title_id string, old_cluster int, cluster int, assigned boolean",
            "title_id",
        ),
        "reports": Keyed("report string, folder string", "report"),
    }

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.workspace = Workspace(spark, folder)

    def adopt(self, run: Workspace, labels: str) -> None:
        """Initialize from a run's outputs, using the labels and centres saved under the name ``labels``.

        Unlabelled titles are assigned to the nearest centre.
        """
        bundle = run.load_bundle()
        self.workspace.save_encoder(bundle.encoder)
        self.workspace.save_centres(_CENTRES_NAME, run.load_centres(labels))
        titles = self._labelled(
            bundle.table, run.load_labels(labels)
        ).withColumnRenamed("cluster", "old_cluster")
        labelled = titles.where("old_cluster IS NOT NULL").selectExpr(
            "*", "old_cluster AS cluster", "false AS assigned"
        )
        assigned = self._assign(titles.where("old_cluster IS NULL"))
        self.create(
            run.load_catalog(),
            features=bundle.table,
            labels=labelled.unionByName(assigned),
        )
        self._publish_profiles()

    def refresh(self, updates: DataFrame, name: str | None = None) -> None:
        """Upsert the updates and rebuild the profiles. A title keeps its cluster unless its features change."""
        self.upsert(updates, name)
        self._require_same_titles()
        self._publish_profiles()

    def features(self) -> DataFrame:
        return self.journal.read("features").where("features IS NOT NULL")

    def labels(self) -> DataFrame:
        """Return each title's ``cluster`` and its ``old_cluster`` from the original run.

        ``assigned`` is true if the cluster came from nearest-centre assignment.
        """
        return self.journal.read("labels").where("assigned IS NOT NULL")

    def profiles(self) -> DataFrame:
        return self.workspace.within(
            self.journal.read("reports").first().folder
        ).load_profiles()

    def _changes(self, updates: DataFrame) -> dict[str, DataFrame]:
        features = F.when(F.expr(IS_LISTED), self.workspace.load_encoder().features())
        old_features = possible_matches(
            self.features(), updates, "title_id"
        ).withColumnRenamed("features", "before")
        joined = updates.select("title_id", features.alias("features")).join(
            old_features, "title_id", "left"
        )
        old_clusters = possible_matches(
            self.journal.read("labels"), updates, "title_id"
        ).select("title_id", "old_cluster")
        changed = materialize(
            joined.where("NOT features <=> before").join(
                old_clusters, "title_id", "left"
            )
        )
        active = changed.where("features IS NOT NULL")
        deleted = changed.where("features IS NULL")
        labels = self._assign(active).unionByName(deleted, allowMissingColumns=True)
        return {"catalog": updates, "features": changed, "labels": labels}

    def _labelled(
        self,
        titles: DataFrame,
        labels: DataFrame,
        how: str = "left",
        resolved: bool = False,
    ) -> DataFrame:
        """Join labels to titles with ``attach_labels``, encoding the features as positions during the join."""
        space = FlagSpace(tuple(self.workspace.load_encoder().feature_names))
        joined = attach_labels(
            titles.withColumn("features", flags_to_positions("features", space)),
            labels,
            how,
            resolved,
        )
        return joined.withColumn("features", positions_to_flags("features", space))

    def _assign(self, titles: DataFrame) -> DataFrame:
        nearest = self.workspace.load_centres(_CENTRES_NAME).assign(titles, "features")
        return nearest.drop("distance").withColumn("assigned", F.lit(True))

    def _require_same_titles(self) -> None:
        catalog, features, labels = (
            df.select("title_id")
            for df in (self.read(), self.features(), self.labels())
        )
        if (
            mismatch := catalog.union(features)
            .union(labels)
            .groupBy("title_id")
            .count()
            .where("count <> 3")
            .first()
        ):
            raise ValueError(
                f"catalog, features and labels disagree on titles such as {mismatch.title_id}"
            )

    def _publish_profiles(self) -> None:
        labelled = self._labelled(
            self.features(),
            self.labels().where("cluster IS NOT NULL"),
            "inner",
            resolved=True,
        )
        profiles = cluster_reports.profiles(
            labelled, self.workspace.load_encoder().feature_names
        )
        folder = f"reports/{uuid4().hex}"
        self.workspace.within(folder).save_profiles(profiles)
        pointer = create_local_df(
            self.workspace.spark, [("profiles", folder)], self.TABLES["reports"].schema
        )
        self.journal.commit(reports=pointer)
