"""Storage for a run's outputs, shared between pipeline stages and with downstream jobs."""

from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from reelkin.operators.catalog import CATALOG_SCHEMA
from reelkin.operators.centres import Centres
from reelkin.operators.features import (
    ENCODERS,
    FEATURES_SCHEMA,
    CoreEncoder,
    Encoder,
    FeatureBundle,
)
from reelkin.operators.labels import LABELS_SCHEMA
from reelkin.sources import files
from reelkin.sources.scratch import scratch_folder
from reelkin.sources.tables import read_parquet, read_report, write_report

CATALOG_TABLE = "catalog"
PROFILES_FILE = "cluster_summary.csv"
EXAMPLES_FILE = "cluster_examples.csv"

_PROFILES_SCHEMA = "cluster int, rank int, feature string, mean double"
_EXAMPLES_SCHEMA = "title_id string, title string, platform string, type string, release_year bigint, cluster int"


def table_file(name: str) -> str:
    return f"{name}.parquet"


def metadata_file(name: str) -> str:
    return f"{name}_meta.json"


def centres_file(name: str) -> str:
    return f"{name}_centres.json"


@dataclass(frozen=True)
class Workspace:
    """A folder of named outputs. Saving overwrites the output of that name and returns it reloaded from storage.

    Loading raises ``FileNotFoundError`` for a missing output and ``ValueError`` for a zero-byte one.
    """

    spark: SparkSession
    folder: str

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Workspace":
        """Create a workspace in the shared scratch directory, valid until the application ends."""
        return cls(spark, scratch_folder(spark, "workspace"))

    def path(self, name: str) -> str:
        return files.join_path(self.folder, name)

    def within(self, name: str) -> "Workspace":
        """Return a separate workspace in a subfolder."""
        return Workspace(self.spark, self.path(name))

    def save_table(self, name: str, df: DataFrame) -> DataFrame:
        """Write the DataFrame as Parquet, preserving row order."""
        df.write.mode("overwrite").parquet(self.path(table_file(name)))
        return read_parquet(
            self.spark, self.path(table_file(name)), f"table {name}", df.schema
        )

    def load_table(self, name: str, schema: str | None = None) -> DataFrame:
        return read_parquet(
            self.spark, self.path(table_file(name)), f"table {name}", schema
        )

    def save_json(self, file_name: str, value: Any) -> None:
        files.write_json(self.spark, self.path(file_name), value)

    def load_json(self, file_name: str) -> Any:
        return files.read_json(self.spark, self.path(file_name), file_name)

    def save_catalog(self, catalog_df: DataFrame) -> DataFrame:
        return self.save_table(CATALOG_TABLE, catalog_df)

    def load_catalog(self) -> DataFrame:
        return self.load_table(CATALOG_TABLE, CATALOG_SCHEMA)

    def save_features(
        self, features_df: DataFrame, name: str = CoreEncoder.NAME
    ) -> DataFrame:
        return self.save_table(name, features_df.select("title_id", "features"))

    def load_features(self, name: str = CoreEncoder.NAME) -> DataFrame:
        return self.load_table(name, FEATURES_SCHEMA)

    def save_encoder(self, encoder: Encoder, name: str | None = None) -> Encoder:
        name = name or encoder.NAME
        metadata = {
            "encoder": encoder.NAME,
            **encoder.metadata(),
            "feature_names": encoder.feature_names,
        }
        self.save_json(metadata_file(name), metadata)
        return self.load_encoder(name)

    def load_encoder(self, name: str = CoreEncoder.NAME) -> Encoder:
        metadata = self.load_json(metadata_file(name))
        return ENCODERS[metadata["encoder"]].from_metadata(metadata)

    def save_bundle(
        self, bundle: FeatureBundle, name: str | None = None
    ) -> FeatureBundle:
        name = name or bundle.encoder.NAME
        return FeatureBundle(
            self.save_features(bundle.table, name),
            self.save_encoder(bundle.encoder, name),
        )

    def save_encoded(self, catalog_df: DataFrame, encoder: Encoder) -> FeatureBundle:
        """Encode the catalog and save the bundle sorted by title id, so lookups by id benefit from data skipping.

        A global sort evaluates its input twice, so it is applied before encoding.
        """
        return self.save_bundle(
            FeatureBundle(encoder.encode(catalog_df.orderBy("title_id")), encoder)
        )

    def load_bundle(self, name: str = CoreEncoder.NAME) -> FeatureBundle:
        return FeatureBundle(self.load_features(name), self.load_encoder(name))

    def save_labels(self, name: str, labels_df: DataFrame) -> DataFrame:
        return self.save_table(name, labels_df.select("title_id", "cluster"))

    def load_labels(self, name: str) -> DataFrame:
        return self.load_table(name, LABELS_SCHEMA)

    def save_centres(self, name: str, centres: Centres) -> Centres:
        self.save_json(centres_file(name), centres.to_document())
        return self.load_centres(name)

    def load_centres(self, name: str) -> Centres:
        return Centres.from_document(self.load_json(centres_file(name)))

    def save_profiles(self, profiles_df: DataFrame) -> DataFrame:
        write_report(profiles_df.orderBy("cluster", "rank"), self.path(PROFILES_FILE))
        return read_report(self.spark, self.path(PROFILES_FILE), profiles_df.schema)

    def load_profiles(self) -> DataFrame:
        return read_report(self.spark, self.path(PROFILES_FILE), _PROFILES_SCHEMA)

    def save_examples(self, examples_df: DataFrame) -> DataFrame:
        write_report(examples_df.orderBy("title_id"), self.path(EXAMPLES_FILE))
        return self.load_examples()

    def load_examples(self) -> DataFrame:
        return read_report(self.spark, self.path(EXAMPLES_FILE), _EXAMPLES_SCHEMA)
