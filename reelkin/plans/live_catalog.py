"""A persisted catalog with incremental updates, and a variant that also maintains token counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.operators.catalog import CATALOG_COLUMNS, CATALOG_SCHEMA
from reelkin.operators.tokens import token_counts
from reelkin.operators.updates import (
    IS_LISTED,
    VERSION_COLUMNS,
    VERSION_SCHEMA,
    first_deliveries,
    latest_updates,
)
from reelkin.sources.journal import Journal, Keyed, Summed
from reelkin.sources.scratch import materialize


class LiveCatalog:
    """A catalog that supports appends and upserts.

    Deleted titles are kept as tombstones so that an older update cannot restore them.
    """

    TABLES = {"catalog": Keyed(f"{CATALOG_SCHEMA}, {VERSION_SCHEMA}", "title_id")}

    def __init__(self, spark: SparkSession, folder: str):
        self.journal = Journal(spark, folder, self.TABLES)

    def create(self, catalog: DataFrame, **extra_tables: DataFrame) -> None:
        """Initialize from ``catalog``, overwriting any existing contents."""
        unversioned = catalog.withColumns(dict.fromkeys(VERSION_COLUMNS, F.lit(None)))
        self.journal.replace(**self._contents(unversioned), **extra_tables)

    def read(self) -> DataFrame:
        """Return the active titles, each with its source ``update_id`` (null for rows from the initial catalog)."""
        return self._stored().where(IS_LISTED).select(*CATALOG_COLUMNS, "update_id")

    def append(self, updates: DataFrame, commit_name: str | None = None) -> None:
        """Insert the first delivered record of each title that is not active. Never updates or deletes a title."""
        incoming = materialize(first_deliveries(updates))
        existing = self.read().join(incoming, "title_id", "left_semi")
        self.journal.commit(
            commit_name,
            **self._changes(incoming.join(existing, "title_id", "left_anti")),
        )

    def upsert(self, updates: DataFrame, commit_name: str | None = None) -> None:
        """Apply the latest update for each title, unless the same or a newer version has already been merged."""
        incoming = materialize(latest_updates(updates))
        versions = incoming.selectExpr("title_id", "(changed_at, update_id) AS offered")
        # Keep the stored rows on the left so that a small batch is broadcast and the catalog is not shuffled.
        stale_updates = (
            self._stored().where("update_id IS NOT NULL").join(versions, "title_id")
        )
        stale_updates = stale_updates.where("(changed_at, update_id) >= offered")
        self.journal.commit(
            commit_name,
            **self._changes(incoming.join(stale_updates, "title_id", "left_anti")),
        )

    def _stored(self) -> DataFrame:
        if not self.journal.exists():
            raise FileNotFoundError(
                f"no catalog has been created in {self.journal.folder}"
            )
        return self.journal.read("catalog")

    def _contents(self, catalog: DataFrame) -> dict[str, DataFrame]:
        return {"catalog": catalog}

    def _changes(self, updates: DataFrame) -> dict[str, DataFrame]:
        return {"catalog": updates}


class TokenCountingCatalog(LiveCatalog):
    """A live catalog that maintains token counts incrementally.

    Each commit adds the token counts of its active rows and subtracts those of the rows it replaces.
    """

    TABLES = LiveCatalog.TABLES | {
        "counts": Summed(
            "list_name string, token string, occurrences bigint, n_titles bigint",
            ["list_name", "token"],
        )
    }

    def token_counts(self) -> DataFrame:
        return self.journal.read("counts")

    def _contents(self, catalog: DataFrame) -> dict[str, DataFrame]:
        return {"catalog": catalog, "counts": token_counts(catalog)}

    def _changes(self, updates: DataFrame) -> dict[str, DataFrame]:
        replaced = self.read().join(updates, "title_id", "left_semi")
        decrements = token_counts(replaced).withColumns(
            {name: -F.col(name) for name in ("occurrences", "n_titles")}
        )
        return {
            "catalog": updates,
            "counts": token_counts(updates.where(IS_LISTED)).union(decrements),
        }
