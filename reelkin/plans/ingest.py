"""Ingest listings from tables or CSV exports into a saved catalog, and report data quality problems."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.operators.audit import count_fractional_years
from reelkin.operators.catalog import (
    build_catalog,
    deduplicate_listings,
    union_sources,
    with_parsed_details,
)
from reelkin.operators.delivery import SOURCE_ORDER, Delivery
from reelkin.operators.ranking import add_row_numbers
from reelkin.session import run_concurrently
from reelkin.sources import files
from reelkin.sources.exports import read_export_folder, read_platform_files
from reelkin.sources.tables import read_parquet
from reelkin.sources.workspace import Workspace

logger = logging.getLogger(__name__)

DELIVERY_PROBLEMS = "delivery_problems"
CATALOG_REPORT_FILE = "catalog_report.json"


def build_and_save_catalog(
    workspace: Workspace, listings: DataFrame, order: Sequence[str] = ("row_id",)
) -> DataFrame:
    """Build the catalog and save it ordered by title id."""
    save = partial(
        workspace.save_catalog, build_catalog(listings, order, sort_by=["title_id"])
    )
    return run_concurrently(
        workspace.spark, [save, partial(_warn_on_fractional_years, workspace, listings)]
    )[0]


def save_catalog_in_source_order(workspace: Workspace, delivery: Delivery) -> DataFrame:
    """Build the catalog from a delivery and save it in source order, with the row number as ``position``."""

    def save() -> DataFrame:
        numbered = add_row_numbers(
            deduplicate_listings(delivery.listings(), SOURCE_ORDER), SOURCE_ORDER
        )
        return workspace.save_catalog(
            with_parsed_details(numbered.orderBy("position"), ["position"])
        )

    return run_concurrently(
        workspace.spark, [save, partial(report_delivery_problems, workspace, delivery)]
    )[0]


def report_delivery_problems(workspace: Workspace, delivery: Delivery) -> DataFrame:
    """Save a report of missing platforms, rejected files and quarantined records, and log the count per reason."""
    problems = workspace.save_table(DELIVERY_PROBLEMS, delivery.problems())
    if counts := dict(problems.groupBy("reason").count().collect()):
        logger.warning(
            "the delivery has problems, listed in %s of %s: %s",
            DELIVERY_PROBLEMS,
            workspace.folder,
            counts,
        )
    return problems


class ListingSource(Protocol):
    """Source of raw listings for a pipeline run."""

    def state(self, spark: SparkSession) -> Any:
        """Return a value that changes whenever the input changes."""

    def ingest(self, workspace: Workspace) -> None:
        """Build the catalog and save it ordered by title id."""


@dataclass(frozen=True)
class ListingTableSource:
    """A Parquet table of raw listings whose order is defined by ``row_id``."""

    path: str

    def state(self, spark: SparkSession) -> Any:
        return files.list_entries(spark, self.path), sorted(
            self._read(spark).inputFiles()
        )

    def ingest(self, workspace: Workspace) -> None:
        build_and_save_catalog(workspace, self._read(workspace.spark))

    def _read(self, spark: SparkSession) -> DataFrame:
        return read_parquet(spark, self.path, "the table of listings")


@dataclass(frozen=True)
class PlatformTablesSource:
    """One Parquet table of raw listings per platform, in source order. Each table has its own ``row_id`` sequence."""

    paths: Mapping[str, str]

    def state(self, spark: SparkSession) -> Any:
        return [
            (platform, files.list_entries(spark, path))
            for platform, path in self.paths.items()
        ]

    def ingest(self, workspace: Workspace) -> None:
        tables = {
            name: read_parquet(workspace.spark, path, f"table {name}")
            for name, path in self.paths.items()
        }
        build_and_save_catalog(
            workspace, union_sources(tables), ("source_rank", "row_id")
        )


@dataclass(frozen=True)
class ExportFolderSource:
    """A folder of CSV exports and the expected ``platforms``. Strict mode fails on missing files or columns."""

    folder: str
    platforms: DataFrame | None = None
    strict: bool = False

    def state(self, spark: SparkSession) -> Any:
        checksum = (
            self.platforms
            and self.platforms.agg(
                F.bit_xor(F.xxhash64("platform", "source_rank"))
            ).first()[0]
        )
        return files.list_entries(spark, self.folder), checksum, self.strict

    def ingest(self, workspace: Workspace) -> None:
        delivery = Delivery.parse(
            read_export_folder(workspace.spark, self.folder), self.platforms
        )
        _ingest_delivery(workspace, delivery, self.strict)


@dataclass(frozen=True)
class PlatformFilesSource:
    """One CSV export per platform, in source order. Every file must exist and have the required columns."""

    paths: Mapping[str, str]

    def state(self, spark: SparkSession) -> Any:
        return [
            (platform, files.list_entries(spark, path))
            for platform, path in self.paths.items()
        ]

    def ingest(self, workspace: Workspace) -> None:
        _ingest_delivery(
            workspace,
            Delivery.parse(read_platform_files(workspace.spark, self.paths)),
            strict=True,
        )


def _ingest_delivery(workspace: Workspace, delivery: Delivery, strict: bool) -> None:
    if strict:
        delivery.require_complete()
    save = partial(build_and_save_catalog, workspace, delivery.listings(), SOURCE_ORDER)
    run_concurrently(
        workspace.spark, [save, partial(report_delivery_problems, workspace, delivery)]
    )


def _warn_on_fractional_years(workspace: Workspace, listings: DataFrame) -> None:
    count = count_fractional_years(listings)
    workspace.save_json(CATALOG_REPORT_FILE, {"years_with_a_fraction": count})
    if count:
        logger.warning(
            "%d release years have a fraction and are null in the catalog", count
        )
