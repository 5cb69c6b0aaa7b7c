"""The command line: run the whole job on CSV exports, or look up similar titles in its outputs."""

import argparse
import logging
from collections.abc import Sequence
from dataclasses import fields

from pyspark.sql import SparkSession

from reelkin.operators.catalog import DISPLAY_COLUMNS
from reelkin.plans import batch_run
from reelkin.plans.ingest import (
    ExportFolderSource,
    ListingTableSource,
    PlatformFilesSource,
    ListingSource,
)
from reelkin.plans.similar import find_similar
from reelkin.session import start_session
from reelkin.settings import DEFAULT_NEIGHBORS, RunSettings
from reelkin.sources.tables import read_parquet
from reelkin.sources.workspace import Workspace


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("reelkin").setLevel(logging.INFO)
    try:
        options.command(start_session(options.master, dict(options.conf)), options)
    except (FileNotFoundError, KeyError, ValueError) as error:
        parser.exit(1, f"reelkin: {error.args[0]}\n")


def _run_pipeline(spark: SparkSession, options: argparse.Namespace) -> None:
    settings = RunSettings(
        **{field.name: getattr(options, field.name) for field in fields(RunSettings)}
    )
    executed_stages = batch_run.run(
        spark, _build_source(spark, options), options.folder, settings, options.resume
    )
    print(
        f"outputs are in {options.folder}; stages run: {', '.join(executed_stages) or 'none'}"
    )


def _show_similar_titles(spark: SparkSession, options: argparse.Namespace) -> None:
    workspace = Workspace(spark, options.folder)
    similar_df = find_similar(
        workspace,
        options.title_id,
        options.k,
        options.columns,
        options.metric,
        options.include_self,
    )
    similar_df.show(max(options.k, 0), truncate=False)


def _build_source(spark: SparkSession, options: argparse.Namespace) -> ListingSource:
    if options.export:
        return PlatformFilesSource(dict(options.export))
    if options.listings:
        return ListingTableSource(options.listings)
    platforms_df = (
        read_parquet(spark, options.platforms, "the table of platforms")
        if options.platforms
        else None
    )
    return ExportFolderSource(options.export_folder, platforms_df, options.strict)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="reelkin", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master URL; by default the one Spark is configured with"
    )
    parser.add_argument(
        "--conf",
        nargs=2,
        action="append",
        default=[],
        metavar=("KEY", "VALUE"),
        help="Spark setting",
    )
    subparsers = parser.add_subparsers(required=True)

    run_parser = subparsers.add_parser(
        "run", help="build the catalog, features, clusters and profiles"
    )
    run_parser.set_defaults(command=_run_pipeline)
    run_parser.add_argument("folder", help="where the outputs go")
    source_group = run_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--export",
        nargs=2,
        action="append",
        metavar=("PLATFORM", "CSV"),
        help="in source order",
    )
    source_group.add_argument(
        "--export-folder", help="a folder of files named <file_id>_<platform>.csv"
    )
    source_group.add_argument("--listings", help="a Parquet table of raw listings")
    run_parser.add_argument(
        "--platforms",
        help="with --export-folder: a Parquet table of platform and source_rank",
    )
    run_parser.add_argument(
        "--strict",
        action="store_true",
        help="with --export-folder: fail on missing files or columns",
    )
    run_parser.add_argument(
        "--resume",
        action="store_true",
        help="skip the stages whose outputs are still valid",
    )
    for field in fields(RunSettings):
        kwargs = (
            {"action": argparse.BooleanOptionalAction}
            if field.type is bool
            else {"type": field.type}
        )
        run_parser.add_argument(
            f"--{field.name.replace('_', '-')}",
            default=field.default,
            help="[%(default)s]",
            **kwargs,
        )

    similar_parser = subparsers.add_parser(
        "similar", help="show the titles most like a given one"
    )
    similar_parser.set_defaults(command=_show_similar_titles)
    similar_parser.add_argument("folder", help="the outputs of a run")
    similar_parser.add_argument("title_id")
    similar_parser.add_argument("k", type=int, nargs="?", default=DEFAULT_NEIGHBORS)
    similar_parser.add_argument("--metric", default="cosine")
    similar_parser.add_argument(
        "--columns", nargs="*", default=DISPLAY_COLUMNS, help="catalog columns to show"
    )
    similar_parser.add_argument("--include-self", action="store_true")
    return parser
