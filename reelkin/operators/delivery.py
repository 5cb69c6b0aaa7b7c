"""Parse a delivery of CSV exports once and expose its listings, rejects and per-file status."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.functions import csv_text
from reelkin.operators.catalog import RAW_COLUMN_MAPPING, RAW_COLUMNS
from reelkin.operators.skew import dimension_join
from reelkin.sources.scratch import materialize

# Sort columns that determine precedence among listings with the same title id.
SOURCE_ORDER = ("source_rank", "file_id", "record_no")

REJECTS_SCHEMA = (
    "platform string, file_id bigint, record_no bigint, reason string, detail string"
)

# Maximum number of platforms or files listed in an error message.
_MAX_NAMES_IN_ERROR = 20


@dataclass(frozen=True)
class Delivery:
    """A parsed delivery of CSV exports.

    ``scanned`` has one row per record of an accepted file, and one row with a null ``record_no`` for any other chunk.
    """

    scanned: DataFrame
    platforms: DataFrame | None

    @classmethod
    def parse(cls, chunks: DataFrame, platforms: DataFrame | None = None) -> "Delivery":
        """Parse CSV file chunks, mapping cells to columns by header name.

        If ``platforms`` (platform, source_rank) is given, files from unlisted platforms are rejected.
        """
        if platforms is None:
            ranked_df = chunks.withColumn("source_rank", F.lit(0))
        else:
            ranked_df = dimension_join(
                chunks,
                platforms.select("platform", "source_rank"),
                ["platform"],
                "left",
            )
        required_columns_sql = f"array{tuple(RAW_COLUMN_MAPPING)}"
        validated_df = ranked_df.withColumns(
            {
                "missing": F.expr(f"array_except({required_columns_sql}, header)"),
                "places": F.expr(
                    f"transform({required_columns_sql}, name -> CAST(array_position(header, name) AS INT))"
                ),
                "n_columns": F.size("header"),
            }
        ).withColumn(
            "status",
            F.expr(
                "CASE WHEN source_rank IS NULL THEN 'unknown_platform' WHEN header IS NULL THEN 'empty'"
                " WHEN size(missing) > 0 THEN 'missing_columns' ELSE 'ok' END"
            ),
        )
        records_df = validated_df.select(
            "*",
            F.posexplode_outer(F.expr("IF(status = 'ok', records, NULL)")).alias(
                "offset", "record"
            ),
        ).withColumn("cells", csv_text.split_cells("record"))
        scanned_df = records_df.select(
            "file_id",
            "platform",
            "source_rank",
            "status",
            F.expr("IF(status = 'missing_columns', missing, array()) AS missing"),
            F.expr("first_record + offset AS record_no"),
            F.expr("IF(size(cells) > n_columns, record, NULL) AS withheld"),
            *(
                csv_text.get_cell("cells", f"places[{index}]").alias(name)
                for index, name in enumerate(RAW_COLUMNS)
            ),
        )
        return cls(materialize(scanned_df), platforms)

    def listings(self) -> DataFrame:
        """Return the valid records as raw listings, including the ``SOURCE_ORDER`` columns."""
        valid_df = self.scanned.where("record_no IS NOT NULL AND withheld IS NULL")
        return valid_df.select(*SOURCE_ORDER, "platform", *RAW_COLUMNS)

    def rejects(self) -> DataFrame:
        """Return rejected files and records with a reason. ``detail`` holds the missing columns or the raw record."""
        return (
            self.scanned.where("status <> 'ok' OR withheld IS NOT NULL")
            .selectExpr(
                "platform",
                "file_id",
                "record_no",
                "IF(status = 'ok', 'too_many_cells', status) AS reason",
                "coalesce(withheld, nullif(array_join(missing, ', '), '')) AS detail",
            )
            .distinct()
        )

    def silent_platforms(self) -> DataFrame:
        """Return the expected platforms that delivered no file."""
        received_df = self.scanned.select("platform").distinct()
        expected_df = (
            received_df if self.platforms is None else self.platforms.select("platform")
        )
        return expected_df.join(received_df, "platform", "left_anti")

    def problems(self) -> DataFrame:
        """Return the rejects, plus a ``no_file`` row for each missing platform."""
        missing_platforms_df = self.silent_platforms().withColumn(
            "reason", F.lit("no_file")
        )
        return self.rejects().unionByName(
            missing_platforms_df, allowMissingColumns=True
        )

    def file_report(self, strict: bool = False) -> DataFrame:
        """Return the status and record counts of every file, plus a ``no_file`` row for each missing platform."""
        if strict:
            self.require_complete()
        file_stats_df = self.scanned.groupBy(
            "platform", "file_id", "status", "missing"
        ).agg(
            F.expr("IF(status = 'ok', count(record_no), NULL) AS n_records"),
            F.expr("IF(status = 'ok', count(withheld), NULL) AS n_withheld"),
        )
        missing_platforms_df = self.silent_platforms().selectExpr(
            "platform", "'no_file' AS status", "array() AS missing"
        )
        return file_stats_df.unionByName(missing_platforms_df, allowMissingColumns=True)

    def require_complete(self) -> None:
        """Raise ``FileNotFoundError`` for platforms without a file, and ``ValueError`` for files that lack columns."""
        if (
            missing_platforms := self.silent_platforms()
            .orderBy("platform")
            .take(_MAX_NAMES_IN_ERROR)
        ):
            raise FileNotFoundError(
                f"no export from: {', '.join(row.platform for row in missing_platforms)}"
            )
        if (
            invalid_files := self.rejects()
            .where("reason = 'missing_columns'")
            .orderBy("file_id")
            .take(_MAX_NAMES_IN_ERROR)
        ):
            raise ValueError(
                "; ".join(
                    f"file {row.file_id} of {row.platform} lacks {row.detail}"
                    for row in invalid_files
                )
            )
