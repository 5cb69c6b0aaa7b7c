"""Validated Parquet reads and CSV reports that round-trip losslessly."""

from collections.abc import Iterable
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelkin.sources import files

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_parquet(
    spark: SparkSession,
    path: str,
    description: str,
    schema: StructType | str | None = None,
) -> DataFrame:
    """Read a table, raising ``FileNotFoundError`` if it is missing and ``ValueError`` if it has a zero-byte file.

    By default, Spark silently reads a zero-byte file as zero rows.
    """
    files.require_exists(spark, path, description)
    if not files.has_data(spark, path):
        raise ValueError(f"{description} is empty or has a file of zero bytes: {path}")
    return (spark.read if schema is None else spark.read.schema(schema)).parquet(
        files.escape_glob(path)
    )


def read_input(
    spark: SparkSession, data_dir: str, name: str, schema: str | None = None
) -> DataFrame:
    """Read the input table ``<data_dir>/<name>.parquet``."""
    return read_parquet(
        spark, input_path(data_dir, name), f"input table {name}", schema
    )


def input_path(data_dir: str, name: str) -> str:
    return files.join_path(data_dir, f"{name}.parquet")


def create_local_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows. Uses Arrow so that scans do not need Python workers."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def write_report(df: DataFrame, path: str) -> None:
    """Overwrite a CSV report, preserving row order. Nulls are written as empty fields, empty strings as ``""``."""
    df.write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)


def read_report(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a CSV report, preserving nulls, empty strings, whitespace, quotes and line breaks."""
    files.require_exists(spark, path, "report")
    # With a nullValue that matches no field, only unquoted empty fields are null and "" stays an empty string.
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, multiLine=True, nullValue=uuid4().hex
    )
    return reader.csv(files.escape_glob(path))
