"""Intermediate tables in the shared folder that ``spark.checkpoint.dir`` names.

A written table cuts lineage, outlives any executor, can be read column by column, and gives the planner its true
size, so a join against it is broadcast only when it really is small.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import lru_cache
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from reelkin.sources import files

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path accessible to all executors, valid until the enclosing scope or the application ends."""
    return files.join_path(
        _scope.get() or _get_application_folder(spark, _get_scratch_root(spark)),
        f"{prefix}-{uuid4().hex}",
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch data created inside the block on exit. Results must be saved elsewhere before then."""
    folder = files.TemporaryFolder(spark, _get_scratch_root(spark))
    token = _scope.set(folder.path)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


def materialize(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write the rows to Parquet and read them back. Pass an unused ``path`` if the table must outlive the scope."""
    path = path or scratch_folder(rows.sparkSession, "table")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(files.escape_glob(path))


def materialize_with_metrics(
    rows: DataFrame, path: str | None = None, /, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize the rows and evaluate named aggregates over them in the same pass."""
    observation = Observation()
    observed_df = rows.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    return materialize(observed_df, path), observation.get


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize the rows and count them in the same pass."""
    materialized_df, metrics = materialize_with_metrics(rows, rows_written=F.count("*"))
    return materialized_df, metrics["rows_written"]


@lru_cache
def _get_application_folder(spark: SparkSession, root: str) -> str:
    return files.TemporaryFolder(spark, root).path


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="reelkin-"))
    return sc.getCheckpointDir()
