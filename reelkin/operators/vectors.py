"""Keyed vector tables, the common input to clustering and search."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkin.functions.spaces import DenseSpace, VectorSpace
from reelkin.operators import skew
from reelkin.sources.scratch import materialize, materialize_with_metrics

_GROUPS_PER_TASK = 2048


@dataclass(frozen=True)
class VectorTable:
    """A table of vectors with its key and vector space.

    ``rows`` has a unique ``key`` column, a ``vector`` column compatible with ``space``, and any other columns.
    """

    rows: DataFrame
    key: str
    space: VectorSpace

    def scaled(self, normalize: bool = True) -> "VectorTable":
        """Return the same table with unit-length normalization enabled or disabled."""
        return replace(self, space=self.space.scaled(normalize))

    def with_rows(self, df: DataFrame) -> "VectorTable":
        return VectorTable(df, self.key, self.space)

    @property
    def key_type(self) -> str:
        return self.rows.schema[self.key].dataType.simpleString()


@dataclass(frozen=True)
class Groups:
    """Rows aggregated to one per distinct key, with the row count as ``weight``.

    Many titles can share a vector, so expensive work runs once per group and ``spread`` joins the results back.
    """

    table: DataFrame
    keys: tuple[str, ...]
    count: int
    total_weight: int
    measured: dict

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        *aggregates: Column,
        **metric_exprs: Column
    ) -> "Groups":
        """Group by ``keys``. ``aggregates`` add per-group columns; ``metric_exprs`` are evaluated over all groups."""
        table, metrics = materialize_with_metrics(
            df.groupBy(*keys).agg(F.count("*").alias("weight"), *aggregates),
            n_groups=F.count("*"),
            total_weight=F.expr("coalesce(sum(weight), 0)"),
            heaviest=F.expr("coalesce(max(weight), 0)"),
            **metric_exprs,
        )
        return cls(
            table, tuple(keys), metrics["n_groups"], metrics["total_weight"], metrics
        )

    def on_all_cores(self) -> "Groups":
        """Repartition, if needed, to parallelize expensive per-group work.

        A table of a few megabytes is written as fewer files than there are cores, which limits parallelism.
        """
        n_partitions = min(
            self.table.sparkSession.sparkContext.defaultParallelism,
            self.count // _GROUPS_PER_TASK,
        )
        if n_partitions <= 2 * len(self.table.inputFiles()):
            return self
        return replace(
            self, table=materialize(self.table.repartition(n_partitions, *self.keys))
        )

    def spread(
        self, group_results: DataFrame, df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join one result per group back to the original rows, salting hot keys."""
        is_skewed = self.measured["heaviest"] > skew.ROWS_PER_SLICE
        hot_keys = (
            skew.find_hot_keys(self.table, self.keys, "weight") if is_skewed else {}
        )
        return skew.salted_join(df, group_results, self.keys, how, hot_keys)


def group_identical_vectors(vectors: VectorTable) -> Groups:
    """Group rows by vector, using the smallest key in each group as its ``name``."""
    return Groups.of(vectors.rows, ["vector"], F.min(vectors.key).alias("name"))


def build_dense_vectors(df: DataFrame, key: str, column: str) -> VectorTable:
    """Build a vector table from a numeric array column.

    Keeps only arrays that are non-empty, finite and of the most common length (the shortest, if tied).
    """
    finite_df = df.withColumnRenamed(column, "vector").where(
        "size(vector) > 0 AND forall(vector, x -> x IS NOT NULL AND abs(x) < CAST('Infinity' AS DOUBLE))"
    )
    mode_row = (
        finite_df.groupBy(F.size("vector").alias("length"))
        .count()
        .orderBy(F.desc("count"), "length")
        .first()
    )
    length = mode_row.length if mode_row else 0
    return VectorTable(
        finite_df.where(F.size("vector") == length), key, DenseSpace(length)
    )


def normalize_vector(vector: Column | str) -> Column:
    """L2-normalize a numeric array. A zero vector stays zero."""
    return F.aggregate(
        vector,
        F.lit(0.0),
        lambda acc, x: acc + x.cast("double") * x,
        lambda sum_sq: F.transform(
            vector, lambda x: F.coalesce(F.try_divide(x, F.sqrt(sum_sq)), F.lit(0.0))
        ),
    )
