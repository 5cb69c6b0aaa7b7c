"""Top-k, sampling and row numbering that avoid shuffling an entire group to a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from reelkin.functions.literals import typed_literal
from reelkin.operators.skew import salted_join
from reelkin.session import get_shuffle_partitions
from reelkin.settings import DEFAULT_SEED
from reelkin.sources.scratch import materialize

SortOrder = Sequence[Column | str]

SAMPLE_SIZE = 5000

_MAX_TOP_N_TASKS = 1024

# monotonically_increasing_id stores the row offset in this many low bits and the partition ID in the bits above.
_ROW_OFFSET_BITS = 33


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the top ``n`` rows of each group with their 1-based rank.

    Spark pushes a small limit below the shuffle, so each task sends at most ``n`` rows of a skewed group.
    When ``n`` reaches Spark's window group limit threshold, each group is salted and pre-limited per salt instead.
    """

    def rank_and_limit(input_df: DataFrame, partition_by: SortOrder) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_by).orderBy(*order_by)
        )
        return input_df.withColumn(rank_col, row_number).where(F.col(rank_col) <= n)

    spark = df.sparkSession
    if n >= int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        salt = F.pmod(F.xxhash64(*df.columns), F.lit(get_shuffle_partitions(spark)))
        df = rank_and_limit(df, [*keys, salt]).drop(rank_col)
    return rank_and_limit(df, keys)


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: SortOrder) -> DataFrame:
    """Deduplicate on ``keys``, keeping all columns of the first row in sort order."""
    return top_n_per_group(df, keys, order_by, 1, "_place").drop("_place")


def take_ordered(df: DataFrame, order_by: SortOrder, n: int) -> DataFrame:
    """Return the top ``n`` rows. The input is coalesced because each partition sends ``n`` rows to the final task."""
    max_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism, _MAX_TOP_N_TASKS
    )
    return df.coalesce(max_partitions).orderBy(*order_by).limit(max(n, 0))


def top_n_with_rank(
    df: DataFrame, order_by: SortOrder, n: int, rank_col: str = "rank"
) -> DataFrame:
    """Return the top ``n`` rows with their 1-based rank. The limit is applied before the unpartitioned window."""
    return take_ordered(df, order_by, n).withColumn(
        rank_col, F.row_number().over(Window.orderBy(*order_by))
    )


def seeded_sample(
    df: DataFrame, key: str, n: int = SAMPLE_SIZE, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Uniformly sample exactly ``n`` rows (or all, if there are fewer) by hashing the seed and a unique key."""
    return take_ordered(df, [F.xxhash64(F.lit(seed), key), key], n)


def add_row_numbers(
    df: DataFrame,
    order_by: SortOrder,
    output_col: str = "position",
    within: str | None = None,
) -> DataFrame:
    """Add consecutive 1-based row numbers, globally or per value of the ``within`` column, for groups of any size.

    Rows are numbered locally in each sorted range partition, then shifted by a per-partition offset.
    """
    if within:
        numbered_df = add_row_numbers(df, [within, *order_by], output_col)
        group_starts_df = numbered_df.groupBy(within).agg(
            F.min(output_col).alias("_start")
        )
        renumbered_df = salted_join(numbered_df, group_starts_df, [within]).withColumn(
            output_col, F.expr(f"{output_col} - _start + 1")
        )
        return renumbered_df.drop("_start")
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn(output_col, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(output_col, _ROW_OFFSET_BITS).cast("int")
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = list(
        accumulate(
            (
                partition_sizes.get(index, 0)
                for index in range(max(partition_sizes, default=0))
            ),
            initial=1,
        )
    )
    return sorted_df.withColumn(
        output_col,
        typed_literal(offsets, "array<bigint>")[partition_id]
        + F.col(output_col) % (1 << _ROW_OFFSET_BITS),
    )


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect model data to the driver, raising ``ValueError`` if it has more than ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"more than {limit:,} {description}")
    return rows
