"""Descriptive statistics for a catalog or any DataFrame with categorical, numeric and array columns."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelkin.functions.literals import quote_identifier, sql_string_literal
from reelkin.operators.catalog import LIST_COLUMNS, NUMERIC_COLUMNS
from reelkin.operators.ranking import add_row_numbers, top_n_with_rank
from reelkin.operators.tokens import unpivot_lists, top_tokens
from reelkin.sources.scratch import materialize
from reelkin.sources.tables import create_local_df

PREVIEW_ROWS = 3
TOP_NULL_COLUMNS = 15
TOP_TOKENS = 20
REPORT_TOKEN_LIMITS = {"genres": TOP_TOKENS, "countries": TOP_TOKENS}


def preview(df: DataFrame, key: str = "title_id", n: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first ``n`` rows ordered by ``key``, with their position and the total row count."""
    head_df = top_n_with_rank(df, [key], n, "position").select("position", *df.columns)
    return head_df.withColumn("n_rows", F.lit(df.count()).cast("bigint"))


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the rows for each non-null value of each column."""
    values_df = df.unpivot([], list(columns), "column_name", "value").where(
        "value IS NOT NULL"
    )
    return values_df.groupBy("column_name", "value").agg(F.count("*").alias("n_rows"))


def ranked_value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``value_counts`` with a per-column ``rank`` by descending frequency, breaking ties by value."""
    return add_row_numbers(
        value_counts(df, columns),
        [F.desc("n_rows"), "value"],
        "rank",
        within="column_name",
    )


def null_rates(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute each column's null or NaN rate, overall or per group. Empty arrays and strings count as non-null."""

    def null_count_sql(name: str, data_type: str) -> str:
        column = quote_identifier(name)
        is_missing = (
            f"{column} IS NULL OR isnan({column})"
            if data_type in ("float", "double")
            else f"{column} IS NULL"
        )
        return f"struct({sql_string_literal(name)} AS column_name, count(*) AS n_rows, count_if({is_missing}) AS n_null)"

    counts_df = df.groupBy(*by).agg(
        F.expr(
            f"array({', '.join(null_count_sql(*field) for field in df.dtypes)}) AS counts"
        )
    )
    return counts_df.select(*by, F.inline("counts")).withColumn(
        "null_share", F.try_divide("n_null", "n_rows")
    )


def top_null_columns(df: DataFrame, n: int = TOP_NULL_COLUMNS) -> DataFrame:
    """Return the ``n`` columns with the highest null rate, breaking ties by name."""
    return top_n_with_rank(null_rates(df), [F.desc("n_null"), "column_name"], n)


def describe(
    df: DataFrame, columns: Sequence[str] = NUMERIC_COLUMNS, by: Sequence[str] = ()
) -> DataFrame:
    """Compute each column's count, mean, sample standard deviation, min, max and quartiles, overall or per group.

    Quartiles are exact and linearly interpolated. All statistics are derived from a histogram, so only distinct values
    are sorted, regardless of group size. A group's values never have to fit in a single task.
    """
    group_keys = [*by, "measure"]
    values_df = df.unpivot(list(by), list(columns), "measure", "value")
    values_df = values_df.withColumn("value", F.expr("IF(isnan(value), NULL, value)"))
    histogram_df = values_df.groupBy(*group_keys, "value").agg(
        F.count("value").alias("n")
    )
    if not by:
        zero_counts_df = create_local_df(
            df.sparkSession, [(name, 0) for name in columns], "measure string, n bigint"
        )
        histogram_df = histogram_df.unionByName(
            zero_counts_df, allowMissingColumns=True
        )
    cumulative_df = _add_cumulative_counts(histogram_df, group_keys)
    return cumulative_df.groupBy(*group_keys, "n_values", "mean").agg(
        F.expr("sqrt(try_divide(sum(n * pow(value - mean, 2)), n_values - 1)) AS std"),
        F.min("value").alias("min_value"),
        *(_quantile(q).alias(f"p{q * 100:.0f}") for q in (0.25, 0.5, 0.75)),
        F.max("value").alias("max_value"),
    )


def list_size_distribution(
    catalog_df: DataFrame, list_columns: Sequence[str] = LIST_COLUMNS
) -> DataFrame:
    """Count titles by list length for each list column, with the share and cumulative share of titles."""
    grouped_by_size = unpivot_lists(catalog_df, list_columns).groupBy(
        "list_name", F.size("tokens").alias("list_size")
    )
    list_window = Window.partitionBy("list_name")
    total_titles = F.sum("n_titles").over(list_window)
    return grouped_by_size.agg(F.count("*").alias("n_titles")).withColumns(
        {
            "share": F.col("n_titles") / total_titles,
            "cumulative_share": F.sum("n_titles").over(list_window.orderBy("list_size"))
            / total_titles,
        }
    )


def build_catalog_report(catalog_df: DataFrame) -> DataFrame:
    """Report shape, platforms, types, null rates, distributions and top tokens as ``section, item, stat, value`` rows."""
    shape_df = catalog_df.selectExpr(
        f"map('rows', count(*), 'columns', {len(catalog_df.columns)}) AS stats"
    )
    numeric_stats_sql = (
        "map('count', n_values, 'mean', mean, 'std', std, 'min', min_value,"
        " 'p25', p25, 'p50', p50, 'p75', p75, 'max', max_value)"
    )
    top_tokens_df = top_tokens(catalog_df, REPORT_TOKEN_LIMITS)
    sections = [
        describe(catalog_df).selectExpr(
            "'numeric'", "measure", f"explode({numeric_stats_sql})"
        ),
        shape_df.selectExpr("'shape'", "'catalog'", "explode(stats)"),
        value_counts(catalog_df, ["platform", "type"]).selectExpr(
            "column_name", "value", "'count'", "n_rows"
        ),
        top_null_columns(catalog_df).selectExpr(
            "'missing'", "column_name", "'share'", "null_share"
        ),
        top_tokens_df.selectExpr("list_name", "token", "'count'", "occurrences"),
    ]
    return reduce(DataFrame.union, sections).toDF("section", "item", "stat", "value")


def _add_cumulative_counts(
    histogram_df: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Add each value's cumulative count within its group (``reached``), plus the group's ``n_values`` and ``mean``.

    The sorted histogram is range-partitioned, with the partition ID in ``stretch``. Running sums are computed per
    partition, and only the partition totals of a group are combined in a single task.
    """
    sorted_df = histogram_df.orderBy(*group_keys, "value").withColumn(
        "stretch", F.spark_partition_id()
    )
    sorted_df = materialize(
        sorted_df.select(F.struct(*group_keys).alias("key"), "stretch", "value", "n")
    )
    totals_df = sorted_df.groupBy("key", "stretch").agg(
        F.sum("n").alias("n"), F.expr("sum(n * double(value)) AS total")
    )
    group_window = Window.partitionBy("key")
    totals_df = totals_df.select(
        "key",
        "stretch",
        (F.sum("n").over(group_window.orderBy("stretch")) - F.col("n")).alias("before"),
        F.sum("n").over(group_window).alias("n_values"),
        F.try_divide(
            F.sum("total").over(group_window), F.sum("n").over(group_window)
        ).alias("mean"),
    )
    cumulative_count = F.col("before") + F.sum("n").over(
        Window.partitionBy("key", "stretch").orderBy("value")
    )
    joined_df = sorted_df.join(totals_df, ["key", "stretch"])
    return joined_df.select(
        "key.*", "value", "n", "n_values", "mean", cumulative_count.alias("reached")
    )


def _quantile(q: float) -> Column:
    """Return the value at zero-based position ``q * (n - 1)``, linearly interpolated between the adjacent values."""
    position = f"{q} * (n_values - 1)"
    lower, upper = (
        f"CAST(min(value) FILTER (WHERE reached > {round_fn}({position})) AS DOUBLE)"
        for round_fn in ("floor", "ceil")
    )
    return F.expr(f"{lower} + ({position} - floor({position})) * ({upper} - {lower})")
