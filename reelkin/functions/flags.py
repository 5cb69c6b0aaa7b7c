"""Expressions that encode columns as named binary flags.

Each row stores a sorted array of the names of its active flags. This representation is sparse, and its schema does
not depend on the data.
"""

from collections.abc import Collection, Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelkin.functions.literals import quote_identifier, sql_in_list, sql_string_literal


def multi_hot(
    column: str, vocabulary: Collection[str], prefix: str, oov_token: str | None = None
) -> Column:
    """Map each token in an array to a flag. Out-of-vocabulary tokens get the ``oov_token`` flag, or null if unset."""
    fallback = "NULL" if oov_token is None else sql_string_literal(oov_token)
    flag = f"concat({sql_string_literal(prefix)}, IF({sql_in_list('token', vocabulary)}, token, {fallback}))"
    return F.expr(
        f"transform(coalesce({quote_identifier(column)}, array()), token -> {flag})"
    )


def count_unknown(column: str, vocabulary: Collection[str]) -> Column:
    """Count the out-of-vocabulary tokens in an array column."""
    in_vocabulary = sql_in_list("token", vocabulary)
    return F.expr(
        f"size(filter(coalesce({quote_identifier(column)}, array()), token -> NOT {in_vocabulary}))"
    )


def one_hot(column: str, categories: Collection[str], prefix: str) -> Column:
    """Return the value's flag if it is one of ``categories``, otherwise null."""
    quoted_column = quote_identifier(column)
    return F.expr(
        f"IF({sql_in_list(quoted_column, categories)}, concat({sql_string_literal(prefix)}, {quoted_column}), NULL)"
    )


def get_bin_names(edges: Sequence[int], prefix: str) -> list[str]:
    """Return the names of the bins between adjacent edges."""
    return [f"{prefix}{low}_{high}" for low, high in pairwise(edges)]


def bin_flag(column: str, edges: Sequence[int], prefix: str) -> Column:
    """Return the flag of the half-open bin containing the value, or null if out of range. Null is treated as 0."""
    if len(edges) < 2:
        return F.lit(None).cast("string")
    value = f"coalesce({quote_identifier(column)}, 0)"
    labels = ["NULL", *map(sql_string_literal, get_bin_names(edges, prefix))]
    branches = " ".join(
        f"WHEN {value} < {edge} THEN {label}" for edge, label in zip(edges, labels)
    )
    return F.expr(f"CASE {branches} END")


def is_movie(title_type: Column | str) -> Column:
    """Check whether the title type is ``movie``, ignoring case."""
    return F.regexp_like(title_type, F.lit(r"(?i)\Amovie\z"))


def is_television(title_type: Column | str) -> Column:
    """Check whether the title type contains ``tv``, ignoring case."""
    return F.regexp_like(title_type, F.lit("(?i)tv"))


def merge_flags(*flag_arrays: Column | str) -> Column:
    """Merge flag arrays into one deduplicated array without nulls, sorted by code point."""
    return F.sort_array(F.array_distinct(F.array_compact(F.concat(*flag_arrays))))


def extract_flag_tokens(flags: Column | str, prefix: str) -> Column:
    """Return the flags that start with ``prefix``, with the prefix stripped."""
    prefixed = F.filter(flags, lambda flag: flag.startswith(prefix))
    return F.transform(prefixed, lambda flag: F.substr(flag, F.lit(len(prefix) + 1)))
