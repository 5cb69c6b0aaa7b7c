"""Column expressions for text processing. They run in the JVM, in near-linear time in the length of the text."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkin.functions.literals import quote_identifier


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null texts with empty strings."""
    return docs.select("doc_id", null_to_empty("text").alias("text"))


def row_as_struct(df: DataFrame) -> Column:
    """Pack all columns into one struct so their names cannot collide with temporary columns."""
    return F.struct(*map(quote_identifier, df.columns))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Used directly in a lambda, it is re-evaluated per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def indices(count: Column) -> Column:
    """Return the array of integers from 0 to ``count - 1``, or an empty array if ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def extract_matches(text: Column, pattern: str, group: int = 0) -> Column:
    """Extract a capture group from every non-overlapping match, left to right."""
    return F.regexp_extract_all(text, F.lit(pattern), group)


def split_words(text: Column) -> Column:
    """Split a text on ASCII whitespace, dropping empty strings."""
    return F.array_remove(F.split(text, r"\s"), "")


def prefix_sums(numbers: Column) -> Column:
    """Compute inclusive prefix sums with a stride-doubling scan; appending one sum at a time would be quadratic."""

    def add_shifted(sums: Column, stride: Column) -> Column:
        return F.transform(
            sums, lambda x, index: x + F.coalesce(F.get(sums, index - stride), F.lit(0))
        )

    def scan(values: Column) -> Column:
        steps = indices(F.ceil(F.log2(F.size(values))))
        return F.aggregate(
            F.transform(steps, lambda step: F.pow(2, step).cast("int")),
            values,
            add_shifted,
        )

    return let(numbers, scan)


def extract_match_spans(text: Column, pattern: str, group: int = 0) -> Column:
    """Return the ``start``, ``end`` (in code points, end exclusive) and ``value`` of a capture group in every match.

    The group must end where the match ends, and the pattern must not match the empty string. Offsets are prefix sums
    of the lengths of the matches and the gaps between them.
    """

    def to_spans(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        ends = prefix_sums(
            F.zip_with(
                gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
            )
        )
        return F.zip_with(
            ends,
            extract_matches(text, pattern, group) if group else matches,
            lambda end, value: F.struct(
                (end - F.length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )

    return let(
        extract_matches(text, pattern),
        lambda matches: F.when(F.size(matches) > 0, to_spans(matches)).otherwise(
            F.array()
        ),
    )
