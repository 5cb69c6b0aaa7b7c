"""Expressions that parse raw text cells into typed values. Unparseable cells become null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelkin.functions.literals import quote_identifier, sql_string_literal

# Unicode whitespace and the four ASCII separators U+001C-001F.
WHITESPACE = (
    "\t\n\v\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Accepted duration units, matched case-insensitively (ASCII only).
MINUTE_UNITS = ("min", "mins", "minute", "minutes")
SEASON_UNITS = ("season", "seasons")

# Placeholders for null fields in a title key, and the number of hex digits of the key's SHA-1 used as its id.
MISSING_TEXT = "nan"
MISSING_YEAR = "None"
ID_WIDTH = 12

_PADDING = f"[{WHITESPACE}]*+"


def split_list(column: str) -> Column:
    """Split a comma-separated cell into trimmed, non-empty tokens, keeping order and duplicates. Null gives ``[]``."""
    parts = f"split(replace(coalesce({quote_identifier(column)}, ''), ', ', ','), ',')"
    # Trimming by a character set is slow, so skip it when the token starts and ends with visible ASCII.
    is_trimmed = "substr(part, 1, 1) BETWEEN '!' AND '~' AND substr(part, -1) BETWEEN '!' AND '~'"
    trimmed = f"IF({is_trimmed}, part, btrim(part, {sql_string_literal(WHITESPACE)}))"
    return F.expr(f"array_remove(transform({parts}, part -> {trimmed}), '')")


def parse_year_cell(cell: Column | str) -> Column:
    """Parse a year as an optionally signed integer, allowing a trailing ``.0``."""
    return _extract_integer(cell, r"([+-]?[0-9]++)(?:\.0++)?")


def has_fractional_part(cell: Column | str) -> Column:
    """Check whether the cell is a decimal number with a fractional part, such as ``2019.5``."""
    return F.regexp_like(cell, F.lit(_full_match_pattern(r"[+-]?[0-9]++\.0*+[0-9]++")))


def parse_duration(cell: Column | str, units: tuple[str, ...]) -> Column:
    """Extract the number from a cell containing an unsigned integer followed by one of ``units``."""
    return _extract_integer(cell, f"([0-9]++){_PADDING}(?i:{'|'.join(units)})")


def build_title_key(
    platform: Column | str, title: Column | str, year: Column, title_type: Column | str
) -> Column:
    """Build a listing's natural key, ``platform|title|year|type``. ``year`` must already be parsed."""
    return F.concat_ws(
        "|",
        platform,
        F.coalesce(title, F.lit(MISSING_TEXT)),
        F.coalesce(year.cast("string"), F.lit(MISSING_YEAR)),
        F.coalesce(title_type, F.lit(MISSING_TEXT)),
    )


def stable_id(key: Column | str, width: int = ID_WIDTH) -> Column:
    """Return the first ``width`` hex digits of the key's SHA-1.

    With 12 digits, collisions become likely at around 20 million titles.
    """
    return F.substring(F.sha1(key), 1, width)


def _full_match_pattern(pattern: str) -> str:
    return rf"\A{_PADDING}{pattern}{_PADDING}\z"


def _extract_integer(cell: Column | str, pattern: str) -> Column:
    # Convert non-matches to null before casting, because each failed cast incurs the cost of an exception.
    return F.nullif(
        F.regexp_extract(cell, _full_match_pattern(pattern), 1), F.lit("")
    ).try_cast("bigint")
