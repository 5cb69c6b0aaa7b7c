"""Expressions that parse CSV text into records and cells.

Spark's CSV source applies one header to all files in a read, cannot number records, and cannot distinguish an extra
empty cell from an absent one. Exports need all three, so they are read as text and parsed here, inside the JVM.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelkin.functions.literals import sql_in_list

# Values treated as null when they match the entire cell.
NULL_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# All repetition is possessive, so a cell of any length is matched in a single pass without growing the stack.
_OPEN_QUOTE_PATTERN = r'"(?:[^"]++|"")*+'
_CELL_PATTERN = rf'(?:{_OPEN_QUOTE_PATTERN}")?+(?:[^,\r\n]++|\r(?!\n|\z))*+'
_LINE_END_PATTERN = r"\r?(?:\n|\z)"
_RECORD_PATTERN = rf"[ \t]*+{_LINE_END_PATTERN}|({_CELL_PATTERN}(?:,{_CELL_PATTERN})*+){_LINE_END_PATTERN}"


def strip_bom(text: Column | str) -> Column:
    """Remove a leading byte order mark (U+FEFF)."""
    return F.regexp_replace(text, r"\A\x{feff}", "")


def split_records(text: Column | str) -> Column:
    """Split CSV text into records without line endings. Blank lines are skipped; null gives an empty array."""
    return F.array_remove(
        F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(_RECORD_PATTERN), 1), ""
    )


def is_blank_line(line: Column | str) -> Column:
    """Check whether a line contains only spaces, tabs and its line ending."""
    return F.regexp_like(line, F.lit(rf"\A[ \t]*+{_LINE_END_PATTERN}"))


def ends_inside_quotes(line: Column | str) -> Column:
    """Check whether a record's first line ends inside a quoted cell, meaning that the record spans multiple lines."""
    return F.regexp_like(
        line,
        F.lit(
            rf"\A(?:(?!{_OPEN_QUOTE_PATTERN}\z){_CELL_PATTERN},)*+{_OPEN_QUOTE_PATTERN}\z"
        ),
    )


def has_unpaired_quote(line: Column | str) -> Column:
    """Check for an odd number of consecutive quotes. Only such lines can open or close a multiline cell."""
    return F.regexp_like(line, F.lit(r'(?<!")(?:"")*+"'))


def split_cells(record: Column | str) -> Column:
    """Split a record into cells, removing enclosing quotes and unescaping doubled quotes."""
    cells = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_CELL_PATTERN})"), 1
    )
    return F.transform(cells, _unquote)


def get_cell(cells: str, position: str) -> Column:
    """Return the cell at a 1-based position, or null if it is missing or a null marker.

    Both arguments are SQL expressions.
    """
    cell = f"get({cells}, {position} - 1)"
    return F.expr(f"IF({sql_in_list(cell, NULL_MARKERS)}, NULL, {cell})")


def _unquote(cell: Column) -> Column:
    return F.when(
        cell.startswith('"'), F.regexp_replace(F.substr(cell, F.lit(2)), '"("?)', "$1")
    ).otherwise(cell)
