"""Safely escaped SQL fragments for expressions generated from data, such as a vocabulary membership test.

A SQL expression string takes a single JVM call, whereas the Column API needs several calls per literal.
"""

import json
import re
from collections.abc import Collection
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def quote_identifier(column: str) -> str:
    """Quote a column name so that dots, spaces and backticks are treated literally."""
    return "`" + column.replace("`", "``") + "`"


def sql_string_literal(value: str) -> str:
    """Build a SQL string literal. Values with special characters are hex-encoded so that they are never interpreted."""
    return (
        f"'{value}'"
        if re.fullmatch(r"[\w :]*", value)
        else f"CAST(X'{value.encode().hex()}' AS STRING)"
    )


def sql_in_list(expression: str, values: Collection[str]) -> str:
    """Build an ``IN`` predicate, which Catalyst optimizes into a hash-set lookup."""
    return (
        f"{expression} IN ({', '.join(map(sql_string_literal, values))})"
        if values
        else "false"
    )


def typed_literal(value: Any, data_type: str) -> Column:
    """Convert a list or dict to a literal column of the given data type."""
    return F.from_json(F.lit(json.dumps(value)), data_type)
