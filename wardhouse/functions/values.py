"""Helpers for null handling, flags and conditional expressions."""

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Placeholder shown in reports for missing or invalid text.
DASH = "-"


def as_column(col: ColumnOrName) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return F.col(col) if isinstance(col, str) else col


def fill_null(col: ColumnOrName, default: Any) -> Column:
    """Replace nulls with the literal `default`."""
    return F.coalesce(col, F.lit(default))


def null_to_dash(col: ColumnOrName) -> Column:
    """Replace nulls with a dash."""
    return fill_null(col, DASH)


def null_to_zero(col: ColumnOrName) -> Column:
    """Replace nulls with 0."""
    return fill_null(col, 0)


def null_if(col: ColumnOrName, sentinel: Any) -> Column:
    """Replace a source system's missing-value sentinel with null."""
    return F.nullif(col, F.lit(sentinel))


def blank_to_null(text: ColumnOrName) -> Column:
    """Trim surrounding spaces and convert empty strings to null."""
    return null_if(F.trim(text), "")


def holds(condition: ColumnOrName) -> Column:
    """Return the condition with null treated as false."""
    return fill_null(condition, False)


def int_flag(condition: Column) -> Column:
    """Return 1 if the condition is true, otherwise 0."""
    return F.when(condition, 1).otherwise(0)


def yes_no_flag(condition: Column) -> Column:
    """Return 'y' if the condition is true, otherwise 'n'."""
    return F.when(condition, "y").otherwise("n")


def case_when(branches: Iterable[tuple[Column, Any]], default: Any = None) -> Column:
    """Return the value of the first matching (condition, value) branch, or `default` if none matches."""
    (condition, value), *remaining_branches = branches
    case_expr = F.when(condition, value)
    for condition, value in remaining_branches:
        case_expr = case_expr.when(condition, value)
    return case_expr.otherwise(default)


def code_label(code: ColumnOrName, labels: Mapping[str, str | int]) -> Column:
    """Look up a code's label in a small static mapping; return null for unknown codes."""
    pairs = [F.lit(item) for pair in labels.items() for item in pair]
    return F.try_element_at(F.create_map(*pairs), code)


def is_listed(col_name: str, values: Iterable[str]) -> Column:
    """Build an IN predicate over strings. Unlike `isin`, this passes thousands of values to Spark in a single call."""
    literals = ", ".join(f"string(X'{value.encode().hex()}')" for value in values)
    return F.expr(f"{col_name} IN ({literals})" if literals else "false")
