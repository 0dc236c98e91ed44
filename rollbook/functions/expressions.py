"""Helpers for converting Python values to SQL expressions, and SQL expressions to columns."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import expr

Value = date | str | int | float | None


def aliased_columns(**expressions: str) -> list[Column]:
    """Build columns for ``select`` or ``agg``: ``agg(*aliased_columns(num_rows="count(*)"))``."""
    return [expr(f"{sql} AS `{name}`") for name, sql in expressions.items()]


def column_map(**expressions: str) -> dict[str, Column]:
    """Build a ``withColumns`` mapping: ``withColumns(column_map(lag="as_of - school_date"))``."""
    return {name: expr(sql) for name, sql in expressions.items()}


def literal(value: Value) -> str:
    """Format a Python value as a typed SQL literal."""
    if value is None:
        return "NULL"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if isinstance(value, float):
        return f"double('{value}')"
    return str(value)


def is_in(column: str, values: Iterable[Value]) -> str:
    """Build an ``IN`` predicate on ``column``. ``values`` may be empty or include ``None``."""
    values = list(values)
    in_list = ", ".join(literal(value) for value in values if value is not None)
    predicate = f"{column} IN ({in_list})" if in_list else "false"
    return f"({predicate} OR {column} IS NULL)" if None in values else f"({predicate})"


def all_not_null(*columns: str) -> str:
    """Build a not-null predicate on all columns that can be pushed down to Parquet scans."""
    return "(" + " AND ".join(f"{column} IS NOT NULL" for column in columns) + ")"
