"""Helpers for building Spark SQL expression strings.

The library writes long expressions as SQL strings. They are easier to read, and each needs only one
JVM call, whereas a chain of ``Column`` operators needs several calls per operator.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FULL_PARTITION_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def names(*columns: str) -> str:
    """Format column names as a comma-separated list of quoted identifiers."""
    return ", ".join("`" + column.replace("`", "``") + "`" for column in columns)


def strings(*values: str) -> str:
    """Format values as a comma-separated list of escaped SQL string literals."""
    escaped = (value.replace("\\", "\\\\").replace("'", "\\'") for value in values)
    return ", ".join(f"'{value}'" for value in escaped)


def case(rules: Iterable[tuple[str, str]], otherwise: str = "NULL") -> str:
    """Build a ``CASE`` expression from ``(condition, value)`` rules, evaluated in order."""
    branches = " ".join(f"WHEN {condition} THEN {value}" for condition, value in rules)
    return f"CASE {branches} ELSE {otherwise} END"


def over(partition: Iterable[str], order: str = "", frame: str = "") -> str:
    """Build the ``OVER`` clause for a window function."""
    clauses = {"PARTITION BY": names(*partition), "ORDER BY": order, "": frame}
    return (
        "OVER ("
        + " ".join(f"{keyword} {sql}" for keyword, sql in clauses.items() if sql)
        + ")"
    )


def to_aliased_columns(
    expressions: Mapping[str, str] | None = None, /, **more: str
) -> list[Column]:
    """Convert named SQL expressions to aliased columns, suitable for ``agg``."""
    named_exprs = {**(expressions or {}), **more}
    return [F.expr(f"{sql} AS {names(name)}") for name, sql in named_exprs.items()]


def derive(
    df: DataFrame, expressions: Mapping[str, str] | None = None, /, **more: str
) -> DataFrame:
    """Add or replace columns from SQL expression strings, using ``withColumns``."""
    named_exprs = {**(expressions or {}), **more}
    return df.withColumns({name: F.expr(sql) for name, sql in named_exprs.items()})
