"""Helpers for using Spark SQL expressions with the DataFrame API.

Joins, aggregations and unions use the DataFrame API, while the expressions inside them are SQL
strings. Building a ``Column`` takes several JVM calls per node, which adds up to seconds for a
28-column rule. A SQL string needs a single call and produces the same plan.
"""

import uuid
from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
    return f"'{escaped}'"


def sql_literals(values: Iterable[str]) -> str:
    """Return comma-separated SQL string literals for ``IN (...)`` and ``array(...)``."""
    return ", ".join(map(literal, values))


def timestamp_literal(moment: datetime) -> str:
    """Format the wall-clock time of ``moment`` as a ``TIMESTAMP_NTZ`` literal."""
    return f"TIMESTAMP_NTZ '{moment:%Y-%m-%d %H:%M:%S.%f}'"


def struct_of(fields: Iterable[str]) -> str:
    """Build a struct from the given columns or expressions."""
    return f"struct({', '.join(fields)})"


def named(**expressions: str) -> list[Column]:
    """Return one aliased column per keyword argument, for ``select`` and ``agg``."""
    return [F.expr(f"{sql} AS `{name}`") for name, sql in expressions.items()]


def with_columns(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns in a single projection.

    Existing column names always resolve to their input values. Later expressions can reference new columns.
    """
    return rows.withColumns({name: F.expr(sql) for name, sql in expressions.items()})


def add_pushdown_barrier(rows: DataFrame, label: str) -> DataFrame:
    """Prevent downstream filters from being pushed below expensive projections.

    Predicate pushdown inlines a column's full expression at every reference, so an amount can end
    up being parsed a dozen times. Observing a row count blocks pushdown but still allows column
    pruning. It also splits whole-stage codegen, which keeps the generated code small enough for
    the JVM to compile. Query listeners receive the count under a name prefixed with ``label``.
    """
    return rows.observe(f"{label}-{uuid.uuid4().hex[:8]}", *named(row_count="count(*)"))
