"""Database-style constraint checks that report violations as DataFrames, for validating data before a write."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from rotunda.expressions import with_columns, named
from rotunda.operators.joins import lookup
from rotunda.schemas import TableSchema


class ConstraintViolation(ValueError):
    """Raised when rows violate a constraint and must not be published."""


def flag_duplicates(df: DataFrame, keys: Sequence[str], flag_column: str) -> DataFrame:
    """Add a boolean ``flag_column`` marking rows with a duplicate key. ``df`` is read twice."""
    duplicate_keys = (
        df.groupBy(*keys)
        .agg(*named(**{flag_column: "count(*) > 1"}))
        .filter(flag_column)
    )
    return with_columns(
        lookup(df, duplicate_keys, keys), **{flag_column: f"{flag_column} IS NOT NULL"}
    )


def flag_orphans(
    df: DataFrame, foreign_key: str, parent: DataFrame, flag_column: str
) -> DataFrame:
    """Add a boolean ``flag_column`` marking rows whose non-null ``foreign_key`` matches no ``id`` in ``parent``."""
    parent_keys = parent.selectExpr(f"id AS {foreign_key}", f"true AS {flag_column}")
    return with_columns(
        lookup(df, parent_keys, [foreign_key]),
        **{flag_column: f"{foreign_key} IS NOT NULL AND {flag_column} IS NULL"},
    )


def row_violations(
    required_columns: Sequence[str],
    max_lengths: Mapping[str, int],
    extra_checks: Sequence[str] = (),
) -> str:
    """Build an array expression with one (``column_name``, ``violation``, ``actual_length``) per failed check."""
    checks = [
        *(
            violation(column, "missing", f"{column} IS NULL")
            for column in required_columns
        ),
        *(
            violation(
                column, "too_long", f"length({column}) > {limit}", f"length({column})"
            )
            for column, limit in max_lengths.items()
        ),
        *extra_checks,
    ]
    return f"concat({', '.join(checks)})"


def violation(
    column: str, violation_type: str, condition: str, actual_length: str = "NULL"
) -> str:
    """Build an array expression that holds one violation if ``condition`` is true, and is empty otherwise."""
    entry = f"named_struct('column_name', '{column}', 'violation', '{violation_type}', 'actual_length', int({actual_length}))"
    return f"IF({condition}, array({entry}), array())"


def validate_table(
    df: DataFrame, schema: TableSchema, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Add a ``violations`` column listing failed not-null, length, uniqueness and foreign key constraints."""
    flags = {}
    validated = df
    for column in schema.unique:
        flags[f"_repeated_{column}"] = (column, "duplicate")
        validated = flag_duplicates(validated, [column], f"_repeated_{column}")
    for column, parent in schema.parents.items():
        flags[f"_orphan_{column}"] = (column, "unknown")
        validated = flag_orphans(
            validated, column, parents[parent], f"_orphan_{column}"
        )
    cross_row_checks = [
        violation(column, violation_type, flag)
        for flag, (column, violation_type) in flags.items()
    ]
    validated = with_columns(
        validated,
        violations=row_violations(schema.required, schema.max_length, cross_row_checks),
    ).drop(*flags)
    for column in schema.claimed:
        first_valid_ids = (
            validated.filter("size(violations) = 0")
            .groupBy(column)
            .agg(*named(_owner="min(id)"))
        )
        duplicate_check = violation(
            column, "duplicate", "size(violations) = 0 AND id != _owner"
        )
        validated = with_columns(
            lookup(validated, first_valid_ids, [column]),
            violations=f"concat(violations, {duplicate_check})",
        ).drop("_owner")
    return validated


def require_empty(invalid_rows: DataFrame, message: str) -> None:
    """Raise :class:`ConstraintViolation` with a few example rows if ``invalid_rows`` is not empty."""
    if examples := invalid_rows.take(3):
        raise ConstraintViolation(f"{message}; for example {examples}")
