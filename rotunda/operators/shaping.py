"""Schema alignment, union and column helpers for DataFrames."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame

from rotunda.expressions import with_columns


def conform_to_schema(
    rows: DataFrame, columns: Mapping[str, str], /, **source_exprs: str
) -> DataFrame:
    """Select exactly ``columns``, in order, and cast each to its declared type.

    Each column uses its expression in ``source_exprs``, falling back to the input column of the same name.
    Missing columns and values that cannot be cast become null.
    """
    input_cols = set(rows.columns)
    return rows.selectExpr(
        *(
            f"try_cast({source_exprs.get(name, f'`{name}`' if name in input_cols else 'NULL')} AS {dtype}) AS `{name}`"
            for name, dtype in columns.items()
        )
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def add_missing_columns(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Add each given column unless it already exists in ``rows``."""
    missing_exprs = {
        name: sql for name, sql in expressions.items() if name not in rows.columns
    }
    return with_columns(rows, **missing_exprs) if missing_exprs else rows


def swap_columns(rows: DataFrame, first_col: str, second_col: str) -> DataFrame:
    """Swap the values of two columns."""
    return with_columns(rows, **{first_col: second_col, second_col: first_col})


def zero_if_null(rows: DataFrame, *columns: str) -> DataFrame:
    """Fill nulls with zero while preserving column types, e.g. for counts and sums after an outer join."""
    dtypes = dict(rows.dtypes)
    return with_columns(
        rows,
        **{name: f"coalesce({name}, CAST(0 AS {dtypes[name]}))" for name in columns},
    )
