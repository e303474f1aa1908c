"""Realign positional rows in which a corrupted apostrophe was parsed as a delimiter."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rotunda.expressions import with_columns, literal, sql_literals

# Prefix that the corrupted apostrophe leaves on the second half of the split cell.
SPLIT_MARKER = "��"


def has_overflow(overflow_col: str = "overflow") -> str:
    """Return a SQL predicate that is true if any cell beyond the expected columns is non-null."""
    return f"array_max({overflow_col}) IS NOT NULL"


def has_split_cell(columns: Sequence[str], marker: str = SPLIT_MARKER) -> str:
    """Return a SQL predicate that is true for rows :func:`repair_split_cells` modifies, else false or null."""
    return f"({' OR '.join(f'startswith({column}, {literal(marker)})' for column in columns)})"


def repair_split_cells(
    df: DataFrame, columns: Sequence[str], marker: str = SPLIT_MARKER
) -> DataFrame:
    """Merge the first cell that starts with ``marker`` into the previous cell and shift later cells left.

    The last column is filled from the ``overflow`` array, which is then cleared. ``split_column``
    names the column with the marker and is null for unchanged rows. If the marker is in the first
    column, there is nothing to merge into, so only ``overflow`` is cleared.

    Each column has its own expression, so column pruning can skip those a query does not use.
    """
    marker_sql = literal(marker)
    apostrophe_sql = literal("'")
    marker_cases = " ".join(
        f"WHEN startswith({column}, {marker_sql}) THEN {i}"
        for i, column in enumerate(columns)
    )
    next_values = [*columns[1:], "get(overflow, 0)"]
    repair_exprs = {
        column: f"""CASE
            WHEN _marked <= 0 OR _marked > {next_index} THEN {column}
            WHEN _marked < {next_index} THEN {next_value}
            ELSE concat_ws('', {column}, {apostrophe_sql}, replace({next_value}, {marker_sql})) END"""
        for next_index, (column, next_value) in enumerate(
            zip(columns, next_values), start=1
        )
    }
    return with_columns(
        with_columns(df, _marked=f"CASE {marker_cases} ELSE -1 END"),
        **repair_exprs,
        overflow="IF(_marked < 0, overflow, NULL)",
        split_column=f"get(array({sql_literals(columns)}), _marked)",
    ).drop("_marked")
