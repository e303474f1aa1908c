"""Distributed row numbering and running aggregates that avoid processing a whole sequence in one task."""

from collections.abc import Sequence
from itertools import accumulate
from typing import Literal

from pyspark.sql import Column, DataFrame

from rotunda.expressions import with_columns, named
from rotunda.operators.joins import lookup
from rotunda.session import materialize

# ``monotonically_increasing_id`` stores the row index in this many low bits and the partition ID above them.
_ROW_BITS = 33

BLOCK_SIZE = 2**16


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, start: int = 1
) -> DataFrame:
    """Assign consecutive row numbers from ``start``, sorted by ``order_by``, which must have no ties.

    Rows are range-partitioned, sorted and checkpointed with their index within the partition. Only the
    per-partition counts are collected, to compute offsets. Sampling the range boundaries scans ``df`` an
    extra time, so materialize expensive inputs first.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed_df = materialize(
        sorted_df.selectExpr("*", "monotonically_increasing_id() AS _place")
    )
    partition_id = f"int(shiftright(_place, {_ROW_BITS}))"
    row_counts = dict(
        indexed_df.selectExpr(f"{partition_id} AS number")
        .groupBy("number")
        .count()
        .collect()
    )
    offsets = accumulate(
        (row_counts.get(i, 0) for i in range(max(row_counts, default=0))), initial=start
    )
    offset_expr = (
        f"array({', '.join(f'{offset}L' for offset in offsets)})[{partition_id}]"
    )
    return with_columns(
        indexed_df, **{output_col: f"{offset_expr} + (_place & {2**_ROW_BITS - 1})"}
    ).drop("_place")


def paginate(
    df: DataFrame,
    order_by: Sequence[Column | str],
    size: int,
    page_col: str,
    position_col: str,
) -> DataFrame:
    """Split the ordered rows into pages of ``size``, adding 1-based ``page_col`` and ``position_col`` columns."""
    numbered_df = number_rows(df, order_by, "_index", start=0)
    return with_columns(
        numbered_df,
        **{
            page_col: f"_index DIV {size} + 1",
            position_col: f"int(_index % {size} + 1)",
        },
    ).drop("_index")


def add_running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    position: str,
    agg_func: Literal["sum", "min"],
    value: str,
    output_col: str,
    block_length: int = BLOCK_SIZE,
) -> DataFrame:
    """Add the running sum or minimum of ``value`` per key, ordered by the integer ``position``.

    Each key's rows are split into blocks by position. One window runs within each block and another over the
    block aggregates, which distributes a long sequence across tasks. ``df`` is scanned twice.
    """
    key_cols = ", ".join(keys)
    blocks_df = with_columns(df, _block=f"({position}) DIV {block_length}")
    preceding_window = f"PARTITION BY {key_cols} ORDER BY _block ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    prefix_df = (
        blocks_df.groupBy(*keys, "_block")
        .agg(*named(_total=f"{agg_func}({value})"))
        .selectExpr(
            *keys, "_block", f"{agg_func}(_total) OVER ({preceding_window}) AS _carried"
        )
    )
    partial_df = with_columns(
        blocks_df,
        _within=f"{agg_func}({value}) OVER (PARTITION BY {key_cols}, _block ORDER BY {position})",
    )
    merge_expr = {
        "sum": "coalesce(_carried + _within, _carried, _within)",
        "min": "least(_carried, _within)",
    }[agg_func]
    return with_columns(
        lookup(partial_df, prefix_df, [*keys, "_block"]), **{output_col: merge_expr}
    ).drop("_block", "_within", "_carried")
