"""Deduplicate rows by key using an explicit sort order. Nulls sort first, and null keys form a group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rotunda.expressions import named, struct_of
from rotunda.operators.joins import lookup
from rotunda.session import stage


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    limit: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_column``.

    Spark plans this as a window group limit: each task emits only its local top rows per group, so a
    skewed group is reduced before the shuffle and is never sent to a single task in full.
    """
    row_number = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order_by)})"
    return df.selectExpr("*", f"{row_number} AS {rank_column}").filter(
        f"{rank_column} <= {limit}"
    )


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row for each key, ordered by ``order_by``."""
    return top_per_group(df, keys, order_by, 1, "_rank").drop("_rank")


def keep_last(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Return the last row for each key, ordered by the ``order_by`` columns."""
    return keep_first(df, keys, [f"{column} DESC" for column in order_by])


def summarize_with_last(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: str
) -> DataFrame:
    """Like :func:`keep_last`, but also compute ``aggregates`` over the whole group in the same pass.

    An aggregate with the same name as an existing column replaces that column.
    """
    return _summarize(df, keys, order_by, "max", aggregates)


def summarize_with_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: str
) -> DataFrame:
    """Like :func:`summarize_with_last`, but keep the first row for each key."""
    return _summarize(df, keys, order_by, "min", aggregates)


def _summarize(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: str,
    aggregates: dict,
) -> DataFrame:
    value_columns = [
        name for name in df.columns if name not in (*keys, *order_by, *aggregates)
    ]
    grouped = df.groupBy(*keys).agg(
        *named(
            _kept=f"{agg_func}({struct_of([*order_by, *value_columns])})", **aggregates
        )
    )
    output_columns = dict.fromkeys([*df.columns, *aggregates])
    return grouped.selectExpr(
        *(
            name if name in (*keys, *aggregates) else f"_kept.{name}"
            for name in output_columns
        )
    )


def drop_sparse_duplicates(
    df: DataFrame, keys: Sequence[str], key_counts: DataFrame | None = None
) -> DataFrame:
    """Deduplicate by key, optimized for wide rows with few duplicates. ``df`` is read twice.

    Duplicate and unwanted keys are found from the key columns alone. If they are few enough to broadcast, only
    their rows are shuffled. ``key_counts`` gives each key's row count (``copies``) and whether to keep it (``wanted``).
    """
    if key_counts is None:
        key_counts = df.groupBy(*keys).agg(*named(copies="count(*)", wanted="true"))
    flagged_keys = stage(
        key_counts.filter("copies > 1 OR NOT wanted").select(*keys, "wanted")
    )
    duplicates = lookup(df, flagged_keys.filter("wanted"), keys, "semi")
    return lookup(df, flagged_keys, keys, "anti").unionByName(
        keep_first(duplicates, keys, keys)
    )
