"""Key-based upserts for DataFrames and stored tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rotunda.expressions import with_columns
from rotunda.operators.joins import lookup, split_by_candidate_keys
from rotunda.operators.ordering import number_rows
from rotunda.operators.shaping import union_by_name
from rotunda.sources.store import Draft

SMALL_FILE_BYTES = 2**20


def upsert_rows(
    existing: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    replaced: DataFrame | None = None,
) -> DataFrame:
    """Upsert ``incoming`` into ``existing``, matching on ``keys`` with null-safe equality.

    If given, ``replaced`` specifies the keys to delete instead, so a key can be removed without a replacement.
    """
    return lookup(
        existing, incoming if replaced is None else replaced, keys, "anti"
    ).unionByName(incoming)


def merge_into(
    draft: Draft,
    table: str,
    incoming: DataFrame,
    keys: Sequence[str],
    partition_by: Sequence[str],
    touched: Sequence[str],
    replaced: DataFrame | None = None,
) -> None:
    """Apply :func:`upsert_rows` to the ``touched`` partitions of a stored table, creating the table if needed.

    ``touched`` must cover all incoming and replaced rows. No other partitions are read or written, so cost scales
    with the change rather than the table's history. Unchanged rows are copied without a shuffle, except those in
    small files, which are compacted with the new rows to keep small files from accumulating.
    """
    if table not in draft:
        draft.replace(table, incoming.hint("rebalance", *partition_by), partition_by)
    elif touched:
        existing, replaced = draft.read(table, touched), (
            incoming if replaced is None else replaced
        )
        flagged_df = with_columns(
            existing,
            _small=(
                f"_metadata.file_size < {SMALL_FILE_BYTES}"
                if existing.inputFiles()
                else "true"
            ),
        )
        candidates_df, unchanged_df = (
            df.drop("_small")
            for df in split_by_candidate_keys(flagged_df, replaced, keys, also="_small")
        )
        merged_df = upsert_rows(candidates_df, incoming, keys, replaced).hint(
            "rebalance", *partition_by
        )
        draft.replace_partitions(
            table, union_by_name([merged_df, unchanged_df]), touched
        )


def upsert_with_ids(
    existing: DataFrame,
    incoming: DataFrame,
    key: str,
    order_col: str,
    insert_only: Sequence[str] = (),
) -> DataFrame:
    """Upsert ``incoming`` into ``existing`` and assign surrogate IDs to new keys.

    ``incoming`` must have one row per ``key`` and is scanned several times. Matched rows take all incoming
    values, including nulls, but keep their ``id`` and ``insert_only`` columns. New keys get consecutive IDs
    after the current maximum, ordered by ``order_col``. Unmatched existing rows are unchanged.
    """
    max_id = existing.selectExpr("coalesce(max(id), 0)").first()[0]
    unchanged_df = existing.join(incoming, key, "anti")
    updated_df = incoming.drop(*insert_only).join(
        existing.select(key, "id", *insert_only), key
    )
    inserted_df = number_rows(
        incoming.join(existing, key, "anti"), [order_col], "id", start=max_id + 1
    )
    return union_by_name(
        df.selectExpr(*existing.columns)
        for df in (unchanged_df, updated_df, inserted_df)
    )
