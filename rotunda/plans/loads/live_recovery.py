"""Suggest fixes for rows that the standard repair cannot handle, so reviewers can approve them instead of retyping.

Each candidate repair of a malformed row is run through the standard validation checks. This module never
modifies a load; an accepted suggestion is added to the corrections table like any other correction.
"""

from pyspark.sql import DataFrame, SparkSession

from rotunda.catalog import job
from rotunda.expressions import with_columns, sql_literals, named
from rotunda.functions.numbers import parse_integer
from rotunda.operators.dedup import keep_first
from rotunda.operators.joins import lookup
from rotunda.operators.ordering import add_running_aggregate
from rotunda.operators.repair import has_overflow
from rotunda.operators.shaping import union_by_name
from rotunda.plans.loads import live
from rotunda.schemas import LIVE_CELLS, SHEET_ROW
from rotunda.session import materialize, stage
from rotunda.sources.raw_rows import read_raw_rows

_NUM_CELLS = len(LIVE_CELLS)
_CELLS = f"array({', '.join(LIVE_CELLS)})"
_SPLIT_COLUMN_NAME = f"element_at(array({sql_literals(LIVE_CELLS)}), seam)"
_IS_SHORT = f"{LIVE_CELLS[-1]} IS NULL AND NOT {has_overflow()}"
_IS_RECORD_START = f"""parsed_type IN ({sql_literals(live.MONEY_TYPES + live.BALANCE_TYPES)})
    OR parsed_id != '' AND {parse_integer("filing_entity_id", "bigint")} IS NOT NULL"""

# Coarse signature of a cell value: the class of its first character and its length, capped at 12.
_CELL_SIGNATURE = """concat_ws(':', CASE
    WHEN ascii(cell) BETWEEN 48 AND 57 THEN 'digit' WHEN ascii(cell) BETWEEN 65 AND 90 THEN 'capital'
    WHEN ascii(cell) BETWEEN 97 AND 122 THEN 'small' END, string(IF(length(cell) > 12, 12, length(cell))))"""


def _route_repair_candidates(candidates: DataFrame) -> DataFrame:
    """Expand each candidate's variable-length ``cells`` array into a transaction row and validate it."""
    expanded = with_columns(
        candidates,
        **{col: f"get(cells, {index})" for index, col in enumerate(LIVE_CELLS)},
        overflow=f"slice(cells, {_NUM_CELLS + 1}, size(cells))",
    )
    return live.route_transactions(expanded)


def _find_fragment_runs(raw_rows: DataFrame) -> DataFrame:
    """Return the ``cells`` of consecutive fragments and the short row before them, with each run's ``first_row``."""
    short_rows = live.route_transactions(raw_rows.filter(_IS_SHORT))
    flagged = stage(
        short_rows.select(
            *SHEET_ROW,
            *named(cells=_CELLS, is_scrap=f"({_IS_RECORD_START}) IS NOT TRUE"),
        )
    )
    fragments = flagged.filter("is_scrap")
    preceding_keys = fragments.selectExpr(
        "source_sheet", "source_row_number - 1 AS source_row_number"
    )
    run_starts = lookup(
        lookup(preceding_keys, fragments, SHEET_ROW, "anti"), flagged, SHEET_ROW
    )
    run_rows = materialize(
        union_by_name([with_columns(run_starts, opens="-source_row_number"), fragments])
    )
    with_run_start = add_running_aggregate(
        run_rows, ["source_sheet"], "source_row_number", "min", "opens", "opened"
    )
    return with_run_start.filter("cells IS NOT NULL").selectExpr(
        *SHEET_ROW, "cells", "-opened AS first_row"
    )


def _merge_cells(cells: str, split_position: str, fragment: str) -> str:
    """Build SQL that truncates ``cells`` at ``split_position`` and appends ``fragment``, merging the boundary cells."""
    merged_cell = (
        f"nullif(concat_ws(' ', get({cells}, {split_position} - 1), {fragment}[0]), '')"
    )
    return f"slice({cells}, 1, {split_position} - 1) || array({merged_cell}) || slice({fragment}, 2, {_NUM_CELLS})"


def _last_non_null_position(cells: str) -> str:
    return f"array_max(transform({cells}, (cell, place) -> IF(cell IS NULL, 1, place + 1)))"


def merge_multiline_rows(raw_rows: DataFrame) -> DataFrame:
    """Merge each run of raw rows split by embedded line breaks into one row, keyed by its first row number.

    A line break inside a cell ends the row early, and the record continues on the next row as a fragment: a
    short row without IDs or a type. The first break can be in the first row's last non-null cell or any later
    one; the earliest position that fails the fewest checks is reported as ``torn_column``. Fragments are appended
    until the last cell is populated. ``torn_rows`` counts the rows in the run and ``unused_rows`` those left over.

    Values are standardized. Runs that produce no valid transaction are also returned, with a ``problem``.
    Corrections are not applied, because they refer to a fragment's shifted columns rather than its true ones.
    """
    # Once earlier rows supply a full record's cells, later fragments cannot belong to it and are only counted.
    sized = with_columns(
        materialize(_find_fragment_runs(raw_rows)),
        gain=f"{_last_non_null_position('cells')} - 1",
    )
    totals = add_running_aggregate(
        sized,
        ["source_sheet", "first_row"],
        "source_row_number",
        "sum",
        "gain",
        "gained",
    )
    fragment_expr = (
        f"IF(gained - gain < {_NUM_CELLS}, struct(source_row_number, cells), NULL)"
    )
    runs = totals.groupBy("source_sheet", "first_row").agg(
        *named(
            source_row_number="min(source_row_number)",
            torn_rows="count(*)",
            pieces=f"sort_array(collect_list({fragment_expr})).cells",
        )
    )
    splits = with_columns(
        runs,
        seam=f"explode(sequence({_last_non_null_position('pieces[0]')}, {_NUM_CELLS}))",
    )
    next_split = f"IF(record.used = 1, seam, {_last_non_null_position('record.cells')})"
    append_expr = f"struct({_merge_cells('record.cells', next_split, 'piece')} AS cells, record.used + 1 AS used)"
    record_expr = f"""aggregate(slice(pieces, 2, size(pieces)), struct(pieces[0] AS cells, 1 AS used),
        (record, piece) -> IF({_last_non_null_position('record.cells')} < {_NUM_CELLS}, {append_expr}, record))"""
    candidates = _route_repair_candidates(
        with_columns(
            with_columns(splits, record=record_expr).drop("pieces"),
            cells="record.cells",
        )
    )
    failure_count = "coalesce(array_size(split(reason, '; ')), 0)"
    best = keep_first(
        candidates, SHEET_ROW, [failure_count, f"{LIVE_CELLS[-1]} IS NULL", "seam"]
    )
    return live.standardize_transactions(best).select(
        *SHEET_ROW,
        "torn_rows",
        *named(
            unused_rows="torn_rows - record.used",
            torn_column=f"IF(record.used > 1, {_SPLIT_COLUMN_NAME}, NULL)",
            problem="IF(record.used > 1, reason, 'The scraps continue no record')",
        ),
        *LIVE_CELLS,
    )


def suggest_comma_repairs(routed: DataFrame) -> DataFrame:
    """Return the most likely ``split_column`` and the repaired values for each review row with one extra cell.

    An unquoted comma splits a cell in two. Many candidate merges pass validation, so candidates are
    ranked by how often their cell signatures occur in the same columns of clean rows. The fragment
    after the comma is excluded from scoring.
    """

    def explode_signatures(df: DataFrame, cells: str, *key_columns: str) -> DataFrame:
        return df.selectExpr(
            *key_columns, f"posexplode({cells}) AS (place, cell)"
        ).selectExpr(*key_columns, "place", f"{_CELL_SIGNATURE} AS shape")

    baseline = (
        explode_signatures(routed.filter("disposition = 'clean'"), _CELLS)
        .groupBy("place", "shape")
        .count()
    )
    splits = routed.filter(
        "disposition = 'review' AND get(overflow, 0) IS NOT NULL"
    ).selectExpr(
        *SHEET_ROW,
        f"concat({_CELLS}, overflow) AS found",
        f"explode(sequence(1, {_NUM_CELLS})) AS seam",
    )
    trailing_cells = "slice(found, seam + 2, size(found))"
    repaired = with_columns(
        splits,
        cells=f"slice(found, 1, seam - 1) || array(array_join(slice(found, seam, 2), ',', '')) || {trailing_cells}",
        without_fragment=f"slice(slice(found, 1, seam) || {trailing_cells}, 1, {_NUM_CELLS})",
    )
    repair_key = (*SHEET_ROW, "seam")
    valid = _route_repair_candidates(repaired).filter("disposition = 'clean'")
    candidates = materialize(
        valid.selectExpr(*repair_key, *LIVE_CELLS, "without_fragment")
    )
    frequencies = lookup(
        explode_signatures(candidates, "without_fragment", *repair_key),
        baseline,
        ["place", "shape"],
    )
    scores = frequencies.groupBy(*repair_key).agg(
        *named(score="sum(CAST(ln(coalesce(count, 0.5D)) AS decimal(9,6)))")
    )
    best = keep_first(scores, SHEET_ROW, ["score DESC", "seam"])
    return candidates.join(best, list(repair_key)).selectExpr(
        *SHEET_ROW, f"{_SPLIT_COLUMN_NAME} AS split_column", *LIVE_CELLS
    )


@job
def live_torn_row_recovery(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Reassemble transactions split across rows by embedded line breaks, and report those that remain invalid."""
    return merge_multiline_rows(read_raw_rows(spark, data_dir, out_dir, "live_rows"))


@job
def live_comma_repair_suggestions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Suggest which cell an unquoted comma split, for overflow rows that are still awaiting a correction."""
    return suggest_comma_repairs(live.read_routed(spark, data_dir, out_dir))
