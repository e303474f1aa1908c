"""Stable row numbers for the tabs of landed files.

Corrections reference rows by sheet and row number, so a number must never be reassigned. Each tab is therefore
numbered once, starting after its sheet's highest row number, and its rows keep those numbers permanently.
Files are identified by path and digest, and files that were already appended are not decoded again.

A sheet in an input table can later grow into a registered range. These collisions are reported on every run, and
both rows are kept. An ambiguous correction is applied to neither row, and both are routed to review until the
stored row is given a different sheet or row number.
"""

from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from rotunda.catalog import job
from rotunda.expressions import with_columns, literal, named
from rotunda.operators.joins import lookup
from rotunda.operators.ordering import number_rows, add_running_aggregate
from rotunda.operators.shaping import union_by_name, zero_if_null
from rotunda.operators.upsert import upsert_rows
from rotunda.plans.loads import landed
from rotunda.plans.loads.live_updates import build_prior_months_filter
from rotunda.schemas import RAW_TABLES, SHEET_ROW
from rotunda.session import run_concurrently, stage
from rotunda.sources.ranges import compute_file_digests
from rotunda.sources.raw_rows import LINEAGE_COLUMNS, REGISTRY
from rotunda.sources.store import Draft, Store, open_job_store
from rotunda.sources.tables import read_if_present, read_landed_files, scan_table

TARGET_TABLES = ("live_rows", "archive_rows")
TAB_KEY = ("file_path", "sheet_number")
SHEET_KEY = ("target_table", "source_sheet")
TAB_COLUMNS = (
    *TAB_KEY,
    *SHEET_KEY,
    "registered_in",
    "row_count",
    "row_shift",
    "first_number",
    "last_number",
)

FILE_CHANGED_MESSAGE = (
    "Changed since it was appended: its registered tabs keep their earlier rows"
)

# Bin size for the range join of rows to tabs. A sheet's ranges never overlap, so few ranges share a bin.
_RANGE_JOIN_BIN_SIZE = 1024


class RegistryInputs(NamedTuple):
    """Inputs to a run: the input table for each of ``TARGET_TABLES``, the corrections and the landed files."""

    stored: Mapping[str, DataFrame]
    corrections: DataFrame
    workbooks: DataFrame
    downloads: DataFrame


def read_registry_inputs(spark: SparkSession, data_dir: str) -> RegistryInputs:
    """Read the registry inputs from ``data_dir``, treating missing tables as empty."""
    return RegistryInputs(
        {
            name: read_if_present(spark, data_dir, name, scan_table)
            for name in TARGET_TABLES
        },
        read_if_present(spark, data_dir, "live_corrections"),
        *(
            read_landed_files(spark, data_dir, kind)
            for kind in ("workbook", "download")
        ),
    )


def _union_target_tables(tables: Mapping[str, DataFrame], *columns: str) -> DataFrame:
    return union_by_name(
        df.selectExpr(f"'{name}' AS target_table", *columns)
        for name, df in tables.items()
    )


def assign_row_ranges(tabs: DataFrame, allocated_ranges: DataFrame) -> DataFrame:
    """Add ``row_shift``, ``first_number`` and ``last_number`` to tabs that span ``first_row`` to ``last_row``.

    Tabs are ordered by landing date, path and position. Each range excludes the header row and follows both
    the sheet's preceding tabs and its highest ``last_number`` in ``allocated_ranges``.
    """
    ordered_tabs = number_rows(tabs, ["landed_on", *TAB_KEY, "target_table"], "place")
    running_totals = add_running_aggregate(
        ordered_tabs, SHEET_KEY, "place", "sum", "last_row - 1", "appended"
    )
    max_numbers = allocated_ranges.groupBy(*SHEET_KEY).agg(
        *named(highest="max(last_number)")
    )
    shifted = with_columns(
        lookup(running_totals, max_numbers, SHEET_KEY),
        row_shift="coalesce(highest, 1) + appended - last_row",
    )
    return with_columns(
        shifted,
        first_number="first_row + row_shift",
        last_number="last_row + row_shift",
    )


def _renumber_rows(table_name: str, rows: DataFrame, tabs: DataFrame) -> DataFrame:
    offsets = tabs.filter(f"target_table = '{table_name}'").select(
        *TAB_KEY, "landed_on", "row_shift", "registered_in"
    )
    renumbered = with_columns(
        lookup(rows, offsets, TAB_KEY, "inner"),
        file_row_number="source_row_number",
        source_row_number="source_row_number + row_shift",
        landed_at="CAST(landed_on AS timestamp_ntz)",
    )
    return renumbered.select(*RAW_TABLES[table_name], *LINEAGE_COLUMNS, "registered_in")


def _record_file_statuses(
    draft: Draft, fresh: DataFrame, fates: Mapping[str, DataFrame], problems: DataFrame
) -> None:
    statuses = (
        union_by_name([fresh, _union_target_tables(fates, "file_path"), problems])
        .groupBy("file_path")
        .agg(
            *named(
                **{name: f"max({name})" for name in ("landed_on", "digest", "problem")},
                **{name: f"count_if(target_table = '{name}')" for name in fates},
            )
        )
    )
    files = (
        upsert_rows(draft.read("files"), statuses, ["file_path"], fresh)
        if "files" in draft
        else statuses
    )
    draft.replace(
        "quarantine",
        draft.replace("files", files)
        .dropna(subset="problem")
        .select("file_path", "problem"),
    )


def _append_files(
    draft: Draft, inputs: RegistryInputs, stored_max_numbers: DataFrame
) -> DataFrame:
    """Append unregistered tabs and return the row ranges of all tabs."""
    file_dfs, registered_dfs, changed_dfs = [inputs.workbooks, inputs.downloads], [], []
    pending_files = compute_file_digests(union_by_name(file_dfs))
    if "tabs" in draft:
        registered_dfs = [draft.read("tabs").select(*TAB_COLUMNS, "digest")]
        pending_files = stage(
            lookup(pending_files, draft.read("files"), ["file_path", "digest"], "anti")
        )
        if pending_files.isEmpty():
            return registered_dfs[0]
        file_dfs = [lookup(df, pending_files, ["file_path"], "semi") for df in file_dfs]
        versions = registered_dfs[0].join(
            pending_files.selectExpr("file_path", "digest AS present"), "file_path"
        )
        changed_dfs = [
            versions.filter("digest != present").selectExpr(
                "file_path", f"{literal(FILE_CHANGED_MESSAGE)} AS problem"
            )
        ]
    else:
        pending_files = stage(pending_files)
    draft.facts["runs"] = run_number = draft.facts.get("runs", 0) + 1
    decoded = landed.decode_files(*file_dfs)
    # Treat a download as a single tab named after its file.
    transactions = with_columns(
        decoded.transactions,
        source_sheet="coalesce(source_sheet, file_path)",
        sheet_number="coalesce(sheet_number, 1)",
    )
    incoming_rows = dict(zip(TARGET_TABLES, (transactions, decoded.archive)))
    tabs = (
        _union_target_tables(incoming_rows, *TAB_KEY, *SHEET_ROW)
        .groupBy(*TAB_KEY, *SHEET_KEY)
        .agg(
            *named(
                row_count="count(*)",
                first_row="min(source_row_number)",
                last_row="max(source_row_number)",
            )
        )
    )
    for registered_tabs in registered_dfs:
        tabs = tabs.join(registered_tabs, list(TAB_KEY), "anti")
    numbered = assign_row_ranges(
        stage(tabs.join(pending_files, "file_path")),
        union_by_name([stored_max_numbers, *registered_dfs]),
    )
    new_tabs = stage(with_columns(numbered, registered_in=str(run_number)))
    rows_by_target = {**incoming_rows, "other_rows": decoded.other}
    problems = union_by_name([decoded.problems, *changed_dfs])
    run_concurrently(
        draft.spark,
        [
            *(
                partial(draft.append, name, _renumber_rows(name, rows, new_tabs))
                for name, rows in incoming_rows.items()
            ),
            partial(
                _record_file_statuses, draft, pending_files, rows_by_target, problems
            ),
        ],
    )
    return union_by_name([*registered_dfs, new_tabs.select(*TAB_COLUMNS, "digest")])


def _report_collisions(
    draft: Draft, inputs: RegistryInputs, tabs: DataFrame, stored_max_numbers: DataFrame
) -> DataFrame:
    """Write stored rows that fall in a registered range, and their corrections; return the tabs with both counts."""
    tab_bounds = lookup(
        tabs,
        stored_max_numbers.withColumnRenamed("last_number", "stored_end"),
        SHEET_KEY,
        "inner",
    )
    bins = stage(
        tab_bounds.filter("first_number <= stored_end").selectExpr(
            *TAB_KEY,
            *SHEET_KEY,
            "first_number",
            "last_number",
            f"explode(sequence(first_number DIV {_RANGE_JOIN_BIN_SIZE}, least(last_number, stored_end) DIV {_RANGE_JOIN_BIN_SIZE})) AS bin",
        )
    )

    def find_collisions(table_name: str) -> DataFrame:
        rows = with_columns(
            inputs.stored[table_name],
            target_table=f"'{table_name}'",
            bin=f"source_row_number DIV {_RANGE_JOIN_BIN_SIZE}",
        )
        candidates = lookup(rows, bins, [*SHEET_KEY, "bin"], "inner")
        return candidates.filter(
            "source_row_number BETWEEN first_number AND last_number"
        ).select(*TAB_KEY, *RAW_TABLES[table_name])

    draft.replace_all(
        **{f"clashing_{name}": find_collisions(name) for name in TARGET_TABLES}
    )
    live_keys = draft.read("clashing_live_rows").select(*TAB_KEY, *SHEET_ROW)
    corrections = draft.replace(
        "clashing_corrections", live_keys.join(inputs.corrections, list(SHEET_ROW))
    )
    collisions = union_by_name(
        [
            *(
                draft.read(f"clashing_{name}").select(*TAB_KEY)
                for name in TARGET_TABLES
            ),
            corrections,
        ]
    )
    counts = collisions.groupBy(*TAB_KEY).agg(
        *named(
            clashing_rows="count_if(source_sheet IS NULL)",
            clashing_corrections="count(source_sheet)",
        )
    )
    return zero_if_null(
        tabs.join(counts, list(TAB_KEY), "left"),
        "clashing_rows",
        "clashing_corrections",
    )


def update_registry(store: Store, inputs: RegistryInputs) -> None:
    """Register new tabs, including backdated ones, and report collisions in a single commit.

    The store contains ``tabs``, their ``live_rows`` and ``archive_rows``, file statuses in ``files``, problem files
    in ``quarantine``, and ``clashing_live_rows``, ``clashing_archive_rows`` and ``clashing_corrections``.
    An unreadable file is retried when its content changes. If an appended file changes, only its new tabs
    are added and it is listed in ``quarantine``; land revised rows under a new file name.
    """
    row_numbers = _union_target_tables(inputs.stored, *SHEET_ROW)
    stored_max_numbers = stage(
        row_numbers.groupBy(*SHEET_KEY).agg(
            *named(last_number="max(source_row_number)")
        )
    )
    with store.commit() as draft:
        draft.replace(
            "tabs",
            _report_collisions(
                draft,
                inputs,
                _append_files(draft, inputs, stored_max_numbers),
                stored_max_numbers,
            ),
        )


def register_landed_files(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Update a warehouse's registry so that its jobs can read the rows of all landed files."""
    update_registry(
        open_job_store(spark, out_dir, REGISTRY), read_registry_inputs(spark, data_dir)
    )


def _exclude_latest_arrivals(
    inputs: RegistryInputs, exports: DataFrame
) -> RegistryInputs:
    """Exclude the latest month of transactions and files from the latest landing date across all file kinds."""
    latest_date = (
        union_by_name([inputs.workbooks, inputs.downloads, exports])
        .selectExpr("string(max(landed_on))")
        .first()[0]
    )
    date_filter = f"landed_on < DATE '{latest_date}'" if latest_date else "false"
    live_rows = inputs.stored["live_rows"]
    return inputs._replace(
        stored={
            **inputs.stored,
            "live_rows": live_rows.filter(build_prior_months_filter(live_rows)),
        },
        workbooks=inputs.workbooks.filter(date_filter),
        downloads=inputs.downloads.filter(date_filter),
    )


@job
def row_number_registry(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assign stable row numbers to each landed tab and report collisions with stored sheets.

    A new registry is first seeded with the data preceding the latest transaction month and the latest file
    landing date. Load and review jobs that share the warehouse use its row numbers.
    """
    store = open_job_store(spark, out_dir, REGISTRY)
    inputs = read_registry_inputs(spark, data_dir)
    if "tabs" not in store:
        update_registry(
            store,
            _exclude_latest_arrivals(
                inputs, read_landed_files(spark, data_dir, "research")
            ),
        )
    update_registry(store, inputs)
    return store.read("tabs").drop("digest")
