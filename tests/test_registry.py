"""Tests that landed files keep stable row numbers and every job reads the same rows. All data is synthetic."""

from datetime import date, datetime
from unittest.mock import patch

import pytest

from rotunda.operators.constraints import ConstraintViolation
from rotunda.plans.funding import ledger, ledger_sql
from rotunda.plans.funding.landed_ledger import landed_files_to_ledger
from rotunda.plans.loads import (
    archive,
    audits,
    landed,
    live,
    live_sql,
    live_updates,
    registry,
    worklist,
)
from rotunda.schemas import SHEET_ROW
from rotunda.sources.store import open_job_store
from rotunda.sources.tables import read_landed_files
from rotunda.streaming import transactions as streams
from tests.support import (
    assert_same_rows,
    append_raw_file,
    rows_of,
    run_sql,
    read_sample_rows,
    stopping_before_commit,
    make_transaction,
)
from tests.test_landed_files import (
    LIVE_HEADERS,
    cells,
    download,
    make_rows_xml,
    write_files,
    workbook,
)


@pytest.fixture
def arguments(spark, tmp_path):
    return spark, str(tmp_path), str(tmp_path / "out")


def make_live_workbook(*rows):
    return workbook({"2024": make_rows_xml(LIVE_HEADERS, *rows)})


def make_correction(sheet, row_number, value="77", field="transaction_amount"):
    row_key = {"source_sheet": sheet, "source_row_number": row_number}
    return {
        **row_key,
        "field_name": field,
        "new_value": value,
        "reviewed_on": date(2026, 3, 1),
    }


def make_contribution(row_number):
    return {
        "source_sheet": "2012",
        "source_row_number": row_number,
        "contr_date": "2012-01-02",
        "contr_amount": "5",
    }


def test_rows_appended_after_file_registration_reach_every_job(arguments, tmp_path):
    append_raw_file(tmp_path, "live_rows", [make_transaction(2)])
    append_raw_file(tmp_path, "archive_rows", [make_contribution(2)])
    append_raw_file(
        tmp_path, "live_corrections", [make_correction("download/a.csv", 2)]
    )
    archive_workbook = workbook(
        {"2010": make_rows_xml(["ContrAmount", "ContrDate"], ["6", "2010-01-02"])}
    )
    write_files(
        tmp_path,
        {
            "download/a.csv": download(cells(9, transaction_date="3/9/2024")),
            "workbook/a.xlsx": archive_workbook,
        },
    )
    expected_before = [
        ("2010:2", 6),
        ("2012:2", 5),
        ("2024:2", 10),
        ("download/a.csv:2", 77),
    ]
    assert (
        rows_of(landed_files_to_ledger(*arguments), "source_ref", "amount")
        == expected_before
    )
    assert all(
        "funding_ledger" in path for path in ledger.read_ledger(*arguments).inputFiles()
    )

    append_raw_file(tmp_path, "live_rows", [make_transaction(3)])
    append_raw_file(tmp_path, "archive_rows", [make_contribution(3)])
    expected_after = sorted([*expected_before, ("2012:3", 5), ("2024:3", 10)])
    assert (
        rows_of(ledger.read_ledger(*arguments), "source_ref", "amount")
        == expected_after
    )
    transaction_keys = [("2024", 2), ("2024", 3), ("download/a.csv", 2)]
    for job in (
        live_updates.live_restatement_collapse,
        live.live_row_routing,
        live.live_transactions_load,
    ):
        assert rows_of(job(*arguments), *SHEET_ROW) == transaction_keys
    for job in (archive.archive_classification, archive.archive_contributions_load):
        assert rows_of(job(*arguments), *SHEET_ROW) == [
            ("2010", 2),
            ("2012", 2),
            ("2012", 3),
        ]
    assert rows_of(
        live.live_disposition_counts(*arguments), "clean_rows", "patched_rows"
    ) == [(1, 1), (2, 0), (3, 1)]
    assert rows_of(live.live_patch_audit(*arguments), "old_value", "outcome") == [
        ("10", "changed")
    ]
    assert ("3/9/2024", 1) in rows_of(
        audits.date_text_audit(*arguments), "raw_text", "row_count"
    )


def test_row_number_collisions_preserve_rows_and_correction_targets(
    arguments, tmp_path
):
    spark, _, out_dir = arguments
    append_raw_file(tmp_path, "live_rows", [make_transaction(2)])
    append_raw_file(
        tmp_path,
        "live_corrections",
        [make_correction("2024", 3), make_correction("2024", 5, "88")],
    )
    write_files(
        tmp_path,
        {"workbook/a.xlsx": make_live_workbook(cells(13), cells(14), cells(15))},
    )
    assert rows_of(
        worklist.live_review_worklist(*arguments),
        "source_row_number",
        "correction_outcomes",
    ) == [
        (3, ["changed"]),
        (5, ["changed"]),
    ]

    append_raw_file(tmp_path, "live_rows", [make_transaction(3), make_transaction(4)])
    assert rows_of(
        landed_files_to_ledger(*arguments), "source_ref", "amount", "file_path"
    ) == [
        ("2024:2", 10, None),
        ("2024:4", 10, None),
        ("2024:4", 10, "workbook/a.xlsx"),
        ("2024:5", 88, "workbook/a.xlsx"),
    ]
    review_df = live.review_output(
        open_job_store(spark, out_dir, "live_transactions_load").read("outputs")
    )
    assert rows_of(
        review_df, "transaction_id", "transaction_amount", "review_reason LIKE '%share'"
    ) == [
        ("13", "10", True),
        ("3", "10", True),
    ]
    assert rows_of(live.live_patch_audit(*arguments), "outcome") == [
        ("ambiguous",),
        ("ambiguous",),
        ("changed",),
    ]
    store = open_job_store(spark, out_dir, "row_number_registry")
    range_columns = (
        "first_number",
        "last_number",
        "clashing_rows",
        "clashing_corrections",
    )
    assert rows_of(store.read("tabs"), *range_columns) == [(3, 5, 2, 1)]
    assert rows_of(store.read("clashing_live_rows"), "transaction_id") == [
        ("3",),
        ("4",),
    ]
    assert rows_of(store.read("clashing_corrections"), "file_path", "new_value") == [
        ("workbook/a.xlsx", "77")
    ]


def test_decodes_only_new_or_changed_files_and_numbers_only_new_tabs(
    arguments, tmp_path
):
    spark, _, out_dir = arguments

    def register(files):
        write_files(tmp_path, files)
        with patch.object(
            landed, "decode_files", wraps=landed.decode_files
        ) as decode_spy:
            registry.register_landed_files(*arguments)
        return [
            path
            for call in decode_spy.call_args_list
            for df in call.args
            for (path,) in rows_of(df, "file_path")
        ]

    first = "workbook/2026-02-01/a.xlsx"
    truncated = "workbook/2026-02-01/b.xlsx"
    backdated = "workbook/2026-01-01/c.xlsx"
    assert register(
        {first: make_live_workbook(cells(1), cells(2)), truncated: b"PK"}
    ) == [first, truncated]
    assert register({}) == []
    revised = workbook(
        {
            "2024": make_rows_xml(LIVE_HEADERS, cells(8)),
            "2025": make_rows_xml(LIVE_HEADERS, cells(5)),
        }
    )
    with stopping_before_commit("row_number_registry"):
        register(
            {
                backdated: make_live_workbook(cells(3)),
                truncated: make_live_workbook(cells(4)),
                first: revised,
            }
        )
    assert register({}) == [backdated, first, truncated]

    store = open_job_store(spark, out_dir, "row_number_registry")
    assert rows_of(
        store.read("live_rows"), *SHEET_ROW, "transaction_id", "registered_in"
    ) == [
        ("2024", 2, "1", 1),
        ("2024", 3, "2", 1),
        ("2024", 4, "3", 2),
        ("2024", 5, "4", 2),
        ("2025", 2, "5", 2),
    ]
    assert rows_of(store.read("quarantine")) == [(first, registry.FILE_CHANGED_MESSAGE)]
    assert store.read("files").count() == 3


def test_incremental_refresh_ingests_backdated_file_exactly_once(arguments, tmp_path):
    def run_refresh():
        return rows_of(
            live_updates.live_incremental_refresh(*arguments),
            "transaction_id",
            "merge_action",
        )

    append_raw_file(tmp_path, "live_rows", [make_transaction(2)])
    append_raw_file(tmp_path, "live_corrections", [])
    assert run_refresh() == [(2, "inserted")]
    write_files(tmp_path, {"download/2020-01-01/a.csv": download(cells(9))})
    registry.register_landed_files(*arguments)
    assert run_refresh() == [(2, "kept"), (9, "inserted")]
    append_raw_file(tmp_path, "live_rows", [make_transaction(3)])
    assert run_refresh() == [(2, "kept"), (3, "inserted"), (9, "kept")]


def test_stream_ingests_registered_rows_once_and_ignores_uncommitted_rows(
    arguments, tmp_path
):
    def run_stream():
        return rows_of(
            streams.stream_live_transactions(*arguments),
            "transaction_id",
            "transaction_amount",
        )

    append_raw_file(tmp_path, "live_rows", [make_transaction(2)])
    append_raw_file(
        tmp_path, "live_corrections", [make_correction("download/a.csv", 2)]
    )
    write_files(tmp_path, {"download/a.csv": download(cells(9))})
    with stopping_before_commit("row_number_registry"):
        registry.register_landed_files(*arguments)
    assert run_stream() == [(2, 10)]
    registry.register_landed_files(*arguments)
    assert run_stream() == [(2, 10), (9, 77)]
    append_raw_file(tmp_path, "live_rows", [make_transaction(3)])
    write_files(tmp_path, {"workbook/b.xlsx": make_live_workbook(cells(13))})
    registry.register_landed_files(*arguments)
    assert run_stream() == [(2, 10), (3, 10), (9, 77), (13, 10)]


def test_streaming_totals_start_from_files_and_pick_up_table_created_later(
    arguments, tmp_path
):
    def run_stream():
        return rows_of(
            streams.stream_filer_monthly_totals(*arguments),
            "transactions",
            "net_amount",
        )

    write_files(tmp_path, {"download/2024-04-01/a.csv": download(cells(8), cells(9))})
    registry.register_landed_files(*arguments)
    assert run_stream() == [(2, 20)]
    restated = make_transaction(
        2, transaction_id="9", transaction_amount="5", landed_at=datetime(2025, 1, 1)
    )
    append_raw_file(tmp_path, "live_rows", [restated])
    assert run_stream() == [(2, 15)]


def test_routed_row_count_mismatch_raises(spark):
    counts_df = spark.sql(
        "SELECT NULL AS source_sheet, 3 AS clean_rows, 1 AS review_rows, 0 AS excluded_rows"
    )
    worklist.require_all_rows_routed(counts_df, 4)
    with pytest.raises(ConstraintViolation, match="5 transactions were read, but 4"):
        worklist.require_all_rows_routed(counts_df, 5)


@pytest.fixture(scope="module")
def sample_tabs(spark, sample_dir):
    """Return each sample tab's rows, keyed and sorted by (landing date, file path, tab position, target table)."""
    landing_dates = {
        row["file_path"]: row["landed_on"]
        for row in read_sample_rows(sample_dir, "source_files")
    }
    decoded = landed.decode_files(
        *(
            read_landed_files(spark, sample_dir, kind)
            for kind in ("workbook", "download")
        )
    )
    tabs = {}
    for target, df in zip(
        registry.TARGET_TABLES, (decoded.transactions, decoded.archive)
    ):
        for row in df.collect():
            tab_key = (
                landing_dates[row.file_path],
                row.file_path,
                row.sheet_number or 1,
                target,
            )
            tabs.setdefault(tab_key, []).append(
                row.asDict() | {"source_sheet": row.source_sheet or row.file_path}
            )
    return dict(sorted(tabs.items()))


def append_tabs_incrementally(tables, tabs):
    """Append each tab to ``tables`` in place, yielding (path, position, target, renumbered rows)."""
    for (landed_on, path, position, target), rows in tabs.items():
        used_numbers = [
            row["source_row_number"]
            for row in tables[target]
            if row["source_sheet"] == rows[0]["source_sheet"]
        ]
        renumbered_rows = [
            row
            | {
                "source_row_number": row["source_row_number"]
                + max(used_numbers, default=1)
                - 1,
                "landed_at": datetime(landed_on.year, landed_on.month, landed_on.day),
                "origin": (path, position, row["source_row_number"]),
            }
            for row in rows
        ]
        tables[target] += renumbered_rows
        yield path, position, target, renumbered_rows


@pytest.fixture(scope="module")
def extended(sample_dir, sample_tabs, tmp_path_factory):
    """Return a directory of sample tables with all tabs appended, and row origins by (table, sheet, row number)."""
    data_dir = tmp_path_factory.mktemp("extended")
    tables = {
        name: read_sample_rows(sample_dir, name) for name in registry.TARGET_TABLES
    }
    origins = {
        (target, row["source_sheet"], row["source_row_number"]): row["origin"]
        for *_, target, rows in append_tabs_incrementally(tables, sample_tabs)
        for row in rows
    }
    for name in (*tables, "live_corrections", "legacy_responses"):
        append_raw_file(
            data_dir, name, tables.get(name) or read_sample_rows(sample_dir, name)
        )
    return data_dir, origins


def test_sample_ledger_and_worklist_match_reference_sql(
    spark, sample_dir, extended, tmp_path
):
    (reference_dir, origins), arguments = extended, (spark, sample_dir, str(tmp_path))
    paths = {
        (name.removesuffix("_rows"), f"{sheet}:{n}"): origin[0]
        for (name, sheet, n), origin in origins.items()
    }
    expected_entries = [
        (*row, paths.get(row[:2]))
        for row in run_sql(reference_dir, ledger_sql.LEDGER)[1]
    ]
    assert {row[0] for row in expected_entries if row[-1]} == {"live", "archive"}
    assert_same_rows(landed_files_to_ledger(*arguments).collect(), expected_entries)

    worklist_df = worklist.live_review_worklist(*arguments)
    assert_same_rows(
        worklist_df.collect(),
        [
            (*row[:5], *origins.get(("live_rows", *row[:2]), [None] * 3), *row[5:])
            for row in run_sql(reference_dir, live_sql.REVIEW_WORKLIST)[1]
        ],
    )
    assert {"no_row", "review", "excluded", "clean"} == {
        row.disposition for row in worklist_df.collect()
    }
    outputs_df = open_job_store(spark, str(tmp_path), "live_transactions_load").read(
        "outputs"
    )
    routing_columns = (*SHEET_ROW, "disposition", "reason", "file_path")
    is_rejected = "disposition IN ('review', 'excluded')"
    assert rows_of(worklist_df.filter(is_rejected), *routing_columns) == rows_of(
        outputs_df.filter(is_rejected), *routing_columns
    )
    store = open_job_store(spark, str(tmp_path), "live_review_worklist")
    for table, sql in (
        ("patch_audit", live_sql.PATCH_OUTCOMES),
        ("disposition_counts", live_sql.DISPOSITION_COUNTS),
    ):
        assert_same_rows(store.read(table).collect(), run_sql(reference_dir, sql)[1])
    review_columns = (*SHEET_ROW, "transaction_date", "overflow")
    assert rows_of(
        store.read("worklist").filter("disposition = 'review'"), *review_columns
    ) == rows_of(live.review_output(outputs_df), *review_columns)


def test_sample_registry_matches_two_run_sequential_replay(
    spark, sample_dir, sample_tabs, tmp_path
):
    stored = {
        name: read_sample_rows(sample_dir, name)
        for name in (*registry.TARGET_TABLES, "live_corrections")
    }
    max_landed_at = max(row["landed_at"] for row in stored["live_rows"])
    cutoff = datetime(max_landed_at.year, max_landed_at.month, 1)
    max_landed_on = max(
        row["landed_on"] for row in read_sample_rows(sample_dir, "source_files")
    )
    ingested = {"live_rows": [], "archive_rows": list(stored["archive_rows"])}
    expected = []
    for run in (1, 2):
        ingested["live_rows"] += [
            row
            for row in stored["live_rows"]
            if (row["landed_at"] < cutoff) == (run == 1)
        ]
        tabs = {
            tab_key: rows
            for tab_key, rows in sample_tabs.items()
            if (tab_key[0] < max_landed_on) == (run == 1)
        }
        for path, position, target, rows in append_tabs_incrementally(ingested, tabs):
            sheet, row_numbers = rows[0]["source_sheet"], [
                row["source_row_number"] for row in rows
            ]
            stored_numbers = (
                row["source_row_number"]
                for row in stored[target]
                if row["source_sheet"] == sheet
            )
            collisions = [
                number
                for number in stored_numbers
                if min(row_numbers) <= number <= max(row_numbers)
            ]
            ambiguous_corrections = [
                row
                for row in stored["live_corrections"]
                if target == "live_rows"
                and row["source_sheet"] == sheet
                and row["source_row_number"] in collisions
            ]
            expected.append(
                (
                    path,
                    position,
                    target,
                    sheet,
                    run,
                    len(rows),
                    row_numbers[0] - rows[0]["origin"][2],
                    min(row_numbers),
                    max(row_numbers),
                    len(collisions),
                    len(ambiguous_corrections),
                )
            )
    assert any(row[-2] for row in expected)

    with stopping_before_commit("row_number_registry", allowed=1):
        registry.row_number_registry(spark, sample_dir, str(tmp_path))
    for _ in range(2):
        assert_same_rows(
            registry.row_number_registry(spark, sample_dir, str(tmp_path)).collect(),
            expected,
        )
