"""Tests that multiline records are restored exactly and suggested comma repairs match manual corrections."""

from rotunda.plans.loads import live, live_recovery
from rotunda.plans.loads.live_sql import ROW_DISPOSITIONS
from rotunda.schemas import LIVE_CELLS, SHEET_ROW
from rotunda.sources.tables import read_table, scan_table
from rotunda.streaming.transactions import stream_live_transactions
from tests.support import (
    make_raw_table,
    rows_of,
    run_sql,
    read_sample_rows,
    settings,
    count_shuffled_rows,
    make_transaction,
)


def row_of(number, cells, sheet="2024"):
    return {
        "source_sheet": sheet,
        "source_row_number": number,
        **dict(zip(LIVE_CELLS, cells)),
    }


def test_merges_record_split_at_any_donor_column(spark):
    # The row splits are synthetic.
    records, fragments = [], []
    for index in range(6, 16):
        records.append(
            make_transaction(
                10 * index,
                **{LIVE_CELLS[index]: "two lines"},
                report_filed_date="2024-04-01",
            )
        )
        cells = [records[-1].get(column) for column in LIVE_CELLS]
        fragments += [
            row_of(10 * index, [*cells[:index], "two"]),
            row_of(10 * index + 1, ["lines", *cells[index + 1 :]]),
        ]
    unrelated = [
        make_transaction(2, transaction_date="soon"),
        make_transaction(3, transaction_id="x"),
        row_of(4, []),
        {**fragments[0], "source_row_number": 7},
        {**fragments[1], "source_row_number": 8, "source_sheet": "2025"},
    ]
    merged_df = live_recovery.merge_multiline_rows(
        make_raw_table(spark, "live_rows", fragments + unrelated)
    )
    recovered = rows_of(merged_df, "problem", *SHEET_ROW, "torn_column", *LIVE_CELLS)
    expected_df = live.clean_transactions(
        live.route_transactions(make_raw_table(spark, "live_rows", records))
    )
    assert [(*row[1:3], *row[4:]) for row in recovered if not row[0]] == rows_of(
        expected_df, *SHEET_ROW, *LIVE_CELLS
    )
    assert [row[3] for row in recovered if not row[0]] == list(LIVE_CELLS[6:16])
    assert sorted(row[1:3] for row in recovered if row[0]) == [("2024", 3), ("2025", 8)]


def test_merges_three_fragments_and_counts_unused_trailing_row(spark):
    # The row splits are synthetic.
    record = make_transaction(
        2,
        contributor_last_name="a b",
        transaction_description="c d",
        report_filed_date="2024-04-01",
    )
    cells = [record.get(column) for column in LIVE_CELLS]
    fragments = (
        [*cells[:8], "a"],
        ["b", *cells[9:22], "c"],
        ["d", *cells[23:]],
        ["and spouse"],
    )
    merged_df = live_recovery.merge_multiline_rows(
        make_raw_table(spark, "live_rows", map(row_of, range(2, 6), fragments))
    )
    columns = (
        "torn_rows",
        "unused_rows",
        "problem",
        LIVE_CELLS[8],
        LIVE_CELLS[22],
        LIVE_CELLS[-1],
    )
    assert rows_of(merged_df, *columns) == [(4, 1, None, "a b", "c d", "2024-04-01")]


def test_merges_record_with_more_line_breaks_than_columns(spark):
    # The row splits are synthetic.
    lines = [f"line{number}" for number in range(100)]
    cells = [
        make_transaction(2, report_filed_date="2024-04-01").get(column)
        for column in LIVE_CELLS
    ]
    fragments = (
        [*cells[:11], lines[0]],
        *([line] for line in lines[1:-1]),
        [lines[-1], *cells[12:]],
        *[["a", "b"]] * 50,
    )
    merged_df = live_recovery.merge_multiline_rows(
        make_raw_table(spark, "live_rows", map(row_of, range(2, 200), fragments))
    )
    columns = (
        "torn_rows",
        "unused_rows",
        "problem",
        LIVE_CELLS[11],
        "transaction_amount",
    )
    assert rows_of(merged_df, *columns) == [(150, 50, None, " ".join(lines), 10)]


def test_recovery_covers_every_truncated_sample_row(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    truncated_rows = [
        row
        for row in read_sample_rows(data_dir, "live_rows")
        if not any(map(row.get, LIVE_CELLS[23:]))
    ]
    groups = rows_of(
        live_recovery.live_torn_row_recovery(spark, data_dir),
        *SHEET_ROW,
        "torn_rows",
        "problem",
    )
    covered_keys = [
        (sheet, start + offset)
        for sheet, start, length, _ in groups
        for offset in range(length)
    ]
    assert covered_keys == sorted(
        (row["source_sheet"], row["source_row_number"]) for row in truncated_rows
    )
    assert sum(problem is None for *_, problem in groups) >= 0.95 * len(groups)


def test_comma_repairs_match_held_out_manual_corrections(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    suggestions_df = live_recovery.suggest_comma_repairs(
        live.route_transactions(read_table(spark, data_dir, "live_rows"))
    )
    corrected_df = live.read_routed(spark, data_dir).filter(
        "patched AND disposition = 'clean'"
    )
    corrected_by_key = {
        row[:2]: row[2:] for row in rows_of(corrected_df, *SHEET_ROW, *LIVE_CELLS)
    }
    # Reviewers may word the merged cell differently, so allow one mismatch per row.
    mismatch_counts = [
        sum(
            suggested != manual
            for suggested, manual in zip(row[3:], corrected_by_key[row[:2]])
        )
        for row in rows_of(suggestions_df)
        if row[:2] in corrected_by_key
    ]
    assert len(mismatch_counts) > 100
    assert sum(count <= 1 for count in mismatch_counts) >= 0.9 * len(mismatch_counts)


def test_suggests_repair_for_every_uncorrected_shifted_row(spark, sample_dir):
    _, uncorrected_keys = run_sql(
        sample_dir,
        f"""
        SELECT source_sheet, source_row_number FROM ({ROW_DISPOSITIONS}) NATURAL JOIN live_rows
        WHERE reason LIKE '%spilling%' AND overflow[1] IS NOT NULL ORDER BY ALL""",
    )
    assert uncorrected_keys
    assert (
        rows_of(
            live_recovery.live_comma_repair_suggestions(spark, sample_dir), *SHEET_ROW
        )
        == uncorrected_keys
    )


def test_corrections_above_broadcast_threshold_give_same_result_with_small_shuffle(
    spark, sample_dir
):
    live_df, corrections_df = (
        scan_table(spark, sample_dir, name)
        for name in ("live_rows", "live_corrections")
    )
    expected = rows_of(live.route_transactions(live_df, corrections_df))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "8k"}):
        routed_df = live.route_transactions(live_df, corrections_df)
        assert 0 < count_shuffled_rows(routed_df) < len(expected) / 5
        assert rows_of(routed_df) == expected


def test_stream_handles_corrections_above_broadcast_threshold(spark, tiny_dir):
    expected = rows_of(stream_live_transactions(spark, tiny_dir))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "500"}):
        assert rows_of(stream_live_transactions(spark, tiny_dir)) == expected
