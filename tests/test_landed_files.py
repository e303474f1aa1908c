"""Tests for workbook and CSV ingestion: exact round trips, corrupt files and reloads."""

import csv
import io
import re
import zipfile
from decimal import Decimal
from html import escape, unescape
from pathlib import Path

import pytest

from rotunda.plans.loads import landed, live
from rotunda.plans.loads.archive_sql import STANDARD_CONTRIBUTIONS
from rotunda.plans.loads.live_sql import CLEAN_TRANSACTIONS
from rotunda.schemas import ARCHIVE_HEADERS, LIVE_CELLS
from rotunda.sources.store import open_job_store
from rotunda.sources.workbooks import MISSING_VALUES
from tests.support import (
    assert_same_rows,
    append_raw_file,
    rows_of,
    run_sql,
    read_sample_rows,
    make_transaction,
)

LIVE_HEADERS = ["Filing Entity ID", *LIVE_CELLS[1:]]
MAIN = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def workbook(sheets: dict[str, str], shared_strings: str = "") -> bytes:
    """Build an XLSX workbook from each sheet's row XML. Worksheet parts are numbered in reverse sheet order."""
    parts = {
        name: f"worksheets/sheet{len(sheets) - index}.xml"
        for index, name in enumerate(sheets)
    }
    sheets_xml = "".join(
        f'<sheet name="{name}" r:id="{part}"/>' for name, part in parts.items()
    )
    rels_xml = "".join(
        f'<Relationship Id="{part}" Type="{RELATIONSHIPS_NAMESPACE}/worksheet" Target="/xl/{part}"/>'
        for part in parts.values()
    )
    rels_xml += f'<Relationship Id="s" Type="{RELATIONSHIPS_NAMESPACE}/sharedStrings" Target="strings.xml"/>'
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zip_file:
        zip_file.writestr(
            "xl/workbook.xml",
            f'<workbook {MAIN} xmlns:r="{RELATIONSHIPS_NAMESPACE}"><sheets>{sheets_xml}</sheets></workbook>',
        )
        zip_file.writestr(
            "xl/_rels/workbook.xml.rels",
            f'<Relationships xmlns="{RELATIONSHIPS_NAMESPACE}">{rels_xml}</Relationships>',
        )
        zip_file.writestr("xl/strings.xml", f"<sst {MAIN}>{shared_strings}</sst>")
        for name, rows_xml in sheets.items():
            zip_file.writestr(
                f"xl/{parts[name]}",
                f"<worksheet {MAIN}><sheetData>{rows_xml}</sheetData></worksheet>",
            )
    return buffer.getvalue()


def make_rows_xml(*rows) -> str:
    """Build row XML using inline strings and no cell references."""

    def make_cell_xml(value):
        return f'<c t="inlineStr"><is><t>{escape(value or "")}</t></is></c>'

    return "".join(f"<row>{''.join(map(make_cell_xml, row))}</row>" for row in rows)


def download(*records) -> bytes:
    buffer = io.StringIO()
    csv.writer(buffer).writerows([LIVE_HEADERS, *records])
    return buffer.getvalue().encode()


def cells(transaction_id, **changes) -> list:
    return [
        make_transaction(transaction_id, **changes).get(column) for column in LIVE_CELLS
    ]


def write_files(data_dir: Path, files: dict[str, bytes]) -> str:
    for name, content in files.items():
        path = data_dir / "source_files" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
    return str(data_dir)


def test_workbook_ingest_reads_all_cell_types(spark, tmp_path):
    rows_xml = """
        <row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="str"><v>N/A</v></c><c r="AA1"><v>7</v></c></row>
        <row r="2"><c r="A2" t="s"><v>1</v></c><c r="B2"><f>1+1</f><v>2.50</v></c><c r="AB2" t="b"><v>1</v></c></row>
        <row r="3"><c r="A3" t="e"><v>#N/A</v></c><c r="B3" t="s"/></row>
        <row r="9"><c r="AA9" t="inlineStr"><is><t> NA </t></is></c></row>"""
    shared_strings = "<si><t>Name</t></si><si><r><t>A &amp; </t></r><r><t>B</t></r><rPh><t>sound</t></rPh></si>"
    valid_xlsx = workbook(
        {
            "Empty": "",
            " 2024\xa0": rows_xml,
            "Headless": '<row r="2"><c><v>5</v></c></row>',
        },
        shared_strings,
    )
    data_dir = write_files(
        tmp_path,
        {
            "workbook/a b+c.xlsx": valid_xlsx,
            "workbook/cut.xlsx": valid_xlsx[:-40],
            "workbook/half.xlsx": workbook(
                {"Fine": make_rows_xml(["h"], ["v"]), "Torn": "<row>"}
            ),
        },
    )
    assert rows_of(
        landed.workbook_sheet_ingest(spark, data_dir, str(tmp_path / "out"))
    ) == [
        (
            "workbook/a b+c.xlsx",
            2,
            "2024",
            2,
            ["Name", "7"],
            ["A & B", None],
            ["2.50", "1"],
        ),
        ("workbook/a b+c.xlsx", 2, "2024", 9, ["Name", "7"], [None, " NA "], []),
        ("workbook/a b+c.xlsx", 3, "Headless", 2, [], [], ["5"]),
    ]
    quarantine_df = open_job_store(
        spark, str(tmp_path / "out"), "workbook_sheet_ingest"
    ).read("quarantine")
    assert rows_of(quarantine_df, "file_path") == [
        ("workbook/cut.xlsx",),
        ("workbook/half.xlsx",),
    ]


def test_csv_ingest_preserves_ragged_and_malformed_records(spark, tmp_path):
    # The invalid UTF-8 sequences are synthetic: a curly apostrophe missing its first or last byte.
    ragged_csv = download(
        ["a", 'two\r\nlines, "quoted"'],
        [],
        [""],
        ["x" * 200_000, *[""] * 27, "", "y", "z"],
    )
    data_dir = write_files(
        tmp_path,
        {
            "download/good.csv": b"\xef\xbb\xbf"
            + ragged_csv
            + b"\x80\x99Dell,\xe2\x80!\n",
            "download/error.csv": b"Service unavailable",
            "download/narrow.csv": b"Filing Entity ID,b\n1,2",
        },
    )
    result_df = landed.bulk_csv_ingest(spark, data_dir, str(tmp_path / "out"))
    assert rows_of(result_df, "source_row_number", *LIVE_CELLS[:2], "overflow") == [
        (2, "a", 'two\r\nlines, "quoted"', []),
        (3, None, None, []),
        (4, "x" * 200_000, None, ["y", "z"]),
        (5, "��Dell", "��!", []),
    ]
    assert (
        open_job_store(spark, str(tmp_path / "out"), "bulk_csv_ingest")
        .read("quarantine")
        .count()
        == 2
    )


def test_bare_carriage_return_is_preserved_in_field(spark, tmp_path):
    data_dir = write_files(
        tmp_path, {"download/a.csv": download() + b'1,a\rb,c\n2,"d\re"\r\n'}
    )
    result_df = landed.bulk_csv_ingest(spark, data_dir)
    assert rows_of(result_df, "source_row_number", *LIVE_CELLS[:3]) == [
        (2, "1", "a\rb", "c"),
        (3, "2", "d\re", None),
    ]


def test_load_reports_every_file_and_reload_rewrites_only_changed_partition(
    spark, tmp_path
):
    def load_and_count_clean_rows(files):
        data_dir = write_files(tmp_path / "in %41", files)
        return dict(
            rows_of(
                landed.landed_files_load(spark, data_dir, out_dir),
                "file_path",
                "clean_rows",
            )
        )

    out_dir = str(tmp_path / "out")
    valid_csv = download(cells(1))
    readable = [
        f"download/2026-{name}.csv"
        for name in ("01-01/download/a", "02-01/download/a", "02-01/_export")
    ]
    unreadable = [
        "download/.partial.csv",
        "download/empty.csv",
        "workbook/_SUCCESS",
        "workbook/empty.xlsx",
    ]
    expected = dict.fromkeys(readable, 1) | dict.fromkeys(unreadable, 0)
    assert (
        load_and_count_clean_rows(
            {
                **dict.fromkeys(unreadable, b""),
                **dict.fromkeys([*readable, unreadable[0]], valid_csv),
            }
        )
        == expected
    )
    store_before = open_job_store(spark, out_dir, "landed_files_load")
    assert [
        path for (path,) in rows_of(store_before.read("quarantine"), "file_path")
    ] == unreadable

    assert load_and_count_clean_rows({}) == expected
    assert load_and_count_clean_rows(
        {readable[1]: download(cells(1), cells(2))}
    ) == expected | {readable[1]: 2}
    store_after = open_job_store(spark, out_dir, "landed_files_load")
    assert (store_after.version, store_after.read("outputs").count()) == (2, 4)
    unchanged_partitions = [
        folder
        for folder in store_after.folders("outputs")
        if folder.startswith(store_before.folders("outputs")[0])
    ]
    assert [folder[-10:] for folder in unchanged_partitions] == ["2026-01-01"]


def test_reload_replaces_only_rows_from_reloaded_files(spark, tmp_path):
    workbook_bytes = workbook(
        {
            "2024": make_rows_xml(
                LIVE_HEADERS, cells(1), cells(2, transaction_date="soon")
            ),
            "2010": make_rows_xml(
                ["ContrAmount", "CandLast"], ["5", "Lee,"], ["n/a", "Kim"]
            ),
            "2012": make_rows_xml(["Party", "ContrAmount"], ["REP", "-1.5"]),
            "Notes": make_rows_xml(["Note"], ["hello"]),
        }
    )
    out_dir = str(tmp_path / "out")
    initial_dir = write_files(
        tmp_path / "1",
        {
            "workbook/a.xlsx": workbook_bytes,
            "download/b.csv": download(cells(3), cells(4)),
            "download/c.csv": b"?",
        },
    )
    assert rows_of(landed.landed_files_load(spark, initial_dir, out_dir)) == [
        ("download/b.csv", 2, 0, 0, 0, 20),
        ("download/c.csv", 0, 0, 0, 0, 0),
        ("workbook/a.xlsx", 1, 1, 3, 1, Decimal("13.5")),
    ]
    landed.landed_files_load(
        spark,
        write_files(
            tmp_path / "2",
            {"download/b.csv": download(), "download/c.csv": download(cells(5))},
        ),
        out_dir,
    )
    store = open_job_store(spark, out_dir, "landed_files_load")
    assert rows_of(
        live.clean_output(store.read("outputs")), "transaction_id", "file_path"
    ) == [
        (1, "workbook/a.xlsx"),
        (5, "download/c.csv"),
    ]
    assert rows_of(store.read("archive"), "report_year", "cand_last", "party") == [
        (2010, "Kim", None),
        (2010, "Lee", None),
        (2012, None, "Republican"),
    ]
    assert (store.read("files").count(), store.read("quarantine").count()) == (3, 0)


def sheet_rows_by_pattern(path, content):
    """Yield sheet rows using a regex-based reference parser that relies on the sample workbooks' uniform XML."""
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return
    zip_file = zipfile.ZipFile(io.BytesIO(content))
    parts = {name: zip_file.read(name).decode() for name in zip_file.namelist()}

    def extract_text(xml):
        return unescape(re.sub("<[^>]*>", "", xml))

    shared_strings = [
        extract_text(item)
        for item in re.findall(
            "(?s)<si>(.*?)</si>", parts.get("xl/sharedStrings.xml", "")
        )
    ]
    targets = dict(
        re.findall('Id="(.*?)".*?Target="(.*?)"', parts["xl/_rels/workbook.xml.rels"])
    )
    for sheet_number, (name, rel_id) in enumerate(
        re.findall('<sheet name="(.*?)".*?r:id="(.*?)"', parts["xl/workbook.xml"]), 1
    ):
        cells_by_row = {}
        for column, row_number, attributes, xml in re.findall(
            r'(?s)<c r="([A-Z]+)(\d+)"([^>/]*)>(.*?)</c>',
            parts["xl/" + targets[rel_id]],
        ):
            value = (
                shared_strings[int(extract_text(xml))]
                if 't="s"' in attributes
                else extract_text(xml)
            )
            if value not in MISSING_VALUES:
                cells_by_row.setdefault(int(row_number), {})[column] = value
        headers = cells_by_row.pop(1, {})
        for row_number, values in cells_by_row.items():
            overflow = [
                value for column, value in values.items() if column not in headers
            ]
            yield path, sheet_number, name.strip(), row_number, list(
                headers.values()
            ), list(map(values.get, headers)), overflow


def download_rows(path, content):
    header, *records = filter(
        None,
        csv.reader(io.StringIO(content.decode("utf-8-sig", "replace"), newline="")),
    )
    for row_number, fields in enumerate(records if len(header) == 28 else [], 2):
        yield path, row_number, *(
            field or None for field in (fields + [""] * 28)[:28]
        ), list(filter(None, fields[28:]))


@pytest.fixture(scope="module")
def decoded(sample_dir):
    files = read_sample_rows(sample_dir, "source_files")
    return {
        kind: [
            row
            for file in files
            if file["file_kind"] == kind
            for row in reader(file["file_path"], file["file_bytes"])
        ]
        for kind, reader in (
            ("workbook", sheet_rows_by_pattern),
            ("download", download_rows),
        )
    }


def test_sample_ingest_matches_reference_parsers(spark, sample_dir, decoded):
    assert decoded["workbook"] and decoded["download"]
    assert_same_rows(
        landed.workbook_sheet_ingest(spark, sample_dir).collect(), decoded["workbook"]
    )
    assert_same_rows(
        landed.bulk_csv_ingest(spark, sample_dir).collect(), decoded["download"]
    )


def test_sample_file_summaries_match_reference_sql(
    spark, sample_dir, decoded, tmp_path
):
    paths = [
        file["file_path"]
        for file in read_sample_rows(sample_dir, "source_files")
        if file["file_kind"] != "research"
    ]
    raw_live_rows = [
        dict(zip(("source_sheet", "source_row_number", *LIVE_CELLS, "overflow"), row))
        for row in decoded["download"]
    ]
    raw_archive_rows, unrecognized_row_paths = [], []
    for row_number, (path, _, _, _, headers, values, overflow) in enumerate(
        decoded["workbook"]
    ):
        lineage = {"source_sheet": path, "source_row_number": row_number}
        if len(headers) == 28 and headers[0] == LIVE_HEADERS[0]:
            raw_live_rows.append(
                {**lineage, **dict(zip(LIVE_CELLS, values)), "overflow": overflow}
            )
        elif "ContrAmount" in headers:
            raw_archive_rows.append(
                {
                    **lineage,
                    **{
                        column: dict(zip(headers, values)).get(header)
                        for column, header in ARCHIVE_HEADERS.items()
                    },
                }
            )
        else:
            unrecognized_row_paths.append(path)
    append_raw_file(tmp_path, "live_rows", raw_live_rows)
    append_raw_file(tmp_path, "live_corrections", [])
    append_raw_file(tmp_path, "archive_rows", raw_archive_rows)
    _, clean_rows = run_sql(
        tmp_path, f"SELECT source_sheet, transaction_amount FROM ({CLEAN_TRANSACTIONS})"
    )
    _, archive_rows = run_sql(
        tmp_path, f"SELECT source_sheet, contr_amount FROM ({STANDARD_CONTRIBUTIONS})"
    )

    def build_expected_summary(path):
        clean_amounts, archive_amounts = (
            [amount or 0 for file_path, amount in rows if file_path == path]
            for rows in (clean_rows, archive_rows)
        )
        review_count = sum(row["source_sheet"] == path for row in raw_live_rows) - len(
            clean_amounts
        )
        return (
            path,
            len(clean_amounts),
            review_count,
            len(archive_amounts),
            unrecognized_row_paths.count(path),
            sum(clean_amounts + archive_amounts),
        )

    assert_same_rows(
        landed.landed_files_load(spark, sample_dir).collect(),
        map(build_expected_summary, paths),
    )
