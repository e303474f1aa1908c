"""Tests that splitting a file across tasks matches a single-task read. All files and corruption are synthetic."""

import csv
import io
import random
import zipfile
from datetime import date
from unittest.mock import MagicMock

import pytest
from hypothesis import given
from hypothesis import strategies as st

from rotunda.plans.loads import landed
from rotunda.plans.people import research
from rotunda.sources import ranges, workbooks
from rotunda.sources.csv_files import decode_by_header, decode_by_position
from rotunda.sources.tables import read_landed_files
from tests.support import make_raw_table, rows_of, settings
from tests.test_landed_files import download, make_rows_xml, write_files, workbook


def override_bytes_per_range(spark, size):
    return settings(spark, {"spark.rotunda.bytesPerRange": str(size)})


def make_source_files_df(spark, contents):
    rows = [
        {"file_path": path, "landed_on": date(2026, 1, 1), "file_bytes": data}
        for path, data in contents.items()
    ]
    return make_raw_table(spark, "source_files", rows)


def count_nonempty_partitions(df):
    return df.selectExpr("spark_partition_id() AS task").distinct().count()


@given(st.text("ab\n", max_size=30).map(str.encode), st.integers(1, 8))
def test_byte_ranges_yield_each_complete_line_exactly_once(content, size):
    chunks = [
        ranges.whole_lines(io.BytesIO(content), start, size)
        for start in range(0, len(content), size)
    ]
    assert [
        line for chunk in chunks for line in chunk.splitlines(True)
    ] == content.splitlines(True)


@pytest.mark.parametrize("size", [1, 9])
def test_csv_records_are_independent_of_split_boundaries(spark, size):
    rng = random.Random(size)
    fragments = [
        *(
            fragment.encode()
            for fragment in ('""', ',"', '",', "\r\n", *'"",\n\n\rxé\ufeff')
        ),
        b"\x80",
    ]
    prefixes = [b"a,b\n", b'\xef\xbb\xbf"a","b\n\nb"\r\n', b"\n\r\n\na,b\n", b""]
    files_df = make_source_files_df(
        spark,
        {
            "blank": b"\n" * 40,
            **{
                str(n): prefixes[n % 4] + b"".join(rng.choices(fragments, k=n % 70))
                for n in range(400)
            },
        },
    )

    def decode_files():
        by_position_df = decode_by_position(files_df, ["a", "b"], "a").distinct()
        return rows_of(by_position_df), rows_of(decode_by_header(files_df, ["a", "b"]))

    unsplit_result = decode_files()
    with override_bytes_per_range(spark, size):
        assert decode_files() == unsplit_result


@pytest.mark.parametrize("source", ["folder", "table"])
def test_large_csv_is_decoded_in_parallel(spark, tmp_path, source):
    content = download(
        *([str(n), f'line\n"{n}",\n' * (n % 4), '5" nail'] for n in range(20_000))
    )
    records = list(csv.reader(io.StringIO(content.decode(), newline="")))[1:]
    with override_bytes_per_range(spark, 20_000):
        if source == "folder":
            files_df = read_landed_files(
                spark,
                write_files(tmp_path / "in %41", {"download/a b.csv": content}),
                "download",
            )
            assert rows_of(files_df, "file_bytes", "in_place.size") == [
                (None, len(content))
            ]
        else:
            files_df = make_source_files_df(spark, {"a.csv": content})
        decoded_df = landed.decode_downloads(files_df)
    assert rows_of(decoded_df, "source_row_number", *decoded_df.columns[2:5]) == [
        (row_number, *(field or None for field in fields))
        for row_number, fields in enumerate(records, 2)
    ]
    assert (
        count_nonempty_partitions(decoded_df)
        > spark.sparkContext.defaultParallelism // 2
    )


def test_file_digest_depends_on_content_not_storage(spark, tmp_path):
    content = random.Random(0).randbytes(9 * 2**20)
    contents = {
        "download/a.csv": content,
        "download/b.csv": content[:-1] + b"?",
        "download/c.csv": b"small",
    }
    in_place_digests = rows_of(
        ranges.compute_file_digests(
            read_landed_files(spark, write_files(tmp_path, contents), "download")
        ),
        "digest",
    )
    assert in_place_digests == rows_of(
        ranges.compute_file_digests(make_source_files_df(spark, contents)), "digest"
    )
    assert len(set(in_place_digests)) == 3


def recompress_zip(content, compression):
    buffer = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(content)) as source_zip, zipfile.ZipFile(
        buffer, "w", compression
    ) as target_zip:
        for name in source_zip.namelist():
            target_zip.writestr(name, source_zip.read(name))
    return buffer.getvalue()


def test_irregular_and_corrupt_workbooks_decode_identically_when_split_by_sheet(
    spark, tmp_path
):
    irregular_xml = """
        <row r="2"><c t="s"><v>1</v></c></row>
        <row r="1"><c r="B1" t="s"><v>0</v></c><c r="C1" t="s"><v>2</v></c><c r="E1"><v>7</v></c></row>
        <row r="3"><c r="E3" t="s"><v>1</v></c><c r="A3"><v>2.50</v></c><c r="C3" t="s"><v>0</v></c></row>
        <row r="3"><c r="B3" t="s"><v>3</v></c><c r="B3"><v>again</v></c></row><row><c t="s"><v>2</v></c></row>
        <row r="1"/><row r="9"><c r="B9" t="inlineStr"><is><t> NA </t></is></c></row>"""
    shared_strings = "<si><t>Name</t></si><si><r><t>A </t></r><r><t>B</t></r></si><si><t>N/A</t></si><si><t/></si>"
    valid_xlsx = workbook(
        {
            "Empty": "",
            " Odd ": irregular_xml,
            "Plain": make_rows_xml(["h"], ["v"], ["v"]),
        },
        shared_strings,
    )
    checksum = (
        zipfile.ZipFile(io.BytesIO(valid_xlsx)).infolist()[-1].CRC.to_bytes(4, "little")
    )
    corrupt_workbooks = {
        "cut": valid_xlsx[:-40],
        "torn": workbook({"Fine": make_rows_xml(["h"], ["v"]), "Torn": "<row>"}),
        "dangling": workbook({"Odd": irregular_xml}, "<si><t>Name</t></si>"),
        "negative": workbook(
            {"Odd": '<row><c t="s"><v>-1</v></c></row>'}, shared_strings
        ),
        "miscopied": valid_xlsx.replace(checksum, bytes(4)),
        "beheaded": valid_xlsx[400:],
    }
    all_workbooks = {
        "good": valid_xlsx,
        "stored": recompress_zip(valid_xlsx, zipfile.ZIP_STORED),
        **corrupt_workbooks,
    }
    contents = {
        f"workbook/{name}.xlsx": content for name, content in all_workbooks.items()
    }
    inline_df = make_source_files_df(spark, contents)

    def decode_files(files_df):
        valid_df, errors_df = landed.split_off_problems(
            workbooks.decode_workbooks(files_df)
        )
        return rows_of(valid_df), rows_of(errors_df, "file_path")

    unsplit_result = decode_files(inline_df)
    assert len(unsplit_result[0]) == 12 and unsplit_result[1] == sorted(
        (f"workbook/{name}.xlsx",) for name in corrupt_workbooks
    )
    with override_bytes_per_range(spark, 16):
        assert decode_files(inline_df) == unsplit_result
        in_place_df = read_landed_files(
            spark, write_files(tmp_path, contents), "workbook"
        )
        assert in_place_df.filter("file_bytes IS NOT NULL").isEmpty()
        assert decode_files(in_place_df) == unsplit_result


def write_large_workbook(directory):
    """Write a workbook with eight poorly compressible sheets and return a file record for reading it in place."""
    sheets = {
        str(year): make_rows_xml(["h"], [random.Random(year).randbytes(2**19).hex()])
        for year in range(8)
    }
    path = directory / "a.xlsx"
    return {
        "file_bytes": None,
        "in_place": {"url": f"file:{path}", "size": path.write_bytes(workbook(sheets))},
    }


def test_task_reads_only_its_sheet_from_in_place_workbook(tmp_path, monkeypatch):
    file_record = write_large_workbook(tmp_path)
    read_sizes = []
    original_readinto = ranges._InPlaceFile.readinto

    def spy_readinto(self, buffer):
        read_sizes.append(original_readinto(self, buffer))
        return read_sizes[-1]

    monkeypatch.setattr(ranges._InPlaceFile, "readinto", spy_readinto)
    third_sheet = list(workbooks._split_into_parts(file_record))[3]
    rows = list(
        workbooks._iter_part_rows({**file_record, **third_sheet, "problem": None})
    )
    assert rows[1]["found"] == [(1, random.Random(2).randbytes(2**19).hex(), None)]
    assert sum(read_sizes) < file_record["in_place"]["size"] / 5


def test_modified_or_missing_workbook_is_not_reported_as_corrupt(tmp_path):
    file_record = write_large_workbook(tmp_path)
    for overrides, message in [
        ({"size": 100}, "changed during"),
        ({"url": f"file:{tmp_path}/gone"}, "Could not open"),
    ]:
        with pytest.raises(ranges.FetchError, match=message):
            list(
                workbooks._split_into_parts(
                    {**file_record, "in_place": file_record["in_place"] | overrides}
                )
            )


def test_read_failure_is_not_reported_as_corruption(monkeypatch):
    mock_filesystem = MagicMock()
    mock_filesystem.open_input_file.return_value.configure_mock(
        **{"size.return_value": 99, "read_at.side_effect": OSError}
    )
    monkeypatch.setattr(ranges, "locate_file", lambda url: (mock_filesystem, url))
    with pytest.raises(ranges.FetchError, match="Could not read"):
        list(
            workbooks._split_into_parts(
                {"file_bytes": None, "in_place": {"url": "a.xlsx", "size": 99}}
            )
        )


def test_multi_sheet_workbook_is_decoded_in_parallel(spark):
    def make_row_xml(*indexes):
        return f"""<row>{"".join(f'<c t="s"><v>{index}</v></c>' for index in indexes)}</row>"""

    shared_strings = [random.Random(seed).randbytes(20).hex() for seed in range(12_000)]
    sheets = {
        str(year): make_row_xml(0, 1)
        + "".join(make_row_xml(2, n) for n in range(year, 12_000, 12))
        for year in range(12)
    }
    files_df = make_source_files_df(
        spark,
        {
            "a.xlsx": workbook(
                sheets, "".join(f"<si><t>{text}</t></si>" for text in shared_strings)
            )
        },
    )
    decoded_df = workbooks.decode_workbooks(files_df)
    assert decoded_df.inputFiles()
    assert rows_of(
        decoded_df, "sheet_number", "source_row_number", "headers", "cells"
    ) == sorted(
        (index % 12 + 1, index // 12 + 2, shared_strings[:2], [shared_strings[2], text])
        for index, text in enumerate(shared_strings)
    )
    assert (
        count_nonempty_partitions(
            workbooks.decode_parts(files_df.select("file_path", "file_bytes"), 13)
        )
        == 13
    )


def test_sample_files_decode_identically_when_split(spark, sample_dir):
    jobs = (
        landed.workbook_sheet_ingest,
        landed.bulk_csv_ingest,
        research.research_export_check,
    )
    unsplit_results = [rows_of(job(spark, sample_dir)) for job in jobs]
    with override_bytes_per_range(spark, 500):
        assert [rows_of(job(spark, sample_dir)) for job in jobs] == unsplit_results
