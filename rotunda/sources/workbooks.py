"""Decode Excel workbooks into rows of text, in parallel across files and across the sheets of large files.

A workbook is a zip archive with one part per sheet, and most cells reference a separate shared strings part.
A small workbook is decoded by a single task, with no shuffle. A large one is split into its still-compressed parts,
each decoded by its own task. The shared strings then become a table that cells are joined to, so no task holds
them in memory. For a workbook read in place, splitting reads only the table of contents and each task fetches
its own part, so no task ever holds the whole file. All code paths produce the same rows.
"""

import gzip
import io
import posixpath
import struct
import zipfile
import zlib
from collections.abc import Callable, Iterator
from functools import wraps
from typing import Any, BinaryIO
from xml.etree import ElementTree

from pyspark.sql import DataFrame

from rotunda.expressions import with_columns, literal, sql_literals, named
from rotunda.functions.text import trim
from rotunda.operators.joins import lookup
from rotunda.operators.shaping import union_by_name
from rotunda.session import stage
from rotunda.sources.decoding import NOT_OPENED_MESSAGE, decode_documents
from rotunda.sources.ranges import (
    FILE_SIZE,
    get_bytes_per_range,
    open_in_place,
    estimate_task_count,
    ensure_in_place_column,
)

# Cell values that spreadsheets use to represent missing data.
MISSING_VALUES = frozenset(
    {"", "NA", "N/A", "n/a", "#N/A", "NULL", "null", "NaN", "nan", "None"}
)

# Approximate ratio of uncompressed XML size to workbook file size.
_COMPRESSION_RATIO = 16
_GZIP_HEADER = b"\x1f\x8b\x08" + bytes(7)
_CORRUPTION_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    struct.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    ValueError,
    RuntimeError,
    OSError,
)
_UNREADABLE_PREFIX = "Unreadable workbook: "
_MISSING_STRING_MESSAGE = "a cell points to no shared string"

_SHEET_KEY = ("file_path", "sheet_number")
_ROW_SCHEMA = """sheet_number int, source_sheet string, source_row_number bigint,
          headers array<string>, cells array<string>, overflow array<string>, problem string"""
_PART_SCHEMA = "sheet_number int, source_sheet string, names array<string>, packed array<binary>, problem string"
_PART_ROW_SCHEMA = """place bigint, heading int, source_row_number bigint, shared bigint, text string,
               found array<struct<column: int, text: string, shared: bigint>>, problem string"""


def decode_workbooks(files: DataFrame) -> DataFrame:
    """Return one row per non-empty sheet row below the header, with its source file, sheet and row number.

    ``cells`` holds the values aligned with ``headers``, and ``overflow`` holds values in columns with no header.
    A corrupt file also produces error rows that contain only a ``problem``.
    """
    spark = files.sparkSession
    files = ensure_in_place_column(files)
    is_large = f"in_place IS NOT NULL OR {FILE_SIZE} > {get_bytes_per_range(spark) // _COMPRESSION_RATIO}"
    small_files = files.filter(f"NOT ({is_large})").select("file_path", "file_bytes")
    decoded_dfs = [
        decode_documents(small_files, "file_bytes", _iter_workbook_rows, _ROW_SCHEMA)
    ]
    if total_bytes := files.filter(is_large).selectExpr(f"sum({FILE_SIZE})").first()[0]:
        decoded_dfs.append(
            _assemble_rows(
                stage(
                    decode_parts(
                        files.filter(is_large),
                        estimate_task_count(spark, _COMPRESSION_RATIO * total_bytes),
                    )
                )
            )
        )
    return with_columns(union_by_name(decoded_dfs), source_sheet=trim("source_sheet"))


def decode_parts(files: DataFrame, num_tasks: int) -> DataFrame:
    """Decode each sheet row's cells (``found``) and each ``shared`` string's ``text``, using ``num_tasks`` tasks."""
    workbooks = ensure_in_place_column(files).selectExpr(
        "file_path", "in_place", "struct(file_bytes, in_place) AS file"
    )
    parts = decode_documents(
        workbooks, "file", _split_into_parts, _PART_SCHEMA, rows_per_batch=1
    ).repartition(num_tasks)
    part_structs = parts.selectExpr(
        *_SHEET_KEY,
        "source_sheet",
        "struct(sheet_number, in_place, names, packed, problem) AS part",
    )
    return decode_documents(part_structs, "part", _iter_part_rows, _PART_ROW_SCHEMA)


def _assemble_rows(decoded: DataFrame) -> DataFrame:
    """Resolve shared strings for the cells from :func:`decode_parts` and align each row with its header."""
    row_key = (*_SHEET_KEY, "source_sheet", "place", "heading", "source_row_number")
    cells = decoded.selectExpr(*row_key, "inline(found)")
    shared_strings = decoded.filter("shared IS NOT NULL").select(
        "file_path", "shared", "text"
    )
    resolved_cells = lookup(
        cells.filter("shared IS NOT NULL").drop("text"),
        shared_strings,
        ["file_path", "shared"],
    )
    all_cells = union_by_name([cells.filter("shared IS NULL"), resolved_cells])
    nonempty_rows = stage(
        all_cells.filter(
            f"(text IN ({sql_literals(sorted(MISSING_VALUES))})) IS NOT TRUE"
        )
        .groupBy(*row_key)
        .agg(
            *named(
                found="sort_array(collect_list(struct(column, text)))",
                is_damaged="bool_or(text IS NULL)",
            )
        )
        .selectExpr(
            *row_key, "found.column AS columns", "found.text AS texts", "is_damaged"
        )
    )
    header_rows = nonempty_rows.filter("source_row_number = 1")
    headers = header_rows.selectExpr(
        *_SHEET_KEY, "heading", "columns AS named", "texts AS headers"
    )
    rows_with_headers = with_columns(
        lookup(
            nonempty_rows.filter("source_row_number != 1"),
            stage(headers),
            [*_SHEET_KEY, "heading"],
        ),
        named="coalesce(named, array())",
        headers="coalesce(headers, array())",
    )
    return union_by_name(
        [
            rows_with_headers.select(
                *_SHEET_KEY,
                "source_sheet",
                "source_row_number",
                "headers",
                *named(
                    cells="transform(named, column -> get(texts, int(array_position(columns, column)) - 1))",
                    overflow="filter(texts, (text, index) -> NOT array_contains(named, columns[index]))",
                ),
            ),
            nonempty_rows.filter("is_damaged").select(
                "file_path",
                *named(problem=literal(_UNREADABLE_PREFIX + _MISSING_STRING_MESSAGE)),
            ),
            decoded.filter("problem IS NOT NULL").select("file_path", "problem"),
        ]
    )


def _catch_corruption_errors(
    decode: Callable[[Any], Iterator[dict]],
) -> Callable[[Any], Iterator[dict]]:
    @wraps(decode)
    def wrapper(content: Any) -> Iterator[dict]:
        try:
            yield from (
                [{"problem": NOT_OPENED_MESSAGE}]
                if content is None
                else decode(content)
            )
        except _CORRUPTION_ERRORS as error:
            yield {"problem": f"{_UNREADABLE_PREFIX}{error}"}

    return wrapper


@_catch_corruption_errors
def _iter_workbook_rows(content: bytes) -> Iterator[dict]:
    with zipfile.ZipFile(io.BytesIO(content)) as workbook:
        string_parts, sheets = _list_workbook_parts(workbook)
        shared_strings = [
            text
            for part in string_parts
            for text in _iter_shared_strings(workbook.open(part))
        ]
        for sheet_number, (name, part) in enumerate(sheets, start=1):
            for row in _iter_sheet_rows(workbook.open(part), shared_strings):
                yield {"sheet_number": sheet_number, "source_sheet": name, **row}


@_catch_corruption_errors
def _split_into_parts(file: dict) -> Iterator[dict]:
    """Yield a row for the shared strings and one per sheet, with ``packed`` bytes, or part ``names`` if read in place."""
    content = file["file_bytes"]
    location = file["in_place"]
    with (
        open_in_place(**location) if location else io.BytesIO(content)
    ) as source, zipfile.ZipFile(source) as workbook:

        def build_payload(*names: str) -> dict:
            return (
                {"names": names}
                if location
                else {
                    "packed": [
                        _repack_as_gzip(workbook, content, name) for name in names
                    ]
                }
            )

        string_parts, sheets = _list_workbook_parts(workbook)
        yield build_payload(*string_parts)
        for sheet_number, (name, part) in enumerate(sheets, start=1):
            yield {
                "sheet_number": sheet_number,
                "source_sheet": name,
                **build_payload(part),
            }


def _open_part_streams(part: dict) -> Iterator[BinaryIO]:
    if part["in_place"]:
        with open_in_place(**part["in_place"]) as source, zipfile.ZipFile(
            source
        ) as workbook:
            yield from map(workbook.open, part["names"])
    else:
        yield from (gzip.open(io.BytesIO(compressed)) for compressed in part["packed"])


@_catch_corruption_errors
def _iter_part_rows(part: dict) -> Iterator[dict]:
    streams = _open_part_streams(part)
    if part["problem"]:
        yield {"problem": part["problem"]}
    elif part["sheet_number"]:
        header_count = 0
        for position, (row_number, cells) in enumerate(
            _iter_numbered_rows(next(streams))
        ):
            header_count += row_number == 1
            cell_structs = [
                (column, None, cell) if isinstance(cell, int) else (column, cell, None)
                for column, cell in cells.items()
            ]
            yield {
                "place": position,
                "heading": header_count,
                "source_row_number": row_number,
                "found": cell_structs,
            }
    else:
        shared_strings = (
            text for stream in streams for text in _iter_shared_strings(stream)
        )
        yield from (
            {"shared": index, "text": text} for index, text in enumerate(shared_strings)
        )


def _repack_as_gzip(workbook: zipfile.ZipFile, content: bytes, part: str) -> bytes:
    """Return a part as gzip bytes. Zip and gzip both use DEFLATE and CRC-32, so deflated parts need no decompression."""
    entry = workbook.getinfo(part)
    with workbook.open(entry) as stream:
        if entry.compress_type != zipfile.ZIP_DEFLATED:
            return gzip.compress(stream.read(), 1)
    data_offset = (
        entry.header_offset
        + 30
        + sum(struct.unpack_from("<HH", content, entry.header_offset + 26))
    )
    trailer = struct.pack("<II", entry.CRC, entry.file_size % 2**32)
    return (
        _GZIP_HEADER
        + content[data_offset : data_offset + entry.compress_size]
        + trailer
    )


def _list_workbook_parts(
    workbook: zipfile.ZipFile,
) -> tuple[list[str], list[tuple[str, str]]]:
    """Return the paths of the shared strings parts, and the name and part path of each sheet."""
    relationships = {
        rel.get("Id"): rel
        for rel, _ in _iter_elements(
            workbook.open("xl/_rels/workbook.xml.rels"), "Relationship"
        )
    }
    sheets = []
    for sheet, _ in _iter_elements(workbook.open("xl/workbook.xml"), "sheet"):
        (rel_id,) = (
            value for name, value in sheet.attrib.items() if name.endswith("}id")
        )
        sheets.append(
            (sheet.attrib["name"], _resolve_relationship_target(relationships[rel_id]))
        )
    return [
        _resolve_relationship_target(rel)
        for rel in relationships.values()
        if rel.get("Type", "").endswith("/sharedStrings")
    ], sheets


def _iter_shared_strings(stream: BinaryIO) -> Iterator[str]:
    for item, namespace in _iter_elements(stream, "si"):
        yield _extract_rich_text(item, namespace)
        item.clear()


def _iter_sheet_rows(stream: BinaryIO, shared_strings: list[str]) -> Iterator[dict]:
    headers: dict[int, str] = {}
    for row_number, cells in _iter_numbered_rows(stream):
        try:
            resolved_cells = [
                (column, shared_strings[cell] if isinstance(cell, int) else cell)
                for column, cell in sorted(cells.items())
            ]
        except IndexError:
            raise ValueError(_MISSING_STRING_MESSAGE) from None
        values = {
            column: text
            for column, text in resolved_cells
            if text not in MISSING_VALUES
        }
        if row_number == 1:
            headers = values
        elif values:
            yield {
                "source_row_number": row_number,
                "headers": list(headers.values()),
                "cells": [values.get(column) for column in headers],
                "overflow": [
                    value for column, value in values.items() if column not in headers
                ],
            }


def _iter_numbered_rows(stream: BinaryIO) -> Iterator[tuple[int, dict[int, str | int]]]:
    """Yield each row's number and a mapping from column number to cell text or shared string index."""
    row_number = 0
    for row, namespace in _iter_elements(stream, "row"):
        row_number = _check_bounds(int(row.get("r", row_number + 1)))
        yield row_number, dict(_iter_nonempty_cells(row, namespace))
        row.clear()


def _iter_nonempty_cells(
    row: ElementTree.Element, namespace: str
) -> Iterator[tuple[int, str | int]]:
    column = 0
    for cell in row.findall(namespace + "c"):
        column = _parse_column_number(cell.get("r", "")) or column + 1
        cell_type = cell.get("t")
        text = cell.findtext(namespace + "v", "")
        if cell_type == "inlineStr":
            text = "".join(
                _extract_rich_text(item, namespace)
                for item in cell.findall(namespace + "is")
            )
        if text:
            yield column, _check_bounds(int(text)) if cell_type == "s" else text


def _check_bounds(number: int) -> int:
    if not 0 <= number < 2**30:
        raise ValueError(f"{number} is no row, column or shared string")
    return number


def _parse_column_number(cell_ref: str) -> int:
    number = 0
    for letter in cell_ref.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return _check_bounds(number)


def _extract_rich_text(item: ElementTree.Element, namespace: str) -> str:
    """Return the text of a string item, which is either plain or split into formatted runs."""
    return "".join(
        run.findtext(namespace + "t", "")
        for run in (item, *item.findall(namespace + "r"))
    )


def _resolve_relationship_target(relationship: ElementTree.Element) -> str:
    return posixpath.normpath(
        posixpath.join("/xl", relationship.attrib["Target"])
    ).lstrip("/")


def _iter_elements(
    stream: BinaryIO, local_name: str
) -> Iterator[tuple[ElementTree.Element, str]]:
    """Stream the XML elements named ``local_name`` from a workbook part, each with its namespace."""
    suffix = "}" + local_name
    with stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag.endswith(suffix):
                yield element, element.tag.removesuffix(local_name)
