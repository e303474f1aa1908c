"""Parse CSV files into numbered records, in parallel across files and within large files.

The loads need four things that Spark's CSV reader cannot do: number a file's records, keep fields beyond the
schema, map columns by each file's own header, and split a file with multiline fields.

Large files are split into line-aligned byte ranges. A range may start inside or outside a quoted field, and its
contents do not tell which, so each range is scanned for both cases. A prefix scan over the resulting statistics
resolves each range's quote state and first record number, and the ranges are then decoded in parallel.
"""

import codecs
import csv
import io
import re
from collections.abc import Callable, Iterator, Sequence
from functools import partial

from pyspark.sql import DataFrame

from rotunda.expressions import with_columns, named
from rotunda.operators.joins import lookup
from rotunda.operators.shaping import union_by_name
from rotunda.session import stage
from rotunda.sources.decoding import NOT_OPENED_MESSAGE, decode_documents
from rotunda.sources.ranges import (
    FILE_SIZE,
    get_bytes_per_range,
    split_into_line_ranges,
    estimate_task_count,
    ensure_in_place_column,
)

# Placeholder for a CR that is not part of a line ending. Decoded text never contains a lone surrogate.
_CARRIAGE_RETURN_PLACEHOLDER = "\udc0d"

# A quote opens a quoted field only at the start of the field; elsewhere it is a literal character.
_RECORD_PATTERN = re.compile(rb'(?:[^"\n]++|(?<=[^,\n])"|"(?:[^"]++|"")*+")*+(?:\n|\Z)')
_RANGE_STATS_SCHEMA = "struct<head: int, records: bigint, ends_inside: boolean>"
_RANGE_KEY = ("file_path", "start")

# Takes a file's header, a 1-based starting record number (excluding the header) and the records; yields rows.
Decoder = Callable[[list[str] | None, int, Iterator[list[str]]], Iterator[dict]]


def decode_by_position(
    files: DataFrame, columns: Sequence[str], first_header: str
) -> DataFrame:
    """Return one row per record, mapping fields to ``columns`` by position and extra fields to ``overflow``.

    Empty and missing fields are null, and ``source_row_number`` counts the header as row 1. If the header
    has the wrong column count or first column name, the file yields only error rows with ``problem`` set.
    """
    num_columns = len(columns)

    def decode(
        header: list[str] | None, first_record_number: int, records: Iterator[list[str]]
    ) -> Iterator[dict]:
        if header is None:
            yield {"problem": NOT_OPENED_MESSAGE}
        elif len(header) != num_columns or header[0] != first_header:
            yield {
                "problem": f"Wrong header: expected {num_columns} fields starting with '{first_header}'"
            }
        else:
            for row_number, fields in enumerate(records, start=first_record_number + 1):
                yield {"source_row_number": row_number, "fields": fields}

    return _decode_records(
        files, decode, "source_row_number bigint, fields array<string>, problem string"
    ).selectExpr(
        "file_path",
        "source_row_number",
        *(
            f"nullif(get(fields, {index}), '') AS {name}"
            for index, name in enumerate(columns)
        ),
        f"array_remove(slice(fields, {num_columns + 1}, size(fields)), '') AS overflow",
        "problem",
    )


def decode_by_header(files: DataFrame, headers: Sequence[str]) -> DataFrame:
    """Return one row per record, with a string column per requested header and a 1-based ``record_number``.

    Columns are matched by name against each file's header. Extra columns are ignored and missing ones are null.
    """

    def decode(
        header: list[str] | None, first_record_number: int, records: Iterator[list[str]]
    ) -> Iterator[dict]:
        for record_number, fields in enumerate(records, start=first_record_number):
            yield dict(zip(header, fields), record_number=record_number)

    return _decode_records(
        files,
        decode,
        ", ".join(["record_number int", *(f"`{name}` string" for name in headers)]),
    )


def _decode_records(files: DataFrame, decode: Decoder, schema: str) -> DataFrame:
    """Decode files in record-aligned chunks. A file that fits in one range is a single chunk and skips the scan."""
    files, bytes_per_range = ensure_in_place_column(files), get_bytes_per_range(
        files.sparkSession
    )
    is_large = f"in_place IS NOT NULL OR {FILE_SIZE} > {bytes_per_range}"
    chunk_dfs = [
        files.filter(f"NOT ({is_large})").select(
            "file_path",
            "landed_on",
            *named(
                parts="array(file_bytes)",
                records_before="0L",
                header="CAST(NULL AS array<string>)",
                start="0L",
            ),
        )
    ]
    if total_bytes := files.filter(is_large).selectExpr(f"sum({FILE_SIZE})").first()[0]:
        chunk_dfs.append(
            _build_record_chunks(
                stage(
                    split_into_line_ranges(
                        files.filter(is_large),
                        bytes_per_range,
                        estimate_task_count(files.sparkSession, total_bytes),
                    )
                )
            )
        )
    chunks = union_by_name(chunk_dfs).selectExpr(
        "file_path",
        "landed_on",
        "struct(parts, records_before, header, start) AS piece",
    )
    return decode_documents(
        chunks, "piece", partial(_decode_chunk, decode=decode), schema
    )


def _decode_chunk(piece: dict, decode: Decoder) -> Iterator[dict]:
    if None in piece["parts"]:
        return decode(None, 1, iter(()))
    records = _records(piece)
    header = piece["header"] if piece["records_before"] else next(records, [])
    return decode(header, piece["records_before"] or 1, records)


def _count_records(data: bytes, offset: int) -> dict:
    """Count the records starting at or after ``offset`` and report whether the data ends inside a quoted field."""
    stats = {"head": offset, "records": 0, "ends_inside": False}
    while offset < len(data):
        match = _RECORD_PATTERN.match(data, offset)
        stats["records"] += not match or match[0] not in (b"\n", b"\r\n")
        stats["ends_inside"], offset = not match, match.end() if match else len(data)
    return stats


def _scan_range(lines: dict) -> Iterator[dict]:
    """Yield range stats for starting ``outside`` quotes and ``inside``, where ``head`` bytes continue an open record."""
    data = (
        lines["data"] if lines["start"] else lines["data"].removeprefix(codecs.BOM_UTF8)
    )
    head_match = _RECORD_PATTERN.match(b'"' + data)
    unterminated_stats = {"head": len(data), "records": 0, "ends_inside": True}
    yield {
        "outside": _count_records(data, 0),
        "inside": (
            _count_records(data, head_match.end() - 1)
            if head_match
            else unterminated_stats
        ),
    }


def _resolve_quote_states(range_stats: DataFrame) -> DataFrame:
    """Resolve each range's ``head``, ``records``, ``records_before`` and the ``owner`` range its head belongs to.

    A range either preserves its initial quote state, toggles it, or resets it to a fixed value. The state after
    a range is therefore the most recent fixed value, toggled once for each toggling range since.
    """
    file_window = "PARTITION BY file_path ORDER BY start"
    preceding_window = f"{file_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    with_parity = with_columns(
        range_stats,
        flipped=f"count_if(outside.ends_inside > inside.ends_inside) OVER ({file_window}) % 2 = 1",
    )
    fixed_state = "IF(outside.ends_inside = inside.ends_inside, inside.ends_inside != flipped, NULL)"
    with_end_state = with_columns(
        with_parity,
        ends_inside=f"flipped != coalesce(last({fixed_state}, true) OVER ({file_window}), false)",
    )
    resolved = with_columns(
        with_end_state,
        found=f"IF(lag(ends_inside, 1, false) OVER ({file_window}), inside, outside)",
    )
    return resolved.select(
        *_RANGE_KEY,
        "found.head",
        "found.records",
        *named(
            records_before=f"coalesce(sum(found.records) OVER ({preceding_window}), 0)",
            owner=f"max(IF(found.records > 0, start, NULL)) OVER ({preceding_window})",
            is_last=f"lead(start) OVER ({file_window}) IS NULL",
        ),
    )


def _build_record_chunks(ranges: DataFrame) -> DataFrame:
    """Build record-aligned chunks (``parts``) with their file's ``header``. Only heads move between ranges."""
    lines = ranges.selectExpr(*_RANGE_KEY, "struct(start, data) AS lines")
    range_stats = decode_documents(
        lines,
        "lines",
        _scan_range,
        f"outside {_RANGE_STATS_SCHEMA}, inside {_RANGE_STATS_SCHEMA}",
    )
    resolved = ranges.join(stage(_resolve_quote_states(range_stats)), list(_RANGE_KEY))
    tails = (
        resolved.filter("head > 0")
        .groupBy("file_path", "owner")
        .agg(
            *named(
                tail="sort_array(collect_list(struct(start, substring(data, 1, head) AS data))).data"
            )
        )
    )
    # Keep the last range of a file with no records so that the file is still reported.
    chunk_starts = resolved.filter("records > 0 OR is_last AND records_before = 0")
    parts_expr = "array(substring(data, head + 1)) || coalesce(tail, array()) AS parts"
    with_tails = chunk_starts.join(
        stage(tails.withColumnRenamed("owner", "start")), list(_RANGE_KEY), "left"
    )
    chunks = with_tails.selectExpr(
        *_RANGE_KEY, "landed_on", "records_before", parts_expr
    )
    first_chunks = chunks.filter("records_before = 0").selectExpr(
        "file_path", "struct(parts, start) AS piece"
    )
    return lookup(
        chunks,
        stage(
            decode_documents(
                first_chunks, "piece", _parse_header, "header array<string>"
            )
        ),
        ["file_path"],
    )


def _parse_header(piece: dict) -> Iterator[dict]:
    yield {"header": next(_records(piece), [])}


def _records(piece: dict) -> Iterator[list[str]]:
    """Parse a chunk's records, skipping empty lines and replacing each invalid UTF-8 byte with one U+FFFD.

    Lines end with LF or CRLF. A lone CR is kept as field data; Python's reader would treat it as a line ending.
    """
    codecs.register_error(
        "replace_each_byte", lambda error: ("�" * (error.end - error.start), error.end)
    )
    csv.field_size_limit(2**31 - 1)
    content = b"".join(piece["parts"]).removeprefix(
        b"" if piece["start"] else codecs.BOM_UTF8
    )
    lines = io.TextIOWrapper(
        io.BytesIO(content), encoding="utf-8", errors="replace_each_byte", newline="\n"
    )
    records = filter(
        None,
        csv.reader(
            re.sub("\r(?!\n)", _CARRIAGE_RETURN_PLACEHOLDER, line) for line in lines
        ),
    )
    return (
        [field.replace(_CARRIAGE_RETURN_PLACEHOLDER, "\r") for field in record]
        for record in records
    )
