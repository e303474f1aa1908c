"""Split large landed files into byte ranges so that multiple tasks can process one file in parallel.

Each file row either stores its content inline in ``file_bytes`` or references an external file through ``in_place``,
which holds only its ``url`` and ``size``. For in-place files, each task fetches only its own ranges.
"""

import io
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial
from math import ceil
from typing import BinaryIO
from urllib.parse import quote

from pyarrow import NativeFile, fs
from pyspark.sql import DataFrame, SparkSession

from rotunda.expressions import named
from rotunda.operators.shaping import union_by_name, add_missing_columns
from rotunda.sources.decoding import decode_documents

FILE_SIZE = "coalesce(in_place.size, length(file_bytes), 0)"
HAS_CONTENT = "file_bytes IS NOT NULL OR in_place IS NOT NULL"

# Digests are persisted, so the block size used to compute them must never change.
_DIGEST_BLOCK = 4 * 2**20
_BYTES_PER_TASK = 32 * 2**20
_RANGE_SCHEMA = "start bigint, data binary"

RangeReader = Callable[[BinaryIO, int, int], bytes]


def get_bytes_per_range(spark: SparkSession) -> int:
    """Return the number of bytes of text to decode at a time. This setting does not affect results."""
    return int(spark.conf.get("spark.rotunda.bytesPerRange", str(4 * 2**20)))


def estimate_task_count(spark: SparkSession, size: int) -> int:
    """Return the number of tasks to use for decoding ``size`` bytes."""
    return max(spark.sparkContext.defaultParallelism, ceil(size / _BYTES_PER_TASK))


def ensure_in_place_column(files_df: DataFrame) -> DataFrame:
    """Add a null ``in_place`` column if the column is missing."""
    return add_missing_columns(
        files_df, in_place="CAST(NULL AS struct<url: string, size: bigint>)"
    )


def locate_file(url: str) -> tuple[fs.FileSystem, str]:
    """Resolve a URL from a Spark listing to a PyArrow file system and a path within it."""
    return fs.FileSystem.from_uri(quote(url, safe="/:@"))


class FetchError(Exception):
    """A file could not be fetched or changed after listing. This is not corruption, so the task fails and is retried."""


class _InPlaceFile(io.RawIOBase):
    """A reader that tracks its own position, so an invalid offset in a corrupt file is not mistaken for a storage failure."""

    def __init__(self, file: NativeFile, url: str):
        self._file = file
        self._url = url
        self._size = file.size()
        self._position = 0

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        position = offset + (0, self._position, self._size)[whence]
        if position < 0:
            raise OSError("an offset points before the start of the file")
        self._position = position
        return position

    def readinto(self, buffer: memoryview) -> int:
        bytes_to_read = min(len(buffer), self._size - self._position)
        try:
            data = (
                self._file.read_at(bytes_to_read, self._position)
                if bytes_to_read > 0
                else b""
            )
        except OSError as exc:
            raise FetchError(f"Could not read {self._url}") from exc
        buffer[: len(data)] = data
        self._position += len(data)
        return len(data)


@contextmanager
def open_in_place(url: str, size: int) -> Iterator[BinaryIO]:
    """Open a listed file, fetching bytes on demand. Raise :class:`FetchError` if it no longer has the listed ``size``."""
    try:
        filesystem, fs_path = locate_file(url)
        file = filesystem.open_input_file(fs_path)
    except (OSError, ValueError) as exc:
        raise FetchError(f"Could not open {url}") from exc
    with file:
        if file.size() != size:
            raise FetchError(
                f"{url} changed during the run; run again once it has landed in full"
            )
        yield io.BufferedReader(_InPlaceFile(file, url), 2**16)


def whole_lines(file: BinaryIO, start: int, size: int) -> bytes:
    """Read the complete lines that begin within ``size`` bytes from ``start``. The result may be empty."""
    file.seek(max(start - 1, 0))
    if start and not file.readline(size).endswith(b"\n"):
        return b""
    data = file.read(start + size - file.tell())
    return data if data.endswith(b"\n") else data + file.readline()


def _read_exact_range(file: BinaryIO, start: int, size: int) -> bytes:
    file.seek(start)
    return file.read(size)


def _split_inline_content(
    content: bytes, cut: RangeReader, size: int
) -> Iterator[dict]:
    file = io.BytesIO(content)
    return (
        {"start": start, "data": cut(file, start, size)}
        for start in range(0, len(content), size)
    )


def _read_range_in_place(wanted: dict, cut: RangeReader, size: int) -> Iterator[dict]:
    with open_in_place(**wanted["in_place"]) as file:
        yield {"start": wanted["start"], "data": cut(file, wanted["start"], size)}


def _fetch_ranges(
    files_df: DataFrame, cut: RangeReader, size: int, num_tasks: int
) -> DataFrame:
    offsets_df = files_df.filter("in_place IS NOT NULL").selectExpr(
        "file_path",
        "landed_on",
        "in_place",
        f"explode(sequence(0L, in_place.size - 1, {size}L)) AS start",
    )
    requests_df = offsets_df.repartition(num_tasks).selectExpr(
        "file_path", "landed_on", "struct(in_place, start) AS wanted"
    )
    return decode_documents(
        requests_df,
        "wanted",
        partial(_read_range_in_place, cut=cut, size=size),
        _RANGE_SCHEMA,
        rows_per_batch=1,
    )


def split_into_line_ranges(files_df: DataFrame, size: int, num_tasks: int) -> DataFrame:
    """Split files into line-aligned ``data`` chunks of about ``size`` bytes, repartitioned across tasks.

    The ``start`` offset gives the order of the chunks within a file.
    """
    inline_df = files_df.filter("in_place IS NULL").select(
        "file_path", "landed_on", "file_bytes"
    )
    split_content = partial(_split_inline_content, cut=whole_lines, size=size)
    inline_ranges_df = decode_documents(
        inline_df, "file_bytes", split_content, _RANGE_SCHEMA, rows_per_batch=1
    ).repartition(num_tasks, "file_path", "start")
    return inline_ranges_df.union(
        _fetch_ranges(files_df, whole_lines, size, num_tasks)
    ).filter("length(data) > 0")


def compute_file_digests(files_df: DataFrame) -> DataFrame:
    """Return the ``file_path``, ``landed_on`` and content ``digest`` of each file, whether inline or in place."""
    files_df = ensure_in_place_column(files_df)
    offsets_expr = (
        f"sequence(0L, greatest(length(file_bytes) - 1, 0), {_DIGEST_BLOCK}L)"
    )
    block_expr = f"substring(file_bytes, int(start) + 1, {_DIGEST_BLOCK})"
    digest_expr = f"aggregate({offsets_expr}, 0L, (mix, start) -> mix ^ xxhash64(start, {block_expr}))"
    inline_digests_df = files_df.filter("in_place IS NULL").select(
        "file_path", "landed_on", *named(digest=digest_expr)
    )
    in_place_bytes = (
        files_df.filter("in_place IS NOT NULL")
        .selectExpr("sum(in_place.size)")
        .first()[0]
    )
    if not in_place_bytes:
        return inline_digests_df
    blocks_df = _fetch_ranges(
        files_df,
        _read_exact_range,
        _DIGEST_BLOCK,
        estimate_task_count(files_df.sparkSession, in_place_bytes),
    )
    return union_by_name(
        [
            inline_digests_df,
            blocks_df.groupBy("file_path", "landed_on").agg(
                *named(digest="bit_xor(xxhash64(start, data))")
            ),
        ]
    )
