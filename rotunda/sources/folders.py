"""Read landed files from a directory, including those that Spark's file reader skips."""

from collections.abc import Iterator
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from rotunda.expressions import with_columns, literal
from rotunda.operators.shaping import union_by_name
from rotunda.sources.decoding import decode_documents
from rotunda.sources.filesystem import Location
from rotunda.sources.listing import list_files, tasks_can_reach
from rotunda.sources.ranges import (
    get_bytes_per_range,
    locate_file,
    ensure_in_place_column,
)

EXTENSIONS = {"workbook": ".xlsx", "download": ".csv", "research": ".csv"}

# Spark's file sources skip empty files and paths with a component marked as hidden or still being copied.
_IGNORED_PATH_PATTERN = literal(r"/(\.[^/]*|_[^/=]*|[^/]*\._COPYING_)(/|\z)")


def _read_file(path: str | None) -> Iterator[dict]:
    content = None
    if path:
        with suppress(OSError, ValueError):
            filesystem, file_path = locate_file(path)
            with filesystem.open_input_file(file_path) as file:
                content = file.read()
    yield {"content": content}


def read_folder(spark: SparkSession, base_dir: str, file_kind: str) -> DataFrame:
    """Read every file under ``<base_dir>/<file_kind>/`` using the ``source_files`` schema.

    The landing date comes from the first subdirectory name, as in ``research/2026-03-02/a.csv``, falling back
    to the modification date. Files that Spark skips are read individually. Their content is null if the
    read fails, the extension does not match ``file_kind``, or the name starts with a dot.

    Files larger than one range are referenced via ``in_place`` if PyArrow can access them, so they have no size limit.
    """
    root = Location(spark, f"{base_dir}/{file_kind}")
    relative_path_start = len(root.full_path()) + 1
    visible_files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(f"{base_dir}/{file_kind}")
    )
    file_dfs = [visible_files]
    if tasks_can_reach(root.full_path()):
        bytes_per_range = get_bytes_per_range(spark)
        large_files = with_columns(
            visible_files.filter(f"length > {bytes_per_range}").drop("content"),
            in_place="struct(path AS url, length AS size)",
        )
        file_dfs = [visible_files.filter(f"length <= {bytes_per_range}"), large_files]
    if visible_files.count() < root.file_count():
        is_skipped = f"size = 0 OR substring(path, {relative_path_start}) RLIKE {_IGNORED_PATH_PATTERN}"
        is_data_file = f"endswith(lower(path), '{EXTENSIONS[file_kind]}') AND NOT contains(substring(path, {relative_path_start}), '/.')"
        skipped_files = (
            list_files(spark, f"{base_dir}/{file_kind}")
            .filter(is_skipped)
            .join(visible_files, "path", "anti")
            .selectExpr(
                "path",
                "timestamp_millis(changed) AS modificationTime",
                f"IF({is_data_file}, path, NULL) AS wanted",
            )
        )
        file_dfs.append(
            decode_documents(
                skipped_files, "wanted", _read_file, "content binary", rows_per_batch=1
            )
        )
    return with_columns(
        ensure_in_place_column(union_by_name(file_dfs)),
        file_path=f"'{file_kind}' || substring(path, {relative_path_start})",
    ).selectExpr(
        "file_path",
        f"'{file_kind}' AS file_kind",
        "coalesce(try_to_date(split_part(file_path, '/', 2), 'yyyy-MM-dd'), date(modificationTime)) AS landed_on",
        "content AS file_bytes",
        "in_place",
    )
