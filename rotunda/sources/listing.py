"""Recursively list files, including hidden and empty ones, as a DataFrame without holding the listing on the driver."""

from collections.abc import Iterator
from contextlib import suppress
from itertools import batched

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rotunda.operators.shaping import union_by_name
from rotunda.session import new_scratch_path, stage
from rotunda.sources.decoding import decode_documents
from rotunda.sources.filesystem import Location
from rotunda.sources.ranges import locate_file

FILES_PER_WRITE = 2**16

_LISTING_SCHEMA = "path string, size bigint, changed bigint"


def tasks_can_reach(folder: str) -> bool:
    """Return whether PyArrow, and therefore a Python task, can access a folder given its fully qualified path."""
    with suppress(OSError, ValueError):
        filesystem, fs_path = locate_file(folder)
        return filesystem.get_file_info(fs_path).type == fs.FileType.Directory
    return False


def _is_checksum_file(filesystem: fs.FileSystem, name: str) -> bool:
    """Return whether this is a checksum file, which Hadoop writes next to local files and omits from its listings."""
    return (
        filesystem.type_name == "local"
        and name.startswith(".")
        and name.endswith(".crc")
    )


def _entries(folder: str) -> Iterator[dict]:
    """Yield the direct children of a folder. Subfolder entries have no size."""
    filesystem, fs_path = locate_file(folder)
    for entry in filesystem.get_file_info(fs.FileSelector(fs_path)):
        path = f"{folder}/{entry.base_name}"
        if entry.type == fs.FileType.Directory:
            yield {"path": path}
        elif entry.is_file and not _is_checksum_file(filesystem, entry.base_name):
            yield {"path": path, "size": entry.size, "changed": entry.mtime_ns // 10**6}


def _list_in_tasks(spark: SparkSession, folder: str) -> DataFrame:
    level_dfs = []
    folders_df = spark.range(0, 1, 1, 1).select(F.lit(folder).alias("folder"))
    folder_count = 1
    while folder_count:
        repartitioned_df = folders_df.repartition(
            min(folder_count, spark.sparkContext.defaultParallelism)
        )
        level_dfs.append(
            stage(
                decode_documents(repartitioned_df, "folder", _entries, _LISTING_SCHEMA)
            )
        )
        folders_df = level_dfs[-1].filter("size IS NULL").selectExpr("path AS folder")
        folder_count = folders_df.count()
    return union_by_name(level_dfs).filter("size IS NOT NULL")


def _list_through_hadoop(spark: SparkSession, root: Location) -> DataFrame:
    scratch_path = new_scratch_path(spark, "listing")
    for batch in batched(root.files(), FILES_PER_WRITE):
        spark.createDataFrame(list(batch), _LISTING_SCHEMA).write.parquet(
            scratch_path, "append"
        )
    return (
        spark.read.parquet(scratch_path)
        if Location(spark, scratch_path).is_folder()
        else spark.createDataFrame([], _LISTING_SCHEMA)
    )


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the full ``path``, ``size`` and modification time (``changed``, epoch ms) of each file under ``folder``.

    Tasks list the folders at each depth in parallel. If only Hadoop supports the file system, the driver
    walks the tree instead and writes the results in batches of ``FILES_PER_WRITE``.
    """
    root = Location(spark, folder)
    if tasks_can_reach(root.full_path()):
        return _list_in_tasks(spark, root.full_path())
    return _list_through_hadoop(spark, root)
