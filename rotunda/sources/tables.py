"""Readers for the raw input tables at ``<data_dir>/<name>.parquet``, each a Parquet file or a folder of them."""

from collections.abc import Callable
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rotunda.schemas import PULL_PAGE, RAW_TABLES, SHEET_ROW, to_ddl
from rotunda.session import get_bytes_per_batch
from rotunda.sources.filesystem import Location
from rotunda.sources.folders import read_folder
from rotunda.sources.ranges import ensure_in_place_column

# The default for spark.sql.files.openCostInBytes, which is also Spark's minimum split size.
_MIN_SPLIT_BYTES = 4 * 2**20

# By default a stream ignores files a week older than the newest, which can skip copies with preserved timestamps.
_MAX_FILE_AGE = "36500d"

# Row key columns for the tables whose rows are expensive to process.
_ROW_KEYS = {
    "live_rows": SHEET_ROW,
    "archive_rows": SHEET_ROW,
    "legacy_responses": PULL_PAGE,
    "roster_pages": ("page_id",),
    "fetched_pages": ("url",),
    "source_files": ("file_path",),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a raw table."""
    return f"{data_dir}/{name}.parquet"


def scan_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table with its declared schema, without repartitioning."""
    return spark.read.schema(to_ddl(RAW_TABLES[name])).parquet(
        table_path(data_dir, name)
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table, repartitioning it across all cores if it is small but expensive to process."""
    return _repartition_if_small(scan_table(spark, data_dir, name), data_dir, name)


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether a raw table exists. Raise if ``data_dir`` is missing, so a typo is not mistaken for empty tables."""
    if not (folder := Location(spark, data_dir)).is_folder():
        raise FileNotFoundError(f"There is no folder {data_dir}")
    return folder.holds(f"{name}.parquet")


def read_if_present(
    spark: SparkSession,
    data_dir: str,
    name: str,
    read: Callable[[SparkSession, str, str], DataFrame] = read_table,
) -> DataFrame:
    """Like :func:`read_table`, but return an empty DataFrame if the table does not exist."""
    if has_table(spark, data_dir, name):
        return read(spark, data_dir, name)
    return empty_table(spark, RAW_TABLES[name])


def stream_glob(
    spark: SparkSession, pattern: str, schema: StructType | str
) -> DataFrame:
    """Stream the Parquet files or folders matching the glob ``pattern``. Each micro-batch contains at least one file."""
    reader = spark.readStream.schema(schema).options(
        maxBytesPerTrigger=get_bytes_per_batch(spark), maxFileAge=_MAX_FILE_AGE
    )
    return reader.parquet(pattern)


def stream_files(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Stream the Parquet files that land at ``path``, which need not exist yet."""
    # The file source requires an existing folder or a glob, so convert any other path to a glob.
    return stream_glob(
        spark,
        path if Location(spark, path).is_folder() else f"{path[:-1]}[{path[-1]}]",
        schema,
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table as a stream that picks up new files as they land."""
    return _repartition_if_small(
        stream_files(spark, table_path(data_dir, name), to_ddl(RAW_TABLES[name])),
        data_dir,
        name,
    )


def _repartition_if_small(df: DataFrame, data_dir: str, name: str) -> DataFrame:
    """Repartition a table in ``_ROW_KEYS`` that is too small to give each core a split; larger ones are not shuffled.

    Text compresses so well that a few megabytes of Parquet can take minutes to parse.
    """
    if name not in _ROW_KEYS:
        return df
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    file_sizes = Location(df.sparkSession, table_path(data_dir, name)).file_sizes()
    if any(
        total >= parallelism * _MIN_SPLIT_BYTES
        for total in accumulate(size + _MIN_SPLIT_BYTES for size in file_sizes)
    ):
        return df
    return df.repartition(parallelism, *_ROW_KEYS[name])


def read_landed_files(spark: SparkSession, data_dir: str, file_kind: str) -> DataFrame:
    """Read landed files of one kind from ``source_files/<file_kind>``.

    Fall back to the ``source_files`` table if there is no ``source_files`` folder.
    """
    folder = f"{data_dir}/source_files"
    if not Location(spark, folder).is_folder():
        return ensure_in_place_column(
            read_if_present(spark, data_dir, "source_files").filter(
                f"file_kind = '{file_kind}'"
            )
        )
    if Location(spark, folder).holds(file_kind):
        return read_folder(spark, folder, file_kind)
    return ensure_in_place_column(empty_table(spark, RAW_TABLES["source_files"]))


def empty_table(spark: SparkSession, columns: dict[str, str]) -> DataFrame:
    """Return an empty DataFrame with the given column names and types."""
    return spark.range(0).selectExpr(
        *(
            f"CAST(NULL AS {data_type}) AS `{name}`"
            for name, data_type in columns.items()
        )
    )
