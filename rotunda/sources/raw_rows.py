"""Read a warehouse's raw spreadsheet rows: the current input table plus the rows from landed files.

The two sources are never materialized as one table. They are unioned on every read, so a load and its audits see
the same rows with the same row numbers, and a row is visible as soon as it has landed.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from rotunda.expressions import with_columns
from rotunda.operators.shaping import conform_to_schema, union_by_name
from rotunda.schemas import RAW_TABLES, SHEET_ROW, to_ddl
from rotunda.session import stage
from rotunda.sources.filesystem import Location
from rotunda.sources.store import Store, open_job_store, read_published_table
from rotunda.sources.tables import (
    has_table,
    read_if_present,
    read_table,
    scan_table,
    stream_files,
    stream_glob,
    stream_table,
    table_path,
)

# The job whose store holds the rows from landed files.
REGISTRY = "row_number_registry"

# The source file and position of an appended row. All three are null for rows from an input table.
LINEAGE_COLUMNS = {
    "file_path": "string",
    "sheet_number": "int",
    "file_row_number": "bigint",
}


def read_appended_rows(
    spark: SparkSession, out_dir: str | None, table_name: str
) -> DataFrame | None:
    """Read the rows appended to ``live_rows`` or ``archive_rows`` from landed files, or return None without a registry table."""
    return read_published_table(spark, out_dir, REGISTRY, table_name)


def read_raw_rows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    table_name: str,
    lineage_columns: Sequence[str] = ("file_path",),
    read: Callable[[SparkSession, str, str], DataFrame] = read_table,
) -> DataFrame:
    """Union ``live_rows`` or ``archive_rows`` with the rows appended in ``out_dir``.

    The input table is optional if the registry has a table of appended rows.
    """
    appended_df = read_appended_rows(spark, out_dir, table_name)
    source_dfs = [] if appended_df is None else [appended_df]
    if appended_df is None or has_table(spark, data_dir, table_name):
        source_dfs.insert(0, read(spark, data_dir, table_name))
    return union_by_name(
        conform_to_schema(
            df,
            RAW_TABLES[table_name]
            | {column: LINEAGE_COLUMNS[column] for column in lineage_columns},
        )
        for df in source_dfs
    )


def scan_raw_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None, table_name: str
) -> DataFrame:
    """Like :func:`read_raw_rows`, but skip repartitioning small tables, for work too cheap to justify a shuffle."""
    return read_raw_rows(spark, data_dir, out_dir, table_name, read=scan_table)


def stream_raw_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None, table_name: str
) -> DataFrame:
    """Return the rows of :func:`read_raw_rows` as a streaming DataFrame.

    Sources cannot be added to a streaming query once it has run, so with a warehouse both are included from the start.
    Only folders committed by the registry are read, which excludes rows left behind by an interrupted run.
    """
    if not out_dir:
        return stream_table(spark, data_dir, table_name)
    registry = open_job_store(spark, out_dir, REGISTRY)
    columns = RAW_TABLES[table_name]
    if table_name not in registry or has_table(spark, data_dir, table_name):
        input_df = stream_table(spark, data_dir, table_name)
    else:
        input_df = stream_files(
            spark, table_path(data_dir, table_name), to_ddl(columns)
        )
    appended_df = stream_glob(
        spark,
        registry.pattern(table_name),
        to_ddl(columns | {"file_path": LINEAGE_COLUMNS["file_path"]}),
    )
    return union_by_name([input_df, appended_df])


def read_corrections(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> DataFrame:
    """Read the corrections for the rows returned by :func:`read_raw_rows`.

    A sheet in the input table can grow until its row numbers collide with those assigned to a landed tab.
    A correction for such a row number could refer to either row, so it is flagged as ``ambiguous``.
    """
    appended_df = read_appended_rows(spark, out_dir, "live_rows")
    if appended_df is None:
        return read_table(spark, data_dir, "live_corrections")
    corrections_df = read_if_present(spark, data_dir, "live_corrections")
    join_keys = list(SHEET_ROW)
    if not has_table(spark, data_dir, "live_rows"):
        return corrections_df
    corrected_keys_df = stage(
        appended_df.select(join_keys).join(corrections_df, join_keys, "semi")
    )
    if corrected_keys_df.isEmpty():
        return corrections_df
    ambiguous_keys_df = stage(
        scan_table(spark, data_dir, "live_rows")
        .select(join_keys)
        .join(corrected_keys_df, join_keys, "semi")
        .distinct()
    )
    return with_columns(
        corrections_df.join(
            with_columns(ambiguous_keys_df, ambiguous="true"), join_keys, "left"
        ),
        ambiguous="ambiguous IS NOT NULL",
    )


def raw_version(
    spark: SparkSession, data_dir: str, out_dir: str | None, *table_names: str
) -> dict:
    """Return serializable version markers that change whenever rows land in these tables. Call before reading the rows."""
    if not out_dir:
        return {}
    existing_tables = (
        name
        for name in table_names
        if Location(spark, data_dir).holds(f"{name}.parquet")
    )
    table_versions = {
        name: Location(spark, table_path(data_dir, name)).stamp()
        for name in existing_tables
    }
    return table_versions | {
        REGISTRY: open_job_store(spark, out_dir, REGISTRY).facts.get("runs", 0)
    }


def is_up_to_date(store: Store, version: dict) -> bool:
    """Return whether a store was loaded from this :func:`raw_version`. Inputs removed since the load are ignored."""
    return (
        "raw_version" in store.facts
        and version.items() <= store.facts["raw_version"].items()
    )


def read_if_up_to_date(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    raw_table: str,
    job_name: str,
    table: str,
) -> DataFrame | None:
    """Read a load job's table from the warehouse ``out_dir`` if it is up to date with ``raw_table``, else return None."""
    if not out_dir:
        return None
    store = open_job_store(spark, out_dir, job_name)
    return (
        store.read(table)
        if is_up_to_date(store, raw_version(spark, data_dir, out_dir, raw_table))
        else None
    )
