"""Atomic publishing of a job's tables on plain Parquet.

Rows are always written to new folders, ``<table>/load_id=<id>/``. Once all of a job's writes finish,
a small manifest in ``_commits/`` records the folders that make up each table. Readers see the previous
version until that manifest exists, so an interrupted run never exposes partial or duplicate data. This
module deletes nothing; :meth:`Store.unused_folders` lists what a retention job may remove.

A table is the union of the rows in its folders. The store has no concept of keys; merges are ordinary Spark jobs.
"""

import json
import logging
import uuid
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rotunda.session import run_concurrently, new_scratch_path
from rotunda.sources.filesystem import Location

log = logging.getLogger(__name__)

# Suffix for a staging table that is built over several commits before it replaces the target table.
UNFINISHED = ".unfinished"

CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


@dataclass(frozen=True)
class _StoredTable:
    """Table metadata. Each entry in ``loads`` identifies a whole load folder or a single partition of one."""

    schema: dict
    partition_by: Sequence[str] = ()
    file_format: str = "parquet"
    loads: list[str] = field(default_factory=list)

    @property
    def columns(self) -> list[str]:
        return [f"`{column['name']}`" for column in self.schema["fields"]]

    @property
    def options(self) -> dict[str, str]:
        return CSV_OPTIONS if self.file_format == "csv" else {}


class _Snapshot:
    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        version: int,
        tables: dict[str, _StoredTable],
        facts: dict,
    ):
        self.spark = spark
        self.folder = folder
        self.version = version
        self._tables, self.facts = tables, facts

    def __contains__(self, table: str) -> bool:
        return table in self._tables

    def __iter__(self) -> Iterator[str]:
        return iter(sorted(self._tables))

    def folders(self, table: str) -> list[str]:
        """Return the folders that contain a table's data files."""
        return [self._folder(table, load) for load in self._tables[table].loads]

    def pattern(self, table: str) -> str:
        """Return a glob matching all :meth:`folders` of a table. It matches nothing if the table does not exist yet."""
        return self._folder(
            table,
            f"{{{','.join(self._tables[table].loads if table in self else ['none'])}}}",
        )

    def partitions(self, table: str) -> list[str]:
        """Return the distinct values of a table's first partition column, as they appear in folder names."""
        return sorted(set(self._partition_folders(table).values()))

    def read(self, table: str, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read a table's current rows, optionally pruned to ``partitions``. Files in other partitions are not listed."""
        if partitions is None:
            return self._scan(table, self._tables[table].loads)
        selected_partitions = set(partitions)
        return self._scan(
            table,
            [
                load
                for load, partition in self._partition_folders(table).items()
                if partition in selected_partitions
            ],
        )

    def _partition_folders(self, table: str) -> dict[str, str]:
        def list_partitions(load: str) -> list[str]:
            partition_paths = Location(self.spark, self._folder(table, load)).glob(
                "*=*"
            )
            return [f"{load}/{path.rpartition('/')[2]}" for path in partition_paths]

        folders = (
            folder
            for load in self._tables[table].loads
            for folder in ([load] if "/" in load else list_partitions(load))
        )
        return {folder: folder.partition("=")[2] for folder in folders}

    def _folder(self, table: str, load: str) -> str:
        return f"{self._home(table)}/load_id={load}"

    def _home(self, table: str) -> str:
        return f"{self.folder}/{table.removesuffix(UNFINISHED)}"

    def _scan(self, table: str, loads: list[str]) -> DataFrame:
        metadata = self._tables[table]
        schema = StructType.fromJson(metadata.schema)
        if not loads:
            return self.spark.range(0).select(
                [
                    F.lit(None).cast(column.dataType).alias(column.name)
                    for column in schema
                ]
            )
        return self.spark.read.load(
            [self._folder(table, load) for load in loads],
            format=metadata.file_format,
            schema=schema.add("load_id", "string"),
            basePath=self._home(table),
            **metadata.options,
        ).selectExpr(*metadata.columns)


class Draft(_Snapshot):
    """The next, uncommitted version of a store. It reads its own writes, and ``facts`` may be modified freely."""

    def replace(
        self,
        table: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
    ) -> DataFrame:
        """Overwrite the table with ``df`` and return the rows read back from storage."""
        metadata = _StoredTable(df.schema.jsonValue(), list(partition_by), file_format)
        self._tables[table] = replace(
            metadata, loads=[self._write(table, metadata, df)]
        )
        return self.read(table)

    def replace_all(self, **tables: DataFrame) -> None:
        """Overwrite several independent tables concurrently."""
        run_concurrently(
            self.spark,
            [partial(self.replace, table, df) for table, df in tables.items()],
        )

    def append(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Append ``df`` to the table, creating it if needed, and return only the new rows, read back from storage."""
        if table not in self:
            return self.replace(table, df, partition_by)
        metadata = self._tables[table]
        load_id = self._write(table, metadata, df)
        self._tables[table] = replace(metadata, loads=[*metadata.loads, load_id])
        return self._scan(table, [load_id])

    def replace_partitions(
        self, table: str, df: DataFrame, partitions: Iterable[str]
    ) -> None:
        """Overwrite only the given ``partitions``. Every row in ``df`` must belong to one of them."""
        metadata = self._tables[table]
        replaced_partitions = set(partitions)
        retained_loads = [
            load
            for load, partition in self._partition_folders(table).items()
            if partition not in replaced_partitions
        ]
        self._tables[table] = replace(
            metadata, loads=[*retained_loads, self._write(table, metadata, df)]
        )

    def finish(self, table: str) -> None:
        """Replace a table with its :data:`UNFINISHED` staging table without moving any data."""
        self._tables[table] = self._tables.pop(table + UNFINISHED)

    def _write(self, table: str, metadata: _StoredTable, df: DataFrame) -> str:
        load_id = f"{self.version:010d}-{uuid.uuid4().hex[:12]}"
        df.write.save(
            self._folder(table, load_id),
            format=metadata.file_format,
            partitionBy=metadata.partition_by,
            **metadata.options,
        )
        return load_id


class Store(_Snapshot):
    """A job's published tables, with its counts and progress markers in ``facts``.

    Assumes a single writer; a concurrent writer fails when it commits a version that already exists.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._commits = Location(spark, f"{folder}/_commits")
        version = self._latest_version()
        manifest = (
            json.loads(self._commits.read_text(_commit_name(version)))
            if version
            else {"tables": {}, "facts": {}}
        )
        tables = {
            name: _StoredTable(**metadata)
            for name, metadata in manifest["tables"].items()
        }
        super().__init__(spark, folder, version, tables, manifest["facts"])

    @contextmanager
    def commit(self) -> Iterator[Draft]:
        """Atomically commit all writes made inside the block. Nothing is published if the block raises."""
        draft = Draft(
            self.spark,
            self.folder,
            self.version + 1,
            dict(self._tables),
            dict(self.facts),
        )
        yield draft
        manifest = {
            "facts": draft.facts,
            "tables": {
                name: asdict(metadata) for name, metadata in draft._tables.items()
            },
        }
        self._commits.create_text(_commit_name(draft.version), json.dumps(manifest))
        self.version, self._tables, self.facts = (
            draft.version,
            draft._tables,
            draft.facts,
        )
        log.info(
            "Published version %d of %s: %s", self.version, self.folder, self.facts
        )

    def publish(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a single table in its own commit and return its new contents."""
        with self.commit() as draft:
            return draft.replace(table, df, partition_by)

    def unused_folders(self) -> list[str]:
        """List unreferenced folders left by replaced versions, replaced partitions and interrupted runs.

        Call this only while no job is writing to the store.
        """
        referenced_folders = tuple(
            folder.removeprefix(self.folder)
            for table in self
            for folder in self.folders(table)
        )
        partial_loads = tuple(
            parent
            for folder in referenced_folders
            if "/load_id=" in (parent := folder.rpartition("/")[0])
        )
        return [
            path
            for load_path in Location(self.spark, self.folder).glob("*/load_id=*")
            for path in (
                Location(self.spark, load_path).glob("*=*")
                if load_path.endswith(partial_loads)
                else [load_path]
            )
            if not path.endswith(referenced_folders)
        ]

    def _latest_version(self) -> int:
        """Find the latest version by binary search. Versions are consecutive, so there is no need to list all commits."""

        def is_missing(version: int) -> bool:
            return not self._commits.holds(_commit_name(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_missing)


def _commit_name(version: int) -> str:
    return f"{version:010d}.json"


def open_job_store(spark: SparkSession, out_dir: str | None, job_name: str) -> Store:
    """Open a job's store in the warehouse ``out_dir``, or in a new scratch folder if no warehouse is given."""
    return Store(
        spark, f"{out_dir}/{job_name}" if out_dir else new_scratch_path(spark, job_name)
    )


def read_published_table(
    spark: SparkSession, out_dir: str | None, job_name: str, table: str
) -> DataFrame | None:
    """Read a job's table from the warehouse ``out_dir``. Return None if there is no warehouse or no such table."""
    if out_dir and table in (store := open_job_store(spark, out_dir, job_name)):
        return store.read(table)
    return None
