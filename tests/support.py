"""Test helpers for building small inputs and comparing results."""

import math
import random
import re
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from io import StringIO
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rotunda.schemas import RAW_TABLES, to_ddl
from rotunda.sources.store import Draft, Store


def rows_of(result: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, optionally selecting the given SQL expressions."""
    return sort_rows(
        map(tuple, (result.selectExpr(*columns) if columns else result).collect())
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first, comparing floats to seven significant digits to ignore rounding noise."""

    def sort_key(value):
        if isinstance(value, (list, tuple)):
            return True, [sort_key(item) for item in value]
        return value is not None, (
            float(f"{value:.7g}") if isinstance(value, float) else value
        )

    return sorted(rows, key=sort_key)


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, including duplicates, with a relative tolerance of 1e-9 for floats."""

    def values_equal(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
        return left == right

    actual = sort_rows(map(tuple, actual))
    expected = sort_rows(map(tuple, expected))
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(values_equal, row, expected_row)
        ), f"\n   got {row}\nwanted {expected_row}"
    assert len(actual) == len(expected)


def run_sql(data_dir: str | Path, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the raw tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in RAW_TABLES:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                connection.execute(
                    f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def make_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with a raw table's schema, filling missing fields with null."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(to_ddl(RAW_TABLES[table_name])))
    )


def make_raw_table(
    spark: SparkSession, table_name: str, rows: Iterable[dict]
) -> DataFrame:
    """Build a DataFrame with a raw table's schema from the given rows."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), to_ddl(RAW_TABLES[table_name])
    )


def append_raw_file(data_dir: Path, table_name: str, rows: Iterable[dict]) -> None:
    """Append a Parquet file to a raw table in ``data_dir``."""
    folder = data_dir / f"{table_name}.parquet"
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, rows),
        folder / f"part-{len(list(folder.iterdir()))}.parquet",
    )


def append_in_batches(
    data_dir: Path, num_batches: int = 3, **tables: list[dict]
) -> Iterator[int]:
    """Append each table's rows in random order over several batches, yielding the batch index after each."""
    shuffled = {
        table_name: random.Random(4).sample(rows, len(rows))
        for table_name, rows in tables.items()
    }
    for batch_index in range(num_batches):
        for table_name, rows in shuffled.items():
            append_raw_file(data_dir, table_name, rows[batch_index::num_batches])
        yield batch_index


def read_sample_rows(data_dir: str | Path, table_name: str) -> list[dict]:
    """Read all rows of a raw table as dicts."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def make_transaction(row_number: int, **cells) -> dict:
    """Build a valid synthetic raw transaction, then apply the overrides in ``cells``."""
    return {
        "source_sheet": "2024",
        "source_row_number": row_number,
        "landed_at": datetime(2024, 4, 1),
        "filing_entity_id": "7",
        "filing_entity_name": "Robin Sample",
        "transaction_id": str(row_number),
        "transaction_type": "Contribution",
        "transaction_date": "2024-03-04",
        "transaction_amount": "10",
        **cells,
    }


def make_legislator(legislator_id: int, name: str, **columns) -> dict:
    """Build a synthetic row for the legislators table."""
    return {
        "id": legislator_id,
        "full_name": name,
        "chamber": "House",
        "district_number": 1,
        **columns,
    }


@contextmanager
def settings(spark: SparkSession, changed: dict[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session configuration."""
    original_conf = {key: spark.conf.get(key, None) for key in changed}
    for key, value in changed.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def running_ahead(
    request: pytest.FixtureRequest, work: Callable[[str], object]
) -> Iterator[dict[str, Future]]:
    """Run ``work`` in a thread pool for each distinct ``name`` parameter of the module's selected tests.

    On small tables, job time is mostly single-threaded query planning, so this makes the suite much faster.
    """
    test_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module and hasattr(item, "callspec")
    ]
    names = dict.fromkeys(params["name"] for params in test_params if "name" in params)
    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {name: pool.submit(work, name) for name in names}
        pool.shutdown(cancel_futures=True)


class SimulatedCrash(Exception):
    """Raised to simulate a job crashing mid-run."""


@contextmanager
def stopping_before_commit(folder_name: str, allowed: int = 0) -> Iterator[None]:
    """Let a store commit ``allowed`` more times, then simulate a crash between the next write and its commit."""
    original_commit, attempts = Store.commit, count()

    @contextmanager
    def failing_commit(store: Store) -> Iterator[Draft]:
        with original_commit(store) as draft:
            yield draft
            if store.folder.endswith(folder_name) and next(attempts) >= allowed:
                raise SimulatedCrash("the run was cut off")

    with patch.object(Store, "commit", failing_commit), pytest.raises(
        Exception, match="the run was cut off"
    ):
        yield


@contextmanager
def stopping_after_commit() -> Iterator[None]:
    """Simulate a crash immediately after the first commit."""
    with patch(
        "rotunda.sources.store.log.info",
        side_effect=SimulatedCrash("the run was cut off"),
    ):
        with pytest.raises(Exception, match="the run was cut off"):
            yield


@contextmanager
def unreadable(folder: Path, partition: str) -> Iterator[None]:
    """Temporarily overwrite a partition's Parquet files with zeros so that any read of them fails."""
    original_contents = {
        path: path.read_bytes() for path in folder.rglob(f"{partition}/*.parquet")
    }
    assert original_contents
    for path, content in original_contents.items():
        path.write_bytes(bytes(len(content)))
    yield
    for path, content in original_contents.items():
        path.write_bytes(content)


def get_physical_plan(result: DataFrame) -> str:
    """Return the physical plan as text. Once ``result`` has been collected, this is the final adaptive plan."""
    return result._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(result: DataFrame) -> int:
    """Execute the query and return the total number of shuffle records written."""

    def sum_shuffle_records(plan) -> int:
        if plan.nodeName() == "AdaptiveSparkPlan":
            return sum_shuffle_records(plan.executedPlan())
        if plan.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(plan.plan())
        written = (
            plan.metrics().apply("shuffleRecordsWritten").value()
            if plan.nodeName() == "Exchange"
            else 0
        )
        return written + sum(
            sum_shuffle_records(plan.children().apply(i))
            for i in range(plan.children().size())
        )

    result.collect()
    return sum_shuffle_records(result._jdf.queryExecution().executedPlan())


def get_max_codegen_method_size(result: DataFrame) -> int:
    """Return the largest codegen method size, in bytes, of a shuffle-free plan. The JIT skips methods over 8,000."""
    with redirect_stdout(explain_output := StringIO()):
        result.explain("codegen")
    return max(
        map(int, re.findall("maxMethodCodeSize:([0-9]+)", explain_output.getvalue()))
    )
