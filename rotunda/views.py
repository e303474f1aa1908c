"""Expose warehouse tables as Spark SQL views."""

from pyspark.sql import DataFrame, SparkSession

from rotunda.catalog import all_jobs
from rotunda.plans.loads import live
from rotunda.sources.store import Store, open_job_store

# Tables that hold multiple outputs, mapped to the projections that flatten each output.
_SET_ASIDE_PROJECTIONS = {
    "review": live.review_output,
    "excluded": live.excluded_output,
}
_PACKED_TABLE_PROJECTIONS = {
    "outputs": {"clean": live.clean_output, **_SET_ASIDE_PROJECTIONS},
    "set_aside": _SET_ASIDE_PROJECTIONS,
}


def read_unpacked_tables(store: Store) -> dict[str, DataFrame]:
    """Return a job's tables by name, splitting packed transactions into ``clean``, ``review`` and ``excluded``."""
    tables = {}
    for table in store:
        df = store.read(table)
        tables |= (
            {
                name: unpack(df)
                for name, unpack in _PACKED_TABLE_PROJECTIONS[table].items()
            }
            if table in _PACKED_TABLE_PROJECTIONS
            else {table: df}
        )
    return tables


def create_views(spark: SparkSession, out_dir: str) -> None:
    """Register the current version of every published table as a temporary view named ``<job>__<table>``."""
    for job_name in all_jobs():
        for table, df in read_unpacked_tables(
            open_job_store(spark, out_dir, job_name)
        ).items():
            df.createOrReplaceTempView(f"{job_name}__{table}")
