"""End-to-end pipeline from landed workbooks and downloads to the funding ledger.

Landed rows are registered in the raw tables with a sheet and row number that corrections can reference.
They then go through the same loads as any other raw row.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rotunda.catalog import job
from rotunda.plans.funding.ledger import funding_ledger, select_ledger_entries
from rotunda.plans.loads import archive, legacy, live
from rotunda.plans.loads.registry import register_landed_files
from rotunda.session import run_concurrently, new_scratch_path
from rotunda.settings import Settings
from rotunda.sources.store import open_job_store
from rotunda.sources.tables import has_table, read_if_present


def _load_legacy(
    spark: SparkSession, data_dir: str, out_dir: str, settings: Settings
) -> None:
    if has_table(spark, data_dir, "legacy_responses"):
        legacy.legacy_donations_load(spark, data_dir, out_dir, settings)
    else:
        empty_responses = read_if_present(spark, data_dir, "legacy_responses")
        open_job_store(spark, out_dir, "legacy_donations_load").publish(
            "donations", legacy.parse_in_scope_records(empty_responses)
        )


@job
def landed_files_to_ledger(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Append landed files to the raw tables, run the loads, and publish the ledger.

    Returns the ledger with each row's source file path. Missing raw tables are treated as empty.
    Downstream jobs in the same warehouse reuse the result.
    """
    out_dir = out_dir or new_scratch_path(spark, "warehouse")
    register_landed_files(spark, data_dir, out_dir)
    load_jobs = (
        live.live_transactions_load,
        archive.archive_contributions_load,
        partial(_load_legacy, settings=settings),
    )
    run_concurrently(
        spark, [partial(load_job, spark, data_dir, out_dir) for load_job in load_jobs]
    )
    funding_ledger(spark, data_dir, out_dir)
    return select_ledger_entries(
        open_job_store(spark, out_dir, "funding_ledger").read("entries"), "file_path"
    )
