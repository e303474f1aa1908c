"""Audit reports on the legacy API responses and their load, plus the paginated donations export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rotunda.catalog import job
from rotunda.expressions import with_columns, named
from rotunda.functions.numbers import money_sum
from rotunda.functions.text import placeholder_to_null
from rotunda.operators.dedup import drop_sparse_duplicates
from rotunda.operators.ordering import paginate, add_running_aggregate
from rotunda.operators.routing import route_rows
from rotunda.plans.loads import legacy
from rotunda.schemas import PULL_PAGE
from rotunda.session import materialize
from rotunda.settings import Settings
from rotunda.sources import json_pages
from rotunda.sources.store import Store, open_job_store
from rotunda.sources.tables import read_table

EXPORT_FIELDS = ("id", "date", "amount")
EXPORT_PAGE_SIZE = 1000


def build_page_manifest(responses_df: DataFrame) -> DataFrame:
    """Return each distinct landed page with its ``accepted`` flag and the running record count of its pull."""
    page_stats_df = legacy.add_page_stats(responses_df).selectExpr(
        *PULL_PAGE, "page_state", "record_count"
    )
    pages_df = legacy.flag_accepted_pages(materialize(page_stats_df.distinct()))
    totals_df = add_running_aggregate(
        pages_df,
        ["pull_id"],
        "page_number",
        "sum",
        "IF(page_number >= 1, record_count, 0)",
        "total",
    )
    return totals_df.selectExpr(
        *page_stats_df.columns,
        "accepted",
        "IF(accepted, total, NULL) AS running_records",
    )


def audit_scope(pages_df: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Count records and sum their amounts by ``failed_fields``, which is null for in-scope records."""
    checked_df = route_rows(
        legacy.parse_records(pages_df, legacy.SCOPE_FIELDS),
        legacy.build_scope_checks(settings),
    )
    return checked_df.groupBy(*named(failed_fields="reason")).agg(
        *named(records="count(*)", total_amount=money_sum("amount"))
    )


def profile_fields(responses_df: DataFrame) -> DataFrame:
    """For each field on any readable page, count the records where it is present and where it is populated."""
    records_expr = f"IF({json_pages.record_count('body')} > 0, {json_pages.records_as_maps('body')}, NULL)"
    records_df = drop_sparse_duplicates(responses_df, PULL_PAGE).selectExpr(
        f"explode({records_expr}) AS record"
    )
    # Append a null sentinel entry to each record to get the total record count in the same pass.
    entries_expr = (
        "inline(array_append(map_entries(record), NULL)) AS (field_name, value)"
    )
    field_counts_df = materialize(
        records_df.selectExpr(entries_expr)
        .groupBy("field_name")
        .agg(
            *named(
                present_records="count(*)",
                filled_records=f"count({placeholder_to_null('value')})",
            )
        )
    )
    total_records = (
        field_counts_df.filter("field_name IS NULL")
        .selectExpr("coalesce(max(present_records), 1)")
        .first()[0]
    )
    return with_columns(
        field_counts_df.filter("field_name IS NOT NULL"),
        fill_rate=f"filled_records / {total_records}L",
        all_null="filled_records = 0",
    )


def paginate_newest_first(
    donations_df: DataFrame, size: int = EXPORT_PAGE_SIZE
) -> DataFrame:
    """Paginate donations by date descending, breaking ties deterministically so pages are stable."""
    sort_keys = [F.desc("date"), F.asc_nulls_last("id"), *legacy.RECORD_KEYS]
    paginated_df = paginate(
        materialize(donations_df), sort_keys, size, "export_page", "export_position"
    )
    return paginated_df.selectExpr(
        "export_page", "export_position", *donations_df.columns
    )


def read_export_page(store: Store, page_number: int) -> DataFrame:
    """Read one page of a published export. Files hold contiguous page ranges, so unrelated files are skipped."""
    return (
        store.read("export")
        .filter(f"export_page = {int(page_number)}")
        .orderBy("export_position")
    )


@job
def legacy_page_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which landed pages are accepted for each pull, with a running total of records."""
    return build_page_manifest(read_table(spark, data_dir, "legacy_responses"))


@job
def legacy_scope_audit(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Summarize records on accepted pages by the scope checks they fail, to show what the load filters out."""
    return audit_scope(
        legacy.get_accepted_pages(read_table(spark, data_dir, "legacy_responses")),
        settings,
    )


@job
def legacy_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every field found in the records with its fill rate."""
    return profile_fields(read_table(spark, data_dir, "legacy_responses"))


@job
def legacy_paged_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish all donations newest first, in stable pages of 1,000 records."""
    export_df = paginate_newest_first(
        legacy.read_donations(spark, data_dir, out_dir, EXPORT_FIELDS)
    )
    return open_job_store(spark, out_dir, "legacy_paged_export").publish(
        "export", export_df
    )
