"""Ingest landed workbooks and CSV downloads into raw tables, then load them into clean tables."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from rotunda.catalog import job
from rotunda.expressions import named
from rotunda.functions.numbers import money_sum
from rotunda.operators.joins import lookup
from rotunda.operators.pruning import get_affected_partitions
from rotunda.operators.shaping import union_by_name
from rotunda.operators.upsert import merge_into
from rotunda.plans.loads.archive import standardize_contributions
from rotunda.plans.loads.live import pack_outputs, route_transactions
from rotunda.schemas import ARCHIVE_HEADERS, LIVE_CELLS, LIVE_FIRST_HEADER, SHEET_ROW
from rotunda.session import run_concurrently, materialize, stage
from rotunda.sources.csv_files import decode_by_position
from rotunda.sources.ranges import compute_file_digests
from rotunda.sources.store import Draft, Store, open_job_store
from rotunda.sources.tables import read_landed_files
from rotunda.sources.workbooks import decode_workbooks

FILE_LINEAGE = ("file_path", "sheet_number", *SHEET_ROW)

_SHEET_LAYOUT = f"""CASE
    WHEN size(headers) = {len(LIVE_CELLS)} AND get(headers, 0) = '{LIVE_FIRST_HEADER}' THEN 'transactions'
    WHEN array_contains(headers, '{ARCHIVE_HEADERS["contr_amount"]}') THEN 'archive'
    ELSE 'other' END"""


def decode_downloads(files_df: DataFrame) -> DataFrame:
    """Parse the portal's bulk downloads into transaction rows by column position, keeping ragged rows."""
    return decode_by_position(files_df, LIVE_CELLS, LIVE_FIRST_HEADER)


def split_off_problems(decoded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the rows of fully decoded files, and the failed files with their error in ``problem``."""
    errors_df = (
        decoded.filter("problem IS NOT NULL")
        .groupBy("file_path")
        .agg(*named(problem="min(problem)"))
    )
    return lookup(decoded.drop("problem"), errors_df, ["file_path"], "anti"), errors_df


def ingest_files(store: Store, decoded: DataFrame) -> DataFrame:
    """Publish decoded files to the ``rows`` and ``quarantine`` tables, and return ``rows``."""
    valid_df, errors_df = split_off_problems(materialize(decoded))
    with store.commit() as draft:
        draft.replace_all(rows=valid_df, quarantine=errors_df)
    return store.read("rows")


def extract_transaction_rows(sheet_rows_df: DataFrame) -> DataFrame:
    """Extract the 28 transaction columns from workbook rows by position."""
    column_exprs = (
        f"get(cells, {index}) AS {column}" for index, column in enumerate(LIVE_CELLS)
    )
    return sheet_rows_df.filter(f"{_SHEET_LAYOUT} = 'transactions'").selectExpr(
        *FILE_LINEAGE, *column_exprs, "overflow"
    )


def archive_rows(sheet_rows_df: DataFrame) -> DataFrame:
    """Extract the 23 archive columns from workbook rows by header name. Missing columns are null."""
    column_exprs = (
        f"get(cells, int(array_position(headers, '{header}')) - 1) AS {column}"
        for column, header in ARCHIVE_HEADERS.items()
    )
    return sheet_rows_df.filter(f"{_SHEET_LAYOUT} = 'archive'").selectExpr(
        *FILE_LINEAGE, *column_exprs
    )


class DecodedFiles(NamedTuple):
    """Raw rows from readable files split by layout, with errors for unreadable files in ``problems``."""

    transactions: DataFrame
    archive: DataFrame
    other: DataFrame
    problems: DataFrame


def decode_files(workbooks: DataFrame, downloads: DataFrame) -> DecodedFiles:
    """Decode each file once, staging its rows as splittable Parquet so downstream work runs in parallel."""
    decoded_dfs = run_concurrently(
        workbooks.sparkSession,
        [
            lambda: stage(decode_workbooks(workbooks)),
            lambda: stage(decode_downloads(downloads)),
        ],
    )
    (sheet_rows_df, workbook_errors_df), (download_rows_df, download_errors_df) = map(
        split_off_problems, decoded_dfs
    )
    return DecodedFiles(
        union_by_name([extract_transaction_rows(sheet_rows_df), download_rows_df]),
        archive_rows(sheet_rows_df),
        sheet_rows_df.filter(f"{_SHEET_LAYOUT} = 'other'"),
        union_by_name([workbook_errors_df, download_errors_df]),
    )


def summarize_files(
    files: DataFrame, outputs: DataFrame, archive: DataFrame, other: DataFrame
) -> DataFrame:
    """Return each file's row counts by destination and its total amount, with zeros for files without rows."""
    combined_df = union_by_name(
        [
            files.selectExpr("file_path", "digest"),
            outputs.selectExpr(
                "file_path",
                "disposition AS fate",
                "standardized.transaction_amount AS amount",
            ),
            archive.selectExpr(
                "file_path", "'archive' AS fate", "contr_amount AS amount"
            ),
            other.selectExpr("file_path", "'other' AS fate"),
        ]
    )
    count_exprs = {
        f"{dest}_rows": f"count_if(fate = '{dest}')"
        for dest in ("clean", "review", "archive", "other")
    }
    summary_df = combined_df.groupBy("file_path").agg(
        *named(**count_exprs, total_amount=money_sum("amount"), digest="max(digest)")
    )
    return summary_df.filter("digest IS NOT NULL")


def _replace_file_rows(
    draft: Draft, fresh: DataFrame, days: list[str], table: str, rows: DataFrame
) -> None:
    """Replace the table's rows for the new or changed files in ``fresh`` with ``rows``.

    ``days`` lists the current and previous landing date partitions of those files.
    """
    dated_df = lookup(rows, fresh.select("file_path", "landed_on"), ["file_path"])
    merge_into(draft, table, dated_df, ["file_path"], ["landed_on"], days, fresh)


def load_files(store: Store, workbooks: DataFrame, downloads: DataFrame) -> DataFrame:
    """Incrementally load files into ``outputs`` and ``archive``, and return a summary of each file.

    Unreadable files go to ``quarantine`` and the summaries to ``files``. Files whose content and landing
    date are unchanged are skipped, and changed files have their rows replaced. All four tables are
    partitioned by landing date, so only the affected partitions are rewritten.
    """
    changed_df = files_df = stage(
        compute_file_digests(union_by_name([workbooks, downloads]))
    )
    previous_dfs = []
    if "files" in store:
        changed_df = stage(
            lookup(files_df, store.read("files"), files_df.columns, "anti")
        )
        previous_dfs = [lookup(store.read("files"), changed_df, ["file_path"], "semi")]
    affected_dates = get_affected_partitions(
        union_by_name([changed_df, *previous_dfs]), "landed_on"
    )
    if affected_dates or "files" not in store:
        decoded = decode_files(
            *(
                lookup(df, changed_df, ["file_path"], "semi")
                for df in (workbooks, downloads)
            )
        )
        with store.commit() as draft:
            replace_rows = partial(
                _replace_file_rows, draft, changed_df, affected_dates
            )
            run_concurrently(
                store.spark,
                [
                    partial(
                        replace_rows,
                        "outputs",
                        pack_outputs(
                            route_transactions(decoded.transactions), FILE_LINEAGE
                        ),
                    ),
                    partial(
                        replace_rows,
                        "archive",
                        standardize_contributions(decoded.archive),
                    ),
                    partial(replace_rows, "quarantine", decoded.problems),
                ],
            )
            outputs_df = draft.read("outputs", affected_dates)
            archive_df = draft.read("archive", affected_dates)
            replace_rows(
                "files",
                summarize_files(changed_df, outputs_df, archive_df, decoded.other),
            )
    return lookup(store.read("files"), files_df, ["file_path"], "semi").drop(
        "landed_on", "digest"
    )


@job
def workbook_sheet_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish every sheet of every landed workbook as text rows, quarantining corrupt files."""
    decoded_df = decode_workbooks(read_landed_files(spark, data_dir, "workbook"))
    return ingest_files(
        open_job_store(spark, out_dir, "workbook_sheet_ingest"), decoded_df
    )


@job
def bulk_csv_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the bulk CSV downloads as raw transaction rows, keeping malformed rows for later repair."""
    decoded_df = decode_downloads(read_landed_files(spark, data_dir, "download"))
    return ingest_files(open_job_store(spark, out_dir, "bulk_csv_ingest"), decoded_df)


@job
def landed_files_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load workbooks and downloads into clean, review and archive tables, and return a summary of each file."""
    workbooks, downloads = (
        read_landed_files(spark, data_dir, file_type)
        for file_type in ("workbook", "download")
    )
    return load_files(
        open_job_store(spark, out_dir, "landed_files_load"), workbooks, downloads
    )
