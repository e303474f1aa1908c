"""Align the three funding sources to a common schema, with standardized categories and negative returns.

``kind`` is ``gift``, ``return``, ``loan`` or ``balance`` (a forgiven or outstanding loan, with no cash
flow). Each aligned era also retains the columns needed for deduplication, and the
``file_path`` of rows ingested from a landing file.
"""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from rotunda.catalog import job
from rotunda.expressions import with_columns, sql_literals
from rotunda.functions.places import zip5
from rotunda.functions.text import recode, trim_to_null
from rotunda.operators.shaping import union_by_name
from rotunda.plans.loads import archive, legacy, live
from rotunda.plans.loads.live_updates import VERSION_ORDER, TRANSACTION_KEY
from rotunda.schemas import SHEET_ROW
from rotunda.session import run_concurrently

ALIGNED_COLUMNS = (
    "era",
    "source_ref",
    "txn_date",
    "kind",
    "amount",
    "recipient",
    "donor",
    "donor_type",
    "donor_state",
    "donor_zip",
)

ALIGNED_LEGACY_FIELDS = (
    "id",
    "date",
    "amount",
    "donate_type",
    "to_display_name",
    "from_display_name",
    "from_entity_type",
    "from_state",
    "from_zip",
)


def _full_name(first: str, last: str) -> str:
    return f"nullif(trim(concat_ws(' ', {first}, {last})), '')"


LIVE_PERSON_NAME = _full_name("contributor_first_name", "contributor_last_name")
LIVE_DONOR = f"coalesce(contributor_company_name, {LIVE_PERSON_NAME})"


class Eras(NamedTuple):
    """One DataFrame per funding source."""

    archive: DataFrame
    legacy: DataFrame
    live: DataFrame


def _align_schema(
    df: DataFrame,
    era: str,
    source_ref_columns: tuple[str, ...],
    passthrough_columns: tuple[str, ...] = (),
    **column_exprs: str,
) -> DataFrame:
    aligned = with_columns(
        df,
        era=f"'{era}'",
        source_ref=f"concat_ws(':', {', '.join(source_ref_columns)})",
        **column_exprs,
    )
    return with_columns(
        aligned, amount="IF(kind = 'return', -abs(amount), amount)"
    ).selectExpr(*ALIGNED_COLUMNS, *passthrough_columns)


def align_archive(contributions: DataFrame) -> DataFrame:
    """Map standardized archive contributions to the common schema."""
    return _align_schema(
        contributions,
        "archive",
        SHEET_ROW,
        ("file_path",),
        txn_date="contr_date",
        kind="""CASE
            WHEN transaction_sub_type IN ('Loan', 'Loan Repayment') THEN 'loan'
            WHEN transaction_sub_type = 'Returned Contribution' THEN 'return'
            ELSE 'gift' END""",
        amount="contr_amount",
        recipient=_full_name("cand_first", "cand_last"),
        donor=_full_name("contr_first", "contr_last"),
        donor_type=f"nullif({recode('contributor_type', {'P': 'Individual', 'C': 'Company'})}, '')",
        donor_state="upper(contributor_state)",
        donor_zip="contributor_zipcode",
    )


def align_legacy(donations: DataFrame) -> DataFrame:
    """Map legacy donations to the common schema, trimming text columns that were stored untrimmed."""
    return _align_schema(
        donations,
        "legacy",
        legacy.RECORD_KEYS,
        ("id", *legacy.RECORD_KEYS),
        txn_date="date(date)",
        kind="CASE donate_type WHEN 'Loan' THEN 'loan' WHEN 'Return' THEN 'return' ELSE 'gift' END",
        recipient=trim_to_null("to_display_name"),
        donor=trim_to_null("from_display_name"),
        donor_type=trim_to_null("from_entity_type"),
        donor_state=f"upper({trim_to_null('from_state')})",
        donor_zip=zip5("from_zip"),
    )


def align_live(transactions: DataFrame) -> DataFrame:
    """Map cleaned live transactions to the common schema."""
    return _align_schema(
        transactions,
        "live",
        SHEET_ROW,
        (*TRANSACTION_KEY, *VERSION_ORDER, "file_path"),
        txn_date="transaction_date",
        kind=f"""CASE
            WHEN transaction_type = 'Loan Received' THEN 'loan'
            WHEN transaction_type = 'Return Contribution' THEN 'return'
            WHEN transaction_type IN ({sql_literals(live.BALANCE_TYPES)}) THEN 'balance'
            ELSE 'gift' END""",
        amount="transaction_amount",
        recipient="filing_entity_name",
        donor=LIVE_DONOR,
        donor_type="contributor_type",
        donor_state="contributor_address_state",
        donor_zip=zip5("contributor_address_zip_code"),
    )


def read_archive_era(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read archive contributions and align them to the common schema."""
    return align_archive(archive.read_contributions(spark, data_dir, out_dir))


def read_legacy_era(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read legacy donations and align them to the common schema."""
    return align_legacy(
        legacy.read_donations(spark, data_dir, out_dir, ALIGNED_LEGACY_FIELDS)
    )


def read_live_era(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read live transactions and align them to the common schema."""
    return align_live(live.read_transactions(spark, data_dir, out_dir))


def read_eras(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> Eras:
    """Read and align all three eras, listing files and building query plans concurrently."""
    readers = (read_archive_era, read_legacy_era, read_live_era)
    return Eras(
        *run_concurrently(
            spark, [partial(reader, spark, data_dir, out_dir) for reader in readers]
        )
    )


@job
def funding_era_alignment(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Union the aligned archive, legacy and live tables without deduplicating within or across eras."""
    return union_by_name(
        era.selectExpr(*ALIGNED_COLUMNS) for era in read_eras(spark, data_dir, out_dir)
    )
