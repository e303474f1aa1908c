"""Standardize and classify archived contributions from 2000 to 2018 without dropping any rows."""

from pyspark.sql import DataFrame, SparkSession

from rotunda.catalog import job
from rotunda.expressions import add_pushdown_barrier, with_columns, named
from rotunda.functions import contributions
from rotunda.functions.dates import parse_date
from rotunda.functions.numbers import (
    money_sum,
    parse_integer,
    parse_money,
    parse_truncated,
)
from rotunda.functions.places import (
    archive_city,
    archive_state,
    archive_zip,
    is_postal_code,
)
from rotunda.functions.text import clean_cell
from rotunda.schemas import ARCHIVE_CELLS, SHEET_ROW
from rotunda.sources.raw_rows import read_if_up_to_date, raw_version, read_raw_rows
from rotunda.sources.store import Store, open_job_store

CLASSIFICATION_COLUMNS = (
    "party",
    "election",
    "election_year",
    "contributor_type",
    "transaction_type",
    "transaction_sub_type",
)

STANDARD_COLUMNS = (
    "report_year",
    *(column for column in ARCHIVE_CELLS if column not in ("contr_type", "contr_cp")),
    "contributor_type",
    "transaction_type",
    "transaction_sub_type",
    "contr_date_discrepancy",
)


def standardize_contributions(raw_df: DataFrame) -> DataFrame:
    """Clean, cast and classify the 23 archive columns, keeping any lineage columns first.

    This is a chain of projections, so it runs in the same stage as the scan.
    """
    lineage_columns = [name for name in raw_df.columns if name not in ARCHIVE_CELLS]
    cleaned_df = add_pushdown_barrier(
        with_columns(
            raw_df, **{column: clean_cell(column) for column in ARCHIVE_CELLS}
        ),
        "tidied_rows",
    )
    typed_df = with_columns(
        cleaned_df,
        report_year=parse_integer("source_sheet"),
        party=contributions.party_name("party"),
        contr_date=parse_date("contr_date"),
        contr_amount=parse_money("contr_amount"),
        contributor_city=archive_city("contributor_city"),
        contributor_state=archive_state("contributor_state"),
        contributor_zipcode=archive_zip("contributor_zipcode"),
        election=contributions.election_name("election"),
        election_year=parse_truncated("election_year"),
        contributor_type=contributions.contributor_type(
            ("cand_first", "cand_last"), ("contr_first", "contr_last"), "contr_cp"
        ),
    )
    sub_type = contributions.transaction_sub_type("contr_amount", "contr_type")
    return with_columns(
        add_pushdown_barrier(typed_df, "archive_rows"),
        transaction_type=contributions.transaction_type(sub_type),
        transaction_sub_type=sub_type,
        contr_date_discrepancy=contributions.date_discrepancy(
            "contr_date", "report_year"
        ),
    ).selectExpr(*lineage_columns, *STANDARD_COLUMNS)


def summarize_quality_by_year(standardized_df: DataFrame) -> DataFrame:
    """Return the row count, net amount and count of each data quality issue per report year.

    ``repeated_rows`` counts exact duplicates of an earlier row. The load keeps them because a
    duplicate entry is indistinguishable from two identical contributions.
    """
    distinct_df = standardized_df.groupBy(*STANDARD_COLUMNS).agg(
        *named(copies="count(*)", amount="sum(contr_amount)")
    )
    issue_conditions = {
        "undated_rows": "contr_date IS NULL",
        "misdated_rows": "contr_date_discrepancy IS NOT NULL",
        "rows_without_amount": "contr_amount IS NULL",
        "rows_without_state": f"NOT {is_postal_code('contributor_state')}",
        "rows_without_zip": "contributor_zipcode IS NULL",
    }
    return distinct_df.groupBy("report_year").agg(
        *named(
            total_rows="sum(copies)",
            net_amount=money_sum("amount"),
            repeated_rows="sum(copies - 1)",
            **{
                name: f"sum(IF({condition}, copies, 0))"
                for name, condition in issue_conditions.items()
            },
        )
    )


def read_contributions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read the standardized archive from ``out_dir`` if it is up to date, otherwise compute it from the raw rows."""
    published_df = read_if_up_to_date(
        spark,
        data_dir,
        out_dir,
        "archive_rows",
        "archive_contributions_load",
        "contributions",
    )
    if published_df is not None:
        return published_df
    return standardize_contributions(
        read_raw_rows(spark, data_dir, out_dir, "archive_rows")
    )


def load_contributions(store: Store, raw_df: DataFrame, **metadata: object) -> None:
    """Publish the standardized ``contributions`` and their CSV ``export``, overwriting the previous load."""
    with store.commit() as draft:
        contributions_df = draft.replace(
            "contributions", standardize_contributions(raw_df)
        )
        draft.replace("export", contributions_df, file_format="csv")
        draft.facts.update(metadata, loaded_rows=contributions_df.count())


@job
def archive_contributions_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the contributions of all report years as one standardized table, and as CSV for spreadsheets."""
    store = open_job_store(spark, out_dir, "archive_contributions_load")
    version = raw_version(spark, data_dir, out_dir, "archive_rows")
    load_contributions(
        store,
        read_raw_rows(spark, data_dir, out_dir, "archive_rows"),
        raw_version=version,
    )
    return store.read("contributions").drop("file_path")


@job
def archive_classification(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Decode party and election codes, and classify contributions, loans, returns and self-funding."""
    return read_contributions(spark, data_dir, out_dir).selectExpr(
        *SHEET_ROW, *CLASSIFICATION_COLUMNS
    )


@job
def archive_year_quality(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Measure data quality per report year by counting misdated, incomplete and duplicate rows."""
    return summarize_quality_by_year(read_contributions(spark, data_dir, out_dir))
