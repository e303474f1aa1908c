"""Audit the cleaning rules by listing each distinct raw value alongside its cleaned value.

Raw values are aggregated first, so each rule runs once per distinct value rather than once per row.
"""

from pyspark.sql import DataFrame, SparkSession

from rotunda.catalog import job
from rotunda.expressions import with_columns, named
from rotunda.functions.dates import parse_date
from rotunda.functions.numbers import parse_money
from rotunda.functions.places import (
    archive_state,
    archive_zip,
    is_postal_code,
    live_state,
    live_zip,
)
from rotunda.functions.text import clean_cell
from rotunda.operators.shaping import union_by_name
from rotunda.plans.loads.live import AMOUNT_CELLS
from rotunda.sources.raw_rows import scan_raw_rows


def count_raw_values(
    label_column: str, *sources: tuple[DataFrame, dict[str, str]]
) -> DataFrame:
    """Count rows per label and non-null ``raw_text``. Each source is a DataFrame and a label-to-column mapping."""

    def unpivot(df: DataFrame, columns: dict[str, str]) -> DataFrame:
        structs = ", ".join(
            f"struct('{label}' AS {label_column}, {column} AS raw_text)"
            for label, column in columns.items()
        )
        return df.selectExpr(f"inline(array({structs}))")

    values_df = union_by_name(unpivot(*source) for source in sources).filter(
        "raw_text IS NOT NULL"
    )
    return values_df.groupBy(label_column, "raw_text").agg(*named(row_count="count(*)"))


def _count_raw_values_by_era(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    live_column: str,
    archive_column: str,
) -> DataFrame:
    return count_raw_values(
        "era",
        (scan_raw_rows(spark, data_dir, out_dir, "live_rows"), {"live": live_column}),
        (
            scan_raw_rows(spark, data_dir, out_dir, "archive_rows"),
            {"archive": archive_column},
        ),
    )


@job
def date_text_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List each distinct raw date string with its parsed date."""
    counts_df = _count_raw_values_by_era(
        spark, data_dir, out_dir, "transaction_date", "contr_date"
    )
    return counts_df.selectExpr(
        "era", "raw_text", f"{parse_date('raw_text')} AS parsed_date", "row_count"
    )


@job
def money_text_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List each distinct raw amount string with its exact parsed amount."""
    counts_df = count_raw_values(
        "column_name",
        (
            scan_raw_rows(spark, data_dir, out_dir, "live_rows"),
            {column: column for column in AMOUNT_CELLS},
        ),
        (
            scan_raw_rows(spark, data_dir, out_dir, "archive_rows"),
            {"contr_amount": "contr_amount"},
        ),
    )
    return counts_df.selectExpr(
        "column_name",
        "raw_text",
        f"{parse_money('raw_text')} AS parsed_amount",
        "row_count",
    )


@job
def state_code_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List each raw state by era with its normalized value and whether that is a valid postal code."""
    counts_df = _count_raw_values_by_era(
        spark, data_dir, out_dir, "contributor_address_state", "contributor_state"
    )
    cleaned_df = with_columns(counts_df, cell=clean_cell("raw_text"))
    normalized_df = with_columns(
        cleaned_df,
        state_code=f"IF(era = 'live', {live_state('cell')}, {archive_state('cell')})",
    )
    return normalized_df.selectExpr(
        "era",
        "raw_text",
        "state_code",
        f"{is_postal_code('state_code')} AS is_postal",
        "row_count",
    )


@job
def zip_code_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List each raw ZIP code by era with its normalized value."""
    counts_df = _count_raw_values_by_era(
        spark, data_dir, out_dir, "contributor_address_zip_code", "contributor_zipcode"
    )
    return with_columns(counts_df, cell=clean_cell("raw_text")).selectExpr(
        "era",
        "raw_text",
        f"IF(era = 'live', {live_zip('cell')}, {archive_zip('cell')}) AS zip_code",
        "row_count",
    )
