"""Build the filer directory, one row per candidate or committee, from the denormalized legacy and live tables."""

from pyspark.sql import DataFrame, SparkSession

from rotunda.catalog import job
from rotunda.expressions import named
from rotunda.functions.names import name_key
from rotunda.functions.text import trim_to_null
from rotunda.operators.joins import lookup
from rotunda.operators.shaping import union_by_name
from rotunda.plans.loads.legacy import read_donations
from rotunda.plans.loads.live_updates import read_current_transactions
from rotunda.session import stage
from rotunda.sources.store import open_job_store
from rotunda.sources.tables import read_table

# Map each directory text column to its source column in the legacy and live tables.
LEGACY_TEXT_COLUMNS = {
    "filer_name": "to_display_name",
    "filer_type": "to_entity_type",
    **{
        name: f"to_{name}"
        for name in (
            "office_name",
            "district_name",
            "party_code",
            "treasurer_name",
            "status",
        )
    },
}
LIVE_TEXT_COLUMNS = {
    "filer_name": "filing_entity_name",
    "filer_type": "registration_type",
    "campaign_name": "campaign_name",
}
TEXT_COLUMNS = tuple(LIVE_TEXT_COLUMNS | LEGACY_TEXT_COLUMNS)


def _extract_filer_records(
    df: DataFrame,
    era: str,
    id_column: str,
    date_expr: str,
    column_mapping: dict[str, str],
) -> DataFrame:
    trim_exprs = {name: trim_to_null(column) for name, column in column_mapping.items()}
    return df.filter(f"{id_column} IS NOT NULL").select(
        named(era=f"'{era}'", filer_id=id_column, day=date_expr, **trim_exprs)
    )


def list_filers(
    donations: DataFrame, transactions: DataFrame, legislators: DataFrame
) -> DataFrame:
    """Return each filer id with its latest non-null text values, all its ``name_keys`` and its active date range.

    ``legislator_id`` is set only when exactly one legislator matches any of those name keys.
    """
    filer_records = union_by_name(
        [
            _extract_filer_records(
                donations, "legacy", "to_pk_id", "date(date)", LEGACY_TEXT_COLUMNS
            ),
            _extract_filer_records(
                transactions,
                "live",
                "filing_entity_id",
                "transaction_date",
                LIVE_TEXT_COLUMNS,
            ),
        ]
    )
    activity_exprs = {
        "legacy_rows": "count_if(era = 'legacy')",
        "live_rows": "count_if(era = 'live')",
        "first_date": "min(day)",
        "last_date": "max(day)",
    }
    filers = stage(
        filer_records.groupBy("filer_id").agg(
            *named(
                **{
                    name: f"min(IF({name} IS NULL, NULL, struct(-unix_date(day), {name}))).{name}"
                    for name in TEXT_COLUMNS
                },
                name_keys=f"sort_array(collect_set({name_key('filer_name')}))",
                **activity_exprs,
            )
        )
    )
    legislators_by_name = legislators.groupBy(*named(key=name_key("full_name"))).agg(
        *named(lowest="min(id)", highest="max(id)")
    )
    matches = lookup(
        filers.selectExpr("filer_id", "explode(name_keys) AS key"),
        legislators_by_name,
        ["key"],
        "inner",
    )
    links = matches.groupBy("filer_id").agg(
        *named(legislator_id="IF(min(lowest) = max(highest), min(lowest), NULL)")
    )
    return filers.join(links, "filer_id", "left").select(
        "filer_id", *TEXT_COLUMNS, "name_keys", "legislator_id", *activity_exprs
    )


@job
def filer_directory(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish one row per candidate or committee, matched to a legislator on any current or former name."""
    filers = list_filers(
        read_donations(
            spark,
            data_dir,
            out_dir,
            ("to_pk_id", "date", *LEGACY_TEXT_COLUMNS.values()),
        ),
        read_current_transactions(spark, data_dir, out_dir),
        read_table(spark, data_dir, "legislators"),
    )
    return open_job_store(spark, out_dir, "filer_directory").publish("filers", filers)
