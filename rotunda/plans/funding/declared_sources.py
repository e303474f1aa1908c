"""Load the funding sources table with its full declared schema, including ids and donor industries."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from rotunda.catalog import job
from rotunda.expressions import with_columns, timestamp_literal
from rotunda.models.industries import tag_industries
from rotunda.operators.constraints import row_violations, violation
from rotunda.operators.joins import lookup
from rotunda.operators.ordering import number_rows
from rotunda.operators.shaping import conform_to_schema
from rotunda.plans.funding.ledger import IS_DONATION, read_ledger
from rotunda.plans.funding.legislators import aggregate_funding_sources
from rotunda.plans.funding.links import get_legislator_donations
from rotunda.schemas import FUNDING_SOURCES
from rotunda.session import materialize
from rotunda.sources.store import Store, open_job_store
from rotunda.sources.tables import read_table


def load_funding_sources(
    store: Store, ledger: DataFrame, legislators: DataFrame, as_of: datetime
) -> None:
    """Publish ``funding_sources`` and a ``quarantine`` table of rows that exceed its length or precision limits.

    No source reports independent expenditures, so the two columns for them stay null.
    """
    donations = materialize(
        ledger.filter(IS_DONATION).drop(
            "era", "source_ref", "recipient", "donor", "donor_zip"
        )
    )
    industries = tag_industries(donations).selectExpr(
        "donor_key AS donor_name", "donation_industry"
    )
    funding_sources = lookup(
        aggregate_funding_sources(get_legislator_donations(donations, legislators)),
        industries,
        ["donor_name"],
    )
    overflow_condition = (
        f"try_cast(donor_amount AS {FUNDING_SOURCES.columns['donor_amount']}) IS NULL"
    )
    max_lengths = {
        name: limit
        for name, limit in FUNDING_SOURCES.max_length.items()
        if name in funding_sources.columns
    }
    violations_expr = row_violations(
        [], max_lengths, [violation("donor_amount", "too_large", overflow_condition)]
    )
    validated = materialize(with_columns(funding_sources, violations=violations_expr))
    valid_with_ids = number_rows(
        validated.filter("size(violations) = 0"),
        ["legislator_id", "election_year", "donor_name"],
        "id",
    )
    with store.commit() as txn:
        txn.replace_all(
            funding_sources=conform_to_schema(
                valid_with_ids,
                FUNDING_SOURCES.columns,
                updated_at=timestamp_literal(as_of),
            ),
            quarantine=validated.filter("size(violations) > 0"),
        )


@job
def funding_sources_declared(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the declared funding sources table with donor industries, enforcing its length constraints."""
    store = open_job_store(spark, out_dir, "funding_sources_declared")
    ledger = read_ledger(spark, data_dir, out_dir)
    legislators = read_table(spark, data_dir, "legislators")
    load_funding_sources(store, ledger, legislators, datetime.now(UTC))
    return store.read("funding_sources").drop("updated_at")
