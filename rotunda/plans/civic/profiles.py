"""One searchable row per legislator: identity, research, funding, votes and district."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from rotunda.catalog import job
from rotunda.expressions import with_columns, named
from rotunda.functions.numbers import money_sum
from rotunda.operators.constraints import require_empty
from rotunda.operators.dedup import top_per_group
from rotunda.operators.shaping import union_by_name, zero_if_null
from rotunda.plans.civic.districts import (
    compute_tenure_changes,
    compare_legislators_to_districts,
)
from rotunda.plans.civic.votes import read_counted_votes, summarize_voting
from rotunda.plans.funding.legislators import (
    DONOR_ORDER,
    TOP_DONORS,
    aggregate_by_origin,
)
from rotunda.plans.funding.links import read_legislator_donations
from rotunda.plans.people.research import read_research
from rotunda.session import run_concurrently, materialize
from rotunda.sources.store import open_job_store
from rotunda.sources.tables import read_table

IDENTITY_COLUMNS = (
    "full_name",
    "chamber",
    "district_number",
    "party_affiliation",
    "total_terms",
    "occupation",
)
PROFILE_COLUMNS = (
    "legislator_id",
    *IDENTITY_COLUMNS,
    "birth_year",
    "birthplace",
    "net_amount",
    "pac_amount",
    "donors",
    "out_of_state_share",
    "top_donors",
    "votes",
    "party_line_rate",
    "age_gap",
    "income_change",
)


def _join_on_legislator(base_df: DataFrame, *other_dfs: DataFrame) -> DataFrame:
    """Left-join DataFrames that each have at most one row per ``legislator_id``."""
    return reduce(
        lambda acc, df: acc.join(df, "legislator_id", "left"), other_dfs, base_df
    )


def build_funding_section(
    donations: DataFrame, legislators: DataFrame, zip_districts: DataFrame
) -> DataFrame:
    """Return each legislator's donation totals, out-of-state share and top donors."""
    base_df = materialize(
        donations.selectExpr(
            "legislator_id",
            "donor_key",
            "donor_type",
            "donor_state",
            "donor_zip",
            "amount",
        )
    )
    donor_totals = base_df.groupBy("legislator_id", "donor_key").agg(
        *named(
            net_amount=money_sum("amount"),
            pac_amount=money_sum("amount", "donor_type = 'PAC'"),
        )
    )
    totals = donor_totals.groupBy("legislator_id").agg(
        *named(
            net_amount=money_sum("net_amount"),
            pac_amount=money_sum("pac_amount"),
            donors="count(donor_key)",
        )
    )
    net_positive_donors = donor_totals.filter(
        "donor_key IS NOT NULL AND net_amount > 0"
    )
    top_donors = (
        top_per_group(
            net_positive_donors, ["legislator_id"], DONOR_ORDER, TOP_DONORS, "place"
        )
        .groupBy("legislator_id")
        .agg(
            *named(
                top_donors="sort_array(collect_list(struct(place, donor_key))).donor_key"
            )
        )
    )
    origins = aggregate_by_origin(base_df, legislators, zip_districts).selectExpr(
        "legislator_id", "out_of_state_share"
    )
    funding_df = zero_if_null(
        _join_on_legislator(origins, totals, top_donors),
        "net_amount",
        "pac_amount",
        "donors",
    )
    return with_columns(funding_df, top_donors="coalesce(top_donors, array())")


def build_record_section(
    legislators: DataFrame, research: DataFrame, votes: DataFrame, metrics: DataFrame
) -> DataFrame:
    """Return each legislator's identity, research, voting record and district context."""
    birth_details = materialize(
        research.selectExpr("legislator_id", "birth_year", "birthplace")
    )
    income_changes = compute_tenure_changes(metrics, legislators).filter(
        "metric = 'median_household_income'"
    )
    return _join_on_legislator(
        legislators.selectExpr("id AS legislator_id", *IDENTITY_COLUMNS),
        birth_details,
        summarize_voting(votes, legislators).selectExpr(
            "legislator_id", "votes", "party_line_rate"
        ),
        compare_legislators_to_districts(
            metrics, legislators, birth_details
        ).selectExpr("legislator_id", "age_gap"),
        income_changes.selectExpr("legislator_id", "difference AS income_change"),
    )


def require_one_profile_per_legislator(
    profiles: DataFrame, legislators: DataFrame
) -> None:
    """Raise unless every legislator has exactly one profile and there are no orphaned profiles."""
    count_deltas = union_by_name(
        [
            profiles.selectExpr("legislator_id", "1 AS extra"),
            legislators.selectExpr("id AS legislator_id", "-1 AS extra"),
        ]
    )
    mismatches = (
        count_deltas.groupBy("legislator_id")
        .agg(*named(extra_profiles="sum(extra)"))
        .filter("extra_profiles != 0")
    )
    require_empty(mismatches, "Each legislator must have exactly one profile")


@job
def legislator_profiles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish one profile per legislator that joins identity, research, funding, votes and district."""
    legislators, metrics, zip_districts = (
        read_table(spark, data_dir, name)
        for name in ("legislators", "district_metrics", "zip_districts")
    )
    sections = run_concurrently(
        spark,
        [
            lambda: materialize(
                build_record_section(
                    legislators,
                    read_research(spark, data_dir),
                    read_counted_votes(spark, data_dir),
                    metrics,
                )
            ),
            lambda: build_funding_section(
                read_legislator_donations(spark, data_dir, out_dir),
                legislators,
                zip_districts,
            ),
        ],
    )
    with open_job_store(spark, out_dir, "legislator_profiles").commit() as draft:
        profiles = draft.replace(
            "profiles", _join_on_legislator(*sections).selectExpr(*PROFILE_COLUMNS)
        )
        require_one_profile_per_legislator(profiles, legislators)
    return profiles
