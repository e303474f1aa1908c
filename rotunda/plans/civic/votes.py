"""Notable vote reports: roll call tallies, party-line voting, and votes joined with campaign funding."""

from pyspark.sql import DataFrame, SparkSession

from rotunda.catalog import job
from rotunda.expressions import with_columns, named
from rotunda.functions.dates import election_year
from rotunda.functions.numbers import money_sum
from rotunda.functions.text import trim
from rotunda.operators.dedup import keep_last
from rotunda.operators.joins import lookup
from rotunda.operators.shaping import union_by_name, zero_if_null
from rotunda.plans.funding.links import read_legislator_donations
from rotunda.sources.tables import read_table

BILL = ("bill_id", "vote_year")
IS_DECIDED = "side != 'other'"

# Minimum number of funded legislators required to report a donor's alignment in a vote category.
MIN_FUNDED_LEGISLATORS = 3


def get_counted_votes(votes: DataFrame, legislators: DataFrame) -> DataFrame:
    """Return the latest vote per legislator and bill, with party and ``side`` (yea, nay or other).

    Rows with a null bill, a null year or no matching legislator are dropped.
    """
    legislator_parties = legislators.selectExpr(
        "id AS legislator_id", "party_affiliation"
    )
    valid_votes = votes.dropna(subset=["legislator_id", *BILL]).drop("bill_name")
    latest_votes = keep_last(
        valid_votes, ["legislator_id", *BILL], ["updated_at", "id"]
    )
    normalized = with_columns(
        lookup(latest_votes, legislator_parties, ["legislator_id"], "inner"),
        vote_cast=f"lower({trim('vote_cast')})",
    )
    return with_columns(
        normalized, side="IF(vote_cast IN ('yea', 'nay'), vote_cast, 'other')"
    )


def read_counted_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read, deduplicate and normalize the votes in ``data_dir``."""
    return get_counted_votes(
        read_table(spark, data_dir, "notable_votes"),
        read_table(spark, data_dir, "legislators"),
    )


def tally_bills(votes: DataFrame) -> DataFrame:
    """Count votes per bill, overall and by party, and flag bills where the party majorities disagreed."""
    party_count_exprs = {
        f"{party.lower()}_{side}s": f"count_if(side = '{side}' AND party_affiliation = '{party}')"
        for party in ("Republican", "Democrat")
        for side in ("yea", "nay")
    }
    tallies = votes.groupBy(*BILL).agg(
        *named(
            yeas="count_if(side = 'yea')",
            nays="count_if(side = 'nay')",
            other_votes="count_if(side = 'other')",
            **party_count_exprs,
        )
    )
    return with_columns(
        tallies,
        party_split="sign(republican_yeas - republican_nays) * sign(democrat_yeas - democrat_nays) < 0",
    )


def summarize_voting(votes: DataFrame, legislators: DataFrame) -> DataFrame:
    """Compute vote counts and the party-line voting rate for each legislator.

    The party majority excludes the legislator's own vote, so a lone voter is not counted as following it.
    """
    signed_votes = with_columns(
        votes, lean="CASE side WHEN 'yea' THEN 1 WHEN 'nay' THEN -1 END"
    )
    bill_party_keys = (*BILL, "party_affiliation")
    margins = signed_votes.groupBy(*bill_party_keys).agg(
        *named(margin="IF(party_affiliation IS NULL, NULL, sum(lean))")
    )
    scored_votes = with_columns(
        lookup(signed_votes, margins, bill_party_keys),
        agreement="(margin - lean) * lean",
    )
    with_all_legislators = union_by_name(
        [scored_votes, legislators.selectExpr("id AS legislator_id")]
    )
    vote_counts = with_all_legislators.groupBy("legislator_id").agg(
        *named(
            votes="count(side)",
            decided_votes="count(lean)",
            line_votes="count_if(agreement != 0)",
            with_party="count_if(agreement > 0)",
        )
    )
    return with_columns(
        vote_counts, party_line_rate="try_divide(with_party, line_votes)"
    )


def join_votes_with_funding(votes: DataFrame, donations: DataFrame) -> DataFrame:
    """Join each vote with the legislator's total funding, PAC funding and top donor for that election cycle."""
    donor_totals = donations.groupBy("legislator_id", "cycle", "donor_key").agg(
        *named(
            net=money_sum("amount"), from_pacs=money_sum("amount", "donor_type = 'PAC'")
        )
    )
    top_donor_expr = (
        "min(IF(net > 0 AND donor_key IS NOT NULL, struct(-net, donor_key, net), NULL))"
    )
    cycle_totals = donor_totals.groupBy("legislator_id", "cycle").agg(
        *named(
            cycle_amount=money_sum("net"),
            pac_amount=money_sum("from_pacs"),
            top_donor=f"{top_donor_expr}.donor_key",
            top_donor_amount=f"{top_donor_expr}.net",
        )
    )
    votes_with_cycle = votes.selectExpr(
        "legislator_id",
        *BILL,
        "vote_category",
        "side",
        f"{election_year('vote_year')} AS cycle",
    )
    return zero_if_null(
        lookup(votes_with_cycle, cycle_totals, ["legislator_id", "cycle"]),
        "cycle_amount",
        "pac_amount",
    ).drop("cycle")


def compute_donor_vote_alignment(votes: DataFrame, donations: DataFrame) -> DataFrame:
    """Compute the yea rates of funded legislators and all others, per PAC or company and vote category.

    Votes are pre-aggregated by legislator and category before the join to donors. The rate for other
    legislators is derived by subtracting the funded counts from the category totals.
    """
    org_donations = donations.filter(
        "donor_key IS NOT NULL AND donor_type IN ('PAC', 'Company')"
    )
    funded_pairs = (
        org_donations.groupBy("donor_key", "legislator_id")
        .agg(*named(net="sum(amount)"))
        .filter("net > 0")
    )
    legislator_counts = (
        votes.filter(f"{IS_DECIDED} AND vote_category IS NOT NULL")
        .groupBy("legislator_id", "vote_category")
        .agg(*named(votes="count(*)", yeas="count_if(side = 'yea')"))
    )
    category_counts = legislator_counts.groupBy("vote_category").agg(
        *named(all_votes="sum(votes)", all_yeas="sum(yeas)")
    )
    funded_counts = (
        lookup(funded_pairs, legislator_counts, ["legislator_id"], "inner")
        .groupBy("donor_key", "vote_category")
        .agg(
            *named(
                funded_legislators="count(*)",
                funded_votes="sum(votes)",
                funded_yeas="sum(yeas)",
            )
        )
    )
    return lookup(
        funded_counts.filter(f"funded_legislators >= {MIN_FUNDED_LEGISLATORS}"),
        category_counts,
        ["vote_category"],
    ).selectExpr(
        "donor_key",
        "vote_category",
        "funded_legislators",
        "funded_votes",
        "funded_yeas / funded_votes AS funded_yea_rate",
        "try_divide(all_yeas - funded_yeas, all_votes - funded_votes) AS other_yea_rate",
    )


@job
def vote_roll_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate votes and tally each bill overall and by party."""
    return tally_bills(read_counted_votes(spark, data_dir))


@job
def voting_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how often each legislator votes yea or nay, and how often they vote with their party."""
    return summarize_voting(
        read_counted_votes(spark, data_dir), read_table(spark, data_dir, "legislators")
    )


@job
def votes_with_donors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join each vote with the legislator's funding and top donor for that election cycle."""
    return join_votes_with_funding(
        read_counted_votes(spark, data_dir),
        read_legislator_donations(spark, data_dir, out_dir),
    )


@job
def donor_vote_alignment(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare yea rates by category between legislators funded by a PAC or company and all others."""
    return compute_donor_vote_alignment(
        read_counted_votes(spark, data_dir),
        read_legislator_donations(spark, data_dir, out_dir),
    )
