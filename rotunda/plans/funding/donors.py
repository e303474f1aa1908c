"""Donor reports across recipients and cycles: entity resolution, retention and donor base similarity."""

from pyspark.sql import DataFrame, SparkSession

from rotunda.catalog import job
from rotunda.expressions import with_columns, named, struct_of
from rotunda.functions.places import HOME_STATE, zip5
from rotunda.operators.graph import group_by_shared_keys
from rotunda.operators.joins import lookup
from rotunda.operators.similarity import jaccard_pairs
from rotunda.plans.civic.districts import get_zip_district_pairs
from rotunda.plans.funding.ledger import IS_POSITIVE_GIFT, read_ledger
from rotunda.plans.loads.live import read_transactions
from rotunda.schemas import SHEET_ROW
from rotunda.session import materialize
from rotunda.sources.tables import read_table

MIN_DONOR_BASE_SIZE = 5
SIMILARITY_THRESHOLD = 0.5

_VARIANT_KEYS = ("last_name", "first_name", "address", "zip")


def _filter_named_gifts(ledger: DataFrame) -> DataFrame:
    return ledger.filter(
        f"{IS_POSITIVE_GIFT} AND recipient_key IS NOT NULL AND donor_key IS NOT NULL"
    )


def compute_donor_retention(ledger: DataFrame) -> DataFrame:
    """Count new, retained, regained and lapsed donors per recipient and cycle.

    In both windows, each partition has at most one row per cycle.
    """
    donor_cycles = (
        _filter_named_gifts(ledger)
        .selectExpr("recipient_key", "donor_key", "cycle")
        .distinct()
    )
    cycle_gaps = with_columns(
        donor_cycles,
        pause="cycle - lag(cycle) OVER (PARTITION BY recipient_key, donor_key ORDER BY cycle)",
    )
    cycle_counts = cycle_gaps.groupBy("recipient_key", "cycle").agg(
        *named(
            donors="count(*)",
            new_donors="count_if(pause IS NULL)",
            retained_donors="count_if(pause = 2)",
            regained_donors="count_if(pause > 2)",
        )
    )
    previous_donors_expr = "sum(donors) OVER (PARTITION BY recipient_key ORDER BY cycle RANGE BETWEEN 2 PRECEDING AND 2 PRECEDING)"
    return with_columns(
        cycle_counts,
        lapsed_donors=f"coalesce({previous_donors_expr}, 0) - retained_donors",
    )


def allocate_to_districts(ledger: DataFrame, zip_districts: DataFrame) -> DataFrame:
    """Aggregate in-state gifts by district and cycle, splitting each ZIP code evenly across its districts.

    Gifts with a null or unmatched ZIP code are assigned to a null district to preserve totals.
    """
    gifts = ledger.filter(f"{IS_POSITIVE_GIFT} AND donor_state = '{HOME_STATE}'")
    zip_totals = gifts.groupBy(*named(zip5="donor_zip"), "cycle").agg(
        *named(gifts="count(*)", amount="double(sum(amount))")
    )
    crosswalk = get_zip_district_pairs(zip_districts)
    district_counts = crosswalk.groupBy("zip5").agg(*named(districts="count(*)"))
    with_districts = lookup(
        zip_totals, lookup(crosswalk, district_counts, ["zip5"]), ["zip5"]
    )
    return with_districts.groupBy("district_number", "cycle").agg(
        *named(
            allocated_gifts="sum(gifts / coalesce(districts, 1))",
            allocated_amount="sum(amount / coalesce(districts, 1))",
        )
    )


def cluster_individuals(transactions: DataFrame) -> DataFrame:
    """Assign each row with a first and last name to a donor cluster, identified by its first source row.

    Variants with the same last name match if they share first name and ZIP code, or first initial and
    address. Matching is transitive: each connected component is one donor.
    """
    normalized = transactions.selectExpr(
        *SHEET_ROW,
        "lower(contributor_last_name) AS last_name",
        "lower(contributor_first_name) AS first_name",
        "lower(contributor_address_line1) AS address",
        f"{zip5('contributor_address_zip_code')} AS zip",
    )
    named_rows = materialize(
        normalized.filter("last_name IS NOT NULL AND first_name IS NOT NULL")
    )
    variant_stats = named_rows.groupBy(*_VARIANT_KEYS).agg(
        *named(first_row=f"min({struct_of(SHEET_ROW)})", row_count="count(*)")
    )
    variants = materialize(
        with_columns(variant_stats, node="monotonically_increasing_id()")
    )
    match_keys = variants.selectExpr(
        "node",
        """explode(array(
        struct('zip' AS basis, last_name, first_name AS given, zip AS place),
        struct('address' AS basis, last_name, left(first_name, 1) AS given, address AS place))) AS key""",
    )
    clustered_variants = materialize(
        group_by_shared_keys(variants, match_keys.filter("key.place IS NOT NULL"))
    )
    donors = clustered_variants.groupBy("component").agg(
        *named(
            donor="min(first_row)",
            donor_variants="count(*)",
            donor_rows="sum(row_count)",
        )
    )
    return lookup(
        named_rows, lookup(clustered_variants, donors, ["component"]), _VARIANT_KEYS
    ).selectExpr(
        *SHEET_ROW,
        "donor.source_sheet AS donor_sheet",
        "donor.source_row_number AS donor_row_number",
        "donor_variants",
        "donor_rows",
    )


def find_similar_bases(ledger: DataFrame) -> DataFrame:
    """Return recipient pairs whose donor sets have a Jaccard similarity of at least ``SIMILARITY_THRESHOLD``."""
    recipient_donors = materialize(
        _filter_named_gifts(ledger)
        .selectExpr("recipient_key AS owner", "donor_key AS token")
        .distinct()
    )
    return jaccard_pairs(
        recipient_donors, SIMILARITY_THRESHOLD, MIN_DONOR_BASE_SIZE
    ).toDF("recipient_a", "recipient_b", "shared_donors", "similarity")


@job
def donor_retention(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute each recipient's donor retention across election cycles."""
    return compute_donor_retention(read_ledger(spark, data_dir, out_dir))


@job
def district_giving_totals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate gift totals from each district's residents, splitting ZIP codes that span multiple districts."""
    return allocate_to_districts(
        read_ledger(spark, data_dir, out_dir),
        read_table(spark, data_dir, "zip_districts"),
    )


@job
def donor_identity_clusters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Resolve each individual donor's name and address variants to a single identity."""
    return cluster_individuals(read_transactions(spark, data_dir, out_dir))


@job
def similar_donor_bases(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find pairs of campaigns with highly overlapping donor bases."""
    return find_similar_bases(read_ledger(spark, data_dir, out_dir))
