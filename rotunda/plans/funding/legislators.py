"""Legislator funding reports by donor, donor type and geographic origin."""

from pyspark.sql import DataFrame, SparkSession

from rotunda.catalog import job
from rotunda.expressions import with_columns, named, struct_of
from rotunda.functions.numbers import money_sum, safe_ratio
from rotunda.functions.places import HOME_STATE
from rotunda.operators.constraints import flag_orphans, require_empty
from rotunda.operators.dedup import top_per_group
from rotunda.operators.joins import lookup
from rotunda.operators.shaping import union_by_name
from rotunda.plans.civic.districts import get_zip_district_pairs
from rotunda.plans.funding.links import read_legislator_donations
from rotunda.session import materialize, stage
from rotunda.sources.store import open_job_store
from rotunda.sources.tables import read_table

TOP_DONORS = 10
DONOR_ORDER = ("net_amount DESC", "donor_key")
CUBE_DIMENSIONS = ("cycle", "party_affiliation", "chamber", "donor_type")


def _latest_non_null(column: str) -> str:
    """Build an aggregate expression for the latest non-null value by ``txn_date``, taking the smallest on ties."""
    return f"min(IF({column} IS NULL, NULL, struct(-unix_date(txn_date), {column}))).{column}"


def aggregate_funding_sources(donations: DataFrame) -> DataFrame:
    """Aggregate donations by legislator, election and named donor, with the donor's latest type and in-state flag."""
    grouped = donations.filter("donor_key IS NOT NULL").groupBy(
        "legislator_id", *named(election_year="cycle", donor_name="donor_key")
    )
    return grouped.agg(
        *named(
            donor_amount=money_sum("amount"),
            donations="count(*)",
            donor_type=_latest_non_null("donor_type"),
            donor_in_state=f"{_latest_non_null('donor_state')} = '{HOME_STATE}'",
        )
    )


def aggregate_by_donor_type(donations: DataFrame) -> DataFrame:
    """Aggregate each legislator's donations by cycle and donor type, with each type's ``share`` of the cycle total."""
    type_totals = donations.groupBy(
        "legislator_id", "cycle", *named(donor_type="coalesce(donor_type, 'Unknown')")
    ).agg(
        *named(
            donations="count(*)",
            donors="count(DISTINCT donor_key)",
            net_amount=money_sum("amount"),
        )
    )
    return with_columns(
        type_totals,
        share=safe_ratio(
            "net_amount", "sum(net_amount) OVER (PARTITION BY legislator_id, cycle)"
        ),
    )


def aggregate_by_origin(
    donations: DataFrame, legislators: DataFrame, zip_districts: DataFrame
) -> DataFrame:
    """Sum each legislator's donations by origin: in district, rest of state, out of state and unknown."""
    legislator_districts = legislators.selectExpr(
        "id AS legislator_id", "district_number"
    )
    district_zips = lookup(
        get_zip_district_pairs(zip_districts),
        legislator_districts,
        ["district_number"],
        "inner",
    ).selectExpr(
        "legislator_id", "true AS in_state", "zip5 AS donor_zip", "true AS in_district"
    )
    donation_locations = donations.selectExpr(
        "legislator_id",
        f"donor_state = '{HOME_STATE}' AS in_state",
        "donor_zip",
        "amount",
    )
    zip_totals = (
        union_by_name([donation_locations, district_zips])
        .groupBy("legislator_id", "in_state", "donor_zip")
        .agg(*named(amount="sum(amount)", in_district="count(in_district) > 0"))
    )
    origin_totals = (
        union_by_name([zip_totals, legislator_districts])
        .groupBy("legislator_id")
        .agg(
            *named(
                in_district_amount=money_sum("amount", "in_district"),
                rest_of_state_amount=money_sum(
                    "amount", "in_state AND NOT in_district"
                ),
                out_of_state_amount=money_sum("amount", "NOT in_state"),
                unknown_amount=money_sum("amount", "in_state IS NULL"),
            )
        )
    )
    known_origin_total_expr = (
        "(in_district_amount + rest_of_state_amount + out_of_state_amount)"
    )
    return with_columns(
        origin_totals,
        out_of_state_share=safe_ratio("out_of_state_amount", known_origin_total_expr),
    )


def rank_donors(donations: DataFrame, top_n: int = TOP_DONORS) -> DataFrame:
    """Rank each legislator's top donors by net amount; ``share`` is relative to all their net-positive donors."""
    donor_totals = (
        donations.filter("donor_key IS NOT NULL")
        .groupBy("legislator_id", "donor_key")
        .agg(
            *named(
                net_amount=money_sum("amount"),
                donations="count(*)",
                last_date="max(txn_date)",
            )
        )
    )
    net_positive_donors = materialize(donor_totals.filter("net_amount > 0"))
    legislator_totals = net_positive_donors.groupBy("legislator_id").agg(
        *named(total="sum(net_amount)")
    )
    return (
        top_per_group(
            net_positive_donors, ["legislator_id"], DONOR_ORDER, top_n, "donor_rank"
        )
        .join(legislator_totals, "legislator_id")
        .selectExpr(
            "legislator_id",
            "donor_rank",
            "donor_key",
            "net_amount",
            "donations",
            "last_date",
            f"{safe_ratio('net_amount', 'total')} AS share",
        )
    )


def build_dashboard_cube(donations: DataFrame, legislators: DataFrame) -> DataFrame:
    """Compute totals and exact distinct counts for every subset of the dimensions; null means all values.

    Only the base (finest-grain) cells are expanded into the 16 grouping sets, never the donation rows. Each base
    cell is mapped to the ids of the cube cells it rolls up to, and each legislator or donor is counted once per
    distinct id across their base cells.
    """
    legislator_attributes = legislators.selectExpr(
        "id AS legislator_id",
        "coalesce(party_affiliation, 'Unknown') AS party_affiliation",
        "chamber",
    )
    enriched = with_columns(
        lookup(donations, legislator_attributes, ["legislator_id"]),
        donor_type="coalesce(donor_type, 'Unknown')",
    )
    entity_keys = ("legislator_id", "donor_key")
    entity_totals = stage(
        enriched.groupingSets(
            [[*CUBE_DIMENSIONS, key] for key in entity_keys],
            *CUBE_DIMENSIONS,
            *entity_keys,
        ).agg(*named(donations="count(*)", amount=money_sum("amount")))
    )
    base_cells = (
        entity_totals.filter("legislator_id IS NOT NULL")
        .groupBy(*CUBE_DIMENSIONS)
        .agg(
            *named(
                part=struct_of(CUBE_DIMENSIONS),
                donations="sum(donations)",
                amount="sum(amount)",
            )
        )
    )
    cube_totals = base_cells.cube(*CUBE_DIMENSIONS).agg(
        *named(
            parts="collect_list(part)",
            donations="sum(donations)",
            net_amount=money_sum("amount"),
        )
    )
    cube_cells = stage(with_columns(cube_totals, cell="monotonically_increasing_id()"))
    rollup_mapping = (
        cube_cells.selectExpr("inline(parts)", "cell")
        .groupBy(*CUBE_DIMENSIONS)
        .agg(*named(cells="collect_list(cell)"))
    )
    with_cell_ids = lookup(
        entity_totals.repartition(*entity_keys), rollup_mapping, CUBE_DIMENSIONS
    )
    cells_by_entity = with_cell_ids.groupBy(*entity_keys).agg(
        *named(cells="array_distinct(flatten(collect_list(cells)))")
    )
    distinct_counts = (
        cells_by_entity.selectExpr(*entity_keys, "explode_outer(cells) AS cell")
        .groupBy("cell")
        .agg(*named(legislators="count(legislator_id)", donors="count(donor_key)"))
    )
    return cube_cells.join(distinct_counts, "cell").drop("cell", "parts")


@job
def funding_sources_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish donation totals by legislator, election and donor, with donor type and in-state flag."""
    sources = aggregate_funding_sources(
        read_legislator_donations(spark, data_dir, out_dir)
    )
    with open_job_store(
        spark, out_dir, "funding_sources_build"
    ).commit() as transaction:
        stored_sources = transaction.replace("funding_sources", sources)
        funded_ids = stored_sources.selectExpr("legislator_id").distinct()
        legislators = read_table(spark, data_dir, "legislators")
        flagged_ids = flag_orphans(funded_ids, "legislator_id", legislators, "orphan")
        require_empty(
            flagged_ids.filter("orphan"), "Funding sources must belong to a legislator"
        )
    return stored_sources


@job
def funding_by_donor_type(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Break down each legislator's funding per cycle into individuals, companies, PACs, parties and self-funding."""
    return aggregate_by_donor_type(read_legislator_donations(spark, data_dir, out_dir))


@job
def funding_by_origin(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split each legislator's funding into in-district, rest-of-state and out-of-state amounts."""
    return aggregate_by_origin(
        read_legislator_donations(spark, data_dir, out_dir),
        read_table(spark, data_dir, "legislators"),
        read_table(spark, data_dir, "zip_districts"),
    )


@job
def top_donors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rank each legislator's ten largest donors across all eras."""
    return rank_donors(read_legislator_donations(spark, data_dir, out_dir))


@job
def funding_dashboard_cube(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish funding totals for every combination of the cycle, party, chamber and donor type filters."""
    cube = build_dashboard_cube(
        read_legislator_donations(spark, data_dir, out_dir),
        read_table(spark, data_dir, "legislators"),
    )
    return open_job_store(spark, out_dir, "funding_dashboard_cube").publish(
        "cube", cube
    )
