"""District reports: metric changes over time, legislator comparisons and ZIP code lookups."""

from pyspark.sql import DataFrame, SparkSession

from rotunda.catalog import job
from rotunda.expressions import with_columns, named
from rotunda.functions.numbers import MONEY
from rotunda.functions.places import zip5
from rotunda.functions.text import trim
from rotunda.operators.dedup import keep_last
from rotunda.operators.joins import lookup
from rotunda.plans.people.research import read_research
from rotunda.schemas import QUALITY_OF_LIFE_FIGURES
from rotunda.sources.json_pages import parse_object
from rotunda.sources.store import open_job_store
from rotunda.sources.tables import read_table


def _with_valid_zip5(zip_districts: DataFrame) -> DataFrame:
    return with_columns(zip_districts, zip5=zip5(trim("zip_code"))).filter(
        "zip5 IS NOT NULL"
    )


def get_zip_district_pairs(zip_districts: DataFrame) -> DataFrame:
    """Return the distinct pairs of five-digit ZIP code (``zip5``) and ``district_number``."""
    return (
        _with_valid_zip5(zip_districts).selectExpr("zip5", "district_number").distinct()
    )


def representatives_by_zip(
    zip_districts: DataFrame, legislators: DataFrame
) -> DataFrame:
    """Map each ZIP code to every legislator who may represent it.

    When ``districts_in_zip`` is greater than 1, the ZIP code alone does not determine a voter's district.
    """
    zip_mappings = (
        _with_valid_zip5(zip_districts)
        .groupBy("zip5", "district_number")
        .agg(*named(school_districts="sort_array(collect_set(school_district_id))"))
    )
    district_counts = zip_mappings.groupBy("zip5").agg(
        *named(districts_in_zip="count(*)")
    )
    members = legislators.selectExpr(
        "id AS legislator_id",
        "district_number",
        "full_name",
        "chamber",
        "seat_designation",
    )
    return lookup(
        lookup(zip_mappings, district_counts, ["zip5"]),
        members,
        ["district_number"],
        "inner",
    ).selectExpr("zip5", *members.columns, "districts_in_zip", "school_districts")


def compute_tenure_changes(metrics: DataFrame, legislators: DataFrame) -> DataFrame:
    """Compare each metric's first and last non-null values since each legislator took office."""
    tenures = legislators.selectExpr(
        "id AS legislator_id", "next_election_year - 2L * total_terms AS since"
    )
    deduped_df = keep_last(
        metrics, ["legislator_id", "metric_year"], ["updated_at", "id"]
    )
    in_office_df = lookup(deduped_df, tenures, ["legislator_id"], "inner").filter(
        "metric_year >= since"
    )
    long_df = with_columns(
        in_office_df,
        **{name: f"CAST({name} AS {MONEY})" for name in QUALITY_OF_LIFE_FIGURES},
    ).unpivot(
        ["legislator_id", "metric_year"],
        list(QUALITY_OF_LIFE_FIGURES),
        "metric",
        "figure",
    )
    first_last_df = (
        long_df.filter("figure IS NOT NULL")
        .groupBy("legislator_id", "metric")
        .agg(
            *named(
                first_year="min(metric_year)",
                first_figure="min_by(figure, metric_year)",
                last_year="max(metric_year)",
                last_figure="max_by(figure, metric_year)",
            )
        )
    )
    return with_columns(
        first_last_df,
        difference=f"CAST(last_figure - first_figure AS {MONEY})",
        relative_change="try_divide(double(last_figure - first_figure), double(first_figure))",
    )


def compare_legislators_to_districts(
    metrics: DataFrame, legislators: DataFrame, research: DataFrame
) -> DataFrame:
    """Compare each legislator's age, property value and party with their district's latest census data."""
    census_df = metrics.dropna(subset=["metric_year", "district_median_age"])
    latest_df = keep_last(
        census_df, ["legislator_id"], ["metric_year", "updated_at", "id"]
    )
    joined_df = latest_df.join(
        legislators.selectExpr("id AS legislator_id", "party_affiliation"),
        "legislator_id",
    ).join(research.selectExpr("legislator_id", "birth_year"), "legislator_id", "left")
    personal_col = "legislator_total_assessed_property_value"
    llc_col = "combined_llc_property_value"
    enriched_df = with_columns(
        joined_df,
        property_value=f"CAST(coalesce({personal_col} + {llc_col}, {personal_col}, {llc_col}) AS {MONEY})",
    )
    # to_json keeps the quotes around strings, so only JSON numbers cast to a non-null double.
    party_percent_expr = f"to_json({parse_object('district_party_registration', 'map<string,variant>')}[party_affiliation])"
    return enriched_df.selectExpr(
        "legislator_id",
        "metric_year AS data_year",
        f"CAST(bigint(metric_year) - birth_year - district_median_age AS {MONEY}) AS age_gap",
        "property_value",
        "try_divide(double(property_value), double(district_median_home_value)) AS home_value_ratio",
        f"try_cast({party_percent_expr} AS double) AS own_party_percent",
    )


@job
def district_change_over_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how each quality-of-life figure of a district changed during its legislator's tenure."""
    return compute_tenure_changes(
        read_table(spark, data_dir, "district_metrics"),
        read_table(spark, data_dir, "legislators"),
    )


@job
def legislator_district_mirror(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each legislator with their constituents in age, property and party."""
    return compare_legislators_to_districts(
        read_table(spark, data_dir, "district_metrics"),
        read_table(spark, data_dir, "legislators"),
        read_research(spark, data_dir),
    )


@job
def zip_representative_lookup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish a lookup table that maps each ZIP code to its possible legislators."""
    lookup_df = representatives_by_zip(
        read_table(spark, data_dir, "zip_districts"),
        read_table(spark, data_dir, "legislators"),
    )
    return open_job_store(spark, out_dir, "zip_representative_lookup").publish(
        "lookup", lookup_df
    )
