"""Schemas for the raw input tables and the declared warehouse tables."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

# The 28 columns of a transaction row, in sheet order.
LIVE_CELLS = (
    "filing_entity_id",
    "filing_entity_name",
    "campaign_name",
    "registration_type",
    "transaction_id",
    "transaction_type",
    "transaction_sub_type",
    "contributor_type",
    "contributor_last_name",
    "contributor_first_name",
    "contributor_company_name",
    "contributor_address_line1",
    "contributor_address_line2",
    "contributor_address_city",
    "contributor_address_state",
    "contributor_address_zip_code",
    "transaction_date",
    "transaction_amount",
    "loan_interest_amount",
    "total_loan_amount",
    "election_type",
    "election_year",
    "transaction_description",
    "amended",
    "timed_report_name",
    "timed_report_date",
    "report_name",
    "report_filed_date",
)
LIVE_FIRST_HEADER = "Filing Entity ID"

# The 23 columns of an archived contribution. Workbook headers use the same names in CamelCase.
ARCHIVE_CELLS = (
    "cand_last",
    "cand_suf",
    "cand_first",
    "cand_mid",
    "party",
    "office",
    "district",
    "contr_date",
    "contr_amount",
    "contr_type",
    "contr_cp",
    "contr_last",
    "contr_suf",
    "contr_first",
    "contr_mid",
    "contr_mailing_address1",
    "contr_mailing_address2",
    "contributor_city",
    "contributor_state",
    "contributor_zipcode",
    "contributor_country",
    "election",
    "election_year",
)
ARCHIVE_HEADERS = {
    column: column.title().replace("_", "") for column in ARCHIVE_CELLS
} | {"contr_cp": "ContrCP"}

# The 42 stored fields of a legacy donation record.
LEGACY_FIELDS = (
    "id",
    "date",
    "amount",
    "donate_type",
    "donate_count",
    "elec_year",
    "elec_stage",
    "from_pk_id",
    "from_display_name",
    "from_entity_type",
    "from_address",
    "from_city",
    "from_state",
    "from_zip",
    "from_is_dupe",
    "to_pk_id",
    "to_display_name",
    "to_entity_type",
    "to_address",
    "to_city",
    "to_state",
    "to_zip",
    "to_office_id",
    "to_office_name",
    "to_district_name",
    "to_party_code",
    "to_treasurer_id",
    "to_treasurer_name",
    "to_reg_district",
    "to_status",
    "report_id",
    "report_code",
    "report_name",
    "report_status",
    "report_submit_date",
    "report_due_date",
    "report2_id",
    "report2_code",
    "report2_name",
    "report2_status",
    "report2_submit_date",
    "report2_due_date",
)

# Annual district quality-of-life metrics and their data types.
QUALITY_OF_LIFE_FIGURES = {
    "per_pupil_education_spending": "decimal(10,2)",
    "uninsured_rate": "decimal(5,2)",
    "unemployment_rate": "decimal(5,2)",
    "homeownership_rate": "decimal(5,2)",
    "median_household_income": "decimal(12,2)",
    "poverty_rate": "decimal(5,2)",
    "total_employment": "int",
    "average_weekly_wage": "decimal(10,2)",
}

SHEET_ROW = ("source_sheet", "source_row_number")
PULL_PAGE = ("pull_id", "page_number")


def _string_columns(names: Iterable[str]) -> dict[str, str]:
    return dict.fromkeys(names, "string")


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to data types into a DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


@dataclass(frozen=True)
class TableSchema:
    """Column types and the constraints that stored rows must satisfy.

    ``parents`` maps each foreign key column to the table whose ``id`` it references when non-null. ``claimed``
    lists secondary unique columns: among otherwise valid duplicates, only the lowest ``id`` may be stored.
    """

    columns: Mapping[str, str]
    unique: tuple[str, ...] = ("id",)
    required: tuple[str, ...] = ("id",)
    max_length: Mapping[str, int] = field(default_factory=dict)
    parents: Mapping[str, str] = field(default_factory=dict)
    claimed: tuple[str, ...] = ()


LEGISLATORS = TableSchema(
    columns={
        "id": "bigint",
        "full_name": "string",
        "chamber": "string",
        "district_number": "bigint",
        "party_affiliation": "string",
        "total_terms": "int",
        "next_election_year": "int",
        "created_at": "timestamp_ntz",
        "updated_at": "timestamp_ntz",
        **_string_columns(
            ["headshot_url", "occupation", "seat_designation", "bio_text"]
        ),
    },
    required=("id", "full_name", "chamber", "district_number"),
    max_length={
        "full_name": 255,
        "chamber": 10,
        "party_affiliation": 50,
        "headshot_url": 500,
        "occupation": 255,
        "seat_designation": 5,
    },
    claimed=("full_name",),
)

_LEGISLATOR_FOREIGN_KEY = {"legislator_id": "legislators"}

DEMOGRAPHIC_MIRROR = TableSchema(
    columns={
        "id": "bigint",
        "legislator_id": "bigint",
        "district_median_age": "decimal(5,2)",
        "legislator_number_properties": "int",
        "legislator_total_assessed_property_value": "decimal(15,2)",
        "number_llcs": "int",
        "combined_llc_property_value": "decimal(15,2)",
        "district_homeownership_rate": "decimal(5,2)",
        "district_median_home_value": "decimal(15,2)",
        "district_racial_demographics": "variant",
        "district_party_registration": "variant",
        "data_year": "int",
        "updated_at": "timestamp_ntz",
    },
    parents=_LEGISLATOR_FOREIGN_KEY,
)

FUNDING_SOURCES = TableSchema(
    columns={
        "id": "bigint",
        "legislator_id": "bigint",
        "donor_name": "string",
        "donor_amount": "decimal(12,2)",
        "donor_in_state": "boolean",
        "donor_type": "string",
        "donation_industry": "string",
        "is_independent_expenditure": "boolean",
        "ie_support_or_oppose": "string",
        "election_year": "int",
        "updated_at": "timestamp_ntz",
    },
    max_length={
        "donor_name": 255,
        "donor_type": 50,
        "donation_industry": 100,
        "ie_support_or_oppose": 10,
    },
    parents=_LEGISLATOR_FOREIGN_KEY,
)

NOTABLE_VOTES = TableSchema(
    columns={
        "id": "bigint",
        "legislator_id": "bigint",
        **_string_columns(["bill_id", "bill_name", "vote_cast"]),
        "vote_year": "int",
        "vote_category": "string",
        "updated_at": "timestamp_ntz",
    },
    max_length={"bill_id": 50, "bill_name": 255, "vote_cast": 20, "vote_category": 100},
    parents=_LEGISLATOR_FOREIGN_KEY,
)

DISTRICT_QUALITY_OF_LIFE = TableSchema(
    columns={
        "id": "bigint",
        "legislator_id": "bigint",
        "metric_year": "int",
        **QUALITY_OF_LIFE_FIGURES,
        "updated_at": "timestamp_ntz",
    },
    parents=_LEGISLATOR_FOREIGN_KEY,
)

ZIP_DISTRICT_CROSSWALK = TableSchema(
    columns={
        "id": "bigint",
        "zip_code": "string",
        "district_number": "bigint",
        **_string_columns(["school_district_id", "school_district_name"]),
        "updated_at": "timestamp_ntz",
    },
    required=("id", "zip_code", "district_number"),
    max_length={"zip_code": 10, "school_district_id": 20, "school_district_name": 255},
)

MANUAL_RESEARCH = TableSchema(
    columns={
        "legislator_id": "bigint",
        "birth_year": "int",
        **_string_columns(
            ["birth_year_source", "birthplace", "birthplace_source", "gender"]
        ),
        "faith_referenced_in_platform": "boolean",
        **_string_columns(["denomination", "religion_source", "wikipedia_url"]),
        "created_at": "timestamp_ntz",
        "updated_at": "timestamp_ntz",
    },
    unique=("legislator_id",),
    required=("legislator_id",),
    max_length={"gender": 20},
    parents=_LEGISLATOR_FOREIGN_KEY,
)

DECLARED_TABLES = {
    "legislators": LEGISLATORS,
    "demographic_mirror": DEMOGRAPHIC_MIRROR,
    "funding_sources": FUNDING_SOURCES,
    "notable_votes": NOTABLE_VOTES,
    "district_quality_of_life": DISTRICT_QUALITY_OF_LIFE,
    "zip_district_crosswalk": ZIP_DISTRICT_CROSSWALK,
    "legislator_manual_research": MANUAL_RESEARCH,
}

_SHEET_ROW_TYPES = {"source_sheet": "string", "source_row_number": "bigint"}

RAW_TABLES = {
    "live_rows": {
        **_SHEET_ROW_TYPES,
        "landed_at": "timestamp_ntz",
        **_string_columns(LIVE_CELLS),
        "overflow": "array<string>",
    },
    "live_corrections": {
        **_SHEET_ROW_TYPES,
        "field_name": "string",
        "new_value": "string",
        "reviewed_on": "date",
    },
    "archive_rows": {**_SHEET_ROW_TYPES, **_string_columns(ARCHIVE_CELLS)},
    "legacy_responses": {
        "pull_id": "bigint",
        "page_number": "int",
        "page_limit": "int",
        "fetched_at": "timestamp_ntz",
        "body": "string",
    },
    "source_files": {
        "file_path": "string",
        "file_kind": "string",
        "landed_on": "date",
        "file_bytes": "binary",
    },
    "legislators": LEGISLATORS.columns,
    "roster_pages": {
        "page_id": "bigint",
        "crawled_at": "timestamp_ntz",
        "chamber": "string",
        "html": "string",
    },
    "search_hits": {
        "legislator_id": "bigint",
        "hit_rank": "int",
        "href": "string",
        "snippet": "string",
    },
    "fetched_pages": {
        "fetch_id": "bigint",
        "url": "string",
        "fetched_at": "timestamp_ntz",
        "status_code": "int",
        "html": "string",
        "fetch_error": "string",
    },
    "notable_votes": NOTABLE_VOTES.columns,
    "district_metrics": {
        **DISTRICT_QUALITY_OF_LIFE.columns,
        "district_median_age": "decimal(5,2)",
        "district_median_home_value": "decimal(15,2)",
        "legislator_number_properties": "int",
        "legislator_total_assessed_property_value": "decimal(15,2)",
        "number_llcs": "int",
        "combined_llc_property_value": "decimal(15,2)",
        **_string_columns(
            ["district_racial_demographics", "district_party_registration"]
        ),
    },
    "zip_districts": ZIP_DISTRICT_CROSSWALK.columns,
}
