"""Maintain the legislators table from saved membership pages.

Pages with the same ``crawled_at`` form one crawl. If any member violates the table's constraints,
the entire crawl is rejected, since that usually means the site has changed.
"""

import re

from pyspark.sql import DataFrame, SparkSession

from rotunda.catalog import job
from rotunda.expressions import with_columns, literal, named, struct_of
from rotunda.functions import cards as card_rules
from rotunda.functions.dates import election_year
from rotunda.functions.text import capture_or_null
from rotunda.operators.constraints import row_violations
from rotunda.operators.dedup import keep_first, keep_last, summarize_with_last
from rotunda.operators.joins import lookup
from rotunda.operators.ordering import number_rows
from rotunda.operators.upsert import upsert_with_ids
from rotunda.schemas import LEGISLATORS
from rotunda.session import materialize
from rotunda.settings import Settings
from rotunda.sources.roster_pages import decode_roster_pages
from rotunda.sources.store import Store, open_job_store
from rotunda.sources.tables import read_table

CARD_KEY = ("page_id", "card_number")
CARD_ORDER = ("crawled_at", "chamber", *CARD_KEY)
SEAT_COLUMNS = ("chamber", "district_number", "seat_designation", "party_affiliation")
MEMBER_FIELDS = (*SEAT_COLUMNS, "total_terms", "occupation", "headshot_url", "bio_text")


def _build_email_pattern(domain: str) -> str:
    """Build a regex for member email addresses. Anchoring at a word's start keeps matching linear."""
    return rf"(?U)(?<![\w.-])([\w.-]++@(?:house|senate)\.{re.escape(domain)})"


def extract_member_cards(
    pages: DataFrame, settings: Settings = Settings()
) -> DataFrame:
    """Return one row per member card with its fields and constraint ``violations``.

    Each page is parsed once. The windows that attach biography tables, deduplicate names and number
    the cards share one shuffle by page; no window partition is larger than a single page.
    """
    email_expr = f"lower(coalesce(mail_text, {capture_or_null('table_text', _build_email_pattern(settings.mail_domain))}))"
    with_email = with_columns(decode_roster_pages(pages), email=email_expr)
    page_elements = with_email.filter(
        "full_name != '' OR email IS NOT NULL"
    ).repartition("page_id")
    last_table_expr = "max_by(table_text, IF(table_text IS NULL, NULL, position)) OVER (PARTITION BY page_id, email)"
    candidates = with_columns(page_elements, table_text=last_table_expr).filter(
        "full_name != ''"
    )
    cards = keep_first(candidates, ["page_id", "full_name"], ["position"]).filter(
        "card_lines IS NOT NULL"
    )
    parsed_cards = with_columns(
        cards,
        card_number="row_number() OVER (PARTITION BY page_id ORDER BY position)",
        party_affiliation="IF(contains(party_text, '(R)'), 'Republican', 'Democrat')",
        district_number=card_rules.district_number("card_lines"),
        total_terms=card_rules.total_terms("card_lines"),
        seat_designation=card_rules.seat("card_lines"),
        occupation=card_rules.occupation("card_lines"),
        bio_text=card_rules.extract_biography("table_text", "email"),
        headshot_url=f"concat({literal(settings.portrait_origin)}, portrait_path)",
    )
    violations = row_violations(["district_number"], LEGISLATORS.max_length)
    return parsed_cards.selectExpr(
        *CARD_KEY,
        "crawled_at",
        "full_name",
        *MEMBER_FIELDS,
        "email",
        "card_lines",
        f"{violations} AS violations",
    )


def explode_card_violations(cards: DataFrame) -> DataFrame:
    """Return one row per card and column that violates a constraint of the legislators table."""
    return (
        cards.selectExpr("*", "inline_outer(violations)")
        .filter("violation IS NOT NULL")
        .selectExpr(
            *CARD_KEY,
            "column_name",
            "crawled_at",
            "full_name",
            "violation",
            "actual_length",
        )
    )


def _exclude_rejected_crawls(df: DataFrame, cards: DataFrame) -> DataFrame:
    rejected_crawls = (
        cards.filter("size(violations) > 0").selectExpr("crawled_at").distinct()
    )
    return lookup(df, rejected_crawls, ["crawled_at"], "anti")


def count_members(pages: DataFrame, cards: DataFrame) -> DataFrame:
    """Count pages and members per crawl and chamber, with crawl totals under a null chamber."""
    page_cards = pages.selectExpr("page_id", "crawled_at", "chamber").join(
        cards.selectExpr(*CARD_KEY, "full_name", "party_affiliation"), "page_id", "left"
    )
    return (
        with_columns(page_cards, chamber="explode(array(chamber, NULL))")
        .groupBy("crawled_at", "chamber")
        .agg(
            *named(
                pages="count_if(coalesce(card_number, 1) = 1)",
                empty_pages="count_if(card_number IS NULL)",
                members="count(card_number)",
                republicans="count_if(party_affiliation = 'Republican')",
                democrats="count_if(party_affiliation = 'Democrat')",
                distinct_names="count(DISTINCT full_name)",
            )
        )
    )


def apply_crawls(legislators: DataFrame, cards: DataFrame) -> DataFrame:
    """Upsert all accepted crawls into the legislators table. Reads ``cards`` twice.

    Applying crawls sequentially would take each name's values from its last card and assign ids in
    order of first appearance, so a single merge can handle any number of crawls.
    """
    accepted = _exclude_rejected_crawls(cards, cards).selectExpr(
        "full_name", "crawled_at", *CARD_KEY, *MEMBER_FIELDS
    )
    members = summarize_with_last(
        accepted, ["full_name"], CARD_ORDER, first_card=f"min({struct_of(CARD_ORDER)})"
    )
    updates = with_columns(
        members,
        next_election_year=election_year("year(crawled_at)"),
        created_at="first_card.crawled_at",
        updated_at="crawled_at",
    )
    return upsert_with_ids(
        legislators,
        materialize(updates),
        "full_name",
        "first_card",
        insert_only=["created_at"],
    )


def load_roster(
    store: Store,
    pages: DataFrame,
    initial_legislators: DataFrame,
    settings: Settings = Settings(),
) -> None:
    """Merge the pages into the store's ``legislators``, seeded from ``initial_legislators`` on the first run.

    The ``violations`` of rejected crawls and the ``member_counts`` are published in the same commit.
    """
    cards = materialize(
        extract_member_cards(pages, settings).drop("card_lines", "email")
    )
    existing_legislators = (
        store.read("legislators") if "legislators" in store else initial_legislators
    )
    with store.commit() as draft:
        draft.replace_all(
            legislators=apply_crawls(existing_legislators, cards),
            violations=explode_card_violations(cards),
            member_counts=count_members(pages, cards),
        )


def build_seat_history(pages: DataFrame, cards: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per name and run of consecutive accepted crawls with the same seat.

    Each name's window partition has one row per crawl, even if the name is listed more than once.
    """
    crawl_times = _exclude_rejected_crawls(
        pages.selectExpr("crawled_at").distinct(), cards
    )
    numbered = number_rows(crawl_times, ["crawled_at"], "crawl")
    crawls = numbered.join(
        numbered.selectExpr("crawl - 1 AS crawl", "crawled_at AS next_crawl"),
        "crawl",
        "left",
    )
    snapshots = lookup(
        keep_last(cards, ["full_name", "crawled_at"], CARD_ORDER),
        crawls,
        ["crawled_at"],
        "inner",
    )
    member_window = "OVER (PARTITION BY full_name ORDER BY crawled_at)"
    with_start_reason = with_columns(
        snapshots,
        start_reason=f"""CASE
        WHEN row_number() {member_window} = 1 THEN 'joined'
        WHEN lag(next_crawl) {member_window} != crawled_at THEN 'returned'
        WHEN lag({struct_of(SEAT_COLUMNS)}) {member_window} != {struct_of(SEAT_COLUMNS)} THEN 'changed' END""",
    )
    return (
        with_columns(
            with_start_reason, version=f"int(count(start_reason) {member_window})"
        )
        .groupBy("full_name", "version", *SEAT_COLUMNS)
        .agg(
            *named(
                valid_from="min(crawled_at)",
                valid_to="max_by(next_crawl, crawled_at)",
                start_reason="max(start_reason)",
            )
        )
    )


def _read_cards(spark: SparkSession, data_dir: str, settings: Settings) -> DataFrame:
    return extract_member_cards(read_table(spark, data_dir, "roster_pages"), settings)


@job
def roster_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Upsert all crawls into the legislators table by name; ids are stable and rows are never deleted."""
    store = open_job_store(spark, out_dir, "roster_upsert")
    pages = read_table(spark, data_dir, "roster_pages")
    initial_legislators = read_table(spark, data_dir, "legislators")
    load_roster(store, pages, initial_legislators, settings)
    return store.read("legislators")


@job
def roster_member_cards(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Extract the member cards from each page, with name, party and text lines."""
    return _read_cards(spark, data_dir, settings).selectExpr(
        *CARD_KEY,
        "crawled_at",
        "chamber",
        "full_name",
        "party_affiliation",
        "card_lines",
    )


@job
def roster_card_fields(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Parse district, terms, seat and occupation from each card."""
    return _read_cards(spark, data_dir, settings).selectExpr(
        *CARD_KEY,
        "full_name",
        "district_number",
        "total_terms",
        "seat_designation",
        "occupation",
    )


@job
def roster_bios_and_headshots(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Match each card to its biography and headshot elsewhere on the same page."""
    return _read_cards(spark, data_dir, settings).selectExpr(
        *CARD_KEY, "full_name", "email", "bio_text", "headshot_url"
    )


@job
def roster_constraint_check(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """List the cards that cause their crawl to be rejected, with the constraints they violate."""
    return explode_card_violations(_read_cards(spark, data_dir, settings))


@job
def roster_chamber_counts(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Count pages and members per crawl and chamber; a sudden drop means the site has changed."""
    pages = read_table(spark, data_dir, "roster_pages")
    return count_members(pages, extract_member_cards(pages, settings))


@job
def roster_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Publish each member's seat and party history, which the upsert does not retain."""
    pages = read_table(spark, data_dir, "roster_pages")
    cards = materialize(
        extract_member_cards(pages, settings).select(
            *CARD_KEY, "crawled_at", "full_name", *SEAT_COLUMNS, "violations"
        )
    )
    return open_job_store(spark, out_dir, "roster_history").publish(
        "history", build_seat_history(pages, cards)
    )
