"""Build a site's legislator data from landed inputs, using the site's settings."""

import json
from functools import partial
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from rotunda.catalog import job
from rotunda.expressions import with_columns, named
from rotunda.functions.numbers import money_sum
from rotunda.operators.shaping import zero_if_null
from rotunda.plans.funding.landed_ledger import landed_files_to_ledger
from rotunda.plans.funding.legislators import rank_donors
from rotunda.plans.funding.links import get_legislator_donations, link_recipients
from rotunda.plans.people.biography import publish_enrichment
from rotunda.plans.people.roster import load_roster
from rotunda.session import run_concurrently
from rotunda.settings import Settings
from rotunda.sources.store import open_job_store
from rotunda.sources.tables import read_if_present


def summarize_legislators(
    roster: DataFrame,
    biographies: DataFrame,
    donations: DataFrame,
    ranked_donors: DataFrame,
) -> DataFrame:
    """Return one row per legislator with their biography page, net donations, landed-file subtotal and top donors."""
    pages = biographies.selectExpr("id AS legislator_id", "wikipedia_url", "has_page")
    donation_totals = donations.groupBy("legislator_id").agg(
        *named(
            net_amount=money_sum("amount"),
            landed_amount=money_sum("amount", "file_path IS NOT NULL"),
        )
    )
    top_donors = ranked_donors.groupBy("legislator_id").agg(
        *named(
            top_donors="sort_array(collect_list(struct(donor_rank, donor_key))).donor_key"
        )
    )
    summary = roster.selectExpr(
        "id AS legislator_id", "full_name", "headshot_url", "bio_text"
    )
    for right_df in (pages, donation_totals, top_donors):
        summary = summary.join(right_df, "legislator_id", "left")
    return with_columns(
        zero_if_null(summary, "net_amount", "landed_amount"),
        top_donors="coalesce(top_donors, array())",
    )


def _refresh_people(
    spark: SparkSession, data_dir: str, out_dir: str, settings: Settings
) -> tuple[DataFrame, DataFrame]:
    read_input = partial(read_if_present, spark, data_dir)
    roster_store, biography_store = (
        open_job_store(spark, out_dir, name)
        for name in ("roster_upsert", "biography_enrichment")
    )
    load_roster(
        roster_store, read_input("roster_pages"), read_input("legislators"), settings
    )
    legislators = roster_store.read("legislators")
    publish_enrichment(
        biography_store,
        legislators,
        read_input("search_hits"),
        read_input("fetched_pages"),
        settings.article_prefix,
    )
    return legislators, biography_store.read("biographies")


@job
def site_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Refresh the roster, biographies and top donors from all landed data, using a site's settings.

    The roster, biographies, loads and ledger are written to a warehouse keyed by a hash of the settings, so
    output from other settings is never reused. The commit facts record ``settings`` and ``warehouse``.
    """
    store = open_job_store(spark, out_dir, "site_refresh")
    warehouse_dir = f"{store.folder}/settings-{sha256(json.dumps(settings.as_plain()).encode()).hexdigest()[:16]}"
    (roster, biographies), ledger = run_concurrently(
        spark,
        [
            partial(refresh, spark, data_dir, warehouse_dir, settings)
            for refresh in (_refresh_people, landed_files_to_ledger)
        ],
    )
    donations = get_legislator_donations(ledger, roster)
    with store.commit() as txn:
        txn.replace_all(
            links=link_recipients(ledger, roster), top_donors=rank_donors(donations)
        )
        txn.facts.update(settings=settings.as_plain(), warehouse=warehouse_dir)
        return txn.replace(
            "summary",
            summarize_legislators(
                roster, biographies, donations, txn.read("top_donors")
            ),
        )
