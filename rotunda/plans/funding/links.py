"""Link ledger recipients to legislators. The sources share no id, so the normalized name is the join key."""

from pyspark.sql import DataFrame, SparkSession

from rotunda.catalog import job
from rotunda.expressions import named
from rotunda.functions.names import name_key
from rotunda.functions.numbers import money_sum
from rotunda.operators.joins import lookup
from rotunda.operators.similarity import one_edit_pairs
from rotunda.plans.funding.ledger import IS_DONATION, read_ledger
from rotunda.session import materialize
from rotunda.sources.store import open_job_store
from rotunda.sources.tables import read_table


def _get_legislator_keys(legislators: DataFrame, key_column: str) -> DataFrame:
    return legislators.selectExpr(
        "id AS legislator_id", f"{name_key('full_name')} AS {key_column}"
    ).filter(f"{key_column} IS NOT NULL")


def _count_legislators_by_name(legislators: DataFrame) -> DataFrame:
    """Count legislators per name key as ``matches``; ``legislator_id`` is set only for unique matches."""
    return (
        _get_legislator_keys(legislators, "recipient_key")
        .groupBy("recipient_key")
        .agg(
            *named(
                matches="count(*)",
                legislator_id="IF(count(*) = 1, min(legislator_id), NULL)",
            )
        )
    )


def link_recipients(ledger: DataFrame, legislators: DataFrame) -> DataFrame:
    """Classify each recipient as ``linked`` to one legislator, ``ambiguous`` or ``unmatched``, with its net amount."""
    recipients = (
        ledger.filter("recipient_key IS NOT NULL")
        .groupBy("recipient_key")
        .agg(
            *named(ledger_rows="count(*)", net_amount=money_sum("amount", IS_DONATION))
        )
    )
    return recipients.join(
        _count_legislators_by_name(legislators), "recipient_key", "left"
    ).selectExpr(
        "recipient_key",
        "coalesce(matches, 0) AS matches",
        "CASE WHEN matches = 1 THEN 'linked' WHEN matches > 1 THEN 'ambiguous' ELSE 'unmatched' END AS link_status",
        "legislator_id",
        "ledger_rows",
        "net_amount",
    )


def get_legislator_donations(ledger: DataFrame, legislators: DataFrame) -> DataFrame:
    """Select the gifts and returns of linked recipients and add ``legislator_id``.

    Returns are negative, so sums are net. Names that match multiple legislators are excluded.
    """
    links = (
        _count_legislators_by_name(legislators).filter("matches = 1").drop("matches")
    )
    return lookup(ledger.filter(IS_DONATION), links, ["recipient_key"], "inner")


def read_legislator_donations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read the donations linked to the legislators in ``data_dir``."""
    return get_legislator_donations(
        read_ledger(spark, data_dir, out_dir),
        read_table(spark, data_dir, "legislators"),
    )


def suggest_near_matches(links: DataFrame, legislators: DataFrame) -> DataFrame:
    """For each unmatched recipient, find all legislators whose name key is at edit distance 1."""
    unmatched = materialize(
        links.filter("link_status = 'unmatched'").selectExpr(
            "recipient_key", "net_amount"
        )
    )
    legislator_keys = _get_legislator_keys(legislators, "legislator_key")
    near_matches = one_edit_pairs(
        unmatched, legislator_keys, "recipient_key", "legislator_key"
    )
    suggestions = materialize(
        lookup(legislator_keys, near_matches, ["legislator_key"], "inner")
    )
    recipient_totals = (
        suggestions.groupBy("recipient_key")
        .agg(*named(suggestions="count(*)"))
        .join(unmatched, "recipient_key")
    )
    return lookup(suggestions, recipient_totals, ["recipient_key"]).selectExpr(
        "recipient_key", "legislator_id", "legislator_key", "suggestions", "net_amount"
    )


@job
def recipient_legislator_link(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish recipient-to-legislator links and the unlinked names that need manual review."""
    links = link_recipients(
        read_ledger(spark, data_dir, out_dir),
        read_table(spark, data_dir, "legislators"),
    )
    with open_job_store(
        spark, out_dir, "recipient_legislator_link"
    ).commit() as transaction:
        stored_links = transaction.replace("links", links)
        transaction.replace(
            "unlinked_names", stored_links.filter("link_status != 'linked'")
        )
    return stored_links


@job
def recipient_near_matches(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Suggest legislators for unmatched recipient names that differ by a single-character typo."""
    legislators = read_table(spark, data_dir, "legislators")
    return suggest_near_matches(
        link_recipients(read_ledger(spark, data_dir, out_dir), legislators), legislators
    )
