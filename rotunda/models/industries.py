"""Classify companies and PACs by industry using their name tokens and donation recipients.

Seed keywords label the obvious names. Other words and recipients then become predictive features when
nearly all labelled donors that have them belong to one industry (after Yarowsky, ACL 1995). Donors
with no seed keyword or reliable feature are tagged "Other".
"""

from pyspark.sql import DataFrame, SparkSession

from rotunda.catalog import job
from rotunda.expressions import sql_literals, named
from rotunda.functions.numbers import money_sum
from rotunda.functions.text import decode
from rotunda.operators.dedup import keep_first
from rotunda.operators.joins import lookup
from rotunda.operators.shaping import union_by_name
from rotunda.plans.funding.ledger import IS_DONATION, read_ledger
from rotunda.session import materialize
from rotunda.sources.store import open_job_store

# Keywords that identify an organization's industry.
SEED_WORDS = {
    "Agriculture": "agriculture beef cattle cattlemen dairy farm farms grain growers orchard potato ranch seed",
    "Construction": "builders concrete construction contractors engineering paving plumbing roofing",
    "Education": "academy college education educators school teachers university",
    "Energy": "electric energy gas oil petroleum power solar utilities wind",
    "Finance and insurance": "accountants bank bankers credit financial insurance investment mortgage",
    "Food and hospitality": "beverage brewing catering grocers hotel lodging resort restaurant tourism",
    "Forestry": "forest logging lumber paper sawmill timber",
    "Health": "clinic dental health hospital medical nurses pharmaceutical pharmacy physicians",
    "Labor": "brotherhood firefighters labor workers",
    "Law": "attorneys law lawyers legal",
    "Mining": "minerals mines mining quarry",
    "Real estate": "apartments developers properties realtors realty",
    "Technology": "broadband computer internet semiconductor software technology telecom wireless",
    "Transportation": "airlines automobile freight logistics railroad railway trucking",
    "Water": "canal irrigation water",
}

OTHER = "Other"

# Minimum share of a feature's labelled donors in one industry, smoothed with one negative pseudo-count.
MIN_CONFIDENCE = 0.8

_INDUSTRY_BY_KEYWORD = {
    word.upper(): industry
    for industry, words in SEED_WORDS.items()
    for word in words.split()
}
_WORDS = r"array_distinct(regexp_extract_all(donor_key, r'\p{L}+', 0))"


def _select_reliable_features(features: DataFrame) -> DataFrame:
    """Select high-confidence features whose kind passes leave-one-out validation on the seed-labelled donors.

    Among thousands of recipients, a few have donors from a single industry by chance and have no predictive value.
    """
    label_counts = (
        features.filter("seed IS NOT NULL")
        .groupBy("clue", "seed")
        .agg(*named(donors="count(*)"))
    )
    feature_stats = materialize(
        label_counts.groupBy("clue").agg(
            *named(
                kind="split_part(clue, ' ', 1)",
                learned="max_by(seed, donors)",
                confidence="max(donors) / (sum(donors) + 1)",
                hits=f"IF((max(donors) - 1) / sum(donors) >= {MIN_CONFIDENCE}, max(donors), 0)",
                misses=f"IF(max(donors) / sum(donors) >= {MIN_CONFIDENCE}, sum(donors) - max(donors), 0)",
            )
        )
    )
    precision_by_kind = feature_stats.groupBy("kind").agg(
        *named(precision="sum(hits) / (sum(hits + misses) + 1)")
    )
    validated = lookup(
        feature_stats,
        precision_by_kind.filter(f"precision >= {MIN_CONFIDENCE}"),
        ["kind"],
        "semi",
    )
    return validated.filter(f"confidence >= {MIN_CONFIDENCE}")


def tag_industries(ledger: DataFrame) -> DataFrame:
    """Return each company and PAC donor with its donation totals, ``donation_industry`` and tagging ``basis``.

    The basis is ``keyword``, ``learned`` or ``no clue``; learned tags include their ``clue`` and ``confidence``.
    If a name has several seed keywords, as in "Farm Insurance", the last one takes precedence.
    """
    org_donations = ledger.filter(
        f"{IS_DONATION} AND donor_key IS NOT NULL AND donor_type IN ('Company', 'PAC')"
    )
    pair_totals = materialize(
        org_donations.groupBy("donor_key", "recipient_key").agg(
            *named(
                donations="count(*)",
                net_amount=money_sum("amount"),
                seed=f"try_element_at(array_compact(transform({_WORDS}, word -> {decode('word', _INDUSTRY_BY_KEYWORD)})), -1)",
            )
        )
    )
    donors = pair_totals.groupBy("donor_key", "seed").agg(
        *named(donations="sum(donations)", net_amount=money_sum("net_amount"))
    )
    non_seed_words = (
        f"array_except({_WORDS}, array({sql_literals(_INDUSTRY_BY_KEYWORD)}))"
    )
    features = union_by_name(
        [
            donors.selectExpr(
                "donor_key",
                "seed",
                f"explode(transform({non_seed_words}, word -> 'named ' || word)) AS clue",
            ),
            pair_totals.filter("recipient_key IS NOT NULL").selectExpr(
                "donor_key", "seed", "'gives to ' || recipient_key AS clue"
            ),
        ]
    )
    candidate_tags = lookup(
        features.filter("seed IS NULL").drop("seed"),
        _select_reliable_features(features),
        ["clue"],
        "inner",
    )
    return donors.join(
        keep_first(candidate_tags, ["donor_key"], ["confidence DESC", "clue"]),
        "donor_key",
        "left",
    ).selectExpr(
        "donor_key",
        "donations",
        "net_amount",
        f"coalesce(seed, learned, '{OTHER}') AS donation_industry",
        "CASE WHEN seed IS NOT NULL THEN 'keyword' WHEN learned IS NOT NULL THEN 'learned' ELSE 'no clue' END AS basis",
        "clue",
        "confidence",
    )


@job
def donor_industry_tagging(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish an industry for each company and PAC donor, with supporting evidence."""
    industries = tag_industries(read_ledger(spark, data_dir, out_dir))
    return open_job_store(spark, out_dir, "donor_industry_tagging").publish(
        "industries", industries
    )
