"""Match each returned contribution to the earlier gift it most likely refunds.

The match is the latest gift with the same donor and recipient that covers the returned amount. Joining
each return to all such gifts would be quadratic for a conduit that forwards millions of them, so the
search is narrowed using aggregates instead: first by month, then by day, then by amount.
"""

from pyspark.sql import DataFrame, SparkSession

from rotunda.catalog import job
from rotunda.expressions import with_columns, named
from rotunda.operators.joins import lookup
from rotunda.operators.ordering import add_running_aggregate
from rotunda.operators.shaping import union_by_name
from rotunda.plans.funding.ledger import IS_DONATION, read_ledger
from rotunda.session import materialize

_PAIR_KEYS = ("recipient_key", "donor_key")

# Returns that share these keys have the same match, so they are deduplicated before the search.
_SEARCH_KEYS = (*_PAIR_KEYS, "returned_on", "needed")


def _find_matching_gift_dates(search_keys: DataFrame, gifts: DataFrame) -> DataFrame:
    """Add the matching gift's ``txn_date`` to each search key, dropping keys with no match."""
    daily_max = gifts.groupBy(*_PAIR_KEYS, "txn_date").agg(
        *named(largest="max(amount)", month="trunc(txn_date, 'month')")
    )
    monthly_max = daily_max.groupBy(*_PAIR_KEYS, "month").agg(
        *named(largest="max(largest)")
    )
    prior_month_matches = (
        lookup(search_keys, monthly_max, _PAIR_KEYS, "inner")
        .groupBy(*_SEARCH_KEYS)
        .agg(
            *named(
                earlier_month="max(IF(month < trunc(returned_on, 'month') AND largest >= needed, month, NULL))"
            )
        )
    )
    candidate_months = prior_month_matches.selectExpr(
        *_SEARCH_KEYS,
        "explode(array(trunc(returned_on, 'month'), earlier_month)) AS month"
    )
    return (
        lookup(candidate_months, daily_max, [*_PAIR_KEYS, "month"], "inner")
        .filter("txn_date <= returned_on AND largest >= needed")
        .groupBy(*_SEARCH_KEYS)
        .agg(*named(txn_date="max(txn_date)"))
    )


def _find_smallest_sufficient_gift(
    dated_search_keys: DataFrame, gifts: DataFrame
) -> DataFrame:
    """For each search key, find the smallest ``gift`` on the matched date that covers the returned amount.

    Uses a running minimum over the union of gifts and search keys, ordered by descending amount.
    """
    candidate_gifts = gifts.groupBy(*_PAIR_KEYS, "txn_date", "amount").agg(
        *named(offer="min(struct(amount, era, source_ref, txn_date))")
    )
    combined = materialize(
        union_by_name(
            [candidate_gifts, with_columns(dated_search_keys, amount="needed")]
        )
    )
    with_running_min = add_running_aggregate(
        combined,
        [*_PAIR_KEYS, "txn_date"],
        "-bigint(amount * 100)",
        "min",
        "offer",
        "gift",
    )
    return with_running_min.filter("needed IS NOT NULL").selectExpr(
        *_SEARCH_KEYS, "gift"
    )


def match_returns(ledger: DataFrame) -> DataFrame:
    """Match each return to its most likely gift and compute the days between them; unmatched returns get nulls."""
    donations = materialize(
        ledger.filter(IS_DONATION).selectExpr(
            "era", "source_ref", "txn_date", "kind", "amount", *_PAIR_KEYS
        )
    )
    returns = with_columns(
        donations.filter("kind = 'return'"),
        returned_on="txn_date",
        needed="abs(amount)",
    )
    search_keys = returns.selectExpr(*_SEARCH_KEYS).dropna().distinct()
    refunded_pairs = returns.selectExpr(*_PAIR_KEYS).dropna().distinct()
    gifts = materialize(
        lookup(donations.filter("kind = 'gift'"), refunded_pairs, _PAIR_KEYS, "semi")
    )
    matches = _find_smallest_sufficient_gift(
        _find_matching_gift_dates(search_keys, gifts), gifts
    )
    return lookup(returns, matches, _SEARCH_KEYS).selectExpr(
        "era",
        "source_ref",
        "txn_date",
        "amount",
        "gift.era AS gift_era",
        "gift.source_ref AS gift_ref",
        "gift.amount AS gift_amount",
        "datediff(txn_date, gift.txn_date) AS days_held",
    )


@job
def returns_matched_to_gifts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Match each returned contribution to the gift it most likely refunds, across eras."""
    return match_returns(read_ledger(spark, data_dir, out_dir))
