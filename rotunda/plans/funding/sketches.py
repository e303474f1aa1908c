"""Approximate gift statistics, computed in a single pass over the ledger with fixed-size mergeable sketches."""

from pyspark.sql import DataFrame, SparkSession

from rotunda.catalog import job
from rotunda.expressions import named
from rotunda.functions.numbers import MONEY
from rotunda.plans.funding.ledger import IS_POSITIVE_GIFT, read_ledger

# 2**14 registers give a standard error of 0.8%; counts are exact at low cardinality.
HLL_BITS = 14

# A KLL sketch of this size has a normalized rank error well below 0.1%.
QUANTILES = {"p25": 0.25, "p50": 0.5, "p90": 0.9, "p99": 0.99}
KLL_SIZE = 4096

# With this many counters, the count error is below 0.025% of the rows. A 0.15% reporting
# threshold therefore includes every donor above 0.2% and none below 0.1%.
MAX_TRACKED_DONORS = 10_000
MIN_FREQUENT_SHARE = 0.0015


def estimate_distinct_donors(ledger: DataFrame) -> DataFrame:
    """Count gifts and estimate distinct donors per recipient and cycle; a null recipient or cycle means all values."""
    gifts = ledger.filter(
        "kind = 'gift' AND recipient_key IS NOT NULL AND donor_key IS NOT NULL"
    )
    sketches = gifts.groupBy("recipient_key", "cycle").agg(
        *named(gifts="count(*)", donors=f"hll_sketch_agg(donor_key, {HLL_BITS})")
    )
    return sketches.cube("recipient_key", "cycle").agg(
        *named(
            gifts="sum(gifts)",
            approx_donors="hll_sketch_estimate(hll_union_agg(donors))",
        )
    )


def estimate_gift_quantiles(ledger: DataFrame) -> DataFrame:
    """Compute the count, approximate quantiles and maximum of positive gift amounts per cycle and donor type."""
    grouped = ledger.filter(IS_POSITIVE_GIFT).groupBy(
        "cycle", *named(donor_type="coalesce(donor_type, 'Unknown')")
    )
    # The sketch stores integer cents and does not interpolate, so every estimate is an observed amount.
    sketches = grouped.agg(
        *named(
            gifts="count(*)",
            cents=f"kll_sketch_agg_bigint(bigint(amount * 100), {KLL_SIZE})",
            largest="max(amount)",
        )
    )
    quantile_exprs = (
        f"CAST(kll_sketch_get_quantile_bigint(cents, {probability}D) * 0.01 AS {MONEY}) AS {name}"
        for name, probability in QUANTILES.items()
    )
    return sketches.selectExpr(
        "cycle", "donor_type", "gifts", *quantile_exprs, "largest"
    )


def find_frequent_donors(ledger: DataFrame) -> DataFrame:
    """Find donors whose approximate gift count is at least ``MIN_FREQUENT_SHARE`` of an era's named-donor gifts."""
    top_k_by_era = (
        ledger.filter("kind = 'gift' AND donor_key IS NOT NULL")
        .groupBy("era")
        .agg(
            *named(
                era_gifts="count(*)",
                leaders=f"approx_top_k(donor_key, {int(2 / MIN_FREQUENT_SHARE)}, {MAX_TRACKED_DONORS})",
            )
        )
    )
    donor_counts = top_k_by_era.selectExpr(
        "era", "inline(leaders) AS (donor_key, approx_gifts)", "era_gifts"
    )
    return donor_counts.filter(f"approx_gifts >= {MIN_FREQUENT_SHARE} * era_gifts")


@job
def approx_distinct_donors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate each recipient's distinct donor count, per cycle and across all cycles."""
    return estimate_distinct_donors(read_ledger(spark, data_dir, out_dir))


@job
def approx_gift_quantiles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate gift amount quantiles per election cycle and donor type."""
    return estimate_gift_quantiles(read_ledger(spark, data_dir, out_dir))


@job
def approx_frequent_donors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find the most frequent donors in each era, such as conduits and large committees."""
    return find_frequent_donors(read_ledger(spark, data_dir, out_dir))
