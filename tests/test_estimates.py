"""Test sketch error bounds on a synthetic ledger large enough that the results are approximate."""

from decimal import Decimal

import pytest

from rotunda.plans.funding import sketches
from rotunda.plans.funding.ledger import funding_ledger
from rotunda.plans.funding.ledger_sql import LEDGER
from rotunda.session import materialize
from tests.support import rows_of, run_sql


@pytest.fixture(scope="module")
def ledger(spark):
    return materialize(
        spark.range(0, 300_000, 1, 8).selectExpr(
            "IF(id % 10 = 0, 'archive', 'live') AS era",
            "IF(id % 97 = 0, 'return', 'gift') AS kind",
            "int(2020 + id % 2 * 2) AS cycle",
            "IF(id % 101 = 0, NULL, string(IF(id % 3 = 0, 0, pmod(xxhash64(id), 300)))) AS recipient_key",
            "IF(id % 103 = 0, NULL, string(bigint(exp(pmod(xxhash64(1, id), 1500000) / 1e5D)))) AS donor_key",
            "IF(id % 7 = 0, NULL, 'PAC') AS donor_type",
            "CAST(IF(id = 1, 9999999999999999.99, pmod(xxhash64(2, id), 500000) / 100.0 - 1) AS decimal(18,2)) AS amount",
        )
    )


@pytest.fixture(scope="module")
def gifts(ledger):
    return ledger.where("kind = 'gift'").toArrow().to_pandas()


def test_distinct_donor_estimates_are_within_five_percent(ledger, gifts):
    keyed_gifts = gifts.dropna(subset=["recipient_key", "donor_key"]).assign(everyone=0)
    exact_counts = {}
    for group_columns in (["recipient_key", "cycle"], ["recipient_key"], ["cycle"], []):
        for values, group in keyed_gifts.groupby(["everyone", *group_columns]):
            group_key = dict(zip(group_columns, values[1:]))
            exact_counts[group_key.get("recipient_key"), group_key.get("cycle")] = (
                len(group),
                group.donor_key.nunique(),
            )
    rows = sketches.estimate_distinct_donors(ledger).collect()
    assert len(rows) == len(exact_counts)
    for row in rows:
        gift_count, donor_count = exact_counts[row.recipient_key, row.cycle]
        assert (row.gifts, row.approx_donors) == (
            gift_count,
            pytest.approx(donor_count, rel=0.05, abs=1),
        )


def test_quantiles_are_input_values_within_rank_error(ledger, gifts):
    groups = (
        gifts[gifts.amount > 0]
        .fillna({"donor_type": "Unknown"})
        .groupby(["cycle", "donor_type"])
        .amount
    )
    rows = sketches.estimate_gift_quantiles(ledger).collect()
    assert len(rows) == groups.ngroups
    for row in rows:
        amounts = sorted(groups.get_group((row.cycle, row.donor_type)))
        assert (row.gifts, row.largest) == (len(amounts), amounts[-1])
        for name, quantile in sketches.QUANTILES.items():
            assert amounts.index(row[name]) / len(amounts) == pytest.approx(
                quantile, abs=0.005
            )


def test_finds_all_frequent_donors_and_excludes_rare_donors(ledger, gifts):
    rows = sketches.find_frequent_donors(ledger).collect()
    for era, group in gifts.groupby("era"):
        counts = group.donor_key.value_counts()
        total = counts.sum()
        reported = {row.donor_key: row for row in rows if row.era == era}
        assert (
            set(counts[counts >= 0.002 * total].index)
            <= set(reported)
            <= set(counts[counts >= 0.001 * total].index)
        )
        assert all(
            row.era_gifts == total
            and abs(row.approx_gifts - counts[key]) <= 0.001 * total
            for key, row in reported.items()
        )


def test_quantiles_preserve_decimal_precision(spark):
    gift = spark.sql(
        "SELECT 'gift' AS kind, 2024 AS cycle, 'PAC' AS donor_type, 1234567890123456.78 AS amount"
    )
    assert set(sketches.estimate_gift_quantiles(gift).first()[3:]) == {
        Decimal("1234567890123456.78")
    }


def test_sketch_jobs_stay_within_error_bounds_on_sample_data(
    spark, sample_dir, tmp_path
):
    def query_exact(columns, where):
        _, rows = run_sql(
            sample_dir,
            f"SELECT {columns} FROM ({LEDGER}) WHERE kind = 'gift' AND {where}",
        )
        return {row[:2]: row[2] for row in rows}

    job_args = spark, sample_dir, str(tmp_path)
    funding_ledger(*job_args)
    cube_clause = (
        "recipient_key IS NOT NULL AND donor_key IS NOT NULL GROUP BY CUBE (1, 2)"
    )
    assert {
        row[:2]: row[3] for row in rows_of(sketches.approx_distinct_donors(*job_args))
    } == pytest.approx(
        query_exact("recipient_key, cycle, count(DISTINCT donor_key)", cube_clause),
        rel=0.05,
        abs=1,
    )

    groups = query_exact(
        "cycle, coalesce(donor_type, 'Unknown'), list(amount ORDER BY amount)",
        "amount > 0 GROUP BY 1, 2",
    )
    for row in sketches.approx_gift_quantiles(*job_args).collect():
        amounts = groups.pop(row[:2])
        for name, quantile in sketches.QUANTILES.items():
            ranks = [
                rank for rank, amount in enumerate(amounts, 1) if amount == row[name]
            ]
            assert (
                min(abs(rank - quantile * len(amounts)) for rank in ranks)
                <= 0.005 * len(amounts) + 1
            )
    assert not groups

    era_share_expr = "count(*) / sum(count(*)) OVER (PARTITION BY era)"
    shares = query_exact(
        f"era, donor_key, {era_share_expr}", "donor_key IS NOT NULL GROUP BY 1, 2"
    )
    reported = set(
        rows_of(sketches.approx_frequent_donors(*job_args), "era", "donor_key")
    )
    assert reported and all(shares[key] >= 0.001 for key in reported)
    assert all(share < 0.002 for key, share in shares.items() if key not in reported)
