"""Test heavily skewed inputs, at sizes where an all-pairs comparison would not finish."""

from datetime import date, timedelta

import numpy as np
import pyarrow as pa
import pytest

from rotunda.expressions import named
from rotunda.operators.joins import lookup, salted_lookup
from rotunda.operators.similarity import _generate_candidate_pairs, jaccard_pairs
from rotunda.plans.funding.donors import cluster_individuals
from rotunda.plans.funding.legislators import CUBE_DIMENSIONS, build_dashboard_cube
from rotunda.plans.funding.refunds import match_returns
from rotunda.plans.loads.legacy_reports import build_page_manifest
from rotunda.session import materialize, stage
from tests.support import rows_of, settings, count_shuffled_rows


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_lookup_matches_unsalted_lookup(spark, how):
    df = spark.range(200).selectExpr("id DIV 10 AS item", "nullif(id % 5, 0) AS key")
    lookup_df = spark.createDataFrame(
        [(None, "a"), (1, "b"), (1, "c"), (3, "d")], "key long, label string"
    )
    assert rows_of(salted_lookup(df, lookup_df, "key", [None, 1, 2], how)) == rows_of(
        lookup(df, lookup_df, ["key"], how)
    )


def test_salting_spreads_hot_key_across_partitions_without_aqe(spark):
    def get_max_partition_rows(joined):
        return max(
            count
            for _, count in rows_of(
                joined.selectExpr("spark_partition_id() AS p").groupBy("p").count()
            )
        )

    skewed_df = spark.range(32_000).selectExpr("id", "IF(id % 2 = 0, NULL, id) AS key")
    lookup_df = skewed_df.select("key").distinct()
    with settings(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
        },
    ):
        assert (
            get_max_partition_rows(lookup(skewed_df, lookup_df, ["key"], "inner"))
            > 16_000
        )
        assert (
            get_max_partition_rows(
                salted_lookup(skewed_df, lookup_df, "key", [None], "inner")
            )
            < 3_500
        )


def test_match_returns_scales_to_100k_returns_for_one_donor(spark):
    ledger = spark.range(300_000).selectExpr(
        "'live' AS era",
        "lpad(string(id), 6, '0') AS source_ref",
        "DATE '2024-01-01' + int(id * 7 % 900) AS txn_date",
        "IF(id % 3 = 0 AND id > 0, 'return', 'gift') AS kind",
        "CAST(IF(kind = 'gift', 1, -1) * (id * id % 1000003) / 100 AS decimal(18,2)) AS amount",
        "'COMMITTEE' AS recipient_key",
        "'CONDUIT' AS donor_key",
    )
    matches = rows_of(
        match_returns(ledger),
        "-amount",
        "int(source_ref)",
        "int(gift_ref)",
        "txn_date - days_held",
    )
    assert len(matches) == 99_999

    ids = np.arange(300_000)
    days = ids * 7 % 900
    cents = ids * ids % 1_000_003
    is_gift = (ids % 3 != 0) | (ids == 0)
    for _, return_id, *match in matches[::500] + matches[-200:]:
        candidate_ids = ids[
            is_gift & (days <= days[return_id]) & (cents >= cents[return_id])
        ]
        latest_ids = candidate_ids[
            days[candidate_ids] == days[candidate_ids].max(initial=0)
        ]
        gift_id = (
            int(latest_ids[cents[latest_ids].argmin()]) if len(latest_ids) else None
        )
        assert match == (
            [None, None]
            if gift_id is None
            else [gift_id, date(2024, 1, 1) + timedelta(int(days[gift_id]))]
        )


def test_jaccard_pairs_scales_with_tokens_shared_by_all_sets(spark):
    owner_tokens = spark.range(60_000).selectExpr(
        "id AS owner",
        "explode(array(-1, -2, -3, 3 * id, 3 * id + 1, IF(id = 1, 0, 3 * id + 2))) AS token",
    )
    assert rows_of(jaccard_pairs(materialize(owner_tokens), 0.5)) == [(0, 1, 4, 0.5)]


def test_jaccard_pairs_generates_few_candidates_when_all_tokens_are_frequent(spark):
    rng = np.random.default_rng(1)
    membership = rng.random((8000, 200)).argsort(axis=1) < 8
    owner_tokens = stage(
        spark.createDataFrame(pa.table(list(membership.nonzero()), ["owner", "token"]))
    )
    overlaps = np.triu(
        membership.astype(np.float32) @ membership.T.astype(np.float32), 1
    )
    assert rows_of(jaccard_pairs(owner_tokens, 0.5), "owner_a", "owner_b") == list(
        zip(*(overlaps >= 6).nonzero())
    )
    signature_tokens = owner_tokens.selectExpr(
        "struct(8 AS size, owner) AS signature", "token"
    )
    assert _generate_candidate_pairs(signature_tokens, 0.5).count() < 25 * len(
        membership
    )


def test_same_name_at_many_addresses_clusters_as_one_donor(spark):
    contributions = spark.range(2, 60_002).selectExpr(
        "'2024' AS source_sheet",
        "id AS source_row_number",
        "'Lee' AS contributor_last_name",
        "'Al' AS contributor_first_name",
        "string(id) AS contributor_address_line1",
        "'83701' AS contributor_address_zip_code",
    )
    donors = (
        cluster_individuals(contributions)
        .drop("source_sheet", "source_row_number")
        .distinct()
    )
    assert rows_of(donors) == [("2024", 2, 60_000, 60_000)]


def test_page_manifest_scales_to_single_pull_with_many_pages(spark):
    responses = (
        spark.range(1, 200_000)
        .filter("id != 150000")
        .selectExpr(
            "1L AS pull_id",
            "int(id) AS page_number",
            "2 AS page_limit",
            """'{"output": [{}, {}]}' AS body""",
        )
    )
    count_exprs = (
        "count_if(accepted)",
        "count(running_records)",
        "count_if(running_records = 2 * page_number)",
    )
    assert rows_of(build_page_manifest(responses), *count_exprs) == [(149_999,) * 3]


def test_cube_counts_distinct_donors_exactly_without_shuffling_per_grouping_set(spark):
    legislators = spark.range(7).selectExpr(
        "id",
        "get(array('A', 'B'), int(id % 3)) AS party_affiliation",
        "IF(id < 4, 'House', 'Senate') AS chamber",
    )
    donations = spark.range(20_000).selectExpr(
        "id % 7 AS legislator_id",
        "int(2020 + id % 2 * 2) AS cycle",
        "get(array('PAC', 'Company'), int(id % 3)) AS donor_type",
        "CASE id % 5 WHEN 0 THEN NULL WHEN 1 THEN 'CONDUIT' ELSE string(id % 9001) END AS donor_key",
        "CAST(id % 100 - 9 AS decimal(18,2)) AS amount",
    )
    joined = donations.join(
        legislators.withColumnRenamed("id", "legislator_id"), "legislator_id"
    )
    expected = (
        joined.fillna("Unknown", ["party_affiliation", "donor_type"])
        .cube(*CUBE_DIMENSIONS)
        .agg(
            *named(
                donations="count(*)",
                net_amount="sum(amount)",
                legislators="count(DISTINCT legislator_id)",
                donors="count(DISTINCT donor_key)",
            )
        )
    )
    cube = build_dashboard_cube(donations, legislators)
    assert rows_of(cube) == rows_of(expected)
    assert count_shuffled_rows(cube) < 20_000
