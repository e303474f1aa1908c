"""Tests that the models outperform their baselines on held-out data without label leakage."""

import json
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from rotunda.expressions import with_columns
from rotunda.models import (
    contributor_types,
    ideal_points,
    industries,
    linkage,
    party_lean,
    segments,
    vote_prediction,
)
from rotunda.plans.civic.votes import read_counted_votes
from rotunda.plans.civic.votes_sql import COUNTED_VOTES
from rotunda.plans.funding.ledger import funding_ledger, read_ledger
from rotunda.plans.funding.ledger_sql import LEDGER
from rotunda.plans.funding.links import read_legislator_donations
from rotunda.plans.loads.legacy import read_donations
from rotunda.plans.loads.live_updates import read_current_transactions
from rotunda.session import stage
from rotunda.sources.store import open_job_store
from rotunda.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    append_raw_file,
    make_legislator,
    get_physical_plan,
    make_raw_table,
    rows_of,
    run_sql,
    read_sample_rows,
)


@pytest.fixture(scope="module")
def out_dir(spark, sample_dir, tmp_path_factory):
    warehouse_dir = str(tmp_path_factory.mktemp("warehouse"))
    funding_ledger(spark, sample_dir, warehouse_dir)
    return warehouse_dir


def get_model_and_baseline_errors(rows, label_col, prediction_col):
    """Return test-set error counts for the model and for a baseline that predicts the majority training class."""
    ((majority_label, _),) = Counter(
        row[label_col] for row in rows if row.data_split == "train"
    ).most_common(1)
    test_rows = [row for row in rows if row.data_split == "test"]
    assert len(test_rows) >= 30
    return sum(row[prediction_col] != row[label_col] for row in test_rows), sum(
        majority_label != row[label_col] for row in test_rows
    )


def test_contributor_types(spark, sample_dir, out_dir):
    predictions_df = contributor_types.contributor_type_model(
        spark, sample_dir, out_dir
    )
    model_errors, baseline_errors = get_model_and_baseline_errors(
        predictions_df.collect(), "contributor_type", "predicted_type"
    )
    assert model_errors <= baseline_errors / 3
    assert predictions_df.filter("predicted_type IS NULL").isEmpty()
    assert (
        open_job_store(spark, out_dir, "contributor_type_model")
        .read("accuracy")
        .count()
        >= 5
    )

    relabelled_df = with_columns(
        read_current_transactions(spark, sample_dir),
        contributor_type="IF(transaction_id % 5 = 0, reverse(contributor_type), contributor_type)",
    )
    rerun_df = contributor_types.predict_contributor_types(relabelled_df)
    assert rows_of(rerun_df.drop("contributor_type")) == rows_of(
        predictions_df.drop("contributor_type")
    )


def test_party_lean(spark, sample_dir, out_dir):
    predictions_df = party_lean.party_from_donors_model(spark, sample_dir, out_dir)
    model_errors, baseline_errors = get_model_and_baseline_errors(
        predictions_df.collect(), "party_code", "predicted_party"
    )
    assert model_errors <= baseline_errors * 2 / 3
    assert all(0 <= row.rep_probability <= 1 for row in predictions_df.collect())

    relabelled_df = with_columns(
        read_donations(spark, sample_dir),
        to_party_code="IF(to_pk_id RLIKE '[05]$', map('REP', 'DEM', 'DEM', 'REP')[to_party_code], to_party_code)",
    )
    assert rows_of(
        party_lean.predict_parties(relabelled_df).drop("party_code")
    ) == rows_of(predictions_df.drop("party_code"))


def test_vote_prediction(spark, sample_dir, out_dir):
    predictions_df = vote_prediction.vote_prediction_model(spark, sample_dir, out_dir)
    _, votes = run_sql(
        sample_dir,
        f"""
        SELECT legislator_id, bill_id, vote_year, side, IF(id % 10 = 0, 'test', 'train')
        FROM ({COUNTED_VOTES}) WHERE side != 'other'""",
    )
    assert_same_rows(
        predictions_df.drop("yea_probability", "predicted_side").collect(), votes
    )

    vote_counts = Counter(vote[1:] for vote in votes)
    test_rows = predictions_df.filter("data_split = 'test'").collect()
    baseline_errors = sum(
        vote.side
        != max(("yea", "nay"), key=lambda side: vote_counts[*vote[1:3], side, "train"])
        for vote in test_rows
    )
    model_errors = sum(vote.side != vote.predicted_side for vote in test_rows)
    assert model_errors <= 0.85 * baseline_errors
    reported_metrics = (
        open_job_store(spark, out_dir, "vote_prediction_model")
        .read("accuracy")
        .collect()
    )
    assert_same_rows(
        reported_metrics,
        [
            (
                len(test_rows),
                1 - model_errors / len(test_rows),
                1 - baseline_errors / len(test_rows),
            )
        ],
    )

    relabelled_df = with_columns(
        read_counted_votes(spark, sample_dir),
        side="IF(id % 10 = 0, map('yea', 'nay', 'nay', 'yea')[side], side)",
    )
    rerun_df = vote_prediction.predict_votes(
        relabelled_df,
        read_legislator_donations(spark, sample_dir, out_dir),
        read_table(spark, sample_dir, "legislators"),
    )
    assert rows_of(rerun_df.drop("side", "baseline_side")) == rows_of(
        predictions_df.drop("side")
    )


def test_donor_segments(spark, sample_dir, out_dir):
    segments_df = segments.donor_segments(spark, sample_dir, out_dir)
    _, expected_metrics = run_sql(
        sample_dir,
        f"""
        SELECT donor_key, count(*), sum(amount), count(DISTINCT recipient_key),
               max(max(txn_date)) OVER () - max(txn_date)
        FROM ({LEDGER}) WHERE kind = 'gift' AND amount > 0 AND donor_key IS NOT NULL GROUP BY donor_key""",
    )
    assert_same_rows(segments_df.drop("segment").collect(), expected_metrics)

    matrix = np.array(
        rows_of(segments_df, "segment", *segments.DONOR_METRICS), dtype=float
    )
    labels, features = matrix[:, 0].astype(int), np.log1p(matrix[:, 1:])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(labels) == set(range(6))
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(6)])
    assert ((features - centroids[labels]) ** 2).sum() <= 0.4 * (features**2).sum()
    assert (
        ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
    ).mean() >= 0.95


def test_donors_with_identical_metrics_share_a_segment(spark):
    donors_df = spark.range(9).selectExpr(
        "string(id) AS donor_key", *(f"3 AS {name}" for name in segments.DONOR_METRICS)
    )
    assert segments.segment_donors(donors_df).select("segment").distinct().count() == 1


def test_industry_tags_propagate_from_seed_words_to_learned_features(spark):
    donations = [(f"{owner} DAIRY CREAMERY", "ANYONE") for owner in "ABCDE"] + [
        (f"{owner} MINING", "ORE CAUCUS") for owner in "ABCDE"
    ]
    donations += [
        (name, "ANYONE")
        for name in ("FARM INSURANCE", "A BANK", "ZED CREAMERY", "ZED HOLDINGS")
    ] + [("DIG DEEP", "ORE CAUCUS")]
    ledger_df = with_columns(
        spark.createDataFrame(donations, "donor_key string, recipient_key string"),
        kind="'gift'",
        donor_type="'PAC'",
        amount="1",
    )
    tags = {
        name: tuple(tag)
        for name, *tag in rows_of(
            industries.tag_industries(ledger_df),
            "donor_key",
            "donation_industry",
            "basis",
            "clue",
        )
    }
    assert tags["FARM INSURANCE"] == ("Finance and insurance", "keyword", None)
    assert tags["ZED CREAMERY"] == ("Agriculture", "learned", "named CREAMERY")
    assert tags["DIG DEEP"] == ("Mining", "learned", "gives to ORE CAUCUS")
    assert tags["ZED HOLDINGS"] == ("Other", "no clue", None)


def test_industry_is_inferred_from_recipients_when_name_has_no_keyword(spark):
    # Synthetic data: each industry has its own preferred recipients, and half of all donations go to random ones.
    rng = random.Random(1)
    industry_names = list(industries.SEED_WORDS)
    true_industries = {
        f"FIRM {index}": industry_names[index % len(industry_names)]
        for index in range(1200)
    }
    donations = [
        (
            (
                f"{donor} {industries.SEED_WORDS[industry].split()[0].upper()}"
                if index % 4
                else donor
            ),
            (
                f"{industry} {rng.randrange(8)}"
                if rng.random() < 0.5
                else str(rng.randrange(60))
            ),
        )
        for index, (donor, industry) in enumerate(true_industries.items())
        for _ in range(4)
    ]
    donations_df = spark.createDataFrame(
        donations, "donor_key string, recipient_key string"
    )
    tagged_df = industries.tag_industries(
        with_columns(donations_df, kind="'gift'", donor_type="'PAC'", amount="1")
    )
    inferred_tags = rows_of(
        tagged_df.filter("basis != 'keyword'"), "donor_key", "donation_industry"
    )
    assert len(inferred_tags) == 300 and all(
        tag in (true_industries[donor], "Other") for donor, tag in inferred_tags
    )
    assert sum(
        tag == true_industries[donor] for donor, tag in inferred_tags
    ) >= 0.9 * len(inferred_tags)


def test_all_sample_organizations_are_tagged_and_most_have_known_industry(
    spark, sample_dir, out_dir
):
    tagged_df = industries.donor_industry_tagging(spark, sample_dir, out_dir)
    assert tagged_df.filter("donation_industry IS NULL OR basis IS NULL").isEmpty()
    assert (
        tagged_df.selectExpr(
            "count_if(donation_industry != 'Other') / count(*)"
        ).first()[0]
        > 0.9
    )


def test_donors_with_masked_seed_words_are_not_misclassified(
    spark, sample_dir, out_dir
):
    ledger_df = read_ledger(spark, sample_dir, out_dir)
    keyword_tagged_df = industries.tag_industries(ledger_df).filter("basis = 'keyword'")
    true_industries = dict(rows_of(keyword_tagged_df, "donor_key", "donation_industry"))
    # Seed words are matched in uppercase, so lowercased donors can only be tagged from their recipients.
    masked_df = with_columns(
        ledger_df,
        donor_key="IF(pmod(xxhash64(donor_key), 4) = 0, lower(donor_key), donor_key)",
    )
    retagged_df = industries.tag_industries(masked_df).filter(
        "donor_key = lower(donor_key)"
    )
    tags = rows_of(retagged_df, "upper(donor_key)", "donation_industry")
    held_out = [
        (tag, true_industries[name]) for name, tag in tags if name in true_industries
    ]
    assert len(held_out) >= 30
    assert sum(
        tag not in ("Other", expected) for tag, expected in held_out
    ) <= 0.02 * len(held_out)


def test_sample_ideal_points_correlate_with_party(spark, sample_dir, out_dir):
    parties = {
        row["id"]: row["party_affiliation"]
        for row in read_sample_rows(sample_dir, "legislators")
    }
    points_df = ideal_points.legislator_ideal_points(spark, sample_dir, out_dir)
    points = dict(rows_of(points_df, "legislator_id", "ideal_point"))
    assert points.keys() == parties.keys()
    labelled_points = [
        (x, parties[key] == "Republican")
        for key, x in points.items()
        if x is not None and parties[key]
    ]
    assert len(labelled_points) >= 0.8 * len(points)
    assert np.corrcoef(np.array(labelled_points).T)[0, 1] > 0.6


def test_ideal_points_recover_true_positions_within_each_party(spark):
    rng = random.Random(6)
    true_points = [rng.uniform(-2, 2) for _ in range(60)]
    legislators = [
        make_legislator(
            legislator_id,
            str(legislator_id),
            party_affiliation="Republican" if x > 0 else "Democrat",
        )
        for legislator_id, x in enumerate(true_points)
    ]
    cutpoints = [(rng.uniform(-2, 2), rng.choice([-1, 1])) for _ in range(80)]
    votes = [
        (
            legislator_id,
            str(bill),
            2024,
            "yea" if (x - cutpoint) * direction + rng.gauss(0, 0.3) > 0 else "nay",
        )
        for legislator_id, x in enumerate(true_points[:50])
        for bill, (cutpoint, direction) in enumerate(cutpoints)
    ]
    donations = [
        (legislator_id, str(donor), 10)
        for legislator_id, x in enumerate(true_points)
        for donor, (donor_point, _) in enumerate(cutpoints)
        if abs(x - donor_point) < 0.4
    ]
    points_df = ideal_points.fit_ideal_points(
        spark.createDataFrame(
            votes, "legislator_id long, bill_id string, vote_year int, side string"
        ),
        spark.createDataFrame(
            donations, "legislator_id long, donor_key string, amount int"
        ),
        make_raw_table(
            spark,
            "legislators",
            [*legislators, make_legislator(60, "Without Evidence")],
        ),
    )
    *fitted_points, no_data_point = (
        point for _, point in rows_of(points_df, "legislator_id", "ideal_point")
    )
    assert no_data_point is None
    true_points, fitted_points = np.array(true_points), np.array(fitted_points)
    for mask in (true_points > 0, true_points < 0, np.arange(60) >= 50):
        assert np.corrcoef(true_points[mask], fitted_points[mask])[0, 1] > 0.85


def test_linkage_precision_and_recall_on_unlabelled_donors(spark):
    # Synthetic donors: couples sharing an address, with initials, nicknames, typos and address changes.
    rng = random.Random(7)
    nicknames = {
        "WILLIAM": "BILL",
        "MARGARET": "PEGGY",
        "ROBERT": "BOB",
        **dict.fromkeys("ANN CARL DORA EMIL FAYE GUS HANK IDA JOEL".split()),
    }
    records = {}
    for household_id in range(240):
        surname = "".join(rng.choices("ABCDEFGHIKLMNOPRSTU", k=8))
        city = f"CITY {household_id % 9}"
        for person_id, first_name in enumerate(
            rng.sample(list(nicknames), 2), start=2 * household_id
        ):
            address = (f"{household_id} MAIN ST", city, f"{household_id:05}")
            variants = [
                (first_name[0], surname, *address),
                (first_name, surname[:3] + surname[4:], *address),
                (first_name, surname, f"BOX {person_id}", city, None),
            ]
            records[first_name, surname, *address] = person_id, 9
            for identity in [
                rng.choice(variants),
                (nicknames[first_name] or first_name, surname, *address),
            ]:
                records.setdefault(identity, (person_id, 1))
    records_df = spark.createDataFrame(
        [
            (*identity, row_count, str(person_id) if person_id < 320 else None)
            for identity, (person_id, row_count) in records.items()
        ],
        [*linkage.IDENTITY_COLUMNS, "named_rows", "legacy_id"],
    )
    linked_df, _ = linkage.link_records(
        with_columns(
            records_df, archive_rows="0", legacy_rows="0", live_rows="named_rows"
        )
    )
    assignments = [
        (records[row[:5]][0], row.donor_id)
        for row in linked_df.filter("legacy_id IS NULL").collect()
    ]
    confusion_matrix = Counter(
        (a[0] == b[0], a[1] == b[1]) for a, b in combinations(assignments, 2)
    )
    assert confusion_matrix[True, True] >= 0.95 * (
        confusion_matrix[True, True] + confusion_matrix[False, True]
    )
    assert confusion_matrix[True, True] >= 0.9 * (
        confusion_matrix[True, True] + confusion_matrix[True, False]
    )


def test_linkage_merges_name_variants_but_not_relatives_in_same_household(spark):
    # Synthetic, unlabelled donors. Other households provide the evidence that BOB is a nickname for ROBERT.
    address = ("1 ELM ST", "BOISE", "83701")
    household = {
        ("ANN", "LEE", *address): 50,
        ("ROBERT", "LEE", *address): 9,
        ("BOB", "LEE", "1 ELM ST", None, "83701"): 1,
        ("MARY ANN", "LEE", *address): 5,
        ("MARY JO", "LEE", *address): 3,
        ("MARY", "LEE", *address): 1,
    }
    other_households = {
        (first_name, surname, f"{household_id} OAK ST", None, None): row_count
        for household_id, surname in enumerate("KIM ORTIZ PATEL NGUYEN SCHULZ".split())
        for first_name, row_count in (("ROBERT", 5), ("BOB", 1))
    }
    records = [
        (*identity, row_count, 0, 0, row_count)
        for identity, row_count in (household | other_households).items()
    ]
    count_columns = ("named_rows", "archive_rows", "legacy_rows", "live_rows")
    records_df = spark.createDataFrame(
        records, [*linkage.IDENTITY_COLUMNS, *count_columns]
    )
    linked_df, _ = linkage.link_records(
        with_columns(records_df, legacy_id="string(NULL)")
    )
    assert dict(
        rows_of(linked_df.filter("last_name = 'LEE'"), "first_name", "donor_name")
    ) == {
        "ANN": "ANN LEE",
        "ROBERT": "ROBERT LEE",
        "BOB": "ROBERT LEE",
        "MARY ANN": "MARY ANN LEE",
        "MARY": "MARY ANN LEE",
        "MARY JO": "MARY JO LEE",
    }


def test_donor_records_preserve_suffixes_and_compound_first_names(spark, tmp_path):
    donation = {
        "activity_type": "donate",
        "amount": 5,
        "elec_year": 2022,
        "date": "2021-01-01",
    }
    body = json.dumps(
        {
            "output": [
                {**donation, "from_display_name": name}
                for name in ("Lee, Jr., Al", "Lee, Mary Jo")
            ]
        }
    )
    append_raw_file(
        tmp_path,
        "legacy_responses",
        [{"pull_id": 1, "page_number": 1, "page_limit": 9, "body": body}],
    )
    for table in ("archive_rows", "live_rows", "live_corrections"):
        append_raw_file(tmp_path, table, [])
    records_df = linkage.donor_records(linkage.read_sources(spark, str(tmp_path)))
    assert rows_of(records_df, "first_name", "last_name") == [
        ("AL JR", "LEE"),
        ("MARY JO", "LEE"),
    ]


def test_sample_donors_are_linked_across_sources(spark, sample_dir, out_dir):
    linked_df = linkage.donor_record_linkage(spark, sample_dir, out_dir)
    donors = (
        linked_df.groupBy("donor_id")
        .sum("archive_rows", "legacy_rows", "live_rows")
        .collect()
    )
    assert sum(all(donor[1:]) for donor in donors) > 100
    labelled_rows = rows_of(
        linked_df.filter("legacy_id IS NOT NULL"), "legacy_id", "donor_id"
    )
    confusion_matrix = Counter(
        (a[0] == b[0], a[1] == b[1]) for a, b in combinations(labelled_rows, 2)
    )
    assert confusion_matrix[True, True] >= 0.9 * (
        confusion_matrix[True, True]
        + max(confusion_matrix[False, True], confusion_matrix[True, False])
    )


def test_same_name_candidate_pairs_use_sort_merge_join_instead_of_broadcast(spark):
    # Synthetic donors: each name has two records in the same household.
    records_df = stage(
        spark.range(200).selectExpr(
            "id AS node",
            "id DIV 2 AS name",
            "'AL' AS first_name",
            "'AL' AS given",
            "'AL' AS formal_name",
            "md5(string(name)) AS last_name",
            "string(name) AS address",
            "'TOWN' AS city",
            "string(id) AS zip",
            "1 AS named_rows",
        )
    )
    pairs_df = linkage._generate_candidate_pairs(records_df)
    same_name_join = next(
        line for line in get_physical_plan(pairs_df).splitlines() if "Join" in line
    )
    assert "SortMergeJoin" in same_name_join
    assert rows_of(pairs_df) == [(node, node + 1) for node in range(0, 200, 2)]
