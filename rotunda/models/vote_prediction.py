"""Predict legislators' votes so that unexpected votes can be identified."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rotunda.catalog import job
from rotunda.expressions import with_columns, named
from rotunda.models.learners import (
    compute_test_accuracy,
    data_split,
    fit_logistic_regression,
    log_odds,
)
from rotunda.models.party_lean import add_donor_leans
from rotunda.operators.joins import lookup
from rotunda.plans.civic.votes import BILL, IS_DECIDED, read_counted_votes
from rotunda.plans.funding.links import read_legislator_donations
from rotunda.session import run_concurrently, materialize
from rotunda.sources.store import open_job_store
from rotunda.sources.tables import read_table

_FEATURES = (
    "bill_odds",
    "party_odds",
    "loyalty * sign(party_odds)",
    "rightness * partisan_gap",
    "donor_lean * partisan_gap",
    "topic_bias",
)


def _add_leave_one_out_sums(
    votes: DataFrame, keys: Sequence[str], **exprs: str
) -> DataFrame:
    """Add each expression's sum over the group's other training votes, treating nulls as 0."""
    totals = votes.groupBy(*keys).agg(
        *named(**{name: f"sum({expr})" for name, expr in exprs.items()})
    )
    leave_one_out_sums = {
        name: f"coalesce({name}, 0) - coalesce({expr}, 0)"
        for name, expr in exprs.items()
    }
    return with_columns(lookup(votes, totals, keys), **leave_one_out_sums)


def _add_bill_features(votes: DataFrame) -> DataFrame:
    """Add the bill's leave-one-out log-odds of a yea: overall, in the voter's party, and the gap between parties."""
    group_filters = {
        "all": "true",
        "rep": "party_affiliation = 'Republican'",
        "dem": "party_affiliation = 'Democrat'",
    }
    indicators = {
        f"{group}_{side}": f"int({group_filter} AND {side_filter})"
        for group, group_filter in group_filters.items()
        for side, side_filter in (("yeas", "yea"), ("nays", "NOT yea"))
    }
    group_log_odds = {
        group: log_odds(f"{group}_yeas", f"{group}_nays") for group in group_filters
    }
    return with_columns(
        _add_leave_one_out_sums(votes, BILL, **indicators),
        bill_odds=group_log_odds["all"],
        party_odds=f"IF({group_filters['rep']}, {group_log_odds['rep']}, IF({group_filters['dem']}, {group_log_odds['dem']}, {group_log_odds['all']}))",
        partisan_gap=f"{group_log_odds['rep']} - {group_log_odds['dem']}",
        baseline_side="IF(all_yeas + int(yea IS TRUE) >= all_nays + int(yea IS FALSE), 'yea', 'nay')",
    ).drop(*indicators)


def _add_voter_features(votes: DataFrame) -> DataFrame:
    """Add the voter's leave-one-out deviation from their party: overall, toward the right, and on this topic."""
    residual = "(int(yea) - 1 / (1 + exp(-party_odds)))"
    by_legislator = _add_leave_one_out_sums(
        votes,
        ["legislator_id"],
        seen="int(yea IS NOT NULL)",
        loyalty=f"{residual} * sign(party_odds)",
        rightness=f"{residual} * partisan_gap",
    )
    by_topic = _add_leave_one_out_sums(
        votes,
        ["legislator_id", "vote_category"],
        seen_on_topic="int(yea IS NOT NULL)",
        topic_bias=residual,
    )
    return with_columns(
        by_legislator.join(
            by_topic.selectExpr("id", "topic_bias / (seen_on_topic + 3) AS topic_bias"),
            "id",
        ),
        loyalty="loyalty / (seen + 3)",
        rightness="rightness / (seen + 3)",
    )


def _build_funding_features(donations: DataFrame, legislators: DataFrame) -> DataFrame:
    by_recipient_donor = donations.filter("donor_key IS NOT NULL").groupBy(
        *named(recipient="legislator_id", donor="donor_key")
    )
    party_labels = legislators.selectExpr(
        "id AS recipient",
        "CASE party_affiliation WHEN 'Republican' THEN true WHEN 'Democrat' THEN false END AS republican",
    )
    lean_features = add_donor_leans(
        materialize(by_recipient_donor.agg(*named(amount="sum(amount)"))), party_labels
    )
    return lean_features.selectExpr("recipient AS legislator_id", "donor_lean")


def predict_votes(
    votes: DataFrame, donations: DataFrame, legislators: DataFrame
) -> DataFrame:
    """Return each yea or nay vote with its ``yea_probability``, ``predicted_side`` and the bill's ``baseline_side``.

    A tenth of the votes, chosen by id, is held out as ``test``, and no feature uses their labels. Each
    training vote is also excluded from its own features, so features are consistent in training and scoring.
    """
    decided_votes = with_columns(
        votes.filter(IS_DECIDED).selectExpr(
            "id", "legislator_id", *BILL, "vote_category", "party_affiliation", "side"
        ),
        data_split=data_split("side", "id % 10 = 0"),
        yea="IF(data_split = 'train', side = 'yea', NULL)",
    )
    voting_features, funding_features = run_concurrently(
        votes.sparkSession,
        [
            lambda: materialize(
                _add_voter_features(materialize(_add_bill_features(decided_votes)))
            ),
            lambda: _build_funding_features(donations, legislators),
        ],
    )
    features = materialize(lookup(voting_features, funding_features, ["legislator_id"]))
    return with_columns(
        features, yea_probability=fit_logistic_regression(features, _FEATURES, "yea")
    ).selectExpr(
        "legislator_id",
        *BILL,
        "side",
        "data_split",
        "yea_probability",
        "IF(yea_probability >= 0.5, 'yea', 'nay') AS predicted_side",
        "baseline_side",
    )


@job
def vote_prediction_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict votes from party, funding and other votes; publish model and baseline test accuracy."""
    predictions = predict_votes(
        read_counted_votes(spark, data_dir),
        read_legislator_donations(spark, data_dir, out_dir),
        read_table(spark, data_dir, "legislators"),
    )
    accuracy = compute_test_accuracy(
        predictions,
        [],
        accuracy="predicted_side = side",
        baseline_accuracy="baseline_side = side",
    )
    with open_job_store(
        spark, out_dir, "vote_prediction_model"
    ).commit() as transaction:
        transaction.replace_all(
            predictions=predictions.drop("baseline_side"), accuracy=accuracy
        )
        return transaction.read("predictions")
