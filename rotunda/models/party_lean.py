"""Predict a recipient's party lean from the other recipients its donors give to."""

from pyspark.sql import DataFrame, SparkSession

from rotunda.catalog import job
from rotunda.expressions import with_columns, named
from rotunda.models.learners import (
    compute_test_accuracy,
    data_split,
    fit_logistic_regression,
)
from rotunda.operators.joins import lookup
from rotunda.operators.shaping import zero_if_null
from rotunda.plans.loads.legacy import read_donations
from rotunda.session import materialize
from rotunda.sources.store import open_job_store

GIFT_FIELDS = ("from_pk_id", "to_pk_id", "to_party_code", "donate_type", "amount")
LEAN_FEATURES = ("donor_lean", "donor_evidence")


def add_donor_leans(gifts: DataFrame, recipients: DataFrame) -> DataFrame:
    """Add features to ``recipients`` measuring how much more Republican than average their donors' other recipients are.

    ``gifts`` has one ``amount`` per ``donor`` and ``recipient``; ``recipients`` has the boolean label
    ``republican`` on training rows. A recipient's own label is excluded from its donors' counts
    (leave-one-out), so labelled and unlabelled recipients are comparable. ``donor_lean`` is the mean
    weighted by log amount, and ``donor_evidence`` scales it by the log of the donor count.
    """
    base_rate = recipients.selectExpr("coalesce(avg(int(republican)), 0.5D)").first()[0]
    labelled_gifts = lookup(
        gifts, recipients.selectExpr("recipient", "republican"), ["recipient"]
    )
    donor_counts = labelled_gifts.groupBy("donor").agg(
        *named(known="count(republican)", republicans="count_if(republican)")
    )
    leave_one_out = with_columns(
        lookup(labelled_gifts, donor_counts.filter("known > 0"), ["donor"], "inner"),
        known="known - int(republican IS NOT NULL)",
        republicans="republicans - int(republican IS TRUE)",
        weight="ln(1 + greatest(amount, 1))",
    )
    lean_features = (
        leave_one_out.filter("known > 0")
        .groupBy("recipient")
        .agg(
            *named(
                donor_lean=f"sum(weight * (republicans - {base_rate}D * known) / (known + 1)) / sum(weight)",
                donor_evidence="donor_lean * ln(1 + count(*))",
            )
        )
    )
    return zero_if_null(
        recipients.join(lean_features, "recipient", "left"), *LEAN_FEATURES
    )


def predict_parties(donations: DataFrame) -> DataFrame:
    """Return ``rep_probability`` and ``predicted_party`` for every legacy recipient.

    Recipients coded as exactly one of the two parties are labelled. Those whose id ends in 0 or 5 are
    held out as ``test`` and excluded from training.
    """
    by_recipient_donor = donations.filter("to_pk_id IS NOT NULL").groupBy(
        *named(recipient="to_pk_id", donor="from_pk_id")
    )
    gifts = materialize(
        by_recipient_donor.agg(
            *named(
                amount="sum(IF(donate_type = 'Return', -amount, amount))",
                coded_rep="count_if(to_party_code = 'REP') > 0",
                coded_dem="count_if(to_party_code = 'DEM') > 0",
            )
        )
    )
    recipients = materialize(
        gifts.groupBy("recipient").agg(
            *named(
                party_code="IF(bool_or(coded_rep) = bool_or(coded_dem), NULL, IF(bool_or(coded_rep), 'REP', 'DEM'))",
                data_split=data_split(
                    "party_code", "right(recipient, 1) IN ('0', '5')"
                ),
                republican="IF(data_split = 'train', party_code = 'REP', NULL)",
            )
        )
    )
    features = materialize(
        add_donor_leans(gifts.filter("donor IS NOT NULL"), recipients)
    )
    scored = with_columns(
        features,
        rep_probability=fit_logistic_regression(
            features, LEAN_FEATURES, "republican", penalty=0.01
        ),
    )
    return scored.selectExpr(
        "recipient AS to_pk_id",
        "party_code",
        "data_split",
        "rep_probability",
        "IF(rep_probability >= 0.5, 'REP', 'DEM') AS predicted_party",
    )


@job
def party_from_donors_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Infer party lean from donors for recipients without a party code; publish test accuracy."""
    donations = read_donations(spark, data_dir, out_dir, GIFT_FIELDS)
    with open_job_store(
        spark, out_dir, "party_from_donors_model"
    ).commit() as transaction:
        predictions = predict_parties(donations)
        transaction.replace_all(
            predictions=predictions,
            accuracy=compute_test_accuracy(
                predictions, [], accuracy="predicted_party = party_code"
            ),
        )
        return transaction.read("predictions")
