"""Impute missing contributor types from the structure and tokens of the donor's name."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rotunda.catalog import job
from rotunda.expressions import named
from rotunda.functions.names import name_key
from rotunda.models.learners import (
    compute_test_accuracy,
    classify_naive_bayes,
    data_split,
)
from rotunda.operators.joins import lookup
from rotunda.plans.funding.eras import LIVE_PERSON_NAME
from rotunda.plans.loads.live_updates import read_current_transactions
from rotunda.schemas import SHEET_ROW
from rotunda.session import materialize
from rotunda.sources.store import open_job_store

# Donor features. Rows with identical feature values are grouped for training and prediction.
_FEATURE_EXPRS = {
    "form": f"""CASE
        WHEN contributor_last_name IS NULL THEN 'organization'
        WHEN {name_key(LIVE_PERSON_NAME)} = {name_key("filing_entity_name")} THEN 'the filer'
        WHEN contains(upper(filing_entity_name), upper(contributor_last_name)) THEN 'namesake of the filer'
        ELSE 'person' END""",
    "company": "upper(contributor_company_name)",
    "is_loan": "contains(transaction_type, 'Loan')",
}

_TOKENS = """array_compact(array_union(
    array('form:' || form, 'loan:' || is_loan, 'name:' || company, 'ending:' || substring_index(company, ' ', -1)),
    coalesce(split(company, ' '), array())))"""


def predict_contributor_types(transactions: DataFrame) -> DataFrame:
    """Return a ``predicted_type`` for every transaction with a named donor.

    A fifth of the labelled transactions, selected by id, is held out from training as the ``test`` split.
    """
    with_donor = transactions.filter(
        "coalesce(contributor_last_name, contributor_company_name) IS NOT NULL"
    )
    split_expr = data_split("contributor_type", "transaction_id % 5 = 0")
    features = materialize(
        with_donor.select(
            *SHEET_ROW,
            "contributor_type",
            *named(data_split=split_expr, **_FEATURE_EXPRS),
        )
    )
    grouped = features.groupBy(
        *_FEATURE_EXPRS,
        *named(label="IF(data_split = 'train', contributor_type, NULL)"),
    )
    profiles = materialize(grouped.agg(*named(weight="count(*)", tokens=_TOKENS)))
    training = profiles.filter("label IS NOT NULL")
    majority_label = (
        training.groupBy("label")
        .agg(*named(weight="sum(weight)"))
        .selectExpr("max(struct(weight, label)).label")
    )
    predictions = classify_naive_bayes(
        training,
        profiles.selectExpr(*_FEATURE_EXPRS, "tokens").distinct(),
        list(_FEATURE_EXPRS),
    )
    return lookup(features, predictions, list(_FEATURE_EXPRS)).select(
        *SHEET_ROW,
        "contributor_type",
        "data_split",
        F.coalesce("label", majority_label.scalar()).alias("predicted_type"),
    )


@job
def contributor_type_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Classify donors as individuals, companies, PACs, parties or self-funding; publish test accuracy per type."""
    predictions = predict_contributor_types(
        read_current_transactions(spark, data_dir, out_dir)
    )
    with open_job_store(spark, out_dir, "contributor_type_model").commit() as draft:
        stored = draft.replace("predictions", predictions)
        accuracy = compute_test_accuracy(
            stored, ["contributor_type"], accuracy="predicted_type = contributor_type"
        )
        draft.replace("accuracy", accuracy)
    return stored
