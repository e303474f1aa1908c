"""Shared logistic regression and naive Bayes classifiers, plus evaluation helpers."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from rotunda.expressions import named
from rotunda.operators.joins import lookup
from rotunda.session import materialize


def fit_logistic_regression(
    df: DataFrame, features: Sequence[str], label: str, penalty: float = 1e-3
) -> str:
    """Fit a logistic regression and return its predicted probability as a SQL expression.

    Trains on rows whose boolean ``label`` is not null. With fewer than two classes, returns the smoothed
    base rate. Predictions are rounded to six decimals to mask floating-point noise from summation order.
    """
    features_expr = f"array({', '.join(f'double({feature})' for feature in features)})"
    examples = df.select(
        named(label=f"double({label})", features=features_expr)
    ).filter("label IS NOT NULL")
    training = materialize(examples.groupBy("label", "features").count())
    count, positives = training.selectExpr(
        "coalesce(sum(count), 0)", "coalesce(sum(count * label), 0)"
    ).first()
    if positives in (0, count):
        return f"{(positives + 1) / (count + 2)}D"
    estimator = LogisticRegression(
        weightCol="count", regParam=penalty, maxIter=50, tol=1e-4
    )
    model = estimator.fit(training.withColumn("features", array_to_vector("features")))
    terms = " + ".join(
        f"{weight}D * double({feature})"
        for weight, feature in zip(model.coefficients.tolist(), features)
    )
    return f"round(1 / (1 + exp(-({model.intercept}D + {terms}))), 6)"


def log_odds(successes: str, failures: str) -> str:
    """Return a SQL expression for the log-odds, smoothed by adding 0.5 to each count."""
    return f"ln(({successes} + 0.5D) / ({failures} + 0.5D))"


def classify_naive_bayes(
    training: DataFrame, inputs: DataFrame, keys: Sequence[str], smoothing: float = 0.01
) -> DataFrame:
    """Predict the most likely ``label`` for each row of ``inputs`` using naive Bayes.

    ``training`` has ``tokens``, ``label`` and ``weight`` columns; ``inputs`` has ``tokens`` and is unique on
    ``keys``. Per-label token frequencies are interpolated with the overall frequencies, so unseen
    (token, label) pairs contribute zero to the score. The model is therefore a sparse table applied with
    a join, and the vocabulary can be as large as the data. Rows with no known token are dropped.
    """
    label_weights = training.groupBy("label").agg(*named(label_weight="sum(weight)"))
    total_weight = training.selectExpr("coalesce(sum(weight), 1)").first()[0]
    counts = (
        training.selectExpr("explode(tokens) AS token", "label", "weight")
        .groupBy("token", "label")
        .agg(*named(weight="sum(weight)"))
    )
    token_weights = counts.groupBy("token").agg(*named(token_weight="sum(weight)"))
    lift = f"weight / label_weight / (token_weight / {total_weight}L)"
    token_scores = lookup(
        lookup(counts, token_weights, ["token"]), label_weights, ["label"]
    ).selectExpr(
        "token",
        "label",
        "label_weight",
        f"CAST(ln(1 + {(1 - smoothing) / smoothing}D * {lift}) AS decimal(8,5)) AS evidence",
    )
    scores = (
        lookup(
            inputs.selectExpr(*keys, "explode(tokens) AS token"),
            token_scores,
            ["token"],
            "inner",
        )
        .groupBy(*keys, "label")
        .agg(*named(score="ln(max(label_weight)) + sum(evidence)"))
    )
    return scores.groupBy(*keys).agg(*named(label="max(struct(score, label)).label"))


def data_split(label: str, is_test: str) -> str:
    """Return a SQL expression: ``unlabeled`` if the label is null, ``test`` if ``is_test``, otherwise ``train``."""
    return f"CASE WHEN {label} IS NULL THEN 'unlabeled' WHEN {is_test} THEN 'test' ELSE 'train' END"


def compute_test_accuracy(
    predictions: DataFrame, group_cols: Sequence[str], **conditions: str
) -> DataFrame:
    """Return the test row count and the fraction meeting each condition, grouped by ``group_cols``."""
    metrics = {name: f"avg(int({condition}))" for name, condition in conditions.items()}
    return (
        predictions.filter("data_split = 'test'")
        .groupBy(*group_cols)
        .agg(*named(test_rows="count(*)", **metrics))
    )
