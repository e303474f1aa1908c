"""Donor segmentation by total amount, gift frequency, recipient count and recency."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rotunda.catalog import job
from rotunda.expressions import with_columns, named
from rotunda.functions.numbers import money_sum
from rotunda.plans.funding.ledger import IS_POSITIVE_GIFT, read_ledger
from rotunda.session import materialize
from rotunda.sources.store import open_job_store

NUM_SEGMENTS = 6
DONOR_METRICS = ("gifts", "total_amount", "recipients", "days_since")


def compute_donor_metrics(ledger: DataFrame) -> DataFrame:
    """Compute the four metrics per donor; ``days_since`` is relative to the latest gift across all donors."""
    donors = materialize(
        ledger.filter(f"{IS_POSITIVE_GIFT} AND donor_key IS NOT NULL")
        .groupBy("donor_key")
        .agg(
            *named(
                gifts="count(*)",
                total_amount=money_sum("amount"),
                recipients="count(DISTINCT recipient_key)",
                last_day="unix_date(max(txn_date))",
            )
        )
    )
    reference_day = donors.selectExpr("coalesce(max(last_day), 0)").first()[0]
    return with_columns(donors, days_since=f"{reference_day} - last_day").drop(
        "last_day"
    )


def segment_donors(
    donors: DataFrame, num_segments: int = NUM_SEGMENTS, seed: int = 0
) -> DataFrame:
    """Add ``segment`` using k-means. The metrics are heavy-tailed, so they are log-transformed and standardized."""
    log_exprs = [f"log1p({metric})" for metric in DONOR_METRICS]
    moments = donors.selectExpr(
        *(f"array(avg({expr}), stddev_pop({expr}))" for expr in log_exprs)
    ).first()
    if moments[0][0] is None:
        return with_columns(donors, segment="0")
    scaled_exprs = (
        f"({expr} - {mean}D) / {stddev}D" if stddev > 1e-12 else "0D"
        for expr, (mean, stddev) in zip(log_exprs, moments)
    )
    features = donors.withColumn(
        "point", array_to_vector(F.expr(f"array({', '.join(scaled_exprs)})"))
    )
    k_means = KMeans(
        featuresCol="point",
        predictionCol="segment",
        k=num_segments,
        seed=seed,
        maxIter=50,
        tol=0.01,
    )
    return k_means.fit(features).transform(features).drop("point")


@job
def donor_segments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cluster donors into six segments by giving behaviour; publish each segment's size and mean metrics."""
    with open_job_store(spark, out_dir, "donor_segments").commit() as transaction:
        donors = transaction.replace(
            "donors",
            segment_donors(
                compute_donor_metrics(read_ledger(spark, data_dir, out_dir))
            ),
        )
        mean_exprs = {
            f"mean_{metric}": f"avg(double({metric}))" for metric in DONOR_METRICS
        }
        transaction.replace(
            "segments",
            donors.groupBy("segment").agg(*named(donors="count(*)", **mean_exprs)),
        )
    return donors
