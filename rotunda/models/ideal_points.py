"""One-dimensional ideal points for legislators, fitted jointly to their votes and donors.

Uses alternating least squares on a linear spatial model: each bill is a regression of the vote on the
voter's position, and each donor is placed at the mean position of the legislators it funds. Votes position
legislators within a group that voted on the same bills, and shared donors link those groups. Party is
used only for initialization, which sets the sign of the scale: Republicans are positive.
"""

from pyspark.sql import DataFrame, SparkSession

from rotunda.catalog import job
from rotunda.expressions import with_columns, named
from rotunda.operators.joins import lookup
from rotunda.operators.shaping import union_by_name, zero_if_null
from rotunda.plans.civic.votes import BILL, IS_DECIDED, read_counted_votes
from rotunda.plans.funding.links import read_legislator_donations
from rotunda.session import materialize, stage
from rotunda.sources.store import open_job_store
from rotunda.sources.tables import read_table

ITERATIONS = 5

# Weight of one donor, relative to about 1 for a vote that splits the scale cleanly. Each legislator
# also gets one pseudo-donor at 0, which shrinks estimates with few observations towards the centre.
DONOR_WEIGHT = 0.1

# L2 penalty that shrinks the slopes of bills with few voters towards 0.
RIDGE = 1.0


def _update_ideal_points(observations: DataFrame, positions: DataFrame) -> DataFrame:
    """Run one ALS iteration: fit bill and donor parameters, then re-estimate legislator positions."""
    with_positions = lookup(
        observations,
        positions.selectExpr("legislator_id", "ideal_point AS x"),
        ["legislator_id"],
        "inner",
    )
    item_params = with_positions.groupBy("item").agg(
        *named(
            size="count(*)",
            mean_x="avg(x)",
            mean_vote="avg(vote)",
            slope=f"covar_pop(x, vote) / (var_pop(x) + {RIDGE}D / count(*))",
        )
    )
    vote_term = "slope * (vote - mean_vote + slope * mean_x)"
    donor_term = f"{DONOR_WEIGHT}D * (size * mean_x - x) / (size - 1)"
    weighted_terms = with_columns(
        lookup(with_positions, item_params.filter("size > 1"), ["item"], "inner"),
        weight=f"coalesce(slope * slope, {DONOR_WEIGHT}D)",
        pull=f"coalesce({vote_term}, {donor_term})",
    )
    return weighted_terms.groupBy("legislator_id").agg(
        *named(
            votes="count(vote)",
            shared_donors="count_if(vote IS NULL)",
            ideal_point=f"sum(pull) / (sum(weight) + {DONOR_WEIGHT}D)",
        )
    )


def _standardize_ideal_points(positions: DataFrame) -> DataFrame:
    mean, stddev = positions.selectExpr(
        "avg(ideal_point)", "stddev_pop(ideal_point)"
    ).first()
    return with_columns(
        positions, ideal_point=f"(ideal_point - {mean or 0.0}D) / {stddev or 1.0}D"
    )


def fit_ideal_points(
    votes: DataFrame,
    donations: DataFrame,
    legislators: DataFrame,
    iterations: int = ITERATIONS,
) -> DataFrame:
    """Return each legislator's ``ideal_point`` (mean 0, variance 1) with its vote and shared donor counts.

    The ideal point is null for legislators who share no bill or donor with any other legislator.
    """
    donor_totals = (
        donations.filter("donor_key IS NOT NULL")
        .groupBy("legislator_id", "donor_key")
        .agg(*named(net="sum(amount)"))
    )
    observations = materialize(
        union_by_name(
            [
                votes.filter(IS_DECIDED).selectExpr(
                    "legislator_id",
                    f"struct({', '.join(BILL)}) AS item",
                    "IF(side = 'yea', 1, -1) AS vote",
                ),
                donor_totals.filter("net > 0").selectExpr(
                    "legislator_id",
                    "struct(donor_key AS bill_id, int(NULL) AS vote_year) AS item",
                ),
            ]
        )
    )
    # Jitter legislators in neither party to break symmetry, so that even a nonpartisan chamber can be fitted.
    init_expr = "CASE party_affiliation WHEN 'Republican' THEN 1D WHEN 'Democrat' THEN -1D ELSE xxhash64(id) / 1e20D END"
    positions = legislators.selectExpr(
        "id AS legislator_id", f"{init_expr} AS ideal_point"
    )
    for _ in range(iterations):
        positions = _standardize_ideal_points(
            stage(_update_ideal_points(observations, positions))
        )
    legislator_info = legislators.selectExpr(
        "id AS legislator_id", "full_name", "party_affiliation"
    )
    return zero_if_null(
        legislator_info.join(positions, "legislator_id", "left"),
        "votes",
        "shared_donors",
    )


@job
def legislator_ideal_points(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish each legislator's ideal point, estimated jointly from votes and donors."""
    ideal_points = fit_ideal_points(
        read_counted_votes(spark, data_dir),
        read_legislator_donations(spark, data_dir, out_dir),
        read_table(spark, data_dir, "legislators"),
    )
    return open_job_store(spark, out_dir, "legislator_ideal_points").publish(
        "ideal_points", ideal_points
    )
