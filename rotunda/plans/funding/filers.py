"""Filer reports: loan positions, contributions from undisclosed donors, and late filings."""

from pyspark.sql import DataFrame, SparkSession

from rotunda.catalog import job
from rotunda.expressions import with_columns, sql_literals, named
from rotunda.functions.names import name_key
from rotunda.functions.numbers import money_sum
from rotunda.operators.joins import lookup
from rotunda.operators.shaping import union_by_name
from rotunda.plans.funding.eras import LIVE_DONOR
from rotunda.plans.loads.legacy import read_donations
from rotunda.plans.loads.live import BALANCE_TYPES
from rotunda.plans.loads.live_updates import read_current_transactions
from rotunda.session import materialize

# Contributions at or above this dollar amount must disclose the donor.
DISCLOSURE_LIMIT = 50

_REPORT_SLOTS = ("report", "report2")
_REPORT_FIELDS = tuple(
    f"{prefix}_{field}"
    for prefix in _REPORT_SLOTS
    for field in ("id", "submit_date", "due_date")
)


def summarize_loans(transactions: DataFrame) -> DataFrame:
    """Return received and forgiven loan totals and the latest outstanding balance per filer and lender.

    Every report restates the outstanding balance, so balances are never summed or counted as new loans.
    """
    loans = with_columns(
        transactions.filter(
            f"filing_entity_id IS NOT NULL AND transaction_type IN ('Loan Received', {sql_literals(BALANCE_TYPES)})"
        ),
        lender_key=f"coalesce({name_key(LIVE_DONOR)}, '')",
        value="coalesce(transaction_amount, total_loan_amount, 0)",
        is_received="transaction_type = 'Loan Received'",
        is_carried="transaction_type = 'Outstanding Loan'",
    )
    latest_balance_expr = "max(IF(is_carried, struct(transaction_date, value), NULL))"
    return loans.groupBy("filing_entity_id", "lender_key").agg(
        *named(
            received=money_sum("value", "is_received"),
            forgiven=money_sum("value", "transaction_type = 'Loan Forgiven'"),
            carried_balance=f"{latest_balance_expr}.value",
            carried_on=f"{latest_balance_expr}.transaction_date",
            carried_only="bool_or(is_carried) AND NOT bool_or(is_received)",
        )
    )


def audit_unnamed_donors(transactions: DataFrame) -> DataFrame:
    """Count and sum all, undisclosed, and non-exempt undisclosed contributions per filer and year."""
    is_unnamed = "coalesce(contributor_type, contributor_last_name, contributor_company_name) IS NULL"
    is_exempt = f"""transaction_sub_type IN ('Anonymous', 'Interest')
        OR transaction_sub_type = 'Unitemized' AND transaction_amount < {DISCLOSURE_LIMIT}"""
    contributions = with_columns(
        transactions.filter(
            "transaction_type = 'Contribution' AND filing_entity_id IS NOT NULL"
        ),
        txn_year="year(transaction_date)",
        unnamed=is_unnamed,
        unexplained=f"{is_unnamed} AND ({is_exempt}) IS NOT TRUE",
    )
    return contributions.groupBy("filing_entity_id", "txn_year").agg(
        *named(
            contributions="count(*)",
            total_amount=money_sum("transaction_amount"),
            unnamed_rows="count_if(unnamed)",
            unnamed_amount=money_sum("transaction_amount", "unnamed"),
            unexplained_rows="count_if(unexplained)",
            unexplained_amount=money_sum("transaction_amount", "unexplained"),
        )
    )


def summarize_late_filings(donations: DataFrame) -> DataFrame:
    """Return total, late and undated report counts and the amount reported late per legacy recipient.

    A donation references up to two reports. Donations are pre-aggregated by report pair, so later
    steps run at report level and an amount is counted once even if both of its reports are late.
    """
    date_exprs = {
        f"{prefix}_{date_type}": f"date(min({prefix}_{date_type}_date))"
        for prefix in _REPORT_SLOTS
        for date_type in ("submit", "due")
    }
    report_pairs = materialize(
        donations.filter(
            "to_pk_id IS NOT NULL AND coalesce(report_id, report2_id) IS NOT NULL"
        )
        .groupBy("to_pk_id", "report_id", "report2_id")
        .agg(*named(amount="sum(amount)", **date_exprs))
    )
    report_structs = ", ".join(
        f"struct({prefix}_id AS report, {prefix}_submit AS submit, {prefix}_due AS due)"
        for prefix in _REPORT_SLOTS
    )
    exploded_reports = report_pairs.selectExpr(
        "*", f"inline(array({report_structs}))"
    ).filter("report IS NOT NULL")
    report_delays = exploded_reports.groupBy("to_pk_id", "report").agg(
        *named(delay="datediff(min(submit), min(due))")
    )
    late_pairs = lookup(
        exploded_reports,
        report_delays.filter("delay > 0"),
        ["to_pk_id", "report"],
        "semi",
    ).selectExpr("to_pk_id", "report_id", "report2_id", "amount")
    return (
        union_by_name([report_delays, late_pairs.distinct()])
        .groupBy("to_pk_id")
        .agg(
            *named(
                reports="count(report)",
                late_reports="count_if(delay > 0)",
                undated_reports="count(report) - count(delay)",
                worst_delay="max(IF(delay > 0, delay, NULL))",
                late_amount=money_sum("amount"),
            )
        )
    )


@job
def loan_positions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Summarize loans received, loans forgiven and outstanding balances per filer and lender."""
    return summarize_loans(read_current_transactions(spark, data_dir, out_dir))


@job
def undisclosed_donor_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Summarize each filer's contributions from undisclosed donors, reporting non-exempt ones separately."""
    return audit_unnamed_donors(read_current_transactions(spark, data_dir, out_dir))


@job
def late_filing_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report each recipient's late filings, maximum delay and total amount reported late."""
    return summarize_late_filings(
        read_donations(
            spark, data_dir, out_dir, ("to_pk_id", "amount", *_REPORT_FIELDS)
        )
    )
