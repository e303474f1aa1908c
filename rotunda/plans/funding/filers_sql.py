"""DuckDB reference queries for the filer reports, run against the raw tables."""

from rotunda.functions.rules_sql import name_key, total
from rotunda.plans.funding.ledger_sql import LIVE_DONOR
from rotunda.plans.loads.legacy_sql import DONATIONS
from rotunda.plans.loads.live_sql import CURRENT_TRANSACTIONS

LOAN_POSITIONS = f"""
WITH loans AS (
    SELECT filing_entity_id, coalesce({name_key(LIVE_DONOR)}, '') AS lender_key, transaction_type AS kind,
           transaction_date, coalesce(transaction_amount, total_loan_amount, 0) AS worth
    FROM ({CURRENT_TRANSACTIONS}) WHERE transaction_type LIKE '%Loan%' AND filing_entity_id IS NOT NULL)
SELECT filing_entity_id, lender_key,
       {total("worth", "kind = 'Loan Received'")} AS received, {total("worth", "kind = 'Loan Forgiven'")} AS forgiven,
       last(worth ORDER BY transaction_date, worth) FILTER (kind = 'Outstanding Loan') AS carried_balance,
       max(transaction_date) FILTER (kind = 'Outstanding Loan') AS carried_on,
       carried_on IS NOT NULL AND count(*) FILTER (kind = 'Loan Received') = 0 AS carried_only
FROM loans GROUP BY 1, 2"""

UNNAMED_CONTRIBUTIONS = f"""
WITH gifts AS (
    SELECT filing_entity_id, year(transaction_date)::INTEGER AS txn_year, transaction_amount AS amount,
           contributor_type IS NULL AND contributor_last_name IS NULL AND contributor_company_name IS NULL AS unnamed,
           CASE transaction_sub_type WHEN 'Anonymous' THEN false WHEN 'Interest' THEN false
                WHEN 'Unitemized' THEN unnamed AND amount >= 50 ELSE unnamed END AS unexplained
    FROM ({CURRENT_TRANSACTIONS}) WHERE transaction_type = 'Contribution' AND filing_entity_id IS NOT NULL)
SELECT filing_entity_id, txn_year, count(*) AS contributions, {total("amount")} AS total_amount,
       count(*) FILTER (unnamed) AS unnamed_rows, {total("amount", "unnamed")} AS unnamed_amount,
       count(*) FILTER (unexplained) AS unexplained_rows, {total("amount", "unexplained")} AS unexplained_amount
FROM gifts GROUP BY 1, 2"""

LATE_FILINGS = f"""
WITH donations AS (FROM ({DONATIONS}) WHERE to_pk_id IS NOT NULL),
filed AS (
    SELECT to_pk_id, report_id, (min(report_submit_date)::DATE - min(report_due_date)::DATE)::INTEGER AS delay
    FROM (SELECT to_pk_id, report_id, report_submit_date, report_due_date FROM donations
          UNION ALL SELECT to_pk_id, report2_id, report2_submit_date, report2_due_date FROM donations)
    WHERE report_id IS NOT NULL GROUP BY 1, 2),
delayed AS (
    SELECT to_pk_id, sum(amount) AS amount FROM donations d
    WHERE EXISTS (FROM filed f
                  WHERE f.to_pk_id = d.to_pk_id AND f.report_id IN (d.report_id, d.report2_id) AND delay > 0)
    GROUP BY 1)
SELECT to_pk_id, count(*) AS reports, count(*) FILTER (delay > 0) AS late_reports,
       count(*) FILTER (delay IS NULL) AS undated_reports, max(delay) FILTER (delay > 0) AS worst_delay,
       coalesce(any_value(amount), 0)::DECIMAL(28,2) AS late_amount
FROM filed LEFT JOIN delayed USING (to_pk_id) GROUP BY 1"""
