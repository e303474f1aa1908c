"""DuckDB reference queries over the raw tables for the alignment, ledger and refund jobs."""

from rotunda.functions.rules_sql import name_key, total, trim, zip5
from rotunda.plans.loads.archive_sql import STANDARD_CONTRIBUTIONS
from rotunda.plans.loads.legacy_sql import DONATIONS
from rotunda.plans.loads.live_sql import LANDED_TRANSACTIONS

LIVE_DONOR = "coalesce(contributor_company_name, concat_ws(' ', contributor_first_name, contributor_last_name))"

_ALIGNED = f"""
WITH stacked AS (
    SELECT 'archive' AS era, source_sheet || ':' || source_row_number AS source_ref, contr_date AS txn_date,
           CASE WHEN transaction_sub_type IN ('Loan', 'Loan Repayment') THEN 'loan'
                WHEN transaction_sub_type = 'Returned Contribution' THEN 'return' ELSE 'gift' END AS kind,
           contr_amount AS amount, concat_ws(' ', cand_first, cand_last) AS recipient,
           concat_ws(' ', contr_first, contr_last) AS donor,
           CASE contributor_type WHEN 'P' THEN 'Individual' WHEN 'C' THEN 'Company'
                ELSE contributor_type END AS donor_type,
           contributor_state AS donor_state, contributor_zipcode AS donor_zip, true AS counted
    FROM ({STANDARD_CONTRIBUTIONS})
    UNION ALL
    SELECT 'legacy', pull_id || ':' || page_number || ':' || record_number, date::DATE,
           CASE donate_type WHEN 'Loan' THEN 'loan' WHEN 'Return' THEN 'return' ELSE 'gift' END,
           amount, to_display_name, from_display_name, from_entity_type, from_state, from_zip,
           date < DATE '2023-12-20'
               AND (id IS NULL OR row_number() OVER (PARTITION BY id ORDER BY pull_id, page_number, record_number) = 1)
    FROM ({DONATIONS})
    UNION ALL
    SELECT 'live', source_sheet || ':' || source_row_number, transaction_date,
           CASE transaction_type WHEN 'Loan Received' THEN 'loan' WHEN 'Return Contribution' THEN 'return'
                WHEN 'Contribution' THEN 'gift' ELSE 'balance' END,
           transaction_amount, filing_entity_name, {LIVE_DONOR}, contributor_type, contributor_address_state,
           contributor_address_zip_code,
           transaction_date >= DATE '2023-12-20' AND row_number() OVER (
               PARTITION BY filing_entity_id, transaction_id
               ORDER BY landed_at DESC, source_sheet DESC, source_row_number DESC) = 1
    FROM ({LANDED_TRANSACTIONS}))
SELECT era, source_ref, txn_date, kind, CASE kind WHEN 'return' THEN -abs(amount) ELSE amount END AS amount,
       nullif({trim("recipient")}, '') AS recipient, nullif({trim("donor")}, '') AS donor,
       nullif({trim("donor_type")}, '') AS donor_type, nullif({trim("upper(donor_state)")}, '') AS donor_state,
       {zip5("donor_zip")} AS donor_zip, counted
FROM stacked"""

ALIGNED_ERAS = f"SELECT * EXCLUDE (counted) FROM ({_ALIGNED})"

LEDGER = f"""
SELECT * EXCLUDE (counted), (year(txn_date) + year(txn_date) % 2)::INTEGER AS cycle,
       {name_key("recipient")} AS recipient_key, {name_key("donor")} AS donor_key
FROM ({_ALIGNED}) WHERE counted AND kind != 'balance' AND txn_date IS NOT NULL AND amount IS NOT NULL"""

MONTHLY_OVERLAP = f"""
WITH keyed AS (
    SELECT era, txn_date, amount,
           to_json([txn_date::VARCHAR, kind, amount::VARCHAR, {name_key("recipient")}, {name_key("donor")}]) AS likeness
    FROM ({ALIGNED_ERAS})
    WHERE era != 'archive' AND txn_date BETWEEN '2023-01-01' AND '2024-01-12'
      AND amount IS NOT NULL AND kind != 'balance'),
numbered AS (SELECT *, row_number() OVER (PARTITION BY likeness, era) AS copy FROM keyed),
paired AS (SELECT *, count(*) OVER (PARTITION BY likeness, copy) = 2 AS has_partner FROM numbered)
SELECT date_trunc('month', txn_date)::DATE AS month_start,
       count(*) FILTER (era = 'legacy') AS legacy_rows, count(*) FILTER (era = 'live') AS live_rows,
       count(*) FILTER (era = 'live' AND has_partner) AS matched_pairs,
       count(*) FILTER (era = 'legacy' AND NOT has_partner) AS legacy_only,
       count(*) FILTER (era = 'live' AND NOT has_partner) AS live_only,
       {total("amount", "era = 'live' AND has_partner")} AS matched_amount
FROM paired GROUP BY 1"""

MONTH_COVERAGE = f"""
WITH ledger AS (SELECT *, date_trunc('month', txn_date)::DATE AS month_start FROM ({LEDGER})),
months AS (
    SELECT unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start
    FROM ledger)
SELECT month_start, count(*) FILTER (era = 'archive') AS archive_rows, count(*) FILTER (era = 'legacy') AS legacy_rows,
       count(*) FILTER (era = 'live') AS live_rows, {total("amount", "kind != 'loan'")} AS net_amount,
       sum(net_amount) OVER (ORDER BY month_start ROWS 11 PRECEDING)::DECIMAL(28,2) AS trailing_amount,
       count(era) = 0 AS is_gap
FROM months LEFT JOIN ledger USING (month_start) GROUP BY month_start"""

REFUNDED_GIFTS = f"""
WITH ledger AS ({LEDGER})
SELECT r.era, r.source_ref, r.txn_date, r.amount, g.era AS gift_era, g.source_ref AS gift_ref, g.amount AS gift_amount,
       (r.txn_date - g.txn_date)::INTEGER AS days_held
FROM (FROM ledger WHERE kind = 'return') r LEFT JOIN (FROM ledger WHERE kind = 'gift') g
    ON g.recipient_key = r.recipient_key AND g.donor_key = r.donor_key
   AND g.txn_date <= r.txn_date AND g.amount >= abs(r.amount)
QUALIFY row_number() OVER (PARTITION BY r.era, r.source_ref
                           ORDER BY g.txn_date DESC, g.amount, g.era, g.source_ref) = 1"""
