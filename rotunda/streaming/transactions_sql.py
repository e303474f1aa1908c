"""Expected output of the transaction streams after all input has arrived, in DuckDB SQL over the raw tables."""

from rotunda.functions.rules_sql import name_key, total
from rotunda.plans.funding.ledger_sql import LIVE_DONOR
from rotunda.plans.loads.live_sql import (
    CLEAN_TRANSACTIONS,
    CURRENT_TRANSACTIONS,
    ROUTED_ROWS,
    ROW_DISPOSITIONS,
)

ROUTED_TRANSACTIONS = f"""
SELECT source_sheet, source_row_number, disposition, reason, filing_entity_id, transaction_id, transaction_type,
       transaction_date, transaction_amount
FROM ({ROW_DISPOSITIONS}) LEFT JOIN ({CLEAN_TRANSACTIONS}) USING (source_sheet, source_row_number)"""

WEEKLY_REVIEW_RATES = f"""
SELECT landed_at::DATE - back::INTEGER AS window_start, count(*) AS landed_rows,
       count(*) FILTER (disposition = 'review') AS review_rows,
       count(*) FILTER (disposition = 'excluded') AS excluded_rows,
       review_rows / landed_rows AS review_rate, landed_rows >= 20 AND review_rows > 0.08 * landed_rows AS alert
FROM (SELECT landed_at, disposition, unnest(range(7)) AS back FROM ({ROUTED_ROWS})) GROUP BY 1"""

MONTHLY_TOTALS = f"""
SELECT filing_entity_id, date_trunc('month', transaction_date)::DATE AS month_start, count(*) AS transactions,
       {total("transaction_amount", "transaction_type = 'Contribution'")} AS contributed,
       {total("abs(transaction_amount)", "transaction_type != 'Contribution'")} AS returned,
       (contributed - returned)::DECIMAL(28,2) AS net_amount
FROM ({CURRENT_TRANSACTIONS})
WHERE transaction_type IN ('Contribution', 'Return Contribution') AND filing_entity_id IS NOT NULL GROUP BY 1, 2"""

LARGE_DONOR_ALERTS = f"""
WITH gifts AS (
    SELECT filing_entity_id, {name_key(LIVE_DONOR)} AS donor_key, year(transaction_date)::INTEGER AS txn_year,
           transaction_date, transaction_amount,
           sum(transaction_amount) OVER (PARTITION BY filing_entity_id, donor_key, txn_year
                                         ORDER BY transaction_date) AS so_far
    FROM ({CURRENT_TRANSACTIONS})
    WHERE transaction_type = 'Contribution' AND transaction_amount > 0
      AND filing_entity_id IS NOT NULL AND donor_key IS NOT NULL)
SELECT filing_entity_id, donor_key, txn_year, min(transaction_date) FILTER (so_far >= 1000) AS crossed_on,
       count(*) AS gifts, {total("transaction_amount")} AS total_amount
FROM gifts GROUP BY 1, 2, 3 HAVING total_amount >= 1000"""
