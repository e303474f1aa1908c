"""Expected output of the page stream after all input has arrived, in DuckDB SQL over the raw tables."""

from rotunda.plans.loads.legacy_sql import DONATIONS, PAGE_MANIFEST

PULL_PROGRESS = f"""
WITH pages AS ({PAGE_MANIFEST}),
pulls AS (
    SELECT pull_id, count(*) AS pages_landed, count(*) FILTER (accepted) AS pages_accepted,
           count(*) FILTER (accepted AND page_state = 'full')::INTEGER + 1 AS page_number
    FROM pages GROUP BY 1),
loaded AS (SELECT pull_id, count(*) AS records, sum(amount) AS amount FROM ({DONATIONS}) GROUP BY 1)
SELECT pull_id, pages_landed, pages_accepted, coalesce(records, 0) AS records_loaded,
       coalesce(amount, 0)::DECIMAL(28,2) AS loaded_amount, page_number AS stop_page,
       CASE WHEN page_state = 'unreadable' THEN 'failed' WHEN page_state IS NULL THEN 'waiting'
            ELSE 'complete' END AS pull_status
FROM pulls LEFT JOIN loaded USING (pull_id) LEFT JOIN pages USING (pull_id, page_number)"""
