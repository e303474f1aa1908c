"""DuckDB reference queries over the raw tables for the jobs that link recipients to legislators."""

from rotunda.functions.rules_sql import name_key, total
from rotunda.plans.funding.ledger_sql import LEDGER

_KEYS = f"(SELECT id, {name_key('full_name')} AS legislator_key FROM legislators)"

RECIPIENT_LINKS = f"""
WITH recipients AS (
    SELECT recipient_key, count(*) AS ledger_rows, {total("amount", "kind != 'loan'")} AS net_amount
    FROM ({LEDGER}) WHERE recipient_key IS NOT NULL GROUP BY 1)
SELECT recipient_key, count(id) AS matches,
       CASE count(id) WHEN 0 THEN 'unmatched' WHEN 1 THEN 'linked' ELSE 'ambiguous' END AS link_status,
       CASE count(id) WHEN 1 THEN min(id) END AS legislator_id, ledger_rows, net_amount
FROM recipients LEFT JOIN {_KEYS} ON recipient_key = legislator_key
GROUP BY recipient_key, ledger_rows, net_amount"""

LEGISLATOR_DONATIONS = f"""
SELECT id AS legislator_id, ledger.*
FROM ({LEDGER}) ledger
JOIN (FROM {_KEYS} QUALIFY count(*) OVER (PARTITION BY legislator_key) = 1) ON recipient_key = legislator_key
WHERE kind != 'loan'"""

NEAR_MATCHES = f"""
SELECT r AS recipient_key, id AS legislator_id, k AS legislator_key,
       count(*) OVER (PARTITION BY r) AS suggestions, net_amount
FROM (SELECT recipient_key AS r, net_amount FROM ({RECIPIENT_LINKS}) WHERE link_status = 'unmatched')
JOIN (SELECT id, legislator_key AS k FROM {_KEYS}) ON abs(length(r) - length(k)) <= 1
WHERE list_bool_or([
    r[:i] = k[:i] AND (r[i + 2:] = k[i + 2:] OR r[i + 1:] = k[i + 2:] OR r[i + 2:] = k[i + 1:])
    FOR i IN range(length(r) + 1)])"""
