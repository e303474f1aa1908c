"""DuckDB reference query for the filer directory, run against the raw tables."""

from rotunda.functions.rules_sql import name_key, trim
from rotunda.plans.loads.legacy_sql import DONATIONS
from rotunda.plans.loads.live_sql import CURRENT_TRANSACTIONS

_LATEST_TEXT_EXPRS = ", ".join(
    f"first({trim(name)} ORDER BY day DESC, {trim(name)}) FILTER ({trim(name)} != '') AS {name}"
    for name in (
        "filer_name",
        "filer_type",
        "campaign_name",
        "office_name",
        "district_name",
        "party_code",
        "treasurer_name",
        "status",
    )
)

FILERS = f"""
WITH mentions AS (
    SELECT 'legacy' AS era, to_pk_id AS filer_id, date::DATE AS day, to_display_name AS filer_name,
           to_entity_type AS filer_type, to_office_name AS office_name, to_district_name AS district_name,
           to_party_code AS party_code, to_treasurer_name AS treasurer_name, to_status AS status
    FROM ({DONATIONS})
    UNION ALL BY NAME
    SELECT 'live' AS era, filing_entity_id AS filer_id, transaction_date AS day, filing_entity_name AS filer_name,
           registration_type AS filer_type, campaign_name
    FROM ({CURRENT_TRANSACTIONS})),
filers AS (
    SELECT filer_id, {_LATEST_TEXT_EXPRS}, list_sort(list_distinct(list(key))) AS name_keys, NULL AS legislator_id,
           count(*) FILTER (era = 'legacy') AS legacy_rows, count(*) FILTER (era = 'live') AS live_rows,
           min(day) AS first_date, max(day) AS last_date
    FROM (SELECT *, {name_key("filer_name")} AS key FROM mentions) WHERE filer_id IS NOT NULL GROUP BY filer_id),
people AS MATERIALIZED (SELECT id, {name_key("full_name")} AS key FROM legislators)
SELECT * REPLACE (
    (SELECT CASE WHEN count(*) = 1 THEN min(id) END FROM people WHERE list_contains(name_keys, key)) AS legislator_id)
FROM filers"""
