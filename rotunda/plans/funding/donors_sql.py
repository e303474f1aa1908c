"""DuckDB reference queries for the donor reports, run against the raw tables."""

from rotunda.functions.rules_sql import zip5
from rotunda.plans.civic.districts_sql import ZIP_LISTINGS
from rotunda.plans.funding.ledger_sql import LEDGER
from rotunda.plans.loads.live_sql import CLEAN_TRANSACTIONS

_GIFTS = f"(FROM ({LEDGER}) WHERE kind = 'gift' AND amount > 0)"
_HAS_NAME_KEYS = "recipient_key IS NOT NULL AND donor_key IS NOT NULL"

DONOR_RETENTION = f"""
WITH support AS (SELECT recipient_key, list(DISTINCT cycle) AS cycles
                 FROM {_GIFTS} WHERE {_HAS_NAME_KEYS} GROUP BY 1, donor_key),
active AS (SELECT DISTINCT recipient_key, unnest(cycles) AS cycle FROM support)
SELECT recipient_key, cycle, count(*) FILTER (cycle IN cycles) AS donors,
       count(*) FILTER (cycle = list_min(cycles)) AS new_donors,
       count(*) FILTER (cycle IN cycles AND cycle - 2 IN cycles) AS retained_donors,
       donors - new_donors - retained_donors AS regained_donors,
       count(*) FILTER (cycle NOT IN cycles AND cycle - 2 IN cycles) AS lapsed_donors
FROM active JOIN support USING (recipient_key) GROUP BY 1, 2"""

DISTRICT_GIVING = f"""
SELECT district_number, cycle, sum(fraction) AS allocated_gifts, sum(fraction * amount) AS allocated_amount
FROM (SELECT *, 1 / count(*) OVER (PARTITION BY era, source_ref) AS fraction
      FROM {_GIFTS} LEFT JOIN ({ZIP_LISTINGS}) ON zip5 = donor_zip WHERE donor_state = 'ID')
GROUP BY 1, 2"""

DONOR_IDENTITIES = f"""
WITH RECURSIVE people AS (
    SELECT source_sheet, source_row_number, lower(contributor_last_name) AS surname,
           lower(contributor_first_name) AS given, lower(contributor_address_line1) AS address,
           {zip5("contributor_address_zip_code")} AS zip,
           dense_rank() OVER (ORDER BY surname, given, address, zip) AS variant
    FROM ({CLEAN_TRANSACTIONS}) WHERE surname IS NOT NULL AND given IS NOT NULL),
variants AS (SELECT DISTINCT variant, surname, given, address, zip FROM people),
links AS (
    SELECT a.variant, b.variant AS other FROM variants a JOIN variants b USING (surname)
    WHERE a.given = b.given AND a.zip = b.zip OR a.given[1] = b.given[1] AND a.address = b.address),
reached AS (
    SELECT variant, variant AS other FROM variants
    UNION SELECT reached.variant, links.other FROM reached JOIN links ON links.variant = reached.other)
SELECT source_sheet, source_row_number,
       first(source_sheet) OVER (same ORDER BY source_sheet, source_row_number) AS donor_sheet,
       first(source_row_number) OVER (same ORDER BY source_sheet, source_row_number) AS donor_row_number,
       count(DISTINCT variant) OVER same AS donor_variants, count(*) OVER same AS donor_rows
FROM people JOIN (SELECT variant, min(other) AS donor FROM reached GROUP BY 1) USING (variant)
WINDOW same AS (PARTITION BY donor)"""

SIMILAR_DONOR_BASES = f"""
WITH bases AS (
    SELECT *, count(*) OVER (PARTITION BY recipient_key) AS size
    FROM (SELECT DISTINCT recipient_key, donor_key FROM {_GIFTS} WHERE {_HAS_NAME_KEYS}) QUALIFY size >= 5)
SELECT a.recipient_key AS recipient_a, b.recipient_key AS recipient_b, count(*) AS shared_donors,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM bases a JOIN bases b ON a.donor_key = b.donor_key AND a.recipient_key < b.recipient_key
GROUP BY 1, 2, a.size, b.size HAVING similarity >= 0.5"""
