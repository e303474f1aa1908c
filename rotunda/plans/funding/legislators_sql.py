"""DuckDB reference queries over the raw tables for the legislator funding reports."""

from rotunda.functions.rules_sql import total
from rotunda.plans.civic.districts_sql import ZIP_LISTINGS
from rotunda.plans.funding.links_sql import LEGISLATOR_DONATIONS

FUNDING_SOURCES = f"""
SELECT legislator_id, cycle AS election_year, donor_key AS donor_name, {total("amount")} AS donor_amount,
       count(*) AS donations,
       first(donor_type ORDER BY txn_date DESC, donor_type) FILTER (donor_type IS NOT NULL) AS donor_type,
       first(donor_state ORDER BY txn_date DESC, donor_state) FILTER (donor_state IS NOT NULL) = 'ID' AS donor_in_state
FROM ({LEGISLATOR_DONATIONS}) WHERE donor_key IS NOT NULL GROUP BY 1, 2, 3"""

FUNDING_BY_DONOR_TYPE = f"""
WITH typed AS (
    SELECT legislator_id, cycle, coalesce(donor_type, 'Unknown') AS donor_type, count(*) AS donations,
           count(DISTINCT donor_key) AS donors, {total("amount")} AS net_amount
    FROM ({LEGISLATOR_DONATIONS}) GROUP BY 1, 2, 3)
SELECT typed.*, CASE WHEN whole > 0 THEN net_amount::DOUBLE / whole::DOUBLE END AS share
FROM typed NATURAL JOIN (SELECT legislator_id, cycle, sum(net_amount) AS whole FROM typed GROUP BY 1, 2)"""

FUNDING_BY_ORIGIN = f"""
WITH placed AS (
    SELECT l.id, amount, CASE
        WHEN donor_state IS NULL THEN 'unknown' WHEN donor_state != 'ID' THEN 'outside'
        WHEN EXISTS (FROM ({ZIP_LISTINGS}) z WHERE z.zip5 = donor_zip AND z.district_number = l.district_number)
            THEN 'district'
        ELSE 'state' END AS origin
    FROM legislators l LEFT JOIN ({LEGISLATOR_DONATIONS}) ON legislator_id = l.id)
SELECT id AS legislator_id, {total("amount", "origin = 'district'")} AS in_district_amount,
       {total("amount", "origin = 'state'")} AS rest_of_state_amount,
       {total("amount", "origin = 'outside'")} AS out_of_state_amount,
       {total("amount", "origin = 'unknown'")} AS unknown_amount,
       CASE WHEN sum(amount) - unknown_amount > 0
            THEN out_of_state_amount::DOUBLE / (sum(amount) - unknown_amount)::DOUBLE END AS out_of_state_share
FROM placed GROUP BY id"""

TOP_DONORS = f"""
WITH givers AS (
    SELECT legislator_id, donor_key, {total("amount")} AS net_amount, count(*) AS donations, max(txn_date) AS last_date
    FROM ({LEGISLATOR_DONATIONS}) WHERE donor_key IS NOT NULL GROUP BY 1, 2 HAVING net_amount > 0)
SELECT legislator_id, row_number() OVER (own ORDER BY net_amount DESC, donor_key)::INTEGER AS donor_rank,
       donor_key, net_amount, donations, last_date, net_amount::DOUBLE / sum(net_amount) OVER own::DOUBLE AS share
FROM givers WINDOW own AS (PARTITION BY legislator_id) QUALIFY donor_rank <= 10"""

DASHBOARD_CUBE = f"""
SELECT cycle, party_affiliation, chamber, donor_type, count(*) AS donations, {total("amount")} AS net_amount,
       count(DISTINCT legislator_id) AS legislators, count(DISTINCT donor_key) AS donors
FROM (SELECT * REPLACE (coalesce(party_affiliation, 'Unknown') AS party_affiliation,
                        coalesce(donor_type, 'Unknown') AS donor_type)
      FROM ({LEGISLATOR_DONATIONS}) JOIN legislators ON id = legislator_id)
GROUP BY CUBE (cycle, party_affiliation, chamber, donor_type) HAVING count(*) > 0"""
