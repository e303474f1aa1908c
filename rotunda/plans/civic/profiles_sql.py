"""DuckDB reference query for the legislator profiles job, run against the raw tables."""

from rotunda.functions.rules_sql import total
from rotunda.plans.civic.districts_sql import DISTRICT_MIRROR, TENURE_CHANGES
from rotunda.plans.civic.votes_sql import VOTING_RECORDS
from rotunda.plans.funding.legislators_sql import FUNDING_BY_ORIGIN, TOP_DONORS
from rotunda.plans.funding.links_sql import LEGISLATOR_DONATIONS
from rotunda.plans.people.research_sql import RESEARCH

PROFILES = f"""
WITH funded AS (
    SELECT id AS legislator_id, full_name, chamber, district_number, party_affiliation, total_terms, occupation,
           {total("amount")} AS net_amount, {total("amount", "donor_type = 'PAC'")} AS pac_amount,
           count(DISTINCT donor_key) AS donors
    FROM legislators LEFT JOIN ({LEGISLATOR_DONATIONS}) d ON id = d.legislator_id GROUP BY ALL),
leaders AS (SELECT legislator_id, list(donor_key ORDER BY donor_rank) AS names FROM ({TOP_DONORS}) GROUP BY 1)
SELECT legislator_id, full_name, chamber, district_number, party_affiliation, total_terms, occupation, birth_year,
       birthplace, net_amount, pac_amount, donors, out_of_state_share, coalesce(names, []) AS top_donors, votes,
       party_line_rate, age_gap, difference AS income_change
FROM funded
LEFT JOIN leaders USING (legislator_id)
LEFT JOIN ({RESEARCH}) USING (legislator_id)
LEFT JOIN ({FUNDING_BY_ORIGIN}) USING (legislator_id)
LEFT JOIN ({VOTING_RECORDS}) USING (legislator_id)
LEFT JOIN ({DISTRICT_MIRROR}) USING (legislator_id)
LEFT JOIN (FROM ({TENURE_CHANGES}) WHERE metric = 'median_household_income') USING (legislator_id)"""
