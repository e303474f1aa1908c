"""DuckDB reference queries for the vote reports, run against the raw tables."""

from rotunda.functions.rules_sql import total, trim
from rotunda.plans.funding.links_sql import LEGISLATOR_DONATIONS

COUNTED_VOTES = f"""
SELECT v.id, legislator_id, bill_id, vote_year, vote_category, party_affiliation AS party,
       CASE lower({trim("vote_cast")}) WHEN 'yea' THEN 'yea' WHEN 'nay' THEN 'nay' ELSE 'other' END AS side
FROM notable_votes v JOIN legislators l ON l.id = legislator_id
WHERE bill_id IS NOT NULL AND vote_year IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY legislator_id, bill_id, vote_year ORDER BY v.updated_at DESC NULLS LAST, v.id DESC) = 1"""

ROLL_CALLS = f"""
SELECT bill_id, vote_year, count(*) FILTER (side = 'yea') AS yeas, count(*) FILTER (side = 'nay') AS nays,
       count(*) FILTER (side = 'other') AS other_votes,
       count(*) FILTER (side = 'yea' AND party = 'Republican') AS republican_yeas,
       count(*) FILTER (side = 'nay' AND party = 'Republican') AS republican_nays,
       count(*) FILTER (side = 'yea' AND party = 'Democrat') AS democrat_yeas,
       count(*) FILTER (side = 'nay' AND party = 'Democrat') AS democrat_nays,
       republican_yeas > republican_nays AND democrat_nays > democrat_yeas
           OR republican_yeas < republican_nays AND democrat_nays < democrat_yeas AS party_split
FROM ({COUNTED_VOTES}) GROUP BY 1, 2"""

VOTING_RECORDS = f"""
WITH counted AS ({COUNTED_VOTES}),
lined AS (
    SELECT legislator_id, side, (
        SELECT CASE sign(avg((o.side = 'yea')::INTEGER) - 0.5) WHEN 1 THEN 'yea' WHEN -1 THEN 'nay' END FROM counted o
        WHERE o.bill_id = v.bill_id AND o.vote_year = v.vote_year AND o.party = v.party
          AND o.legislator_id != v.legislator_id AND o.side != 'other') AS party_line
    FROM counted v)
SELECT id AS legislator_id, count(side) AS votes, count(*) FILTER (side != 'other') AS decided_votes,
       count(party_line) FILTER (side != 'other') AS line_votes, count(*) FILTER (side = party_line) AS with_party,
       with_party / nullif(line_votes, 0) AS party_line_rate
FROM legislators LEFT JOIN lined ON id = legislator_id GROUP BY id"""

VOTES_WITH_DONORS = f"""
WITH donations AS ({LEGISLATOR_DONATIONS}),
sums AS (
    SELECT legislator_id, cycle, sum(amount) AS everything, sum(amount) FILTER (donor_type = 'PAC') AS pacs
    FROM donations GROUP BY 1, 2),
largest AS (
    SELECT legislator_id, cycle, donor_key, {total("amount")} AS net FROM donations WHERE donor_key IS NOT NULL
    GROUP BY 1, 2, 3 HAVING net > 0
    QUALIFY row_number() OVER (PARTITION BY legislator_id, cycle ORDER BY net DESC, donor_key) = 1)
SELECT legislator_id, bill_id, vote_year, vote_category, side, coalesce(everything, 0)::DECIMAL(28,2) AS cycle_amount,
       coalesce(pacs, 0)::DECIMAL(28,2) AS pac_amount, donor_key AS top_donor, net AS top_donor_amount
FROM (SELECT *, vote_year + vote_year % 2 AS cycle FROM ({COUNTED_VOTES}))
LEFT JOIN sums USING (legislator_id, cycle) LEFT JOIN largest USING (legislator_id, cycle)"""

DONOR_VOTE_ALIGNMENT = f"""
WITH decided AS (
    SELECT legislator_id, vote_category, (side = 'yea')::INTEGER AS yea FROM ({COUNTED_VOTES})
    WHERE side != 'other' AND vote_category IS NOT NULL),
funded AS (
    SELECT donor_key, legislator_id FROM ({LEGISLATOR_DONATIONS})
    WHERE donor_key IS NOT NULL AND donor_type IN ('PAC', 'Company') GROUP BY 1, 2 HAVING sum(amount) > 0),
blocs AS (
    SELECT donor_key, vote_category, list(DISTINCT legislator_id) AS members, count(*) AS funded_votes,
           avg(yea) AS funded_yea_rate
    FROM funded JOIN decided USING (legislator_id) GROUP BY 1, 2 HAVING len(members) >= 3)
SELECT donor_key, vote_category, len(members) AS funded_legislators, funded_votes, funded_yea_rate,
       (SELECT avg(yea) FROM decided d WHERE d.vote_category = blocs.vote_category AND d.legislator_id NOT IN members)
           AS other_yea_rate
FROM blocs"""
