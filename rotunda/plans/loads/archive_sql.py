"""DuckDB reference queries that compute the archive jobs' expected output from the raw tables."""

from rotunda.functions.rules_sql import (
    clean_archive_state,
    clean_archive_zip,
    clean_text,
    date,
    parse_decimal,
    parse_integer,
    is_postal,
    parse_money,
    total,
)
from rotunda.schemas import ARCHIVE_CELLS

STANDARD_CONTRIBUTIONS = f"""
WITH tidy AS (
    SELECT source_sheet, source_row_number, {parse_integer("source_sheet")} AS report_year,
           {", ".join(f"{clean_text(column)} AS {column}" for column in ARCHIVE_CELLS)}
    FROM archive_rows),
typed AS (
    SELECT * REPLACE (
        CASE party WHEN 'REP' THEN 'Republican' WHEN 'DEM' THEN 'Democratic' WHEN 'LIB' THEN 'Libertarian'
            WHEN 'CON' THEN 'Constitution' WHEN 'IND' THEN 'Independent' WHEN 'NON' THEN 'Non-Partisan'
            WHEN 'Non-partisan' THEN 'Non-Partisan' WHEN 'NAT' THEN 'Natural Law' WHEN 'REF' THEN 'Reform'
            WHEN 'UNI' THEN 'Reform' WHEN 'UNK' THEN 'Unknown' ELSE party END AS party,
        {date("contr_date")} AS contr_date,
        {parse_money("contr_amount")} AS contr_amount,
        regexp_replace(contributor_city, '^(Spokane|Cranbury|Milwaukee),$', '\\1') AS contributor_city,
        {clean_archive_state("contributor_state")} AS contributor_state,
        {clean_archive_zip("contributor_zipcode")} AS contributor_zipcode,
        CASE WHEN election IN ('G', 'g', 'General') THEN 'General'
             WHEN election IN ('P', 'p', 'Primary') THEN 'Primary' END AS election,
        TRY_CAST(trunc({parse_decimal("election_year", "DOUBLE")}) AS INTEGER) AS election_year)
    FROM tidy)
SELECT * EXCLUDE (contr_type, contr_cp),
       CASE WHEN lower(cand_last) = lower(contr_last) AND cand_last != ''
             AND lower(coalesce(cand_first, '')) = lower(coalesce(contr_first, '')) THEN 'Self'
            ELSE coalesce(contr_cp, '') END AS contributor_type,
       CASE WHEN contr_amount < 0 THEN 'Returned Contribution'
            WHEN contr_type IN ('L', 'Loan') THEN 'Loan' ELSE 'Contribution' END AS transaction_type,
       CASE WHEN contr_amount < 0 AND contr_type IN ('L', 'Loan') THEN 'Loan Repayment'
            WHEN contr_amount < 0 THEN 'Returned Contribution'
            WHEN contr_type IN ('L', 'Loan') THEN 'Loan'
            WHEN contr_type IN ('I', 'In Kind') THEN 'In-Kind' ELSE 'Itemized' END AS transaction_sub_type,
       CASE WHEN abs(year(contr_date) - report_year) > 2
            THEN 'ContrDate falls more than 2 years outside of report year' END AS contr_date_discrepancy
FROM typed"""

CLASSIFIED_CONTRIBUTIONS = f"""
SELECT source_sheet, source_row_number, party, election, election_year, contributor_type, transaction_type,
       transaction_sub_type
FROM ({STANDARD_CONTRIBUTIONS})"""

YEAR_QUALITY = f"""
SELECT report_year, count(*) AS total_rows, {total("contr_amount")} AS net_amount,
       count(*) - count(DISTINCT contents) AS repeated_rows, count(*) - count(contr_date) AS undated_rows,
       count(contr_date_discrepancy) AS misdated_rows, count(*) - count(contr_amount) AS rows_without_amount,
       count(*) FILTER (NOT {is_postal("contributor_state")}) AS rows_without_state,
       count(*) - count(contributor_zipcode) AS rows_without_zip
FROM (SELECT * EXCLUDE (source_sheet, source_row_number) FROM ({STANDARD_CONTRIBUTIONS})) contents
GROUP BY report_year"""
