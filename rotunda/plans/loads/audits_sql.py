"""DuckDB reference queries that compute the raw value audits' expected output from the raw tables."""

from rotunda.functions import rules_sql as rules


def _raw_value_counts_sql(live_column: str, archive_column: str) -> str:
    return f"""(
    SELECT era, raw_text, {rules.clean_text("raw_text")} AS cell, count(*) AS row_count
    FROM (SELECT 'live' AS era, {live_column} AS raw_text FROM live_rows
          UNION ALL SELECT 'archive', {archive_column} FROM archive_rows)
    WHERE raw_text IS NOT NULL GROUP BY ALL)"""


DATE_SPELLINGS = f"""
SELECT era, raw_text, {rules.date("raw_text")} AS parsed_date, row_count
FROM {_raw_value_counts_sql("transaction_date", "contr_date")}"""

MONEY_SPELLINGS = f"""
SELECT column_name, raw_text, {rules.parse_money("raw_text")} AS parsed_amount, count(*) AS row_count
FROM (SELECT 'transaction_amount' AS column_name, transaction_amount AS raw_text FROM live_rows
      UNION ALL SELECT 'loan_interest_amount', loan_interest_amount FROM live_rows
      UNION ALL SELECT 'total_loan_amount', total_loan_amount FROM live_rows
      UNION ALL SELECT 'contr_amount', contr_amount FROM archive_rows)
WHERE raw_text IS NOT NULL GROUP BY ALL"""

STATE_SPELLINGS = f"""
SELECT era, raw_text,
       CASE era WHEN 'live' THEN {rules.clean_live_state("cell")} ELSE {rules.clean_archive_state("cell")} END AS state_code,
       {rules.is_postal("state_code")} AS is_postal, row_count
FROM {_raw_value_counts_sql("contributor_address_state", "contributor_state")}"""

ZIP_SPELLINGS = f"""
SELECT era, raw_text,
       CASE era WHEN 'live' THEN {rules.clean_live_zip("cell")} ELSE {rules.clean_archive_zip("cell")} END AS zip_code, row_count
FROM {_raw_value_counts_sql("contributor_address_zip_code", "contributor_zipcode")}"""
