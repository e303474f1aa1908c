"""DuckDB reference queries that compute the expected results of the live transaction jobs from the raw tables."""

from rotunda.functions.rules_sql import (
    clean_text,
    date,
    parse_integer,
    clean_live_state,
    clean_live_zip,
    parse_money,
    trim,
)
from rotunda.schemas import LIVE_CELLS

_CELLS = ", ".join(LIVE_CELLS)
_NAMES = str(list(LIVE_CELLS))
_MARKER = "repeat(chr(65533), 2)"

_REPAIRED = f"""
WITH listed AS (SELECT *, [{_CELLS}] AS raw FROM live_rows),
marked AS (SELECT *, list_position([starts_with(cell, {_MARKER}) FOR cell IN raw], true) AS m FROM listed),
shifted AS (
    SELECT *, CASE WHEN m > 1
        THEN raw[:m - 2] || [concat(raw[m - 1], '''', replace(raw[m], {_MARKER}, ''))] || raw[m + 1:] || [overflow[1]]
        ELSE raw END AS cells
    FROM marked)
SELECT source_sheet, source_row_number, landed_at, {_NAMES}[m] AS split_column, cells,
       CASE WHEN m IS NULL THEN overflow END AS overflow,
       {", ".join(f"cells[{index}] AS {col}" for index, col in enumerate(LIVE_CELLS, start=1))}
FROM shifted"""

_PATCHED_CELLS = ", ".join(
    f"CASE WHEN '{col}' IN fields THEN new_values[list_position(fields, '{col}')] ELSE {col} END AS {col}"
    for col in LIVE_CELLS
)


def _routed_rows_sql(corrections: str = "live_corrections") -> str:
    return rf"""
    WITH fixes AS (
        SELECT source_sheet, source_row_number,
               list(field_name ORDER BY field_name) AS fields, list(new_value ORDER BY field_name) AS new_values
        FROM {corrections} GROUP BY ALL),
    patched AS (
        SELECT source_sheet, source_row_number, landed_at, split_column, overflow, {_PATCHED_CELLS},
               coalesce(list_has_any(fields, {_NAMES}), false) AS is_patched,
               coalesce('exclusion_reason' IN fields, false) AS is_excluded,
               new_values[list_position(fields, 'exclusion_reason')] AS exclusion_reason
        FROM ({_REPAIRED}) LEFT JOIN fixes USING (source_sheet, source_row_number)),
    checked AS (
        SELECT *, {trim("transaction_type")} AS kind, concat_ws('; ',
            CASE WHEN {trim("transaction_id")} SIMILAR TO '\d+' THEN NULL
                 ELSE 'Transaction Id missing or not numeric' END,
            CASE WHEN kind IN ('Contribution', 'Loan Received', 'Return Contribution', 'Loan Forgiven',
                               'Outstanding Loan') THEN NULL
                 ELSE 'Transaction Type not recognized' END,
            CASE WHEN {date("transaction_date")} IS NULL THEN 'Transaction Date missing or unparseable' END,
            CASE WHEN kind IN ('Contribution', 'Loan Received', 'Return Contribution')
                  AND {parse_money("transaction_amount")} IS NULL THEN 'Transaction Amount missing or unparseable' END,
            CASE WHEN NOT is_patched AND list_count(overflow) > 0 THEN 'Row has data spilling past expected columns' END
        ) AS failures FROM patched)
    SELECT *, CASE WHEN is_excluded THEN 'excluded' WHEN failures = '' THEN 'clean' ELSE 'review' END AS disposition,
           CASE WHEN is_excluded THEN exclusion_reason ELSE nullif(failures, '') END AS reason
    FROM checked"""


ROUTED_ROWS = _routed_rows_sql()

LANDED_TRANSACTIONS = f"""
WITH tidy AS (
    SELECT {", ".join(f"nullif({clean_text(col)}, '') AS {col}" for col in LIVE_CELLS)},
           source_row_number, source_sheet, {parse_integer("source_sheet")} AS report_year, landed_at
    FROM ({ROUTED_ROWS}) WHERE disposition = 'clean')
SELECT * REPLACE (
    TRY_CAST(transaction_id AS BIGINT) AS transaction_id,
    {clean_live_state("contributor_address_state")} AS contributor_address_state,
    {clean_live_zip("contributor_address_zip_code")} AS contributor_address_zip_code,
    {date("transaction_date")} AS transaction_date,
    {parse_money("transaction_amount")} AS transaction_amount,
    {parse_money("loan_interest_amount")} AS loan_interest_amount,
    {parse_money("total_loan_amount")} AS total_loan_amount,
    tidy.election_year AS election_type,
    tidy.election_type AS election_year)
FROM tidy"""

CLEAN_TRANSACTIONS = f"SELECT * EXCLUDE (landed_at) FROM ({LANDED_TRANSACTIONS})"

SPLIT_REPAIRS = f"""
SELECT source_sheet, source_row_number, split_column, {_CELLS} FROM ({_REPAIRED}) WHERE split_column IS NOT NULL"""

PATCH_OUTCOMES = f"""
SELECT source_sheet, source_row_number, field_name, cells[list_position({_NAMES}, field_name)] AS old_value, new_value,
       CASE WHEN cells IS NULL THEN 'no_row'
            WHEN field_name = 'exclusion_reason' THEN 'excluded'
            WHEN field_name NOT IN {_NAMES} THEN 'unknown_field'
            WHEN old_value IS NOT DISTINCT FROM new_value THEN 'unchanged'
            ELSE 'changed' END AS outcome
FROM live_corrections LEFT JOIN ({_REPAIRED}) USING (source_sheet, source_row_number)"""

ROW_DISPOSITIONS = (
    f"SELECT source_sheet, source_row_number, disposition, reason FROM ({ROUTED_ROWS})"
)

DISPOSITION_COUNTS = f"""
SELECT source_sheet,
       count(*) FILTER (disposition = 'clean') AS clean_rows,
       count(*) FILTER (disposition = 'review') AS review_rows,
       count(*) FILTER (disposition = 'excluded') AS excluded_rows,
       count(*) AS total_rows, count(split_column) AS repaired_rows, count(*) FILTER (is_patched) AS patched_rows
FROM ({ROUTED_ROWS}) GROUP BY ROLLUP (source_sheet)"""

_LATEST_REVIEW_DATE = "(SELECT max(reviewed_on) FROM live_corrections)"

REPLAYED_ROWS = f"""
SELECT source_sheet, source_row_number, b.disposition AS disposition_before, b.reason AS reason_before,
       a.disposition AS disposition_after, a.reason AS reason_after
FROM (SELECT DISTINCT source_sheet, source_row_number FROM live_corrections WHERE reviewed_on = {_LATEST_REVIEW_DATE})
JOIN ({_routed_rows_sql(f"(FROM live_corrections WHERE reviewed_on < {_LATEST_REVIEW_DATE})")}) b
    USING (source_sheet, source_row_number)
JOIN ({ROUTED_ROWS}) a USING (source_sheet, source_row_number)"""

_COMPARED_VALUES = "to_json({'type': transaction_type, 'date': transaction_date, 'amount': transaction_amount::VARCHAR})"
_NEWEST_FIRST = "landed_at DESC, source_sheet DESC, source_row_number DESC"

CURRENT_TRANSACTIONS = f"""
SELECT * EXCLUDE (landed_at), count(*) OVER same AS statements,
       count(DISTINCT {_COMPARED_VALUES}) OVER same > 1 AS conflicting
FROM ({LANDED_TRANSACTIONS})
WINDOW same AS (PARTITION BY filing_entity_id, transaction_id)
QUALIFY row_number() OVER (same ORDER BY {_NEWEST_FIRST}) = 1"""

REFRESHED_TRANSACTIONS = f"""
WITH latest_per_side AS (
    SELECT *, landed_at >= (SELECT date_trunc('month', max(landed_at)) FROM live_rows) AS is_new,
           {_COMPARED_VALUES} AS substance
    FROM ({LANDED_TRANSACTIONS})
    QUALIFY row_number() OVER (PARTITION BY filing_entity_id, transaction_id, is_new ORDER BY {_NEWEST_FIRST}) = 1)
SELECT source_sheet, source_row_number, filing_entity_id, transaction_id, transaction_type, transaction_date,
       transaction_amount,
       CASE WHEN NOT is_new THEN 'kept'
            WHEN lead(substance) OVER same IS NULL THEN 'inserted'
            WHEN lead(substance) OVER same != substance THEN 'updated'
            ELSE 'restated' END AS merge_action
FROM latest_per_side
WINDOW same AS (PARTITION BY filing_entity_id, transaction_id ORDER BY is_new DESC)
QUALIFY row_number() OVER same = 1"""

# The review worklist without row provenance, which is only available from the source files.
REVIEW_WORKLIST = f"""
WITH notes AS (
    SELECT source_sheet, source_row_number,
           list(field_name ORDER BY field_name) AS names, list(outcome ORDER BY field_name) AS outcomes
    FROM ({PATCH_OUTCOMES}) GROUP BY ALL)
SELECT source_sheet, source_row_number, coalesce(disposition, 'no_row') AS disposition, reason, split_column,
       coalesce(names, []) AS correction_fields, coalesce(outcomes, []) AS correction_outcomes
FROM ({ROUTED_ROWS}) FULL JOIN notes USING (source_sheet, source_row_number)
WHERE disposition != 'clean' OR split_column IS NOT NULL OR names IS NOT NULL"""
