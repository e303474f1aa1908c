"""DuckDB reference queries that compute the legacy donation jobs' expected output from the raw tables."""

from rotunda.functions.rules_sql import parse_integer, parse_money, total
from rotunda.schemas import LEGACY_FIELDS

_ASSESSED_PAGES = """
WITH parsed AS (
    SELECT DISTINCT pull_id, page_number, page_limit, CASE WHEN json_valid(body) THEN body END AS document
    FROM legacy_responses),
sized AS (
    SELECT *, coalesce(json_array_length(document, '$.output'), 0)::INTEGER AS record_count,
           CASE WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'unreadable' WHEN record_count = 0 THEN 'empty'
                WHEN record_count < page_limit THEN 'short' ELSE 'full' END AS page_state
    FROM parsed)
SELECT *, page_state IN ('short', 'full') AND page_number - 1 = (
    SELECT count(*) FROM sized earlier
    WHERE earlier.pull_id = sized.pull_id AND earlier.page_number BETWEEN 1 AND sized.page_number - 1
      AND earlier.page_state = 'full') AS accepted
FROM sized"""

PAGE_MANIFEST = f"""
SELECT pull_id, page_number, page_state, record_count, accepted,
       CASE WHEN accepted THEN sum(record_count) OVER (PARTITION BY pull_id, accepted ORDER BY page_number)
       END::BIGINT AS running_records
FROM ({_ASSESSED_PAGES})"""

_RECORDS = f"""
SELECT pull_id, page_number, accepted, unnest(range(1, record_count + 1))::INTEGER AS record_number,
       unnest(json_extract(document, '$.output[*]')) AS record
FROM ({_ASSESSED_PAGES}) WHERE record_count > 0"""


def _typed_field_sql(field: str) -> str:
    text_expr = f"nullif(nullif(json_extract_string(record, '$.{field}'), ''), ' ')"
    if field.endswith("date"):
        timestamp_pattern = (
            r"^(\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?)?)Z?$"
        )
        return f"TRY_CAST(regexp_extract({text_expr}, '{timestamp_pattern}', 1) AS TIMESTAMP)"
    return parse_money(text_expr) if field == "amount" else text_expr


_SCOPED = f"""
SELECT *, nullif(concat_ws('; ',
    CASE WHEN activity_type = 'donate' THEN NULL ELSE 'activity_type' END,
    CASE WHEN amount BETWEEN 1 AND 1000000 THEN NULL ELSE 'amount' END,
    CASE WHEN {parse_integer("elec_year")} BETWEEN 2019 AND 2026 THEN NULL ELSE 'elec_year' END,
    CASE WHEN date >= '2020-01-01 07:00:00' AND date < '2027-01-01 07:00:00' THEN NULL ELSE 'date' END
), '') AS failed_fields
FROM (SELECT pull_id, page_number, record_number,
             {", ".join(f"{_typed_field_sql(field)} AS {field}" for field in (*LEGACY_FIELDS, "activity_type"))}
      FROM ({_RECORDS}) WHERE accepted)"""

DONATIONS = f"SELECT * EXCLUDE (activity_type, failed_fields) FROM ({_SCOPED}) WHERE failed_fields IS NULL"

SCOPE_FAILURES = f"""
SELECT failed_fields, count(*) AS records, {total("amount")} AS total_amount FROM ({_SCOPED}) GROUP BY 1"""

FIELD_PROFILE = f"""
WITH records AS (SELECT record FROM ({_RECORDS}) WHERE json_type(record) = 'OBJECT'),
fields AS (SELECT record, unnest(json_keys(record)) AS field_name FROM records)
SELECT field_name, count(*) AS present_records,
       count(*) FILTER (json_extract_string(record, '/' || field_name) NOT IN ('', ' ')) AS filled_records,
       filled_records / (SELECT count(*) FROM records) AS fill_rate, filled_records = 0 AS all_null
FROM fields GROUP BY field_name"""

PAGED_DONATIONS = f"""
SELECT place // 1000 + 1 AS export_page, (place % 1000 + 1)::INTEGER AS export_position,
       pull_id, page_number, record_number, id, date, amount
FROM (SELECT *, row_number() OVER (ORDER BY date DESC, id NULLS LAST, pull_id, page_number, record_number) - 1 AS place
      FROM ({DONATIONS}))"""
