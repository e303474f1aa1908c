"""DuckDB reference queries over the raw tables for the research jobs, assuming well-formed CSV."""

from rotunda.functions.rules_sql import parse_integer, trim

_LINES = r"""
WITH split AS (
    SELECT file_path, landed_on, regexp_extract_all(decode(file_bytes), '("[^"]*"|[^"\r\n])+') AS lines
    FROM source_files WHERE file_kind = 'research'),
numbered AS (SELECT file_path, landed_on, unnest(range(len(lines))) AS number, unnest(lines) AS line FROM split)
SELECT file_path, landed_on, number::INTEGER AS record_number,
       [CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
        FOR field IN regexp_extract_all(line || ',', '(("[^"]*")+|[^,]*),', 1)] AS fields
FROM numbered"""


def _field_value_sql(header: str) -> str:
    field = f"r.fields[list_position(h.fields, '{header}')]"
    return f"nullif({trim(field)}, '')"


_TEXT_COLUMNS = (
    "birth_year_source",
    "birthplace",
    "birthplace_source",
    "gender",
    "denomination",
    "religion_source",
    "wikipedia_url",
)

_VALIDATED_RECORDS = f"""
WITH lines AS ({_LINES}),
records AS (
    SELECT r.file_path, r.record_number, r.landed_on, {parse_integer(_field_value_sql("id"), "BIGINT")} AS legislator_id,
           {parse_integer(_field_value_sql("birth_year"))} AS birth_year,
           CASE lower({_field_value_sql("faith_ref_in_platform")}) WHEN 'yes' THEN true WHEN 'no' THEN false END AS faith,
           {", ".join(f"{_field_value_sql(name)} AS {name}" for name in _TEXT_COLUMNS)}
    FROM lines r JOIN lines h ON h.file_path = r.file_path AND h.record_number = 0 AND r.record_number > 0)
SELECT *, CASE WHEN legislator_id IS NULL OR legislator_id = 0 THEN 'skipped'
               WHEN count(*) OVER (PARTITION BY landed_on, legislator_id) > 1 THEN 'duplicate_id'
               WHEN legislator_id NOT IN (SELECT id FROM legislators) THEN 'unknown_id'
               WHEN length(gender) > 20 THEN 'too_long' ELSE 'ok' END AS status
FROM records"""

RECORD_STATUSES = f"SELECT file_path, record_number, landed_on, legislator_id, status FROM ({_VALIDATED_RECORDS})"

RESEARCH = f"""
WITH checked AS ({_VALIDATED_RECORDS})
SELECT legislator_id, birth_year, birth_year_source, birthplace, birthplace_source, gender,
       faith AS faith_referenced_in_platform, denomination, religion_source, wikipedia_url,
       landed_on::TIMESTAMP AS created_at, landed_on::TIMESTAMP AS updated_at
FROM checked
WHERE status = 'ok' AND landed_on = (
    SELECT max(landed_on) FROM source_files
    WHERE file_kind = 'research'
      AND landed_on NOT IN (SELECT landed_on FROM checked WHERE status NOT IN ('ok', 'skipped')))"""
