"""DuckDB reference queries over the raw tables for the biography jobs that need no HTML parsing."""

from rotunda.functions.prose import BIRTH_DATE_PATTERNS, BIRTH_YEAR_PATTERN
from rotunda.functions.rules_sql import SPACE, clean_name

SEARCH_WORKLIST = f"""
SELECT id, row_number() OVER (ORDER BY chamber, full_name, id) AS list_position, full_name, chamber,
       {clean_name("full_name")} AS clean_name, clean_name || ' politician wikipedia' AS search_phrase
FROM legislators"""


def _has_year(pattern: str) -> str:
    unicode_pattern = pattern.replace(r"\s", SPACE).replace(r"\w", r"[\pL\pM\pN_]")
    return f"regexp_matches(regexp_extract(snippet, '{unicode_pattern}'), '{BIRTH_YEAR_PATTERN}')"


HOST_COVERAGE = rf"""
SELECT regexp_replace(lower(regexp_extract(href, '://([^/:?#]*)', 1)), '^www\.', '') AS host,
       count(*) AS hits, count(DISTINCT legislator_id) AS people,
       count(DISTINCT legislator_id) FILTER ({" OR ".join(map(_has_year, BIRTH_DATE_PATTERNS))})
           AS people_with_birth_year,
       people / (SELECT count(*) FROM legislators) AS coverage
FROM (SELECT DISTINCT * FROM search_hits)
WHERE hit_rank <= 5 AND legislator_id IN (SELECT id FROM legislators) AND host != ''
GROUP BY host"""
