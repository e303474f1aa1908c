"""DuckDB reference query for the declared tables load, run against the raw tables."""


def _length_violations(**max_lengths: int) -> str:
    return ", ".join(
        f"CASE WHEN length({column}) > {limit} THEN '{column}' END"
        for column, limit in max_lengths.items()
    )


_ORPHAN_CHECK = """CASE WHEN legislator_id IS NOT NULL
    AND legislator_id NOT IN (SELECT id FROM people WHERE list_count(broken) = 0) THEN 'legislator_id' END"""

_LEGISLATOR_RULES = _length_violations(
    full_name=255,
    chamber=10,
    party_affiliation=50,
    headshot_url=500,
    occupation=255,
    seat_designation=5,
)

LOADED_ROWS = f"""
WITH measured AS (SELECT id, full_name, [{_LEGISLATOR_RULES}] AS too_long FROM legislators),
people AS (
    SELECT 'legislators' AS table_name, id,
           CASE WHEN list_count(too_long) = 0 AND id > min(id) OVER (PARTITION BY full_name, list_count(too_long))
                THEN ['full_name'] ELSE too_long END AS broken
    FROM measured),
checked AS (
    FROM people
    UNION ALL SELECT 'notable_votes', id,
        [{_ORPHAN_CHECK}, {_length_violations(bill_id=50, bill_name=255, vote_cast=20, vote_category=100)}] FROM notable_votes
    UNION ALL SELECT 'district_metrics', id, [{_ORPHAN_CHECK}] FROM district_metrics
    UNION ALL SELECT 'zip_districts', id,
        [{_length_violations(zip_code=10, school_district_id=20, school_district_name=255)}] FROM zip_districts)
SELECT table_name, id, list_count(broken) = 0 AS loaded, list_sort(list_distinct(broken)) AS bad_columns FROM checked"""
