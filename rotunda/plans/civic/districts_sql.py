"""DuckDB reference queries for the district reports, run against the raw tables."""

from rotunda.functions.rules_sql import trim, zip5
from rotunda.plans.people.research_sql import RESEARCH
from rotunda.schemas import QUALITY_OF_LIFE_FIGURES

_VALID_ZIP_DISTRICTS = f"(SELECT *, {zip5(trim('zip_code'))} AS zip5 FROM zip_districts WHERE zip5 IS NOT NULL)"

ZIP_LISTINGS = f"SELECT DISTINCT zip5, district_number FROM {_VALID_ZIP_DISTRICTS}"

ZIP_REPRESENTATIVES = f"""
SELECT zip5, id AS legislator_id, district_number, full_name, chamber, seat_designation, districts_in_zip,
       school_districts
FROM (SELECT zip5, district_number, list_sort(list_distinct(list(school_district_id))) AS school_districts,
             count(*) OVER (PARTITION BY zip5) AS districts_in_zip
      FROM {_VALID_ZIP_DISTRICTS} GROUP BY 1, 2)
JOIN legislators USING (district_number)"""

_UNPIVOTED_METRICS = " UNION ALL ".join(
    f"SELECT legislator_id, metric_year, '{name}' AS metric, {name}::DECIMAL(18,2) AS figure FROM revised"
    for name in QUALITY_OF_LIFE_FIGURES
)

TENURE_CHANGES = f"""
WITH revised AS (
    FROM district_metrics
    QUALIFY row_number() OVER (PARTITION BY legislator_id, metric_year
                               ORDER BY updated_at DESC NULLS LAST, id DESC) = 1)
SELECT legislator_id, metric, min(metric_year) AS first_year, first(figure ORDER BY metric_year) AS first_figure,
       max(metric_year) AS last_year, last(figure ORDER BY metric_year) AS last_figure,
       (last_figure - first_figure)::DECIMAL(18,2) AS difference,
       difference::DOUBLE / nullif(first_figure, 0)::DOUBLE AS relative_change
FROM ({_UNPIVOTED_METRICS}) JOIN legislators ON id = legislator_id
WHERE figure IS NOT NULL AND metric_year >= next_election_year - 2 * total_terms::BIGINT
GROUP BY 1, 2"""

DISTRICT_MIRROR = f"""
WITH census AS (
    SELECT *, CASE WHEN json_valid(district_party_registration) THEN district_party_registration END AS registration
    FROM district_metrics WHERE metric_year IS NOT NULL AND district_median_age IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY legislator_id ORDER BY metric_year DESC, updated_at DESC NULLS LAST, id DESC) = 1)
SELECT legislator_id, metric_year AS data_year,
       (metric_year - birth_year - district_median_age)::DECIMAL(18,2) AS age_gap,
       list_sum([legislator_total_assessed_property_value, combined_llc_property_value])::DECIMAL(18,2)
           AS property_value,
       property_value::DOUBLE / nullif(district_median_home_value, 0)::DOUBLE AS home_value_ratio,
       TRY_CAST(json_extract(registration, '/' || party_affiliation)::VARCHAR AS DOUBLE) AS own_party_percent
FROM census JOIN legislators l ON l.id = legislator_id LEFT JOIN ({RESEARCH}) USING (legislator_id)"""
