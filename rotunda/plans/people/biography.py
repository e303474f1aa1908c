"""Extract legislator biography fields from landed search hits and encyclopedia pages, and measure coverage.

The results help prioritize manual research. They are never written to the research table.
"""

from pyspark.sql import DataFrame, SparkSession

from rotunda.catalog import job
from rotunda.expressions import with_columns, literal, sql_literals, named
from rotunda.functions import prose
from rotunda.functions.names import clean_name, surname
from rotunda.functions.places import STATE_NAMES
from rotunda.functions.text import capture, matches, substitute
from rotunda.operators.dedup import keep_first, keep_last
from rotunda.operators.joins import lookup
from rotunda.operators.ordering import number_rows
from rotunda.settings import Settings
from rotunda.sources.articles import decode_articles
from rotunda.sources.store import Store, open_job_store
from rotunda.sources.tables import read_table

ARTICLE_PREFIX = Settings.article_prefix
SEARCH_SUFFIX = " politician wikipedia"
TOP_HITS = 5

BIOGRAPHY_FIELDS = (
    "birth_year",
    "birthplace",
    "gender",
    "religion",
    "official_website",
)
REPORT_COLUMNS = (
    "id",
    "full_name",
    "chamber",
    "has_page",
    "wikipedia_url",
    "official_website",
    "birth_year",
    "birthplace",
    "gender",
    "religion",
    "notes",
)
ROSTER_ORDER = ("chamber", "full_name", "id")

FETCH_SUCCEEDED = "fetch_error IS NULL AND status_code = 200"

_OFFICIAL_LINK = f"""get(filter(links, link -> startswith(link.href, 'http') AND IF(
    link.section = 'infobox',
    {matches("link.label", "[Ww]ebsite")},
    {matches("link.label", "(?i)official|website|campaign")})), 0)"""


def filter_article_hits(hits: DataFrame, prefix: str = ARTICLE_PREFIX) -> DataFrame:
    """Return the top search hits that link to an encyclopedia article."""
    return hits.filter(f"hit_rank <= {TOP_HITS} AND contains(href, {literal(prefix)})")


def extract_biography_fields(fetches: DataFrame) -> DataFrame:
    """Extract the ``opening`` and biography fields from each fetched page and drop the page content."""
    pages = fetches.selectExpr(
        "fetch_id",
        "url",
        "status_code",
        "fetch_error",
        f"IF({FETCH_SUCCEEDED}, html, NULL) AS html",
    )
    return with_columns(
        decode_articles(pages),
        opening=prose.opening("page_text"),
        page_birth_year=prose.birth_year("page_text"),
        birthplace=prose.birthplace("page_text"),
        gender=prose.gender("page_text"),
        religion=prose.religion("page_text"),
        website=_OFFICIAL_LINK,
    ).drop("page_text", "links")


def match_biographies(
    legislators: DataFrame,
    hits: DataFrame,
    fetches: DataFrame,
    prefix: str = ARTICLE_PREFIX,
) -> DataFrame:
    """Return one row per legislator with the best hit, its verification ``outcome`` and the extracted fields.

    Each page is parsed once, even if it matches several legislators, and only the extracted fields are joined.
    Page fields are used only for verified pages; a birth year from the snippet is always used.
    """
    best_hits = keep_first(
        filter_article_hits(hits, prefix), ["legislator_id"], ["hit_rank"]
    )
    legislator_hits = legislators.selectExpr("id", "full_name", "chamber").join(
        best_hits.selectExpr("legislator_id AS id", "href AS url", "snippet"),
        "id",
        "left",
    )
    latest_fetches = keep_last(
        fetches.select("url", "fetched_at", "fetch_id"),
        ["url"],
        ["fetched_at", "fetch_id"],
    )
    matched_fetches = latest_fetches.join(
        best_hits.selectExpr("href AS url").distinct(), "url", "semi"
    )
    pages = extract_biography_fields(
        fetches.join(matched_fetches, ["url", "fetch_id"], "semi")
    )
    classified = with_columns(
        lookup(legislator_hits, pages, ["url"]),
        snippet_birth_year=prose.birth_year("snippet"),
        outcome=f"""CASE
        WHEN url IS NULL THEN 'no_hit'
        WHEN fetch_error IS NOT NULL OR status_code IS NULL THEN 'error'
        WHEN status_code != 200 THEN 'fetch_failed'
        WHEN {prose.mentions_subject("opening", surname("full_name"))} THEN 'verified'
        ELSE 'wrong_person' END""",
    )
    page_fields = ("page_birth_year", "birthplace", "gender", "religion", "website")
    return with_columns(
        with_columns(
            classified,
            **{name: f"IF(outcome = 'verified', {name}, NULL)" for name in page_fields},
        ),
        wikipedia_url="url",
        detail="""CASE outcome
            WHEN 'error' THEN coalesce(fetch_error, 'not fetched') WHEN 'fetch_failed' THEN string(status_code) END""",
        birth_year="coalesce(snippet_birth_year, page_birth_year)",
        official_website="website.href",
    )


def build_enrichment_report(biography_matches: DataFrame) -> DataFrame:
    """Format the matches as a report, noting which fields were found or why none were."""
    found_fields_sql = ", ".join(
        f"IF({name} IS NULL, NULL, '{name}')" for name in BIOGRAPHY_FIELDS
    )
    return with_columns(
        biography_matches,
        has_page="outcome = 'verified'",
        notes=f"""CASE outcome
        WHEN 'no_hit' THEN 'No Wikipedia page found'
        WHEN 'error' THEN 'Error: ' || detail
        WHEN 'fetch_failed' THEN 'Page fetch failed: ' || detail
        WHEN 'wrong_person' THEN 'Page found but may be wrong person'
        ELSE coalesce('Found: ' || nullif(concat_ws(', ', {found_fields_sql}), ''), 'Page found but no target data extracted')
        END""",
    ).selectExpr(*REPORT_COLUMNS)


def measure_coverage(report: DataFrame) -> DataFrame:
    """Return the count and rounded percentage of legislators with a verified page and with each field."""
    count_exprs = {
        "has_page": "count_if(has_page)",
        **{name: f"count({name})" for name in BIOGRAPHY_FIELDS},
    }
    totals = report.agg(*named(total_people="count(*)", **count_exprs))
    return totals.unpivot(
        "total_people", list(count_exprs), "metric", "people_found"
    ).selectExpr(
        "metric",
        "total_people",
        "people_found",
        "int(rint(try_divide(people_found, total_people) * 100)) AS percent_found",
    )


def publish_enrichment(
    store: Store,
    legislators: DataFrame,
    hits: DataFrame,
    fetches: DataFrame,
    prefix: str = ARTICLE_PREFIX,
) -> None:
    """Publish ``biographies``, a sorted CSV copy as ``report``, and the ``coverage`` metrics."""
    with store.commit() as draft:
        report = draft.replace(
            "biographies",
            build_enrichment_report(
                match_biographies(legislators, hits, fetches, prefix)
            ),
        )
        draft.replace("report", report.orderBy(*ROSTER_ORDER), file_format="csv")
        draft.replace("coverage", measure_coverage(report))


def compare_sources(legislators: DataFrame, hits: DataFrame) -> DataFrame:
    """Count, per web host, the legislators with a top hit and those with a birth year in a snippet."""
    host_expr = substitute(f"lower({capture('href', '://([^/:?#]*)')})", r"^www\.", "")
    host_hits = hits.filter(f"hit_rank <= {TOP_HITS}").selectExpr(
        "legislator_id AS id",
        "hit_rank",
        f"{host_expr} AS host",
        f"{prose.birth_year('snippet')} IS NOT NULL AS has_year",
    )
    per_legislator = (
        lookup(host_hits.distinct(), legislators.selectExpr("id"), ["id"], "inner")
        .filter("host != ''")
        .groupBy("host", "id")
        .agg(*named(hits="count(*)", has_year="bool_or(has_year)"))
    )
    return per_legislator.groupBy("host").agg(
        *named(
            hits="sum(hits)",
            people="count(*)",
            people_with_birth_year="count_if(has_year)",
            coverage=f"count(*) / {legislators.count()}L",
        )
    )


def _read_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_table(spark, data_dir, name)
        for name in ("legislators", "search_hits", "fetched_pages")
    ]


def read_matches(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Return the biography matches for the legislators in ``data_dir``."""
    return match_biographies(*_read_inputs(spark, data_dir), settings.article_prefix)


def _read_verified(spark: SparkSession, data_dir: str, settings: Settings) -> DataFrame:
    return read_matches(spark, data_dir, settings).filter("outcome = 'verified'")


@job
def biography_enrichment(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Publish each legislator's biography fields as a table and a CSV report, with coverage metrics."""
    store = open_job_store(spark, out_dir, "biography_enrichment")
    publish_enrichment(store, *_read_inputs(spark, data_dir), settings.article_prefix)
    return store.read("biographies")


@job
def roster_search_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the legislators in a deterministic order and build a biography search phrase for each."""
    legislators = read_table(spark, data_dir, "legislators").selectExpr(
        "id", "full_name", "chamber"
    )
    numbered = with_columns(
        number_rows(legislators, ROSTER_ORDER, "list_position"),
        clean_name=clean_name("full_name"),
    )
    return numbered.selectExpr(
        "id",
        "list_position",
        "full_name",
        "chamber",
        "clean_name",
        f"clean_name || {literal(SEARCH_SUFFIX)} AS search_phrase",
    )


@job
def biography_page_match(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Select each legislator's best encyclopedia hit and verify that the page is about them."""
    return read_matches(spark, data_dir, settings).selectExpr(
        "id", "wikipedia_url", "snippet", "outcome", "detail"
    )


@job
def biography_birth_years(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Extract each legislator's birth year from the search snippet, falling back to the verified page."""
    source_expr = "CASE WHEN snippet_birth_year IS NOT NULL THEN 'snippet' WHEN birth_year IS NOT NULL THEN 'page' END"
    return read_matches(spark, data_dir, settings).selectExpr(
        "id", "birth_year", f"{source_expr} AS found_in"
    )


@job
def biography_birthplaces(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Extract birthplaces from verified pages, normalized to a US state where one is named."""
    is_state = f"coalesce(birthplace IN ({sql_literals(STATE_NAMES)}), false)"
    return _read_verified(spark, data_dir, settings).selectExpr(
        "id", "birthplace", f"{is_state} AS is_state"
    )


@job
def biography_gender_religion(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Apply the gender and religion heuristics to verified pages to measure source coverage."""
    return _read_verified(spark, data_dir, settings).selectExpr(
        "id", "gender", "religion"
    )


@job
def biography_websites(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Extract each legislator's official website from the verified page's infobox or external links."""
    return _read_verified(spark, data_dir, settings).selectExpr(
        "id", "official_website", "website.section AS found_in"
    )


@job
def biography_coverage_report(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Report the percentage of legislators with an encyclopedia page and with each biography field."""
    return measure_coverage(
        build_enrichment_report(read_matches(spark, data_dir, settings))
    )


@job
def source_coverage_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare web hosts by legislator coverage to help choose research sources."""
    return compare_sources(
        read_table(spark, data_dir, "legislators"),
        read_table(spark, data_dir, "search_hits"),
    )
