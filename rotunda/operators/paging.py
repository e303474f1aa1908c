"""Detect the end of a paginated request from pages that may arrive out of order."""

from pyspark.sql import DataFrame

from rotunda.expressions import named

# Filter for pages joined to their pull's stop page. Accepts earlier pages, plus the stop page itself if it is short.
IS_ACCEPTED = (
    "page_number >= 1 AND page_number <= stop_page - IF(stop_state = 'short', 0, 1)"
)


def page_state(record_count: str, page_limit: str) -> str:
    """Return SQL that classifies a page as ``unreadable`` (null count), ``empty``, ``short`` or ``full``."""
    return f"""CASE
        WHEN {record_count} IS NULL THEN 'unreadable'
        WHEN {record_count} = 0 THEN 'empty'
        WHEN {record_count} < {page_limit} THEN 'short'
        ELSE 'full' END"""


def find_stop_pages(pages: DataFrame, first_page: str = "1L") -> DataFrame:
    """Return each ``pull_id``'s first non-full page from ``first_page`` on, as ``stop_page`` and ``stop_state``.

    The state is null if that page is missing. The first page is always expected, as is the page after each
    full page, so the stop page is the lowest expected page that is not full. This takes two aggregations
    regardless of the pull's length, and duplicate pages do not affect the result.
    """
    candidates_df = pages.selectExpr(
        "pull_id",
        f"""inline(array(
            struct(bigint(page_number) AS page, page_state AS state),
            struct({first_page} AS page, NULL AS state),
            struct(IF(page_state = 'full', greatest(page_number + 1L, {first_page}), NULL) AS page, NULL AS state)))""",
    )
    return (
        candidates_df.filter("page >= 1")
        .groupBy("pull_id", "page")
        .agg(*named(state="max(state)"))
        .filter("state IS DISTINCT FROM 'full'")
        .groupBy("pull_id")
        .agg(*named(stop_page="int(min(page))", stop_state="min_by(state, page)"))
    )
