"""Rule-based quarantine that routes each row to exactly one output, without dropping or imputing data."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from rotunda.expressions import with_columns, literal

DISPOSITIONS = ("clean", "review", "excluded")


def route_rows(
    df: DataFrame,
    checks: Mapping[str, str],
    excluded: str = "false",
    exclusion_reason: str = "NULL",
) -> DataFrame:
    """Validate each row and add ``disposition`` and ``reason`` columns.

    ``checks`` maps each failure message to a condition that valid rows satisfy; null counts as a failure.
    ``reason`` is ``exclusion_reason`` for excluded rows, all failure messages in check order for invalid
    rows, and null for clean rows.
    """
    predicates = {
        message: f"coalesce({condition}, false)"
        for message, condition in checks.items()
    }
    failure_messages = ", ".join(
        f"IF({passed}, NULL, {literal(message)})"
        for message, passed in predicates.items()
    )
    all_passed = " AND ".join(predicates.values())
    routed_df = with_columns(
        df,
        disposition=f"IF({excluded}, 'excluded', IF({all_passed}, 'clean', 'review'))",
    )
    return with_columns(
        routed_df,
        reason=f"""CASE disposition
        WHEN 'excluded' THEN {exclusion_reason} WHEN 'review' THEN concat_ws('; ', {failure_messages}) END""",
    )


def disposition_counts() -> dict[str, str]:
    """Return the ``clean_rows``, ``review_rows`` and ``excluded_rows`` aggregate expressions for routed rows."""
    return {
        f"{name}_rows": f"count_if(disposition = '{name}')" for name in DISPOSITIONS
    }
