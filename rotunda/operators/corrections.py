"""Manual corrections, given as one row per corrected field: key, ``field_name`` and ``new_value``.

A correction may be marked ``ambiguous`` if its key matches more than one row, in which case it is not applied.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rotunda.expressions import with_columns, sql_literals, named
from rotunda.operators.shaping import add_missing_columns

# A correction with this field name excludes its row; the value is the reason.
EXCLUSION_FIELD = "exclusion_reason"


def apply_corrections(
    df: DataFrame, corrections: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Apply corrections, including nulls, and add ``patched``, ``excluded``, ``exclusion_reason`` and ``ambiguous``.

    Patching a row clears its ``overflow``. Excluded rows are patched too. Corrections to unknown
    fields or rows are ignored. Corrections are first aggregated to one row per key, which Spark
    broadcasts if the result is small enough; otherwise the join shuffles on a unique key.
    """
    is_patch = f"field_name IN ({sql_literals(columns)})"
    is_exclusion = f"field_name = '{EXCLUSION_FIELD}'"
    valid_corrections = add_missing_columns(corrections, ambiguous="false").filter(
        f"{is_patch} OR {is_exclusion}"
    )
    corrections_by_key = valid_corrections.groupBy(*keys).agg(
        *named(
            changes="map_from_entries(collect_set(IF(ambiguous, NULL, struct(field_name, struct(new_value)))))",
            patched=f"bool_or({is_patch} AND NOT ambiguous)",
            ambiguous="bool_or(ambiguous)",
        )
    )
    # Do the map lookups before the join so each cell of the large table needs only a null check.
    change_exprs = (
        f"changes['{column}'] AS _{column}" for column in (*columns, EXCLUSION_FIELD)
    )
    patches = corrections_by_key.selectExpr(
        *keys, "patched", "ambiguous", *change_exprs
    )
    return df.join(patches, list(keys), "left").selectExpr(
        *(column for column in df.columns if column not in (*columns, "overflow")),
        *(
            f"IF(_{column} IS NULL, {column}, _{column}.new_value) AS {column}"
            for column in columns
        ),
        "IF(patched, NULL, overflow) AS overflow",
        "coalesce(patched, false) AS patched",
        f"_{EXCLUSION_FIELD} IS NOT NULL AS excluded",
        f"_{EXCLUSION_FIELD}.new_value AS exclusion_reason",
        "coalesce(ambiguous, false) AS ambiguous",
    )


def audit_corrections(
    df: DataFrame, corrections: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return each correction with the value it replaces and its ``outcome``.

    The outcome is ``no_row``, ``ambiguous``, ``excluded``, ``unknown_field``, ``unchanged`` or ``changed``. An
    ambiguous correction is listed once per matching row.
    """
    matched_rows = df.join(corrections.select(*keys), list(keys), "semi")
    old_values = matched_rows.selectExpr(
        *keys, f"array({', '.join(columns)}) AS _cells"
    )
    indexed_corrections = with_columns(
        add_missing_columns(corrections, ambiguous="false").join(
            old_values, list(keys), "left"
        ),
        _place=f"int(array_position(array({sql_literals(columns)}), field_name))",
    )
    return with_columns(
        indexed_corrections, old_value="get(_cells, _place - 1)"
    ).selectExpr(
        *keys,
        "field_name",
        "old_value",
        "new_value",
        f"""CASE
            WHEN _cells IS NULL THEN 'no_row'
            WHEN ambiguous THEN 'ambiguous'
            WHEN field_name = '{EXCLUSION_FIELD}' THEN 'excluded'
            WHEN _place = 0 THEN 'unknown_field'
            WHEN old_value <=> new_value THEN 'unchanged'
            ELSE 'changed' END AS outcome""",
    )
