"""Create and load the seven declared warehouse tables, enforcing key and length constraints."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from rotunda.catalog import job
from rotunda.expressions import with_columns, struct_of, timestamp_literal
from rotunda.operators.constraints import validate_table
from rotunda.operators.shaping import conform_to_schema, union_by_name
from rotunda.schemas import DECLARED_TABLES
from rotunda.sources.store import Store, open_job_store
from rotunda.sources.tables import empty_table, read_table

# Target tables for each staged input. Inputs are validated against the first target's constraints.
TARGETS = {
    "legislators": ("legislators",),
    "notable_votes": ("notable_votes",),
    "district_metrics": ("district_quality_of_life", "demographic_mirror"),
    "zip_districts": ("zip_district_crosswalk",),
}

# Source expressions for renamed or derived target columns. Malformed JSON loads as null.
_SOURCE_EXPRS = {
    "data_year": "metric_year",
    "district_homeownership_rate": "homeownership_rate",
    "district_racial_demographics": "try_parse_json(district_racial_demographics)",
    "district_party_registration": "try_parse_json(district_party_registration)",
}


def load_declared_tables(
    store: Store, staged: dict[str, DataFrame], as_of: datetime
) -> None:
    """Publish all declared tables and a ``quarantine`` table containing each rejected row as JSON.

    Foreign keys are checked only against legislators that pass validation. Null audit timestamps
    default to ``as_of``.
    """
    as_of_literal = timestamp_literal(as_of)
    source_exprs = _SOURCE_EXPRS | {
        name: f"coalesce({name}, {as_of_literal})"
        for name in ("created_at", "updated_at")
    }
    tables, rejected_dfs = {}, []
    for name, targets in TARGETS.items():
        validated = validate_table(
            staged[name], DECLARED_TABLES[targets[0]], parents=tables
        )
        for target in targets:
            tables[target] = conform_to_schema(
                validated.filter("size(violations) = 0"),
                DECLARED_TABLES[target].columns,
                **source_exprs,
            )
        rejected_dfs.append(
            validated.filter("size(violations) > 0").selectExpr(
                f"'{name}' AS table_name",
                "id",
                "violations",
                f"to_json({struct_of(staged[name].columns)}) AS staged_row",
            )
        )
    empty_tables = {
        name: empty_table(store.spark, table.columns)
        for name, table in DECLARED_TABLES.items()
        if name not in tables
    }
    with store.commit() as txn:
        txn.replace_all(
            **tables, **empty_tables, quarantine=union_by_name(rejected_dfs)
        )
        txn.facts["as_of"] = as_of.isoformat()


def audit_loaded_rows(store: Store) -> DataFrame:
    """Return each staged row's load status, with the failing columns of quarantined rows in ``bad_columns``."""
    loaded_dfs = (
        store.read(targets[0]).selectExpr(
            f"'{name}' AS table_name",
            "id",
            "CAST(array() AS array<string>) AS bad_columns",
        )
        for name, targets in TARGETS.items()
    )
    rejected_df = store.read("quarantine").selectExpr(
        "table_name",
        "id",
        "sort_array(array_distinct(violations.column_name)) AS bad_columns",
    )
    return with_columns(
        union_by_name([*loaded_dfs, rejected_df]), loaded="size(bad_columns) = 0"
    ).selectExpr("table_name", "id", "loaded", "bad_columns")


@job
def declared_tables_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Create the declared tables, load the valid staged rows, and report each row's load status.

    Reruns fill missing timestamps with the first run's ``as_of`` time, which keeps the load idempotent.
    """
    store = open_job_store(spark, out_dir, "declared_tables_load")
    as_of = (
        datetime.fromisoformat(store.facts["as_of"])
        if "as_of" in store.facts
        else datetime.now(UTC)
    )
    load_declared_tables(
        store, {name: read_table(spark, data_dir, name) for name in TARGETS}, as_of
    )
    return audit_loaded_rows(store)
