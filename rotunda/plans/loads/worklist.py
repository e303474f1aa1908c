"""A single worklist for transaction reviewers, built from the same rows as the loads."""

from pyspark.sql import DataFrame, SparkSession

from rotunda.catalog import job
from rotunda.expressions import with_columns, named
from rotunda.operators.constraints import ConstraintViolation
from rotunda.operators.shaping import union_by_name
from rotunda.plans.loads import live
from rotunda.plans.loads.registry import register_landed_files
from rotunda.schemas import LIVE_CELLS, SHEET_ROW
from rotunda.session import new_scratch_path, stage
from rotunda.sources.raw_rows import LINEAGE_COLUMNS, read_corrections, read_raw_rows
from rotunda.sources.store import Store, open_job_store

_ROUTING_COLUMNS = (
    *SHEET_ROW,
    "disposition",
    "reason",
    "split_column",
    *LINEAGE_COLUMNS,
)
_NOTE_COLUMNS = ("correction_fields", "correction_outcomes")
_IS_LISTED = "disposition != 'clean' OR split_column IS NOT NULL OR correction_fields IS NOT NULL"

WORKLIST_COLUMNS = (*_ROUTING_COLUMNS, *_NOTE_COLUMNS)


def aggregate_correction_notes(audit: DataFrame) -> DataFrame:
    """Collect the sorted ``correction_fields`` and matching ``correction_outcomes`` for each referenced row."""
    grouped = audit.groupBy(*SHEET_ROW).agg(
        *named(notes="sort_array(collect_set(struct(field_name, outcome)))")
    )
    return grouped.select(
        *SHEET_ROW,
        *named(
            correction_fields="notes.field_name", correction_outcomes="notes.outcome"
        ),
    )


def require_all_rows_routed(counts: DataFrame, rows_read: int) -> None:
    """Raise ``ConstraintViolation`` unless the clean, review and excluded counts sum to ``rows_read``."""
    rows_routed = (
        counts.filter("source_sheet IS NULL")
        .selectExpr("clean_rows + review_rows + excluded_rows")
        .first()[0]
    )
    if rows_routed != rows_read:
        raise ConstraintViolation(
            f"{rows_read} transactions were read, but {rows_routed} were routed"
        )


def publish_worklist(store: Store, rows: DataFrame, corrections: DataFrame) -> None:
    """Replace ``worklist``, ``patch_audit`` and ``disposition_counts`` in a single commit.

    The worklist includes rows that are not clean, were realigned or have corrections, with their repaired and
    patched cells. Unmatched corrections get the disposition ``no_row``. Rows are routed once, and cell values
    are staged only for worklist rows.
    """
    with store.commit() as draft:
        audit = draft.replace("patch_audit", live.audit_patches(rows, corrections))
        notes = stage(aggregate_correction_notes(audit))
        annotated = live.route_transactions(rows, corrections).join(
            notes, list(SHEET_ROW), "left"
        )
        routed = stage(
            annotated.select(
                *_ROUTING_COLUMNS,
                *_NOTE_COLUMNS,
                "patched",
                *named(
                    cells=f"IF({_IS_LISTED}, struct({', '.join(LIVE_CELLS)}, overflow), NULL)"
                ),
            )
        )
        worklist_rows = union_by_name(
            [
                routed.filter("cells IS NOT NULL").select(*WORKLIST_COLUMNS, "cells.*"),
                with_columns(
                    notes.filter("correction_outcomes[0] = 'no_row'"),
                    disposition="'no_row'",
                ),
            ]
        )
        draft.replace_all(
            worklist=with_columns(
                worklist_rows,
                **{name: f"coalesce({name}, array())" for name in _NOTE_COLUMNS},
            ),
            disposition_counts=live.count_dispositions(routed),
        )
        draft.facts["rows_read"] = rows.count()
        require_all_rows_routed(
            draft.read("disposition_counts"), draft.facts["rows_read"]
        )


@job
def live_review_worklist(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List stored and landed transactions that need review, with their lineage and correction outcomes.

    Files landed since the last run are registered first, in the same way as in the load jobs.
    """
    out_dir = out_dir or new_scratch_path(spark, "warehouse")
    register_landed_files(spark, data_dir, out_dir)
    store = open_job_store(spark, out_dir, "live_review_worklist")
    rows = read_raw_rows(spark, data_dir, out_dir, "live_rows", LINEAGE_COLUMNS)
    publish_worklist(store, rows, read_corrections(spark, data_dir, out_dir))
    return store.read("worklist").select(*WORKLIST_COLUMNS)
