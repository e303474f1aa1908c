"""Load transactions from 2023 onward: repair, patch, exclude, validate, then standardize.

The order matters. Rows are validated before their values are cleaned, so a transaction type such as
``Contribution,`` is routed to review instead of being coerced.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rotunda.catalog import job
from rotunda.expressions import (
    add_pushdown_barrier,
    with_columns,
    sql_literals,
    named,
    struct_of,
)
from rotunda.functions.dates import parse_date
from rotunda.functions.numbers import parse_integer, parse_money
from rotunda.functions.places import live_state, live_zip
from rotunda.functions.text import capture, clean_cell, empty_to_null, trim
from rotunda.operators.corrections import apply_corrections, audit_corrections
from rotunda.operators.joins import split_by_candidate_keys
from rotunda.operators.pruning import Buckets, rows_per_partition
from rotunda.operators.repair import has_overflow, has_split_cell, repair_split_cells
from rotunda.operators.routing import disposition_counts, route_rows
from rotunda.operators.shaping import union_by_name, swap_columns, add_missing_columns
from rotunda.schemas import LIVE_CELLS, SHEET_ROW
from rotunda.session import get_broadcast_threshold
from rotunda.sources.raw_rows import (
    read_if_up_to_date,
    raw_version,
    read_corrections,
    read_raw_rows,
    scan_raw_rows,
)
from rotunda.sources.store import Store, open_job_store

# Transaction types that move money require an amount; those that only report a balance do not.
MONEY_TYPES = ("Contribution", "Loan Received", "Return Contribution")
BALANCE_TYPES = ("Loan Forgiven", "Outstanding Loan")

AMOUNT_CELLS = ("transaction_amount", "loan_interest_amount", "total_loan_amount")
CLEAN_COLUMNS = (*LIVE_CELLS, "source_row_number", "source_sheet", "report_year")
ARRIVAL_COLUMNS = ("landed_at", "file_path")
LINEAGE_COLUMNS = (*SHEET_ROW, *ARRIVAL_COLUMNS)

# Bucket by contiguous row ranges within a sheet, so a task that loads adjacent rows writes to few partitions.
OUTPUT_BUCKETS = Buckets(["source_sheet", f"source_row_number DIV {2**16}"])
OUTPUT_PARTITIONS = ("bucket", "disposition")

# Estimated broadcast size of one correction, whose row has a slot for every cell.
_CORRECTION_BYTES = 512

_PACKED_COLUMNS = ("bucket", "disposition", "reason", "standardized", "as_found")
_RAW_CELLS_STRUCT = struct_of([*LIVE_CELLS, "overflow"])

# Parse the validated columns once and reuse the results for both the checks and the clean table.
_PARSE_EXPRS = {
    "parsed_id": capture("transaction_id", r"(?U)^\s*+([0-9]++)\s*\z"),
    "parsed_type": trim("transaction_type"),
    "parsed_date": parse_date("transaction_date"),
    "parsed_amount": parse_money("transaction_amount"),
}

# Validation rules that a clean row must pass, keyed by the review reason reported on failure.
CHECKS = {
    "Transaction Id missing or not numeric": "parsed_id != ''",
    "Transaction Type not recognized": f"parsed_type IN ({sql_literals(MONEY_TYPES + BALANCE_TYPES)})",
    "Transaction Date missing or unparseable": "parsed_date IS NOT NULL",
    "Transaction Amount missing or unparseable": (
        f"IF(parsed_type IN ({sql_literals(MONEY_TYPES)}), parsed_amount IS NOT NULL, true)"
    ),
    "Row has data spilling past expected columns": f"NOT ({has_overflow()})",
    "Corrections name a row number that a stored and a landed row share": "NOT ambiguous",
}


def _repair_and_patch(raw_rows: DataFrame, corrections: DataFrame | None) -> DataFrame:
    """Repair split cells and apply corrections.

    Few rows need either step, so only candidate rows are shuffled when the corrections are too large to broadcast.
    """
    default_columns = {
        "excluded": "false",
        "exclusion_reason": "string(NULL)",
        "ambiguous": "false",
    }
    if corrections is None:
        return with_columns(repair_split_cells(raw_rows, LIVE_CELLS), **default_columns)
    if corrections.count() * _CORRECTION_BYTES <= get_broadcast_threshold(
        raw_rows.sparkSession
    ):
        broadcast_corrections = corrections.hint("broadcast")
        return apply_corrections(
            repair_split_cells(raw_rows, LIVE_CELLS),
            broadcast_corrections,
            SHEET_ROW,
            LIVE_CELLS,
        )
    candidates, unaffected = split_by_candidate_keys(
        raw_rows, corrections, SHEET_ROW, also=has_split_cell(LIVE_CELLS)
    )
    repaired = repair_split_cells(
        add_pushdown_barrier(candidates, "doubtful_rows"), LIVE_CELLS
    )
    patched = apply_corrections(repaired, corrections, SHEET_ROW, LIVE_CELLS)
    return union_by_name(
        [patched, with_columns(unaffected, patched="false", **default_columns)]
    )


def route_transactions(
    raw_rows: DataFrame, corrections: DataFrame | None = None
) -> DataFrame:
    """Repair, patch and validate raw rows, adding ``disposition`` and ``reason`` columns.

    ``raw_rows`` may be a streaming DataFrame.
    """
    patched = _repair_and_patch(
        add_missing_columns(raw_rows, file_path="string(NULL)"), corrections
    )
    parsed = with_columns(add_pushdown_barrier(patched, "patched_rows"), **_PARSE_EXPRS)
    return add_pushdown_barrier(
        route_rows(parsed, CHECKS, "excluded", "exclusion_reason"), "routed_rows"
    )


def standardize_transactions(routed: DataFrame) -> DataFrame:
    """Clean and cast the columns of routed rows, and add ``report_year``.

    Election type and election year are reversed in the source, so the two columns are swapped.
    """
    cleaned = add_pushdown_barrier(
        with_columns(routed, **{col: clean_cell(col) for col in LIVE_CELLS}),
        "tidied_rows",
    )
    column_exprs = {
        **{col: empty_to_null(col) for col in LIVE_CELLS},
        **{col: parse_money(col) for col in AMOUNT_CELLS},
        "contributor_address_state": live_state("contributor_address_state"),
        "contributor_address_zip_code": live_zip("contributor_address_zip_code"),
        "transaction_id": "try_cast(nullif(parsed_id, '') AS bigint)",
        "transaction_type": "parsed_type",
        "transaction_date": "parsed_date",
        "transaction_amount": f"coalesce(parsed_amount, {parse_money('transaction_amount')})",
    }
    typed = with_columns(
        cleaned, **column_exprs, report_year=parse_integer("source_sheet")
    )
    return swap_columns(typed, "election_type", "election_year")


def clean_transactions(routed: DataFrame) -> DataFrame:
    """Return standardized clean rows with ``landed_at`` and ``file_path``. Restatements are not deduplicated."""
    return standardize_transactions(routed.filter("disposition = 'clean'")).selectExpr(
        *CLEAN_COLUMNS, *ARRIVAL_COLUMNS
    )


def pack_outputs(
    routed: DataFrame, lineage_columns: Sequence[str] = LINEAGE_COLUMNS
) -> DataFrame:
    """Combine all three outputs into one table, to be written in a single pass partitioned by ``disposition``.

    Clean rows populate the ``standardized`` struct. Review and excluded rows populate ``as_found`` with
    the repaired and patched but otherwise raw values, which are needed for manual review.
    """
    with_raw_cells = with_columns(
        routed, as_found=f"IF(disposition = 'clean', NULL, {_RAW_CELLS_STRUCT})"
    )
    return standardize_transactions(with_raw_cells).selectExpr(
        *lineage_columns,
        "disposition",
        "reason",
        f"IF(disposition = 'clean', {struct_of([*LIVE_CELLS, 'report_year'])}, NULL) AS standardized",
        "as_found",
    )


def set_aside(outputs: DataFrame) -> DataFrame:
    """Filter packed outputs to the review and excluded rows."""
    return outputs.filter("disposition != 'clean'").drop("standardized")


def _unpack_outputs(
    outputs: DataFrame, disposition: str, *select_exprs: str
) -> DataFrame:
    lineage_columns = [name for name in outputs.columns if name not in _PACKED_COLUMNS]
    return outputs.filter(f"disposition = '{disposition}'").selectExpr(
        *lineage_columns, *select_exprs
    )


def clean_output(outputs: DataFrame) -> DataFrame:
    """Extract and flatten the clean rows from packed outputs."""
    return _unpack_outputs(outputs, "clean", "standardized.*")


def review_output(outputs: DataFrame) -> DataFrame:
    """Extract and flatten the review queue from packed outputs."""
    return _unpack_outputs(outputs, "review", "as_found.*", "reason AS review_reason")


def excluded_output(outputs: DataFrame) -> DataFrame:
    """Extract and flatten the excluded rows from packed outputs."""
    return _unpack_outputs(
        outputs, "excluded", "as_found.*", "reason AS exclusion_reason"
    )


def count_per_sheet(routed: DataFrame, **extra_counts: str) -> DataFrame:
    """Count dispositions per sheet, plus a grand total row (null sheet) that is present even for empty input."""
    count_exprs = {**disposition_counts(), "total_rows": "count(*)", **extra_counts}
    per_sheet = routed.groupBy("source_sheet").agg(*named(**count_exprs))
    exploded = per_sheet.selectExpr(
        "explode(array(source_sheet, NULL)) AS source_sheet", *count_exprs
    )
    total_placeholder = routed.sparkSession.range(0, 1, 1, 1).selectExpr(
        "string(NULL) AS source_sheet"
    )
    sum_exprs = {name: f"coalesce(sum({name}), 0)" for name in count_exprs}
    return (
        union_by_name([exploded, total_placeholder])
        .groupBy("source_sheet")
        .agg(*named(**sum_exprs))
    )


def count_dispositions(routed: DataFrame) -> DataFrame:
    """Return the counts from :func:`count_per_sheet`, plus ``repaired_rows`` and ``patched_rows``."""
    return count_per_sheet(
        routed, repaired_rows="count(split_column)", patched_rows="count_if(patched)"
    )


def audit_patches(raw_rows: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return each correction with the value it replaces in the repaired row and its ``outcome``."""
    return audit_corrections(
        repair_split_cells(raw_rows, LIVE_CELLS), corrections, SHEET_ROW, LIVE_CELLS
    )


def get_latest_review_date(corrections: DataFrame) -> str | None:
    """Return the latest ``reviewed_on`` date as an ISO string."""
    return corrections.selectExpr("string(max(reviewed_on))").first()[0]


def load_transactions(
    store: Store, raw_rows: DataFrame, corrections: DataFrame, **metadata: object
) -> None:
    """Publish the packed ``outputs`` and their per-sheet ``counts``, overwriting the previous load.

    The outputs are partitioned into buckets of bounded size, so later corrections rewrite only a few buckets.
    """
    with store.commit() as draft:
        draft.facts["buckets"] = raw_rows.count() // rows_per_partition(store.spark) + 1
        packed = OUTPUT_BUCKETS.assign(
            pack_outputs(route_transactions(raw_rows, corrections)), draft.facts
        )
        outputs = draft.replace("outputs", packed, OUTPUT_PARTITIONS)
        draft.replace("counts", count_per_sheet(outputs))
        draft.facts.update(
            metadata, reviewed_through=get_latest_review_date(corrections)
        )


def read_inputs(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> tuple[DataFrame, DataFrame]:
    """Read the raw rows (stored and appended) and their corrections."""
    return read_raw_rows(spark, data_dir, out_dir, "live_rows"), read_corrections(
        spark, data_dir, out_dir
    )


def read_routed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read and route all raw rows, applying all corrections in ``data_dir``."""
    return route_transactions(*read_inputs(spark, data_dir, out_dir))


def read_transactions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read the clean transactions published in ``out_dir``, or recompute them if missing or new rows have landed."""
    if (
        outputs := read_if_up_to_date(
            spark, data_dir, out_dir, "live_rows", "live_transactions_load", "outputs"
        )
    ) is not None:
        return clean_output(outputs).selectExpr(*CLEAN_COLUMNS, *ARRIVAL_COLUMNS)
    return clean_transactions(read_routed(spark, data_dir, out_dir))


@job
def live_transactions_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the clean, review and excluded transactions in one commit, and return the clean table."""
    store = open_job_store(spark, out_dir, "live_transactions_load")
    version = raw_version(spark, data_dir, out_dir, "live_rows")
    load_transactions(
        store, *read_inputs(spark, data_dir, out_dir), raw_version=version
    )
    return clean_output(store.read("outputs")).selectExpr(*CLEAN_COLUMNS)


@job
def live_split_repair(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List the rows whose columns were shifted by a corrupted apostrophe, with their repaired values."""
    repaired = repair_split_cells(
        scan_raw_rows(spark, data_dir, out_dir, "live_rows"), LIVE_CELLS
    )
    return repaired.filter("split_column IS NOT NULL").selectExpr(
        *SHEET_ROW, "split_column", *LIVE_CELLS
    )


@job
def live_patch_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report the outcome of each correction, so that stale and no-op corrections can be removed."""
    raw_rows = scan_raw_rows(spark, data_dir, out_dir, "live_rows")
    return audit_patches(raw_rows, read_corrections(spark, data_dir, out_dir))


@job
def live_row_routing(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the disposition (clean, review or excluded) and reason for each raw row."""
    dispositions = read_routed(spark, data_dir, out_dir).selectExpr(
        *SHEET_ROW, "disposition", "reason"
    )
    return open_job_store(spark, out_dir, "live_row_routing").publish(
        "routing", dispositions, ["disposition"]
    )


@job
def live_disposition_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count clean, review, excluded, repaired and patched rows per sheet, to reconcile a load."""
    return count_dispositions(read_routed(spark, data_dir, out_dir))
