"""Incrementally update stored transactions: deduplicate restatements, upsert new rows and replay corrections."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rotunda.catalog import job
from rotunda.expressions import with_columns, named
from rotunda.operators.dedup import keep_last, summarize_with_last
from rotunda.operators.joins import lookup, split_by_candidate_keys
from rotunda.operators.pruning import id_range, get_affected_partitions
from rotunda.operators.shaping import union_by_name
from rotunda.operators.upsert import merge_into
from rotunda.plans.loads import live
from rotunda.schemas import SHEET_ROW
from rotunda.session import run_concurrently, stage
from rotunda.sources.raw_rows import (
    read_appended_rows,
    is_up_to_date,
    raw_version,
    read_corrections,
)
from rotunda.sources.store import Store, open_job_store
from rotunda.sources.tables import read_if_present, scan_table

# Rows that share this key are versions of one transaction; the latest by VERSION_ORDER is kept.
TRANSACTION_KEY = ("filing_entity_id", "transaction_id")
VERSION_ORDER = ("landed_at", *SHEET_ROW)
ID_RANGE = id_range("transaction_id", 2**20)

_COMPARED_VALUES = "struct(transaction_type, transaction_date, transaction_amount)"
_VERSIONS_DIFFER = f"min({_COMPARED_VALUES}) != max({_COMPARED_VALUES})"


def latest_statements(transactions: DataFrame) -> DataFrame:
    """Return the latest version of each transaction."""
    return keep_last(transactions, TRANSACTION_KEY, VERSION_ORDER)


def deduplicate_transactions(transactions: DataFrame) -> DataFrame:
    """Keep each transaction's latest version, adding a version count (``statements``) and a ``conflicting`` flag."""
    return summarize_with_last(
        transactions,
        TRANSACTION_KEY,
        VERSION_ORDER,
        statements="count(*)",
        conflicting=_VERSIONS_DIFFER,
    )


def _deduplicate_staged(transactions: DataFrame) -> DataFrame:
    """Like :func:`deduplicate_transactions`, but shuffle only duplicates. The input should be cheap to rescan."""
    duplicate_keys = transactions.groupBy(*TRANSACTION_KEY).count().filter("count > 1")
    candidates, unique = split_by_candidate_keys(
        transactions, duplicate_keys, TRANSACTION_KEY
    )
    return union_by_name(
        [
            deduplicate_transactions(candidates),
            with_columns(unique, statements="1L", conflicting="false"),
        ]
    )


def read_current_transactions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read the latest version of each clean transaction."""
    return latest_statements(live.read_transactions(spark, data_dir, out_dir))


def merge_transactions(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge deduplicated ``incoming`` transactions with their matching ``existing`` rows, adding ``merge_action``."""
    candidates, _ = split_by_candidate_keys(
        existing.selectExpr(*incoming.columns), incoming, TRANSACTION_KEY
    )
    matched = lookup(candidates, incoming, TRANSACTION_KEY, "semi")
    return summarize_with_last(
        union_by_name([matched, incoming]),
        TRANSACTION_KEY,
        VERSION_ORDER,
        statements="sum(statements)",
        conflicting=f"bool_or(conflicting) OR {_VERSIONS_DIFFER}",
        merge_action=f"""CASE
            WHEN count(*) = 1 THEN 'inserted' WHEN {_VERSIONS_DIFFER} THEN 'updated' ELSE 'restated' END""",
    )


def build_prior_months_filter(raw_rows: DataFrame) -> str:
    """Build a SQL predicate for rows that landed before the calendar month of the latest ``landed_at``."""
    month_start = raw_rows.selectExpr(
        "string(trunc(date(max(landed_at)), 'month'))"
    ).first()[0]
    return f"landed_at < TIMESTAMP_NTZ '{month_start}'" if month_start else "false"


def refresh_transactions(
    store: Store,
    raw_rows: DataFrame,
    corrections: DataFrame,
    appended: DataFrame | None = None,
) -> None:
    """Upsert the rows that landed since the last refresh into the store's ``transactions`` table.

    Review and excluded rows are appended to ``set_aside``. More rows can land exactly at the ``landed_through``
    watermark, so those already processed at that timestamp are tracked in ``last_landed``. All changes are
    committed atomically, so a repeated or restarted refresh processes each row exactly once. Transactions are
    partitioned by ``id_range``, and only the partitions affected by new rows are read and rewritten.

    Files can be backdated, so new ``appended`` rows are detected by the run that registered them, not by timestamp.
    """
    if watermark := store.facts.get("landed_through"):
        processed = store.read("last_landed")
        raw_rows = raw_rows.filter(f"landed_at >= TIMESTAMP_NTZ '{watermark}'").join(
            processed, list(SHEET_ROW), "anti"
        )
    new_watermark = raw_rows.selectExpr("string(max(landed_at))").first()[0]
    last_run_id = None
    if appended is not None:
        unprocessed = appended.filter(
            f"registered_in > {store.facts.get('appended_through', 0)}"
        )
        last_run_id = unprocessed.selectExpr("max(registered_in)").first()[0]
        raw_rows = union_by_name(
            [raw_rows, unprocessed.select(*raw_rows.columns, "file_path")]
        )
    if new_watermark is None and last_run_id is None and "transactions" in store:
        return
    new_watermark = new_watermark or watermark
    outputs = stage(live.pack_outputs(live.route_transactions(raw_rows, corrections)))
    clean = with_columns(live.clean_output(outputs), id_range=ID_RANGE)
    partitions = get_affected_partitions(clean, "id_range")
    upsert_keys = clean.select(*TRANSACTION_KEY).distinct()
    if "transactions" in store:
        changed = merge_transactions(
            store.read("transactions", partitions), deduplicate_transactions(clean)
        )
    else:
        changed = with_columns(_deduplicate_staged(clean), merge_action="'inserted'")
    last_landed = outputs.filter(
        f"string(landed_at) = '{new_watermark}' AND file_path IS NULL"
    ).select(*SHEET_ROW)
    with store.commit() as draft:
        upserts = with_columns(changed, refresh=f"{draft.version}L")
        run_concurrently(
            store.spark,
            [
                partial(
                    merge_into,
                    draft,
                    "transactions",
                    upserts,
                    TRANSACTION_KEY,
                    ["id_range"],
                    partitions,
                    upsert_keys,
                ),
                partial(
                    draft.append, "set_aside", live.set_aside(outputs), ["disposition"]
                ),
                partial(
                    draft.append if new_watermark == watermark else draft.replace,
                    "last_landed",
                    last_landed,
                ),
            ],
        )
        draft.facts.update(landed_through=new_watermark, last_refresh=draft.version)
        if last_run_id:
            draft.facts["appended_through"] = last_run_id


def _update_sheet_counts(
    counts: DataFrame, before: DataFrame, after: DataFrame
) -> DataFrame:
    """Update the per-sheet counts by subtracting the ``before`` outputs and adding the ``after`` outputs."""
    signed_counts = union_by_name(
        [
            counts,
            live.count_per_sheet(after),
            with_columns(live.count_per_sheet(before), sign="-1"),
        ]
    )
    sum_exprs = {
        name: f"sum(coalesce(sign, 1) * {name})"
        for name in counts.columns
        if name != "source_sheet"
    }
    return signed_counts.groupBy("source_sheet").agg(*named(**sum_exprs))


def replay_corrections(
    store: Store, raw_rows: DataFrame, corrections: DataFrame
) -> None:
    """Apply the corrections made since a store's ``outputs`` were loaded or last replayed.

    The last applied review date is reprocessed, because more corrections can arrive for that date. Only the
    rows that those corrections target are rerouted, and only the buckets with changed rows are rewritten.
    """
    watermark = store.facts["reviewed_through"]
    recent_corrections = (
        corrections.filter(f"reviewed_on >= DATE '{watermark}'")
        if watermark
        else corrections
    )
    target_keys = stage(
        live.OUTPUT_BUCKETS.assign(
            recent_corrections.select(*SHEET_ROW).distinct(), store.facts
        )
    )
    existing = lookup(
        store.read("outputs", get_affected_partitions(target_keys, "bucket")),
        target_keys,
        SHEET_ROW,
        "semi",
    )
    rerouted = live.pack_outputs(
        live.route_transactions(
            lookup(raw_rows, target_keys, SHEET_ROW, "semi"), corrections
        )
    )
    before, after = run_concurrently(
        store.spark,
        [
            partial(stage, existing),
            partial(stage, live.OUTPUT_BUCKETS.assign(rerouted, store.facts)),
        ],
    )
    changed_keys = stage(after.exceptAll(before).select(*SHEET_ROW, "bucket"))
    if not (partitions := get_affected_partitions(changed_keys, "bucket")):
        return
    with store.commit() as draft:
        upserts = lookup(after, changed_keys, SHEET_ROW, "semi")
        run_concurrently(
            store.spark,
            [
                partial(
                    merge_into,
                    draft,
                    "outputs",
                    upserts,
                    SHEET_ROW,
                    live.OUTPUT_PARTITIONS,
                    partitions,
                    changed_keys,
                ),
                partial(
                    draft.replace,
                    "counts",
                    _update_sheet_counts(store.read("counts"), before, after),
                ),
            ],
        )
        draft.facts["reviewed_through"] = live.get_latest_review_date(
            recent_corrections
        )


def compare_dispositions(
    raw_rows: DataFrame, prior_corrections: DataFrame, latest_corrections: DataFrame
) -> DataFrame:
    """Return the disposition and reason of each row targeted by ``latest_corrections``, before and after they apply."""
    target_rows = stage(lookup(raw_rows, latest_corrections, SHEET_ROW, "semi"))
    before, after = (
        live.route_transactions(target_rows, corrections).selectExpr(
            *SHEET_ROW,
            f"disposition AS disposition_{suffix}",
            f"reason AS reason_{suffix}",
        )
        for suffix, corrections in (
            ("before", prior_corrections),
            ("after", prior_corrections.union(latest_corrections)),
        )
    )
    return before.join(after, list(SHEET_ROW))


@job
def live_restatement_collapse(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate transactions that appear in multiple reports, keeping the latest version and flagging conflicts."""
    return deduplicate_transactions(
        live.read_transactions(spark, data_dir, out_dir)
    ).drop(*live.ARRIVAL_COLUMNS)


@job
def live_incremental_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert newly landed rows into the stored transactions, and return each transaction with its ``merge_action``.

    A new store is first backfilled with the input table's rows from before its latest month.
    """
    store = open_job_store(spark, out_dir, "live_incremental_refresh")
    corrections = read_corrections(spark, data_dir, out_dir)
    appended = read_appended_rows(spark, out_dir, "live_rows")
    scan = scan_table if appended is None else partial(read_if_present, read=scan_table)
    raw_rows = scan(spark, data_dir, "live_rows")
    if "transactions" not in store:
        backfill_rows = read_if_present(spark, data_dir, "live_rows").filter(
            build_prior_months_filter(raw_rows)
        )
        refresh_transactions(store, backfill_rows, corrections)
    refresh_transactions(store, raw_rows, corrections, appended)
    return store.read("transactions").selectExpr(
        *SHEET_ROW,
        *TRANSACTION_KEY,
        "transaction_type",
        "transaction_date",
        "transaction_amount",
        f"IF(refresh = {store.facts['last_refresh']}, merge_action, 'kept') AS merge_action",
    )


@job
def live_review_replay(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the latest corrections to stored outputs, and report each targeted row's disposition before and after.

    This updates the outputs of ``live_transactions_load``, so downstream jobs in the warehouse see the change. If
    that load has not run there since rows last landed, it is run first with all corrections except those from the
    latest review date.
    """
    store = open_job_store(spark, out_dir, "live_transactions_load")
    version = raw_version(spark, data_dir, out_dir, "live_rows")
    raw_rows, corrections = live.read_inputs(spark, data_dir, out_dir)
    is_latest = f"string(reviewed_on) = '{live.get_latest_review_date(corrections)}'"
    prior_corrections = corrections.filter(f"NOT {is_latest}")
    latest_corrections = corrections.filter(is_latest)
    if not is_up_to_date(store, version):
        live.load_transactions(store, raw_rows, prior_corrections, raw_version=version)
    replay_corrections(store, raw_rows, corrections)
    return open_job_store(spark, out_dir, "live_review_replay").publish(
        "moves", compare_dispositions(raw_rows, prior_corrections, latest_corrections)
    )
