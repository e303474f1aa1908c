"""Streaming ingestion of legacy response pages, which may arrive out of order."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rotunda.catalog import job
from rotunda.expressions import with_columns, named
from rotunda.functions.numbers import money_sum
from rotunda.operators.joins import lookup
from rotunda.operators.paging import IS_ACCEPTED, find_stop_pages
from rotunda.operators.pruning import id_range, get_affected_partitions
from rotunda.operators.shaping import union_by_name
from rotunda.operators.upsert import merge_into
from rotunda.plans.loads.legacy import add_page_stats, parse_in_scope_records
from rotunda.schemas import PULL_PAGE
from rotunda.session import run_concurrently, stage
from rotunda.settings import Settings
from rotunda.sources.store import Draft, open_job_store
from rotunda.sources.tables import stream_table
from rotunda.streaming.runner import run_batches

_PULL_RANGE = id_range("pull_id", 2**12)
_PAGE_PARTITION = f"concat_ws('-', {_PULL_RANGE}, page_number DIV {2**10})"
_PAGE_COLUMNS = (*PULL_PAGE, "page_state", "body", "shelf")
_IS_PENDING = "(stop_state IS NULL AND page_number > stop_page)"


def _get_pending_pages(
    draft: Draft,
    batch_pages: DataFrame,
    existing_pulls: DataFrame | None,
    pull_ranges: list[str],
) -> DataFrame:
    """Return new and buffered pages for the batch's unfinished pulls, with the next expected page as ``awaited``."""
    new_pages = with_columns(batch_pages, is_new="true")
    if existing_pulls is None:
        return with_columns(new_pages, awaited="1L")
    partitions = [
        partition
        for partition in draft.partitions("held")
        if partition.partition("-")[0] in pull_ranges
    ]
    buffered_pages = with_columns(
        lookup(draft.read("held", partitions), existing_pulls, ["pull_id"], "semi"),
        is_new="false",
    )
    pages = lookup(
        union_by_name([new_pages, buffered_pages]),
        existing_pulls.selectExpr("pull_id", "stop_page AS awaited", "pull_status"),
        ["pull_id"],
    )
    return with_columns(
        pages.filter("coalesce(pull_status, 'waiting') = 'waiting'"),
        awaited="coalesce(awaited, 1L)",
    )


def load_pages(
    draft: Draft, responses: DataFrame, settings: Settings = Settings()
) -> None:
    """Ingest a batch of previously unseen pages and append the records of all newly accepted pages to ``donations``.

    ``pulls`` tracks each pull's progress, and ``held`` buffers out-of-order pages until the missing earlier pages
    arrive. Each pull is evaluated from its next expected page, so finalized pages are never read again.
    Both tables are partitioned by pull ID range, and ``held`` also by page number range.
    """
    batch_pages = stage(
        with_columns(add_page_stats(responses), shelf=_PAGE_PARTITION).select(
            *_PAGE_COLUMNS
        )
    )
    pull_ranges = get_affected_partitions(batch_pages, _PULL_RANGE)
    existing_pulls = (
        stage(
            lookup(draft.read("pulls", pull_ranges), batch_pages, ["pull_id"], "semi")
        )
        if "pulls" in draft
        else None
    )
    pages = _get_pending_pages(draft, batch_pages, existing_pulls, pull_ranges)
    stop_pages = stage(find_stop_pages(pages, "awaited"))
    evaluated_pages = with_columns(
        lookup(pages, stop_pages, ["pull_id"]), accepted=IS_ACCEPTED
    )
    buffer_changes = evaluated_pages.filter(f"is_new = {_IS_PENDING}")
    pages_to_buffer = buffer_changes.filter("is_new").select(*_PAGE_COLUMNS)
    records, _ = run_concurrently(
        draft.spark,
        [
            lambda: draft.append(
                "donations",
                parse_in_scope_records(
                    evaluated_pages.filter("accepted"), settings=settings
                ),
            ),
            lambda: merge_into(
                draft,
                "held",
                pages_to_buffer,
                PULL_PAGE,
                ["shelf"],
                get_affected_partitions(buffer_changes, "shelf"),
                buffer_changes,
            ),
        ],
    )
    progress = _aggregate_pull_progress(
        [
            batch_pages.selectExpr("pull_id", "1L AS pages_landed"),
            evaluated_pages.filter("accepted").selectExpr(
                "pull_id", "1L AS pages_accepted"
            ),
            records.selectExpr(
                "pull_id", "1L AS records_loaded", "amount AS loaded_amount"
            ),
            with_columns(
                stop_pages,
                pull_status="decode(stop_state, NULL, 'waiting', 'unreadable', 'failed', 'complete')",
            ),
            *([] if existing_pulls is None else [existing_pulls]),
        ]
    )
    merge_into(
        draft,
        "pulls",
        progress,
        ["pull_id"],
        ["pull_range"],
        pull_ranges,
        existing_pulls,
    )


def _aggregate_pull_progress(progress_dfs: list[DataFrame]) -> DataFrame:
    return (
        union_by_name(progress_dfs)
        .groupBy("pull_id")
        .agg(
            *named(
                **{
                    name: f"coalesce(sum({name}), 0)"
                    for name in ("pages_landed", "pages_accepted", "records_loaded")
                },
                loaded_amount=money_sum("loaded_amount"),
                stop_page="max(stop_page)",
                pull_status="coalesce(max(nullif(pull_status, 'waiting')), 'waiting')",
                pull_range=_PULL_RANGE,
            )
        )
    )


@job
def stream_legacy_pages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Load response pages incrementally, buffer out-of-order pages, and return each pull's progress."""
    store = open_job_store(spark, out_dir, "stream_legacy_pages")
    deduplicated_pages = stream_table(
        spark, data_dir, "legacy_responses"
    ).dropDuplicates(list(PULL_PAGE))
    run_batches(deduplicated_pages, store, partial(load_pages, settings=settings))
    return store.read("pulls").drop("pull_range")
