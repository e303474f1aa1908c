"""Load 2020 to 2023 donations from the landed responses of a paginated JSON API.

A pull is one paginated request. Its pages are accepted from page 1 up to the first page that is not
full, which is where a client would have stopped paginating.
"""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame, SparkSession

from rotunda.catalog import job
from rotunda.expressions import (
    add_pushdown_barrier,
    with_columns,
    named,
    timestamp_literal,
)
from rotunda.functions.dates import parse_timestamp
from rotunda.functions.numbers import parse_integer, parse_money
from rotunda.functions.text import placeholder_to_null
from rotunda.operators.dedup import drop_sparse_duplicates
from rotunda.operators.joins import lookup
from rotunda.operators.paging import IS_ACCEPTED, page_state, find_stop_pages
from rotunda.schemas import LEGACY_FIELDS, PULL_PAGE
from rotunda.session import get_bytes_per_batch, materialize
from rotunda.settings import Settings
from rotunda.sources import json_pages
from rotunda.sources.filesystem import Location
from rotunda.sources.store import (
    UNFINISHED,
    Store,
    open_job_store,
    read_published_table,
)
from rotunda.sources.tables import read_table, table_path

RECORD_KEYS = (*PULL_PAGE, "record_number")
TIMESTAMP_FIELDS = (
    "date",
    "report_submit_date",
    "report_due_date",
    "report2_submit_date",
    "report2_due_date",
)
SCOPE_FIELDS = ("activity_type", "amount", "elec_year", "date")


def build_scope_checks(settings: Settings) -> dict[str, str]:
    """Return the predicate a typed record must satisfy for each of ``SCOPE_FIELDS``. Null values fail."""
    start_ts, end_ts = map(timestamp_literal, settings.dates)
    return {
        "activity_type": "activity_type = 'donate'",
        "amount": "amount BETWEEN {} AND {}".format(*settings.amounts),
        "elec_year": "{} BETWEEN {} AND {}".format(
            parse_integer("elec_year"), *settings.election_years
        ),
        "date": f"date >= {start_ts} AND date < {end_ts}",
    }


def add_page_stats(responses_df: DataFrame) -> DataFrame:
    """Add each response's ``page_state`` and ``record_count``."""
    counted_df = with_columns(
        responses_df, record_count=json_pages.record_count("body")
    )
    return with_columns(
        counted_df,
        page_state=page_state("record_count", "page_limit"),
        record_count="coalesce(record_count, 0)",
    )


def flag_accepted_pages(page_stats_df: DataFrame) -> DataFrame:
    """Add an ``accepted`` flag to pages that already have page stats. The input is read twice."""
    return with_columns(
        lookup(page_stats_df, find_stop_pages(page_stats_df), ["pull_id"]),
        accepted=IS_ACCEPTED,
    )


def get_accepted_pages(responses_df: DataFrame) -> DataFrame:
    """Return the accepted responses of each pull, deduplicated by page.

    Pages are selected by key alone, so the bodies of pages without duplicates are not shuffled.
    """
    page_counts_df = responses_df.groupBy(*PULL_PAGE).agg(*named(copies="count(*)"))
    key_stats_df = with_columns(
        lookup(
            page_counts_df, find_stop_pages(add_page_stats(responses_df)), ["pull_id"]
        ),
        wanted=IS_ACCEPTED,
    )
    return drop_sparse_duplicates(responses_df, PULL_PAGE, key_stats_df)


def parse_records(pages_df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Explode pages into records numbered within each page, parsing only ``fields`` from the JSON."""
    parsers = {
        "amount": parse_money,
        **dict.fromkeys(TIMESTAMP_FIELDS, parse_timestamp),
    }
    explode_expr = f"posexplode({json_pages.records_as_structs('body', fields)}) AS (place, record)"
    return pages_df.selectExpr(*PULL_PAGE, explode_expr).selectExpr(
        *PULL_PAGE,
        "place + 1 AS record_number",
        *(
            f"{parsers.get(name, placeholder_to_null)(f'record.{name}')} AS {name}"
            for name in fields
        ),
    )


def parse_in_scope_records(
    pages_df: DataFrame,
    fields: Sequence[str] = LEGACY_FIELDS,
    settings: Settings = Settings(),
) -> DataFrame:
    """Parse pages into typed records and keep those that pass the scope checks."""
    typed_df = parse_records(pages_df, list(dict.fromkeys([*fields, *SCOPE_FIELDS])))
    flagged_df = add_pushdown_barrier(
        with_columns(
            typed_df, in_scope=" AND ".join(build_scope_checks(settings).values())
        ),
        "legacy_records",
    )
    return flagged_df.filter("in_scope").selectExpr(*RECORD_KEYS, *fields)


def read_donations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    fields: Sequence[str] = LEGACY_FIELDS,
) -> DataFrame:
    """Read the given legacy donation fields from ``out_dir`` if published, otherwise parse the raw pages."""
    if (
        published_df := read_published_table(
            spark, out_dir, "legacy_donations_load", "donations"
        )
    ) is not None:
        return published_df.selectExpr(*RECORD_KEYS, *fields)
    return parse_in_scope_records(
        get_accepted_pages(read_table(spark, data_dir, "legacy_responses")), fields
    )


def load_donations(
    store: Store,
    responses_df: DataFrame,
    num_batches: int = 1,
    settings: Settings = Settings(),
) -> None:
    """Overwrite the store's ``donations`` and ``unreadable_pages`` tables.

    Input files are hashed into ``num_batches`` batches, and each batch is committed atomically to a
    staging table. A restart with the same input and settings resumes from the next batch. The
    previous table stays readable until the last batch is committed.
    """
    batched_df = with_columns(
        responses_df, slice=f"pmod(xxhash64(_metadata.file_path), {num_batches})"
    )
    pages_df = materialize(
        add_page_stats(batched_df)
        .groupBy(*PULL_PAGE, "page_state")
        .agg(
            *named(slice="min(slice)", copies="count(*)", digest="max(xxhash64(body))")
        )
    )
    fingerprint = [
        num_batches,
        settings.as_plain(),
        *pages_df.selectExpr("count(*)", "bit_xor(xxhash64(*))").first(),
    ]
    completed_batches = (
        store.facts["slices_done"]
        if store.facts.get("unfinished_source") == fingerprint
        else 0
    )
    for batch_id in range(completed_batches, num_batches):
        # A page that appears in multiple batches is loaded only in the first one.
        key_stats_df = with_columns(
            flag_accepted_pages(pages_df).filter(f"slice = {batch_id} OR copies > 1"),
            wanted=f"accepted AND slice = {batch_id}",
        )
        deduplicated_df = drop_sparse_duplicates(
            batched_df.filter(f"slice = {batch_id}"), PULL_PAGE, key_stats_df
        )
        with store.commit() as draft:
            write = draft.append if batch_id else draft.replace
            write(
                "donations" + UNFINISHED,
                parse_in_scope_records(deduplicated_df, settings=settings),
            )
            draft.facts.update(unfinished_source=fingerprint, slices_done=batch_id + 1)
    with store.commit() as draft:
        draft.finish("donations")
        draft.replace(
            "unreadable_pages",
            pages_df.filter("page_state = 'unreadable'").selectExpr(*PULL_PAGE),
        )
        draft.facts = {"loaded_rows": draft.read("donations").count()}


@job
def legacy_donations_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Publish the donation records from all accepted pages as one typed table. The load is resumable."""
    store = open_job_store(spark, out_dir, "legacy_donations_load")
    input_bytes = Location(spark, table_path(data_dir, "legacy_responses")).total_size()
    num_batches = max(1, ceil(input_bytes / get_bytes_per_batch(spark)))
    load_donations(
        store, read_table(spark, data_dir, "legacy_responses"), num_batches, settings
    )
    return store.read("donations")
