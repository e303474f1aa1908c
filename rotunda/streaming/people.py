"""Streaming ingestion of roster pages, search hits and fetched biographies."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rotunda.catalog import job
from rotunda.expressions import with_columns, literal
from rotunda.functions import prose
from rotunda.functions.names import surname
from rotunda.operators.dedup import summarize_with_last
from rotunda.operators.pruning import Buckets, get_affected_partitions
from rotunda.operators.shaping import union_by_name
from rotunda.operators.upsert import merge_into
from rotunda.plans.people.biography import (
    FETCH_SUCCEEDED,
    filter_article_hits,
    extract_biography_fields,
)
from rotunda.plans.people.roster import (
    CARD_KEY,
    explode_card_violations,
    extract_member_cards,
)
from rotunda.session import run_concurrently, stage
from rotunda.settings import Settings
from rotunda.sources.store import Draft, Store, open_job_store
from rotunda.sources.tables import read_table, stream_table
from rotunda.streaming.runner import run_batches

LISTED_FIELDS = (
    "chamber",
    "district_number",
    "party_affiliation",
    "seat_designation",
    "total_terms",
    "occupation",
)

_HIT_KEY = ("legislator_id", "hit_rank")
_NAME_BUCKETS = Buckets(["full_name"])


def merge_roster(
    draft: Draft, pages: DataFrame, settings: Settings = Settings()
) -> None:
    """Upsert a batch's member cards into ``roster`` by name, sending cards that fail validation to ``quarantine``.

    Each stored row records its source card, so a late-arriving older page changes only ``first_seen`` and
    ``sightings``, and the stream needs no other state. Only buckets containing the batch's names are rewritten.
    """
    columns = ("full_name", *LISTED_FIELDS, "crawled_at", *CARD_KEY, "violations")
    cards = stage(extract_member_cards(pages, settings).select(*columns))
    roster_rows = _NAME_BUCKETS.assign(
        cards.filter("size(violations) = 0").selectExpr(
            "full_name",
            *LISTED_FIELDS,
            "crawled_at AS first_seen",
            "crawled_at AS last_seen",
            "1L AS sightings",
            *CARD_KEY,
        ),
        draft.facts,
    )
    affected_buckets = get_affected_partitions(roster_rows, "bucket")
    batch_names = roster_rows.select("full_name").distinct()
    if "roster" in draft:
        roster_rows = union_by_name(
            [
                roster_rows,
                draft.read("roster", affected_buckets).join(
                    batch_names, "full_name", "semi"
                ),
            ]
        )
    merged = summarize_with_last(
        roster_rows,
        ["full_name"],
        ["last_seen", "chamber", *CARD_KEY],
        first_seen="min(first_seen)",
        sightings="sum(sightings)",
    )
    run_concurrently(
        draft.spark,
        [
            partial(
                merge_into,
                draft,
                "roster",
                merged,
                ["full_name"],
                ["bucket"],
                affected_buckets,
                batch_names,
            ),
            partial(draft.append, "quarantine", explode_card_violations(cards)),
        ],
    )
    _NAME_BUCKETS.make_room(draft, ["roster"], affected_buckets)


def join_hit_and_fetch_streams(
    legislators: DataFrame,
    hits: DataFrame,
    fetches: DataFrame,
    article_prefix: str,
    num_salts: int,
) -> DataFrame:
    """Join qualifying search hits to fetches on URL, emitting each pair once regardless of arrival order.

    Spark keeps both sides in join state, keyed by URL, so they are pruned to what is needed: the surname to
    match and the article's opening text. Hits for many legislators can share one URL, so to avoid skew they are
    salted across ``num_salts`` keys and fetches are replicated for every salt value.
    """
    surnames = legislators.selectExpr(
        "id AS legislator_id", f"{surname('full_name')} AS surname"
    )
    article_hits = (
        filter_article_hits(hits, article_prefix)
        .selectExpr(*_HIT_KEY, "href AS url")
        .join(surnames, "legislator_id")
    )
    salted_hits = with_columns(
        article_hits.dropDuplicates(list(_HIT_KEY)),
        salt=f"pmod(xxhash64({', '.join(_HIT_KEY)}), {num_salts})",
    )
    pages = extract_biography_fields(
        fetches.filter(f"contains(url, {literal(article_prefix)})")
    ).selectExpr(
        "fetch_id",
        "url",
        "status_code",
        f"IF({FETCH_SUCCEEDED}, opening, NULL) AS opening",
    )
    pairs = salted_hits.join(
        with_columns(pages, salt=f"explode(sequence(0L, {num_salts - 1}))"),
        ["url", "salt"],
    )
    is_verified = prose.mentions_subject("opening", "surname")
    return pairs.selectExpr(
        *_HIT_KEY, "fetch_id", "url", "status_code", f"{is_verified} AS verified"
    )


def _get_salt_count(store: Store) -> int:
    """Return ``spark.rotunda.urlSalts`` as persisted on the first run, since the join state is keyed by salt."""
    layout_store = Store(store.spark, f"{store.folder}/_layout")
    if not layout_store.version:
        with layout_store.commit() as draft:
            draft.facts["salts"] = int(
                store.spark.conf.get("spark.rotunda.urlSalts", "8")
            )
    return layout_store.facts["salts"]


@job
def stream_roster_latest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Update the roster incrementally as pages arrive, without waiting for a crawl to finish."""
    store = open_job_store(spark, out_dir, "stream_roster_latest")
    run_batches(
        stream_table(spark, data_dir, "roster_pages"),
        store,
        partial(merge_roster, settings=settings),
    )
    return store.read("roster").drop(*CARD_KEY, "bucket")


@job
def stream_biography_matches(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Match search hits with fetched pages as both arrive, appending each pair once."""
    store = open_job_store(spark, out_dir, "stream_biography_matches")
    legislators = read_table(spark, data_dir, "legislators")
    hits = stream_table(spark, data_dir, "search_hits")
    fetches = stream_table(spark, data_dir, "fetched_pages")
    pairs = join_hit_and_fetch_streams(
        legislators, hits, fetches, settings.article_prefix, _get_salt_count(store)
    )
    run_batches(pairs, store, lambda draft, batch: draft.append("matches", batch))
    return store.read("matches")
