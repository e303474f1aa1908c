"""The deduplicated funding ledger and its reconciliation and coverage checks."""

from pyspark.sql import DataFrame, SparkSession

from rotunda.catalog import job
from rotunda.expressions import add_pushdown_barrier, with_columns, named
from rotunda.functions.dates import election_year
from rotunda.functions.names import name_key
from rotunda.functions.numbers import money_sum
from rotunda.operators.dedup import summarize_with_first, summarize_with_last
from rotunda.operators.shaping import union_by_name
from rotunda.plans.funding.eras import (
    ALIGNED_COLUMNS,
    Eras,
    read_eras,
    read_legacy_era,
    read_live_era,
)
from rotunda.plans.loads.legacy import RECORD_KEYS
from rotunda.plans.loads.live_updates import VERSION_ORDER, TRANSACTION_KEY
from rotunda.session import materialize
from rotunda.sources.raw_rows import is_up_to_date, raw_version
from rotunda.sources.store import Store, open_job_store

# The live source is authoritative from this date onward; the legacy source is authoritative before it.
CUTOVER_DATE = "2023-12-20"

# Inclusive date range covered by both the legacy and live sources.
OVERLAP_DATE_RANGE = ("2023-01-01", "2024-01-12")

LEDGER_COLUMNS = (*ALIGNED_COLUMNS, "cycle", "recipient_key", "donor_key")

IS_DONATION = "kind IN ('gift', 'return')"
IS_POSITIVE_GIFT = "kind = 'gift' AND amount > 0"

_IS_CASH_FLOW = "kind != 'balance' AND txn_date IS NOT NULL AND amount IS NOT NULL"
_BOOK_EXPR = f"""CASE
    WHEN era = IF(txn_date < DATE '{CUTOVER_DATE}', 'live', 'legacy') THEN 'left_out'
    WHEN kind = 'balance' THEN 'balances'
    WHEN {_IS_CASH_FLOW} THEN 'ledger'
    ELSE 'left_out' END"""

_RAW_TABLES = ("archive_rows", "live_rows")
_LOAD_JOBS = (
    "archive_contributions_load",
    "legacy_donations_load",
    "live_transactions_load",
)


def with_keys(aligned: DataFrame) -> DataFrame:
    """Add the election ``cycle`` and the normalized name keys ``recipient_key`` and ``donor_key``."""
    return with_columns(
        aligned,
        cycle=election_year("year(txn_date)"),
        recipient_key=name_key("recipient"),
        donor_key=name_key("donor"),
    )


def deduplicate_eras(eras: Eras) -> DataFrame:
    """Deduplicate and union the aligned eras; ``source_rows`` counts the input rows per output row.

    Rows without an id (all archive rows and some legacy records) are never deduplicated.
    """
    legacy_records = with_columns(
        eras.legacy,
        own_ref="IF(id IS NULL, source_ref, NULL)",
        file_path="string(NULL)",
    )
    era_dfs = (
        with_columns(eras.archive, source_rows="1L"),
        summarize_with_first(
            legacy_records, ["id", "own_ref"], RECORD_KEYS, source_rows="count(*)"
        ),
        summarize_with_last(
            eras.live, TRANSACTION_KEY, VERSION_ORDER, source_rows="count(*)"
        ),
    )
    return union_by_name(
        df.selectExpr(*ALIGNED_COLUMNS, "source_rows", "file_path") for df in era_dfs
    )


def build_ledger(eras: Eras) -> DataFrame:
    """Return the deduplicated gifts, returns and loans that have a date and amount, across all three eras."""
    entries = deduplicate_eras(eras).filter(f"{_BOOK_EXPR} = 'ledger'")
    return add_pushdown_barrier(with_keys(entries.select(*ALIGNED_COLUMNS)), "ledger")


def publish_ledger(store: Store, eras: Eras, **metadata: object) -> None:
    """Publish ``entries``, partitioned by ``book`` (``ledger``, ``balances``, ``left_out``), and ``era_counts``.

    The entries account for every source row, so the counts are derived from them to avoid recomputing the eras.
    """
    with store.commit() as transaction:
        entries = transaction.replace(
            "entries",
            with_columns(with_keys(deduplicate_eras(eras)), book=_BOOK_EXPR),
            ["book"],
        )
        transaction.replace(
            "era_counts",
            entries.groupBy("era").agg(
                *named(
                    kept_rows="count_if(book = 'ledger')",
                    left_out_rows="sum(source_rows) - count_if(book = 'ledger')",
                    balance_rows="count_if(book = 'balances')",
                )
            ),
        )
        transaction.facts.update(metadata)


def _get_load_versions(spark: SparkSession, out_dir: str | None) -> dict[str, int]:
    return {
        job_name: open_job_store(spark, out_dir, job_name).version
        for job_name in _LOAD_JOBS
        if out_dir
    }


def select_ledger_entries(entries: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the ledger columns and any extra columns from the ``ledger`` partition of the published entries."""
    return entries.filter("book = 'ledger'").selectExpr(*LEDGER_COLUMNS, *extra_columns)


def read_ledger(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read the ledger from ``out_dir``, or rebuild it if it is missing or the raw tables or loads have changed."""
    if out_dir:
        store = open_job_store(spark, out_dir, "funding_ledger")
        load_versions_match = store.facts.get("built_on") == _get_load_versions(
            spark, out_dir
        )
        if load_versions_match and is_up_to_date(
            store, raw_version(spark, data_dir, out_dir, *_RAW_TABLES)
        ):
            return select_ledger_entries(store.read("entries"))
    return build_ledger(read_eras(spark, data_dir, out_dir))


def reconcile_overlap(legacy: DataFrame, live: DataFrame) -> DataFrame:
    """Count one-to-one matches between aligned legacy and live rows for each month of the overlap.

    Rows are counted rather than joined: the number of pairs per match key is the smaller of the two row counts.
    """
    combined = union_by_name(df.selectExpr(*ALIGNED_COLUMNS) for df in (legacy, live))
    overlap = with_keys(
        combined.filter(
            f"{_IS_CASH_FLOW} AND txn_date BETWEEN DATE '{OVERLAP_DATE_RANGE[0]}' AND DATE '{OVERLAP_DATE_RANGE[1]}'"
        )
    )
    counts_by_key = overlap.groupBy(
        "txn_date", "kind", "amount", "recipient_key", "donor_key"
    ).agg(
        *named(in_legacy="count_if(era = 'legacy')", in_live="count_if(era = 'live')")
    )
    pair_counts = with_columns(
        counts_by_key,
        month_start="trunc(txn_date, 'month')",
        pairs="least(in_legacy, in_live)",
    )
    return pair_counts.groupBy("month_start").agg(
        *named(
            legacy_rows="sum(in_legacy)",
            live_rows="sum(in_live)",
            matched_pairs="sum(pairs)",
            legacy_only="sum(in_legacy - pairs)",
            live_only="sum(in_live - pairs)",
            matched_amount=money_sum("amount * CAST(pairs AS decimal(18,0))"),
        )
    )


def compute_monthly_coverage(ledger: DataFrame) -> DataFrame:
    """Compute row counts per era and the net amount for every month in the ledger's date range.

    The trailing 12-month sum is computed by exploding each month's net amount into the 12 windows that include it.
    """
    count_exprs = {f"{era}_rows": f"count_if(era = '{era}')" for era in Eras._fields}
    monthly_totals = materialize(
        ledger.groupBy(*named(month_start="trunc(txn_date, 'month')")).agg(
            *named(**count_exprs, net=money_sum("amount", IS_DONATION))
        )
    )
    calendar = monthly_totals.agg(
        *named(months="sequence(min(month_start), max(month_start), INTERVAL 1 MONTH)")
    )
    window_ends_expr = (
        "sequence(month_start, add_months(month_start, 11), INTERVAL 1 MONTH)"
    )
    combined = union_by_name(
        [
            monthly_totals,
            monthly_totals.selectExpr(
                f"explode({window_ends_expr}) AS month_start", "net AS trailing_part"
            ),
            calendar.selectExpr(
                "explode(months) AS month_start", "true AS in_calendar"
            ),
        ]
    )
    coverage = combined.groupBy("month_start").agg(
        *named(
            **{name: f"coalesce(sum({name}), 0)" for name in count_exprs},
            net_amount=money_sum("net"),
            trailing_amount=money_sum("trailing_part"),
            is_gap="count(net) = 0",
            in_calendar="bool_or(in_calendar)",
        )
    )
    return coverage.filter("in_calendar").drop("in_calendar")


@job
def funding_ledger(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish a unified funding table across all eras for downstream reports in the same warehouse."""
    store = open_job_store(spark, out_dir, "funding_ledger")
    load_versions = _get_load_versions(spark, out_dir)
    current_raw_version = raw_version(spark, data_dir, out_dir, *_RAW_TABLES)
    publish_ledger(
        store,
        read_eras(spark, data_dir, out_dir),
        built_on=load_versions,
        raw_version=current_raw_version,
    )
    return select_ledger_entries(store.read("entries"))


@job
def legacy_live_overlap(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Reconcile the months covered by both the legacy and live sources to validate the cutover date."""
    return reconcile_overlap(
        read_legacy_era(spark, data_dir, out_dir),
        read_live_era(spark, data_dir, out_dir),
    )


@job
def ledger_month_coverage(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report row counts and amounts per month, including months that no source covers."""
    return compute_monthly_coverage(read_ledger(spark, data_dir, out_dir))
