"""Streaming jobs for live transactions: routing, review rate, filer totals and large donor alerts."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rotunda.catalog import job
from rotunda.expressions import with_columns, named, struct_of
from rotunda.functions.names import name_key
from rotunda.functions.numbers import MONEY_TOTAL, money_sum
from rotunda.operators.joins import lookup
from rotunda.operators.pruning import Buckets, get_affected_partitions
from rotunda.operators.shaping import union_by_name
from rotunda.operators.upsert import merge_into
from rotunda.plans.funding.eras import LIVE_DONOR
from rotunda.plans.loads import live
from rotunda.plans.loads.live_updates import (
    VERSION_ORDER,
    TRANSACTION_KEY,
    latest_statements,
)
from rotunda.schemas import SHEET_ROW
from rotunda.session import run_concurrently, stage
from rotunda.sources.raw_rows import read_corrections, stream_raw_rows
from rotunda.sources.store import Draft, open_job_store
from rotunda.streaming.runner import reduce_batches, run_batches, run_to_files

WINDOW_DAYS = 7
ALERT_MIN_ROWS = 20
ALERT_THRESHOLD_PERCENT = 8

LARGE_DONOR_DOLLARS = 1000

_FILER_MONTH_KEY = ("filing_entity_id", "month_start")
_DONOR_YEAR_KEY = ("filing_entity_id", "donor_key", "txn_year")


def compute_weekly_review_rate(routed: DataFrame) -> DataFrame:
    """Aggregate dispositions over a sliding week of arrival dates. State is one row per day, even with late data."""
    window_starts = (
        f"explode(sequence(date(landed_at) - {WINDOW_DAYS - 1}, date(landed_at)))"
    )
    weekly_counts = (
        routed.selectExpr("disposition", f"{window_starts} AS window_start")
        .groupBy("window_start")
        .agg(
            *named(
                landed_rows="count(*)",
                review_rows="count_if(disposition = 'review')",
                excluded_rows="count_if(disposition = 'excluded')",
            )
        )
    )
    return with_columns(
        weekly_counts,
        review_rate="review_rows / landed_rows",
        alert=f"landed_rows >= {ALERT_MIN_ROWS} AND review_rows * 100 > landed_rows * {ALERT_THRESHOLD_PERCENT}",
    )


def build_signed_changelog(versions: DataFrame) -> DataFrame:
    """Build an update-mode changelog: ``sign`` is 1 for a transaction's new current version and -1 for the superseded one.

    Spark's keyed state holds each transaction's versions, tagged with their batch timestamp. Pass at most one
    version per transaction and delivery to keep that history short. Duplicate versions are counted once.
    """
    struct_fields = [
        *VERSION_ORDER,
        *(name for name in versions.columns if name not in VERSION_ORDER),
    ]
    timestamped = with_columns(
        versions,
        entry=f"struct({struct_of(struct_fields)} AS statement, current_timestamp() AS batch)",
    )
    histories = timestamped.groupBy(*TRANSACTION_KEY).agg(
        *named(history="collect_list(entry)")
    )
    before_after = with_columns(histories, now="current_timestamp()").select(
        named(
            after="array_max(history.statement)",
            before="array_max(filter(history, entry -> entry.batch != now).statement)",
        )
    )
    changed = before_after.filter("after IS DISTINCT FROM before")
    changelog = changed.selectExpr("stack(2, 1, after, -1, before) AS (sign, entry)")
    return changelog.filter("entry IS NOT NULL").select("sign", "entry.*")


@dataclass(frozen=True)
class TransactionSummary:
    """A grouped summary of current transactions, maintained incrementally as new versions supersede old ones.

    The store holds ``sums`` of the current versions at the grain defined by ``cells``, and their rollup per group.
    Each batch adds its :func:`build_signed_changelog` rows to the sums. Both tables are partitioned by year and
    by a hash of the group key, and a batch reads and rewrites only the partitions of the groups it affects.
    """

    table: str
    groups: Sequence[str]
    cells: Mapping[str, str]
    counted: str
    measures: Mapping[str, str]
    summarize: Callable[[DataFrame], DataFrame]
    keep: str = "true"

    def statements(self, transactions: DataFrame) -> DataFrame:
        """Project clean transactions to their key, version columns, ``counted`` flag, dimensions and measures."""
        derived_columns = {
            "counted": self.counted,
            "txn_year": "year(transaction_date)",
            **self.cells,
            **self.measures,
        }
        return with_columns(transactions, **derived_columns).selectExpr(
            *dict.fromkeys([*TRANSACTION_KEY, *VERSION_ORDER, *derived_columns])
        )

    def apply_batch(self, draft: Draft, changelog: DataFrame) -> None:
        """Apply a batch of signed changelog rows to the sums and update the summary table."""
        buckets = Buckets(self.groups, "txn_year")
        grain_columns = ("bucket", "txn_year", *self.cells)
        changes = stage(
            buckets.assign(changelog.filter("counted"), draft.facts).select(
                *grain_columns, "sign", *self.measures
            )
        )
        affected_buckets = get_affected_partitions(changes, "bucket")
        signed_dfs = [changes]
        affected_groups = changes.select(*self.groups).distinct()
        if "sums" in draft:
            signed_dfs.append(
                with_columns(
                    lookup(
                        draft.read("sums", affected_buckets),
                        affected_groups,
                        self.groups,
                        "semi",
                    ),
                    sign="1",
                )
            )
        sum_exprs = {name: money_sum(f"sign * {name}") for name in self.measures}
        sums = stage(
            union_by_name(signed_dfs)
            .groupBy(*grain_columns)
            .agg(*named(**sum_exprs))
            .filter("transactions > 0")
        )
        summary = buckets.assign(self.summarize(sums).filter(self.keep), draft.facts)
        run_concurrently(
            draft.spark,
            [
                partial(
                    merge_into,
                    draft,
                    table,
                    df,
                    self.groups,
                    ["bucket"],
                    affected_buckets,
                    affected_groups,
                )
                for table, df in (("sums", sums), (self.table, summary))
            ],
        )
        buckets.make_room(draft, ["sums", self.table], affected_buckets)


def _compute_monthly_totals(months: DataFrame) -> DataFrame:
    return months.selectExpr(
        *_FILER_MONTH_KEY,
        "bigint(transactions)",
        "contributed",
        "returned",
        f"CAST(contributed - returned AS {MONEY_TOTAL}) AS net_amount",
        "txn_year",
    )


def _compute_yearly_donations(days: DataFrame) -> DataFrame:
    """Roll up donations by year. The input is pre-aggregated by day, so the running total's window has at most 366 rows."""
    running_totals = with_columns(
        days,
        so_far=f"sum(amount) OVER (PARTITION BY {', '.join(_DONOR_YEAR_KEY)} ORDER BY day)",
    )
    return running_totals.groupBy(*_DONOR_YEAR_KEY).agg(
        *named(
            crossed_on=f"min(IF(so_far >= {LARGE_DONOR_DOLLARS}, day, NULL))",
            gifts="bigint(sum(transactions))",
            total_amount=money_sum("amount"),
        )
    )


MONTHLY_TOTALS = TransactionSummary(
    table="totals",
    groups=_FILER_MONTH_KEY,
    cells={
        "filing_entity_id": "filing_entity_id",
        "month_start": "trunc(transaction_date, 'month')",
    },
    counted="filing_entity_id IS NOT NULL AND transaction_type IN ('Contribution', 'Return Contribution')",
    measures={
        "transactions": "1",
        "contributed": "IF(transaction_type = 'Contribution', transaction_amount, 0)",
        "returned": "IF(transaction_type = 'Contribution', 0, abs(transaction_amount))",
    },
    summarize=_compute_monthly_totals,
)

LARGE_DONORS = TransactionSummary(
    table="alerts",
    groups=_DONOR_YEAR_KEY,
    cells={
        "filing_entity_id": "filing_entity_id",
        "donor_key": name_key(LIVE_DONOR),
        "day": "transaction_date",
    },
    counted="filing_entity_id IS NOT NULL AND transaction_type = 'Contribution' AND transaction_amount > 0",
    measures={"transactions": "1", "amount": "transaction_amount"},
    summarize=_compute_yearly_donations,
    keep="donor_key IS NOT NULL AND crossed_on IS NOT NULL",
)


def _stream_routed(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> DataFrame:
    """Stream stored and appended rows, routing each once using the corrections available at read time."""
    return live.route_transactions(
        stream_raw_rows(spark, data_dir, out_dir, "live_rows"),
        read_corrections(spark, data_dir, out_dir),
    )


def _maintain_summary(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    job_name: str,
    summary: TransactionSummary,
) -> DataFrame:
    store = open_job_store(spark, out_dir, job_name)
    versions = summary.statements(
        live.clean_transactions(_stream_routed(spark, data_dir, out_dir))
    )
    latest_versions = reduce_batches(
        versions, latest_statements, f"{store.folder}/statements"
    )
    run_batches(
        build_signed_changelog(latest_versions), store, summary.apply_batch, "update"
    )
    return store.read(summary.table).drop("bucket")


@job
def stream_live_transactions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Repair, validate and route transactions as they arrive, appending to the clean, review and excluded outputs."""
    sink_dir = open_job_store(spark, out_dir, "stream_live_transactions").folder
    outputs = run_to_files(
        live.pack_outputs(_stream_routed(spark, data_dir, out_dir)),
        sink_dir,
        ["disposition"],
    )
    core_columns = (
        *TRANSACTION_KEY,
        "transaction_type",
        "transaction_date",
        "transaction_amount",
    )
    return outputs.selectExpr(
        *SHEET_ROW,
        "disposition",
        "reason",
        *(f"standardized.{name}" for name in core_columns),
    )


@job
def stream_review_rate(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Monitor the fraction of incoming rows that need review over a sliding week to detect bad deliveries."""
    store = open_job_store(spark, out_dir, "stream_review_rate")
    weekly_rates = compute_weekly_review_rate(_stream_routed(spark, data_dir, out_dir))
    run_batches(
        weekly_rates,
        store,
        lambda draft, all_windows: draft.replace("windows", all_windows),
        "complete",
    )
    return store.read("windows")


@job
def stream_filer_monthly_totals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain each filer's monthly totals as late, restated and amended transactions arrive."""
    return _maintain_summary(
        spark, data_dir, out_dir, "stream_filer_monthly_totals", MONTHLY_TOTALS
    ).drop("txn_year")


@job
def stream_large_donor_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain an alert for each donor whose contributions to one filer reach 1,000 dollars in a calendar year."""
    return _maintain_summary(
        spark, data_dir, out_dir, "stream_large_donor_alerts", LARGE_DONORS
    )
