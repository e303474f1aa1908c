"""Tests that streaming results match batch results regardless of arrival order or point of failure."""

import os
from datetime import date, datetime

import pytest

from rotunda.plans.loads import legacy_sql
from rotunda.sources.store import open_job_store
from rotunda.streaming import pages, pages_sql, runner, transactions, transactions_sql
from tests.crowded_tables import write_dense_tables
from tests.support import (
    assert_same_rows,
    append_in_batches,
    append_raw_file,
    rows_of,
    run_sql,
    read_sample_rows,
    settings,
    stopping_after_commit,
    stopping_before_commit,
    make_transaction,
    unreadable,
)


@pytest.fixture(scope="module")
def crowded_dir(spark, tmp_path_factory):
    write_dense_tables(data_dir := tmp_path_factory.mktemp("crowded"))
    return data_dir


@pytest.mark.parametrize(
    "stream, sql",
    [
        (transactions.stream_filer_monthly_totals, transactions_sql.MONTHLY_TOTALS),
        (transactions.stream_large_donor_alerts, transactions_sql.LARGE_DONOR_ALERTS),
        (transactions.stream_review_rate, transactions_sql.WEEKLY_REVIEW_RATES),
    ],
    ids=["totals", "alerts", "review rate"],
)
def test_aggregates_match_reference_sql_after_each_batch(
    spark, crowded_dir, tmp_path, stream, sql
):
    job_args = spark, str(tmp_path), str(tmp_path / "out")
    append_raw_file(
        tmp_path, "live_corrections", read_sample_rows(crowded_dir, "live_corrections")
    )
    for batch_index in append_in_batches(
        tmp_path, live_rows=read_sample_rows(crowded_dir, "live_rows")
    ):
        if batch_index == 1:
            with stopping_before_commit(stream.__name__):
                stream(*job_args)
        assert_same_rows(stream(*job_args).collect(), run_sql(tmp_path, sql)[1])


def test_routed_rows_are_appended_exactly_once_with_single_file_batches(
    spark, crowded_dir, tmp_path
):
    append_raw_file(
        tmp_path, "live_corrections", read_sample_rows(crowded_dir, "live_corrections")
    )
    with settings(spark, {"spark.rotunda.maxBytesPerBatch": "1"}):
        for batch_index in append_in_batches(
            tmp_path, 4, live_rows=read_sample_rows(crowded_dir, "live_rows")
        ):
            if batch_index % 2:
                result_df = transactions.stream_live_transactions(
                    spark, str(tmp_path), str(tmp_path / "out")
                )
    assert_same_rows(
        result_df.collect(), run_sql(tmp_path, transactions_sql.ROUTED_TRANSACTIONS)[1]
    )
    assert (tmp_path / "out/stream_live_transactions/_stream/commits/3").exists()


@pytest.mark.parametrize(
    "stream",
    [transactions.stream_filer_monthly_totals, transactions.stream_review_rate],
)
def test_batch_replay_after_store_commit_is_idempotent(spark, tmp_path, stream):
    job_args = spark, str(tmp_path), str(tmp_path / "out")
    append_raw_file(tmp_path, "live_corrections", [])
    append_raw_file(tmp_path, "live_rows", [make_transaction(1)])
    with stopping_after_commit():
        stream(*job_args)
    append_raw_file(tmp_path, "live_rows", [make_transaction(2)])
    assert rows_of(stream(*job_args)) == rows_of(stream(spark, str(tmp_path)))
    assert open_job_store(spark, job_args[2], stream.__name__).version == 2


def test_new_file_with_old_modification_time_is_ingested(spark, tmp_path):
    job_args = spark, str(tmp_path), str(tmp_path / "out")
    append_raw_file(tmp_path, "live_corrections", [])
    append_raw_file(tmp_path, "live_rows", [make_transaction(1)])
    transactions.stream_live_transactions(*job_args)
    append_raw_file(tmp_path, "live_rows", [make_transaction(2)])
    old_mtime = datetime(2001, 1, 1).timestamp()
    os.utime(tmp_path / "live_rows.parquet/part-1.parquet", (old_mtime, old_mtime))
    assert rows_of(
        transactions.stream_live_transactions(*job_args), "transaction_id"
    ) == [(1,), (2,)]


def test_large_donor_alert_is_raised_updated_and_retracted(spark, tmp_path):
    def ingest_and_get_alerts(row_number, **overrides):
        append_raw_file(
            tmp_path,
            "live_rows",
            [make_transaction(row_number, contributor_last_name="Lee", **overrides)],
        )
        alerts_df = transactions.stream_large_donor_alerts(
            spark, str(tmp_path), str(tmp_path / "out")
        )
        return rows_of(alerts_df, "crossed_on", "gifts", "total_amount")

    append_raw_file(tmp_path, "live_corrections", [])
    later_ts = datetime(2025, 1, 1)
    assert ingest_and_get_alerts(1, transaction_amount="1000") == [
        (date(2024, 3, 4), 1, 1000)
    ]
    assert ingest_and_get_alerts(
        2, transaction_id="1", transaction_amount="1000", transaction_date="2024-01-02"
    ) == [(date(2024, 1, 2), 1, 1000)]
    assert (
        ingest_and_get_alerts(
            3, transaction_id="1", transaction_type="Loan Received", landed_at=later_ts
        )
        == []
    )
    assert ingest_and_get_alerts(4, transaction_id="1", transaction_amount="5000") == []


def test_out_of_order_pages_are_buffered_until_missing_pages_arrive(
    spark, crowded_dir, tmp_path
):
    job_args = spark, str(tmp_path), str(tmp_path / "out")
    for batch_index in append_in_batches(
        tmp_path, legacy_responses=read_sample_rows(crowded_dir, "legacy_responses")
    ):
        if batch_index == 1:
            with stopping_before_commit("stream_legacy_pages"):
                pages.stream_legacy_pages(*job_args)
        assert_same_rows(
            pages.stream_legacy_pages(*job_args).collect(),
            run_sql(tmp_path, pages_sql.PULL_PROGRESS)[1],
        )
        store = open_job_store(spark, job_args[2], "stream_legacy_pages")
        assert_same_rows(
            store.read("donations").collect(),
            run_sql(tmp_path, legacy_sql.DONATIONS)[1],
        )
        buffered_df = store.read("held").join(store.read("pulls"), "pull_id")
        assert set(rows_of(buffered_df, "pull_status", "page_number > stop_page")) == {
            ("waiting", True)
        }


def test_small_transaction_batch_reads_only_affected_partitions(spark, tmp_path):
    job_args = spark, str(tmp_path), str(tmp_path / "out")
    append_raw_file(tmp_path, "live_corrections", [])
    append_raw_file(
        tmp_path,
        "live_rows",
        [make_transaction(1), make_transaction(2**20, transaction_date="2023-05-01")],
    )
    transactions.stream_filer_monthly_totals(*job_args)
    append_raw_file(
        tmp_path,
        "live_rows",
        [
            make_transaction(2, transaction_id="1", transaction_amount="7"),
            make_transaction(3),
        ],
    )
    with unreadable(tmp_path, "bucket=2023-0"), unreadable(tmp_path, "statements/rows"):
        totals_df = transactions.stream_filer_monthly_totals(*job_args)
    assert rows_of(totals_df, "year(month_start)", "transactions", "net_amount") == [
        (2023, 1, 10),
        (2024, 2, 17),
    ]


def test_on_disk_state_stays_small_for_skewed_transaction_id(spark, tmp_path):
    job_args = spark, str(tmp_path), str(tmp_path / "out")
    checkpoint = tmp_path / "out/stream_large_donor_alerts/_stream"
    append_raw_file(tmp_path, "live_corrections", [])
    with settings(spark, {"spark.rotunda.rowsPerPartition": "100"}):
        for row_numbers in (range(3000), range(3000, 6000)):
            append_raw_file(
                tmp_path,
                "live_rows",
                [
                    make_transaction(
                        n, contributor_last_name=f"N{n}", transaction_amount=str(n)
                    )
                    | {"transaction_id": "0" if n % 10 else str(n)}
                    for n in row_numbers
                ],
            )
            alerts_df = transactions.stream_large_donor_alerts(*job_args)
            assert_same_rows(
                alerts_df.collect(),
                run_sql(tmp_path, transactions_sql.LARGE_DONOR_ALERTS)[1],
            )
    assert (
        len(
            open_job_store(spark, job_args[2], "stream_large_donor_alerts").partitions(
                "alerts"
            )
        )
        > 6
    )
    assert (
        spark.read.parquet(f"{checkpoint.parent}/statements/rows")
        .filter("transaction_id = 0")
        .count()
        == 2
    )
    assert runner.ROCKSDB in (checkpoint / "offsets/1").read_text()
    assert spark.conf.get(runner.STATE_PROVIDER, None) is None


def test_small_page_batch_reads_only_affected_partitions(spark, tmp_path):
    def make_page(pull_id, page_number):
        return {
            "pull_id": pull_id,
            "page_number": page_number,
            "page_limit": 1,
            "body": '{"output": [{}]}',
        }

    job_args = spark, str(tmp_path), str(tmp_path / "out")
    append_raw_file(
        tmp_path, "legacy_responses", [make_page(1, 2), make_page(2**12, 2)]
    )
    pages.stream_legacy_pages(*job_args)
    append_raw_file(tmp_path, "legacy_responses", [make_page(1, 1)])
    with unreadable(tmp_path, "pull_range=1"), unreadable(tmp_path, "shelf=1-0"):
        pulls_df = pages.stream_legacy_pages(*job_args)
    assert rows_of(pulls_df, "pull_id", "pages_accepted") == [(1, 2), (2**12, 0)]
