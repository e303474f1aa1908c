"""Tests for physical plans, decoder serialization and the CLI."""

import re
import subprocess
import sys
from pathlib import Path

import pytest
from pyspark import cloudpickle

from rotunda import cli
from rotunda.catalog import all_jobs
from rotunda.plans.funding.ledger import read_ledger
from rotunda.plans.loads import archive, audits, live
from rotunda.plans.people import biography, roster
from rotunda.sources import articles, roster_pages, workbooks
from rotunda.sources.tables import read_table, scan_table
from tests.support import (
    append_raw_file,
    get_max_codegen_method_size,
    get_physical_plan,
    rows_of,
    settings,
)


def test_archive_standardization_does_not_shuffle(spark, tiny_dir):
    assert "Exchange" not in get_physical_plan(
        archive.standardize_contributions(scan_table(spark, tiny_dir, "archive_rows"))
    )


def test_archive_standardization_codegen_fits_jit_method_limit(spark, tiny_dir):
    assert (
        get_max_codegen_method_size(
            archive.standardize_contributions(
                scan_table(spark, tiny_dir, "archive_rows")
            )
        )
        <= 8000
    )


def test_table_with_enough_files_is_not_repartitioned(spark, tmp_path):
    for _ in range(spark.sparkContext.defaultParallelism):
        append_raw_file(tmp_path, "archive_rows", [])
    assert "Exchange" not in get_physical_plan(
        read_table(spark, str(tmp_path), "archive_rows")
    )


def test_corrections_are_broadcast_only_below_threshold(spark, tiny_dir):
    def build_routed_df():
        return live.route_transactions(
            *(
                scan_table(spark, tiny_dir, name)
                for name in ("live_rows", "live_corrections")
            )
        )

    broadcast_join_df = build_routed_df()
    assert "BroadcastHashJoin" in get_physical_plan(broadcast_join_df)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        assert "Broadcast" not in get_physical_plan(build_routed_df())
        assert rows_of(build_routed_df()) == rows_of(broadcast_join_df)


def test_ledger_plan_has_no_python_cross_join_or_single_partition_step(spark, tiny_dir):
    assert not re.search(
        "Python|InArrow|Cartesian|NestedLoop|SinglePartition",
        get_physical_plan(read_ledger(spark, tiny_dir)),
    )


def test_archive_filter_does_not_reparse_amounts(spark, tiny_dir):
    plan = get_physical_plan(
        archive.read_contributions(spark, tiny_dir)
        .filter("contr_amount > 0")
        .select("transaction_type")
    )
    assert plan.count("regexp_extract(contr_amount") == 1
    assert "contr_date" not in plan


def test_date_audit_prunes_unused_columns(spark, tiny_dir):
    read_schemas = re.findall(
        "ReadSchema: struct<(.*)>",
        get_physical_plan(audits.date_text_audit(spark, tiny_dir)),
    )
    assert read_schemas == ["transaction_date:string", "contr_date:string"]


@pytest.mark.parametrize(
    "query", [roster.roster_bios_and_headshots, biography.biography_coverage_report]
)
def test_pages_are_parsed_in_a_single_map_in_arrow(spark, tiny_dir, query):
    assert get_physical_plan(query(spark, tiny_dir)).count("MapInArrow") == 1


def test_cli_lists_runs_and_queries_jobs(
    spark, tiny_dir, tmp_path, capsys, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    cli.main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(all_jobs())

    def run_cli(*args):
        cli.main([*args, "--out", str(tmp_path)])
        return capsys.readouterr().out

    with pytest.raises(SystemExit, match="Nothing is published"):
        run_cli("show", "vote_roll_calls")
    assert "party_split" in run_cli(
        "run", "vote_roll_calls", "--data", tiny_dir, "--save"
    )
    assert "vote_roll_calls__result(bill_id, " in run_cli("show", "vote_roll_calls")
    assert "stored_rows" in run_cli(
        "rebuild", "live_transactions_load", "--data", tiny_dir
    )
    assert "Transaction Date missing" in run_cli(
        "sql", "SELECT review_reason FROM live_transactions_load__review"
    )


@pytest.mark.parametrize(
    "decoder",
    [
        articles._parse_article,
        roster_pages._parse_page_parts,
        workbooks._iter_workbook_rows,
    ],
)
def test_pickled_decoders_run_without_the_package_installed(decoder, tmp_path):
    script = "import pickle, sys; list(pickle.load(sys.stdin.buffer)(b'')); assert 'rotunda' not in sys.modules"
    subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(decoder),
        cwd=tmp_path,
        check=True,
    )


def test_docs_list_every_job():
    documented_jobs = re.findall(
        r"(?m)^\| \[`(\w+)`\]",
        (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(),
    )
    assert sorted(documented_jobs) == list(all_jobs())
