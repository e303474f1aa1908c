"""Command line: list the jobs, run some, rebuild the warehouse, or query its tables."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from pathlib import Path

from rotunda.catalog import all_jobs, run_job
from rotunda.plans.rebuild import LOADS, warehouse_rebuild
from rotunda.session import build_session
from rotunda.settings import Settings
from rotunda.sources.store import open_job_store
from rotunda.views import create_views, read_unpacked_tables


def _read_settings(path: str) -> Settings:
    try:
        return Settings.of(json.loads(Path(path).read_text()))
    except (OSError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from None


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="rotunda", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="list the jobs and what they do").set_defaults(
        command=_list_jobs
    )

    run = subparsers.add_parser("run", help="run jobs one after the other")
    run.add_argument("jobs", nargs="+", choices=list(all_jobs()), metavar="JOB")
    run.add_argument(
        "--out", help="warehouse folder; without it, tables go to a scratch folder"
    )
    run.add_argument(
        "--save",
        action="store_true",
        help="also publish each job's result as its table 'result'",
    )
    run.set_defaults(command=_run_jobs)

    rebuild = subparsers.add_parser(
        "rebuild", help="run all six loads, or one, into the warehouse"
    )
    rebuild.add_argument("load", nargs="?", choices=list(LOADS))
    rebuild.set_defaults(command=_rebuild)

    show = subparsers.add_parser("show", help="print what a job has published")
    show.add_argument("job")
    show.set_defaults(command=_show)

    sql = subparsers.add_parser(
        "sql", help="query the published tables, which are named JOB__TABLE"
    )
    sql.add_argument("query")
    sql.set_defaults(command=_query)

    for command in (run, rebuild):
        command.add_argument("--data", required=True, help="folder of the raw tables")
        command.add_argument(
            "--settings",
            type=_read_settings,
            default=Settings(),
            help="JSON file of site settings",
        )
    for command in (rebuild, show, sql):
        command.add_argument("--out", required=True, help="warehouse folder")
    for command in (run, sql):
        command.add_argument(
            "--rows", type=int, default=20, help="rows to print (default: 20)"
        )
    return parser


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job_fn in all_jobs().items():
        print(f"{name:30} {inspect.getdoc(job_fn).splitlines()[0]}")


def _run_jobs(options: argparse.Namespace) -> None:
    spark = build_session()
    for name in options.jobs:
        result_df = run_job(spark, name, options.data, options.out, options.settings)
        if options.save:
            result_df = open_job_store(spark, options.out, name).publish(
                "result", result_df
            )
        result_df.show(options.rows, truncate=40)


def _rebuild(options: argparse.Namespace) -> None:
    warehouse_rebuild(
        build_session(), options.data, options.out, options.load, options.settings
    ).show(truncate=False)


def _show(options: argparse.Namespace) -> None:
    store = open_job_store(build_session(), options.out, options.job)
    if not store.version:
        raise SystemExit(f"Nothing is published in {store.folder}")
    print(f"version {store.version}: {store.facts}")
    for table, df in read_unpacked_tables(store).items():
        print(f"{options.job}__{table}({', '.join(df.columns)})")


def _query(options: argparse.Namespace) -> None:
    spark = build_session()
    create_views(spark, options.out)
    spark.sql(options.query).show(options.rows, truncate=40)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected command."""
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("rotunda").setLevel(logging.INFO)
    options = _parser().parse_args(argv)
    options.command(options)
