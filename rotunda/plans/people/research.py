"""Refresh the manual research table (one-to-one with legislators) from spreadsheet exports.

Files with the same landing date form one export, and a valid export overwrites the entire table.
"""

from pyspark.sql import DataFrame, SparkSession

from rotunda.catalog import job
from rotunda.expressions import with_columns, named
from rotunda.functions.numbers import parse_integer
from rotunda.functions.text import parse_yes_no, trim_to_null
from rotunda.operators.constraints import flag_orphans, flag_duplicates
from rotunda.operators.joins import lookup
from rotunda.operators.shaping import conform_to_schema, union_by_name
from rotunda.schemas import MANUAL_RESEARCH
from rotunda.session import materialize
from rotunda.sources.csv_files import decode_by_header
from rotunda.sources.ranges import HAS_CONTENT
from rotunda.sources.store import Store, open_job_store
from rotunda.sources.tables import read_landed_files, read_table

TEXT_HEADERS = tuple(
    name for name, data_type in MANUAL_RESEARCH.columns.items() if data_type == "string"
)
FAILURE_STATUSES = ("duplicate_id", "unknown_id", "too_long")


def parse_records(files: DataFrame) -> DataFrame:
    """Parse research files into typed records with ``file_path``, ``record_number`` and ``landed_on``."""
    return decode_by_header(
        files, ["id", "birth_year", "faith_ref_in_platform", *TEXT_HEADERS]
    ).selectExpr(
        "file_path",
        "record_number",
        "landed_on",
        f"{parse_integer('id', 'bigint')} AS legislator_id",
        f"{parse_integer('birth_year')} AS birth_year",
        f"{parse_yes_no('faith_ref_in_platform')} AS faith_referenced_in_platform",
        *(f"{trim_to_null(name)} AS {name}" for name in TEXT_HEADERS),
    )


def validate_records(files: DataFrame, legislators: DataFrame) -> DataFrame:
    """Return each record with a ``status``: ``skipped`` (no usable id), one of ``FAILURE_STATUSES``, or ``ok``."""
    records = flag_duplicates(
        materialize(parse_records(files)), ["landed_on", "legislator_id"], "repeated"
    )
    return with_columns(
        flag_orphans(records, "legislator_id", legislators, "orphan"),
        status=f"""CASE
        WHEN coalesce(legislator_id, 0) = 0 THEN 'skipped'
        WHEN repeated THEN 'duplicate_id'
        WHEN orphan THEN 'unknown_id'
        WHEN length(gender) > {MANUAL_RESEARCH.max_length["gender"]} THEN 'too_long'
        ELSE 'ok' END""",
    ).drop("repeated", "orphan")


def validate_exports(files: DataFrame, records: DataFrame) -> DataFrame:
    """Count records by status for each export, including empty ones, and flag whether it is ``accepted``."""
    count_exprs = {
        f"{status}_records": f"count_if(status = '{status}')"
        for status in ("ok", "skipped", *FAILURE_STATUSES)
    }
    exports = union_by_name(
        [files.selectExpr("landed_on"), records.selectExpr("landed_on", "status")]
    )
    failure_count_expr = " + ".join(f"{status}_records" for status in FAILURE_STATUSES)
    return with_columns(
        exports.groupBy("landed_on").agg(*named(**count_exprs)),
        accepted=f"{failure_count_expr} = 0",
    )


def _as_research_rows(records: DataFrame) -> DataFrame:
    return conform_to_schema(
        records.filter("status = 'ok'"),
        MANUAL_RESEARCH.columns,
        created_at="landed_on",
        updated_at="landed_on",
    )


def get_current_research(files: DataFrame, legislators: DataFrame) -> DataFrame:
    """Build the research table from the latest accepted export."""
    records = validate_records(files, legislators)
    latest_export = (
        validate_exports(files, records)
        .filter("accepted")
        .selectExpr("max(landed_on) AS landed_on")
    )
    return _as_research_rows(lookup(records, latest_export, ["landed_on"], "inner"))


def sync_research(store: Store, files: DataFrame, legislators: DataFrame) -> None:
    """Overwrite ``research`` with the latest accepted export, unless the store already has a newer one.

    The table is unchanged if no export is accepted. ``exports`` reports the valid, skipped and
    failed record counts for each export.
    """
    records = validate_records(files, legislators)
    with store.commit() as draft:
        exports = draft.replace("exports", validate_exports(files, records))
        latest_date = (
            exports.filter("accepted").selectExpr("string(max(landed_on))").first()[0]
        )
        if latest_date and latest_date >= draft.facts.get("export", ""):
            draft.replace(
                "research",
                _as_research_rows(records.filter(f"landed_on = DATE '{latest_date}'")),
            )
            draft.facts["export"] = latest_date
        elif "research" not in draft:
            draft.replace("research", _as_research_rows(records.filter("false")))


def read_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the research files, ignoring hidden files that would otherwise be treated as empty exports."""
    return read_landed_files(spark, data_dir, "research").filter(HAS_CONTENT)


def read_research(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the current research table from the exports in ``data_dir``."""
    return get_current_research(
        read_exports(spark, data_dir), read_table(spark, data_dir, "legislators")
    )


@job
def research_sync(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refresh the research table from the exports; a rejected export leaves the existing data unchanged."""
    store = open_job_store(spark, out_dir, "research_sync")
    sync_research(
        store, read_exports(spark, data_dir), read_table(spark, data_dir, "legislators")
    )
    return store.read("research")


@job
def research_export_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which records would be skipped and which would cause their export to be rejected."""
    records = validate_records(
        read_exports(spark, data_dir), read_table(spark, data_dir, "legislators")
    )
    return records.selectExpr(
        "file_path", "record_number", "landed_on", "legislator_id", "status"
    )
