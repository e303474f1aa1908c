"""End-to-end tests for the landed files to top donors pipeline and custom site settings. All test data is synthetic."""

import json
from datetime import date, datetime

import pytest

from rotunda import cli
from rotunda.plans.funding.landed_ledger import landed_files_to_ledger
from rotunda.plans.funding.legislators import top_donors
from rotunda.plans.loads import live
from rotunda.plans.site import site_refresh
from rotunda.schemas import SHEET_ROW
from rotunda.settings import Settings
from rotunda.sources.store import open_job_store
from tests.support import append_raw_file, make_legislator, rows_of
from tests.test_landed_files import (
    LIVE_HEADERS,
    cells,
    download,
    make_rows_xml,
    write_files,
    workbook,
)


def test_workbook_rows_and_corrections_propagate_to_top_donors(spark, tmp_path):
    def make_workbook(*rows):
        return workbook({"2024": make_rows_xml(LIVE_HEADERS, *rows)})

    job_args = spark, str(tmp_path), str(tmp_path / "out")
    append_raw_file(tmp_path, "legislators", [make_legislator(1, "Robin Sample")])
    correction = {
        "field_name": "transaction_date",
        "new_value": "2024-05-01",
        "reviewed_on": date(2026, 1, 1),
    }
    append_raw_file(
        tmp_path,
        "live_corrections",
        [{"source_sheet": "2024", "source_row_number": 3, **correction}],
    )
    bad_date_fields = {
        "transaction_date": "soon",
        "transaction_amount": "99",
        "contributor_last_name": "Kim",
    }
    write_files(
        tmp_path,
        {
            "workbook/2026-01-01/z.xlsx": make_workbook(
                cells(1, contributor_last_name="Lee"), cells(2, **bad_date_fields)
            ),
            "workbook/2026-02-01/a.xlsx": make_workbook(
                cells(3, **bad_date_fields),
                cells(1, contributor_last_name="Lee", transaction_amount="12"),
            ),
            "workbook/2026-02-01/cut.xlsx": b"PK",
        },
    )
    for _ in range(2):
        assert rows_of(
            landed_files_to_ledger(*job_args), "source_ref", "file_path"
        ) == [
            ("2024:3", "workbook/2026-01-01/z.xlsx"),
            ("2024:5", "workbook/2026-02-01/a.xlsx"),
        ]
    assert rows_of(top_donors(*job_args), "donor_rank", "donor_key", "net_amount") == [
        (1, "KIM", 99),
        (2, "LEE", 12),
    ]
    outputs_df = open_job_store(spark, job_args[2], "live_transactions_load").read(
        "outputs"
    )
    assert rows_of(live.review_output(outputs_df), *SHEET_ROW) == [("2024", 4)]
    registry_store = open_job_store(spark, job_args[2], "row_number_registry")
    row_numbers = rows_of(
        registry_store.read("live_rows"), "source_row_number", "file_row_number"
    )
    assert row_numbers == [(2, 2), (3, 3), (4, 2), (5, 3)]
    assert (
        registry_store.read("files").count(),
        registry_store.read("quarantine").count(),
    ) == (3, 1)


def test_site_refresh_uses_only_current_run_settings(spark, tmp_path):
    article_url = "https://wiki.test/page/Robin"
    crawled_at = datetime(2026, 1, 1)
    html = """<div><img src="/directory/robin.jpg"></div><div class="vc_column_container"><p>
        <strong>Robin Sample</strong> (R)<br>District 1<br><a href="mailto:x">rs@house.state.test</a></p></div>
        <table><tr><td>rs@house.state.test</td><td>: farmer</td></tr></table>"""
    donation = {
        "activity_type": "donate",
        "amount": 0.5,
        "elec_year": 2018,
        "date": "2018-01-01",
        "to_display_name": "Sample, Robin",
        "from_display_name": "Kim",
    }
    append_raw_file(tmp_path, "legislators", [make_legislator(1, "Al Lee")])
    append_raw_file(
        tmp_path,
        "roster_pages",
        [{"page_id": 1, "crawled_at": crawled_at, "chamber": "House", "html": html}],
    )
    append_raw_file(
        tmp_path,
        "search_hits",
        [{"legislator_id": 2, "hit_rank": 1, "href": article_url}] * 2,
    )
    append_raw_file(
        tmp_path,
        "fetched_pages",
        [
            {
                "fetch_id": 1,
                "url": article_url,
                "status_code": 200,
                "html": "Robin Sample",
            }
        ],
    )
    body = json.dumps({"output": [donation]})
    append_raw_file(
        tmp_path,
        "legacy_responses",
        [{"pull_id": 1, "page_number": 1, "page_limit": 9, "body": body}],
    )
    data_dir = write_files(
        tmp_path, {"download/a.csv": download(cells(1, contributor_last_name="Lee"))}
    )
    job_args = spark, data_dir, str(tmp_path / "out")
    custom_settings = Settings.of(
        {
            "article_prefix": "wiki.test/page/",
            "mail_domain": "state.test",
            "portrait_origin": "https://state.test",
            "amounts": [0.01, 5],
            "election_years": [2018, 2018],
            "dates": ["2018-01-01", "2018-01-02"],
        }
    )
    unfunded_row = (1, "Al Lee", None, None, None, False, 0, 0, [])
    assert rows_of(site_refresh(*job_args, custom_settings)) == [
        unfunded_row,
        (
            2,
            "Robin Sample",
            "https://state.test/directory/robin.jpg",
            ": farmer",
            article_url,
            True,
            10.5,
            10,
            ["LEE", "KIM"],
        ),
    ]
    assert (
        Settings.of(
            open_job_store(spark, job_args[2], "site_refresh").facts["settings"]
        )
        == custom_settings
    )
    assert rows_of(site_refresh(*job_args)) == [
        unfunded_row,
        (
            2,
            "Robin Sample",
            "https://legis.example/directory/robin.jpg",
            None,
            None,
            False,
            10,
            10,
            ["LEE"],
        ),
    ]


@pytest.mark.parametrize(
    "values",
    [
        {"domain": "a.test"},
        {"mail_domain": "a b"},
        {"article_prefix": ""},
        {"portrait_origin": "state.test"},
        [],
        {"amounts": [5, 1]},
        {"amounts": "15"},
        {"election_years": [True, 2020]},
        {"dates": ["soon", "2020-01-01"]},
    ],
)
def test_invalid_settings_are_rejected_before_any_write(values, tmp_path, capsys):
    (path := tmp_path / "site.json").write_text(json.dumps(values))
    with pytest.raises(SystemExit):
        cli.main(
            [
                "run",
                "site_refresh",
                "--data",
                str(tmp_path),
                "--out",
                str(tmp_path),
                "--settings",
                str(path),
            ]
        )
    assert " setting" in capsys.readouterr().err and list(tmp_path.iterdir()) == [path]
