"""Synthetic raw tables sampled from low-cardinality value pools, so that ties, duplicates and nulls often co-occur.

The corrupted text and malformed JSON they contain are also synthetic.
"""

import json
import random
from collections.abc import Iterator
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

from rotunda.operators.repair import SPLIT_MARKER
from rotunda.schemas import LIVE_CELLS, QUALITY_OF_LIFE_FIGURES
from tests.support import append_raw_file

MEMBERS = [
    "Al Lee",
    "Bo Kim",
    'Cy "Doc" Ng',
    "Di A. Roy",
    "Di B. Roy",
    "Éva O'Neil",
    "Flo Wu",
    "Gus Ott",
    "Q.",
]
RECIPIENTS = [
    *MEMBERS,
    "Lee, Al",
    " bo  kim;",
    "Al Le",
    "Di Ray",
    "Eva O'Neil",
    "Fund, The, Inc",
    None,
]
FIRST_NAMES = ["Al", "al", "A.", "Bo", "Émile", "", None]
LAST_NAMES = ["Lee", "LEE,", "Kim", "Poe", "Zed", ";", None]
COMPANIES = ["Acme Dairy", "Big PAC", "Union, Local"]
AMOUNTS = [
    "10",
    "10",
    "$50.00",
    "49.995",
    "400",
    "1,000",
    "-10",
    "-400",
    "0",
    "5;",
    "(5)",
    None,
]
STATES = ["ID", "ID", "id\xa0", "WA", "mis", "83", " ", None]
ZIP_CODES = ["83701", "83701-1234", "83702", '="2134"', "2134.0", "*1", None]
DONOR_TYPES = ["Individual", "PAC", "PAC", "Company", "Unknown", " ", None]
DAYS = [
    "2023-01-01",
    "2023-12-19",
    "2023-12-20",
    "2024-01-12",
    "2024-01-13",
    "2024-02-29",
    "2025-06-01",
]
TIMES = [
    datetime(2024, 3, 10, 2, 30),
    datetime(2025, 6, 30, 23, 59),
    datetime(2025, 7, 1),
    datetime(2025, 7, 4),
]


def write_dense_tables(data_dir: Path, seed: int = 5) -> None:
    """Write every raw table except the saved web pages to ``data_dir``."""
    chance = random.Random(seed)
    for table_name, generate_rows in {
        "live_rows": _generate_live_rows,
        "live_corrections": _generate_corrections,
        "archive_rows": _generate_archive_rows,
        "legacy_responses": _generate_responses,
        "source_files": _generate_exports,
        "legislators": _generate_legislators,
        "search_hits": _generate_hits,
        "notable_votes": _generate_votes,
        "district_metrics": _generate_metrics,
        "zip_districts": _generate_zip_districts,
    }.items():
        rows = list(generate_rows(chance))
        append_raw_file(data_dir, table_name, rows[::2])
        append_raw_file(data_dir, table_name, rows[1::2])


def _sample_fields(chance: random.Random, **pools) -> dict:
    return {name: chance.choice(pool) for name, pool in pools.items()}


def _pick_sheet_name(row_number: int) -> str:
    return ("2024", " 2025 ", "Late filings")[row_number % 3]


def _generate_live_rows(chance) -> Iterator[dict]:
    for row_number in range(3000):
        row = _sample_fields(
            chance,
            filing_entity_id=["1", "1", " 2", "3,", None],
            filing_entity_name=RECIPIENTS,
            transaction_id=[
                *map(str, range(300)),
                *["007", " 7", "9" * 20, "x", None] * 8,
            ],
            transaction_type=["Contribution"] * 8
            + [
                "Return Contribution",
                "\tLoan Received",
                "Loan Forgiven",
                "Outstanding Loan",
                "Contribution,",
            ],
            transaction_sub_type=["Unitemized", "Anonymous", "Itemized", None],
            contributor_type=DONOR_TYPES,
            contributor_last_name=LAST_NAMES,
            contributor_first_name=FIRST_NAMES,
            contributor_company_name=COMPANIES + [None] * 6,
            contributor_address_line1=[
                *(f"{house_number} Main St" for house_number in range(400)),
                *[None] * 100,
            ],
            contributor_address_state=STATES,
            contributor_address_zip_code=ZIP_CODES,
            transaction_date=[*DAYS * 3, "12/31/23", "May 1, 2026", "2/30/2024"],
            transaction_amount=AMOUNTS,
            total_loan_amount=AMOUNTS,
            election_type=["2024", None],
            election_year=["Primary", None],
            overflow=[None, [], [None]] * 9 + [[""], [None, "x"]],
            landed_at=TIMES,
        )
        if row_number % 15 == 0:
            cells = [row.get(column) for column in LIVE_CELLS]
            cells.insert(chance.randrange(29), SPLIT_MARKER + "s")
            row |= dict(zip(LIVE_CELLS, cells), overflow=cells[28:])
        yield row | {
            "source_sheet": _pick_sheet_name(row_number),
            "source_row_number": row_number,
        }


def _generate_corrections(chance) -> Iterator[dict]:
    pools = {
        "transaction_date": [*DAYS, None],
        "transaction_amount": AMOUNTS,
        "exclusion_reason": ["Torn", None],
        "Amended": ["N"],
    }
    for row_number in range(0, 3100, 5):
        for field in chance.sample(list(pools), 2):
            yield _sample_fields(
                chance,
                new_value=pools[field],
                reviewed_on=[date(2026, 1, 1), date(2026, 2, 1)],
            ) | {
                "source_sheet": _pick_sheet_name(row_number),
                "source_row_number": row_number,
                "field_name": field,
            }


def _generate_archive_rows(chance) -> Iterator[dict]:
    for row_number in range(1500):
        yield {"source_row_number": row_number} | _sample_fields(
            chance,
            source_sheet=["2018", "\xa02016", "Misc"],
            cand_first=FIRST_NAMES,
            cand_last=LAST_NAMES,
            party=["REP", "rep", "UNI;", None],
            contr_date=[
                "12/31/99",
                "2016-05-01 00:00:00;",
                "March 4, 2018",
                "2021-01-01",
                "2023-12-20",
                "soon",
            ],
            contr_amount=AMOUNTS,
            contr_type=["C", "C", "L", "Loan ", "In Kind", None],
            contr_cp=["P", "C", "X", ",", None],
            contr_first=FIRST_NAMES,
            contr_last=LAST_NAMES + COMPANIES,
            contributor_city=["Spokane, ;", "Boise, ;", None],
            contributor_state=STATES,
            contributor_zipcode=ZIP_CODES,
            election=["g", "Primary", "S", None],
            election_year=["2018.0", "2016,", "next", None],
        )


def _generate_record(chance) -> object:
    entity_ids = [*map(str, range(14)), 3, "", None]
    filing_dates = [
        "2023-04-10",
        "2023-04-10 23:00:00",
        "2023-04-12T01:00:00Z",
        *["not set", None] * 6,
    ]
    record = _sample_fields(
        chance,
        id=[*range(500), *["12", " ", None] * 20],
        activity_type=["donate"] * 12 + ["spend", "Donate"],
        date=[
            *DAYS * 2,
            "2020-01-01T07:00:00.000Z",
            "2020-01-01 06:59:59",
            "2027-01-01T07:00:00",
            "3/4/2023",
        ],
        amount=[10, 10.0, "$50.00", 400, 1, 1_000_000, 1_000_000.01, 0.994, 0.995],
        donate_type=["Itemized"] * 4 + ["Loan", "Return", None],
        elec_year=[2019, "2026", 2024] * 4 + [2027, 2024.5],
        from_pk_id=[*entity_ids, *map(str, range(20, 40))],
        from_display_name=["Lee, Al", "Kim, Bo", *COMPANIES, "  ", None],
        from_entity_type=DONOR_TYPES,
        from_state=["ID"] * 60 + STATES,
        from_zip=[*ZIP_CODES, 83701],
        from_is_dupe=[0, True],
        to_pk_id=entity_ids,
        to_display_name=RECIPIENTS,
        to_party_code=["REP", "DEM", *[None] * 40],
        report_id=[*"abcdefgh", None],
        report2_id=["a", "z", None, None],
        **{
            f"{prefix}_{kind}_date": filing_dates
            for prefix in ("report", "report2")
            for kind in ("submit", "due")
        },
        note=[None, {"nested": 1}, []],
    )
    return chance.choice(
        [{name: value for name, value in record.items() if chance.random() < 0.98}] * 60
        + [None, 7, [1]]
    )


def _generate_responses(chance) -> Iterator[dict]:
    for pull_id in range(60):
        for page in chance.sample(range(6), 5):
            body = json.dumps(
                {
                    "output": [
                        _generate_record(chance)
                        for _ in range(chance.choice([20] * 8 + [21, 3, 0]))
                    ]
                }
            )
            malformed_bodies = [
                None,
                "",
                "null",
                body[:-1],
                body + "{}",
                f"[{body}]",
                '{"output": {}}',
                '{"output": [oops]}',
                "{}",
            ]
            response = _sample_fields(
                chance, body=[body] * 70 + malformed_bodies, fetched_at=TIMES
            )
            yield from [
                response | {"pull_id": pull_id, "page_number": page, "page_limit": 20}
            ] * chance.choice([1, 1, 2])


def _generate_exports(_) -> Iterator[dict]:
    for path, day, text in [
        ("a", 1, "id,birth_year\n1,1900\n"),
        (
            "b",
            2,
            'birth_year,x,id,birthplace\r\n 1961 ,,+1,"Ely,\nNV"\r\n\r\n1961.0,,2\r\n,,0\r\n,,0\r\n,,7.0\r\n',
        ),
        ("c", 2, "id,faith_ref_in_platform,birth_year\n3, YES,1980,extra"),
        ("d", 3, f"id,gender\n1\n99\n2,{'x' * 21}\n"),
        ("e", 3, "id\n1\n4\n"),
    ]:
        yield {
            "file_path": path,
            "file_kind": "research",
            "landed_on": date(2026, 1, day),
            "file_bytes": text.encode(),
        }


def _generate_legislators(chance) -> Iterator[dict]:
    for row_id, name in enumerate(MEMBERS):
        party = ("Republican", "Democrat", "Republican", None)[row_id % 4]
        yield {
            "id": row_id,
            "full_name": name,
            "party_affiliation": party,
            "district_number": row_id % 3,
        } | _sample_fields(
            chance,
            chamber=["House", "Senate"],
            total_terms=[1, 2, 9, None],
            next_election_year=[2024, 2026],
        )


def _generate_hits(chance) -> Iterator[dict]:
    for legislator_id in range(11):
        for rank in range(8):
            hit = _sample_fields(
                chance,
                href=[
                    "http://WWW.a.example:80",
                    "https://a.example?x",
                    "x://www.www.b#",
                    "http://www./",
                    "none",
                    None,
                ],
                snippet=["born 1950", "born 1900", None],
            )
            yield from [
                hit | {"legislator_id": legislator_id, "hit_rank": rank}
            ] * chance.choice([0, 1, 2])


def _generate_votes(chance) -> Iterator[dict]:
    for row_id in range(400):
        yield {"id": row_id} | _sample_fields(
            chance,
            legislator_id=[*range(1, 11), None],
            bill_id=[*"ABCDEFa", "B" * 51, None],
            vote_year=[2023, 2024, 2026, None],
            vote_cast=["Yea", " yea\xa0", "NAY", "Nay", "Absent", "x" * 21, None],
            vote_category=["Taxes", "taxes", None],
            updated_at=[*TIMES[:2], None],
        )


def _generate_metrics(chance) -> Iterator[dict]:
    metric_values = [Decimal("0.00"), Decimal("12.50"), Decimal("99.99"), None]
    for row_id in range(150):
        yield {"id": row_id} | _sample_fields(
            chance,
            legislator_id=[*range(11), None],
            metric_year=[2016, 2020, 2022, 2024, None],
            **dict.fromkeys(QUALITY_OF_LIFE_FIGURES, metric_values)
            | {"total_employment": [0, 7, None]},
            district_median_age=metric_values,
            district_median_home_value=metric_values,
            legislator_total_assessed_property_value=metric_values,
            combined_llc_property_value=metric_values,
            district_party_registration=[
                '{"Republican": 44.3, "Democrat": 1e1}',
                '{"Republican": "5", "Democrat": [1], "x": 2}',
                '{"Republican": 1, "Democrat": 2} x',
                '{"Republican": 4',
                None,
            ],
            updated_at=[*TIMES[:2], None],
        )


def _generate_zip_districts(chance) -> Iterator[dict]:
    for row_id in range(14):
        yield {"id": row_id} | _sample_fields(
            chance,
            zip_code=["83701", "\t83701-1234 ", "83702", "02134", "8370"],
            district_number=[0, 1, 2, 9],
            school_district_id=["b", "B", None],
        )
