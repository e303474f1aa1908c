"""Test scalar rules on fixed examples, and on random strings against Python reference implementations."""

import random
import re
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest

from rotunda.expressions import literal
from rotunda.functions import (
    cards,
    contributions,
    dates,
    names,
    numbers,
    places,
    prose,
    text,
)


def evaluate_rule(spark, rule, values, data_type="string"):
    """Evaluate the rule on each value in Spark and return the results in input order."""
    df = spark.createDataFrame(
        list(enumerate(values)), f"place int, value {data_type}"
    ).coalesce(1)
    return [
        result for _, result in sorted(df.selectExpr("place", rule("value")).collect())
    ]


def generate_random_texts(tokens, count=3000, longest=7):
    rng = random.Random(1)
    return [
        "".join(rng.choices(tokens, k=rng.randint(0, longest))) for _ in range(count)
    ]


MARCH_4 = date(2024, 3, 4)

EXAMPLES = {
    text.trim: {" a b\t": "a b", "\xa0a　": "a", " ": "", "a\nb\n": "a\nb"},
    text.trim_to_null: {" ": None, " ; ": ";"},
    text.clean_cell: {" a,;: ": "a", "a, ;": "a,", ";": "", ",a": ",a", "😀,": "😀"},
    text.placeholder_to_null: {"": None, " ": None, "  ": "  ", " a": " a"},
    text.parse_yes_no: {" YES ": True, "no": False, "true": None, "y": None},
    numbers.parse_money: {
        "$1,234.50": Decimal("1234.50"),
        "-$5": Decimal(-5),
        "12.345": Decimal("12.35"),
        "-1.005": Decimal("-1.01"),
        "\xa0$ 7.": Decimal(7),
        ".5": Decimal("0.5"),
        "1e3": Decimal(1000),
        "1e-999999999": Decimal(0),
        "0e99": Decimal(0),
        "9999999999999999.99": Decimal("9999999999999999.99"),
        f"0.{'0' * 999}1e10000": None,
        f"0.{'0' * 19999}1e20000": Decimal(1),
        f"1{'0' * 1000}e-10000": Decimal(0),
        **dict.fromkeys(
            [
                "($5.00)",
                "",
                "NaN",
                "Infinity",
                "1e16",
                "1e999999999",
                "٣",
                "1 2",
                "5d",
                ".",
            ]
        ),
    },
    numbers.parse_integer: {
        " 12 ": 12,
        "+007": 7,
        "-3": -3,
        "12.0": None,
        "2147483648": None,
        "": None,
    },
    numbers.parse_truncated: {
        "2012.0": 2012,
        "12.9": 12,
        "-12.9": -12,
        "2e3": 2000,
        "3000000000": None,
        "soon": None,
    },
    dates.parse_date: {
        **dict.fromkeys(
            [
                "2024-03-04",
                "3/4/2024",
                "03/04/24",
                "mARCH 4, 2024",
                "\t2024-03-04T23:59:59\xa0",
                "2024-03-04 00:00:00",
            ],
            MARCH_4,
        ),
        "1/1/68": date(2068, 1, 1),
        "1/1/69": date(1969, 1, 1),
        "1582-10-10": date(1582, 10, 10),
        **dict.fromkeys(
            [
                "2/30/2024",
                "0000-01-01",
                "1/1/0000",
                "2024-3-4",
                "2024-03-04 24:00:00",
                "Mar 4, 2024",
                "13/1/2024",
                "3/4/202",
                "45355",
                "2024",
                "",
            ]
        ),
    },
    dates.parse_timestamp: {
        "2024-03-04": datetime(2024, 3, 4),
        "2024-03-10T02:30:00.250Z": datetime(2024, 3, 10, 2, 30, 0, 250_000),
        **dict.fromkeys(
            [
                " 2024-03-04",
                "2024-03-04\n",
                "2024-03-04 07:00",
                "2024-03-04T07:00:00+01:00",
                "2024-02-30",
            ]
        ),
    },
    places.live_state: {"83": "83", "bc": "BC", "mis": "MS", "": None},
    places.archive_state: {
        "83": "ID",
        "11": "NY",
        "wa": "WA",
        "Ae": "AE",
        "bc": "bc",
        "mis": "mis",
        "": None,
    },
    places.archive_city: {"Spokane,": "Spokane", "Boise,": "Boise,"},
    places.live_zip: {
        '="2134"': "02134",
        '="83702-1234"': "83702-1234",
        "=2134x": "02134",
        "2134": "02134",
        "2134.0": "2134.0",
        "abc": "abc",
        "": None,
    },
    places.archive_zip: {
        "2134.0": "02134",
        "83702-1234": "83702",
        "*8370": None,
        "2134-1234": None,
        '="83702"': None,
    },
    names.clean_name: {
        'Robin Q. "Bo" Sample': "Robin Sample",
        "Robin Sample Jr.": "Robin Sample Jr.",
        "J.R.\xa0“Al” Lee": "Lee",
        'Bo "Al Lee': 'Bo "Al Lee',
        "ÉA. Lee": "ÉA. Lee",
        "A.": "",
    },
    names.name_key: {
        "Sample, Robin Q.": "ROBIN SAMPLE",
        "robin sample": "ROBIN SAMPLE",
        "a, b, c": "A, B, C",
        "Weiß": "WEISS",
        ",": None,
    },
    contributions.party_name: {
        "UNI": "Reform",
        "Non-partisan": "Non-Partisan",
        "rep": "rep",
    },
    contributions.election_name: {
        "g": "General",
        "Primary": "Primary",
        "general": None,
    },
    prose.birth_year: {
        "(born May 4, 1961)": 1961,
        "Born:May\xa04, 1961": 1961,
        "born 1929": None,
        "born 1900, born 1950": None,
        "born 1950 (born May 4, 1961)": 1961,
        "(born May 4, 1861) Born 1950": 1950,
    },
    prose.birthplace: {
        "born in Boise, Idaho": "Idaho",
        "born in West Virginia": "Virginia",
        "born in Kansas City, Missouri": "Kansas",
        "born in Albany, New York": "Albany, New",
        "born in Augusta, Georgia": None,
        "born in Ulm": None,
        "born May 4, 1961, in Lyon (France)": "Lyon",
        f"born in {'x' * 60}\nBirthplace: ohio": "Ohio",
    },
    prose.gender: {
        "Gender: female he his him": "Female",
        "He his HIM": "Male",
        "he his": None,
        "he he he she her hers": None,
        "the this here": None,
        " " * 3000 + "he his him": None,
    },
    prose.religion: {
        "Religion: Sample Faith Education": "Sample Faith",
        "Religious views: Sample": "Sample",
        "Religion " + "x" * 90: None,
    },
}


@pytest.mark.parametrize("rule", EXAMPLES, ids=lambda rule: rule.__name__)
def test_scalar_rules_return_expected_values(spark, rule):
    expected = {**EXAMPLES[rule], None: None}
    assert dict(zip(expected, evaluate_rule(spark, rule, expected))) == expected


CARD_EXAMPLES = {
    cards.district_number: {
        ("A District 1", "District 7, 8"): 7,
        ("District", "District 2"): None,
        ("District " + "9" * 30,): None,
    },
    cards.total_terms: {
        ("3 Terms",): 3,
        ("Since 2018, 3 terms",): 2018,
        ("3rd term",): None,
    },
    cards.seat: {("House Seat\xa0B",): "B", ("Seat C", "Seat A"): None},
    cards.occupation: {
        ("Fax", "Homemaker", "Interviewer", "Pilot"): "Pilot",
        ("Pilot",): None,
        ("Baker", "(208)", "Cell 555-0199", "x" * 150, "Nurse"): "Nurse",
    },
}


@pytest.mark.parametrize("rule", CARD_EXAMPLES, ids=lambda rule: rule.__name__)
def test_card_rules_return_expected_values(spark, rule):
    expected = {**CARD_EXAMPLES[rule], (): None}
    assert (
        dict(zip(expected, evaluate_rule(spark, rule, expected, "array<string>")))
        == expected
    )


def test_election_year_rounds_up_to_even_year(spark):
    assert evaluate_rule(spark, dates.election_year, [2026, 2027, None], "int") == [
        2026,
        2028,
        None,
    ]


def test_contributions_are_classified_by_sign_and_code(spark):
    cases = {
        (-5, "L"): ("Returned Contribution", "Loan Repayment"),
        (-5, "I"): ("Returned Contribution", "Returned Contribution"),
        (5, "Loan"): ("Loan", "Loan"),
        (None, "L"): ("Loan", "Loan"),
        (5, "In Kind"): ("Contribution", "In-Kind"),
        (0, "l"): ("Contribution", "Itemized"),
        (None, None): ("Contribution", "Itemized"),
    }

    def classify(column):
        sub_type = contributions.transaction_sub_type(
            f"{column}.amount", f"{column}.code"
        )
        return f"struct({contributions.transaction_type(sub_type)}, {sub_type})"

    assert evaluate_rule(
        spark, classify, cases, "struct<amount:int,code:string>"
    ) == list(cases.values())


def test_self_funding_requires_last_name(spark):
    cases = {
        (None, "Lee", "", "LEE", "P"): "Self",
        ("Al", "Lee", "Bo", "Lee", "P"): "P",
        ("Al", "", "Al", "", "C"): "C",
        (None, None, None, None, None): "",
    }

    def classify(column):
        return contributions.contributor_type(
            (f"{column}[0]", f"{column}[1]"),
            (f"{column}[2]", f"{column}[3]"),
            f"{column}[4]",
        )

    assert evaluate_rule(spark, classify, cases, "array<string>") == list(
        cases.values()
    )


def test_flags_date_discrepancies_over_two_years(spark):
    input_dates = [date(year, 6, 1) for year in (2007, 2008, 2012, 2013)] + [None]
    flags = evaluate_rule(
        spark,
        lambda column: contributions.date_discrepancy(column, "2010"),
        input_dates,
        "date",
    )
    assert [flag is not None for flag in flags] == [True, False, False, True, False]


def test_literal_escapes_special_characters(spark):
    edge_cases = ["it's", "back\\slash", "\\'", "${env:HOME}", "line\nbreak", "%_\\%"]
    assert (
        list(spark.range(1).selectExpr(*map(literal, edge_cases)).first()) == edge_cases
    )


def test_clean_cell_matches_python_reference(spark):
    cells = generate_random_texts(["a", "é", " ", "\xa0", "\n", ",", ";", ":"])
    assert evaluate_rule(spark, text.clean_cell, cells) == [
        cell.strip().rstrip(",;:").strip() for cell in cells
    ]


def test_parse_money_matches_python_decimal(spark):
    def parse_expected_amount(raw_amount):
        cleaned = raw_amount.replace("$", "").replace(",", "").strip()
        if (
            not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?", cleaned)
            or Decimal(cleaned).copy_abs() >= 10**16
        ):
            return None
        return Decimal(cleaned).quantize(Decimal("0.01"), ROUND_HALF_UP)

    raw_amounts = generate_random_texts(
        [*"0159", "55", ".", "-", "+", "e", "$", ",", " "], longest=6
    )
    assert evaluate_rule(spark, numbers.parse_money, raw_amounts) == list(
        map(parse_expected_amount, raw_amounts)
    )


def test_name_key_matches_python_reference(spark):
    def build_expected_key(name):
        parts = name.upper().split(",")
        segments = re.split(
            '(["“”])', " ".join(reversed(parts)) if len(parts) == 2 else name.upper()
        )
        unclosed_quote = segments[-2:] if len(segments) % 4 == 3 else []
        return (
            " ".join(
                re.sub(
                    r"\b[A-Z]\.\s*", "", "".join(segments[::4] + unclosed_quote)
                ).split()
            )
            or None
        )

    raw_names = generate_random_texts(
        ["a", "Bo", "é", "-", "'", ".", ",", '"', "”", " ", "\xa0"], longest=9
    )
    assert evaluate_rule(spark, names.name_key, raw_names) == list(
        map(build_expected_key, raw_names)
    )
