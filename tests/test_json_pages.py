"""Tests that response pages are parsed strictly according to the JSON spec. All response bodies are synthetic."""

import json
from decimal import Decimal

from rotunda.plans.loads import legacy
from rotunda.sources import json_pages
from rotunda.sources.tables import scan_table
from tests.support import append_raw_file, get_physical_plan, make_raw_table, rows_of
from tests.test_functions import evaluate_rule, generate_random_texts


def page(body, page_number=1):
    return {"pull_id": 1, "page_number": page_number, "page_limit": 1, "body": body}


def record_count(body):
    try:
        parsed = json.loads(body)
    except ValueError:
        return None
    if isinstance(parsed, dict):
        return len(parsed["output"]) if isinstance(parsed.get("output"), list) else 0
    return None


def test_record_count_requires_single_complete_json_object(spark):
    fragments = [
        '{"output":[{}]}',
        '{"output":',
        '{"a":',
        "[",
        "]",
        "}",
        ",",
        "{}",
        "1",
        '"',
        " ",
        "null",
        "<html>",
    ]
    bodies = [
        '{"output":[{}]}] <html>502</html>',
        '{"output":[1,"a",[],{}]}',
        *generate_random_texts(fragments, 20_000, 6),
    ]
    assert evaluate_rule(spark, json_pages.record_count, bodies) == list(
        map(record_count, bodies)
    )


def test_numeric_literals_preserve_original_text(spark):
    literals = [
        "12345678.0",
        "1.50",
        "1e3",
        "-0",
        "-2.5E-7",
        "10",
        "1" + "0" * 30,
        "true",
        '"a \\" 1.50"',
    ]
    records = [
        f'{{"id":{literal},"amount":1.00499999999999999999}}'
        for literal in literals * 3000
    ]
    pages_df = make_raw_table(
        spark, "legacy_responses", [page(f'{{"output":[{",".join(records)}]}}')]
    )
    parsed_df = legacy.parse_records(pages_df, ["id", "amount"])
    expected = [(text, Decimal("1.00")) for text in [*literals[:-1], 'a " 1.50'] * 3000]
    assert [
        row[1:] for row in rows_of(parsed_df, "record_number", "id", "amount")
    ] == expected


def test_stringified_object_is_not_parsed_as_record(spark):
    body = json.dumps({"output": [json.dumps({"id": 1}), 5, {"id": 2.5}]})
    assert evaluate_rule(spark, json_pages.records_as_maps, [body]) == [
        [None, None, {"id": "2.5"}]
    ]


def test_non_duplicate_page_bodies_are_not_shuffled(spark, tmp_path):
    append_raw_file(
        tmp_path,
        "legacy_responses",
        [page('{"output": [{}]}', page_number) for page_number in (1, 2, 2, 3, 5, 5)],
    )
    pages_df = legacy.get_accepted_pages(
        scan_table(spark, str(tmp_path), "legacy_responses")
    )
    non_duplicate_plan = get_physical_plan(pages_df).partition("FileScan")[0]
    assert "LeftAnti" in non_duplicate_plan and "Exchange" not in non_duplicate_plan
    assert "Aggregate" not in get_physical_plan(pages_df)
    assert rows_of(pages_df, "page_number") == [(1,), (2,), (3,)]
