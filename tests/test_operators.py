"""Tests for the DataFrame operators, using small inputs with nulls, ties and skewed keys."""

import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from rotunda.operators.constraints import (
    ConstraintViolation,
    validate_table,
    require_empty,
)
from rotunda.operators.corrections import apply_corrections, audit_corrections
from rotunda.operators.dedup import (
    keep_first,
    keep_last,
    summarize_with_last,
    top_per_group,
)
from rotunda.operators.joins import lookup, split_by_candidate_keys
from rotunda.operators.ordering import number_rows, paginate, add_running_aggregate
from rotunda.operators.paging import find_stop_pages
from rotunda.operators.repair import SPLIT_MARKER as MARK
from rotunda.operators.repair import repair_split_cells
from rotunda.operators.routing import route_rows
from rotunda.operators.shaping import conform_to_schema, union_by_name, swap_columns
from rotunda.operators.upsert import upsert_with_ids
from rotunda.schemas import TableSchema
from tests.support import sort_rows, get_physical_plan, rows_of, settings


def test_repair_merges_at_most_one_split_cell_per_row(spark):
    # The malformed cells are synthetic.
    cases = [
        (("O", MARK + "Dell", "x", ["y", "z"]), ("O'Dell", "x", "y", None, "b")),
        (("x", None, MARK + "De" + MARK + "ll", None), ("x", "'Dell", None, None, "c")),
        (
            (MARK + "a", MARK + "b", "c", ["y"]),
            (MARK + "a", MARK + "b", "c", None, "a"),
        ),
        (("a", MARK + "b", MARK + "c", []), ("a'b", MARK + "c", None, None, "b")),
        (
            ("a", " " + MARK, "c" + MARK, [MARK]),
            ("a", " " + MARK, "c" + MARK, [MARK], None),
        ),
    ]
    df = spark.createDataFrame(
        [row for row, _ in cases],
        "a string, b string, c string, overflow array<string>",
    )
    assert rows_of(repair_split_cells(df, ["a", "b", "c"])) == sort_rows(
        expected for _, expected in cases
    )


@pytest.fixture
def corrected(spark):
    df = spark.createDataFrame(
        [(key, "a", None, ["x"]) for key in range(1, 6)],
        "key int, a string, b string, overflow array<string>",
    )
    corrections_df = spark.createDataFrame(
        [
            (1, "a", None),
            (2, "b", "new"),
            (2, "exclusion_reason", None),
            (3, "A", "no"),
            (4, "b", None),
            (9, "a", "lost"),
        ],
        "key int, field_name string, new_value string",
    )
    return df, corrections_df, ["key"], ["a", "b"]


def test_corrections_set_nulls_and_clear_overflow(corrected):
    assert rows_of(
        apply_corrections(*corrected),
        "key",
        "a",
        "b",
        "overflow",
        "patched",
        "excluded",
    ) == [
        (1, None, None, None, True, False),
        (2, "a", "new", None, True, True),
        (3, "a", None, ["x"], False, False),
        (4, "a", None, None, True, False),
        (5, "a", None, ["x"], False, False),
    ]


def test_audit_reports_outcome_per_correction(corrected):
    assert rows_of(audit_corrections(*corrected), "key", "outcome", "old_value") == [
        (1, "changed", "a"),
        (2, "changed", None),
        (2, "excluded", None),
        (3, "unknown_field", None),
        (4, "unchanged", None),
        (9, "no_row", None),
    ]


def test_routing_fails_null_checks_and_prioritizes_exclusion(spark):
    df = spark.createDataFrame([(None,), (1,), (2,), (-1,)], "n int")
    routed_df = route_rows(
        df,
        {"odd": "n % 2 = 0", "not positive": "n > 0"},
        excluded="n = -1",
        exclusion_reason="'by hand'",
    )
    assert rows_of(routed_df) == [
        (None, "review", "odd; not positive"),
        (-1, "excluded", "by hand"),
        (1, "review", "odd"),
        (2, "clean", None),
    ]


def test_dedup_groups_null_keys_and_sorts_nulls_first(spark):
    df = spark.createDataFrame(
        [(None, 1, "a"), (None, 2, None), (1, None, "c"), (1, 0, "d")],
        "key int, at int, text string",
    )
    assert rows_of(keep_first(df, ["key"], ["at"])) == [(None, 1, "a"), (1, None, "c")]
    assert rows_of(keep_last(df, ["key"], ["at"])) == [(None, 2, None), (1, 0, "d")]
    assert rows_of(summarize_with_last(df, ["key"], ["at"], n="count(*)")) == [
        (None, 2, None, 2),
        (1, 0, "d", 2),
    ]


def test_top_per_group_applies_limit_before_shuffle(spark):
    top_df = top_per_group(
        spark.range(1000).selectExpr("id % 2 AS key", "id"),
        ["key"],
        ["id DESC"],
        2,
        "place",
    )
    assert rows_of(top_df) == [(0, 996, 2), (0, 998, 1), (1, 997, 2), (1, 999, 1)]
    assert "row_number(), 2, Partial" in get_physical_plan(top_df)


def test_lookup_uses_skew_join_against_aggregated_table(spark):
    skewed_df = spark.range(0, 90_000, 1, 8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "uuid() AS payload"
    )
    counts_df = (
        spark.range(90_000).selectExpr("id % 50000 AS key").groupBy("key").count()
    )
    with settings(
        spark,
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        },
    ):
        totals_df = (
            lookup(skewed_df, counts_df, ["key"])
            .groupBy("key")
            .agg(F.max("payload"), F.sum("count").alias("n"))
            .filter("n > 2")
        )
        assert [(row.key, row.n) for row in totals_df.collect()] == [(0, 60_000)]
    assert "skew=true" in get_physical_plan(totals_df)


def test_row_numbers_are_consecutive_across_range_partitions(spark):
    df = spark.range(0, 5000, 1, 7).selectExpr(
        "IF(id % 3 = 0, 0, xxhash64(id) % 50) AS key", "id"
    )
    sorted_rows = sorted(df.collect(), key=lambda row: (-row.key, row.id))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered = rows_of(
            number_rows(df, [F.desc("key"), "id"], "place", start=10), "place", "id"
        )
        pages = rows_of(
            paginate(df, [F.desc("key"), "id"], 300, "page", "position"),
            "page",
            "position",
            "id",
        )
    assert numbered == [
        (index, row.id) for index, row in enumerate(sorted_rows, start=10)
    ]
    assert pages == [
        (index // 300 + 1, index % 300 + 1, row.id)
        for index, row in enumerate(sorted_rows)
    ]


@pytest.mark.parametrize(
    "function, combine", [("sum", lambda a, b: a + b), ("min", min)]
)
def test_running_aggregate_carries_across_blocks(spark, function, combine):
    rng = random.Random(2)
    series = {
        key: [
            (position, rng.choice([None, rng.randrange(-99, 99)]))
            for position in range(-40, 40)
            if rng.random() < 0.6
        ]
        for key in (None, 1)
    }

    def combine_non_null(acc, value):
        return value if acc is None else acc if value is None else combine(acc, value)

    df = spark.createDataFrame(
        [(key, *point) for key, points in series.items() for point in points],
        "key int, at int, value int",
    )
    assert rows_of(
        add_running_aggregate(
            df, ["key"], "at", function, "value", "so_far", block_length=4
        ),
        "key",
        "at",
        "so_far",
    ) == [
        (key, position, acc)
        for key, points in series.items()
        for (position, _), acc in zip(
            points, accumulate((value for _, value in points), combine_non_null)
        )
    ]


def test_pagination_stops_at_first_missing_or_non_full_page(spark):
    pulls = {
        1: {1: "full", 2: "short", 3: "full"},
        2: {1: "full", 3: "full"},
        3: {2: "full"},
        4: {-1: "full", 0: "short"},
        5: {0: "empty", 1: "full", 2: "unreadable"},
        6: {2**31 - 1: "full"},
    }
    pages = [
        (pull_id, *page) for pull_id, states in pulls.items() for page in states.items()
    ]
    stop_pages_df = find_stop_pages(
        spark.createDataFrame(
            pages * 2, "pull_id int, page_number int, page_state string"
        )
    )
    assert rows_of(stop_pages_df) == [
        (1, 2, "short"),
        (2, 2, None),
        (3, 1, None),
        (4, 1, None),
        (5, 2, "unreadable"),
        (6, 1, None),
    ]


def test_validation_detects_every_violation_type(spark):
    schema = TableSchema(
        {}, required=("name",), max_length={"name": 2}, parents={"owner": "owners"}
    )
    df = spark.createDataFrame(
        [(1, "😀é", 5), (2, None, None), (3, "abc", 6), (3, "a", 5)],
        "id long, name string, owner long",
    )
    validated_df = validate_table(df, schema, {"owners": spark.range(5, 6)})
    assert rows_of(validated_df, "id", "inline(violations)") == [
        (2, "name", "missing", None),
        (3, "id", "duplicate", None),
        (3, "id", "duplicate", None),
        (3, "name", "too_long", 3),
        (3, "owner", "unknown", None),
    ]
    require_empty(validated_df.filter("id = 1 AND size(violations) > 0"), "unused")
    with pytest.raises(ConstraintViolation, match="Rows must be valid"):
        require_empty(validated_df.filter("size(violations) > 0"), "Rows must be valid")


def test_upsert_preserves_ids_and_assigns_new_ids_in_arrival_order(spark):
    existing_df = spark.createDataFrame(
        [(3, "kept", "old", 1), (8, "changed", "old", 1)],
        "id long, name string, job string, since int",
    )
    incoming_df = spark.createDataFrame(
        [("changed", None, 2, 5), ("a late one", "new", 2, 9), ("first", "new", 2, 1)],
        "name string, job string, since int, arrival int",
    )
    merged_df = upsert_with_ids(
        existing_df, incoming_df, "name", "arrival", insert_only=["since"]
    )
    expected = [
        (3, "kept", "old", 1),
        (8, "changed", None, 1),
        (9, "first", "new", 2),
        (10, "a late one", "new", 2),
    ]
    assert rows_of(merged_df) == expected
    assert (
        rows_of(
            upsert_with_ids(
                merged_df, incoming_df, "name", "arrival", insert_only=["since"]
            )
        )
        == expected
    )


def test_union_swap_and_conform_resolve_columns_by_name(spark):
    first_df = spark.sql("SELECT '1' AS a, 'x' AS b, 0 AS extra")
    second_df = spark.sql("SELECT 'y' AS b")
    assert rows_of(union_by_name([first_df, second_df, second_df]), "a", "b") == [
        (None, "y"),
        (None, "y"),
        ("1", "x"),
    ]
    assert rows_of(swap_columns(first_df, "a", "b"), "a", "b") == [("x", "1")]
    assert rows_of(
        conform_to_schema(
            first_df, {"b": "int", "a": "int", "c": "date", "d": "string"}, d="a || b"
        )
    ) == [(None, 1, None, "1x")]


@pytest.mark.parametrize(
    "limit, most", [("-1", 2000), ("32b", 2000), ("64k", 130), ("10MB", 130)]
)
def test_candidate_key_split_preserves_all_rows_and_matches(spark, limit, most):
    df = spark.range(2000).selectExpr("id", "nullif(id DIV 2, 0) AS key")
    lookup_df = spark.range(0, 1000, 20).selectExpr("int(nullif(id, 0)) AS key")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        candidates, unmatched = map(
            rows_of,
            split_by_candidate_keys(
                df, lookup_df, ["key"], also="IF(id = 7, true, NULL)"
            ),
        )
    assert sort_rows(candidates + unmatched) == rows_of(df)
    assert not any(
        key is None or key % 20 == 0 or row_id == 7 for row_id, key in unmatched
    )
    assert len(candidates) <= most
