"""Tests that repairs match an exhaustive edit search however a conversation is chunked. All turns are synthetic."""

import random
import re
from collections import Counter, defaultdict
from functools import cache
from hashlib import sha256
from itertools import pairwise, product

import pytest

from rotunda.llm.corpus import TABLE_SCHEMAS
from rotunda.llm.structure_repair import EditCosts, repair_structure, summarize_repairs
from tests.llm.support import with_colliding_columns
from tests.support import sort_rows, rows_of

WHITESPACE = " \t\n\x0b\x0c\r"


def conversations(spark, rows):
    return spark.createDataFrame(rows, TABLE_SCHEMAS["conversations"]).coalesce(3)


@cache
def best_edits(rows, costs, initials="", inserted=0):
    """Brute-force the minimum-cost edits for (role initial, defect) rows, with at most two consecutive insertions."""
    if not re.fullmatch("s?(ua)*u?", initials):
        return None
    candidates = (
        [(0, "", ())] if not rows and re.fullmatch("(s?(ua)+)?", initials) else []
    )
    edits = [
        ("I", role, costs.insert) for role in ("user", "assistant") if inserted < 2
    ]
    if rows:
        edits.append(("D", "", costs.delete))
        if rows[0][1] not in ("blank", "duplicate"):
            penalty = costs.truncated * (rows[0][1] == "truncated")
            edits += [
                ("K", rows[0][0], penalty),
                *(
                    ("R", role, costs.rerole + penalty)
                    for role in ("user", "assistant")
                ),
            ]
    for edit, role, cost in edits:
        if best_suffix := best_edits(
            rows[edit != "I" :],
            costs,
            initials + role[:1],
            (inserted + 1) * (edit == "I"),
        ):
            candidates.append(
                (cost + best_suffix[0], edit + best_suffix[1], (role, *best_suffix[2]))
            )
    return min(candidates, default=None)


def reference_summaries(rows, costs=EditCosts()):
    turns_by_conversation = defaultdict(list)
    for conv_id, turn, role, text in rows:
        turns_by_conversation[conv_id].append((turn, role or "", text or ""))
    for conv_id, turns in turns_by_conversation.items():
        messages = [row[1:] for row in sort_rows(turns)]
        defects = [
            (
                "blank"
                if not text.strip(WHITESPACE)
                else (
                    "duplicate"
                    if (role, text) in messages[:i]
                    else (
                        "truncated" if text.strip(WHITESPACE)[-1] not in ".!?" else None
                    )
                )
            )
            for i, (role, text) in enumerate(messages)
        ]
        initials = [role[:1] or "?" for role, _ in messages]
        cost, audit, roles = best_edits(tuple(zip(initials, defects)), costs)
        message_iter, lines = iter(messages), []
        for edit, new_role in zip(audit, roles):
            role, text = ("", "") if edit == "I" else next(message_iter)
            lines += (
                [] if edit == "D" else [f"{role if edit == 'K' else new_role}:{text}"]
            )
        turn_numbers = {turn for turn, *_ in turns if turn is not None}
        yield (
            conv_id,
            (
                max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
                if turn_numbers
                else 0
            ),
            *(Counter(defects)[name] for name in ("blank", "duplicate", "truncated")),
            sum(a + b not in ("su", "ua", "au") for a, b in pairwise(initials)),
            cost,
            audit,
            sha256("\n".join(lines).encode()).hexdigest(),
        )


def enumerate_short_conversations():
    turn_templates = [
        *product(("system", "user", "assistant", "tool"), ("Turn {}.", "Turn {}"))
    ]
    turn_templates += [("user", " "), ("user", "Again!")]
    patterns = [
        pattern
        for length in (1, 2, 3)
        for pattern in product(turn_templates, repeat=length)
    ]
    patterns += [
        random.Random(seed).choices(turn_templates, k=4 + seed % 9)
        for seed in range(300)
    ]
    return [
        (conv_id, turn * turn, role, text.format(turn))
        for conv_id, pattern in enumerate(patterns)
        for turn, (role, text) in enumerate(pattern)
    ]


@pytest.mark.parametrize(
    "costs, part_rows",
    [
        (EditCosts(), 100),
        (EditCosts(), 2),
        (EditCosts(rerole=2, delete=1, insert=1, truncated=0), 1),
    ],
)
def test_finds_minimum_cost_edits_with_lexicographic_tie_break(spark, costs, part_rows):
    rows = enumerate_short_conversations()
    summary_df = summarize_repairs(
        repair_structure(conversations(spark, rows[::-1]), costs, part_rows)
    )
    assert rows_of(summary_df) == sort_rows(reference_summaries(rows, costs))


def test_repair_matches_hand_computed_example(spark):
    rows = [
        (7, 0, "assistant", "Hello!"),
        (7, 1, "user", "Why? "),
        (7, 1, "user", "Why? "),
        (7, 4, "user", "Because"),
        (7, 5, "user", "\t"),
    ]
    (row,) = repair_structure(conversations(spark, rows)).collect()
    assert (row.gaps, row.blank, row.duplicate, row.truncated, row.illegal) == (
        2,
        1,
        1,
        1,
        3,
    )
    assert (row.cost, row.audit) == (17, "IKKDRD")
    assert row.turns == [
        (None, "user", ""),
        (0, "assistant", "Hello!"),
        (1, "user", "Why? "),
        (4, "assistant", "Because"),
    ]


@pytest.mark.parametrize("part_rows", [100, 1])
def test_repairs_edge_case_rows(spark, part_rows):
    rows = [
        (1, None, "user", "é" * 2_000_000 + "."),
        (1, 5, "agent", "Yes.\n"),
        (1, 5, "agent", "Yes.\n"),
        (2, 10**12, "user", "b."),
        (2, 10**12, "user", "a."),
        (2, -3, None, "Who?"),
        (2, 7, "User", "No.\xa0"),
        (None, None, None, None),
        (None, None, "system", "Alone."),
        (3, 0, "", ""),
        (3, 1, "user", None),
    ]
    edge_case_df = with_colliding_columns(
        conversations(spark, rows), "rows", "count", "part", "cost", "audit"
    )
    assert rows_of(
        summarize_repairs(repair_structure(edge_case_df, part_rows=part_rows))
    ) == sort_rows(reference_summaries(rows))


def test_handles_empty_table_and_extreme_turn_numbers(spark):
    assert summarize_repairs(repair_structure(conversations(spark, []))).collect() == []
    extremes_df = conversations(
        spark, [(1, -(2**63), "user", "a."), (1, 2**63 - 1, "assistant", "b.")]
    )
    assert rows_of(repair_structure(extremes_df), "gaps", "audit") == [
        (2**63 - 1, "KK")
    ]


def test_skewed_conversation_is_repaired_in_chunks(spark):
    roles = "user", "user", "assistant"
    rows = [(0, turn, roles[turn % 3], f"Turn {turn}.") for turn in range(30_000)] + [
        (1, 0, "user", "Hi.")
    ]
    chunks_df = repair_structure(conversations(spark, rows), part_rows=100).cache()
    assert rows_of(chunks_df.groupBy("conv_id").count()) == [(0, 300), (1, 1)]
    summary = rows_of(summarize_repairs(chunks_df), "cost", "illegal", "audit")
    assert summary == [(3, 0, "KI"), (30_000, 10_000, "KIKK" * 10_000)]


def test_rejects_edit_costs_that_break_search_order():
    for invalid_costs in ({"insert": 0}, {"delete": -1}):
        with pytest.raises(ValueError):
            EditCosts(**invalid_costs)
