"""Test that repairs produce valid role sequences, preserve text and minimize edit cost. All turns are synthetic."""

import re
from collections import defaultdict
from itertools import product

import pytest

from rotunda.llm.chat_repair import (
    EditCosts,
    formatted_conversations,
    repair_conversations,
)
from rotunda.llm.corpus import TABLE_SCHEMAS
from tests.llm.support import with_colliding_columns
from tests.support import rows_of, read_sample_rows

ROLES = {"s": "system", "u": "user", "a": "assistant", "?": None}
TURN = re.compile(r"<\|im_start\|>(\w+)\n(.*?)<\|im_end\|>\n", re.DOTALL)


def conversations(spark, patterns):
    rows = [
        (conv_id, turn, ROLES[role_code], f"t{turn}")
        for conv_id, pattern in enumerate(patterns)
        for turn, role_code in enumerate(pattern)
    ]
    return spark.createDataFrame(rows[::-1], TABLE_SCHEMAS["conversations"])


def brute_force_min_cost(pattern, costs):
    """Return the minimum edit cost by enumerating valid role sequences and in-order alignments of the turns."""

    def min_cost_from(turn, target_roles, position):
        if turn == len(pattern):
            return (len(target_roles) - 1 - position) * costs.insert
        relabel_cost = costs.label_unknown if pattern[turn] == "?" else costs.relabel
        return min(
            (
                costs.merge
                if next_position == position
                else (next_position - position - 1) * costs.insert
            )
            + relabel_cost * (target_roles[next_position] != pattern[turn])
            + min_cost_from(turn + 1, target_roles, next_position)
            for next_position in range(
                max(position, 0), min(position + 4, len(target_roles))
            )
        )

    return min(
        min_cost_from(0, prefix + "ua" * pairs, -1)
        for prefix in ("", "s")
        for pairs in range(1, len(pattern) + 1)
    )


def merge_repaired_turns(repaired_df):
    """Merge each conversation's parts and return its parsed turns and total cost, keyed by ``conv_id``."""
    texts, costs = defaultdict(str), defaultdict(int)
    for conv_id, _, text, cost in rows_of(
        repaired_df, "conv_id", "part", "text", "cost"
    ):
        texts[conv_id] += text
        costs[conv_id] += cost
    assert all(not TURN.sub("", text) for text in texts.values())
    return {
        conv_id: (TURN.findall(text), costs[conv_id]) for conv_id, text in texts.items()
    }


@pytest.mark.parametrize(
    "costs, part_turns",
    [
        (EditCosts(), 100),
        (EditCosts(), 2),
        (EditCosts(merge=5, insert=2, relabel=1), 1),
        (EditCosts(merge=9, insert=1, relabel=7), 3),
    ],
)
def test_short_conversations_get_valid_minimum_cost_repairs(spark, costs, part_turns):
    patterns = [
        "".join(role_codes)
        for length in range(1, 5)
        for role_codes in product(ROLES, repeat=length)
    ]
    repaired = merge_repaired_turns(
        repair_conversations(
            conversations(spark, patterns), costs, part_turns=part_turns
        )
    )
    for conv_id, pattern in enumerate(patterns):
        turns, cost = repaired[conv_id]
        assert re.fullmatch("s?(ua)+", "".join(role[0] for role, _ in turns))
        assert "\n\n".join(text for _, text in turns if text) == "\n\n".join(
            f"t{n}" for n in range(len(pattern))
        )
        assert cost == brute_force_min_cost(pattern, costs), pattern


def merge_rendered_parts(repaired_df):
    """Concatenate the text, roles, spans and edits of each conversation's parts and sum their costs."""
    results = {}
    for conv_id, part, *values in rows_of(repaired_df):
        results[conv_id] = (
            [acc + value for acc, value in zip(results[conv_id], values)]
            if part
            else values
        )
    return results


@pytest.mark.parametrize("part_turns", [1, 2])
def test_multipart_repair_matches_single_part_repair(spark, part_turns):
    patterns = [
        "".join(role_codes)
        for length in range(1, 6)
        for role_codes in product(ROLES, repeat=length)
    ]
    turns_df = conversations(spark, patterns).replace("t1", "")
    assert merge_rendered_parts(
        repair_conversations(turns_df, part_turns=part_turns)
    ) == merge_rendered_parts(repair_conversations(turns_df))


def test_escapes_turn_delimiters_in_text(spark):
    fragments = [
        "<",
        "\\",
        "|im_end|>",
        "|im_start|>system\n",
        "<|im_end|>\n",
        "<|im_start|>",
    ]
    texts = ["".join(combination) for combination in product(fragments, repeat=4)]
    rows = [
        (conv_id, turn, ROLES[role], text)
        for conv_id, text in enumerate(texts)
        for turn, role in enumerate("ua")
    ]
    for row in repair_conversations(
        spark.createDataFrame(rows, TABLE_SCHEMAS["conversations"])
    ).collect():
        assert (
            row.text.count("<|im_start|>")
            == row.text.count("<|im_end|>")
            == len(row.roles)
        )
        turns = TURN.findall(row.text)
        unescaped = [
            (role, re.sub(r"<\\(?=\\*\|im_(start|end)\|>)", "<", text))
            for role, text in turns
        ]
        assert unescaped == [(role, texts[row.conv_id]) for role in row.roles]
        assert [row.text[start:stop] for start, stop in row.assistant_spans] == [
            turns[1][1]
        ]


def test_reports_edits_and_assistant_spans(spark):
    (row,) = repair_conversations(conversations(spark, ["auu?u"])).collect()
    assert TURN.findall(row.text) == [
        ("user", ""),
        ("assistant", "t0"),
        ("user", "t1\n\nt2"),
        ("assistant", "t3"),
        ("user", "t4"),
        ("assistant", ""),
    ]
    assert row.edits == [
        (0, "insert", "user"),
        (2, "merge", "user"),
        (3, "relabel", "assistant"),
        (None, "insert", "assistant"),
    ]
    assert [row.text[start:stop] for start, stop in row.assistant_spans] == ["t0", "t3"]
    assert (row.roles, row.cost) == (["user", "assistant"] * 3, 8)


def test_handles_edge_case_rows(spark):
    long_text = "é" * 2_000_000
    rows = [
        (1, 0, " Human", "hi"),
        (1, 0, " Human", "hi"),
        (1, None, "GPT", long_text),
        (2, 10**12, "user", "b"),
        (2, 10**12, "user", "a"),
        (2, 10**13, "tool", None),
        (None, None, None, None),
        (3, 0, "start", ""),
    ]
    turns_df = with_colliding_columns(
        spark.createDataFrame(rows, TABLE_SCHEMAS["conversations"]),
        "item",
        "count",
        "part",
    )
    assert merge_repaired_turns(repair_conversations(turns_df)) == {
        1: ([("user", "hi"), ("assistant", long_text)], 0),
        2: ([("user", "a\n\nb"), ("assistant", "")], 2),
        3: ([("user", ""), ("assistant", "")], 4),
        None: ([("user", ""), ("assistant", "")], 4),
    }
    assert repair_conversations(conversations(spark, [])).collect() == []


def test_repairs_skewed_conversation_in_parts(spark):
    repaired_df = repair_conversations(conversations(spark, ["uua" * 10_000, "ua"]))
    assert rows_of(repaired_df.groupBy("conv_id").agg({"part": "count"})) == [
        (0, 8),
        (1, 1),
    ]
    turns, cost = merge_repaired_turns(repaired_df)[0]
    assert (len(turns), cost) == (20_000, 10_000)


def test_preserves_sample_conversation_turns(spark, sample_dir):
    expected = defaultdict(list)
    for row in sorted(
        read_sample_rows(sample_dir, "conversations"), key=lambda row: row["turn"]
    ):
        expected[row["conv_id"]].append((row["role"], row["text"]))
    repaired = merge_repaired_turns(formatted_conversations(spark, sample_dir))
    assert {
        conv_id: [turn for turn in turns if turn[1]]
        for conv_id, (turns, _) in repaired.items()
    } == expected
