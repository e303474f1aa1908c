"""Test that deduplication removes aligned blocks from the later document and leaves everything else unchanged."""

import random
from itertools import combinations, groupby, pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st

from rotunda.llm import line_alignment
from rotunda.llm.line_alignment import (
    OverlapConfig,
    aligned_line_dedup,
    patience_diff,
    remove_aligned_blocks,
)
from tests.llm.support import (
    assert_colliding_columns_preserved,
    documents,
    make_edge_case_rows,
    random_text,
    with_colliding_columns,
)
from tests.support import sort_rows, rows_of, read_sample_rows


def text_of(letters):
    """Build a text with one 12-word line per letter; a dot gives a short line and a space gives a blank line."""
    return "\n".join(
        {".": "Yes.", " ": ""}.get(letter, random_text(letter, 12))
        for letter in letters
    )


def deduplicate_texts(spark, *texts, config=OverlapConfig()):
    result_df = remove_aligned_blocks(documents(spark, enumerate(texts)), config)
    return [text for _, text in rows_of(result_df, "doc_id", "text")]


@given(st.text("abcdef", max_size=12), st.text("abcdef", max_size=12))
def test_alignment_matches_equal_items_in_order(left, right):
    matches = patience_diff(left, right)
    assert all(left[i] == right[j] for i, j in matches)
    assert all(
        prev[0] < curr[0] and prev[1] < curr[1] for prev, curr in pairwise(matches)
    )
    assert len(patience_diff(left, left)) == len(left)


@given(st.permutations(range(8)))
def test_unique_items_align_as_longest_common_subsequence(shuffled):
    lcs_length = max(
        size
        for size in range(9)
        for subseq in combinations(shuffled, size)
        if list(subseq) == sorted(subseq)
    )
    assert len(patience_diff(shuffled, list(range(8)))) == lcs_length


def test_unique_lines_anchor_repeated_lines():
    assert patience_diff("x}a}b}y", "z}b}w") == [(3, 1), (4, 2), (5, 3)]


def test_removes_blocks_only_from_later_document(spark):
    cases = {
        "ab.c de": "ab.c de",
        "fb.cg": "fg",
        "hc  di": "hi",
        "j.k": "j.k",
        "lfmak": "lm",
        "nopn": "nopn",
        "qrst": "qrst",
        "tqrs": "t",
    }
    assert deduplicate_texts(spark, *map(text_of, cases)) == list(
        map(text_of, cases.values())
    )


def test_reports_position_and_source_of_removed_blocks(spark):
    docs_df = documents(
        spark,
        [
            (30, text_of("xab yc").replace("\n", " \r\n")),
            (10, text_of("ab")),
            (20, text_of("c")),
        ],
    )
    assert rows_of(
        remove_aligned_blocks(docs_df), "doc_id", "removed_lines", "removed_blocks"
    ) == [
        (10, 0, []),
        (20, 0, []),
        (30, 3, [(1, 2, 10), (5, 1, 20)]),
    ]


@pytest.mark.parametrize("holders", [10, 1000])
def test_removes_shared_lines_and_passages_regardless_of_document_frequency(
    spark, holders
):
    shared_line = text_of("m")
    passage = text_of("pqrs")
    unique_lines = [random_text(doc_id, 12) for doc_id in range(2 * holders)]
    texts = [
        f"{shared_line if doc_id % 2 else passage}\n{line}"
        for doc_id, line in enumerate(unique_lines)
    ]
    assert deduplicate_texts(spark, *texts) == texts[:2] + unique_lines[2:]


@pytest.mark.parametrize("others", [1, 300])
def test_removes_block_aligned_with_any_earlier_document(spark, others):
    orders = ["abcde"] * others + ["deabc", "abcde"] * 20
    results = deduplicate_texts(
        spark,
        *(
            f"{random_text(doc_id, 12)}\n{text_of(order)}"
            for doc_id, order in enumerate(orders)
        ),
    )
    assert [doc_id for doc_id, text in enumerate(results) if text_of("de") in text] == [
        0,
        others,
    ]


def reference_line_dedup(text, earlier_texts):
    lines, removed_indices = text.split("\n"), set()
    line_indices = [index for index, line in enumerate(lines) if line]
    for earlier_lines in (
        list(filter(None, other.split("\n"))) for other in earlier_texts
    ):
        current_positions = [
            pos
            for pos, index in enumerate(line_indices)
            if lines[index] in earlier_lines
        ]
        earlier_positions = [
            pos for pos, line in enumerate(earlier_lines) if line in lines
        ]
        alignment = patience_diff(
            [lines[line_indices[pos]] for pos in current_positions],
            [earlier_lines[pos] for pos in earlier_positions],
        )
        matches = enumerate(
            (current_positions[i], earlier_positions[j]) for i, j in alignment
        )
        for _, run in groupby(
            matches, key=lambda match: (match[1][0] - match[0], match[1][1] - match[0])
        ):
            block = [line_indices[i] for _, (i, _) in run]
            if sum(len(lines[index]) for index in block) >= 40 or len(block) == len(
                line_indices
            ) == len(earlier_lines):
                removed_indices.update(range(block[0], block[-1] + 1))
    return "\n".join(
        line for index, line in enumerate(lines) if index not in removed_indices
    )


def test_dedup_matches_brute_force_pairwise_alignment(spark):
    rng = random.Random(5)
    pool = [
        "",
        "",
        *(
            random_text(seed, num_words)
            for seed, num_words in enumerate([1, 1, 2, 3, 4, 5, 12, 12, 12, 12])
        ),
    ]
    texts = [
        "\n".join(
            rng.choices([*pool, random_text(("own", doc_id), 12)], k=rng.randint(1, 12))
        )
        for doc_id in range(400)
    ]
    assert deduplicate_texts(spark, *texts) == [
        reference_line_dedup(text, texts[:doc_id]) for doc_id, text in enumerate(texts)
    ]


def test_bounds_comparison_batch_size_for_frequent_unaligned_line(spark, monkeypatch):
    original_line_up = line_alignment._line_up
    max_batch_sizes = []

    def record_max_batch_size(*tables):
        df = original_line_up(*tables)
        max_batch_sizes.append(
            df.groupBy("key", "lot").count().selectExpr("max(count)").first()[0]
        )
        return df

    monkeypatch.setattr(line_alignment, "_line_up", record_max_batch_size)
    unique_lines = [random_text(doc_id, 12) for doc_id in range(4000)]
    shared_line = text_of("n")
    texts = [
        *(f"{line}\n{shared_line}" for line in unique_lines),
        text_of("nxn"),
        text_of("nyn"),
    ]
    assert deduplicate_texts(spark, *texts) == [
        texts[0],
        *unique_lines[1:],
        text_of("xn"),
        text_of("y"),
    ]
    assert max(max_batch_sizes) < 128


def test_empties_exact_duplicates_regardless_of_count_or_length(spark):
    composite_text = f"{text_of('a')}\nYes.\n{text_of('b')}"
    texts = [text_of("ax"), text_of("by."), "No.", "No.", *[composite_text] * 3000]
    results = deduplicate_texts(spark, *texts)
    assert results[:3] == texts[:3] and results[3] == "" and set(results[5:]) == {""}


def test_retains_all_edge_case_rows(spark):
    long_text = make_edge_case_rows()[10][1]
    duplicates = [
        (8, long_text + "\nmore", "en", "web"),
        (None, random_text("twice", 60), "en", "web"),
    ] * 2
    docs_df = with_colliding_columns(
        documents(spark, [*make_edge_case_rows(), *duplicates]), "REMOVED_LINES"
    )
    result = remove_aligned_blocks(docs_df).collect()
    assert_colliding_columns_preserved(result)
    expected = [
        *(row[:2] for row in make_edge_case_rows()),
        *[(8, "more"), (None, "")] * 2,
    ]
    assert sort_rows((row.doc_id, row.text) for row in result) == sort_rows(expected)
    assert remove_aligned_blocks(documents(spark, [])).collect() == []


def test_sample_dedup_keeps_first_occurrences_and_empties_duplicate_documents(
    spark, sample_dir
):
    result = dict(rows_of(aligned_line_dedup(spark, sample_dir), "doc_id", "text"))
    seen_lines, seen_texts = set(), set()
    for row in sorted(
        read_sample_rows(sample_dir, "documents"), key=lambda row: row["doc_id"]
    ):
        input_lines = [line.strip() for line in row["text"].split("\n")]
        output_lines = [line.strip() for line in result[row["doc_id"]].split("\n")]
        assert [line for line in output_lines if line and line not in seen_lines] == [
            line for line in input_lines if line and line not in seen_lines
        ]
        assert row["text"] not in seen_texts or output_lines == [""]
        seen_lines.update(input_lines)
        seen_texts.add(row["text"])
