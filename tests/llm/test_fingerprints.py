"""Test that fingerprints match the Order MinHash definition and diverge as texts are edited or reordered."""

import random
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from rotunda.llm.batches import splitmix64
from rotunda.llm.fingerprints import OrderMinHash, add_fingerprints, likeness
from tests.llm.support import (
    assert_colliding_columns_preserved,
    documents,
    make_edge_case_rows,
    random_text,
    with_colliding_columns,
)
from tests.support import rows_of


def scramble_scalar(value):
    return int(splitmix64(np.array([value % 2**64], np.uint64))[0])


@given(st.text("ab🙂", max_size=30), st.integers(1, 4), st.integers(1, 3))
@settings(deadline=None)
def test_fingerprint_hashes_lowest_ranked_kmers_in_text_order(text, k, tuple_length):
    hasher = OrderMinHash(k, tuple_length, size=5)
    hashes, positions, _ = hasher.numbered_kmers(text)
    kmers = hashes[positions.argsort()].tolist()
    kmer_counts = Counter()
    occurrence_hashes = []
    expected = ""
    for kmer in kmers:
        occurrence_hashes.append(scramble_scalar(kmer << 32 | kmer_counts[kmer]))
        kmer_counts[kmer] += 1
    for multiplier in hasher.multipliers().tolist():
        ranked = sorted(
            range(len(kmers)),
            key=lambda pos: occurrence_hashes[pos] * multiplier % 2**32,
        )
        digest = 0
        for pos in sorted(ranked[:tuple_length]):
            digest = scramble_scalar(digest + kmers[pos])
        expected += f"{digest % 2**32:08x}"
    assert hasher.fingerprint(text) == expected


def compute_similarities(spark, text, candidates):
    pairs_df = spark.createDataFrame(
        [(index, text, other) for index, other in enumerate(candidates)],
        ["n", "a", "b"],
    )
    fingerprints_df = add_fingerprints(
        pairs_df, {"of_a": "a", "of_b": "b"}, OrderMinHash(size=512)
    )
    return [
        score for _, score in rows_of(fingerprints_df, "n", likeness("of_a", "of_b"))
    ]


def test_similarity_decreases_with_edit_count(spark):
    text = random_text("original", 600)
    order = random.Random(1).sample(range(len(text)), len(text))
    edited = [
        "".join("#" if rank < edits else char for rank, char in zip(order, text))
        for edits in (0, 10, 60, 250)
    ]
    scores = compute_similarities(spark, text, [*edited, random_text("unrelated", 600)])
    assert (
        scores == sorted(set(scores), reverse=True)
        and scores[0] == 1
        and scores[1] > 0.85
        and scores[-1] < 0.02
    )


def test_reordering_and_repetition_reduce_similarity_despite_shared_kmers(spark):
    first = random_text(1, 400)
    second = random_text(2, 400)
    reordered_score, repeated_score = compute_similarities(
        spark, first + second, [second + first, (first + second) * 2]
    )
    assert 0.4 < reordered_score < 0.6 and 0.17 < repeated_score < 0.33


def test_fingerprint_does_not_truncate_long_text():
    text = random_text("long", 100_000)
    assert OrderMinHash().fingerprint(text) != OrderMinHash().fingerprint(
        text[:-50_000] + "x" * 50_000
    )


def test_handles_edge_case_rows(spark):
    result = add_fingerprints(
        with_colliding_columns(documents(spark, make_edge_case_rows()), "FINGERPRINT")
    ).collect()
    assert_colliding_columns_preserved(result)
    assert [row.fingerprint for row in result] == [
        OrderMinHash().fingerprint(row[1] or "") for row in make_edge_case_rows()
    ]
    assert len({row.fingerprint for row in result}) == len(
        {row[1] or "" for row in make_edge_case_rows()}
    )
    assert add_fingerprints(documents(spark, [])).collect() == []
    null_fingerprint_df = spark.sql("SELECT string(NULL) AS a, '0123abcd' AS b")
    assert rows_of(null_fingerprint_df, likeness("a", "b"), likeness("b", "a")) == [
        (None, None)
    ]
