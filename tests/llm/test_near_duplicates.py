"""Tests that signatures estimate probability Jaccard similarity and clusters match an all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rotunda.llm import near_duplicates, probminhash
from rotunda.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
    near_duplicate_classes,
)
from tests.llm.support import (
    assert_colliding_columns_preserved,
    documents,
    make_edge_case_rows,
    random_text,
    with_colliding_columns,
)
from tests.support import sort_rows, rows_of, read_sample_rows

COUNTS = st.dictionaries(st.integers(0, 12), st.integers(1, 9), min_size=1)


def make_bag(counts):
    shingles, weights = zip(*sorted(counts.items()))
    return probminhash.ShingleBag(np.array(shingles, np.uint64), np.array(weights))


def reference_probability_jaccard(left, right):
    return sum(
        1
        / sum(
            max(left.get(j, 0) / left[i], right.get(j, 0) / right[i])
            for j in left | right
        )
        for i in left.keys() & right.keys()
    )


def brute_force_clusters(rows):
    def count_shingles(words):
        return Counter(
            tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        )

    bags = {doc_id: count_shingles(text.lower().split()) for doc_id, text in rows}
    cluster_ids = {doc_id: doc_id for doc_id in bags}
    for a, b in combinations(bags, 2):
        overlap = sum(bags[a][shingle] for shingle in bags[a].keys() & bags[b].keys())
        if (
            cluster_ids[a] != cluster_ids[b]
            and overlap >= 0.79 * bags[a].total()
            and reference_probability_jaccard(bags[a], bags[b]) > 0.8 - 1e-9
        ):
            canonical_id, merged_id = sorted((cluster_ids[a], cluster_ids[b]))
            cluster_ids = {
                doc_id: canonical_id if label == merged_id else label
                for doc_id, label in cluster_ids.items()
            }
    return sorted(cluster_ids.items())


def apply_random_edits(text, n_edits, seed):
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{seed}"
    return " ".join(words)


@given(COUNTS, COUNTS)
@settings(deadline=None)
def test_similarity_matches_reference_and_respects_upper_bound(left, right):
    bags = [make_bag(left), make_bag(right)]
    assert probminhash.probability_jaccard(*bags) == pytest.approx(
        reference_probability_jaccard(left, right)
    )
    assert (
        probminhash.similarity_bounds(bags)[0, 1]
        >= reference_probability_jaccard(left, right) - 1e-12
    )


def test_early_stopping_does_not_change_signatures():
    bags = probminhash.shingle_texts(
        pa.array(["", "a b", random_text(1, 30) * 3, random_text(2, 900)]), 5
    )
    for bag, signature in zip(bags, probminhash.compute_signatures(bags, 32)):
        gaps, registers = probminhash.poisson_arrivals(bag.shingles, 0, 600, 32)
        arrival_times = gaps.cumsum(axis=0) / bag.counts
        earliest_indices = [
            np.where(registers == register, arrival_times, np.inf).min(axis=0).argmin()
            for register in range(32)
        ]
        assert np.array_equal(signature, bag.shingles[earliest_indices])


@pytest.mark.parametrize(
    "left, right",
    [
        ({1: 9, 2: 1}, {1: 1, 2: 9}),
        (
            {shingle: 1 + shingle % 7 for shingle in range(200)},
            {shingle: 1 + shingle % 3 for shingle in range(50, 230)},
        ),
        ({1: 2, 2: 4}, {1: 3, 2: 6}),
    ],
)
def test_signature_match_rate_estimates_similarity(left, right):
    left_signature, right_signature = probminhash.compute_signatures(
        [make_bag(left), make_bag(right)], 4096
    )
    assert np.mean(left_signature == right_signature) == pytest.approx(
        reference_probability_jaccard(left, right), abs=0.03
    )


@pytest.mark.parametrize(
    "likeness",
    [
        SimilarityConfig(),
        SimilarityConfig(chunk_texts=2, bands=8, band_rows=1),
        SimilarityConfig(chunk_texts=2, bands=8, band_rows=1, common_shingles=85),
    ],
    ids=["usual", "crowded", "few common shingles"],
)
def test_clusters_near_threshold_match_brute_force(spark, likeness):
    base = random_text("base", 100)
    chain = [random_text("chain", 100)]
    for step in range(12):
        chain.append(apply_random_edits(chain[-1], 1, step))
    distant_variants = [apply_random_edits(base, 3, seed) for seed in range(100, 125)]
    texts = [
        base,
        base.upper(),
        *chain,
        *distant_variants,
        *(apply_random_edits(base, 1 + seed % 2, seed) for seed in range(20)),
        *(
            apply_random_edits(text, 1, seed)
            for seed, text in enumerate(distant_variants)
        ),
        *(random_text(seed, 40) for seed in range(10)),
    ]
    rows = list(enumerate(texts))
    actual = rows_of(
        find_near_duplicates(documents(spark, rows), likeness), "doc_id", "cluster_id"
    )
    assert actual == brute_force_clusters(rows)


@pytest.mark.parametrize("common_shingles", [0, 45, 10_000])
def test_prefix_index_matches_full_sort_by_document_frequency(spark, common_shingles):
    texts = [
        apply_random_edits(random_text("base", 60), seed % 3, seed % 7)
        + " on and on" * (seed % 5)
        for seed in range(40)
    ]
    bags = [
        dict(zip(bag.shingles.view(np.int64).tolist(), bag.counts.tolist()))
        for bag in probminhash.shingle_texts(pa.array(texts), 5)
    ]
    doc_freq = Counter(shingle for bag in bags for shingle in bag)
    suffix_weights = (
        (
            node,
            shingle,
            sum(
                n
                for other, n in bag.items()
                if (doc_freq[other], other) >= (doc_freq[shingle], shingle)
            )
            / total,
        )
        for node, bag in enumerate(bags)
        for total in [sum(bag.values())]
        for shingle in bag
        if doc_freq[shingle] > 1
    )
    nodes_df = documents(spark, enumerate(texts)).selectExpr(
        "binary(string(doc_id)) AS node", "text"
    )
    prefixes_df = near_duplicates._build_prefix_index(
        nodes_df, SimilarityConfig(common_shingles=common_shingles), lambda df: df
    )
    assert rows_of(prefixes_df, "int(string(node))", "shingle", "rest") == sorted(
        row for row in suffix_weights if row[2] >= 0.8
    )


def test_thousands_of_exact_and_near_duplicates_form_two_clusters(spark):
    base = random_text("family", 120)
    rows = [
        (doc_id, apply_random_edits(base, 1, doc_id) if doc_id % 2 else "the same text")
        for doc_id in range(6000)
    ]
    cluster_counts_df = (
        find_near_duplicates(documents(spark, rows))
        .groupBy("cluster_id", "cluster_size", "is_duplicate")
        .count()
    )
    assert rows_of(cluster_counts_df) == [
        (0, 3000, False, 1),
        (0, 3000, True, 2999),
        (1, 3000, False, 1),
        (1, 3000, True, 2999),
    ]


@pytest.mark.parametrize("with_bare_template", [False, True])
def test_verification_rows_scale_linearly_with_templated_pages(
    spark, monkeypatch, with_bare_template
):
    original_links = near_duplicates._links
    verified_counts = Counter()
    template = random_text("template", 100)

    def links_spy(tiles_df, *args):
        verified_counts[n_pages] += tiles_df.count()
        return original_links(tiles_df, *args)

    monkeypatch.setattr(near_duplicates, "_links", links_spy)
    for n_pages in (1500, 3000):
        texts = [
            f"{template} {' '.join(f'w{doc_id}x{i}' for i in range(20))}"
            for doc_id in range(n_pages)
        ]
        near_duplicate_texts = [f"{text} more" for text in texts[::10]]
        rows = list(
            enumerate([*texts, *near_duplicate_texts, *[template] * with_bare_template])
        )
        cluster_ids = [
            row[1]
            for row in rows_of(
                find_near_duplicates(documents(spark, rows)), "doc_id", "cluster_id"
            )
        ]
        # Similarity is 0.71 between two pages, but 0.83 between each page and the bare template.
        assert cluster_ids == (
            [0] * len(rows)
            if with_bare_template
            else [*range(n_pages), *range(0, n_pages, 10)]
        )
    assert verified_counts[3000] < 2.4 * verified_counts[1500]


def test_deduplicates_edge_case_rows(spark):
    rows = [
        *make_edge_case_rows(),
        (9, apply_random_edits(make_edge_case_rows()[10][1], 50, 0)),
    ]
    docs_df = with_colliding_columns(documents(spark, rows))
    assert rows_of(find_near_duplicates(docs_df)) == sort_rows(
        [
            (1, 1, 4, False),
            (2, 1, 4, True),
            (3, 1, 4, True),
            (None, 1, 4, True),
            (4, 4, 1, False),
            *[(5, 5, 2, False), (6, 6, 1, False)] * 2,
            (None, None, 1, False),
            (-7, -7, 2, False),
            (9, -7, 2, True),
            (2**63 - 1, 2**63 - 1, 1, False),
        ]
    )
    deduplicated = drop_near_duplicates(docs_df).collect()
    assert_colliding_columns_preserved(deduplicated)
    assert Counter(row.doc_id for row in deduplicated) == Counter(
        [1, 4, 5, 6, 6, None, -7, 2**63 - 1]
    )


def test_empty_table_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []


def test_sample_clusters_match_brute_force(spark, tiny_dir):
    expected = brute_force_clusters(
        (row["doc_id"], row["text"]) for row in read_sample_rows(tiny_dir, "documents")
    )
    assert any(doc_id != cluster_id for doc_id, cluster_id in expected)
    assert (
        rows_of(near_duplicate_classes(spark, tiny_dir), "doc_id", "cluster_id")
        == expected
    )
