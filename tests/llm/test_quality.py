"""Tests for exact quality signal counts, quantile sketch merging and per-group thresholds."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from rotunda.llm import quality
from rotunda.llm.corpus import read_corpus
from tests.llm.support import (
    assert_colliding_columns_preserved,
    documents,
    make_edge_case_rows,
    random_text,
    with_colliding_columns,
)
from tests.support import sort_rows, rows_of, read_sample_rows

WORD = re.compile(r"[^\x20\x09-\x0d]+")


def reference_quality_counts(text):
    words = WORD.findall(text := text or "")
    lines = [line for line in text.split("\n") if WORD.search(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeated = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    counts = (
        len(words),
        len("".join(words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        n_repeated,
    )
    return *counts, len(words) < 10 or 100 * n_repeated > 20 * len(words)


def make_text_with_symbols(seed, n_symbols):
    return random_text(seed, 100).replace(" ", "# ", n_symbols)


def test_counts_match_reference_for_edge_case_and_repetitive_texts(spark):
    rng, fragments = random.Random(3), [
        "a",
        "a",
        "é",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\xa0",
        "<#>",
        "🙂",
        "a a a a ",
    ]
    rows = [
        *make_edge_case_rows(),
        *(
            (doc_id, "".join(rng.choices(fragments, k=doc_id % 60)))
            for doc_id in range(10, 400)
        ),
    ]
    assessed = quality.assess_quality(
        with_colliding_columns(documents(spark, rows), "N_WORDS", "kept")
    ).collect()
    assert_colliding_columns_preserved(assessed)
    actual = [
        tuple(row[name] for name in ("doc_id", *quality.COUNT_COLUMNS, "base_failed"))
        for row in assessed
    ]
    assert sort_rows(actual) == sort_rows(
        (row[0], *reference_quality_counts(row[1])) for row in rows
    )
    assert all(
        row.kept == (not row.base_failed and not row.failed_rules) for row in assessed
    )


def test_merged_sketches_match_full_dataset_quartiles(spark):
    rows = [
        (doc_id, make_text_with_symbols(doc_id, doc_id * doc_id % 97))
        for doc_id in range(301)
    ]
    counts_df = quality.count_signals(documents(spark, rows))
    even_sketch_df, odd_sketch_df = (
        quality.sketch_signals(counts_df.filter(f"doc_id % 2 = {parity}"))
        for parity in (0, 1)
    )
    quartiles_df = quality.compute_quartiles(
        even_sketch_df.union(odd_sketch_df), ["rule"]
    )
    assert rows_of(quartiles_df) == rows_of(
        quality.compute_quartiles(quality.sketch_signals(counts_df), ["rule"])
    )
    symbol_ratios = sorted(text.count("#") / 100 for _, text in rows)
    expected = [
        symbol_ratios[math.ceil(quantile * len(symbol_ratios)) - 1]
        for quantile in (0.25, 0.75)
    ]
    assert list(quartiles_df.filter("rule = 'symbols'").first()[2:]) == pytest.approx(
        expected, rel=quality.RELATIVE_ERROR
    )


def test_same_text_passes_only_in_groups_where_it_is_typical(spark):
    baseline_rows = [
        *(
            (doc_id, make_text_with_symbols(doc_id, 0), "en", "web")
            for doc_id in range(100, 400)
        ),
        *(
            (doc_id, make_text_with_symbols(doc_id, 35 + doc_id % 10), "en", None)
            for doc_id in range(400, 460)
        ),
        *(
            (doc_id, make_text_with_symbols(doc_id, 35 + doc_id % 10), "sh", "code")
            for doc_id in range(500, 520)
        ),
        *(
            (doc_id, make_text_with_symbols(doc_id, 35 + doc_id % 10), "sh", "notes")
            for doc_id in range(600, 640)
        ),
        *(
            (doc_id, make_text_with_symbols(doc_id, 0), "fr", "web")
            for doc_id in range(700, 900)
        ),
    ]
    groups = [
        ("en", "web"),
        ("en", None),
        ("sh", "rare source"),
        ("en", "rare source"),
        (None, "rare language"),
    ]
    probe_rows = [
        (doc_id, make_text_with_symbols("probe", 40), *group)
        for doc_id, group in enumerate(groups)
    ]
    assessed_df = quality.assess_quality(documents(spark, baseline_rows + probe_rows))
    failed = rows_of(assessed_df.filter("NOT kept"), "doc_id", "failed_rules")
    assert failed == [(0, ["symbols"]), (3, ["symbols"]), (4, ["symbols"])]


def test_filter_matches_sort_based_reference_and_thresholds_vary_by_group(
    spark, data_root
):
    data_dir = str(data_root / "sf0.1")
    gamma = (1 + quality.RELATIVE_ERROR) / (1 - quality.RELATIVE_ERROR)
    signals = {}
    group_keys = {}
    signals_by_group = defaultdict(list)
    for row in read_sample_rows(data_dir, "documents"):
        n_words, *counts, base_failed = reference_quality_counts(row["text"])
        if not base_failed:
            signals[row["doc_id"]] = [count / n_words for count in counts]
            group_keys[row["doc_id"]] = (row["lang"], row["source"]), (row["lang"],), ()
            for key in group_keys[row["doc_id"]]:
                signals_by_group[key].append(signals[row["doc_id"]])

    def compute_bounds(rule, values):
        exact_quantiles = (
            sorted(values)[math.ceil(round(quantile * len(values), 6)) - 1]
            for quantile in (0.25, 0.75, rule.tail)
        )
        q1, q3, tail = (
            value and 2 * gamma ** math.ceil(math.log(value, gamma)) / (gamma + 1)
            for value in exact_quantiles
        )
        margin = rule.spreads * max(q3 - q1 or tail - q3, rule.min_spread)
        return q1 - margin if rule.fails_low else 0, q3 + margin

    bounds = {
        key: list(map(compute_bounds, quality.RULES, zip(*group)))
        for key, group in signals_by_group.items()
        if len(group) >= 50
    }
    expected = [
        (doc_id,)
        for doc_id, doc_signals in sorted(signals.items())
        if all(
            low <= x <= high
            for x, (low, high) in zip(
                doc_signals, next(filter(None, map(bounds.get, group_keys[doc_id])))
            )
        )
    ]
    assert (
        rows_of(
            quality.assess_quality(read_corpus(spark, data_dir)).filter("kept"),
            "doc_id",
        )
        == expected
    )
    distinct_counts = {
        rule.name: len(set(rule_bounds))
        for rule, rule_bounds in zip(quality.RULES, zip(*bounds.values()))
    }
    # High-quality sample documents contain no symbols, so that threshold has no variation to adapt to.
    assert all(
        count >= 20 for name, count in distinct_counts.items() if name != "symbols"
    )


def test_handles_empty_table_and_identical_rows(spark):
    assert quality.assess_quality(documents(spark, [])).collect() == []
    assert (
        rows_of(
            quality.assess_quality(documents(spark, [(1, random_text(1, 50))] * 80)),
            "kept",
        )
        == [(True,)] * 80
    )


def test_rejects_low_quality_sample_documents_and_keeps_the_rest(spark, sample_dir):
    assessed = quality.quality_verdicts(spark, sample_dir).collect()
    expected = [
        (row["doc_id"], *reference_quality_counts(row["text"]))
        for row in read_sample_rows(sample_dir, "documents")
    ]
    assert sort_rows(row[:7] for row in assessed) == sort_rows(expected)
    labels = {
        row["doc_id"]: bool(row["quality"])
        for row in read_sample_rows(sample_dir, "labels")
    }
    outcomes = Counter(
        (labels[row.doc_id], row.kept)
        for row in assessed
        if row.doc_id in labels and not row.base_failed
    )
    assert outcomes[True, False] <= 0.01 * outcomes[True, True]
    assert outcomes[False, True] <= 0.1 * outcomes[False, False]
