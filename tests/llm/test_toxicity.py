"""Tests for the maximal-scoring segment scan and for detecting toxic passages injected into unseen texts."""

import math
import random
import re
from collections import Counter
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from rotunda.llm import toxicity
from tests.llm.support import (
    assert_colliding_columns_preserved,
    documents,
    make_edge_case_rows,
    random_text,
    with_colliding_columns,
)
from tests.support import rows_of, read_sample_rows

# Synthetic placeholders for real insults.
INSULTS = ("grawlix", "fnörd", "blargh", "snerk")


def make_toxic_text(seed, n_words=60):
    rng = random.Random(seed)
    words = random_text(seed, n_words).split()
    for i in rng.sample(range(n_words), 3):
        words[i] = rng.choice(INSULTS)
    return " ".join(words)


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def training(spark):
    rows = [
        (doc_id, random_text(doc_id, 60) if doc_id % 5 else make_toxic_text(doc_id))
        for doc_id in range(100, 400)
    ]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id, _ in rows]
    edge_case_labels = [
        (None, 1),
        (4, None),
        (1, 0),
        (2, 0),
        (5, 0),
        (5, 0),
        (100, 0),
        (10**6, 1),
    ]
    return documents(spark, [*rows, *make_edge_case_rows()]), make_labels_df(
        spark, [*labels, *edge_case_labels]
    )


@pytest.fixture(scope="module")
def model(training):
    docs_df, labels_df = training
    return toxicity.fit_toxicity(with_colliding_columns(docs_df, "toxic"), labels_df)


def reference_maximal_segments(scores, start, stop):
    """Find the highest-scoring segment, breaking ties by shortest length, then recurse on both sides."""
    candidates = [
        (sum(scores[i:j]), i - j, i, j)
        for i, j in combinations(range(start, stop + 1), 2)
    ]
    total, _, i, j = max(candidates, default=(0, 0, 0, 0))
    return (
        [
            *reference_maximal_segments(scores, start, i),
            (i, j - 1),
            *reference_maximal_segments(scores, j, stop),
        ]
        if total > 0
        else []
    )


@given(st.lists(st.integers(-5, 5), max_size=25))
def test_maximal_segments_match_reference(scores):
    prefix_sums = list(accumulate(scores, initial=0))
    positive_indices = [i for i, score in enumerate(scores) if score > 0]
    segments = toxicity.maximal_segments(
        [prefix_sums[i] for i in positive_indices],
        [prefix_sums[i + 1] for i in positive_indices],
    )
    assert [
        (positive_indices[first], positive_indices[last]) for first, last in segments
    ] == reference_maximal_segments(scores, 0, len(scores))


def test_segment_scan_stays_linear_on_decreasing_prefix_sums():
    start_sums = list(range(0, -400_000, -2))
    assert len(
        toxicity.maximal_segments(
            start_sums, [start_sum + 1 for start_sum in start_sums]
        )
    ) == len(start_sums)


def test_prior_shrinks_rare_and_neutral_word_scores():
    rare_score, neutral_score, frequent_score = toxicity.log_odds(
        np.array([1, 520, 30]), np.array([0, 4480, 0]), 0.1
    )
    assert rare_score < 0.2 and abs(neutral_score) < 0.01 and frequent_score > 5


def test_locates_all_toxic_passages_in_long_text(spark, model):
    first_passage = "Grawlix, FNÖRD!blargh"
    last_passage = "snerk ba snerk grawlix"
    text = f"🙂 é {random_text('a', 3000)} {first_passage} {random_text('b', 50_000)} {last_passage}."
    docs_df = documents(spark, [(1, "é" * 50), (2, text)]).coalesce(1)
    scored = toxicity.score_toxicity(docs_df, model).filter("doc_id = 2").first()
    assert [text[passage.start : passage.stop] for passage in scored.passages] == [
        first_passage,
        last_passage,
    ]
    assert scored.score > 0.9 and all(
        passage.p_value < 0.01 for passage in scored.passages
    )


def test_drops_unseen_toxic_documents_and_keeps_clean_ones(spark, model):
    rows = [
        (doc_id, random_text(doc_id, 60) if doc_id % 2 else make_toxic_text(doc_id))
        for doc_id in range(1000, 1100)
    ]
    assert (
        rows_of(toxicity.drop_toxic(documents(spark, rows), model), "doc_id", "text")
        == rows[1::2]
    )


def test_learns_toxic_words_from_capped_training_sample(training):
    model = toxicity.fit_toxicity(*training, max_labelled=150)
    assert sorted(
        model.words.take(np.argsort(model.scores)[-4:]).to_pylist()
    ) == sorted(INSULTS)


def test_fit_keeps_all_words_scoring_above_penalty_or_raises(spark):
    rows = [
        (n, f"{random_text(n, 30)} {'' if n % 4 else random_text(n % 40, 30, 'x y q')}")
        for n in range(400)
    ]
    toxic_freq, clean_freq = (
        Counter(
            word
            for doc_id, text in rows
            if (doc_id % 4 == 0) == is_toxic
            for word in set(text.split())
        )
        for is_toxic in (True, False)
    )
    words = [word for word in sorted(toxic_freq) if toxic_freq[word] > 1]
    counts = (
        np.array([doc_freq[word] for word in words])
        for doc_freq in (toxic_freq, clean_freq)
    )
    scores = toxicity.log_odds(
        *counts, toxic_freq.total() / (toxic_freq.total() + clean_freq.total())
    )
    expected = [word for word, score in zip(words, scores) if score > 0.05]
    training = documents(spark, rows), make_labels_df(
        spark, [(doc_id, int(doc_id % 4 == 0)) for doc_id, _ in rows]
    )
    assert toxicity.fit_toxicity(*training).words.to_pylist() == expected
    with pytest.raises(ValueError, match="outweigh the toll"):
        toxicity.fit_toxicity(*training, max_words=len(expected) - 1)


def test_passages_and_scores_match_reference_including_weak_signals(spark):
    word_scores = {"blargh": 350, "fnörd": 1450, "snerk": 2950}
    model = toxicity.ToxicityModel(
        pa.array(word_scores),
        np.array([0.4, 1.5, 3]),
        0.05,
        0.01,
        log_k=-6.5,
        decay=0.8,
        intercept=-4.0,
        slope=2.0,
    )
    rng = random.Random(2)
    texts = [
        " ".join(rng.choices([*word_scores, "ba"], [2, 1, 1, 60], k=1 + doc_id % 60))
        for doc_id in range(300)
    ]
    min_passage_score = math.inf
    for row in toxicity.score_toxicity(
        documents(spark, enumerate(texts)), model
    ).collect():
        words = list(re.finditer(r"\w+", row.text))
        scores, segments = [word_scores.get(word[0], -50) for word in words], []
        for first, last in reference_maximal_segments(scores, 0, len(scores)):
            score = sum(scores[first : last + 1]) / 1000
            p_value = -math.expm1(
                -len(words) * math.exp(model.log_k - model.decay * score)
            )
            segments.append((words[first].start(), words[last].end(), score, p_value))
        passages = [segment for segment in segments if segment[3] <= model.significance]
        assert list(map(tuple, row.passages)) == [
            pytest.approx(passage) for passage in passages
        ]
        surprisal = -math.log(
            min([math.prod(p for *_, p in passages), *(p for *_, p in segments)])
        )
        assert row.score == pytest.approx(
            1 / (1 + math.exp(-model.intercept - model.slope * math.log1p(surprisal)))
        )
        min_passage_score = min(
            [min_passage_score, *(passage.score for passage in row.passages)]
        )
    assert min_passage_score == 0.35


def test_edge_case_rows_are_not_flagged_as_toxic(spark, model):
    docs_df = with_colliding_columns(documents(spark, make_edge_case_rows()), "SCORE")
    scored = toxicity.score_toxicity(docs_df, model).collect()
    assert_colliding_columns_preserved(scored)
    assert [(0 <= row.score < 0.3, row.passages) for row in scored] == [
        (True, [])
    ] * len(make_edge_case_rows())
    assert rows_of(toxicity.drop_toxic(docs_df, model)) == rows_of(docs_df)
    assert toxicity.score_toxicity(documents(spark, []), model).collect() == []


@pytest.mark.parametrize("labels", [[], [(1, 0)], [(1, 1)], [(1, 1), (2, 0)]])
def test_scores_are_zero_when_either_class_has_no_words(spark, labels):
    docs_df = documents(spark, [(1, make_toxic_text(1)), (2, "")])
    model = toxicity.fit_toxicity(docs_df, make_labels_df(spark, labels))
    assert rows_of(toxicity.score_toxicity(docs_df, model), "score") == [(0,), (0,)]


def test_precision_and_recall_on_held_out_sample(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels = {
        row["doc_id"]: row["toxic"] for row in read_sample_rows(data_dir, "labels")
    }
    held_out = rows_of(
        toxicity.toxicity_scores(spark, data_dir).filter("held_out"),
        "doc_id",
        "predicted",
    )
    predicted, actual = np.array(
        [
            (prediction, labels[doc_id])
            for doc_id, prediction in held_out
            if doc_id in labels
        ]
    ).T
    assert predicted @ actual >= 0.9 * max(predicted.sum(), actual.sum())
