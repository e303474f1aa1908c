"""Toxic passage detection using the maximum-scoring segments of a text.

1. A word's score is its log-odds of appearing in a toxic document, under a mixture of two Dirichlet
   priors: most words are neutral, and a few are associated with toxicity. A word that appears in two toxic
   documents by chance therefore gets little weight, and common words get none in any language.
2. A small penalty (``toll``) is subtracted from every word's score, and one linear scan finds all maximal
   segments (Ruzzo and Tompa, 1999).
3. In n words of clean text, the expected number of segments scoring at least S is K * n * exp(-lambda * S)
   (Karlin and Altschul, 1990). Fitting K and lambda to clean documents gives each segment a p-value.
4. The p-values of a document's significant passages are combined, and logistic regression maps the result
   to the probability that the document is toxic.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rotunda.expressions import with_columns, named
from rotunda.llm.batches import (
    to_list_array,
    chunks,
    letter_or_digit,
    split_words,
    make_text_udf,
)
from rotunda.llm.corpus import TEXT, read_corpus, uniform, unique_column_name
from rotunda.session import staging

THRESHOLD = 0.3

# The prior: the fraction of words associated with toxicity, and their toxic and clean pseudo-counts.
_TOXIC_WORD_PRIOR = 0.002
_TOXIC_PSEUDOCOUNTS = (2.0, 0.25)
# The extreme value distribution holds only in the tail, so it is fitted to segments with at least this score.
_FLOOR = 0.5
_COUNT_CHUNK_BYTES = 4 * 2**20
_SEGMENTS_SCHEMA = (
    "n_words bigint, segments array<struct<start: bigint, stop: bigint, score: double>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """Word scores, the per-word penalty (``toll``) and the calibration parameters for segment scores."""

    words: pa.Array
    scores: np.ndarray
    toll: float
    significance: float
    log_k: float = 0.0
    decay: float = 1.0
    intercept: float = -math.inf
    slope: float = 0.0


def maximal_segments(
    sums_before: list[float], sums_after: list[float]
) -> list[tuple[int, int]]:
    """Return each maximal segment's first and last index, given the prefix sums before and after each positive item."""
    segments = []
    for last, (start_sum, end_sum) in enumerate(zip(sums_before, sums_after)):
        first, predecessor = last, len(segments) - 1
        while True:
            # Each segment links to the nearest earlier one with a lower starting sum, which keeps the scan linear.
            while (
                predecessor >= 0 and sums_before[segments[predecessor][0]] >= start_sum
            ):
                predecessor = segments[predecessor][2]
            if predecessor < 0 or sums_after[segments[predecessor][1]] >= end_sum:
                break
            first, _, back_pointer = segments[predecessor]
            del segments[predecessor:]
            start_sum = sums_before[first]
            predecessor = back_pointer
        segments.append((first, last, predecessor))
    return [segment[:2] for segment in segments]


def _scan_texts(texts: pa.Array, model: ToxicityModel) -> pa.Array:
    words = split_words(texts, letter_or_digit)
    vocab_indices = (
        pc.index_in(pc.utf8_lower(words.vocabulary), model.words)
        .fill_null(len(model.words))
        .to_numpy()
    )
    # Fixed-point scores (integer thousandths) sum exactly, so a text's result does not depend on preceding texts.
    word_scores = np.rint(1000 * (np.append(model.scores, 0) - model.toll)).astype(
        np.int64
    )[vocab_indices][words.codes]
    positive_indices = np.flatnonzero(word_scores > 0)
    sums_after = word_scores.cumsum()[positive_indices]
    sums_before = sums_after - word_scores[positive_indices]
    segment_bounds = np.array(
        [
            (doc_index, start + first, start + last)
            for doc_index, (start, stop) in enumerate(
                pairwise(np.searchsorted(positive_indices, words.bounds).tolist())
            )
            for first, last in maximal_segments(
                sums_before[start:stop].tolist(), sums_after[start:stop].tolist()
            )
        ],
        np.int64,
    ).reshape(-1, 3)
    scores = (
        sums_after[segment_bounds[:, 2]] - sums_before[segment_bounds[:, 1]]
    ) / 1000
    doc_indices, starts, ends = segment_bounds.T
    char_offsets = words.characters_before(
        np.stack(
            [
                words.edges[positive_indices[starts], 0],
                words.edges[positive_indices[ends], 1],
            ]
        ),
        doc_indices,
    )
    segments = pa.StructArray.from_arrays(
        [*char_offsets, scores], ["start", "stop", "score"]
    )
    segments_by_doc = to_list_array(
        np.searchsorted(doc_indices, np.arange(len(texts) + 1)), segments
    )
    return pa.StructArray.from_arrays(
        [np.diff(words.bounds), segments_by_doc], ["n_words", "segments"]
    )


def _scan(model: ToxicityModel) -> Column:
    return make_text_udf(partial(_scan_texts, model=model), _SEGMENTS_SCHEMA)(
        F.expr(TEXT)
    )


def _surprisal(model: ToxicityModel, scan_col: str, score_expr: str) -> str:
    """Return SQL for the negative log probability that a clean text of this length has a segment scoring as high."""
    log_expected = f"({model.log_k}D + ln(greatest({scan_col}.n_words, 1)) - {model.decay}D * {score_expr})"
    return (
        f"IF({log_expected} < -30, -{log_expected}, -ln(-expm1(-exp({log_expected}))))"
    )


def _significant_passages(model: ToxicityModel, scan_col: str) -> str:
    add_p_value = f"s -> struct(s.start, s.stop, s.score, exp(-{_surprisal(model, scan_col, 's.score')}) AS p_value)"
    return f"filter(transform({scan_col}.segments, {add_p_value}), s -> s.p_value <= {model.significance}D)"


def _evidence(model: ToxicityModel, scan_col: str) -> str:
    """Return SQL for the log-scaled total surprisal of the significant passages, falling back to the best segment."""
    total = f"aggregate({_significant_passages(model, scan_col)}, 0D, (total, s) -> total + {_surprisal(model, scan_col, 's.score')})"
    return f"log1p(greatest({total}, {_surprisal(model, scan_col, f'array_max({scan_col}.segments.score)')}))"


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the ``toxic`` and ``clean`` documents containing each ``word``, per chunk of labelled texts."""
    for batch in batches:
        for chunk in chunks(batch["text"], _COUNT_CHUNK_BYTES):
            words = split_words(batch["text"][chunk], letter_or_digit)
            lowercased = pc.utf8_lower(words.vocabulary).dictionary_encode()
            doc_word_pairs = np.sort(
                words.owners() << 32 | lowercased.indices.to_numpy()[words.codes]
            )
            doc_word_pairs = doc_word_pairs[np.diff(doc_word_pairs, prepend=-1) > 0]
            is_toxic = batch["toxic"][chunk].to_numpy(zero_copy_only=False)[
                doc_word_pairs >> 32
            ]
            counts = [
                np.bincount(
                    doc_word_pairs[mask] % 2**32, minlength=len(lowercased.dictionary)
                )
                for mask in (is_toxic, ~is_toxic)
            ]
            yield pa.record_batch(
                [lowercased.dictionary, *counts], ["word", "toxic", "clean"]
            )


def log_odds(
    toxic_counts: np.ndarray, clean_counts: np.ndarray, base_rate: float
) -> np.ndarray:
    """Compute each word's posterior log-odds from its document counts, relative to a neutral word."""

    def log_beta(a, b):
        log_gamma = np.vectorize(math.lgamma, otypes=[float])
        return log_gamma(a) + log_gamma(b) - log_gamma(a + b)

    a = toxic_counts + _TOXIC_PSEUDOCOUNTS[0]
    b = clean_counts + _TOXIC_PSEUDOCOUNTS[1]
    log_joint_toxic = (
        math.log(_TOXIC_WORD_PRIOR) + log_beta(a, b) - log_beta(*_TOXIC_PSEUDOCOUNTS)
    )
    log_joint_neutral = (
        math.log1p(-_TOXIC_WORD_PRIOR)
        + toxic_counts * math.log(base_rate)
        + clean_counts * math.log1p(-base_rate)
    )
    toxic_posterior = np.exp(
        log_joint_toxic - np.logaddexp(log_joint_toxic, log_joint_neutral)
    )
    rate = toxic_posterior * a / (a + b) + (1 - toxic_posterior) * base_rate
    return np.log(rate / (1 - rate)) - math.log(base_rate / (1 - base_rate))


def _bottom_k_sample(df: DataFrame, sample_key: str, limit: int) -> DataFrame:
    """Return up to ``limit`` rows with the smallest ``sample_key``, prefiltering to avoid shuffling every row."""
    total = df.count()
    return (
        df
        if total <= limit
        else df.filter(f"{sample_key} < {2 * limit / total}D")
        .orderBy(F.expr(sample_key))
        .limit(limit)
    )


def _labelled_texts(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Return the distinct texts and ``toxic`` labels for up to ``limit`` labelled ids, using a broadcast join."""
    valid_labels = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
    doc_labels = valid_labels.groupBy("doc_id").agg(
        *named(toxic="bool_or(boolean(toxic))")
    )
    sampled_labels = F.broadcast(_bottom_k_sample(doc_labels, uniform("doc_id"), limit))
    joined = docs.selectExpr("doc_id", f"{TEXT} AS text").join(sampled_labels, "doc_id")
    return joined.groupBy("text").agg(*named(toxic="bool_or(toxic)"))


def _fit_logistic(evidence: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit a logistic regression's intercept and slope. A small L2 penalty keeps them finite for separable classes."""
    features = np.stack([np.ones(len(evidence)), evidence], axis=1)
    l2_penalty = 0.01
    weights = np.zeros(2)
    for _ in range(50):
        probabilities = 0.5 + 0.5 * np.tanh(features @ weights / 2)
        hessian = (
            features.T * (probabilities * (1 - probabilities))
        ) @ features + l2_penalty * np.eye(2)
        weights += np.linalg.solve(
            hessian, features.T @ (labels - probabilities) - l2_penalty * weights
        )
    return float(weights[0]), float(weights[1])


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled: int = 200_000,
    max_words: int = 2_000_000,
    toll: float = 0.05,
    significance: float = 0.01,
) -> ToxicityModel:
    """Fit a model on the documents whose ``doc_id`` has a non-null ``toxic`` value in ``labels``.

    Training uses a sample of at most ``max_labelled`` documents. The vocabulary contains every word that appears in
    at least two toxic documents and scores above the per-word penalty ``toll``. An error is raised rather than
    sending more than ``max_words`` words to the tasks. Duplicate texts count once, and as toxic if any of their
    labels is toxic. Calibration uses leave-one-out scores. If either class has no words, an untrained model that
    scores every text 0 is returned.
    """
    untrained = ToxicityModel(
        pa.array([], pa.string()), np.zeros(0), toll, significance
    )
    with staging(docs.sparkSession) as materialize:
        sample = _bottom_k_sample(
            materialize(_labelled_texts(docs, labels, max_labelled)),
            uniform("text"),
            max_labelled,
        )
        partial_counts = sample.mapInArrow(
            _count_words, "word string, toxic bigint, clean bigint"
        )
        counts = materialize(
            partial_counts.groupBy("word").agg(
                *named(toxic="sum(toxic)", clean="sum(clean)")
            )
        )
        base_rate = counts.selectExpr("sum(toxic) / sum(toxic + clean)").first()[0]
        if base_rate in (None, 0, 1):
            return untrained
        build_model = partial(
            _with_vocabulary,
            untrained,
            _select_candidate_words(counts, base_rate, toll, max_words),
            base_rate,
        )
        toxic_scans = sample.filter("toxic").select(
            "toxic", _scan(build_model(less_toxic=1)).alias("scan")
        )
        clean_scans = sample.filter("NOT toxic").select(
            "toxic", _scan(build_model(less_clean=1)).alias("scan")
        )
        return _calibrate(build_model(), materialize(toxic_scans.union(clean_scans)))


def _select_candidate_words(
    counts: DataFrame, base_rate: float, word_penalty: float, limit: int
) -> pa.Table:
    """The counts of all words that outweigh the toll, or would if one of their documents were left out."""

    def compute_max_score(toxic_counts: pa.Array, clean_counts: pa.Array) -> pa.Array:
        toxic_counts = toxic_counts.to_numpy()
        clean_counts = clean_counts.to_numpy()
        cases = (
            (toxic_counts, clean_counts),
            (toxic_counts - 1, clean_counts),
            (toxic_counts, np.maximum(clean_counts - 1, 0)),
        )
        return pa.array(np.max([log_odds(*case, base_rate) for case in cases], axis=0))

    score = F.arrow_udf(compute_max_score, "double").asNondeterministic()(
        "toxic", "clean"
    )
    candidates = (
        counts.filter("toxic > 1")
        .filter(score > word_penalty)
        .limit(limit + 1)
        .toArrow()
    )
    if len(candidates) > limit:
        raise ValueError(
            f"More than {limit} words outweigh the toll; raise max_words or the toll."
        )
    return candidates.sort_by("word")


def _with_vocabulary(
    model: ToxicityModel,
    counts: pa.Table,
    base_rate: float,
    less_toxic: int = 0,
    less_clean: int = 0,
) -> ToxicityModel:
    """The model with the words that outweigh the toll, as if so many of their documents had been left out."""
    toxic_counts = counts["toxic"].to_numpy() - less_toxic
    clean_counts = np.maximum(counts["clean"].to_numpy() - less_clean, 0)
    scores = log_odds(toxic_counts, clean_counts, base_rate)
    exceeds_penalty = scores > model.toll
    return replace(
        model,
        words=counts["word"].combine_chunks().filter(exceeds_penalty),
        scores=scores[exceeds_penalty],
    )


def _calibrate(model: ToxicityModel, scans: DataFrame) -> ToxicityModel:
    """Fit the tail distribution of clean segment scores, then the logistic regression.

    The tail is fitted by maximum likelihood, smoothed with one pseudo-observation.
    """
    tail = f"filter(scan.segments, s -> s.score >= {_FLOOR}D)"
    n_words, n_segments, total_excess = (
        scans.filter("NOT toxic")
        .selectExpr(
            "sum(scan.n_words)",
            f"sum(size({tail})) + 1",
            f"sum(aggregate({tail}, 0D, (total, s) -> total + s.score - {_FLOOR}D)) + 1",
        )
        .first()
    )
    decay = round(n_segments / total_excess, 9)
    model = replace(
        model, decay=decay, log_k=math.log(n_segments / n_words) + decay * _FLOOR
    )
    examples = scans.selectExpr(
        f"{_evidence(model, 'scan')} AS evidence", "int(toxic)"
    ).toArrow()
    examples = examples.sort_by([("evidence", "ascending"), ("toxic", "ascending")])
    intercept, slope = _fit_logistic(
        examples["evidence"].to_numpy(), examples["toxic"].to_numpy()
    )
    return replace(model, intercept=intercept, slope=slope)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add each text's ``score`` (the probability that it is toxic) and all its significant ``passages``.

    Each passage has ``start`` and ``stop`` as zero-based code point offsets, a ``score`` and a ``p_value``. A row's
    result depends only on its own full text. A text that is null or has no words gets no passages and the
    baseline score for no evidence. All rows are preserved, and empty input produces empty output.
    """
    scan_col = unique_column_name(docs, "scan")
    scanned = docs.withColumn(scan_col, _scan(model))
    return with_columns(
        scanned,
        score=_probability(model, scan_col),
        passages=_significant_passages(model, scan_col),
    ).drop(scan_col)


def _probability(model: ToxicityModel, scan_col: str) -> str:
    return f"1 / (1 + exp(-(double('{model.intercept}') + {model.slope}D * {_evidence(model, scan_col)})))"


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that :func:`score_toxicity` scores below ``threshold``, unchanged."""
    scan_col = unique_column_name(docs, "scan")
    return (
        docs.withColumn(scan_col, _scan(model))
        .filter(f"{_probability(model, scan_col)} < {threshold}D")
        .drop(scan_col)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic passages, training on three quarters of the labels."""
    held_out = "crc32(string(doc_id)) % 4 <=> 2"
    docs = read_corpus(spark, data_dir)
    model = fit_toxicity(
        docs, read_corpus(spark, data_dir, "labels").filter(f"NOT {held_out}")
    )
    return score_toxicity(docs, model).selectExpr(
        "doc_id",
        f"{held_out} AS held_out",
        "score",
        f"int(score >= {THRESHOLD}D) AS predicted",
        "passages",
    )
