"""Quality rules with adaptive thresholds per language and source.

Each signal is summarized per language and source in a DDSketch (Masson et al., 2019), a histogram with
buckets of equal relative width. Sketches merge exactly by summing counts, so separate runs can be
combined and results are independent of partitioning. A document fails a rule if its signal is an outlier
relative to its group's interquartile range (IQR). A clean group therefore loses no documents, whereas a
fixed quantile cutoff would always drop a fraction. When the IQR is zero, as for a signal that most documents
lack, a higher quantile of the same sketch determines the spread.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rotunda.expressions import with_columns, literal, named
from rotunda.llm.batches import (
    Words,
    splitmix64,
    split_words,
    make_text_udf,
    window_hashes,
)
from rotunda.llm.corpus import (
    TEXT,
    WORD_PATTERN,
    join_lookup,
    read_corpus,
    unique_column_name,
)
from rotunda.operators.joins import lookup
from rotunda.session import stage

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
BASE_FAILED = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"
RELATIVE_ERROR = 0.005

_WINDOW_WORDS = 5
_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
_ZERO_BUCKET = -(2**20)


@dataclass(frozen=True)
class QualityRule:
    """An outlier rule for a signal, defined as a non-negative SQL expression over the count columns.

    Thresholds lie ``spreads`` times the group's spread beyond the quartiles. The spread is the IQR or, if that
    is 0, the distance from Q3 to the ``tail`` quantile, which must be below the fraction of good documents.
    It is floored at ``min_spread`` so that a single symbol cannot reject a document in an otherwise uniform group.
    """

    name: str
    signal: str
    min_spread: float
    tail: float = 0.75
    spreads: float = 3.0
    fails_low: bool = False


RULES = (
    QualityRule(
        "word_length", "word_chars / n_words", 0.1, spreads=6.0, fails_low=True
    ),
    # When most documents have no symbols, those that do are the low-quality ones and must not raise the threshold.
    QualityRule("symbols", "n_symbols / n_words", 0.03),
    QualityRule("duplicate_lines", "n_dup_lines / n_words", 0.002, tail=0.99),
    QualityRule("repeated_words", "n_repeat_words / n_words", 0.02, tail=0.99),
)


def _rule_setting_expr(rules: Sequence[QualityRule], setting: str) -> str:
    return f"CASE rule {' '.join(f'WHEN {literal(rule.name)} THEN {getattr(rule, setting)}' for rule in rules)} END"


def _in_repeated_window(words: Words) -> np.ndarray:
    """Return a mask of the words covered by an n-gram that occurs more than once in the same text."""
    text_indices = words.owners()
    hashes = window_hashes(
        splitmix64(np.arange(len(words.vocabulary), dtype=np.uint64))[words.codes],
        _WINDOW_WORDS,
    )
    starts = np.flatnonzero(
        text_indices[: len(hashes)] == text_indices[_WINDOW_WORDS - 1 :]
    )
    keys = hashes[starts] + text_indices[starts].view(np.uint64)
    order = np.argsort(keys)
    duplicate_indices = np.flatnonzero(np.diff(keys[order]) == 0)
    repeated_starts = starts[
        order[np.concatenate([duplicate_indices, duplicate_indices + 1])]
    ]
    covered = np.zeros(len(text_indices), bool)
    for offset in range(_WINDOW_WORDS):
        covered[repeated_starts + offset] = True
    return covered


def _count_words(texts: pa.Array) -> pa.Array:
    words = split_words(texts)
    lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.codes]
    counts = (
        np.diff(words.bounds),
        words.totals(lengths),
        words.totals(_in_repeated_window(words)),
    )
    return pa.StructArray.from_arrays(
        counts, ["n_words", "word_chars", "n_repeat_words"]
    )


def count_signals(docs: DataFrame) -> DataFrame:
    """Add ``COUNT_COLUMNS``, computed over the full text (all 0 for null text), and ``base_failed``.

    The columns count words, code points in words, characters in ``#*$%&|<>``, non-blank lines that
    duplicate an earlier line, and words covered by repeated 5-grams.
    """
    word_stats_col = unique_column_name(docs, "words")
    count_words_udf = make_text_udf(
        _count_words, "n_words bigint, word_chars bigint, n_repeat_words bigint"
    )
    lines_expr = (
        rf"array(filter(split({TEXT}, '\n'), line -> line RLIKE {WORD_PATTERN}))"
    )
    doc_counts = with_columns(
        docs.withColumn(word_stats_col, count_words_udf(F.expr(TEXT))),
        n_words=f"{word_stats_col}.n_words",
        word_chars=f"{word_stats_col}.word_chars",
        n_symbols="bigint(regexp_count(coalesce(text, ''), '[#*$%&|<>]'))",
        n_dup_lines=f"bigint(transform({lines_expr}, lines -> size(lines) - size(array_distinct(lines)))[0])",
        n_repeat_words=f"{word_stats_col}.n_repeat_words",
    )
    return with_columns(doc_counts.drop(word_stats_col), base_failed=BASE_FAILED)


def sketch_signals(
    doc_counts: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Count the ``documents`` that pass the base rules per ``lang``, ``source``, ``rule`` and ``bucket``.

    To merge sketches, union their rows.
    """
    bucket_exprs = ", ".join(
        f"{literal(rule.name)}, coalesce(int(ceil(ln({rule.signal}) / {math.log(_BUCKET_GROWTH_FACTOR)}D)), {_ZERO_BUCKET})"
        for rule in rules
    )
    unpivot_expr = f"stack({len(rules)}, {bucket_exprs}) AS (rule, bucket)"
    bucketed = doc_counts.filter("NOT base_failed").selectExpr(
        "lang", "source", unpivot_expr
    )
    return bucketed.groupBy("lang", "source", "rule", "bucket").agg(
        *named(documents="count(*)")
    )


def compute_quartiles(
    sketches: DataFrame, keys: Sequence[str], **extra_quantiles: str
) -> DataFrame:
    """Merge sketches by ``keys`` into ``documents``, ``q1``, ``q3`` and ``extra_quantiles``, within ``RELATIVE_ERROR``."""
    partition_clause = f"PARTITION BY {', '.join(keys)}"
    ranked = with_columns(
        sketches.groupBy(*keys, "bucket").agg(*named(documents="sum(documents)")),
        rank=f"sum(documents) OVER ({partition_clause} ORDER BY bucket) / sum(documents) OVER ({partition_clause})",
        value=f"2 * pow({_BUCKET_GROWTH_FACTOR}D, bucket) / {_BUCKET_GROWTH_FACTOR + 1}D",
    )
    quantile_exprs = {
        name: f"min(IF(rank >= {quantile}, value, NULL))"
        for name, quantile in {"q1": 0.25, "q3": 0.75, **extra_quantiles}.items()
    }
    return ranked.groupBy(*keys).agg(
        *named(documents="sum(documents)", **quantile_exprs)
    )


def fit_thresholds(
    sketches: DataFrame, rules: Sequence[QualityRule] = RULES, min_documents: int = 50
) -> DataFrame:
    """Fit ``low`` and ``high`` thresholds per ``lang``, ``source`` and ``rule``.

    A group with fewer than ``min_documents`` falls back to the merged sketch for its language, then to the
    corpus-wide sketch if that is also too small. Null is treated as a regular language or source value.
    """
    levels = (
        "lang, source",
        "lang, string(NULL) AS source",
        "string(NULL) AS lang, string(NULL) AS source",
    )
    scope_exprs = ", ".join(
        f"struct({level} AS level, {fields})" for level, fields in enumerate(levels)
    )
    scoped = sketches.selectExpr("*", f"explode(array({scope_exprs})) AS scope")
    candidate_stats = lookup(
        scoped.select("lang", "source", "rule", "scope").distinct(),
        compute_quartiles(
            scoped, ["scope", "rule"], tail=_rule_setting_expr(rules, "tail")
        ),
        ["scope", "rule"],
    )
    selected_stats = (
        candidate_stats.filter(
            f"documents >= {min_documents} OR scope.level = {len(levels) - 1}"
        )
        .groupBy("lang", "source", "rule")
        .agg(
            *named(
                **{
                    name: f"min_by({name}, scope.level)"
                    for name in ("q1", "q3", "tail")
                }
            )
        )
    )
    spread_expr = f"greatest(IF(q3 > q1, q3 - q1, tail - q3), {_rule_setting_expr(rules, 'min_spread')})"
    margin_expr = f"{_rule_setting_expr(rules, 'spreads')} * {spread_expr}"
    threshold_cols = named(
        low=f"IF({_rule_setting_expr(rules, 'fails_low')}, q1 - {margin_expr}, 0D)",
        high=f"q3 + {margin_expr}",
    )
    return selected_stats.select("lang", "source", "rule", *threshold_cols)


def apply_thresholds(
    doc_counts: DataFrame, thresholds: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Add ``failed_rules`` (checked only if the base rules pass) and ``kept``. Missing thresholds count as a pass."""
    thresholds_col = unique_column_name(doc_counts, "limits")
    group_thresholds = thresholds.groupBy(*named(key="struct(lang, source)")).agg(
        *named(
            **{
                thresholds_col: "map_from_entries(collect_list(struct(rule, struct(low, high))))"
            }
        )
    )
    check_exprs = ", ".join(
        f"IF({rule.signal} NOT BETWEEN {thresholds_col}[{name}].low AND {thresholds_col}[{name}].high, {name}, NULL)"
        for rule in rules
        for name in [literal(rule.name)]
    )
    joined = join_lookup(doc_counts, "struct(lang, source)", stage(group_thresholds))
    checked = with_columns(
        joined,
        failed_rules=f"IF(base_failed, array(), array_compact(array({check_exprs})))",
    )
    return with_columns(
        checked, kept="NOT base_failed AND size(failed_rules) = 0"
    ).drop(thresholds_col)


def assess_quality(docs: DataFrame, rules: Sequence[QualityRule] = RULES) -> DataFrame:
    """Add the counts, ``base_failed``, ``failed_rules`` and ``kept``, using thresholds fitted on all of ``docs``.

    Texts are scanned twice but not shuffled as long as the thresholds are small enough to broadcast. Null and
    empty texts fail the base rules. Thresholds are inclusive. Duplicate rows are all counted and preserved, and
    empty input produces empty output.
    """
    doc_counts = count_signals(docs)
    return apply_thresholds(
        doc_counts,
        fit_thresholds(stage(sketch_signals(doc_counts, rules)), rules),
        rules,
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and quality result. Texts are scanned once, as only their counts are needed."""
    doc_counts = count_signals(read_corpus(spark, data_dir))
    staged_counts = stage(
        doc_counts.select("doc_id", "lang", "source", *COUNT_COLUMNS, "base_failed")
    )
    assessed = apply_thresholds(
        staged_counts, fit_thresholds(stage(sketch_signals(staged_counts)))
    )
    return assessed.select(
        "doc_id", *COUNT_COLUMNS, "base_failed", "kept", "failed_rules"
    )
