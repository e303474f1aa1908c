"""Mix sources to target weights using capped water-filling and seeded resampling.

All functions operate on DataFrames. The plan is computed from document sizes alone and has one row per
source, so texts are only ever joined to that small table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rotunda.expressions import with_columns, named
from rotunda.llm.corpus import (
    WORD_PATTERN,
    join_lookup,
    read_corpus,
    uniform,
    unique_column_name,
)
from rotunda.operators.joins import lookup
from rotunda.operators.ordering import number_rows
from rotunda.session import stage

MAX_EPOCHS = 3

# Word counts are aggregated into this many buckets by random draw, so only one bucket per source needs sorting.
_SAMPLING_BUCKETS = 4096
_WORD_COUNT = f"bigint(regexp_count(coalesce(text, ''), {WORD_PATTERN}))"


def _random_draw(seed: int) -> str:
    return uniform(f"{seed}L", "doc_id", "text")


def measure_documents(docs: DataFrame, seed: int = 0) -> DataFrame:
    """Stage each row's ``doc_id``, ``source``, ``size`` in words (0 for null text) and seeded random ``draw``."""
    return stage(
        docs.select(
            "doc_id", "source", *named(size=_WORD_COUNT, draw=_random_draw(seed))
        )
    )


def assign_cyclic_weights(docs: DataFrame, max_weight: int = 3) -> DataFrame:
    """Assign sources a round-robin ``weight`` from 1 to ``max_weight``, in code point order with nulls last."""
    sources_df = stage(docs.select("source").distinct())
    numbered_df = number_rows(
        sources_df, [F.asc_nulls_last("source")], "place", start=0
    )
    return numbered_df.selectExpr("source", f"place % {max_weight} + 1 AS weight")


def allocate_targets(
    sources_df: DataFrame, share: float = 1.0, max_epochs: float = MAX_EPOCHS
) -> DataFrame:
    """Add a ``target`` to each source by allocating ``share`` of the total ``source_size`` according to ``weight``.

    Each iteration caps the sources that would exceed ``max_epochs`` and redistributes the remainder by weight.
    The water level only increases, so the loop terminates. If the budget exceeds the sum of the caps, every
    source stays at its cap.
    """
    cap_expr = f"source_size * {max_epochs}D"
    level = 0.0
    while True:
        is_capped = f"weight > 0 AND {cap_expr} <= weight * {level}D"
        remaining_budget_expr = f"sum(source_size) * {share}D - sum(IF({is_capped}, source_size, 0)) * {max_epochs}D"
        next_level = sources_df.selectExpr(
            f"try_divide({remaining_budget_expr}, sum(IF({is_capped}, 0, weight)))"
        ).first()[0]
        if next_level is None or next_level <= level:
            return with_columns(
                sources_df, target=f"least({cap_expr}, weight * {level}D)"
            )
        level = next_level


def _compute_cutoffs(sizes_df: DataFrame, targets_df: DataFrame) -> DataFrame:
    """Compute each source's ``cutoff`` so that the word count with ``draw < cutoff`` is closest to ``remainder``."""
    bucketed_df = with_columns(sizes_df, draw_range=f"int(draw * {_SAMPLING_BUCKETS})")
    bucket_totals_df = with_columns(
        bucketed_df.groupBy("source", "draw_range").agg(*named(words="sum(size)")),
        before="sum(words) OVER (PARTITION BY source ORDER BY draw_range) - words",
    )
    cutoff_buckets_df = stage(
        lookup(bucket_totals_df, targets_df, ["source"], "inner")
        .filter("before < remainder AND remainder <= before + words")
        .selectExpr("source", "draw_range", "remainder - before AS missing")
    )
    draws_df = lookup(bucketed_df, cutoff_buckets_df, ["source", "draw_range"], "inner")
    cumulative_df = with_columns(
        draws_df.groupBy("source", "draw_range", "missing", "draw").agg(
            *named(words="sum(size)")
        ),
        middle="sum(words) OVER (PARTITION BY source ORDER BY draw) - words / 2",
    )
    cutoff_expr = (
        f"min(IF(middle > missing, draw, (draw_range + 1) / {_SAMPLING_BUCKETS}))"
    )
    return cumulative_df.groupBy("source").agg(*named(cutoff=cutoff_expr))


def plan_mix(
    sizes_df: DataFrame,
    weights_df: DataFrame,
    share: float = 1.0,
    max_epochs: float = MAX_EPOCHS,
) -> DataFrame:
    """Return one row per ``source`` with its ``source_size``, ``target``, full ``epochs`` and ``cutoff``.

    ``sizes_df`` comes from :func:`measure_documents`, and ``weights_df`` has ``source`` and ``weight``. Null is
    treated as a regular source. A source with a missing, null or non-positive weight gets a target of 0, and
    a source with several weights uses the maximum. Documents with a draw below the cutoff are sampled one
    extra time, which brings the total within half a document of the target.
    """
    totals_df = sizes_df.groupBy("source").agg(*named(source_size="sum(size)"))
    weighted_df = lookup(
        totals_df,
        weights_df.groupBy("source").agg(*named(weight="double(max(weight))")),
        ["source"],
    )
    targets_df = with_columns(
        allocate_targets(
            stage(with_columns(weighted_df, weight="greatest(weight, 0D)")),
            share,
            max_epochs,
        ),
        epochs="int(coalesce(try_divide(target, source_size), 0))",
        remainder="target - epochs * source_size",
    )
    plan_df = lookup(targets_df, _compute_cutoffs(sizes_df, targets_df), ["source"])
    return stage(
        plan_df.selectExpr(
            "source",
            "source_size",
            "target",
            "epochs",
            "coalesce(cutoff, 0D) AS cutoff",
        )
    )


def count_repeats(sizes_df: DataFrame, plan_df: DataFrame) -> DataFrame:
    """Join :func:`measure_documents` rows to the plan, adding ``repeats`` and the sampled word count ``taken``."""
    return with_columns(
        lookup(sizes_df, plan_df, ["source"]),
        repeats="epochs + int(draw < cutoff)",
        taken="repeats * size",
    )


def mix_sources(
    docs: DataFrame,
    weights_df: DataFrame,
    share: float = 1.0,
    max_epochs: float = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Resample ``docs``, emitting each row unchanged as many times as :func:`plan_mix` specifies.

    The result depends on the seed but not on the partitioning. Rows with the same id and text are all counted
    and sampled together. A document with no words is repeated like any other, but a source with no words is
    excluded. Long texts are counted and sampled in full. Empty input returns an empty DataFrame.
    """
    plan_df = plan_mix(measure_documents(docs, seed), weights_df, share, max_epochs)
    plan_col = unique_column_name(docs, "rule")
    copy_col = unique_column_name(docs, "copy")
    joined_df = join_lookup(
        docs,
        "source",
        plan_df.selectExpr("source AS key", f"struct(epochs, cutoff) AS {plan_col}"),
    )
    repeats_expr = f"{plan_col}.epochs + int({_random_draw(seed)} < {plan_col}.cutoff)"
    return joined_df.selectExpr(
        "*", f"explode(array_repeat(0, {repeats_expr})) AS {copy_col}"
    ).drop(plan_col, copy_col)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count for a corpus-sized mix with cyclic source weights."""
    sizes_df = measure_documents(read_corpus(spark, data_dir))
    repeats_df = count_repeats(
        sizes_df, plan_mix(sizes_df, assign_cyclic_weights(sizes_df))
    )
    return repeats_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "repeats"
    )
