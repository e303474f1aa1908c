"""Term distribution divergence between the sources of each language, and each source's most distinctive terms.

For every source, and every language overall, each term in the language's vocabulary gets a smoothed share
(relative frequency) in parts per billion. Sources are compared by the L1 distance between their shares.
All arithmetic uses integers, so results do not depend on summation order.

The report has a row for every pair of sources in a language, but avoids a self-join on terms. Terms are partitioned
into tiles of bounded size and stored sparsely, since all terms absent from a source have the same share.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from rotunda.expressions import with_columns, named
from rotunda.llm.corpus import read_corpus, sanitize_text
from rotunda.llm.term_counts import GROUP, count_terms
from rotunda.operators.dedup import top_per_group
from rotunda.operators.joins import lookup
from rotunda.operators.shaping import union_by_name
from rotunda.session import stage

SHARE_SCALE = 10**9

_RANK_ORDER = ("value DESC", "item")
_DISTANCES_SCHEMA = "lang string, source string, item string, value bigint"


@dataclass(frozen=True)
class AuditConfig:
    """Settings for minimum document frequency, additive smoothing and the number of terms reported."""

    min_documents: int = 30
    pseudo_count: int = 5
    top_terms: int = 50
    # A tile covers about tile_terms terms and 2 * tile_sources sources. Neither setting affects the results.
    tile_terms: int = 1024
    tile_sources: int = 256

    def share(self, count: str, total: str) -> str:
        """Return a SQL expression for the smoothed share of ``count`` in ``total``, with vocabulary size ``n_terms``."""
        numerator = (
            f"CAST({count} + {self.pseudo_count} AS decimal(20, 0)) * {SHARE_SCALE}"
        )
        return (
            f"1 + {numerator} DIV greatest({total} + {self.pseudo_count} * n_terms, 1)"
        )


def _compute_tile_distances(tile: pa.Table) -> pa.Table:
    """Compute a tile's contribution to the distance between each source and the sources in its ``other_panel``.

    Each source has one null-term row holding its default share for absent terms. One tile applies the difference
    in default shares to all ``n_terms`` terms, and every tile corrects that baseline for the terms it contains.
    """
    source_rows = tile.filter(pc.field("term").is_null())
    term_rows = tile.filter(pc.field("term").is_valid())
    source_names = source_rows["source"].combine_chunks()
    terms = term_rows["term"].combine_chunks().dictionary_encode()
    default_shares, panels, other_panels = (
        source_rows[name].to_numpy() for name in ("share", "panel", "other_panel")
    )
    shares = np.repeat(default_shares[:, None], len(terms.dictionary), axis=1)
    shares[
        pc.index_in(term_rows["source"], source_names).to_numpy(),
        terms.indices.to_numpy(),
    ] = term_rows["share"].to_numpy()
    distances = np.stack(
        [np.abs(shares - source_shares).sum(axis=1) for source_shares in shares]
    )
    distances += (source_rows["n_terms"][0].as_py() - len(terms.dictionary)) * np.abs(
        default_shares[:, None] - default_shares
    )
    source_idx, other_idx = np.nonzero(
        (other_panels[:, None] == panels) & ~np.eye(len(source_names), dtype=bool)
    )
    return pa.table(
        {
            "lang": source_rows["lang"].take(source_idx),
            "source": source_names.take(source_idx),
            "item": source_names.take(other_idx),
            "value": distances[source_idx, other_idx],
        }
    )


def _source_distances(
    shares_df: DataFrame, source_stats_df: DataFrame, config: AuditConfig
) -> DataFrame:
    num_term_buckets = f"(n_terms DIV {config.tile_terms} + 1)"
    num_source_buckets = f"(n_sources DIV {config.tile_sources} + 1)"
    present_df = shares_df.select(
        *GROUP,
        "n_sources",
        "term",
        "share",
        *named(slab=f"pmod(xxhash64(term), {num_term_buckets})"),
    )
    default_shares_df = with_columns(
        source_stats_df,
        share=config.share("0", "total"),
        slab=f"explode(sequence(0L, {num_term_buckets} - 1))",
    )
    absent_df = default_shares_df.select(
        *GROUP, "n_sources", "share", "slab", *named(n_terms="IF(slab = 0, n_terms, 0)")
    )
    replicated_df = with_columns(
        union_by_name([present_df, absent_df]),
        panel=f"pmod(xxhash64(source), {num_source_buckets})",
        other_panel=f"explode(sequence(0L, {num_source_buckets} - 1))",
    )
    tiles_df = with_columns(
        replicated_df.drop("n_sources"),
        low="least(panel, other_panel)",
        high="greatest(panel, other_panel)",
    )
    partial_distances_df = tiles_df.groupBy("lang", "slab", "low", "high").applyInArrow(
        _compute_tile_distances, _DISTANCES_SCHEMA
    )
    rank_expr = f"row_number() OVER (PARTITION BY {', '.join(GROUP)} ORDER BY {', '.join(_RANK_ORDER)})"
    return with_columns(
        partial_distances_df.groupBy(*GROUP, "item").agg(*named(value="sum(value)")),
        rank=rank_expr,
    )


def _top_distinctive_terms(
    shares_df: DataFrame, lang_terms_df: DataFrame, config: AuditConfig
) -> DataFrame:
    share_diffs_df = lookup(shares_df, lang_terms_df, ["lang", "term"], "inner").select(
        *GROUP,
        *named(item="term", value=f"share - ({config.share('in_lang', 'lang_total')})"),
    )
    return top_per_group(
        share_diffs_df.filter("value > 0"), GROUP, _RANK_ORDER, config.top_terms, "rank"
    )


def audit_sources(docs_df: DataFrame, config: AuditConfig = AuditConfig()) -> DataFrame:
    """Return ``item``, ``value`` and ``rank`` rows for each ``lang`` and ``source``, in two sections labelled by ``part``.

    ``pair`` lists every other source in the language with its distance, which is 0 if the vocabulary is empty.
    ``term`` lists the terms whose share in the source most exceeds their share in the language, with the difference.
    Rows are ranked by descending value, with ties broken by the item's byte order.

    A null text, language or source is treated as empty, and a source with no terms still gets pair rows. Texts are
    never truncated, and duplicate rows are all counted. Other columns are ignored, and empty input returns no rows.
    """
    counts_df = count_terms(docs_df, config.min_documents)
    lang_terms_df = stage(
        counts_df.groupBy("lang", "term").agg(*named(in_lang="sum(occurrences)"))
    )
    doc_sources_df = docs_df.select(
        named(**{name: sanitize_text(name) for name in GROUP})
    )
    totals_df = (
        union_by_name([doc_sources_df, counts_df])
        .groupBy(*GROUP)
        .agg(*named(total="coalesce(sum(occurrences), 0)"))
    )
    lang_stats_df = (
        union_by_name([totals_df, lang_terms_df])
        .groupBy("lang")
        .agg(
            *named(
                n_sources="count(total)", n_terms="count(term)", lang_total="sum(total)"
            )
        )
    )
    source_stats_df = stage(lookup(totals_df, lang_stats_df, ["lang"]))
    shares_df = with_columns(
        lookup(counts_df, source_stats_df, GROUP, "inner"),
        share=config.share("occurrences", "total"),
    )
    sections = {
        "pair": _source_distances(shares_df, source_stats_df, config),
        "term": _top_distinctive_terms(shares_df, lang_terms_df, config),
    }
    return union_by_name(
        df.selectExpr(*GROUP, f"'{name}' AS part", "item", "value", "rank")
        for name, df in sections.items()
    )


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit all documents, returning pairwise source distances and each source's 50 most distinctive terms."""
    return audit_sources(read_corpus(spark, data_dir))
