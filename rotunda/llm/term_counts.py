"""Term counts per language and source, using chunk factorization.

A chunk is a whitespace-delimited run of characters. No term spans two chunks, so a corpus factors into
per-document chunk counts and a mapping from each distinct chunk to its terms:

1. Documents are partitioned into blocks. Each block builds a dictionary of its distinct chunks, and its documents
   store their counts by dictionary index.
2. Each distinct chunk in the corpus is tokenized into terms once, in Spark SQL.
3. The terms are joined back to the block dictionaries. A document belongs to exactly one block, so each block can
   count a term's distinct documents, however many chunks contain it, and the per-block counts can be summed.

A block contains one language and as few sources as needed to fill it. This costs one shuffle of the texts, but makes
the dictionaries several times smaller. After that, even the most frequent chunk or term is shuffled once per block
rather than once per occurrence.
"""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rotunda.expressions import with_columns, literal, named
from rotunda.llm.batches import (
    to_binary_array,
    to_list_array,
    chunks,
    from_binary_array,
    lookup_word_indices,
    sizes_to_offsets,
    release_memory,
    split_words,
)
from rotunda.llm.corpus import sanitize_text
from rotunda.operators.joins import lookup
from rotunda.session import stage, staging

GROUP = ("lang", "source")

# A term is a run of ASCII letters and non-ASCII characters. Only the ASCII letters are lowercased.
TERM_PATTERN = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"

BLOCK_BYTES = 64 * 2**20

_TERMS_EXPR = f"regexp_extract_all(translate(chunk, '{ascii_uppercase}', '{ascii_lowercase}'), {literal(TERM_PATTERN)}, 0)"
_BLOCK_KEYS = ("lang", "block")
_SOURCE_TERM_KEYS = ["source", "term"]
_BLOCKS_SCHEMA = "source string, counts binary, first_place int, chunks array<string>, lang string, block bigint"
_COUNTS_SCHEMA = (
    "lang string, source string, term string, documents bigint, occurrences bigint"
)
_SUM_EXPRS = {"documents": "sum(documents)", "occurrences": "sum(occurrences)"}
# Chunk indices are delta-encoded, which compresses well.
_COUNT_DTYPE = np.dtype([("step", np.int32), ("count", np.int32)])
_CHUNKS_PER_ROW = 1024
_BYTES_PER_BATCH = 4 * 2**20


def _partition_into_blocks(
    docs: DataFrame, block_bytes: int, materialize: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Assign each language's documents to blocks in source order. A small corpus gets about one block per core."""
    texts = docs.select(
        "doc_id", *named(**{name: sanitize_text(name) for name in (*GROUP, "text")})
    ).filter("text != ''")
    sizes = texts.groupBy(*GROUP).agg(*named(size="sum(octet_length(text) + 16)"))
    start_offset = "sum(size) OVER (PARTITION BY lang ORDER BY source) - size"
    source_ranges = materialize(
        with_columns(
            sizes, start=start_offset, whole="sum(size) OVER (PARTITION BY lang)"
        )
    )
    total_bytes = source_ranges.selectExpr("sum(size)").first()[0] or 0
    target_bytes = min(
        block_bytes,
        total_bytes // docs.sparkSession.sparkContext.defaultParallelism + 1,
    )
    block_id = f"(start + pmod(xxhash64(doc_id, text), size)) DIV ceil(whole / ceil(whole / {target_bytes}))"
    return lookup(texts, source_ranges, GROUP, "inner").select(
        *GROUP, "text", *named(block=block_id)
    )


def _count_chunks(documents: pa.Table) -> pa.Table:
    """Return one row of chunk ``counts`` per document in a block, plus rows listing the block's distinct ``chunks``."""
    texts = documents["text"]
    dictionary = pa.array([], pa.string())
    counts = []
    for batch_slice in chunks(texts, _BYTES_PER_BATCH):
        words = split_words(texts[batch_slice].combine_chunks())
        chunk_indices, new_chunks = lookup_word_indices(words.vocabulary, dictionary)
        dictionary = pa.concat_arrays([dictionary, new_chunks])
        pairs, frequencies = np.unique(
            words.owners() << 32 | chunk_indices[words.codes], return_counts=True
        )
        records = np.empty(len(pairs), _COUNT_DTYPE)
        is_doc_start = np.diff(pairs >> 32, prepend=-1) > 0
        records["step"], records["count"] = (
            np.where(is_doc_start, pairs % 2**32, np.diff(pairs, prepend=0)),
            frequencies,
        )
        counts.append(
            to_binary_array(
                np.searchsorted(pairs >> 32, np.arange(len(words.bounds))), records
            )
        )
    row_offsets = np.arange(0, len(dictionary), _CHUNKS_PER_ROW, dtype=np.int32)
    table = pa.concat_tables(
        [
            pa.table(
                {"source": documents["source"], "counts": pa.chunked_array(counts)}
            ),
            pa.table(
                {
                    "first_place": row_offsets,
                    "chunks": to_list_array(
                        np.append(row_offsets, len(dictionary)), dictionary
                    ),
                }
            ),
        ],
        promote_options="default",
    )
    for name in _BLOCK_KEYS:
        table = table.append_column(name, pa.repeat(documents[name][0], len(table)))
    release_memory()
    return table


def _aggregate_term_counts(
    counts: pa.BinaryArray, sources: pa.Array, terms_by_chunk: pa.ListArray
) -> pa.Table:
    offsets, records = from_binary_array(counts, _COUNT_DTYPE)
    doc_indices = np.repeat(np.arange(len(counts), dtype=np.int32), np.diff(offsets))
    prefix_sums = sizes_to_offsets(records["step"])
    terms = terms_by_chunk.take(
        prefix_sums[1:] - prefix_sums[offsets[:-1]][doc_indices]
    )
    record_indices = terms.value_parent_indices().to_numpy()
    postings = pa.table(
        {
            "source": sources.take(doc_indices[record_indices]),
            "term": terms.flatten(),
            "owner": doc_indices[record_indices],
            "count": records["count"][record_indices],
        }
    )
    return postings.group_by(_SOURCE_TERM_KEYS, use_threads=False).aggregate(
        [("owner", "count_distinct"), ("count", "sum")]
    )


def _count_block(documents: pa.Table, terms: pa.Table) -> pa.Table:
    """Compute a block's counts per source and term. ``terms`` has a row per ``term`` of the chunk at each ``place``."""
    documents = documents.sort_by("source")
    terms = terms.sort_by("place")
    sources = documents["source"].combine_chunks().dictionary_encode()
    term_values = terms["term"].combine_chunks()
    encoded_terms = term_values.drop_null().dictionary_encode()
    counts = documents["counts"].combine_chunks()
    sizes = np.bincount(
        terms["place"].to_numpy(), term_values.is_valid().to_numpy(zero_copy_only=False)
    )
    terms_by_chunk = to_list_array(sizes_to_offsets(sizes), encoded_terms.indices)
    partial_counts = (
        _aggregate_term_counts(
            counts[batch_slice], sources.indices[batch_slice], terms_by_chunk
        )
        for batch_slice in chunks(counts, _BYTES_PER_BATCH)
    )
    totals = (
        pa.concat_tables(partial_counts)
        .group_by(_SOURCE_TERM_KEYS, use_threads=False)
        .aggregate([("owner_count_distinct", "sum"), ("count_sum", "sum")])
    )
    release_memory()
    return pa.table(
        {
            "lang": pa.repeat(documents["lang"][0], len(totals)),
            "source": sources.dictionary.take(totals["source"]),
            "term": encoded_terms.dictionary.take(totals["term"]),
            "documents": totals["owner_count_distinct_sum"],
            "occurrences": totals["count_sum_sum"],
        }
    )


def _count_by_block(
    docs: DataFrame, block_bytes: int, materialize: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    blocks = materialize(
        _partition_into_blocks(docs, block_bytes, materialize)
        .groupBy(*_BLOCK_KEYS)
        .applyInArrow(_count_chunks, _BLOCKS_SCHEMA)
    )
    block_chunks = blocks.selectExpr(
        *_BLOCK_KEYS, "first_place", "posexplode(chunks) AS (place, chunk)"
    )
    terms = (
        block_chunks.select("chunk")
        .distinct()
        .selectExpr("chunk", f"explode_outer({_TERMS_EXPR}) AS term")
    )
    block_terms = materialize(
        with_columns(block_chunks, place="first_place + place")
        .join(terms, "chunk")
        .select(*_BLOCK_KEYS, "place", "term")
    )
    documents = blocks.filter("length(counts) > 0").select(
        *_BLOCK_KEYS, "source", "counts"
    )
    return (
        documents.groupBy(*_BLOCK_KEYS)
        .cogroup(block_terms.groupBy(*_BLOCK_KEYS))
        .applyInArrow(_count_block, _COUNTS_SCHEMA)
    )


def count_terms(
    docs: DataFrame, min_documents: int = 1, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Count the distinct ``documents`` and the ``occurrences`` of each ``term`` per ``lang`` and ``source``.

    The result is materialized. A term is included if it appears in at least ``min_documents`` documents of its
    language. Texts are never truncated, and ``block_bytes`` does not affect the result. A null text, language or
    source is treated as empty. Every row counts as a document, including duplicates. Other columns are ignored,
    and empty input produces empty output.
    """
    with staging(docs.sparkSession) as materialize:
        with staging(docs.sparkSession) as materialize_temp:
            counts = materialize(_count_by_block(docs, block_bytes, materialize_temp))
        doc_frequencies = counts.groupBy("lang", "term").agg(
            *named(documents="sum(documents)")
        )
        frequent_terms = materialize(
            doc_frequencies.filter(f"documents >= {min_documents}").drop("documents")
        )
        return stage(
            lookup(counts, frequent_terms, ["lang", "term"], "semi")
            .groupBy(*GROUP, "term")
            .agg(*named(**_SUM_EXPRS))
        )
