"""Test term counts and the source audit against a per-document reference implementation. All texts are synthetic."""

import re
from collections import Counter, defaultdict

from rotunda.llm.divergence import AuditConfig, audit_sources, source_divergence
from rotunda.llm.divergence_sql import SOURCE_DIVERGENCE
from rotunda.llm.term_counts import count_terms
from tests.llm.support import (
    run_corpus_sql,
    documents,
    make_edge_case_rows,
    random_text,
    with_colliding_columns,
)
from tests.support import sort_rows, rows_of


def extract_terms(text):
    return [
        term.decode()
        for term in re.findall(rb"[a-z\x80-\xff]+", (text or "").encode().lower())
    ]


def reference_audit(rows, config):
    term_counts = defaultdict(Counter)
    doc_freqs_by_lang = defaultdict(Counter)
    for _, text, lang, source in rows:
        term_counts[lang or "", source or ""].update(extract_terms(text))
        doc_freqs_by_lang[lang or ""].update(set(extract_terms(text)))
    for lang, doc_freqs in doc_freqs_by_lang.items():
        vocab = [
            term
            for term, doc_freq in doc_freqs.items()
            if doc_freq >= config.min_documents
        ]
        source_counts = {
            source: counts
            for (source_lang, source), counts in term_counts.items()
            if source_lang == lang
        }

        def normalize(counts):
            total = sum(counts[term] + config.pseudo_count for term in vocab)
            return {
                term: 1 + 10**9 * (counts[term] + config.pseudo_count) // total
                for term in vocab
            }

        q, source_probs = normalize(sum(source_counts.values(), Counter())), {
            source: normalize(counts) for source, counts in source_counts.items()
        }
        for source, p in source_probs.items():
            pairs = [
                (-sum(abs(p[t] - r[t]) for t in vocab), other)
                for other, r in source_probs.items()
                if other != source
            ]
            terms = [
                (q[term] - p[term], term)
                for term in vocab
                if source_counts[source][term] and p[term] > q[term]
            ]
            for part, ranked in (
                ("pair", sorted(pairs)),
                ("term", sorted(terms)[: config.top_terms]),
            ):
                yield from (
                    (lang, source, part, item, -value, rank)
                    for rank, (value, item) in enumerate(ranked, 1)
                )


def test_document_frequency_counts_each_document_once_across_chunks(spark):
    rows = [
        (1, "Tea, tea TEA-tea's\n(tea) 42 Ärger\xa0ärger", "en", "a"),
        (2, "... 1 2 3", "en", "a"),
        *make_edge_case_rows(),
        *(
            (
                n,
                random_text(n % 40, 30).replace("a ", "A, ").replace("e ", "e/"),
                "xy"[n % 2],
                "abc"[n % 3],
            )
            for n in range(90)
        ),
    ]
    doc_freqs, term_counts = Counter(), Counter()
    for _, text, lang, source in rows:
        term_keys = [(lang or "", source or "", term) for term in extract_terms(text)]
        doc_freqs.update(set(term_keys))
        term_counts.update(term_keys)
    actual = rows_of(count_terms(documents(spark, rows), block_bytes=500))
    assert actual == sort_rows(
        (*key, doc_freqs[key], count) for key, count in term_counts.items()
    )
    assert {("en", "a", "tea", 1, 5), ("en", "a", "Ärger\xa0ärger", 1, 1)} < set(actual)


def test_handles_edge_case_rows_and_many_sources_with_small_tiles(spark):
    rows = [
        *make_edge_case_rows(),
        (8, "7", "xx", "a"),
        (9, "once", "xx", "b"),
        (10, "1 2", "en", "wordless"),
        *[(11, "￿ 🙂 z é", "tie", "a")] * 3,
        *[(12, "other", "tie", "b")] * 3,
        *(
            (n, random_text(n, 40), "en", "hot" if n % 3 == 0 else f"s{n % 17}")
            for n in range(120)
        ),
    ]
    config = AuditConfig(min_documents=3, top_terms=4, tile_terms=50, tile_sources=6)
    docs_df = with_colliding_columns(
        documents(spark, rows), "term", "chunk", "total", "occurrences", "rank"
    )
    assert rows_of(audit_sources(docs_df, config)) == sort_rows(
        reference_audit(rows, config)
    )


def test_handles_empty_input_and_documents_without_terms(spark):
    assert audit_sources(documents(spark, [])).collect() == []
    assert rows_of(
        audit_sources(documents(spark, [(1, "12 ?", "en", "a"), (2, None, "en", None)]))
    ) == [
        ("en", "", "pair", "a", 0, 1),
        ("en", "a", "pair", "", 0, 1),
    ]


def test_sample_audit_matches_reference_sql(spark, sample_dir):
    audit_rows = rows_of(source_divergence(spark, sample_dir))
    assert audit_rows == run_corpus_sql(sample_dir, SOURCE_DIVERGENCE)
    assert {row[2] for row in audit_rows} == {"pair", "term"}
