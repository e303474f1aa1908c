"""Tests that each pipeline stage correctly transforms the previous stage's output."""

from collections import Counter
from hashlib import sha256

import pytest

import corpus_pipeline
from rotunda.llm.corpus import TABLE_SCHEMAS, read_corpus
from rotunda.llm.near_duplicates import find_near_duplicates
from rotunda.session import stage
from tests.llm.support import (
    documents,
    load_reference_tokenizer,
    make_edge_case_rows,
    random_text,
    with_colliding_columns,
)
from tests.support import sort_rows, rows_of, read_sample_rows


def collect_stage_results(spark, docs_df, data_dir):
    results = {}
    for name, transform in corpus_pipeline.STAGES:
        assert docs_df.dtypes == documents(spark, []).dtypes
        docs_df = stage(
            transform(
                spark,
                with_colliding_columns(docs_df, "ids", "tokens", "removed_lines"),
                data_dir,
            )
        )
        results[name] = docs_df.collect()
    return results


@pytest.fixture(scope="module")
def results(spark, sample_dir):
    return collect_stage_results(spark, read_corpus(spark, sample_dir), sample_dir)


def test_drops_toxic_documents_and_keeps_clean_ones(results, sample_dir):
    retained_ids = {row.doc_id for row in results["toxicity"]}
    outcomes = Counter(
        (row["toxic"], row["doc_id"] in retained_ids)
        for row in read_sample_rows(sample_dir, "labels")
    )
    assert (
        outcomes[1, True] <= 0.25 * outcomes[1, False]
        and outcomes[0, False] <= 0.02 * outcomes[0, True]
    )


def test_deduplication_yields_distinct_texts_with_correct_lengths(results):
    assert (
        len(results["toxicity"])
        > len(results["line_dedup"])
        > len(results["near_dedup"])
    )
    assert all(row.n_chars == len(row.text) > 0 for row in results["line_dedup"])
    assert set(results["near_dedup"]) <= set(results["line_dedup"])
    assert len({row.text for row in results["near_dedup"]}) == len(
        results["near_dedup"]
    )


def get_deduplicated_ids(spark, data_dir):
    line_deduped_df = stage(
        corpus_pipeline.remove_shared_lines(
            spark, read_corpus(spark, data_dir), data_dir
        )
    )
    return [
        doc_id
        for (doc_id,) in rows_of(
            corpus_pipeline.drop_near_duplicates(spark, line_deduped_df, data_dir),
            "doc_id",
        )
    ]


def test_drops_near_duplicates_even_after_shared_lines_are_removed(spark, tmp_path):
    originals = [
        [random_text((doc_id, line), 50) for line in range(10)] for doc_id in range(60)
    ]
    near_duplicates = [
        [line.replace(" ", " changed", i < 6) for i, line in enumerate(lines)]
        for lines in originals[:40]
    ]
    partial_overlaps = [
        [*lines[:3], random_text(("own", i), 300)]
        for i, lines in enumerate(originals[40:])
    ]
    texts = [
        "\n".join(lines) for lines in (*originals, *partial_overlaps, *near_duplicates)
    ]
    documents(spark, enumerate(texts)).write.parquet(f"{tmp_path}/documents.parquet")
    assert get_deduplicated_ids(spark, str(tmp_path)) == list(range(80))
    unrelated_df = documents(
        spark, [(0, random_text("one", 30)), (80, random_text("other", 30))]
    )
    assert (
        corpus_pipeline.drop_near_duplicates(spark, unrelated_df, str(tmp_path)).count()
        == 2
    )


def test_keeps_at_most_one_sample_document_per_cluster(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    cluster_ids = dict(
        rows_of(
            find_near_duplicates(read_corpus(spark, data_dir)), "doc_id", "cluster_id"
        )
    )
    assert (
        max(
            Counter(
                map(cluster_ids.get, get_deduplicated_ids(spark, data_dir))
            ).values()
        )
        == 1
    )


def test_mixing_resamples_documents_and_preserves_word_count(results):
    before, after = (
        sum(len(row.text.split()) for row in results[name])
        for name in ("near_dedup", "source_mixing")
    )
    assert after == pytest.approx(before, rel=0.03)
    assert set(results["source_mixing"]) < set(results["near_dedup"])
    assert max(Counter(results["source_mixing"]).values()) in (2, 3)


def test_every_mixed_row_is_tokenized(results):
    tokenizer = load_reference_tokenizer()
    expected = []
    for row in results["source_mixing"]:
        ids = tokenizer.encode(row.text, add_special_tokens=False).ids
        digest = sha256(
            tokenizer.decode(ids, skip_special_tokens=False).encode()
        ).hexdigest()
        expected.append((row.doc_id, row.lang, row.source, len(ids), ids, digest))
    assert sort_rows(map(tuple, results["bpe"])) == sort_rows(expected)


def test_all_stages_handle_edge_case_rows(spark, tmp_path):
    spark.createDataFrame([(None, None, None)], TABLE_SCHEMAS["labels"]).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    results = collect_stage_results(
        spark, documents(spark, make_edge_case_rows()), str(tmp_path)
    )
    assert [
        len(results[name]) for name in ("toxicity", "line_dedup", "near_dedup")
    ] == [12, 12, 8]
    assert Counter(row.doc_id for row in results["bpe"]) == Counter(
        row.doc_id for row in results["source_mixing"]
    )


def test_pipeline_handles_empty_tables(spark, tmp_path):
    for name in ("documents", "labels"):
        spark.createDataFrame([], TABLE_SCHEMAS[name]).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
