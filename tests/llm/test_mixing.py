"""Tests that source targets match capped water-filling and are met as closely as whole documents allow."""

import re
from collections import Counter, defaultdict

import pytest

from rotunda.llm import mixing
from tests.llm.support import (
    assert_colliding_columns_preserved,
    documents,
    make_edge_case_rows,
    random_text,
    with_colliding_columns,
)
from tests.support import get_physical_plan, rows_of, read_sample_rows


def water_fill(sizes, weights):
    targets, remaining = {}, sum(sizes.values())
    while uncapped := [source for source in sizes if source not in targets]:
        shares = {
            source: remaining * weights[source] / sum(map(weights.get, uncapped))
            for source in uncapped
        }
        capped = {
            source: 3 * sizes[source]
            for source in uncapped
            if shares[source] > 3 * sizes[source]
        }
        targets |= capped or shares
        remaining -= sum(capped.values())
    return targets


def assert_valid_mix(result, rows):
    doc_sizes = {
        row[0]: len(re.findall(r"[^\x20\x09-\x0d]+", row[1] or "")) for row in rows
    }
    rows_by_source = defaultdict(list)
    for row in result:
        rows_by_source[row.source].append(row)
    sources = sorted(rows_by_source, key=lambda source: (source is None, source))
    totals = {
        source: sum(doc_sizes[row.doc_id] for row in rows_by_source[source])
        for source in sources
    }
    targets = water_fill(
        totals, {source: i % 3 + 1 for i, source in enumerate(sources)}
    )
    assert {row.doc_id: row.size for row in result} == doc_sizes and len(result) == len(
        rows
    )
    for source, source_rows in rows_by_source.items():
        assert all(
            row.source_size == totals[source]
            and row.target == pytest.approx(targets[source])
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - targets[source])
            <= max(row.size for row in source_rows) / 2 + 1e-6
        )
        assert all(
            row.taken == row.repeats * row.size and row.repeats <= 3
            for row in source_rows
        )
        assert (
            max(row.repeats for row in source_rows)
            - min(row.repeats for row in source_rows)
            <= 1
        )
    return targets, totals


def test_redistributes_excess_until_no_source_exceeds_cap(spark, tmp_path):
    sizes = {"B": 400, "a": 2, "b": 45, "é": 80, "￿": 30, "🙂": 10, None: 60}
    sources = [source for source, count in sizes.items() for _ in range(count)]
    rows = [
        (doc_id, random_text(doc_id, 5 + doc_id % 11), "en", source)
        for doc_id, source in enumerate(sources)
    ]
    rows += [(-1, None, "en", "wordless"), (-2, " ", "en", "B")]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    targets, totals = assert_valid_mix(
        mixing.source_mix(spark, str(tmp_path)).collect(), rows
    )
    assert (
        3
        <= sum(targets[source] == 3 * totals[source] for source in targets)
        < len(targets)
    )


def test_sample_mix_uses_no_python_udfs_or_cross_joins(spark, sample_dir, monkeypatch):
    df_class, created_dfs = type(spark.range(0)), []
    original_init = df_class.__init__
    monkeypatch.setattr(
        df_class,
        "__init__",
        lambda df, *args: created_dfs.append(df) or original_init(df, *args),
    )
    mix_df = mixing.source_mix(spark, sample_dir)
    assert_valid_mix(
        mix_df.collect(),
        [
            (row["doc_id"], row["text"])
            for row in read_sample_rows(sample_dir, "documents")
        ],
    )
    assert len(created_dfs) > 10
    assert not any(
        re.search("Python|Arrow|Pandas|NestedLoop|Cartesian", get_physical_plan(df))
        for df in set(created_dfs)
    )


def test_mix_depends_on_seed_but_not_partitioning(spark):
    docs_df = documents(
        spark,
        [
            (doc_id, random_text(doc_id, 10), "en", "abc"[doc_id % 3])
            for doc_id in range(300)
        ],
    )
    weights_df = spark.createDataFrame(
        [("a", 5.0), ("a", 1.0), ("b", 1.0), ("z", 9.0)], "source string, weight double"
    )
    mixed = rows_of(mixing.mix_sources(docs_df, weights_df), "doc_id", "source")
    assert Counter(source for _, source in mixed) == {"a": 250, "b": 50}
    assert (
        rows_of(
            mixing.mix_sources(docs_df.repartition(7), weights_df), "doc_id", "source"
        )
        == mixed
    )
    assert (
        rows_of(mixing.mix_sources(docs_df, weights_df, seed=1), "doc_id", "source")
        != mixed
    )


def test_oversampling_edge_case_rows_respects_repeat_cap(spark):
    docs_df = with_colliding_columns(documents(spark, make_edge_case_rows()))
    mixed = mixing.mix_sources(
        docs_df, mixing.assign_cyclic_weights(docs_df), share=10
    ).collect()
    assert_colliding_columns_preserved(mixed)
    assert Counter(row[:4] for row in mixed) == Counter(make_edge_case_rows() * 3)


def test_empty_table_or_blank_texts_return_no_rows(spark):
    for rows in ([], [(1, None), (2, "")]):
        docs_df = documents(spark, rows)
        assert (
            mixing.mix_sources(docs_df, mixing.assign_cyclic_weights(docs_df)).collect()
            == []
        )
