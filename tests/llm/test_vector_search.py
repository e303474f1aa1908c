"""Tests that k-NN search matches brute force while scoring far fewer vectors on clustered data."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rotunda.llm.corpus import TABLE_SCHEMAS
from rotunda.llm.metric_tree import NO_SCORE, KnnSearch, VectorSpace, build_pages
from rotunda.llm.vector_search import (
    IndexConfig,
    build_index,
    quantize,
    search_index,
    top_inner_products,
)
from rotunda.llm.vector_search_sql import TOP_INNER_PRODUCTS
from tests.llm.support import run_corpus_sql, with_colliding_columns
from tests.support import rows_of


def brute_force_knn(queries, rows, k):
    results = []
    for query_id, query in queries:
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scored[:k], 1)
        ]
    return sorted(results)


def make_clustered_vectors(n_vectors, dimensions=16, n_clusters=20):
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(n_clusters, dimensions))
    centroids *= 1000 / np.linalg.norm(centroids, axis=1, keepdims=True)
    return (
        centroids[rng.integers(n_clusters, size=n_vectors)]
        + rng.normal(0, 15, (n_vectors, dimensions))
    ).astype(np.int64)


def build_test_index(vectors, page_size):
    space = VectorSpace(
        vectors.shape[1], max(np.linalg.norm(vectors.astype(float), axis=1).max(), 1)
    )
    return list(build_pages(np.arange(len(vectors)), vectors, space, page_size)), space


def run_search(pages, space, vectors, query_ids, k):
    search = KnnSearch(
        query_ids, vectors[query_ids], np.full(len(query_ids), NO_SCORE), space.reach, k
    )
    search.run(pages)
    results = [
        (query_ids[row], rank + 1, search.ids[row, rank], search.scores[row, rank])
        for row, rank in zip(*np.nonzero(search.scores != NO_SCORE))
    ]
    return results, search.computed


@settings(deadline=None, max_examples=150)
@given(
    st.lists(
        st.lists(st.integers(-3, 3), min_size=2, max_size=2), min_size=1, max_size=60
    ),
    st.sampled_from([1, 1000, 3 * 10**8 + 1]),
    st.integers(2, 8),
    st.integers(1, 5),
)
def test_search_matches_brute_force_with_ties_at_any_scale(points, scale, page_size, k):
    vectors = np.array(points) * scale + np.array(points)[::-1] % 2
    rows = list(enumerate(vectors.tolist()))
    assert run_search(
        *build_test_index(vectors, page_size), vectors, np.arange(len(rows)), k
    )[0] == brute_force_knn(rows, rows, k)


def test_pages_have_correct_covering_radii_and_parent_distances():
    vectors = np.vstack([make_clustered_vectors(900), np.full((300, 16), 7)])
    pages, space = build_test_index(vectors, 8)

    def walk_subtree(page_id, parent_pivot):
        page = pages[page_id]
        assert len(page.targets) <= 8
        if parent_pivot is not None:
            assert page.parent_distances == pytest.approx(
                np.linalg.norm(space.lift(page.vectors) - parent_pivot, axis=1)
            )
        for target, point, radius in zip(
            page.targets, space.lift(page.vectors), page.radii
        ):
            ids = [target] if page.is_leaf else list(walk_subtree(target, point))
            assert np.linalg.norm(
                space.lift(vectors[ids]) - point, axis=1
            ).max() == pytest.approx(radius)
            yield from ids

    assert sorted(walk_subtree(0, None)) == list(range(1200))


def test_radius_and_parent_distance_pruning_both_reduce_computations():
    vectors = make_clustered_vectors(4000, dimensions=4)
    query_ids = np.arange(0, 4000, 100)
    pages, space = build_test_index(vectors, 32)
    actual, n_computed = run_search(pages, space, vectors, query_ids, 10)
    rows = list(enumerate(vectors.tolist()))
    assert actual == brute_force_knn(rows[::100], rows, 10)
    assert n_computed < 0.15 * len(query_ids) * len(vectors)

    class TrackedPages(list):
        entries = 0

        def __getitem__(self, page_id):
            self.entries += len(super().__getitem__(page_id).targets)
            return super().__getitem__(page_id)

    tracked_pages = TrackedPages(pages)
    assert (
        sum(
            run_search(tracked_pages, space, vectors, query_id[None], 10)[1]
            for query_id in query_ids
        )
        < tracked_pages.entries
    )


def test_sharded_index_handles_skew_from_duplicate_vectors(spark):
    vectors = make_clustered_vectors(1500, dimensions=8)
    vectors[::3], vectors[1::7] = vectors[0], vectors[1::7] // 3
    rows = list(enumerate(vectors.tolist(), start=-700))
    vectors_df = spark.createDataFrame(rows, "vec_id bigint, vector array<bigint>")
    index = build_index(
        vectors_df, IndexConfig(page_size=8, max_cells=12, task_components=8 * 60)
    )
    leaves_df = index.pages.filter("is_leaf").selectExpr(
        "cell", "shard", "explode(targets) AS vec_id"
    )
    assert rows_of(leaves_df, "vec_id") == [(vec_id,) for vec_id, _ in rows]
    assert (
        max(
            row["count"] for row in leaves_df.groupBy("cell", "shard").count().collect()
        )
        < 100
    )
    assert rows_of(
        search_index(index, vectors_df.filter("vec_id % 5 = 0"), 7)
    ) == brute_force_knn(rows[::5], rows, 7)


def test_handles_edge_case_embeddings(spark):
    nan, inf = float("nan"), float("inf")
    embeddings_df = spark.createDataFrame(
        [
            (0, [0.5, -0.0001]),
            (1, None),
            (2, [1.0, None]),
            (3, [nan, 1.0]),
            (4, [-inf, 1.0]),
            (None, [1.0, 1.0]),
            (5, []),
            (6, [0.0, 0.0]),
            (7, [1.0]),
            (7, [1.0]),
            (8, [2.0, 0.0]),
            (8, [-1.0, 3.0]),
            (9, [0.25] * 5000),
        ],
        TABLE_SCHEMAS["embeddings"],
    )
    vectors_df = quantize(with_colliding_columns(embeddings_df, "vector", "x", "cell"))
    rows = [
        (0, [512, -1]),
        (5, []),
        (6, [0, 0]),
        (7, [1024]),
        (8, [-1024, 3072]),
        (9, [256] * 5000),
    ]
    index = build_index(
        with_colliding_columns(vectors_df.filter("vec_id != 9"), "cell", "shard")
    )
    assert rows_of(
        search_index(index, with_colliding_columns(vectors_df, "floor"))
    ) == brute_force_knn(rows, rows[:-1], 10)
    with pytest.raises(OverflowError):
        search_index(index, spark.sql(f"SELECT 1 AS vec_id, array({2**60}) AS vector"))


def test_empty_index_returns_no_rows(spark):
    vectors_df = spark.sql("SELECT 1 AS vec_id, array(1, 2) AS vector")
    index = build_index(vectors_df.limit(0))
    assert (
        search_index(index, vectors_df).collect()
        == search_index(index, vectors_df.limit(0)).collect()
        == []
    )


def test_sample_search_matches_reference_sql(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    actual = rows_of(top_inner_products(spark, data_dir))
    assert actual and actual == run_corpus_sql(data_dir, TOP_INNER_PRODUCTS)
