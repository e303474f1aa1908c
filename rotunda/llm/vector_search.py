"""Exact top-k inner product search over an M-tree stored as a table with one row per page.

The top level of the tree is a bounded sample of routing vectors. Each vector is assigned to the cell of its nearest
routing vector, each cell is hash-partitioned into bounded-size shards, and a separate task builds each shard's pages.

Search runs in two phases. Each query first searches one shard of its nearest cell to get a lower bound on its top-k
scores. It then probes only the cells whose covering radius allows that score. Queries are sent to a shard in
bounded-size blocks and return at most k rows each. Unclustered vectors cannot be pruned, in which case the cost
is O(queries * vectors), as for any exact search.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rotunda.expressions import with_columns, named
from rotunda.llm.batches import to_list_array, sizes_to_offsets
from rotunda.llm.corpus import read_corpus
from rotunda.llm.metric_tree import NO_SCORE, Page, KnnSearch, VectorSpace, build_pages
from rotunda.operators.dedup import top_per_group
from rotunda.session import stage, staging

_PAGES_SCHEMA = (
    "cell int, shard int, page int, is_leaf boolean, targets array<bigint>, vectors binary, radii array<double>, "
    "parent_distances array<double>"
)
_PROBES_SCHEMA = (
    "query_id bigint, vector binary, floor bigint, nearest int, cells array<int>"
)
_RESULTS_SCHEMA = "query_id bigint, vec_id bigint, score bigint"
_ROWS_PER_BATCH = 512


@dataclass(frozen=True)
class IndexConfig:
    """Tree and task size settings. These do not affect search results."""

    page_size: int = 128
    # Maximum number of sampled routing vectors, the only vectors held by the driver and shared with every task.
    max_cells: int = 1024
    # Target number of vector components (rows * dimensions) per shard or query block.
    task_components: int = 2**22

    def __post_init__(self):
        if self.page_size < 2:
            raise ValueError("A page must hold at least two entries.")

    def pieces(self, row_counts: Iterable[int], space: VectorSpace) -> list[int]:
        """Return the number of task-sized partitions needed for each row count."""
        return [
            min(count, math.ceil(count * space.dimensions / self.task_components))
            for count in row_counts
        ]


@dataclass(frozen=True)
class VectorIndex:
    """The persisted ``pages`` of all shards, plus each cell's routing vector, covering radius and shard count."""

    pages: DataFrame
    routers: np.ndarray
    radii: np.ndarray
    shards: list[int]
    space: VectorSpace
    layout: IndexConfig


def quantize(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Quantize each ``embedding`` to a ``vector`` of floor(scale * x). Non-finite components become null."""
    component_expr = (
        f"IF(abs(double(x)) < double('inf'), floor({scale} * double(x)), NULL)"
    )
    return embeddings.selectExpr(
        "vec_id", f"transform(embedding, x -> {component_expr}) AS vector"
    )


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    valid = vectors.filter("vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
    typed = valid.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(vector AS array<bigint>) AS vector"
    )
    return typed.groupBy("vec_id").agg(*named(vector="min(vector)"))


def _compute_vector_stats(vectors: DataFrame) -> tuple[int, VectorSpace]:
    norm_expr = "sqrt(aggregate(vector, 0D, (total, x) -> total + double(x) * x))"
    count, dimensions, max_norm = vectors.selectExpr(
        "count(*)", "max(size(vector))", f"max({norm_expr})"
    ).first()
    return count, VectorSpace(dimensions or 1, max_norm or 1.0)


def _cell_lookup_expr(values: Iterable[int], cell_col: str = "cell") -> str:
    return f"array({', '.join(map(str, values))})[{cell_col}]"


def _slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(start, _ROWS_PER_BATCH)
        for batch in batches
        for start in range(0, len(batch), _ROWS_PER_BATCH)
    )


def _assign_shards(
    batches: Iterator[pa.RecordBatch], routers: np.ndarray, space: VectorSpace
) -> Iterator[pa.RecordBatch]:
    centres = space.lift(routers)
    for batch in _slice_batches(batches):
        points = space.lift(vectors := space.matrix(batch["vector"]))
        cells = (points @ centres.T).argmax(axis=1).astype(np.int32)
        yield pa.record_batch(
            {
                "vec_id": batch["vec_id"],
                "vector": space.pack(vectors),
                "cell": cells,
                "distance": np.linalg.norm(points - centres[cells], axis=1),
            }
        )


def _build_shard(rows: pa.Table, space: VectorSpace, page_size: int) -> pa.Table:
    pages = build_pages(
        rows["vec_id"].to_numpy(),
        space.unpack(rows["vector"].combine_chunks()),
        space,
        page_size,
    )
    shard_key = {"cell": rows["cell"][0], "shard": rows["shard"][0]}
    return pa.Table.from_pylist(
        [
            {
                **shard_key,
                "page": np.int32(page_id),
                **page._asdict(),
                "vectors": page.vectors.tobytes(),
            }
            for page_id, page in enumerate(pages)
        ]
    )


def build_index(vectors: DataFrame, config: IndexConfig = IndexConfig()) -> VectorIndex:
    """Build an index over ``vec_id`` and integer ``vector`` rows and persist its pages to the shared directory.

    Rows with a null id, vector or component are dropped. Duplicate ids keep the lexicographically smallest vector.
    Shorter vectors, including empty ones, are zero-padded. Other columns are ignored.
    """
    with staging(vectors.sparkSession) as stage_temp:
        cleaned = stage_temp(_clean_vectors(vectors))
        count, space = _compute_vector_stats(cleaned)
        target_cells = max(
            math.ceil(math.sqrt(count / config.page_size)),
            *config.pieces([count], space),
        )
        sample = (
            cleaned.orderBy(F.xxhash64("vec_id"))
            .limit(min(target_cells, config.max_cells))
            .collect()
        )
        routers = space.matrix(
            pa.array([row.vector for row in sample] or [[]], pa.list_(pa.int64()))
        )
        assigned = stage_temp(
            cleaned.mapInArrow(
                partial(_assign_shards, routers=routers, space=space),
                "vec_id bigint, vector binary, cell int, distance double",
            )
        )
        cell_sizes = [0] * len(routers)
        radii = np.zeros(len(routers))
        for cell, size, radius in (
            assigned.groupBy("cell")
            .agg(*named(size="count(*)", radius="max(distance)"))
            .collect()
        ):
            cell_sizes[cell], radii[cell] = size, radius
        shard_counts = config.pieces(cell_sizes, space)
        sharded = with_columns(
            assigned.drop("distance"),
            shard=f"int(pmod(xxhash64(cell, vec_id), {_cell_lookup_expr(shard_counts)}))",
        )
        pages = sharded.groupBy("cell", "shard").applyInArrow(
            lambda rows: _build_shard(rows, space, config.page_size), _PAGES_SCHEMA
        )
        return VectorIndex(stage(pages), routers, radii, shard_counts, space, config)


def _probe_cells(
    batches: Iterator[pa.RecordBatch],
    routers: np.ndarray,
    radii: np.ndarray,
    space: VectorSpace,
    asked: VectorSpace,
) -> Iterator[pa.RecordBatch]:
    """Yield each query with its ``nearest`` cell and the candidate ``cells`` that could score at least ``floor``."""
    for batch in _slice_batches(batches):
        queries = asked.matrix(batch["vector"])
        all_rows = slice(None)
        search = KnnSearch(
            batch["query_id"].to_numpy(),
            queries,
            batch["floor"].to_numpy(),
            space.reach,
            k=1,
        )
        distances = search.distances(all_rows, search.products(all_rows, routers))
        is_candidate = distances - radii <= search.limits(all_rows)
        yield pa.record_batch(
            {
                "query_id": batch["query_id"],
                "vector": asked.pack(queries),
                "floor": batch["floor"],
                "nearest": distances.argmin(axis=1).astype(np.int32),
                "cells": to_list_array(
                    sizes_to_offsets(is_candidate.sum(axis=1)),
                    np.nonzero(is_candidate)[1].astype(np.int32),
                ),
            }
        )


def _search_shard(
    page_table: pa.Table,
    probes: pa.Table,
    space: VectorSpace,
    asked: VectorSpace,
    k: int,
) -> pa.Table:
    pages = [
        Page(
            row["is_leaf"],
            np.array(row["targets"], np.int64),
            space.unpack(pa.array([row["vectors"]])),
            np.array(row["radii"]),
            np.array(row["parent_distances"]),
        )
        for row in page_table.sort_by("page").to_pylist()
    ]
    results = [np.zeros((3, 0), np.int64)]
    for batch in _slice_batches(probes.to_batches()):
        query_ids = batch["query_id"].to_numpy()
        search = KnnSearch(
            query_ids,
            asked.unpack(batch["vector"]),
            batch["floor"].to_numpy(),
            space.reach,
            k,
        )
        search.run(pages)
        hit_indices = np.nonzero(search.scores != NO_SCORE)
        results.append(
            np.stack(
                [
                    query_ids[hit_indices[0]],
                    search.ids[hit_indices],
                    search.scores[hit_indices],
                ]
            )
        )
    return pa.table(list(np.hstack(results)), ["query_id", "vec_id", "score"])


def _search_probed_shards(
    index: VectorIndex,
    probes: DataFrame,
    shard_filter: str,
    search_fn: Callable[[pa.Table, pa.Table], pa.Table],
) -> DataFrame:
    """Run each query in ``probes`` against the shards of its ``cell`` that match ``shard_filter``."""
    query_counts = dict(probes.groupBy("cell").count().collect())
    num_blocks = _cell_lookup_expr(
        index.layout.pieces(
            (query_counts.get(cell, 0) for cell in range(len(index.routers))),
            index.space,
        )
    )
    num_shards = _cell_lookup_expr(index.shards)
    exploded = with_columns(
        probes.filter(f"{num_shards} > 0"),
        shard=f"explode(sequence(0, {num_shards} - 1))",
    )
    shard_probes = with_columns(
        exploded,
        is_first=f"cell = nearest AND shard = pmod(xxhash64(query_id), {num_shards})",
    ).filter(shard_filter)
    shard_probes = shard_probes.select(
        "cell",
        "shard",
        "query_id",
        "vector",
        "floor",
        *named(block=f"int(pmod(xxhash64(cell, query_id), {num_blocks}))"),
    )
    replicated_pages = with_columns(
        index.pages.filter(f"{num_blocks} > 0"),
        block=f"explode(sequence(0, {num_blocks} - 1))",
    )
    keys = "cell", "shard", "block"
    return (
        replicated_pages.groupBy(*keys)
        .cogroup(shard_probes.groupBy(*keys))
        .applyInArrow(search_fn, _RESULTS_SCHEMA)
    )


def search_index(index: VectorIndex, queries: DataFrame, k: int = 10) -> DataFrame:
    """Return the exact top ``k`` indexed vectors by inner product for each (``vec_id``, ``vector``) query.

    The output has ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``. Ties go to the smaller id. A query
    never matches its own id, and matches all others if there are fewer than ``k``. Queries are cleaned as in
    :func:`build_index`. The result is empty if there are no queries or no indexed vectors. Raises
    ``OverflowError`` if the vector norms are large enough that a score might not fit in 64 bits.
    """
    space = index.space
    query_vectors = stage(_clean_vectors(queries))
    query_space = replace(
        _compute_vector_stats(query_vectors)[1], dimensions=space.dimensions
    )
    if query_space.reach * space.reach >= 2**62:
        raise OverflowError(
            "Inner products of these vectors may not fit in 64 bits; quantize them more coarsely."
        )

    def build_probes(bounded_queries: DataFrame) -> DataFrame:
        probe_fn = partial(
            _probe_cells,
            routers=index.routers,
            radii=index.radii,
            space=space,
            asked=query_space,
        )
        return bounded_queries.select("query_id", "vector", "floor").mapInArrow(
            probe_fn, _PROBES_SCHEMA
        )

    def search(page_table: pa.Table, probes: pa.Table) -> pa.Table:
        return _search_shard(page_table, probes, space, query_space, k)

    query_vectors = query_vectors.withColumnRenamed("vec_id", "query_id")
    initial_probes = stage(
        build_probes(with_columns(query_vectors, floor=f"{NO_SCORE}L")).drop("cells")
    )
    initial_hits = stage(
        _search_probed_shards(
            index, with_columns(initial_probes, cell="nearest"), "is_first", search
        )
    )
    lower_bounds = initial_hits.groupBy("query_id").agg(
        *named(floor=f"IF(count(*) = {k}, min(score), NULL)")
    )
    pruned_probes = stage(
        build_probes(
            with_columns(
                query_vectors.join(lower_bounds, "query_id", "left"),
                floor=f"coalesce(floor, {NO_SCORE}L)",
            )
        )
    )
    remaining_hits = _search_probed_shards(
        index,
        with_columns(pruned_probes, cell="explode(cells)").drop("cells"),
        "NOT is_first",
        search,
    )
    top_k = top_per_group(
        initial_hits.union(remaining_hits),
        ["query_id"],
        ["score DESC", "vec_id"],
        k,
        "rank",
    )
    return top_k.select("query_id", "rank", "vec_id", "score")


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 matches among all quantized embeddings for each embedding whose id is divisible by 100."""
    vectors = quantize(read_corpus(spark, data_dir, "embeddings"))
    return search_index(build_index(vectors), vectors.filter("vec_id % 100 = 0"))
