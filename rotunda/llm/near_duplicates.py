"""Near-duplicate document clustering using ProbMinHash, LSH banding and exact verification.

Identical texts map to a single node. Texts that share a band key land in the same bucket, and buckets
with the same minimum node (the leader) form a group, so a cluster of copies is processed a few times rather
than once per band. Groups are verified in bounded-size tiles, which emit spanning edges instead of all pairs:

1. Split each group into chunks and build a tile from each chunk plus the group's leader. This fully
   resolves small groups and connects most of a large cluster in linear time.
2. Regroup the texts of unresolved large groups by their rarest shared shingles, using an exact upper bound
   on the remaining overlap between two texts (prefix filtering; Xiao et al., 2008). Pages that share
   only a template are pruned here without being compared.
3. Compare the new groups with their leaders as in step 1, then filter again. Any node still outside its group's
   largest component is compared with every chunk, so no match between two texts in the same bucket is missed.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rotunda.expressions import with_columns, named
from rotunda.llm.batches import to_list_array, chunks, sizes_to_offsets, make_text_udf
from rotunda.llm.corpus import (
    DOCUMENT_KEY,
    TEXT,
    pack_passthrough_columns,
    read_corpus,
    split_by_bloom_filter,
    unique_column_name,
)
from rotunda.llm.probminhash import compute_band_keys, shingle_texts, spanning_edges
from rotunda.operators.dedup import top_per_group
from rotunda.operators.graph import connected_components
from rotunda.operators.joins import lookup
from rotunda.operators.shaping import union_by_name
from rotunda.session import stage, staging

_NODE_ID = f"unhex(md5({TEXT}))"
_EDGES_PER_BATCH = 4096
# Relax the threshold by this much when checking bounds, so rounding errors never prune a valid pair.
_TOLERANCE = 1e-6

Materializer = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and tuning parameters for near-duplicate detection."""

    threshold: float = 0.8
    shingle_words: int = 5
    # A pair at the threshold shares no band with probability (1 - 0.8 ** 6) ** 32, or 6 in 100,000.
    bands: int = 32
    band_rows: int = 6
    # Chunk size. A tile holds at most two chunks; does not affect results.
    chunk_texts: int = 256
    chunk_bytes: int = 2 * 2**20
    # Maximum number of shingle hashes collected and sent to every task; does not affect results.
    common_shingles: int = 2**16


def _compute_lsh_keys(texts: pa.Array, likeness: SimilarityConfig) -> pa.Array:
    keys = compute_band_keys(
        shingle_texts(texts, likeness.shingle_words), likeness.bands, likeness.band_rows
    )
    return to_list_array(np.arange(len(texts) + 1) * likeness.bands, keys.ravel())


def _verify_tiles(
    batches: Iterator[pa.RecordBatch], likeness: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    members = (
        member
        for batch in batches
        for chunk in chunks(batch["text"])
        for member in zip(
            batch["tile"][chunk].to_pylist(),
            batch["component"][chunk].to_pylist(),
            shingle_texts(batch["text"][chunk], likeness.shingle_words),
        )
    )
    tiles = (zip(*tile) for _, tile in groupby(members, key=lambda member: member[0]))
    edges = (
        edge
        for _, components, bags in tiles
        for edge in spanning_edges(bags, components, likeness.threshold)
    )
    for edge_batch in batched(edges, _EDGES_PER_BATCH):
        yield pa.record_batch(
            [pa.array(endpoints, pa.binary()) for endpoints in zip(*edge_batch)],
            ["src", "dst"],
        )


def _links(tiles: DataFrame, texts: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return verified edges between the components of nodes in the same ``tile``."""
    tile_texts = lookup(tiles, texts, ["node"], "inner").select(
        "tile", "component", "text"
    )
    verify = partial(_verify_tiles, likeness=likeness)
    return (
        tile_texts.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(verify, "src binary, dst binary")
    )


def _group_members(
    sketches: DataFrame, multiple_texts_per_key: bool, keep: Materializer
) -> DataFrame:
    """Return each ``node`` that shares an LSH bucket, with one row per distinct bucket ``leader``.

    Versions of the same document share most buckets and are linked anyway, so each bucket counts once per document.
    """
    nodes = keep(
        sketches.groupBy("node").agg(
            *named(key="min(key)", load="first(load)", bands="first(bands)")
        )
    )
    band_sets = nodes
    if multiple_texts_per_key:
        band_sets = nodes.groupBy("key").agg(
            *named(bands="array_distinct(flatten(collect_list(bands)))")
        )
    colliding_keys = (
        band_sets.selectExpr("explode(bands) AS key")
        .groupBy("key")
        .count()
        .filter("count > 1")
    )
    candidates = keep(
        split_by_bloom_filter(
            nodes.selectExpr("node", "load", "explode(bands) AS bucket"),
            "bucket",
            colliding_keys,
        )[0]
    )
    buckets = (
        candidates.groupBy("bucket")
        .agg(*named(leader="min(node)", size="count(*)"))
        .filter("size > 1")
    )
    return (
        lookup(candidates, buckets, ["bucket"], "inner")
        .select("leader", "node", "load")
        .distinct()
    )


def _chunk_tiles(members: DataFrame) -> DataFrame:
    chunk_ids_expr = "IF(node = leader, sequence(0, chunks - 1), array(pmod(xxhash64(leader, node), chunks)))"
    chunked = members.selectExpr(
        "leader", "node", "component", f"explode({chunk_ids_expr}) AS chunk"
    )
    return chunked.selectExpr("xxhash64(leader, chunk) AS tile", "node", "component")


def _count_chunks(members: DataFrame) -> DataFrame:
    return members.groupBy("leader").agg(*named(chunks="bigint(ceil(sum(load)))"))


def _count_shingles(
    batches: Iterator[pa.RecordBatch], likeness: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    for texts in (
        batch["text"][chunk] for batch in batches for chunk in chunks(batch["text"])
    ):
        shingles = np.concatenate(
            [bag.shingles for bag in shingle_texts(texts, likeness.shingle_words)]
        )
        yield pa.record_batch(
            [*np.unique(shingles.view(np.int64), return_counts=True)],
            ["shingle", "count"],
        )


def _list_shingles(
    batches: Iterator[pa.RecordBatch], likeness: SimilarityConfig, common: pa.Array
) -> Iterator[pa.RecordBatch]:
    """Yield each text's shingles, omitting ``common`` ones (sorted by descending frequency) outside its prefix.

    ``behind`` is the text's cumulative weight over the common shingles at least as frequent as the current one.
    """
    for rows in (batch[chunk] for batch in batches for chunk in chunks(batch["text"])):
        bags = shingle_texts(rows["text"], likeness.shingle_words)
        offsets = sizes_to_offsets([len(bag.counts) for bag in bags])
        bag_indices = np.repeat(np.arange(len(bags)), np.diff(offsets))
        shingles, weights = (
            np.concatenate(arrays).view(np.int64) for arrays in zip(*bags)
        )
        ranks = pc.index_in(shingles, common).fill_null(len(common)).to_numpy()
        order = np.lexsort((ranks, bag_indices))
        shingles = shingles[order]
        weights = weights[order]
        is_common = ranks[order] < len(common)
        cumulative_weights = sizes_to_offsets(weights * is_common)
        totals = np.diff(sizes_to_offsets(weights)[offsets])[bag_indices]
        suffix_weights = (
            cumulative_weights[1:] - cumulative_weights[offsets[bag_indices]]
        )
        yield pa.record_batch(
            {
                "node": rows["node"].take(bag_indices),
                "shingle": shingles,
                "is_common": is_common,
                "weight": weights,
                "behind": suffix_weights,
                "total": totals,
            }
        ).filter(
            ~is_common | (suffix_weights >= (likeness.threshold - _TOLERANCE) * totals)
        )


def _build_prefix_index(
    texts: DataFrame, likeness: SimilarityConfig, keep: Materializer
) -> DataFrame:
    """Index each ``node`` by every ``shingle`` that could be the rarest one it shares with a near duplicate.

    ``rest`` is the fraction of the node's weight in this and all more frequent shingles, an upper bound on the overlap.
    The most frequent shingles make up the bulk of these texts, so their ranking is sent to every task to avoid
    shuffling them. The remaining shingles are ranked through a join.
    """
    counts = texts.mapInArrow(
        partial(_count_shingles, likeness=likeness), "shingle bigint, count bigint"
    )
    shared_shingles = keep(
        counts.groupBy("shingle").agg(*named(count="sum(count)")).filter("count > 1")
    )
    top_shingles = (
        shared_shingles.orderBy("count", "shingle", ascending=False)
        .limit(likeness.common_shingles)
        .toArrow()
    )
    postings = keep(
        texts.mapInArrow(
            partial(
                _list_shingles,
                likeness=likeness,
                common=top_shingles["shingle"].combine_chunks(),
            ),
            "node binary, shingle bigint, is_common boolean, weight bigint, behind bigint, total bigint",
        )
    )
    rare_postings = with_columns(
        lookup(postings.filter("NOT is_common"), shared_shingles, ["shingle"], "inner"),
        behind="behind + sum(weight) OVER (PARTITION BY node ORDER BY count DESC, shingle DESC)",
    )
    suffix_fractions = union_by_name(
        [postings.filter("is_common"), rare_postings]
    ).selectExpr("node", "shingle", "behind / total AS rest")
    return suffix_fractions.filter(f"rest >= {likeness.threshold - _TOLERANCE}D")


def _regroup_by_prefix(prefixes: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Group nodes that could match a node in another ``component`` under the ``leader`` of each qualifying shingle.

    Texts sharing fractions a and b of their weights have similarity at most 1 / (1 / a + 1 / b - 1), so each node is
    checked only against the highest ``rest`` in another component. The leader is the node with the highest overall.
    """
    component_maxima = prefixes.groupBy("shingle", "component").agg(
        *named(best="max(struct(rest, node, component))")
    )
    top_two = (
        top_per_group(component_maxima, ["shingle"], ["best DESC"], 2, "place")
        .groupBy("shingle")
        .agg(*named(first="max(best)", second="min(best)"))
    )
    cross_component = lookup(
        prefixes, top_two.filter("first != second"), ["shingle"], "inner"
    )
    other_rest_expr = "IF(component = first.component, second.rest, first.rest)"
    candidates = cross_component.filter(
        f"1 / (1 / rest + 1 / {other_rest_expr} - 1) >= {likeness.threshold - _TOLERANCE}D"
    )
    return candidates.select(
        "node",
        "load",
        "component",
        *named(leader="first.node", is_rival="component != first.component"),
    ).distinct()


def _leader_tiles(members: DataFrame) -> DataFrame:
    """Build tiles that compare each leader with the group members outside its ``component``."""
    candidates = members.filter("is_rival OR node = leader")
    return _chunk_tiles(lookup(candidates, _count_chunks(candidates), ["leader"]))


def _fallback_tiles(members: DataFrame) -> DataFrame:
    """Build tiles that compare each member outside its group's largest ``component`` with all other members."""
    component_loads = members.groupBy("leader", "component").agg(
        *named(load="sum(load)")
    )
    groups = component_loads.groupBy("leader").agg(
        *named(
            largest="max(struct(load, component)).component",
            inner="ceil(max(load))",
            outer="ceil(sum(load) - max(load))",
        )
    )
    hash_expr = "xxhash64(leader, node)"
    chunked = with_columns(
        lookup(members, groups.filter("outer > 0"), ["leader"], "inner"),
        chunk=f"bigint(IF(component = largest, outer + pmod({hash_expr}, inner), pmod({hash_expr}, outer)))",
        partners="bigint(IF(component = largest, outer, outer + inner))",
    )
    paired = chunked.selectExpr("*", "explode(sequence(0, partners - 1)) AS partner")
    tile_expr = "xxhash64(leader, least(chunk, partner), greatest(chunk, partner))"
    return paired.selectExpr(f"{tile_expr} AS tile", "node", "component")


def _with_components(nodes: DataFrame, components: DataFrame) -> DataFrame:
    return with_columns(
        lookup(nodes, components, ["node"]), component="coalesce(component, node)"
    )


def _apply_merges(rows: DataFrame, merges: DataFrame) -> DataFrame:
    joined = lookup(
        rows,
        merges.selectExpr("node AS component", "component AS merged"),
        ["component"],
    )
    return with_columns(joined, component="coalesce(merged, component)").drop("merged")


def _find_cross_chunk_merges(
    large_group_members: DataFrame,
    texts: DataFrame,
    likeness: SimilarityConfig,
    keep: Materializer,
) -> Iterator[DataFrame]:
    """Yield mappings that, applied in order, merge components split across the chunks of large groups."""
    split_groups = (
        large_group_members.groupBy("leader")
        .agg(*named(is_divided="min(component) != max(component)"))
        .filter("is_divided")
    )
    unresolved = keep(
        lookup(large_group_members, split_groups, ["leader"], "semi")
        .drop("leader")
        .distinct()
    )
    if unresolved.isEmpty():
        return
    prefixes = _build_prefix_index(
        lookup(texts, unresolved, ["node"], "semi"), likeness, keep
    )
    prefixes = lookup(prefixes, unresolved, ["node"], "inner")
    for build_tiles in (_leader_tiles, _fallback_tiles):
        prefixes = keep(prefixes)
        if (members := keep(_regroup_by_prefix(prefixes, likeness))).isEmpty():
            return
        if not (edges := keep(_links(build_tiles(members), texts, likeness))).isEmpty():
            yield (merges := keep(connected_components(edges)))
            prefixes = _apply_merges(prefixes, merges)


def _assign_components(
    docs: DataFrame, likeness: SimilarityConfig, other_texts: DataFrame | None = None
) -> DataFrame:
    """Materialize each row's ``doc_id`` and ``key`` with the connected ``component`` of its text."""
    versions = docs.select(
        "doc_id", *named(key=DOCUMENT_KEY), "text", *named(is_own="true")
    )
    if other_texts is not None:
        versions = versions.union(
            other_texts.selectExpr("doc_id", "key", "text", "false")
        )
    lsh_keys_udf = make_text_udf(
        partial(_compute_lsh_keys, likeness=likeness), "array<bigint>"
    )
    # Fraction of a chunk that a text fills. Decimal sums are order-independent, keeping task retries deterministic.
    load_expr = f"least(1, greatest(1 / {likeness.chunk_texts}, octet_length(text) / {likeness.chunk_bytes}))"
    with staging(docs.sparkSession) as keep:
        sketches = keep(
            versions.select(
                "doc_id",
                "key",
                "is_own",
                *named(node=_NODE_ID, load=f"CAST({load_expr} AS decimal(7, 6))"),
                lsh_keys_udf(F.expr(TEXT)).alias("bands"),
            )
        )
        members = keep(_group_members(sketches, other_texts is not None, keep))
        candidates, _ = split_by_bloom_filter(
            versions.select(named(node=_NODE_ID, text=TEXT)),
            "node",
            members.selectExpr("node AS key"),
        )
        texts = keep(candidates.dropDuplicates(["node"]))
        large_groups = keep(_count_chunks(members).filter("chunks > 1"))
        chunked = with_columns(
            lookup(members, large_groups, ["leader"]),
            chunks="coalesce(chunks, 1)",
            component="node",
        )
        edges = _links(_chunk_tiles(chunked), texts, likeness)
        if other_texts is not None:
            own_nodes, other_nodes = (
                sketches.filter(predicate).select("key", "node")
                for predicate in ("is_own", "NOT is_own")
            )
            edges = edges.union(
                own_nodes.toDF("key", "src")
                .join(other_nodes.toDF("key", "dst"), "key")
                .drop("key")
            )
        components = keep(connected_components(keep(edges)))
        assignments = _with_components(
            sketches.filter("is_own").select("doc_id", "key", "node"), components
        )
        if not large_groups.isEmpty():
            large_group_members = keep(
                _with_components(
                    lookup(members, large_groups, ["leader"], "semi"), components
                )
            )
            assignments = reduce(
                _apply_merges,
                _find_cross_chunk_merges(large_group_members, texts, likeness, keep),
                assignments,
            )
        return stage(assignments.drop("node"))


def find_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``cluster_id``, ``cluster_size`` and ``is_duplicate`` for each row of ``docs``.

    A cluster is a connected component of texts with similarity at least ``likeness.threshold``. Its ID is
    its minimum ``doc_id``, and all its other documents are duplicates. Case and whitespace are ignored. Texts
    shorter than a shingle match only if their words are identical, so null and blank texts form one cluster.
    Long texts are not truncated. Rows with the same ID and text get the same result, other columns are
    ignored, and empty input produces empty output.
    """
    assignments = _assign_components(docs, likeness)
    clusters = assignments.groupBy("component").agg(
        *named(first="min(key)", cluster_id="min(doc_id)", size="count(*)")
    )
    return lookup(assignments, clusters, ["component"], "inner").selectExpr(
        "doc_id", "cluster_id", "size AS cluster_size", "key != first AS is_duplicate"
    )


def drop_near_duplicates(
    docs: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    other_texts: DataFrame | None = None,
) -> DataFrame:
    """Keep exactly one unmodified row per :func:`find_near_duplicates` cluster, choosing the minimum ``doc_id``.

    The other columns break ties between rows with the same ID and text. ``other_texts`` can supply an alternate
    ``text`` per ``doc_id`` and ``key``, such as a pre-edit version. A match on either text then links the documents.
    """
    assignments = _assign_components(docs, likeness, other_texts)
    clusters = stage(
        assignments.groupBy("component").agg(*named(first="min(key)", size="count(*)"))
    )
    candidates, singletons = split_by_bloom_filter(
        docs,
        DOCUMENT_KEY,
        lookup(assignments, clusters.filter("size > 1"), ["component"], "semi"),
    )
    key_col = unique_column_name(docs, "key")
    rank_col = unique_column_name(docs, "rank")
    representatives = with_columns(candidates, **{key_col: DOCUMENT_KEY}).join(
        clusters.select("first").toDF(key_col), key_col, "semi"
    )
    rank_expr = f"row_number() OVER (PARTITION BY {key_col} ORDER BY string({pack_passthrough_columns(docs, 'text')}))"
    return singletons.union(
        with_columns(representatives, **{rank_col: rank_expr})
        .filter(f"{rank_col} = 1")
        .drop(key_col, rank_col)
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the near-duplicate cluster of every document in the corpus."""
    return find_near_duplicates(read_corpus(spark, data_dir))
