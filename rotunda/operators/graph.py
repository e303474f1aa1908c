"""Graph algorithms implemented as iterative joins over a (``src``, ``dst``) edge table.

Edges are read on every step, so pass a materialized table. State is periodically checkpointed to
shared storage to truncate lineage, so losing an executor recomputes a few steps at most.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rotunda.expressions import with_columns, named
from rotunda.operators.joins import lookup, salted_lookup
from rotunda.operators.pruning import rows_per_partition
from rotunda.operators.shaping import union_by_name
from rotunda.session import run_concurrently, materialize, stage

STEPS_PER_CHECKPOINT = 5
# Any node beyond this limit has under 1% of the edges and is left to adaptive query execution.
MAX_HUBS = 200


def _step(
    values: DataFrame, edges: DataFrame, inflow: DataFrame, hubs: Sequence
) -> DataFrame:
    edge_values = salted_lookup(
        edges, values.selectExpr("node AS src", "value"), "src", hubs, "inner"
    )
    messages = union_by_name(
        [inflow, edge_values.selectExpr("dst AS node", "value * share AS value")]
    )
    return messages.groupBy("node").agg(*named(value="sum(value)"))


def propagate(edges: DataFrame, inflow: DataFrame, num_steps: int) -> DataFrame:
    """Return each ``node``'s ``value`` after ``num_steps`` iterations of inflow + sum(share * source value).

    Values start at zero, and ``inflow`` has at most one ``value`` per ``node``. Only relay nodes, which
    both receive and send values, matter before the last step. They are rare in a funding graph, so all
    steps but the last run on the small subgraph they induce.

    Joins are salted to spread each hub's edges across all tasks. A hub is a node whose degree exceeds
    the target rows per partition.
    """
    if num_steps == 1:
        return inflow
    node_roles = union_by_name(
        [
            edges.selectExpr(
                "inline(array(struct(src AS node, true AS sends), struct(dst AS node, false AS sends)))"
            ),
            inflow.selectExpr("node", "false AS sends"),
        ]
    )
    node_stats = node_roles.groupBy("node").agg(
        *named(is_relay="bool_or(sends) AND NOT bool_and(sends)", degree="count(*)")
    )
    is_hub = f"degree > {rows_per_partition(edges.sparkSession)}"
    relays_and_hubs = stage(node_stats.filter(f"is_relay OR {is_hub}"))
    hubs = [
        row.node
        for row in relays_and_hubs.filter(is_hub)
        .orderBy("degree", ascending=False)
        .limit(MAX_HUBS)
        .collect()
    ]
    relays = relays_and_hubs.filter("is_relay").select("node")
    relay_out_edges = salted_lookup(edges, relays.toDF("src"), "src", hubs, "semi")
    relay_subgraph, relay_inflow = run_concurrently(
        edges.sparkSession,
        [
            lambda: stage(
                salted_lookup(relay_out_edges, relays.toDF("dst"), "dst", hubs, "semi")
            ),
            lambda: materialize(lookup(inflow, relays, ["node"], "semi")),
        ],
    )
    values = relay_inflow
    for step in range(2, num_steps):
        values = _step(values, relay_subgraph, relay_inflow, hubs)
        if step % STEPS_PER_CHECKPOINT == 0:
            values = materialize(values)
    return _step(values, edges, inflow, hubs)


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float = 0.85
) -> DataFrame:
    """Add each ``node``'s PageRank ``score``. The ``share`` values of a source's edges must sum to 1.

    Each score is a base common to all nodes, from teleportation and dangling nodes, plus contributions
    from incoming edges. The base is the rank not sent along edges, so it is linear in the other values and
    is modelled as a virtual node with a null id. This avoids collecting to the driver between iterations.
    That node has an edge for nearly every other node, so in a large graph :func:`propagate` treats it as a hub.
    """
    source_nodes = edges.selectExpr("src").distinct()
    node_count = max(nodes.count(), 1)
    source_count = source_nodes.count()
    null_node = f"CAST(NULL AS {dict(edges.dtypes)['src']})"
    damped_edges = edges.selectExpr("src", "dst", f"share * {damping}D AS share")
    base_out_edges = damped_edges.groupBy("dst").agg(
        *named(src=null_node, share="sum(share)")
    )
    base_in_edges = with_columns(
        source_nodes, dst=null_node, share=f"{-damping / node_count}D"
    )
    base_self_loop = edges.sparkSession.range(0, 1, 1, 1).select(
        named(
            src=null_node,
            dst=null_node,
            share=f"{-damping * source_count / node_count}D",
        )
    )
    augmented_edges = materialize(
        union_by_name([damped_edges, base_out_edges, base_in_edges, base_self_loop])
    )
    inflow = augmented_edges.filter("src IS NULL AND dst IS NULL").selectExpr(
        "dst AS node", f"{1 / node_count}D AS value"
    )
    values = materialize(propagate(augmented_edges, inflow, iterations + 1))
    base_score = values.filter("node IS NULL").first()["value"]
    return with_columns(
        nodes.join(values, "node", "left"), score=f"{base_score}D + coalesce(value, 0)"
    ).drop("value")


def shortest_paths(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Return every ``node`` reachable from each ``origin``, with the minimum ``hops`` and its predecessor ``via``.

    Ties are broken by the smallest predecessor. The breadth-first search has no depth limit and runs
    until the frontier is empty. Paths from an origin to itself are excluded.
    """
    visited = frontier = materialize(
        origins.selectExpr("origin", "origin AS node", "0 AS hops", "origin AS via")
    )
    hops = 0
    while not frontier.isEmpty():
        hops += 1
        frontier_edges = lookup(
            edges,
            frontier.selectExpr("origin", "node AS src", "hops"),
            ["src"],
            "inner",
        )
        candidate_paths = frontier_edges.selectExpr(
            "origin", "dst AS node", "hops + 1 AS hops", "src AS via"
        )
        best_paths = (
            union_by_name([visited, candidate_paths])
            .groupBy("origin", "node")
            .agg(*named(best="min(struct(hops, via))"))
        )
        visited = materialize(best_paths.selectExpr("origin", "node", "best.*"))
        frontier = visited.filter(f"hops = {hops}")
    return visited.filter("hops > 0")


def _select_representatives(edges: DataFrame, step: int) -> DataFrame:
    """Set each ``node``'s ``component`` to whichever of itself and its neighbours sorts first.

    The first step orders nodes by id, which immediately contracts a star centred on its smallest node.
    Each later step orders them by a hash seeded with the step number.
    """

    def build_sort_key(node: str) -> str:
        return f"xxhash64({step}, {node})" if step else node

    min_endpoint = f"IF({build_sort_key('src')} <= {build_sort_key('dst')}, src, dst)"
    candidates = edges.selectExpr(
        f"{min_endpoint} AS leader", "explode(array(src, dst)) AS node"
    )
    return candidates.groupBy("node").agg(
        *named(component=f"min_by(leader, {build_sort_key('leader')})")
    )


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    """Replace each endpoint with its representative and drop self-loops."""
    for endpoint in ("src", "dst"):
        edges = lookup(
            edges, representatives.toDF(endpoint, f"{endpoint}_leader"), [endpoint]
        )
    return edges.filter("src_leader != dst_leader").selectExpr(
        "least(src_leader, dst_leader) AS src",
        "greatest(src_leader, dst_leader) AS dst",
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in ``edges`` with its ``component``, identified by one of the component's nodes.

    Uses randomized contraction (Bögeholz et al., ICDE 2020): every node merges into the neighbour
    that sorts first. A random order shrinks any graph by a constant factor, so even a long chain takes
    only O(log n) steps. Deduplicating edges costs a shuffle, so it is done only after a step that did
    not halve the edge count.
    """
    contractions, edge_count = [], edges.count()
    while not contractions or edge_count:
        contractions.append(
            stage(_select_representatives(edges, step=len(contractions)))
        )
        edges = stage(_contract_edges(edges, contractions[-1]))
        if 2 * (remaining_count := edges.count()) > edge_count:
            remaining_count = (edges := stage(edges.distinct())).count()
        edge_count = remaining_count
    labels = contractions.pop()
    for representatives in reversed(contractions):
        final_labels = labels.selectExpr("node AS component", "component AS final")
        labels = lookup(representatives, final_labels, ["component"]).selectExpr(
            "node", "coalesce(final, component) AS component"
        )
        if representatives is not contractions[0]:
            # Staging gives the labels a known size, which may let the next, larger join avoid a shuffle.
            labels = stage(labels)
    return labels


def group_by_shared_keys(records: DataFrame, node_keys: DataFrame) -> DataFrame:
    """Add ``component`` to records with a numeric ``node``; records that share a key get the same component.

    ``node_keys`` lists each ``node`` with its ``key`` values, and is read twice. Nodes that share a key are
    linked to its smallest node rather than pairwise, so a common key adds only a linear number of edges.
    """
    representatives = (
        node_keys.groupBy("key")
        .agg(*named(dst="min(node)", size="count(*)"))
        .filter("size > 1")
    )
    edges = (
        lookup(node_keys, representatives, ["key"], "inner")
        .filter("node != dst")
        .selectExpr("node AS src", "dst")
    )
    labelled = records.join(connected_components(stage(edges)), "node", "left")
    return with_columns(labelled, component="coalesce(component, node)")
