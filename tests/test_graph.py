"""Test graph algorithms and similarity joins against brute-force implementations."""

import random
from collections import Counter
from itertools import combinations, product

import pytest

from rotunda.operators.graph import (
    connected_components,
    group_by_shared_keys,
    page_rank,
    propagate,
    shortest_paths,
)
from rotunda.operators.similarity import jaccard_pairs, one_edit_pairs
from rotunda.session import materialize, stage
from tests.support import assert_same_rows, get_physical_plan, rows_of, settings

# A cycle, a source node leading into it, a dangling node and a separate two-node component.
WEIGHTED_EDGES = [
    (0, 1, 1.0),
    (1, 2, 0.25),
    (1, 5, 0.75),
    (2, 3, 1.0),
    (3, 1, 0.5),
    (3, 4, 0.5),
    (6, 7, 1.0),
    (7, 6, 1.0),
]


@pytest.fixture
def shares(spark):
    return materialize(
        spark.createDataFrame(WEIGHTED_EDGES, "src long, dst long, share double")
    )


@pytest.mark.parametrize("iterations, hub_degree", [(1, 100), (7, 100), (7, 4)])
def test_page_rank_matches_power_iteration(spark, shares, iterations, hub_degree):
    scores = [1 / 9] * 9
    for _ in range(iterations):
        dangling = sum(scores[node] for node in (4, 5, 8))
        scores = [
            0.15 / 9
            + 0.85
            * (
                dangling / 9
                + sum(
                    scores[src] * weight
                    for src, dst, weight in WEIGHTED_EDGES
                    if dst == node
                )
            )
            for node in range(9)
        ]
    with settings(spark, {"spark.rotunda.rowsPerPartition": str(hub_degree)}):
        assert_same_rows(
            page_rank(spark.range(9).toDF("node"), shares, iterations).collect(),
            enumerate(scores),
        )


@pytest.mark.parametrize("steps", [1, 2, 3, 8])
def test_propagate_advances_one_hop_per_step(spark, shares, steps):
    inflow, values = {0: 1.0, 4: 2.0}, {}
    for _ in range(steps):
        next_values = Counter(inflow)
        for src, dst, weight in WEIGHTED_EDGES:
            if src in values:
                next_values[dst] += values[src] * weight
        values = next_values
    result = propagate(
        shares, spark.createDataFrame(inflow.items(), "node long, value double"), steps
    )
    assert_same_rows(result.collect(), values.items())


def test_shortest_paths_traverse_long_cycle_and_break_ties_by_smallest_predecessor(
    spark,
):
    cycle_edges = [(node, (node + 1) % 14) for node in range(14)]
    edges = materialize(
        spark.createDataFrame(
            [*cycle_edges, (0, 20), (20, 2), (30, 0)], "src long, dst long"
        )
    )
    paths = shortest_paths(edges, spark.range(1).toDF("origin"))
    assert rows_of(paths, "node", "hops", "via") == [
        *((node, node, node - 1) for node in range(1, 14)),
        (20, 1, 0),
    ]


def test_connected_components_on_long_chain_star_and_pairs(spark):
    groups = [
        range(2000),
        range(2000, 3000),
        *(range(start, start + 2) for start in range(3000, 3040, 2)),
    ]
    edges = (
        [(node, node + 1) for node in range(1999)]
        + [(2500, node) for node in groups[1]]
        + [tuple(pair) for pair in groups[2:]]
    )
    nodes_by_component = {}
    for node, component in rows_of(
        connected_components(spark.createDataFrame(edges, "src long, dst long"))
    ):
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(nodes_by_component.values()) == [list(group) for group in groups]
    assert all(component in nodes for component, nodes in nodes_by_component.items())


def test_connected_components_on_dense_graphs_with_duplicate_edges(spark):
    rng = random.Random(5)
    groups = [range(300), range(300, 600)]
    edges = [
        (node, rng.choice(group))
        for group in groups
        for node in group
        for _ in range(12)
    ] * 2
    labels = connected_components(
        materialize(spark.createDataFrame(edges, "src long, dst long"))
    )
    components = labels.groupBy("component").agg({"node": "collect_list"}).collect()
    assert sorted(sorted(nodes) for _, nodes in components) == [
        list(group) for group in groups
    ]


def test_records_without_shared_keys_form_singleton_components(spark):
    keys = spark.createDataFrame(
        [(0, "a"), (1, "a"), (1, "b"), (2, "b"), (3, "c")], "node long, key string"
    )
    component_by_node = dict(
        rows_of(group_by_shared_keys(spark.range(5).toDF("node"), keys))
    )
    assert component_by_node[0] == component_by_node[1] == component_by_node[2]
    assert (component_by_node[3], component_by_node[4]) == (3, 4)


def is_one_edit_apart(left, right):
    shorter, longer = sorted([left, right], key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def test_one_edit_pairs_match_brute_force(spark):
    texts = [
        "".join(chars)
        for length in range(5)
        for chars in product("a 😀", repeat=length)
    ]
    left, right = (
        spark.createDataFrame(
            [(text,) for text in [*texts, "a", None]], f"{name} string"
        )
        for name in "lr"
    )
    assert rows_of(one_edit_pairs(left, right, "l", "r")) == sorted(
        pair for pair in product(texts, texts) if is_one_edit_apart(*pair)
    )


@pytest.mark.parametrize("threshold", [0.3, 0.5, 1.0])
def test_jaccard_pairs_match_brute_force(spark, threshold):
    rng = random.Random(3)
    sets = [
        {0, *rng.sample(range(1, rng.choice([12, 60])), rng.randint(0, 10))}
        for _ in range(150)
    ]
    sets += [sets[7]] * 3 + [set(range(100, 400)), set(range(200, 500))]
    owner_tokens = spark.createDataFrame(
        [(owner, token) for owner, tokens in enumerate(sets) for token in tokens],
        "owner int, token int",
    )
    expected = [
        (a, b, len(sets[a] & sets[b]), similarity)
        for a, b in combinations(
            [owner for owner, tokens in enumerate(sets) if len(tokens) >= 3], 2
        )
        if (similarity := len(sets[a] & sets[b]) / len(sets[a] | sets[b])) >= threshold
    ]
    assert expected
    assert_same_rows(
        jaccard_pairs(materialize(owner_tokens), threshold, min_size=3).collect(),
        expected,
    )


def test_one_edit_pairs_does_not_broadcast_exploded_keys_of_small_table(spark):
    names = stage(spark.range(500).selectExpr("md5(string(id)) AS r"))
    pairs = one_edit_pairs(names.selectExpr("r || 'x' AS l"), names, "l", "r")
    assert rows_of(pairs) == rows_of(names, "r || 'x'", "r")
    assert "Broadcast" not in get_physical_plan(pairs)
