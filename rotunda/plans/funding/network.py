"""Graph analysis of transfers between committees, using the legacy source's donor and recipient ids."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rotunda.catalog import job
from rotunda.expressions import named
from rotunda.functions.numbers import money_sum
from rotunda.functions.places import HOME_STATE
from rotunda.functions.text import trim
from rotunda.operators.graph import page_rank, propagate, shortest_paths
from rotunda.operators.joins import lookup
from rotunda.operators.shaping import union_by_name
from rotunda.plans.loads.legacy import read_donations
from rotunda.session import materialize, stage

ITERATIONS = 20
NUM_TOP_DONORS = 10

GRAPH_FIELDS = ("from_pk_id", "to_pk_id", "donate_type", "amount", "from_state")


class MoneyGraph(NamedTuple):
    """Transfer graph: ``nodes`` has ``received`` and ``given`` totals; ``edges`` has ``src``, ``dst``, ``weight``."""

    nodes: DataFrame
    edges: DataFrame


def build_money_graph(donations: DataFrame) -> MoneyGraph:
    """Build a graph with one edge per donor-recipient pair, excluding loans, returns and self-donations."""
    transfers = donations.filter(
        "from_pk_id != to_pk_id AND coalesce(donate_type, '') NOT IN ('Return', 'Loan')"
    )
    edges = stage(
        transfers.groupBy(*named(src="from_pk_id", dst="to_pk_id")).agg(
            *named(
                weight=money_sum("amount"),
                from_elsewhere=f"bool_or(upper({trim('from_state')}) NOT IN ('', '{HOME_STATE}'))",
            )
        )
    )
    endpoints = edges.selectExpr("*", "explode(array(src, dst)) AS node")
    nodes = endpoints.groupBy("node").agg(
        *named(
            received=money_sum("weight", "node = dst"),
            given=money_sum("weight", "node = src"),
            outside_origin="count_if(node = dst) = 0 AND count_if(from_elsewhere) > 0",
        )
    )
    return MoneyGraph(stage(nodes), edges.drop("from_elsewhere"))


def rank_entities(graph: MoneyGraph, iterations: int = ITERATIONS) -> DataFrame:
    """Compute weighted PageRank, so entities funded by high-ranking entities also rank high."""
    outgoing_edges = lookup(
        graph.edges, graph.nodes.selectExpr("node AS src", "given"), ["src"]
    )
    normalized_edges = outgoing_edges.selectExpr(
        "src", "dst", "double(weight) / double(given) AS share"
    )
    return page_rank(graph.nodes, normalized_edges, iterations).selectExpr(
        "node AS entity_id", "score", "received", "given"
    )


def trace_reach(graph: MoneyGraph, top_n: int = NUM_TOP_DONORS) -> DataFrame:
    """Find all entities reachable from each top donor, with the shortest path's hop count and predecessor."""
    origins = (
        graph.nodes.filter("given > 0").orderBy(F.desc("given"), "node").limit(top_n)
    )
    # Most edges start at unreachable donors with no incoming funds, so prune them before the search.
    traversable_nodes = union_by_name(
        [origins, graph.nodes.filter("given > 0 AND received > 0")]
    ).selectExpr("node AS src")
    pruned_edges = stage(
        lookup(graph.edges.drop("weight"), traversable_nodes, ["src"], "semi")
    )
    return shortest_paths(
        pruned_edges, origins.selectExpr("node AS origin")
    ).selectExpr("origin AS origin_id", "node AS entity_id", "hops", "via AS via_id")


def trace_out_of_state_money(
    graph: MoneyGraph, iterations: int = ITERATIONS
) -> DataFrame:
    """Compute each recipient's share of funds originating out of state, both direct and including intermediaries.

    A committee's outgoing transfers inherit the out-of-state share of its receipts, regardless of its address.
    """
    recipients = graph.nodes.filter("received > 0").selectExpr("node", "received")
    incoming_edges = lookup(
        graph.edges, recipients.selectExpr("node AS dst", "received"), ["dst"]
    )
    out_of_state_edges = lookup(
        incoming_edges,
        graph.nodes.filter("outside_origin").selectExpr("node AS src"),
        ["src"],
        "semi",
    )
    direct_shares = materialize(
        out_of_state_edges.groupBy(*named(node="dst")).agg(
            *named(value="double(sum(weight)) / double(max(received))")
        )
    )
    traced_shares = propagate(
        incoming_edges.selectExpr(
            "src", "dst", "double(weight) / double(received) AS share"
        ),
        direct_shares,
        iterations,
    )
    recipient_shares = recipients.join(
        direct_shares.toDF("node", "direct"), "node", "left"
    ).join(traced_shares, "node", "left")
    return recipient_shares.selectExpr(
        "node AS entity_id",
        "received",
        "coalesce(direct, 0) AS direct_share",
        "least(coalesce(value, 0), 1) AS traced_share",
    )


def _read_graph(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> MoneyGraph:
    return build_money_graph(read_donations(spark, data_dir, out_dir, GRAPH_FIELDS))


@job
def funding_network_rank(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rank candidates and committees by weighted PageRank over the transfer graph."""
    return rank_entities(_read_graph(spark, data_dir, out_dir))


@job
def committee_money_reach(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find all entities reachable from the ten largest donors through committee transfers."""
    return trace_reach(_read_graph(spark, data_dir, out_dir))


@job
def out_of_state_pass_through(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate the share of each recipient's funding that originated out of state."""
    return trace_out_of_state_money(_read_graph(spark, data_dir, out_dir))
