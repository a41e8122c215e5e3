"""Connected components and PageRank, implemented with joins and aggregations."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    get,
    greatest,
    least,
    lit,
    try_divide,
)

from creatorgauge.operators.joins import join_aggregated, union_by_name
from creatorgauge.sources.scratch import materialize, release

# PageRank iterations between materializations. They run as one query and share one shuffle of the edges.
_STEPS_PER_QUERY = 5


def _orient_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return distinct edges directed from the larger node (`high`) to the smaller (`low`)."""
    endpoints = greatest(src_col, dst_col).alias("high"), least(src_col, dst_col).alias(
        "low"
    )
    return edges.where(col(src_col) != col(dst_col)).select(*endpoints).distinct()


def _get_min_neighbours(edges: DataFrame, node_alias: str) -> DataFrame:
    return edges.groupBy(col("high").alias(node_alias)).agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    joined = join_aggregated(edges, _get_min_neighbours(edges, "low"), ["low"], "left")
    return joined.selectExpr("high", "coalesce(least, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = join_aggregated(edges, _get_min_neighbours(edges, "high"), ["high"])
    return _orient_edges(
        joined.selectExpr("IF(low = least, high, low) AS node", "least"),
        "node",
        "least",
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a star centre or a leaf with a single edge to a centre."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, points)")
    violation_flags = endpoints.groupBy("node").agg(
        expr("bool_or(points) AND count(*) > 1 AS tangled")
    )
    return violation_flags.where("tangled").isEmpty()


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each `node` to the minimum node of its `component`, omitting the minimum nodes themselves.

    Alternates large-star and small-star steps (Kiveris et al., "Connected Components in
    MapReduce and Beyond", 2014). The edge count never grows, and a long chain converges in a
    logarithmic number of steps. Edges with a null endpoint are ignored.
    """
    edges = materialize(_orient_edges(edges, src_col, dst_col))
    while not _is_star_forest(edges):
        previous_edges = edges
        edges = materialize(_small_star(_large_star(edges)))
        release(previous_edges)
    return edges.selectExpr("high AS node", "low AS component")


@dataclass(frozen=True)
class Graph:
    """A directed graph in which one link can represent edges to a whole group of nodes.

    `nodes` has the column `node`. `links` has `node`, `target`, `to_group` and `weight`. A link's
    target is a node, or a group name if `to_group` is true. `groups` maps each group (`target`) to
    its members (`node`). The link weights from one node to another sum to their edge count.
    All three DataFrames are read many times and should be materialized.
    """

    nodes: DataFrame
    links: DataFrame
    groups: DataFrame | None = None

    def _deliver(self, messages: DataFrame) -> DataFrame:
        """Sum the `value` of the messages sent along links, per destination `node`."""
        if self.groups is None:
            return messages.groupBy(col("target").alias("node")).agg(
                F.sum("value").alias("value")
            )
        receivers = union_by_name(
            [
                self.nodes.selectExpr("node", "node AS target", "false AS to_group"),
                self.groups.withColumn("to_group", lit(True)),
            ]
        )
        target_totals = messages.groupBy("target", "to_group").agg(
            F.sum("value").alias("value")
        )
        received = join_aggregated(receivers, target_totals, ["target", "to_group"])
        return received.groupBy("node").agg(F.sum("value").alias("value"))

    def in_degrees(self) -> DataFrame:
        """Return the `in_degree` of each `node` that has at least one incoming link."""
        edge_counts = self._deliver(self.links.withColumnRenamed("weight", "value"))
        return edge_counts.withColumnRenamed("value", "in_degree")

    def _shares(self, damping: float) -> DataFrame:
        """Return the links with `share`, the damped transition probability to each destination node."""
        sized_links = self.links.where("NOT to_group").withColumn("size", lit(1))
        if self.groups is not None:
            group_sizes = self.groups.groupBy("target").agg(count("*").alias("size"))
            sized_links = sized_links.unionByName(
                join_aggregated(self.links.where("to_group"), group_sizes, ["target"])
            )
        out_degrees = sized_links.groupBy("node").agg(
            expr("sum(weight * size) AS out_degree")
        )
        share = (try_divide("weight", "out_degree") * damping).alias("share")
        return join_aggregated(self.links, out_degrees, ["node"]).select(
            "node", "target", "to_group", share
        )

    def _walks(self, damping: float, max_hops: int) -> DataFrame:
        """Return the damped `value` at each node after 0 to `max_hops` hops, starting from 1 on every node."""
        transitions = materialize(self._shares(damping))
        frontier = self.nodes.withColumn("value", lit(1.0))
        walks = [frontier.withColumn("hops", lit(0))]
        for hop_batch in batched(range(1, max_hops + 1), _STEPS_PER_QUERY):
            batch_results = []
            for hops in hop_batch:
                messages = join_aggregated(transitions, frontier, ["node"]).withColumn(
                    "value", expr("value * share")
                )
                frontier = self._deliver(messages).where("node IS NOT NULL")
                batch_results.append(frontier.withColumn("hops", lit(hops)))
            walks.append(materialize(union_by_name(batch_results)))
            frontier = walks[-1].where(f"hops = {hop_batch[-1]}").drop("hops")
        release(transitions)
        return union_by_name(walks)

    def page_rank(self, damping: float, iterations: int) -> DataFrame:
        """Return the `rank` of every `node` after exactly `iterations` steps. Ranks start at 1 and average 1.

        Each step propagates rank along the edges and adds a uniform term for teleportation and
        dangling nodes. The result is linear in those terms, so only the walks are computed on the
        cluster, and the terms are derived from conservation of total rank. No step has to wait for
        a global sum or scan all nodes.
        """
        walks = self._walks(damping, iterations)
        mass_by_hops = dict(walks.groupBy("hops").sum("value").collect())
        teleport_terms = [1.0]
        for _ in range(iterations):
            propagated_mass = sum(
                term * mass_by_hops.get(hops, 0)
                for hops, term in enumerate(teleport_terms, start=1)
            )
            teleport_terms.insert(0, 1 - propagated_mass / mass_by_hops.get(0, 1))
        contribution = col("value") * get(lit(teleport_terms), "hops")
        return walks.groupBy("node").agg(F.sum(contribution).alias("rank"))
