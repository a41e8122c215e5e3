"""Graph jobs over accounts linked by shared handles and caption mentions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, concat_ws, count, explode, lit, xxhash64

from creatorgauge.functions.text import extract_mentions
from creatorgauge.operators.graphs import Graph, connected_components
from creatorgauge.operators.joins import join_aggregated, union_by_name
from creatorgauge.sources.scratch import materialize
from creatorgauge.sources.tables import Source, open_tables

# A handle used by more than this many accounts (e.g. a placeholder) is treated as a hot key.
HOT_HANDLE_OWNER_THRESHOLD = 16


def creator_identity_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster accounts that are connected through shared handles or members.

    Sales and members are joined to accounts by handle, so a lookup in a multi-account cluster can
    match the wrong person. Returns each account with its cluster's ID and its cluster's account,
    handle and member counts.
    """
    tables = open_tables(spark, source)
    account_handles = materialize(
        tables["accounts"]
        .where("acnt_id <> ''")
        .select("acnt_id", "acnt_nm")
        .distinct()
    )
    accounts = account_handles.select("acnt_id").distinct()
    non_empty_handles = account_handles.where("acnt_nm <> ''")

    # Represent each handle by its minimum owner ID and each member by an associated account. The
    # graph then contains only account nodes and omits the many isolated accounts.
    handle_owners = non_empty_handles.groupBy("acnt_nm").agg(
        F.min("acnt_id").alias("owner")
    )
    members = tables["members"].selectExpr("ig_user_id", "add1 AS acnt_nm")
    members = join_aggregated(members, handle_owners, ["acnt_nm"], "left")
    account_lookup = accounts.withColumn("ig_user_id", col("acnt_id"))
    members = join_aggregated(members, account_lookup, ["ig_user_id"], "left").select(
        "acnt_id", "owner"
    )
    edges = union_by_name(
        [join_aggregated(non_empty_handles, handle_owners, ["acnt_nm"]), members]
    )
    components = connected_components(edges, "acnt_id", "owner").withColumnRenamed(
        "node", "acnt_id"
    )

    count_columns = ["account_cnt", "handle_cnt", "member_cnt"]
    entities = union_by_name(
        [
            accounts.selectExpr("acnt_id", "1 AS account_cnt"),
            handle_owners.selectExpr("owner AS acnt_id", "1 AS handle_cnt"),
            members.selectExpr(
                "coalesce(acnt_id, owner) AS acnt_id", "1 AS member_cnt"
            ).dropna(),
        ]
    )
    counts_by_account = materialize(
        entities.groupBy("acnt_id")
        .agg(*[count(name).alias(name) for name in count_columns])
        .join(components, "acnt_id", "left")
        .selectExpr(
            "acnt_id", "coalesce(component, acnt_id) AS cluster_id", *count_columns
        )
    )
    counts_by_cluster = counts_by_account.groupBy("cluster_id").agg(
        *[F.sum(name).alias(name) for name in count_columns]
    )
    return join_aggregated(
        counts_by_account.drop(*count_columns), counts_by_cluster, ["cluster_id"]
    ).select("acnt_id", "cluster_id", *count_columns)


def build_mention_graph(
    accounts: DataFrame,
    posts: DataFrame,
    hot_handle_threshold: int = HOT_HANDLE_OWNER_THRESHOLD,
) -> Graph:
    """Build a graph with one edge from each account to every other account that ever used a handle it mentions."""
    account_handles = accounts.where("acnt_id IS NOT NULL").selectExpr(
        "acnt_id AS node", "acnt_nm"
    )
    account_handles = materialize(account_handles.distinct())
    nodes = account_handles.select("node").distinct()
    mentioned_handle = explode(extract_mentions("media_cn")).alias("acnt_nm")
    mentions = posts.where("contains(media_cn, '@')").select(
        col("acnt_id").alias("node"), mentioned_handle
    )
    mentions = join_aggregated(mentions.distinct(), nodes, ["node"])

    handle_owners = account_handles.dropna().withColumnRenamed("node", "target")
    hot_handles = (
        handle_owners.groupBy("acnt_nm")
        .count()
        .where(f"count > {hot_handle_threshold}")
        .drop("count")
    )
    direct_edges = (
        mentions.join(
            join_aggregated(handle_owners, hot_handles, ["acnt_nm"], "left_anti"),
            "acnt_nm",
        )
        .where("node <> target")
        .selectExpr("node", "target", "false AS to_group", "1 AS weight")
        .distinct()
    )
    if hot_handles.isEmpty():
        return Graph(nodes, materialize(direct_edges))
    return _build_graph_with_hot_handles(
        nodes,
        direct_edges,
        mentions,
        join_aggregated(handle_owners, hot_handles, ["acnt_nm"]),
    )


def _build_graph_with_hot_handles(
    nodes: DataFrame,
    direct_edges: DataFrame,
    mentions: DataFrame,
    hot_handle_owners: DataFrame,
) -> Graph:
    """Add edges for hot-handle mentions without joining every mention to every owner.

    Accounts with the same set of hot handles form a group, which is targeted by a single edge.
    Direct edges already covered by a group edge are dropped, and an edge to an account's own group
    is offset by a negative-weight self-loop.
    """
    # Identify each group by a 128-bit fingerprint to avoid collecting an account's handles into a list.
    fingerprint_parts = [bit_xor(xxhash64(lit(seed), "acnt_nm")) for seed in range(2)]
    hot_handle_owners = materialize(hot_handle_owners)
    account_groups = materialize(
        hot_handle_owners.groupBy("target").agg(
            concat_ws(":", *fingerprint_parts).alias("crowd")
        )
    )
    group_handles = (
        hot_handle_owners.join(account_groups, "target")
        .select("crowd", "acnt_nm")
        .distinct()
    )
    group_edges = materialize(
        mentions.join(group_handles, "acnt_nm").select("node", "crowd").distinct()
    )
    uncovered_edges = direct_edges.join(account_groups, "target", "left").join(
        group_edges, ["node", "crowd"], "left_anti"
    )
    own_group_edges = group_edges.join(
        account_groups.withColumnRenamed("target", "node"), ["node", "crowd"]
    )
    edges = union_by_name(
        [
            uncovered_edges.drop("crowd"),
            group_edges.selectExpr(
                "node", "crowd AS target", "true AS to_group", "1 AS weight"
            ),
            own_group_edges.selectExpr(
                "node", "node AS target", "false AS to_group", "-1 AS weight"
            ),
        ]
    )
    return Graph(
        nodes,
        materialize(edges),
        account_groups.selectExpr("target AS node", "crowd AS target"),
    )


def rank_influence(graph: Graph, damping: float, iterations: int) -> DataFrame:
    """Compute `mentioned_by` (in-degree) and `influence` (PageRank) per account in a `build_mention_graph` graph."""
    return (
        graph.page_rank(damping, iterations)
        .join(graph.in_degrees(), "node", "left")
        .selectExpr(
            "node AS acnt_id",
            "coalesce(in_degree, 0) AS mentioned_by",
            "rank AS influence",
        )
    )


def mention_influence_rank(
    spark: SparkSession, source: Source, *, damping: float = 0.85, iterations: int = 20
) -> DataFrame:
    """Rank creators by who mentions them, capturing influence that follower counts miss.

    `influence` is the account's PageRank in the mention graph, normalised to a mean of 1.
    """
    tables = open_tables(spark, source)
    return rank_influence(
        build_mention_graph(tables["accounts"], tables["posts"]), damping, iterations
    )
