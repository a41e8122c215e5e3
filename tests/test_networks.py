"""Test the mention graph with handles shared by many accounts. All handles are synthetic."""

from __future__ import annotations

import random

from creatorgauge.plans import networks, networks_sql
from creatorgauge.sources.tables import open_tables
from tests.support import assert_matches_sql, write_tables


def test_shared_handles_yield_exact_ranks_without_edge_explosion(spark, tmp_path):
    rng, num_accounts = random.Random(0), 120
    handles = [f"own{index}" for index in range(num_accounts)]
    accounts = [
        {"acnt_id": str(index), "acnt_nm": name}
        for index, handle in enumerate(handles)
        for name in (
            handle,
            "gone" if index % 2 else None,
            "unknown" if index % 3 == 0 else handle,
        )
    ]
    placeholders = ["gone", "unknown", "x"]
    posts = [
        {
            "acnt_id": str(index),
            "media_cn": f"@{rng.choice(placeholders)} @{rng.choice(handles)}",
        }
        for index in rng.choices(range(num_accounts + 5), k=200)
    ]
    folder = write_tables(tmp_path, accounts=accounts, posts=posts)
    tables = open_tables(spark, folder)

    graph = networks.build_mention_graph(tables["accounts"], tables["posts"])
    assert graph.links.count() < 5 * len(posts)
    assert_matches_sql(
        networks.rank_influence(graph, 0.85, 20),
        folder,
        networks_sql.MENTION_INFLUENCE_RANK,
    )
