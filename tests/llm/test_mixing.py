from __future__ import annotations

import math
from collections import Counter, defaultdict
from itertools import cycle

import pytest
from pyspark.sql.functions import spark_partition_id

from creatorgauge.llm import mixing, reports
from tests.llm.corpus import (
    make_edge_case_rows,
    read_sample_rows,
    split_words,
    write_documents,
)
from tests.support import NO_BROADCAST, assert_rows, create_df, settings


def reference_mixing_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([3, 1, 2])
        )
    )
    targets, budget = {}, 1.5 * sum(sizes.values())
    while capped_sources := [
        source
        for source in weights
        if budget * weights[source] / sum(weights.values()) > 2 * sizes[source]
    ]:
        for source in capped_sources:
            targets[source], budget = 2 * sizes[source], budget - 2 * sizes[source]
            del weights[source]
    return targets | {
        source: budget * weight / sum(weights.values())
        for source, weight in weights.items()
    }


def test_targets_match_hand_computed_values(spark):
    sources = create_df(
        spark,
        "source string, source_size long",
        [("a", 800), ("B", 10), (None, 400), ("b", 190)],
    )
    targets = mixing.compute_source_targets(sources, reports.MIXTURE).select(
        "source", "weight", "target"
    )
    assert_rows(
        targets,
        [("B", 3.0, 20.0), ("a", 1.0, 900.0), ("b", 2.0, 380.0), (None, 3.0, 800.0)],
    )


def test_targets_stay_below_budget_when_all_weighted_sources_are_capped(spark):
    sources = create_df(
        spark, "source string, source_size long", [("a", 10), ("b", 20), ("c", 1_000)]
    )
    targets = mixing.compute_source_targets(
        sources, mixing.Mixture(mixing.named_weights({"a": 1, "b": 5}))
    )
    assert_rows(
        targets.select("source", "target"), [("a", 20.0), ("b", 40.0), ("c", 0.0)]
    )


def test_each_source_is_within_one_document_of_target(spark, sample_data, odd, empty):
    sample_dir = sample_data / "sf0.01"
    for sf_dir, rows in (
        (str(sample_dir), read_sample_rows(sample_dir)),
        (odd, make_edge_case_rows()),
        (empty, []),
    ):
        plan, rows_by_source = reports.mixture_plan(
            spark, sf_dir
        ).collect(), defaultdict(list)
        assert Counter(row[:2] for row in plan) == Counter(
            (row[0], len(split_words(row[1]))) for row in rows
        )
        for row in plan:
            rows_by_source[row.source].append(row)
        sizes = {
            source: sum(row.size for row in source_rows)
            for source, source_rows in rows_by_source.items()
        }
        for source, target in reference_mixing_targets(sizes).items():
            source_rows, rate = rows_by_source[source], target / (sizes[source] or 1)
            assert all(
                (row.source_size, row.target) == (sizes[source], pytest.approx(target))
                for row in source_rows
            )
            assert {row.copies for row in source_rows} <= {
                math.floor(rate),
                math.ceil(rate),
            }
            assert (
                abs(sum(row.copies for row in source_rows) - rate * len(source_rows))
                < 1.001
            )
            assert abs(sum(row.taken for row in source_rows) - target) <= max(
                row.size for row in source_rows
            )


def test_plan_depends_on_seed_but_not_partitioning(spark, sample_data):
    docs = reports.read_documents(spark, str(sample_data / "sf0.001"))
    mixtures = [
        mixing.Mixture(mixing.named_weights({}, 1), volume=0.5, seed=seed)
        for seed in (0, 1)
    ]
    plan, reseeded_plan = (
        sorted(mixing.plan_mix(docs, mixture).collect()) for mixture in mixtures
    )
    with settings(spark, NO_BROADCAST | {"spark.sql.shuffle.partitions": "3"}):
        assert (
            sorted(mixing.plan_mix(docs.repartition(5), mixtures[0]).collect())
            == plan
            != reseeded_plan
        )


def test_mix_matches_plan_and_preserves_columns(spark, odd):
    docs = reports.read_documents(spark, odd)
    planned_copies = Counter()
    for row in mixing.plan_mix(docs, reports.MIXTURE).collect():
        planned_copies[row.doc_id, row.size] += row.copies
    mixed_df = mixing.mix(docs, reports.MIXTURE)
    assert mixed_df.columns == docs.columns
    assert (
        Counter((row.doc_id, len(split_words(row.text))) for row in mixed_df.collect())
        == planned_copies
    )


def test_copies_match_reference_prefix_sum_per_source(spark, sample_data, odd):
    scale = 1 << 24
    for sf_dir in (str(sample_data / "sf0.01"), odd):
        hash_exprs = [
            "xxhash64(0, doc_id, text) AS rank",
            f"pmod(xxhash64(0, source), {scale}) AS offset",
        ]
        docs = (
            reports.read_documents(spark, sf_dir)
            .selectExpr("doc_id", "text", "source", *hash_exprs)
            .collect()
        )
        sizes, prefix_sums, expected = Counter(), {}, []
        for doc in docs:
            sizes[doc.source] += len(split_words(doc.text))
        targets = reference_mixing_targets(sizes)
        for doc in sorted(docs, key=lambda doc: (len(split_words(doc.text)), doc.rank)):
            start = prefix_sums.get(doc.source, doc.offset)
            prefix_sums[doc.source] = start + round(
                scale * targets[doc.source] / (sizes[doc.source] or 1)
            )
            expected.append(
                (
                    doc.doc_id,
                    doc.source,
                    prefix_sums[doc.source] // scale - start // scale,
                )
            )
        assert_rows(
            reports.mixture_plan(spark, sf_dir).select("doc_id", "source", "copies"),
            expected,
        )


def test_hot_key_rows_are_spread_across_partitions_without_changing_sample(
    spark, tmp_path, monkeypatch
):
    unique_rows = [
        (100 + i, f"w{i} b c", "aa", [None, "web"][i % 2], 5) for i in range(1_500)
    ]
    rows = [
        *make_edge_case_rows(),
        *unique_rows,
        *[(None, "a b c", "aa", None, 5)] * 1_000,
    ]
    docs = reports.read_documents(spark, write_documents(spark, tmp_path, rows))
    mixture = mixing.Mixture(mixing.named_weights({}, 1), volume=0.2)
    numbered_dfs = []
    original_number_rows = mixing.number_rows
    baseline_plan = mixing.plan_mix(docs, mixture).collect()
    assert {row.copies for row in baseline_plan if row[:3] == (None, None, 3)} == {0, 1}
    monkeypatch.setattr(mixing, "HOT_KEY_ROWS", 10)
    monkeypatch.setattr(
        mixing,
        "number_rows",
        lambda *args: numbered_dfs.append(original_number_rows(*args))
        or numbered_dfs[-1],
    )
    with settings(
        spark, NO_BROADCAST | {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert_rows(mixing.plan_mix(docs, mixture), baseline_plan)
        partition_sizes = Counter(
            partition_id
            for (partition_id,) in numbered_dfs[0]
            .select(spark_partition_id())
            .collect()
        )
        mixed_df = mixing.mix(docs, mixture)
        assert mixed_df.columns == docs.columns
        assert_rows(
            mixed_df.select("doc_id", "source"),
            [row[:2] for row in baseline_plan for _ in range(row.copies)],
        )
    assert partition_sizes.total() > 1_000 and max(partition_sizes.values()) < 700
