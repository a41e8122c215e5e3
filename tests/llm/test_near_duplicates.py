from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from creatorgauge.llm import reports, reports_sql, similarity_cells
from creatorgauge.llm.count_tree import CountTree
from creatorgauge.llm.near_duplicates import JaccardJoin
from creatorgauge.llm.shingles import Similarity
from tests.llm.corpus import (
    create_documents_df,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
    make_document_rows,
)
from tests.support import NO_BROADCAST, assert_matches_sql, assert_rows, settings


def shingles_of(text: str | None) -> frozenset[tuple]:
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    )


def brute_force_similar_pairs(sets: list[frozenset]) -> list[tuple[int, int, float]]:
    pairs = (
        (left, right)
        for left, right in combinations(range(len(sets)), 2)
        if sets[left] & sets[right]
    )
    scored_pairs = (
        (left, right, len(sets[left] & sets[right]) / len(sets[left] | sets[right]))
        for left, right in pairs
    )
    return [pair for pair in scored_pairs if pair[2] >= 0.75]


def make_near_duplicate_texts() -> list[str | None]:
    """Generate a near-duplicate cluster around the threshold, an edit chain, texts sharing a passage and borderline pairs."""
    rng = random.Random(7)
    base = generate_text(rng, 120)
    passage = generate_text(rng, 60)
    chain = [generate_text(rng, 150)]
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 3))
    unique_words = [f"w{i}" for i in range(104)]
    texts = [
        *(apply_random_edits(rng, base, rng.randint(0, 9)) for _ in range(150)),
        *(f"{passage} {generate_text(rng, rng.randint(5, 25))}" for _ in range(60)),
        *(generate_text(rng, rng.randint(1, 40)) for _ in range(60)),
        *chain,
        *(
            " ".join(words)
            for words in (unique_words, unique_words[:79], unique_words[26:])
        ),
        *[
            "a b c",
            "A\tb  C\n",
            "a b",
            "É b",
            "é b",
            "",
            " ",
            None,
            "x " * 5,
            "x " * 50,
        ],
    ]
    rng.shuffle(texts)
    return texts


def test_count_tree_prunes_most_pairs_without_false_negatives():
    texts = [text for text in make_near_duplicate_texts() if shingles_of(text)]
    similarity = Similarity()
    sets = [similarity.shingles(text.encode()) for text in texts]
    tree = CountTree(sets, np.array(list(map(len, sets))), similarity)
    candidates = [
        tuple(sorted((left, right)))
        for left, right_ids in tree.candidates()
        for right in right_ids
    ]
    expected_pairs = {
        (left, right)
        for left, right, _ in brute_force_similar_pairs(list(map(shingles_of, texts)))
    }
    assert {pair for pair in candidates if tree.verify(*pair)} == expected_pairs
    assert len(candidates) == len(set(candidates)) < len(sets) ** 2 / 10


@pytest.mark.parametrize(
    "placement", [{}, {"tile_sets": 12, "common_holders": 20}], ids=["roomy", "crowded"]
)
def test_groups_and_edges_match_brute_force(spark, monkeypatch, placement):
    monkeypatch.setattr(similarity_cells, "POSTINGS_PER_BUCKET", 3_000)
    sets = list(map(shingles_of, make_near_duplicate_texts()))
    edges, component_labels = brute_force_similar_pairs(sets), list(range(len(sets)))
    for left, right, _ in edges:
        min_label, max_label = sorted((component_labels[left], component_labels[right]))
        component_labels = [
            min_label if label == max_label else label for label in component_labels
        ]
    representatives = {
        doc_id: sets.index(shingles) for doc_id, shingles in enumerate(sets) if shingles
    }
    with settings(spark, NO_BROADCAST):
        join = JaccardJoin(
            create_documents_df(spark, make_document_rows(make_near_duplicate_texts())),
            **placement,
        )
        expected_groups = [
            (doc_id, len(sets[doc_id]), label, component_labels.count(label))
            for doc_id, label in enumerate(component_labels)
        ]
        assert_rows(join.groups(), expected_groups)
        assert_rows(join.membership(), representatives.items())
        assert_rows(
            join.links(),
            [edge for edge in edges if set(edge[:2]) <= set(representatives.values())],
        )
        degrees = Counter(doc_id for edge in edges for doc_id in edge[:2])
        assert_rows(
            join.link_counts(),
            [(doc_id, degrees[doc_id]) for doc_id in range(len(sets))],
        )


def test_report_matches_sql(spark, sample_data, empty):
    for sf_dir in (str(sample_data / "sf0.01"), empty):
        assert_matches_sql(
            reports.near_duplicate_groups(spark, sf_dir),
            sf_dir,
            reports_sql.NEAR_DUPLICATE_GROUPS,
        )


def test_handles_edge_case_rows(spark, odd):
    docs = reports.read_documents(spark, odd)
    join = JaccardJoin(docs)
    duplicate_labels = {6: 6, 8: 8, 2**62: 8}
    expected_groups = [
        (
            n,
            len(shingles_of(text)),
            duplicate_labels.get(n, n),
            1 + (n in duplicate_labels),
        )
        for n, text, *_ in make_edge_case_rows()
    ]
    assert_rows(join.groups(), expected_groups)
    assert_rows(
        join.link_counts(),
        [(n, int(n in duplicate_labels)) for n, *_ in make_edge_case_rows()],
    )
    deduplicated_df = join.deduplicated()
    assert deduplicated_df.columns == docs.columns
    assert_rows(
        deduplicated_df.select(docs.columns[:5]),
        {row for row in make_edge_case_rows() if row[0] != 2**62},
    )


def test_tile_pairs_scale_linearly_for_templated_pages(spark, monkeypatch):
    pair_counts = []
    original_tile_pairs = JaccardJoin._tile_pairs

    def spy_tile_pairs(join, cells):
        pairs = original_tile_pairs(join, cells)
        pair_counts.append(pairs.count())
        return pairs

    monkeypatch.setattr(JaccardJoin, "_tile_pairs", spy_tile_pairs)
    template = [f"t{i}" for i in range(164)]
    for num_pages, stub_words, expected_components in (
        (4_000, 140, 4_001),
        (4_000, 164, 1),
        (8_000, 164, 1),
    ):
        pages = [
            [*template, *(f"p{page}-{word}" for word in range(40))]
            for page in range(num_pages)
        ]
        groups = JaccardJoin(
            create_documents_df(
                spark,
                make_document_rows(map(" ".join, [*pages, template[:stub_words]])),
            )
        ).groups()
        assert groups.select("component_id").distinct().count() == expected_components
    assert (
        pair_counts[0] == 1
        and 0 < pair_counts[1] < 4_100
        and pair_counts[2] < 2 * 4_100
    )
