"""Test that progressive refinement finds the same duplicate groups as full-text comparison. All texts are synthetic."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import pytest

from creatorgauge.llm import reports, reports_sql
from creatorgauge.llm.exact_duplicates import (
    ExactDuplicates,
    compute_text_signatures,
    deduplicate_against_corpus,
)
from creatorgauge.llm.sieve import BloomFilter
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    make_document_rows,
    read_sample_rows,
    with_clashing_columns,
)
from tests.support import (
    NO_BROADCAST,
    assert_matches_sql,
    assert_rows,
    create_df,
    settings,
)


def reference_exact_duplicates(rows: list[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return [
        (
            doc_id,
            min_id,
            len(ids),
            doc_id == min_id,
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in groups.items()
        for min_id in [min(set(ids) - {None}, default=None)]
        for doc_id in ids
    ]


def test_report_matches_full_text_comparison(spark, sample_data, odd, empty):
    sample_dir = sample_data / "sf0.01"
    for sf_dir, rows in (
        (str(sample_dir), read_sample_rows(sample_dir)),
        (odd, make_edge_case_rows()),
        (empty, []),
    ):
        report = reports.exact_duplicate_groups(spark, sf_dir)
        assert_rows(report, reference_exact_duplicates(rows))
        assert_matches_sql(report, sf_dir, reports_sql.EXACT_DUPLICATE_GROUPS)


def test_normalization_only_collapses_ascii_whitespace(spark):
    long_text = "word " * 200_000
    texts = [
        "a b",
        "a\tb",
        "a \r\n\x0b\x0c b",
        "a\xa0b",
        "A b",
        " a b",
        "\n\na b",
        "a b ",
        "ab",
        "",
        None,
        " ",
        "\t\t",
    ]
    rows = make_document_rows(
        [*texts, long_text + "x", long_text + "y", long_text + " x"]
    )
    rows += [
        (1, "a c", None, None, None),
        (None, "a d", None, None, None),
        (None, "a  b", None, None, None),
    ]
    with settings(spark, NO_BROADCAST):
        groups = ExactDuplicates(
            create_documents_df(spark, rows), prefix_bytes=2
        ).groups()
        assert_rows(groups, [row[:4] for row in reference_exact_duplicates(rows)])


def test_each_refinement_stage_narrows_candidates(spark):
    texts = ["of its own length", "xx one", "aa one", "aa two", "aa two", "aa\ntwo"]
    funnel = ExactDuplicates(
        create_documents_df(spark, make_document_rows(texts)), prefix_bytes=2
    ).funnel()
    assert_rows(funnel, [("input", 6), ("length", 5), ("prefix", 4), ("full", 3)])


def test_deduplication_keeps_one_unmodified_row_per_group(spark):
    rows = [
        *make_edge_case_rows(),
        *[(doc_id, "the  same", "aa", "web", 9) for doc_id in range(5_000, 100, -1)],
    ]
    docs = with_clashing_columns(create_documents_df(spark, rows)).withColumnsRenamed(
        {"key": "slot", "value": "bits"}
    )
    deduplicated_df = ExactDuplicates(docs).deduplicated()
    assert deduplicated_df.dtypes == docs.dtypes
    expected = {
        row
        for row in rows
        if row[0] in (-9, 1, 3, 4, 5, 6, 7, 8, 101) or (row[0] is None and row[1])
    }
    assert_rows(deduplicated_df.select(docs.columns[:5]), expected)


@pytest.mark.parametrize(("max_words", "most_others"), [(1 << 20, 500), (2, 40_000)])
def test_bloom_filter_has_no_false_negatives_at_any_size(spark, max_words, most_others):
    inserted_keys = {None, *range(0, 40_000, 10)}
    bloom_filter = BloomFilter(
        create_df(spark, "id long", [(key,) for key in inserted_keys]), "id", max_words
    )
    probe_df = spark.range(40_000).union(create_df(spark, "id long", [(None,)]))
    matched_keys = {row.id for row in bloom_filter.passing(probe_df).collect()}
    assert (
        inserted_keys <= matched_keys
        and len(matched_keys - inserted_keys) <= most_others
    )
    assert bloom_filter.stopped(probe_df).count() == 40_001 - len(matched_keys)


def test_incremental_deduplication_drops_only_texts_already_in_corpus(spark, tmp_path):
    long_text = "word " * 50_000
    existing_rows = (
        make_document_rows(["", "a b", "a b", long_text + "x"])
        + make_edge_case_rows()[5:8]
        + make_edge_case_rows()[12:13]
    )
    incoming_rows = (
        make_document_rows(["a\tb", "a c", "a c", long_text + " x", long_text + "y"])
        + make_edge_case_rows()
    )
    for i, (corpus_rows, batch_rows) in enumerate(
        [(existing_rows, incoming_rows), ([], incoming_rows), (existing_rows, [])]
    ):
        corpus, batch = (
            with_clashing_columns(create_documents_df(spark, rows))
            for rows in (corpus_rows, batch_rows)
        )
        compute_text_signatures(corpus).write.parquet(
            signatures_path := str(tmp_path / f"outlines-{i}")
        )
        corpus_digests = {
            digest for *_, digest in reference_exact_duplicates(corpus_rows)
        }
        with settings(spark, NO_BROADCAST):
            deduplicated_df = deduplicate_against_corpus(
                batch, corpus, spark.read.parquet(signatures_path)
            )
            assert deduplicated_df.dtypes == batch.dtypes
            expected = [
                row
                for row in batch_rows
                if reference_exact_duplicates([row])[0][-1] not in corpus_digests
            ]
            assert_rows(deduplicated_df.select(batch.columns[:5]), expected)
