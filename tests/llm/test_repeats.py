from __future__ import annotations

import hashlib
import random
import shutil
from collections import Counter, defaultdict

import pytest

from creatorgauge.llm import repeats, reports, suffix_index
from creatorgauge.llm.repeats import (
    drop_repeated_passages,
    remove_indexed_repeats,
    remove_repeats,
)
from creatorgauge.llm.shared_passages import flag_shared_passages
from creatorgauge.llm.suffix_index import StoredSuffixIndex, SuffixIndex
from tests.llm.corpus import (
    create_documents_df,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
    make_document_rows,
    read_sample_rows,
    with_clashing_columns,
    split_words,
)
from tests.support import NO_BROADCAST, assert_rows, get_initial_plan, settings


def brute_force_remove_repeats(
    texts: list[str | None], length: int
) -> list[tuple[list[tuple[int, int]], bytes]]:
    """Return the removed spans and remaining bytes of each text by counting every window of `length` bytes."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        text[start : start + length]
        for text in encoded
        for start in range(len(text) - length + 1)
    )
    results = []
    for text in encoded:
        spans = []
        for start in range(len(text) - length + 1):
            if counts[text[start : start + length]] > 1:
                spans.append(
                    (
                        spans.pop()[0] if spans and spans[-1][1] >= start else start,
                        start + length,
                    )
                )
        removed_offsets = {offset for span in spans for offset in range(*span)}
        results.append(
            (
                spans,
                bytes(
                    byte
                    for offset, byte in enumerate(text)
                    if offset not in removed_offsets
                ),
            )
        )
    return results


def flag_shared_ngrams(rows: list[tuple], ngram_size: int) -> list[bool]:
    """Return whether each row shares a word n-gram with another document, by enumerating all n-grams."""
    ngrams_per_row = [
        list(zip(*(split_words(row[1])[start:] for start in range(ngram_size))))
        for row in rows
    ]
    docs_by_ngram = defaultdict(set)
    for row, ngrams in zip(rows, ngrams_per_row):
        for ngram in ngrams:
            docs_by_ngram[ngram].add(row[:2])
    return [
        any(len(docs_by_ngram[ngram]) > 1 for ngram in ngrams)
        for ngrams in ngrams_per_row
    ]


def make_periodic_texts(length: int) -> list[str]:
    """Generate runs of varying period and length: standalone, interrupted, embedded in prose and sharing one window with another text."""
    rng, texts = random.Random(length), []
    for unit in (
        "-",
        "+=",
        "abcdefg",
        "_" * (length // 3) + "|",
        generate_text(rng, length)[: length - 1],
        "~~~~:~~:",
    ):
        periodic = unit * (6 * length // len(unit))
        interrupted = f"{periodic}!{periodic[: length + 1]}?{periodic}"
        texts += [
            f"{generate_text(rng, 9)}{interrupted}{generate_text(rng, 9)}",
            f"({periodic[len(unit) // 2 :][:length]})",
        ]
    return texts + [chr(65 + extra) * (length + extra) + "." for extra in range(12)]


def make_texts_with_repeats(length: int) -> list[str | None]:
    """Generate repeats just below, at and just above `length`, plus text-boundary, overlapping and high-frequency repeats."""
    rng = random.Random(length)
    base = generate_text(rng, length // 2, "bb")
    common = generate_text(rng, length // 4)
    split_text = generate_text(rng, length)[:length]
    texts = [apply_random_edits(rng, base, rng.randint(0, 4)) for _ in range(20)]
    texts += [
        f"{generate_text(rng, rng.randint(0, 30))}{common}{generate_text(rng, rng.randint(0, 30))}"
        for _ in range(40)
    ]
    for size in (length - 1, length, length + 1):
        shared = generate_text(rng, length)[:size]
        texts += [
            shared,
            f"<{shared}",
            f"{shared}>",
            f"{generate_text(rng, 50)}[{shared}]{generate_text(rng, 50)}",
        ]
    texts += [
        "y" * length,
        "z" * (length + 1),
        "ab" * length,
        "é" * length + "!",
        "",
        None,
    ]
    texts += [
        split_text,
        split_text[: length // 2],
        split_text[length // 2 :],
        f"{base[::-1]}|{base[::-1]}",
    ]
    return (
        texts
        + make_periodic_texts(length)
        + ["".join(rng.choices("01", weights=[60, 1], k=3 * length)) for _ in range(10)]
    )


def collect_removal_results(result) -> list[tuple]:
    return [
        (list(map(tuple, row.spans)), row.kept)
        for row in sorted(result.collect(), key=lambda row: row.doc_id)
    ]


@pytest.mark.parametrize(("length", "batches"), [(400, 3), (130, 1), (20, 2)])
def test_removed_spans_and_remaining_bytes_match_brute_force(
    spark, monkeypatch, length, batches
):
    monkeypatch.setattr(repeats, "CHUNK_BYTES", 500)
    monkeypatch.setattr(suffix_index, "SUFFIXES_PER_RUN", 37)
    docs = with_clashing_columns(
        create_documents_df(spark, make_document_rows(make_texts_with_repeats(length)))
    )
    with settings(spark, NO_BROADCAST):
        result = remove_repeats(docs, length, batches)
        assert collect_removal_results(result) == brute_force_remove_repeats(
            make_texts_with_repeats(length), length
        )
    assert result.columns == [*docs.columns, "spans", "kept"]


@pytest.fixture
def plans(monkeypatch) -> list[str]:
    """Capture the query plans of the runs and match sites that a suffix index materializes."""
    captured_plans = []
    original_materialize = suffix_index.materialize

    def spy_materialize(df, *args, **kwargs):
        captured_plans.append(get_initial_plan(df))
        return original_materialize(df, *args, **kwargs)

    monkeypatch.setattr(suffix_index, "materialize", spy_materialize)
    return captured_plans


def test_equal_size_levels_merge_and_are_scanned_without_shuffle(spark, plans):
    rng = random.Random(1)
    index = SuffixIndex(400, buckets=2)
    texts = [generate_text(rng, 100) for _ in range(4)]
    level_sizes, matched_ids = [], []
    for row in make_document_rows([*texts, texts[1]]):
        matched_ids.append(
            {
                site.document.doc_id
                for site in index.add(create_documents_df(spark, [row], 1)).collect()
            }
        )
        level_sizes.append(index.level_sizes)
    assert level_sizes == [[1], [2], [2, 1], [4], [4, 1]]
    assert matched_ids == [set(), set(), set(), set(), {1, 4}]
    assert "SortMergeJoin" in plans[-1] and "Exchange" not in plans[-1]


def test_stored_index_resumes_from_previous_run(spark, tmp_path, plans):
    texts = make_texts_with_repeats(130)
    index_dir = str(tmp_path / "the index")
    rows, level_sizes = make_document_rows(texts), []
    for batch in (rows[0::3], [], rows[1::3], rows[2::3], rows[2::3]):
        index = StoredSuffixIndex(spark, index_dir, 130, buckets=2)
        level_sizes.append(index.level_sizes)
        index.add(create_documents_df(spark, batch))
        for level_path in index.superseded():
            shutil.rmtree(level_path.removeprefix("file:"))
    assert level_sizes == [[], [1], [2], [2, 1], [4]]
    assert "SortMergeJoin" in plans[-1] and "Exchange" not in plans[-1]
    reopened = StoredSuffixIndex(spark, index_dir, 130, buckets=2)
    assert collect_removal_results(
        remove_indexed_repeats(create_documents_df(spark, rows), reopened)
    ) == brute_force_remove_repeats(texts, 130)
    assert collect_removal_results(
        remove_indexed_repeats(create_documents_df(spark, rows[::2]), reopened)
    ) == brute_force_remove_repeats(texts[::2], 130)
    with pytest.raises(ValueError, match="other settings"):
        StoredSuffixIndex(spark, index_dir, 130, buckets=3)


def test_failed_batch_leaves_index_unchanged(spark, tmp_path, monkeypatch):
    def raise_storage_error(*_):
        raise OSError("the store is out of reach")

    texts = [generate_text(random.Random(2), 100)] * 2
    first_batch, second_batch = (
        create_documents_df(spark, [row], 1) for row in make_document_rows(texts)
    )
    index = StoredSuffixIndex(spark, str(tmp_path), 400, buckets=2)
    assert index.sites().isEmpty()
    index.add(first_batch)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(index, "_merge_levels", raise_storage_error)
        index.add(second_batch)
    assert (
        index.level_sizes
        == StoredSuffixIndex(spark, str(tmp_path), 400, buckets=2).level_sizes
        == [1]
    )
    assert {site.document.doc_id for site in index.add(second_batch).collect()} == {
        0,
        1,
    }
    assert StoredSuffixIndex(spark, str(tmp_path), 400, buckets=2).level_sizes == [2]


def test_report_matches_brute_force_on_sample_edge_case_and_empty_tables(
    spark, sample_data, odd, empty
):
    sample_dir = sample_data / "sf0.001"
    for sf_dir, rows in (
        (str(sample_dir), read_sample_rows(sample_dir)),
        (odd, make_edge_case_rows()),
        (empty, []),
    ):
        expected = [
            (
                doc_id,
                size,
                size - len(remaining),
                len(spans),
                hashlib.sha256(remaining).hexdigest(),
                shares_passage,
            )
            for (doc_id, text, *_), (spans, remaining), shares_passage in zip(
                rows,
                brute_force_remove_repeats([row[1] for row in rows], 400),
                flag_shared_ngrams(rows, 51),
            )
            for size in [len((text or "").encode())]
        ]
        assert_rows(reports.repeated_passages(spark, sf_dir), expected)


def test_dropping_passages_respects_utf8_character_boundaries(spark):
    passage = generate_text(random.Random(8), 200)
    # In UTF-8, é and ĩ share their last byte, and ä and ö share their first byte.
    rows = make_document_rows(
        [
            f"one é{passage}ä end",
            f"two ĩ{passage}ö close",
            passage,
            "unchanged é",
            "",
            None,
        ]
    )
    docs = with_clashing_columns(create_documents_df(spark, rows))
    deduplicated_df = drop_repeated_passages(docs, batches=1)
    assert deduplicated_df.dtypes == docs.dtypes
    assert_rows(
        deduplicated_df.select(docs.columns[:5]),
        make_document_rows(["one  end", "two  close", "", "unchanged é", "", None]),
    )


def test_large_periodic_texts_produce_few_match_sites(spark):
    texts = [
        "-" * 5_000_000,
        "ab" * 2_500_000,
        "the same line, again\n" * 240_000,
        f"{'.' * 99}\n" * 50_000,
    ]
    docs = create_documents_df(spark, make_document_rows(f"<{text}>" for text in texts))
    index = SuffixIndex(400, buckets=2)
    assert index.add(docs).count() < 500
    results = collect_removal_results(remove_indexed_repeats(docs, index).drop("text"))
    assert results == [([(1, len(text) + 1)], b"<>") for text in texts]


@pytest.mark.parametrize("count", [51, 6])
def test_shared_passages_match_brute_force(spark, count):
    rng = random.Random(count)
    base, self_repeated, cross_repeated = (
        generate_text(rng, size * count) for size in (4, 2, 3)
    )
    texts = [apply_random_edits(rng, base, rng.randint(1, 24)) for _ in range(30)]
    texts += [
        f"{word}{suffix} " * count
        for word in ("a" * 7, "a" * 8, "a" * 15, "a" * 16)
        for suffix in "\0bc"
    ]
    for size in (count - 1, count, count + 1):
        shared = generate_text(rng, size, "bb")
        texts += [
            f"\n{generate_text(rng, size)} x {shared} y ",
            shared.replace(" ", "\t\x0b\x0c\r\n "),
        ]
    excerpt = " ".join(cross_repeated.split()[count // 2 :][:count])
    texts += [
        f"{self_repeated} {self_repeated}",
        f"a {excerpt} b {cross_repeated}",
        cross_repeated,
        "p " * 999,
        "own " + "q r " * 999,
        "r q " * count,
    ]
    rows = make_document_rows([*texts, "", None])
    rows += [rows[48], (48, base, "aa", "web", 0)]
    docs = with_clashing_columns(create_documents_df(spark, rows))
    flagged_df = flag_shared_passages(docs, count)
    assert flagged_df.columns == [*docs.columns, "shares_passage"]
    assert_rows(
        flagged_df.select("doc_id", "shares_passage"),
        zip((row[0] for row in rows), flag_shared_ngrams(rows, count)),
    )
