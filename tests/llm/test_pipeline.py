from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from creatorgauge.llm import reports
from tests.llm.corpus import (
    create_documents_df,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
    make_document_rows,
    write_documents,
)
from tests.support import assert_rows


def test_pipeline_applies_every_stage(spark, tmp_path):
    rng = random.Random(1)
    clean_texts = [generate_text(rng, 100) for _ in range(30)]
    # The password is a fake test value.
    text_with_secret = f"{generate_text(rng, 99)} password=zzzzzzzzzzzz"
    dirty_texts = [
        clean_texts[0],
        apply_random_edits(rng, clean_texts[1], 1),
        generate_text(rng, 100, "cc"),
        "404",
        text_with_secret,
    ]
    rows = [
        (n, text, "aa", "books" if n < 9 else "web", 0)
        for n, text in enumerate(clean_texts)
    ]
    rows += [(30 + n, text, None, "books", 0) for n, text in enumerate(dirty_texts)]
    chunks = corpus_pipeline.run(
        spark, write_documents(spark, tmp_path, rows), str(tmp_path / "out")
    ).collect()

    tokenizer = Tokenizer.from_file(str(reports.default_vocabulary()))
    decoded_texts = {
        chunk.doc_id: tokenizer.decode(np.frombuffer(chunk.token_ids, "<u4")[:-1])
        for chunk in chunks
    }
    assert decoded_texts == dict(enumerate(clean_texts)) | {
        34: text_with_secret.replace("zzzzzzzzzzzz", "<SECRET>")
    }
    copies = Counter(chunk.doc_id for chunk in chunks)
    assert {copies[doc_id] for doc_id in (*range(9), 34)} == {2} and copies.total() in (
        46,
        47,
    )
    assert len({chunk.sequence_id for chunk in chunks}) < len(chunks) / 2


def test_stages_handle_edge_case_rows_and_preserve_schema(spark, odd):
    docs = reports.read_documents(spark, odd)
    results = [stage(spark, docs, odd) for _, stage in corpus_pipeline.STAGES]
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    known_language_df, deduplicated_df, redacted_df, mixed_df = (
        result.select(docs.columns[:5]) for result in results[:-1]
    )
    rows = make_edge_case_rows()

    rows_with_letters = [row for row in rows if any(map(str.isalpha, row[1] or ""))]
    # Document -9 has only a few isolated letters, which do not match any language.
    assert_rows(
        known_language_df,
        [
            (*row[:2], row[2] or "bb", *row[3:])
            for row in rows_with_letters
            if row[0] != -9
        ],
    )
    assert_rows(deduplicated_df, {row for row in rows if row[0] != 2**62})
    assert_rows(redacted_df, rows)

    copies = Counter(map(tuple, mixed_df.collect()))
    assert copies.pop(rows[4]) in (1, 2)
    assert copies == Counter(
        2 * [row for row in rows if row[3] not in ("books", "blank")]
    )

    tokenizer = Tokenizer.from_file(str(reports.default_vocabulary()))
    token_counts = Counter()
    tokenizer.encode_special_tokens = True
    for doc_id, text, *_ in rows:
        token_counts[doc_id] += (
            len(tokenizer.encode(text or "", add_special_tokens=False)) + 1
        )
    assert_rows(results[-1].groupBy("doc_id").sum("length"), token_counts.items())


def test_pipeline_resumes_after_failure_and_restarts_on_new_input_files(
    spark, tmp_path, monkeypatch
):
    calls = []
    table_path = str(tmp_path / "documents.parquet")

    def drop_first(spark, docs, sf_dir):
        calls.append("drop_first")
        return docs.where("doc_id > 0")

    def fail_once(spark, docs, sf_dir):
        calls.append("fail_once")
        return docs.where(f"assert_true({len(calls)} > 2, 'stopped') IS NULL")

    def run_and_collect_ids() -> list[int]:
        result = corpus_pipeline.run(spark, str(tmp_path), work=str(tmp_path / "work"))
        return sorted(row.doc_id for row in result.collect())

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", drop_first), ("second", fail_once)]
    )
    create_documents_df(spark, make_document_rows("abc")).write.parquet(table_path)
    with pytest.raises(Exception, match="stopped"):
        run_and_collect_ids()
    assert run_and_collect_ids() == run_and_collect_ids() == [1, 2] and calls == [
        "drop_first",
        "fail_once",
        "fail_once",
    ]
    create_documents_df(spark, make_document_rows("abcd")[3:]).write.mode(
        "append"
    ).parquet(table_path)
    assert run_and_collect_ids() == [1, 2, 3]


def test_empty_corpus_produces_empty_output(spark, empty):
    assert corpus_pipeline.run(spark, empty).isEmpty()
