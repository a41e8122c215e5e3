from __future__ import annotations

import random
import zlib
from collections import Counter
from functools import cache

import numpy as np
import pytest
from pyspark.sql.functions import lit

from creatorgauge.llm import language, reports
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    with_clashing_columns,
    write_documents,
)
from tests.support import assert_rows


def make_labelled_rows(count: int) -> list[tuple]:
    rng = random.Random(1)
    return [
        (n, generate_text(rng, 40, lang), lang, "web", 0)
        for n in range(count)
        for lang in [rng.choice(["aa", "bb"])]
    ]


def test_vector_cosine_similarity_approximates_trigram_similarity():
    base, half_shared, reversed_, mixed_case = language.vectorise_texts(
        ["abc def", "abc xyz", "fed cba", "DEF, Abc!"]
    )
    assert base @ half_shared / (base @ base) == pytest.approx(0.5, abs=0.06)
    assert base @ reversed_ / (base @ base) == pytest.approx(0, abs=0.06)
    assert np.array_equal(base, mixed_case)


def test_vector_covers_full_text_and_is_independent_of_batch():
    long_text = "1" * (2 * 65_536 - 2) + "abc"
    vectors = language.vectorise_texts(
        [generate_text(random.Random(0), 200_000), long_text, "", "abc"]
    )
    assert (
        np.array_equal(vectors[1], vectors[3])
        and vectors[3].any()
        and not vectors[2].any()
    )


def test_held_out_accuracy(spark, sample_data):
    sf_dir = str(sample_data / "sf0.01")
    joined_df = reports.document_languages(spark, sf_dir).join(
        reports.read_documents(spark, sf_dir), "doc_id"
    )
    rows = joined_df.drop("text").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) >= 0.98


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = [
        (n, text, lang if zlib.crc32(b"%d" % n) % 5 else "zz", *rest)
        for n, text, lang, *rest in make_labelled_rows(60)
    ]
    report = reports.document_languages(
        spark, write_documents(spark, tmp_path, rows)
    ).orderBy("doc_id")
    assert [row.lang_pred for row in report.collect()] == [
        lang for _, _, lang, *_ in make_labelled_rows(60)
    ]


def test_unknown_languages_are_dropped_and_missing_labels_filled(spark):
    rng = random.Random(2)
    model = language.train_languages(create_documents_df(spark, make_labelled_rows(40)))
    texts = [
        generate_text(rng, 30, "bb"),
        generate_text(rng, 30, "cc"),
        "123",
        None,
        "kaki",
    ]
    docs = with_clashing_columns(
        create_documents_df(
            spark, [(n, text, None, "web", 0) for n, text in enumerate(texts)]
        )
    )
    filtered_df = language.keep_known_languages(docs, model)
    assert filtered_df.columns == docs.columns
    assert {row.doc_id: row.lang for row in filtered_df.collect()} == {0: "bb", 4: "aa"}
    empty_model = language.train_languages(docs)
    assert {
        row.doc_id for row in language.keep_known_languages(docs, empty_model).collect()
    } == {0, 1, 4}


def test_many_languages_are_scored_in_blocks(spark):
    rng = random.Random(4)
    texts = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=20)) for _ in range(999)
    ]
    rows = [
        (n, text, f"l{n:03d}", "web", 0) for n, text in enumerate([*texts, texts[0]])
    ]
    model = language.train_languages(create_documents_df(spark, rows, 1))
    assert [len(block.languages) for block in model.blocks()] == [256, 256, 256, 232]
    unlabelled_df = create_documents_df(
        spark, [*rows, (None, "42", None, None, 0)]
    ).withColumn("lang", lit(None).cast("string"))
    filtered_df = language.keep_known_languages(
        with_clashing_columns(unlabelled_df), model
    )
    assert_rows(
        filtered_df.select("doc_id", "lang"),
        [(n, f"l{n % 999:03d}") for n in range(1_000)],
    )


@cache
def bound_naively(trigram: str) -> np.ndarray:
    letter_vectors = 1 - 2 * np.unpackbits(
        language._letter_bits(np.array(list(map(ord, trigram)))), axis=1
    ).astype(np.int8)
    return (
        np.roll(letter_vectors[0], 16)
        * np.roll(letter_vectors[1], 8)
        * letter_vectors[2]
    )


def reference_trigram_vector(
    texts: list[str | None], segment_length: int = 10**9
) -> np.ndarray:
    """Return one L2-normalized vector for `texts`, counting trigrams per segment of `segment_length` characters."""
    counts = Counter()
    for text in texts:
        letters = "".join(
            char if char.isalpha() else "\0" for char in f" {text or ''} ".lower()
        )
        starts = (
            start for start in range(len(letters) - 2) if letters[start + 1].isalpha()
        )
        counts.update(
            (start // segment_length, letters[start : start + 3]) for start in starts
        )
    vector = sum(
        (
            np.rint(8 * count**0.5) * bound_naively(trigram)
            for (_, trigram), count in counts.items()
        ),
        np.zeros(1),
    )
    return vector / (np.linalg.norm(vector) or 1)


def test_report_matches_reference_implementation(spark, sample_data, odd):
    sample_dir = sample_data / "sf0.001"
    for sf_dir, rows in (
        (str(sample_dir), read_sample_rows(sample_dir)),
        (odd, make_edge_case_rows()),
    ):
        train_rows = [
            row for row in rows if row[0] is not None and zlib.crc32(b"%d" % row[0]) % 5
        ]
        languages = sorted({row[2] for row in train_rows} - {None})
        prototypes = {
            lang: reference_trigram_vector(
                [row[1] for row in train_rows if row[2] == lang]
            )
            for lang in languages
        }
        expected = []
        for row in rows:
            vector = reference_trigram_vector([row[1]], 65_536)
            cosines = {
                lang: float(vector @ prototype)
                for lang, prototype in prototypes.items()
                if vector.any() and prototype.any()
            }
            predicted_lang = max(cosines, key=cosines.get, default="und")
            expected.append(
                (
                    row[0],
                    row not in train_rows,
                    predicted_lang,
                    max(cosines.get(predicted_lang, 0.0), 0.0),
                )
            )
        assert_rows(reports.document_languages(spark, sf_dir), expected)


def test_report_handles_edge_case_and_empty_tables(spark, odd, empty):
    rows = reports.document_languages(spark, odd).collect()
    assert len(rows) == len(make_edge_case_rows()) and all(
        0 <= row.score <= 1 for row in rows
    )
    assert {row.doc_id for row in rows if row.lang_pred == "und"} == {1, 2, 3, 4, None}
    assert reports.document_languages(spark, empty).isEmpty()
