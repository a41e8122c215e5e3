"""Small synthetic text corpora for the tests."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tests.support import create_df

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {
    "aa": "ka ki ko mu na ri ta to shi yo wa ne".split(),
    "bb": "brz czy dzi ów ść prze wie nych ego ła szcz ię".split(),
    "cc": "да но ре ски ва ли то пр ой же му ст".split(),
}
# Names that the operators use for their intermediate columns.
CLASHING_COLUMN_NAMES = """key value row document digest cell tile head site block rank size place part weight start host
                   count identifiers prediction changed cuts payload original component _key_hash a.b""".split()


def generate_text(rng: random.Random, num_words: int, lang: str = "aa") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Return `text` with random words replaced, inserted or deleted."""
    words = text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = generate_text(
            rng, rng.randint(0, 1)
        ).split()
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_document_rows(texts: Iterable[str | None]) -> list[tuple]:
    return [
        (doc_id, text, "aa", "web", text and len(text) or 0)
        for doc_id, text in enumerate(texts)
    ]


def create_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], num_partitions: int = 3
) -> DataFrame:
    return create_df(spark, SCHEMA, rows).repartition(num_partitions)


def with_clashing_columns(docs_df: DataFrame) -> DataFrame:
    return docs_df.withColumns(
        {name: create_map(lit(1), lit(name)) for name in CLASHING_COLUMN_NAMES}
    )


def write_documents(spark: SparkSession, folder: Path, rows: Iterable[Sequence]) -> str:
    """Write a documents table with extra columns that have clashing names, and return the input folder."""
    with_clashing_columns(create_documents_df(spark, rows)).write.parquet(
        str(folder / "documents.parquet")
    )
    return str(folder)


def read_sample_rows(folder: Path) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(folder / "documents.parquet").to_pylist()
    ]


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, blank and very long texts, ties, and duplicate rows and IDs."""
    rng = random.Random(5)
    duplicate_text = generate_text(rng, 90)
    tied_text = generate_text(rng, 80, "bb")
    return [
        (1, None, "aa", "web", None),
        (2, "", "aa", "web", 0),
        (3, " \t\r\n\x0b\x0c ", None, "blank", 7),
        (4, "12 + 30 = 42", "bb", None, 12),
        (5, generate_text(rng, 30_000), "aa", "books", None),
        (6, duplicate_text, "aa", "web", len(duplicate_text)),
        (6, duplicate_text, "aa", "web", len(duplicate_text)),
        (7, generate_text(rng, 70), "aa", "Web", 1),
        (7, generate_text(rng, 75, "bb"), "bb", "web", 1),
        (8, tied_text, "bb", "é", len(tied_text)),
        (2**62, tied_text, None, None, len(tied_text)),
        (-9, "x y \U0001f600 \x00 <|endoftext|> İ z", "aa", "", 1),
        (None, generate_text(rng, 60), "aa", "web", 1),
        (None, None, None, None, None),
    ]
