"""Small tables of synthetic embeddings for the tests."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

# Names that the operators and reports use for their output and intermediate columns.
CLASHING_COLUMN_NAMES = "whitened code error decoded deviation place cell value length count n component a.b".split()


def create_vectors_df(
    spark: SparkSession, vectors: Iterable[Sequence | None], dtype: str = "double"
) -> DataFrame:
    return create_df(
        spark, f"vec_id long, embedding array<{dtype}>", enumerate(vectors)
    ).repartition(3)


def write_embeddings(
    spark: SparkSession, folder: Path, rows: Iterable[Sequence]
) -> str:
    """Write an embeddings table with extra columns that have clashing names, and return the input folder."""
    df = create_df(
        spark, "vec_id long, embedding array<float>, label int", rows
    ).repartition(3)
    df.withColumns(dict.fromkeys(CLASHING_COLUMN_NAMES, lit("x"))).write.parquet(
        str(folder / "embeddings.parquet")
    )
    return str(folder)


def read_sample_embeddings(folder: Path) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(folder / "embeddings.parquet").to_pylist()
    ]


def make_edge_case_embeddings() -> tuple[list[tuple], list[tuple]]:
    """Return valid rows (including ties, duplicates, and null IDs and labels) and rows with invalid vectors."""
    vectors = (
        np.random.default_rng(3).normal(0, 0.01, (330, 12)).astype(np.float32).tolist()
    )
    valid = [
        (3 * index - 40, vector, [None, 1, 2][index % 3])
        for index, vector in enumerate(vectors)
    ]
    valid += [
        valid[0],
        valid[0],
        (-37, vectors[9], 7),
        (None, vectors[2], None),
        (2**62, [0.0] * 12, 1),
    ]
    invalid_vectors = [
        [*vectors[0][1:], value]
        for value in (None, math.nan, math.inf, -math.inf, 3e38)
    ]
    return valid, [
        (-99, vector, 5)
        for vector in [None, [], [0.5], [0.5] * 50_000, *invalid_vectors]
    ]


def quantize_embeddings(rows: Iterable[tuple], offset: int = 0) -> np.ndarray:
    return np.array(
        [
            [math.floor(1024 * value) + offset for value in vector]
            for _, vector, _ in rows
        ]
    )
