from __future__ import annotations

import pytest
from pyspark.sql import SparkSession

from tests.llm.corpus import make_edge_case_rows, write_documents


@pytest.fixture(scope="session")
def odd(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_documents(spark, tmp_path_factory.mktemp("odd"), make_edge_case_rows())


@pytest.fixture(scope="session")
def empty(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_documents(spark, tmp_path_factory.mktemp("empty"), [])
