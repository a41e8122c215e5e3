"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import io
import itertools
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from creatorgauge.sources.schemas import COLUMNS, get_table_schema

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
SPARK_TYPES = {
    "VARCHAR": "string",
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def write_file(
    path: Path, name: str, rows: Iterable[Mapping], **options: object
) -> Path:
    """Write one Parquet file using the named table's schema. Missing columns default to null."""
    schema = pa.schema(
        {column: ARROW_TYPES[dtype] for column, dtype in COLUMNS[name].items()}
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path, **options)
    return path


def add_file(folder: Path, name: str, rows: Iterable[Mapping]) -> Path:
    """Add a sequentially numbered part file to a table's directory."""
    table_dir = folder / f"{name}.parquet"
    return write_file(
        table_dir / f"part-{len(list(table_dir.glob('*')))}.parquet", name, rows
    )


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables to `folder`. Unspecified tables are written empty."""
    for name in COLUMNS:
        add_file(folder, name, tables.get(name, []))
    return str(folder)


def create_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a small DataFrame from tuples and a DDL schema string."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def table(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    """Create a DataFrame with the named input table's schema. Missing columns default to null."""
    return create_df(
        spark,
        get_table_schema(name),
        [[row.get(column) for column in COLUMNS[name]] for row in rows],
    )


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in changed}
    for name, value in changed.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


class Stop(Exception):
    """Raised to simulate an application crash partway through an operation."""


@contextmanager
def stopping(owner: object, name: str, at_call: int = 1) -> Iterator[None]:
    """Patch a function to raise `Stop` from call `at_call` onward, so cleanup calls also fail."""
    original = getattr(owner, name)
    call_counter = itertools.count(1)

    def crash_or_delegate(*args: object, **kwargs: object) -> object:
        if next(call_counter) >= at_call:
            raise Stop
        return original(*args, **kwargs)

    with patch.object(owner, name, crash_or_delegate):
        yield


def get_initial_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def get_final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return get_initial_plan(df).partition("== Initial Plan ==")[0]


def run_sql(
    folder: str | Path, query: str
) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a query in DuckDB and return its (column name, Spark type) pairs and rows."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
            )
        result = connection.sql(query)
        dtypes = [SPARK_TYPES.get(str(dtype), str(dtype)) for dtype in result.types]
        return list(zip(result.columns, dtypes)), result.fetchall()


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first so that floating-point error cannot misalign the compared rows."""
    exact_values = ["" if isinstance(value, float) else repr(value) for value in row]
    return exact_values, [value for value in row if isinstance(value, float)]


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other


def assert_rows(df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that `df` has exactly the expected rows, in any order, within floating-point tolerance."""
    actual_rows = sorted(map(tuple, df.collect()), key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(df: DataFrame, folder: str | Path, query: str) -> int:
    """Assert that `df` matches the query's column names, types and rows, and return the row count."""
    expected_dtypes, expected_rows = run_sql(folder, query)
    assert df.dtypes == expected_dtypes, f"got {df.dtypes}, expected {expected_dtypes}"
    assert_rows(df, expected_rows)
    return len(expected_rows)
