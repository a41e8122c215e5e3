"""Lossless reading and writing of UTF-8 CSV files with RFC 4180 quoting."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    # Defaults to the NUL character, which the reader would then drop when adjacent to a quote.
    "charToEscapeQuoteEscaping": '"',
}


def write_csv(df: DataFrame, folder: str) -> None:
    """Write CSV files to a new folder, encoding nulls as empty fields and empty strings as `""`."""
    whitespace_options = {
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    df.write.options(**_CSV_OPTIONS, **whitespace_options).csv(folder)


def read_csv(spark: SparkSession, folder: str, schema: StructType | str) -> DataFrame:
    """Read files written by `write_csv`, failing on any header or value that does not match `schema`."""
    # Spark reads any field equal to `nullValue` as null, which by default includes quoted empty strings.
    # A sentinel that never occurs in the data ensures only unquoted empty fields become null.
    null_sentinel = uuid.uuid4().hex
    return spark.read.options(
        **_CSV_OPTIONS,
        multiLine=True,
        nullValue=null_sentinel,
        enforceSchema=False,
        mode="FAILFAST",
    ).csv(folder, schema=schema)
