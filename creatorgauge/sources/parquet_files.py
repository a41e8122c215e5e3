"""Read Parquet files whose schemas differ from the declared schema and from each other.

Upstream schemas drift: ID columns become integers, and counters with hidden values become doubles.
A scan supports only one schema, so files are grouped by footer schema, and each group is read with
its stored types and then conformed. Filters are still pushed down to every scan.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Container, Iterable, Mapping, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest
from pyspark.sql.types import StructType

from creatorgauge.operators.joins import union_by_name
from creatorgauge.session import run_concurrently
from creatorgauge.sources.feeds import conform_to_schema, require_columns
from creatorgauge.sources.files import from_uri, literal_pattern
from creatorgauge.sources.quarantine import (
    Quarantine,
    UnreadableFileError,
    get_root_cause,
)
from creatorgauge.sources.schemas import COLUMNS, to_ddl

# Maximum number of footers to read on the driver. Larger batches use distributed schema merging.
DIRECT_FOOTERS = 256

# Parquet writes a checksum for each page but does not verify it on read by default.
PAGE_CHECKSUM_OPTIONS = {"parquet.page.verify-checksum.enabled": "true"}


def count_with_forced_decode(columns: Iterable[str]) -> Column:
    """Return a row count expression that forces the scan to decode `columns`. A plain count reads only footers."""
    return greatest(count("*"), *map(count, columns))


class _FooterSchemaReader:
    """Reads the footer types of the columns in `names`. Others are dropped first, as Spark may not support their types."""

    def __init__(self, spark: SparkSession, names: Container[str]) -> None:
        self._spark = spark
        self._names = names
        self._settings = spark._jsc.hadoopConfiguration()
        self._read_footer = self._java(
            "org.apache.parquet.hadoop.ParquetFileReader"
        ).readFooter
        self._path = self._java("org.apache.hadoop.fs.Path")
        self._converted: dict[str, StructType] = {}
        self.errors: dict[str, str] = {}

    def _java(self, class_name: str):
        return getattr(self._spark._jvm, class_name)

    def _convert(self, parquet_schema) -> StructType:
        fields = [
            field
            for field in parquet_schema.getFields().toArray()
            if field.getName() in self._names
        ]
        converter = self._java(
            "org.apache.spark.sql.execution.datasources.parquet.ParquetToSparkSchemaConverter"
        )
        spark_schema = converter(
            self._spark._jsparkSession.sessionState().conf()
        ).convert(self._java("org.apache.parquet.schema.MessageType")("row", fields))
        return StructType.fromJson(json.loads(spark_schema.json()))

    def _schema(self, file: str) -> StructType | None:
        try:
            parquet_schema = (
                self._read_footer(self._settings, self._path(file))
                .getFileMetaData()
                .getSchema()
            )
        except (PySparkException, Py4JJavaError) as error:
            self.errors[file] = get_root_cause(error)
            return None
        if (cache_key := parquet_schema.toString()) not in self._converted:
            self._converted[cache_key] = self._convert(parquet_schema)
        return self._converted[cache_key]

    def schemas(self, files: Sequence[str]) -> list[StructType | None]:
        """Return a compatible schema per file, or None if unreadable. Large batches that fail to merge are bisected."""
        if len(files) == 1:
            return [self._schema(files[0])]
        if len(files) <= DIRECT_FOOTERS:
            return run_concurrently(self._spark, self._schema, files)
        try:
            reader = self._spark.read.options(
                mergeSchema=True, ignoreCorruptFiles=False
            )
            merged_schema = reader.parquet(*map(literal_pattern, files)).schema
        except (PySparkException, Py4JJavaError):
            midpoint = len(files) // 2
            return self.schemas(files[:midpoint]) + self.schemas(files[midpoint:])
        return [
            StructType([field for field in merged_schema if field.name in self._names])
        ] * len(files)


class TableFiles:
    """Reader for the Parquet files of `table` at `paths`. Only these files' footers are read on construction.

    `stored_names` maps declared column names to the names used in the files or partition folders.
    An unreadable footer raises `UnreadableFileError`. If `quarantine` is set, all rows are decoded once
    up front, and any file with a read error is reported and skipped entirely. `left_out` maps each
    skipped file to its error.
    """

    def __init__(
        self,
        spark: SparkSession,
        table: str,
        paths: Sequence[str],
        stored_names: Mapping[str, str] | None = None,
        quarantine: Quarantine | None = None,
        **options: str,
    ) -> None:
        self._spark = spark
        self._table = table
        self._options = PAGE_CHECKSUM_OPTIONS | options if paths else {}
        self._declared = {
            (stored_names or {}).get(name, name): dtype
            for name, dtype in COLUMNS[table].items()
        }
        self._as_declared = self._reader(to_ddl(self._declared)).parquet(*paths)
        self._layouts, self.left_out = self._inspect(
            sorted(map(from_uri, self._as_declared.inputFiles()))
        )
        if quarantine:
            self.left_out |= self._damaged()
            quarantine.add(table, self.left_out)
        elif self.left_out:
            raise UnreadableFileError(table, *min(self.left_out.items()))

    def _reader(self, schema_ddl: str, **options: str):
        return self._spark.read.schema(schema_ddl).options(**self._options | options)

    def _inspect(self, files: Sequence[str]) -> tuple[dict[str, str], dict[str, str]]:
        """Return the read schemas (as DDL) and the footer read errors, both keyed by file."""
        # Timestamps are always read with the declared type, which converts timezone-aware values to UTC.
        footer_reader = _FooterSchemaReader(
            self._spark,
            {
                name
                for name, dtype in self._declared.items()
                if dtype != "timestamp_ntz"
            },
        )
        schemas_by_file = {
            file: to_ddl(
                self._declared
                | {field.name: field.dataType.simpleString() for field in schema}
            )
            for file, schema in zip(files, footer_reader.schemas(files))
            if schema is not None
        }
        return schemas_by_file, footer_reader.errors

    def _scans(self, **options: str) -> dict[str, DataFrame]:
        """Return one DataFrame per distinct schema, keyed by the path of its first file."""
        files_by_schema = defaultdict(list)
        for file, schema_ddl in self._layouts.items():
            if file not in self.left_out:
                files_by_schema[schema_ddl].append(file)
        return {
            files[0]: self._reader(schema_ddl, **options).parquet(
                *map(literal_pattern, files)
            )
            for schema_ddl, files in files_by_schema.items()
        }

    def _damaged(self) -> dict[str, str]:
        """Return the read error for each file that has a valid footer but corrupt data.

        With `ignoreCorruptFiles`, Spark silently stops reading a file at the first error, so a file is
        suspect if it yields fewer rows than its footer reports. Only those files are re-read, to
        capture their errors and rule out transient failures.
        """
        if not self._layouts:
            return {}
        file_col = col("_metadata.file_path").alias("file")
        counts_df = union_by_name(
            scan_df.groupBy(file_col).agg(count_expr.alias("rows"))
            for count_expr, ignore_corrupt in (
                (count("*"), "false"),
                (-count_with_forced_decode(self._declared), "true"),
            )
            for scan_df in self._scans(ignoreCorruptFiles=ignore_corrupt).values()
        )
        mismatched_df = (
            counts_df.groupBy("file")
            .agg(F.sum("rows").alias("lost"))
            .where("lost <> 0")
        )
        suspect_files = [from_uri(row.file) for row in mismatched_df.collect()]
        errors = zip(
            suspect_files,
            run_concurrently(self._spark, self._read_error, suspect_files),
        )
        return {file: error for file, error in errors if error}

    def _read_error(self, file: str) -> str | None:
        df = self._reader(self._layouts[file], ignoreCorruptFiles="false").parquet(
            literal_pattern(file)
        )
        try:
            df.write.format("noop").mode("append").save()
        except (PySparkException, Py4JJavaError) as error:
            if "FAILED_READ_FILE" not in str(error):
                raise
            return get_root_cause(error)
        return None

    def require_columns(self) -> None:
        """Raise if a declared column is missing, as it would read as null. Only the first readable file is checked."""
        if first_file := min(self._layouts.keys() - self.left_out, default=None):
            sample_df = self._spark.read.options(**self._options).parquet(
                literal_pattern(first_file)
            )
            require_columns(sample_df, self._declared, self._table)

    def rows(self, **extra_columns: Column) -> DataFrame:
        """Return the rows in the declared schema; see `conform_to_schema`. `extra_columns` may reference `_metadata`."""
        alias_exprs = [
            f"{stored_name} AS {name}"
            for stored_name, name in zip(self._declared, COLUMNS[self._table])
        ]

        def project_columns(scan_df: DataFrame) -> DataFrame:
            return (
                scan_df.withColumns(extra_columns) if extra_columns else scan_df
            ).selectExpr(*alias_exprs, *extra_columns)

        if not self.left_out and set(self._layouts.values()) <= {
            to_ddl(self._declared)
        }:
            return project_columns(self._as_declared)
        scans = self._scans() or {"no file": self._as_declared.where("false")}
        return union_by_name(
            conform_to_schema(
                project_columns(scans[file]),
                self._table,
                f"{self._table} in {file}",
                extra_columns,
            )
            for file in scans
        )


def read_table(spark: SparkSession, table: str, paths: Sequence[str]) -> DataFrame:
    """Read the Parquet files at `paths` and conform them to the declared schema of `table`."""
    return TableFiles(spark, table, paths).rows()
