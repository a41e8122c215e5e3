"""Plain Parquet output tables with atomic updates.

Every update is written to a new numbered folder and is committed only once Spark has written its
`_SUCCESS` marker. Nothing is overwritten, renamed or deleted, so this is safe on object stores and
with concurrent readers. Each table supports only one writer at a time.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from creatorgauge.sources import files
from creatorgauge.sources.schemas import to_ddl

_SUCCESS_MARKER = "/_SUCCESS"
_FULL_COPY = "full.copy"


def list_committed_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted folders that match a glob pattern and contain a `_SUCCESS` marker."""
    return [
        path.removesuffix(_SUCCESS_MARKER)
        for path in files.glob_paths(spark, pattern + _SUCCESS_MARKER)
    ]


def next_numbered_folder(spark: SparkSession, prefix: str) -> str:
    """Return the folder path after the highest-numbered one, committed or not, zero-padded to sort numerically."""
    used_numbers = [
        int(path.rpartition("=")[2]) for path in files.glob_paths(spark, f"{prefix}=*")
    ]
    return f"{prefix}={max(used_numbers, default=0) + 1:08d}"


def create_metadata_df(
    spark: SparkSession, rows: Sequence[Sequence], columns: dict[str, str]
) -> DataFrame:
    """Create a single-partition DataFrame from driver-side metadata about files or periods."""
    schema = StructType.fromDDL(to_ddl(columns))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(columns, row, strict=True)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(arrow_table, schema).coalesce(1)


def _write_with_success_marker(df: DataFrame, folder: str) -> None:
    df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).parquet(
        folder
    )


def _cast_columns(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    return df.selectExpr(
        *[f"CAST(`{name}` AS {dtype}) AS `{name}`" for name, dtype in columns.items()]
    )


def _read_folders(
    spark: SparkSession, root: str, folders: Sequence[str], columns: dict[str, str]
) -> DataFrame:
    """Read the given Parquet folders under `root`, or return an empty DataFrame if there are none."""
    if not folders:
        null_exprs = [
            f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in columns.items()
        ]
        return spark.range(0).selectExpr(*null_exprs).limit(0)
    reader = spark.read.schema(to_ddl(columns)).options(basePath=root)
    return _cast_columns(reader.parquet(*folders), columns)


@dataclass(frozen=True)
class RunTable:
    """A table appended to one run at a time, partitioned by the `run_columns` that identify a run.

    Republishing a run adds a revision, and `read` returns only the latest revision of each run.
    """

    spark: SparkSession
    root: str
    run_columns: dict[str, str]
    columns: dict[str, str]

    def _folder(self, run_key: Sequence[object]) -> str:
        partition_dirs = [
            f"{name}={value}"
            for name, value in zip(self.run_columns, run_key, strict=True)
        ]
        return f"{self.root}/{'/'.join(partition_dirs)}"

    def holds(self, run_key: Sequence[object]) -> bool:
        return bool(
            list_committed_folders(self.spark, f"{self._folder(run_key)}/revision=*")
        )

    def publish(self, run_key: Sequence[object], df: DataFrame) -> None:
        folder = next_numbered_folder(self.spark, f"{self._folder(run_key)}/revision")
        _write_with_success_marker(_cast_columns(df, self.columns), folder)

    def read(self, run_key: Sequence[object] | None = None) -> DataFrame:
        """Read the latest revision of one run, or of every run if `run_key` is omitted."""
        pattern = self._folder(run_key or ["*"] * len(self.run_columns))
        revisions = list_committed_folders(self.spark, f"{pattern}/revision=*")
        latest_by_run = {folder.rpartition("/")[0]: folder for folder in revisions}
        columns = self.run_columns | self.columns
        return _read_folders(
            self.spark, self.root, list(latest_by_run.values()), columns
        )


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per key, updated by upserts that apply exactly once per change ID.

    An upsert writes only the changed rows as a delta. Once `compact_after` deltas have accumulated,
    they are compacted into a full snapshot to keep reads fast.
    """

    spark: SparkSession
    root: str
    keys: Sequence[str]
    columns: dict[str, str]
    compact_after: int = 8

    def _versions(self) -> list[tuple[str, str]]:
        folders = list_committed_folders(self.spark, f"{self.root}/version=*/change=*")
        return [(folder.rpartition("=")[2], folder) for folder in folders]

    def _live_folders(self) -> list[str]:
        live_folders: list[str] = []
        for change_id, folder in self._versions():
            live_folders = (
                [folder] if change_id == _FULL_COPY else [*live_folders, folder]
            )
        return live_folders

    def _add_version(self, change_id: str, df: DataFrame, is_deleted: Column) -> None:
        version_folder = next_numbered_folder(self.spark, f"{self.root}/version")
        flagged_df = _cast_columns(
            df.withColumn("_deleted", is_deleted),
            self.columns | {"_deleted": "boolean"},
        )
        _write_with_success_marker(flagged_df, f"{version_folder}/change={change_id}")

    def _newest_rows(self, folders: Sequence[str]) -> DataFrame:
        """Return the latest row for each key across `folders`, including tombstones."""
        stored_columns = self.columns | {"_deleted": "boolean", "version": "int"}
        df = _read_folders(self.spark, self.root, folders, stored_columns)
        if len(folders) <= 1:
            return df
        values = struct(*[name for name in stored_columns if name not in self.keys])
        latest_df = df.groupBy(*self.keys).agg(
            max_by(values, "version").alias("_newest")
        )
        return latest_df.select(*self.keys, "_newest.*")

    def applied(self) -> list[str]:
        """Return the change IDs of the committed upserts, oldest first."""
        return [
            change_id for change_id, _ in self._versions() if change_id != _FULL_COPY
        ]

    def upsert(
        self, change_id: str, df: DataFrame, delete_if: Column | None = None
    ) -> None:
        """Insert or replace the rows of `df`, one per key, and delete the keys of rows matching `delete_if`.

        The upsert is skipped if `change_id` has already been applied.
        """
        if not re.fullmatch(r"[\w-]+", change_id):
            raise ValueError(
                f"a change is named with letters, digits, _ and -, not {change_id!r}"
            )
        if change_id not in self.applied():
            self._add_version(
                change_id, df, lit(False) if delete_if is None else delete_if
            )
        if len(self._live_folders()) > self.compact_after:
            self._add_version(_FULL_COPY, self.read(), lit(False))

    def read(self) -> DataFrame:
        """Return a snapshot of the table. Later upserts do not affect the returned DataFrame.

        The oldest live folder holds most rows and is only anti-joined with the keys changed since. Filters
        are therefore pushed down to its files, and it is not shuffled while those keys fit in a broadcast.
        """
        folders = self._live_folders()
        df = self._newest_rows(folders[:1])
        if len(folders) > 1:
            delta_df = self._newest_rows(folders[1:])
            join_condition = [df[key].eqNullSafe(delta_df[key]) for key in self.keys]
            df = df.join(delta_df, join_condition, "left_anti").unionByName(delta_df)
        return df.where("_deleted IS NOT TRUE").select(*self.columns)
