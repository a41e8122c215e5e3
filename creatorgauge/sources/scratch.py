"""Scratch storage for intermediate results in the shared folder set by `spark.checkpoint.dir`."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar
from functools import lru_cache
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count_if

from creatorgauge.session import default_setting
from creatorgauge.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Scratch paths generated and written by this module. Only these can be released.
_scratch_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
# Scratch copies owned by the step that the current thread is building, if any.
_step_copies: ContextVar[list[DataFrame]] = ContextVar("step_copies")


def is_local_mode(spark: SparkSession) -> bool:
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to the system temp directory in local mode only."""
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir and not is_local_mode(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return checkpoint_dir or tempfile.gettempdir()


@lru_cache(maxsize=1)
def _get_session_folder(spark: SparkSession) -> str:
    return files.make_temporary_folder(spark, get_shared_folder(spark), "creatorgauge")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder. Its contents are deleted when the application exits."""
    return f"{_get_session_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def _enable_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Enable shuffle file cleanup after each write, unless the session explicitly disables it."""
    return default_setting(spark, _SHUFFLE_CLEANUP_SETTING, "true")


def _register_copy(materialized_df: DataFrame, path: str) -> None:
    _scratch_paths[materialized_df] = path
    _step_copies.get([]).append(materialized_df)


def materialize(
    rows: DataFrame, path: str | None = None, partition_by: str | None = None
) -> DataFrame:
    """Write `rows` as Parquet to a new `path` (a scratch path by default) and read it back.

    The copy survives executor loss, truncates the lineage, and gives Spark accurate size statistics for
    choosing between broadcast and shuffle joins. Filters on `partition_by` use partition pruning.
    """
    spark = rows.sparkSession
    target_path = path or new_scratch_path(spark, "step")
    with _enable_shuffle_cleanup(spark):
        rows.write.parquet(target_path, partitionBy=partition_by)
    materialized_df = spark.read.schema(rows.schema).parquet(target_path)
    if not path:
        _register_copy(materialized_df, target_path)
    return materialized_df


def materialize_with_counts(
    rows: DataFrame, **conditions: Column
) -> tuple[DataFrame, dict[str, int]]:
    """Materialize `rows` and count the matches for each condition during the write, without an extra job."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(
            observation,
            *[
                count_if(condition).alias(name)
                for name, condition in conditions.items()
            ],
        )
    )
    return materialized_df, observation.get


@contextmanager
def _track_copies(copies: list[DataFrame]) -> Iterator[None]:
    token = _step_copies.set(copies)
    try:
        yield
    finally:
        _step_copies.reset(token)


def materialize_step(
    step: Callable[[], DataFrame], path: str | None = None
) -> DataFrame:
    """Materialize the result of `step` and release its intermediate scratch copies, even on failure."""
    copies: list[DataFrame] = []
    try:
        with _track_copies(copies):
            df = step()
        return materialize(df, path)
    finally:
        release(*copies)


def _detach_from_catalog(spark: SparkSession, table_name: str) -> DataFrame:
    """Drop an external table and return its DataFrame. The files remain, and the DataFrame keeps its bucketing metadata."""
    df = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return df


def materialize_bucketed(
    rows: DataFrame, bucket_key: str, num_buckets: int, path: str | None = None
) -> DataFrame:
    """Materialize `rows` bucketed and sorted by `bucket_key`. Identically bucketed copies join without a shuffle.

    `rows` should already be hash-partitioned by `bucket_key` into `num_buckets` partitions, giving one file per bucket.
    """
    spark = rows.sparkSession
    target_path = path or new_scratch_path(spark, "sorted")
    table_name = f"sorted_{uuid.uuid4().hex}"
    with _enable_shuffle_cleanup(spark):
        rows.write.bucketBy(num_buckets, bucket_key).sortBy(bucket_key).saveAsTable(
            table_name, format="parquet", path=target_path
        )
    materialized_df = _detach_from_catalog(spark, table_name)
    if not path:
        _register_copy(materialized_df, target_path)
    return materialized_df


def read_bucketed(
    spark: SparkSession, path: str, schema: str, bucket_key: str, num_buckets: int
) -> DataFrame:
    """Read `materialize_bucketed` output from any application. `bucket_key` and `num_buckets` must match the write."""
    table_name = f"sorted_{uuid.uuid4().hex}"
    bucket_clause = f"CLUSTERED BY ({bucket_key}) SORTED BY ({bucket_key}) INTO {num_buckets} BUCKETS"
    spark.sql(
        f"CREATE TABLE {table_name} ({schema}) USING parquet {bucket_clause} LOCATION :path",
        {"path": path},
    )
    return _detach_from_catalog(spark, table_name)


def release(*copies: DataFrame) -> None:
    """Delete scratch copies that will not be read again. Any other DataFrame is ignored."""
    for df in copies:
        if path := _scratch_paths.pop(df, None):
            files.remove_folder(df.sparkSession, path)
