"""Stored tables apply each update atomically and exactly once."""

from __future__ import annotations

import uuid
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col

from creatorgauge.operators.graphs import connected_components
from creatorgauge.sources import files, scratch
from creatorgauge.sources.stores import KeyedTable, RunTable
from tests.support import assert_rows, get_final_plan, create_df

COLUMNS = {"k": "string", "v": "int"}


@pytest.fixture
def rows(spark):
    return lambda *pairs: create_df(spark, "k string, v int", pairs)


@pytest.fixture
def failing(spark):
    """Return a DataFrame whose last partition fails after the others have been written."""
    return spark.range(0, 4, 1, 4).selectExpr(
        "string(id) AS k", "IF(id < 3, 1, raise_error('lost')) AS v"
    )


def test_runs_are_isolated_and_latest_revision_replaces_previous(spark, tmp_path, rows):
    table = RunTable(spark, str(tmp_path), {"run": "int"}, COLUMNS)
    assert table.read().isEmpty()
    table.publish([1], rows(("a", 1), ("b", 1)))
    table.publish([2], rows(("a", 2)))
    table.publish([1], rows(("a", 9)))
    assert_rows(table.read(), [(1, "a", 9), (2, "a", 2)])
    table.publish([2], rows())
    assert table.holds([2]) and table.read([2]).isEmpty()


def test_failed_or_partially_committed_run_is_not_visible(
    spark, tmp_path, rows, failing
):
    table = RunTable(spark, str(tmp_path), {"run": "int"}, COLUMNS)
    with pytest.raises(SparkRuntimeException):
        table.publish([1], failing)
    table.publish([1], rows(("half", 0)))
    next(tmp_path.rglob("_SUCCESS")).unlink()
    assert not table.holds([1]) and table.read().isEmpty()
    table.publish([1], rows(("a", 1)))
    assert_rows(table.read(), [(1, "a", 1)])


@pytest.mark.parametrize("compact_after", [1, 16])
def test_upsert_applies_inserts_updates_and_deletes_exactly_once(
    spark, tmp_path, rows, failing, compact_after
):
    table = KeyedTable(spark, str(tmp_path), ["k"], COLUMNS, compact_after)
    table.upsert("first", rows(("a", 1), ("b", 1), ("c", 1)))
    initial_df = table.read()
    with pytest.raises(SparkRuntimeException):
        table.upsert("second", failing)
    table.upsert(
        "second", rows(("a", None), ("b", -1), ("d", 2)), delete_if=col("v") < 0
    )
    table.upsert("first", rows(("a", 7)))

    assert table.applied() == ["first", "second"]
    assert_rows(table.read(), [("a", None), ("c", 1), ("d", 2)])
    assert_rows(initial_df, [("a", 1), ("b", 1), ("c", 1)])
    assert len({Path(file).parent for file in table.read().inputFiles()}) == min(
        compact_after, 2
    )


def test_upsert_supports_null_keys_and_reinserting_deleted_keys(spark, tmp_path, rows):
    table = KeyedTable(spark, str(tmp_path), ["k"], COLUMNS)
    table.upsert(
        "first", rows((None, 1), ("a", 1), ("b", -1), ("c", 1)), delete_if=col("v") < 0
    )
    table.upsert("second", rows((None, 2), ("a", -1), ("c", 2)), delete_if=col("v") < 0)
    table.upsert("third", rows(("a", 3), ("c", -1)), delete_if=col("v") < 0)
    assert_rows(table.read(), [(None, 2), ("a", 3)])


def test_read_after_small_upsert_does_not_shuffle(spark, tmp_path, rows):
    table = KeyedTable(spark, str(tmp_path), ["k"], COLUMNS)
    table.upsert("bulk", spark.range(1_000).selectExpr("string(id) AS k", "id AS v"))
    table.upsert("small", rows(("7", 999)))
    assert_rows(table.read().where("v IN (7, 999)"), [("7", 999), ("999", 999)])
    assert "Exchange hashpartitioning" not in get_final_plan(table.read())


def test_upsert_rejects_path_traversal_in_change_name(spark, tmp_path, rows):
    with pytest.raises(ValueError, match="named"):
        KeyedTable(spark, str(tmp_path), ["k"], COLUMNS).upsert("../up", rows())


def make_fake_session(master, shared_folder):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(
        conf={scratch.SHARED_FOLDER_SETTING: shared_folder}, sparkContext=context
    )


def test_shared_folder_must_be_configured_on_cluster():
    assert (
        scratch.get_shared_folder(make_fake_session("yarn", "hdfs:///shared"))
        == "hdfs:///shared"
    )
    assert scratch.get_shared_folder(make_fake_session("local[2]", None))
    with pytest.raises(RuntimeError, match=scratch.SHARED_FOLDER_SETTING):
        scratch.get_shared_folder(make_fake_session("yarn", None))


def test_materialize_writes_to_shared_folder(spark, rows):
    materialized_df = scratch.materialize(rows(("a", 1)))
    shared_path = urlparse(scratch.get_shared_folder(spark)).path
    assert materialized_df.inputFiles() and all(
        urlparse(file).path.startswith(shared_path)
        for file in materialized_df.inputFiles()
    )


def test_release_deletes_only_auto_generated_scratch_paths(spark, tmp_path, rows):
    scratch_df = scratch.materialize(rows(("a", 1)))
    explicit_path_df = scratch.materialize(rows(("b", 2)), str(tmp_path / "named"))
    scratch_files = scratch_df.inputFiles()
    scratch.release(scratch_df, explicit_path_df, scratch_df, rows())
    assert not any(files.glob_paths(spark, file) for file in scratch_files)
    assert_rows(explicit_path_df, [("b", 2)])


def test_connected_components_keeps_only_final_materialization(spark):
    scratch_glob = scratch.new_scratch_path(spark, "any").rpartition("/")[0] + "/*"
    initial_count = len(files.glob_paths(spark, scratch_glob))
    assert (
        connected_components(
            spark.range(40).selectExpr("id", "id + 1 AS next"), "id", "next"
        ).count()
        == 40
    )
    assert len(files.glob_paths(spark, scratch_glob)) == initial_count + 1


def test_materialize_step_keeps_only_input_and_result(spark, rows):
    scratch_glob = scratch.new_scratch_path(spark, "any").rpartition("/")[0] + "/*"
    input_df = scratch.materialize(rows(("a", 1)))
    initial_count = len(files.glob_paths(spark, scratch_glob))
    result = scratch.materialize_step(
        lambda: scratch.materialize_step(lambda: scratch.materialize(input_df))
    )
    with pytest.raises(AttributeError):
        scratch.materialize_step(lambda: scratch.materialize(input_df).no_such_column)
    assert len(files.glob_paths(spark, scratch_glob)) == initial_count + 1
    assert_rows(result.union(input_df), [("a", 1)] * 2)


def test_materialize_bucketed_avoids_join_shuffle_and_leaves_no_catalog_table(spark):
    left_df, right_df = (
        scratch.materialize_bucketed(spark.range(n, 9).repartition(3, "id"), "id", 3)
        for n in (0, 7)
    )
    joined_df = left_df.join(right_df.hint("merge"), "id")
    assert_rows(joined_df, [(7,), (8,)])
    assert (
        "Exchange" not in get_final_plan(joined_df) and not spark.catalog.listTables()
    )


@pytest.mark.parametrize(
    ("kept", "expected"), [("true", 3), ("id > 99", 0), ("false", 0)]
)
def test_materialize_with_counts_runs_no_extra_job(spark, kept, expected):
    def run_and_count_jobs(write_fn) -> tuple[object, int]:
        spark.sparkContext.setLocalProperty(
            "spark.jobGroup.id", group_id := uuid.uuid4().hex
        )
        result = write_fn(
            spark.range(9)
            .where(kept)
            .distinct()
            .join(spark.range(9).repartition(2), "id")
        )
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return result, len(
            spark.sparkContext.statusTracker().getJobIdsForGroup(group_id)
        )

    (materialized_df, counts), job_count = run_and_count_jobs(
        lambda df: scratch.materialize_with_counts(df, large=col("id") > 5)
    )
    assert counts == {"large": expected} and materialized_df.count() == 3 * expected
    assert job_count == run_and_count_jobs(scratch.materialize)[1]
