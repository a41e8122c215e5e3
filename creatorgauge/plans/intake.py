"""Ingestion jobs for snapshot files, handling late, duplicate, corrected and corrupt deliveries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit, substring_index

from creatorgauge.functions import ColumnOrName
from creatorgauge.operators.joins import union_by_name
from creatorgauge.periods import Period
from creatorgauge.session import run_concurrently
from creatorgauge.sources import files
from creatorgauge.sources.folders import PeriodFolders
from creatorgauge.sources.parquet_files import TableFiles
from creatorgauge.sources.quarantine import (
    Quarantine,
    UnreadableFileError,
    naming_unreadable_files,
)
from creatorgauge.sources.schemas import (
    SNAPSHOT_TABLES,
    to_ddl,
    get_most_granular_id_column,
    get_table_schema,
)
from creatorgauge.sources.scratch import new_scratch_path
from creatorgauge.sources.stores import create_metadata_df
from creatorgauge.sources.tables import table_path
from creatorgauge.sources.writing import write_partitioned

_INTAKE_REPORT_SCHEMA = {
    "table_name": "string",
    "period": "string",
    **dict.fromkeys(["rows_added", "row_cnt", "key_cnt"], "bigint"),
}
_SKIPPED_FILES_SCHEMA = {"file": "string", "error": "string"}
_QUARANTINE_REVIEW_SCHEMA = dict.fromkeys(
    ["table_name", "period", "file", "status", "error"], "string"
)


def take_in_snapshots(
    spark: SparkSession,
    *,
    inboxes: str,
    skip_unreadable: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Ingest new and changed files from `<inboxes>/<table>.parquet` into the store `<output>/<table>/<period>`.

    Run after every delivery. The job discovers files, ingests each exactly once however late it
    arrives, and writes only the periods whose rows change, so its cost does not grow with history.
    Rows are not deduplicated, but a redelivered file replaces its own earlier rows. Rows with
    neither a week nor a load time belong to no snapshot and are dropped. Rerun the job if it is
    interrupted. Scoring jobs read the store through `PeriodFolders`.

    Returns one row per table and stored period with `rows_added` (this run), `row_cnt` (total) and
    `key_cnt` (distinct posts, or distinct accounts for tables without posts).
    """
    root = output or new_scratch_path(spark, "snapshot-store")
    store = PeriodFolders(
        spark,
        root,
        quarantine=Quarantine.of_output(spark, root) if skip_unreadable else None,
    )
    if not files.is_folder(spark, inboxes):
        raise FileNotFoundError(inboxes)

    def ingest_table(table: str) -> list[tuple]:
        inbox = table_path(inboxes, table)
        rows_added = store.take_in(table, inbox) if files.exists(spark, inbox) else {}
        period_counts = PeriodFolders(spark, root).sizes(table)
        return [
            (table, str(period), rows_added.get(period, 0), *counts)
            for period, counts in period_counts.items()
        ]

    report_rows = [
        row
        for table_rows in run_concurrently(spark, ingest_table, SNAPSHOT_TABLES)
        for row in table_rows
    ]
    return create_metadata_df(spark, sorted(report_rows), _INTAKE_REPORT_SCHEMA)


def audit_snapshot_store(
    spark: SparkSession, *, store: str, repair: bool = False
) -> DataFrame:
    """Reconcile per-file row counts in a `take_in_snapshots` store against those recorded at ingestion.

    Ingestion never rereads an unchanged file, so rows later lost from the store or duplicated by a
    bad restore would otherwise go undetected. Returns one row per table and `source_file` with
    `recorded_cnt`, `stored_cnt` and a `status`: "complete", "short", "surplus", or "unrecorded" for
    rows that bypassed ingestion. With `repair`, a short or surplus file is reprocessed by the next
    ingestion run that finds it in the inbox.

    An unreadable stored file fails the audit with an error naming it; move it out and rerun with
    `repair`. The audit scans the whole store and must not run concurrently with ingestion.
    """
    if not files.is_folder(spark, store):
        raise FileNotFoundError(store)
    folders = PeriodFolders(spark, store)

    def audit_table(table: str) -> DataFrame:
        audit_results = folders.audit(table)
        if repair:
            folders.request_repair(table, audit_results)
        return audit_results.drop("periods").selectExpr(f"'{table}' AS table_name", "*")

    return union_by_name(run_concurrently(spark, audit_table, SNAPSHOT_TABLES))


def _place(file: ColumnOrName) -> dict[str, Column]:
    """Derive the `period` and `delivery` partition columns from a file path."""
    return {
        "period": substring_index(substring_index(file, "/", -2), "/", 1),
        "delivery": substring_index(substring_index(file, "/", -1), ".", 1),
    }


def _load_files_idempotently(
    spark: SparkSession,
    table: str,
    paths: list[str],
    target: str,
    quarantine: Quarantine | None,
) -> DataFrame:
    """Load `paths` into `target` unless already loaded, and return the skipped files with their errors.

    The data is committed atomically with a marker identifying its source files. Parquet readers
    ignore the marker because its name starts with an underscore.
    """
    marker_path = (
        f"_from-{files.compute_listing_digest(spark, paths) if paths else 0}/left_out"
    )
    if not files.exists(spark, target):
        table_files = TableFiles(spark, table, paths, quarantine=quarantine)
        partition_columns = _place("_metadata.file_path")
        with files.staging(spark, target) as staging_path:
            write_partitioned(
                table_files.rows(**partition_columns),
                staging_path,
                list(partition_columns),
            )
            create_metadata_df(
                spark, list(table_files.left_out.items()), _SKIPPED_FILES_SCHEMA
            ).write.parquet(f"{staging_path}/{marker_path}")
    elif not files.is_folder(spark, f"{target}/{marker_path}"):
        raise FileExistsError(
            f"{target} was not loaded from these files as they are now; give a new output"
        )
    skipped_files = spark.read.schema(to_ddl(_SKIPPED_FILES_SCHEMA)).parquet(
        f"{target}/{marker_path}"
    )
    if not quarantine and (first_skipped := skipped_files.orderBy("file").first()):
        raise UnreadableFileError(table, *first_skipped)
    return skipped_files


def load_deliveries(
    spark: SparkSession,
    *,
    snapshots: str,
    periods: Sequence[Period] | None = None,
    skip_unreadable: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Load the `<snapshots>/<table>/<period>` directories and report the status of each delivery.

    The file name up to the first dot identifies the delivery, such as a feed or a time of day. If
    `periods` is given, only files in those periods are opened. An unreadable file fails the job with
    an error naming its table, period and path. With `skip_unreadable`, the whole file is skipped
    instead and recorded with its error in `<output>/quarantine`. Output tables are partitioned by
    period and delivery and use the standard input layout, so scoring jobs treat a period with no
    readable files as a missing snapshot.

    Each table is written atomically. After an interruption, rerun with the same output to load only
    the missing tables. The job fails if a completed table's source files have since changed; use
    `take_in_snapshots` for incremental loads.

    Returns one row per table, period, delivery and `status` ("loaded" or "quarantined"), with the
    loaded row count and the number of distinct posts, or distinct accounts for tables without posts.
    """
    output_dir = output or new_scratch_path(spark, "deliveries")
    quarantine = Quarantine.of_output(spark, output_dir) if skip_unreadable else None

    def load_table(table: str) -> DataFrame:
        patterns = [
            f"{snapshots}/{table}/{name}"
            for name in (["[^_.]*"] if periods is None else set(periods))
        ]
        input_paths = [
            files.literal_pattern(path)
            for pattern in patterns
            for path in files.glob_paths(spark, pattern)
        ]
        target = table_path(output_dir, table)
        partition_columns = _place("file")
        quarantined = (
            _load_files_idempotently(spark, table, input_paths, target, quarantine)
            .withColumns(partition_columns)
            .select(*partition_columns)
            .distinct()
        )
        loaded = spark.read.schema(
            f"{get_table_schema(table)}, period string, delivery string"
        ).parquet(target)
        count_exprs = count("*").alias("row_cnt"), count_distinct(
            get_most_granular_id_column(table)
        ).alias("key_cnt")
        load_report = loaded.groupBy(*partition_columns).agg(
            lit("loaded").alias("status"), *count_exprs
        )
        load_report = load_report.union(
            quarantined.selectExpr("*", "'quarantined'", "0L", "0L")
        )
        return load_report.selectExpr(f"'{table}' AS table_name", "*")

    with naming_unreadable_files():
        return union_by_name(run_concurrently(spark, load_table, SNAPSHOT_TABLES))


def review_quarantine(spark: SparkSession, *, report: str) -> DataFrame:
    """Retry reading every file in a quarantine `report` to find those that still need redelivery.

    Returns one row per table and file with a `status`: "unreadable" (with the current `error`),
    "mended" or "gone". No other files are opened, and the report is not modified. A missing report
    is treated as empty, because jobs write one only when they skip a file.
    """
    quarantined = (
        Quarantine(spark, report)
        .report()
        .select("table_name", "period", "file")
        .distinct()
        .collect()
    )
    scratch_quarantine = Quarantine(spark, new_scratch_path(spark, "review"))

    def review_table(table: str) -> list[tuple]:
        period_by_file = {
            row.file: row.period for row in quarantined if row.table_name == table
        }
        existing_files = [file for file in period_by_file if files.exists(spark, file)]
        errors = TableFiles(
            spark,
            table,
            list(map(files.literal_pattern, existing_files)),
            quarantine=scratch_quarantine,
        ).left_out
        statuses = dict.fromkeys(existing_files, "mended") | dict.fromkeys(
            errors, "unreadable"
        )
        return [
            (table, period, file, statuses.get(file, "gone"), errors.get(file))
            for file, period in period_by_file.items()
        ]

    review_results = run_concurrently(
        spark, review_table, sorted({row.table_name for row in quarantined})
    )
    return create_metadata_df(
        spark,
        [row for table_rows in review_results for row in table_rows],
        _QUARANTINE_REVIEW_SCHEMA,
    )
