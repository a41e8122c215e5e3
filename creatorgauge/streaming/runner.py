"""Stream incoming files and write their rows to a table exactly once.

A Parquet stream uses one schema for all its files, so it fails as soon as an exporter's types drift.
These streams therefore carry only file paths. Each micro-batch reads its files using the schemas in
their footers and merges the rows into stored tables, which are the only state.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from creatorgauge.operators.joins import union_by_name
from creatorgauge.sources import files
from creatorgauge.sources.parquet_files import TableFiles
from creatorgauge.sources.quarantine import Quarantine, naming_unreadable_files
from creatorgauge.sources.scratch import new_scratch_path
from creatorgauge.sources.stores import KeyedTable, RunTable
from creatorgauge.sources.tables import table_path

# A backlog is processed in micro-batches of about this much input per table, each committed separately.
BYTES_PER_BATCH = 64 * 2**30

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"

# The newly arrived rows of each table, conformed to its declared schema.
Batch = Mapping[str, DataFrame]


class FileStream:
    """A stream of new files in `<folder>/<table>.parquet` for each of `tables`; each path may also be a single file.

    A job's checkpoint and stored tables are both kept in `output`, as they are only valid together.
    A rejected or unreadable file stops the stream and is retried on the next run. With
    `skip_unreadable`, an unreadable file is recorded in `<output>/quarantine` and not retried.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        tables: Sequence[str],
        output: str | None,
        skip_unreadable: bool,
    ) -> None:
        self._spark = spark
        self._output = output or new_scratch_path(spark, "stream")
        self._inboxes = {table: table_path(folder, table) for table in tables}
        self._quarantine = (
            Quarantine.of_output(spark, self._output) if skip_unreadable else None
        )

    def keyed_table(
        self, keys: Sequence[str], columns: dict[str, str], name: str = "table"
    ) -> KeyedTable:
        """Return the job's result table, or a state table if another `name` is given."""
        return KeyedTable(self._spark, f"{self._output}/{name}", keys, columns)

    def upsert_into(
        self, table: KeyedTable, apply_batch: Callable[[str, Batch], None]
    ) -> DataFrame:
        """Call `apply_batch` to upsert each micro-batch into `table` under its change ID; return the table.

        `apply_batch` must update any state tables first, using the same change ID. A batch replayed
        after a restart keeps its ID, so it is applied to each table exactly once.
        """
        self._drain(lambda change_id: change_id in table.applied(), apply_batch)
        return table.read()

    def append(
        self,
        columns: dict[str, str],
        get_new_rows: Callable[[Batch, DataFrame], DataFrame],
    ) -> DataFrame:
        """Append the rows that `get_new_rows` derives from each micro-batch and the current table; return the table."""
        table = RunTable(
            self._spark, f"{self._output}/table", {"change": "string"}, columns
        )

        def append_batch(change_id: str, batch: Batch) -> None:
            table.publish([change_id], get_new_rows(batch, table.read().drop("change")))

        self._drain(lambda change_id: table.holds([change_id]), append_batch)
        return table.read().drop("change")

    def _arriving(self, table: str) -> DataFrame:
        input_path = self._inboxes[table]
        if not files.exists(self._spark, input_path):
            raise FileNotFoundError(input_path)
        # A streaming source cannot be a single file, but it can be a glob pattern that matches only that file.
        pattern = (
            input_path
            if files.is_folder(self._spark, input_path)
            else f"{input_path[:-1]}[{input_path[-1]}]"
        )
        # Raise maxFileAge: by default Spark skips new files dated over a week before the latest one it has seen.
        options = {
            "maxBytesPerTrigger": BYTES_PER_BATCH,
            "maxFileAge": "36500d",
            "recursiveFileLookup": True,
        }
        files_df = (
            self._spark.readStream.format("binaryFile")
            .schema(_FILE_SCHEMA)
            .options(**options)
            .load(pattern)
        )
        return files_df.select(lit(table).alias("table"), "path")

    def _open(self, table: str, paths: Sequence[str]) -> DataFrame:
        input_path = self._inboxes[table]
        patterns = list(map(files.literal_pattern, paths))
        read_options = (
            {"basePath": input_path} if files.is_folder(self._spark, input_path) else {}
        )
        return TableFiles(
            self._spark, table, patterns, quarantine=self._quarantine, **read_options
        ).rows()

    def _refuse_empty_files(self, table: str) -> None:
        """Reject zero-byte files, such as just-started uploads, which Spark would mark as read but never process."""
        if empty_files := files.find_empty_files(
            files.list_files(self._spark, self._inboxes[table])
        ):
            self._open(table, empty_files)

    def _drain(
        self,
        is_applied: Callable[[str], bool],
        apply_batch: Callable[[str, Batch], None],
    ) -> None:
        failures: list[Exception] = []

        def process_batch(files_df: DataFrame, batch_id: int) -> None:
            if is_applied(change_id := f"batch-{batch_id}"):
                return
            new_files = files_df.collect()
            paths = {
                table: [file.path for file in new_files if file.table == table]
                for table in self._inboxes
            }
            try:
                with naming_unreadable_files():
                    apply_batch(
                        change_id,
                        {table: self._open(table, paths[table]) for table in paths},
                    )
            except Exception as error:
                failures.append(error)
                raise

        writer = union_by_name(
            map(self._arriving, self._inboxes)
        ).writeStream.foreachBatch(process_batch)
        for table in self._inboxes:
            self._refuse_empty_files(table)
        query = (
            writer.option("checkpointLocation", f"{self._output}/checkpoint")
            .trigger(availableNow=True)
            .start()
        )
        try:
            query.awaitTermination()
        except StreamingQueryException as error:
            # Re-raise the original exception: Spark preserves only its text, but callers catch errors by type.
            raise (failures[0] if failures else error) from None
        finally:
            query.stop()
