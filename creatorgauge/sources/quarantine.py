"""Handling of unreadable files. By default they fail the job; with a `Quarantine` they are reported and skipped."""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from creatorgauge.sources.files import from_uri
from creatorgauge.sources.partitions import (
    parse_period_from_path,
    parse_table_from_path,
)
from creatorgauge.sources.stores import RunTable, create_metadata_df

log = logging.getLogger(__name__)

_REPORT_COLUMNS = {"period": "string", "file": "string", "error": "string"}


class UnreadableFileError(OSError):
    """Raised when an input file is corrupt or not Parquet. `period` is None unless it can be parsed from the path."""

    def __init__(self, table: str, file: str, reason: str) -> None:
        self.table = table
        self.period = parse_period_from_path(file)
        self.file = file
        super().__init__(
            f"cannot read {table} for {self.period or 'all periods'}, file {file}: {reason}"
        )


def get_root_cause(error: Exception) -> str:
    """Return the first line of the innermost cause of a Spark exception."""
    stack_trace = (
        error.getStackTrace() if hasattr(error, "getStackTrace") else str(error)
    )
    causes = re.findall(r"^(?:Caused by)?: (.+)", stack_trace, re.MULTILINE)
    return causes[-1] if causes else stack_trace.partition("\n")[0]


@contextmanager
def naming_unreadable_files() -> Iterator[None]:
    """Re-raise Spark's `FAILED_READ_FILE` errors on input files as `UnreadableFileError`."""
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        file_match = re.search(
            r"\[FAILED_READ_FILE[\w.]*\] Encountered error while reading file (\S+)\. ",
            str(error),
        )
        if file_match and (table := parse_table_from_path(file_match[1])):
            raise UnreadableFileError(
                table, from_uri(file_match[1]), get_root_cause(error)
            ) from error
        raise


@dataclass(frozen=True)
class Quarantine:
    """Lets jobs skip unreadable files and records them in a report in `folder`.

    Files are not moved, so a file that is redelivered intact is picked up by the next run.
    A period with no readable files is treated as a missing snapshot.
    """

    spark: SparkSession
    folder: str

    @classmethod
    def of_output(cls, spark: SparkSession, output_path: str) -> Quarantine:
        """Return the quarantine for a load job or stream that writes to `output_path`."""
        return cls(spark, f"{output_path}/quarantine")

    @property
    def _findings(self) -> RunTable:
        return RunTable(
            self.spark,
            self.folder,
            {"table_name": "string", "finding": "string"},
            _REPORT_COLUMNS,
        )

    def add(self, table: str, errors_by_file: Mapping[str, str]) -> None:
        """Log each file's error and add it to the report."""
        rows = [
            (
                parse_period_from_path(file) and str(parse_period_from_path(file)),
                file,
                error,
            )
            for file, error in sorted(errors_by_file.items())
        ]
        for period, file, error in rows:
            log.warning(
                "going on without a file of %s for %s, %s: %s",
                table,
                period or "all periods",
                file,
                error,
            )
        if rows:
            self._findings.publish(
                (table, f"of-{uuid.uuid4().hex}"),
                create_metadata_df(self.spark, rows, _REPORT_COLUMNS),
            )

    def report(self) -> DataFrame:
        """Return the `table_name`, `period`, `file` and `error` of every file skipped so far."""
        return self._findings.read().drop("finding").distinct()
