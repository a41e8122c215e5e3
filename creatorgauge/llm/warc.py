"""Write web pages to Zstandard WARC archives, and read those archives into a DataFrame.

Tasks stream archives through PyArrow file systems, so a folder can be on a shared mount, HDFS or an
object store, and no archive has to fit in memory. Large archives are split and decoded in parallel.
"""

from __future__ import annotations

import io
import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    expr,
    isnotnull,
    length,
    lit,
    lower,
    make_valid_utf8,
    regexp_extract,
    sha2,
    struct,
    substring_index,
    when,
)

from creatorgauge.llm.batches import Columns, map_batches
from creatorgauge.llm.warc_format import (
    MAX_RECORD_BYTES,
    Part,
    Record,
    WarcError,
    format_record,
    read_archive,
    split_archive,
    write_archive,
)
from creatorgauge.operators.joins import join_aggregated
from creatorgauge.sources import files
from creatorgauge.sources.scratch import materialize

ENDING = ".warc.zst"
# Below this size, a duplicate payload takes less space than the revisit headers that would replace it.
MIN_REVISIT_BYTES = 100
# Target split size. Larger archives are read in multiple parts.
PART_BYTES = 128 << 20
# WARC extension headers that store IDs from the pages table.
PAGE_ID = "WARC-Page-ID"
ORIGINAL_PAGE_ID = "WARC-Refers-To-Page-ID"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BUFFER_BYTES = 1 << 20
_BATCH_BYTES = 8 << 20
_BATCH_RECORDS = 2_000
_PART_TYPE = "struct<start: long, end: long, dictionary: long>"
_RECORD_COLUMNS = {
    "archive": "string",
    "offset": "long",
    "headers": "map<string, string>",
    "http_head": "string",
    "payload": "binary",
    "error": "string",
}


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Spark path to a PyArrow file system and path."""
    return fs.FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", path), safe="/:@"))


def _build_captures(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return pages with their payload and digest. For duplicates, `original` is the page that stores the payload."""
    payload = coalesce("html", lit("")).cast("binary")
    captures = pages.select(
        "page_id", "url", payload.alias("payload"), sha2(payload, 256).alias("digest")
    )
    first_page = F.min(when(isnotnull("page_id"), struct("page_id", "url"))).alias(
        "original"
    )
    by_digest = captures.where(length("payload") >= min_revisit_bytes).groupBy("digest")
    originals = materialize(
        by_digest.agg(first_page, F.count("*").alias("pages"))
        .where("pages > 1")
        .drop("pages")
    )
    revisit_target = expr("IF(page_id <=> original.page_id, NULL, original)")
    return join_aggregated(captures, originals, ["digest"], "left").withColumn(
        "original", revisit_target
    )


def _target_uri(url: str | None) -> str:
    return re.sub(
        r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url or "about:blank"
    )


def _record_id(page: dict, digest: str) -> str:
    name = f"{page['url']} {page['page_id']} {digest}"
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>"


def _format_page_record(page: dict, date: str) -> bytes:
    original = page["original"]
    payload = page["payload"]
    http_head = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, page["digest"]),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        PAGE_ID: page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if not original:
        return format_record(headers, http_head + payload)
    revisit_headers = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(original, page["digest"]),
        "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
        "WARC-Refers-To-Date": date,
        ORIGINAL_PAGE_ID: original["page_id"],
    }
    return format_record(headers | revisit_headers, http_head)


def write_pages(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> DataFrame:
    """Write one WARC record per (`page_id`, `url`, `html`) row. Return each `archive` with its `records` count.

    The result also includes the `max_record_bytes` that `read_archives` needs to read each archive in full.

    Payloads of at least `min_revisit_bytes` are deduplicated: pages with the lowest ID are written as
    responses and the rest as revisits. A null `html` is treated as empty, and a null `url` as `about:blank`.
    Each task writes to a hidden temporary file and renames it on completion, so task retries are
    idempotent. Raises `FileExistsError` if the folder already contains archives.
    """
    spark = pages.sparkSession
    date = f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    folder = files.make_folder(spark, folder)
    if files.glob_paths(spark, f"{files.literal_pattern(folder)}/*{ENDING}"):
        raise FileExistsError(f"{folder} already holds archives")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        records = (
            _format_page_record(page, date)
            for batch in batches
            for page in batch.to_pylist()
        )
        if first_record := next(records, None):
            file_system, path = _resolve_filesystem(folder)
            name = f"part-{TaskContext.get().partitionId():06d}{ENDING}"
            temp_path = f"{path}/.{name}.{uuid.uuid4().hex}"
            with file_system.open_output_stream(
                temp_path, compression=None, buffer_size=_BUFFER_BYTES
            ) as stream:
                count, limit = write_archive(stream, chain([first_record], records))
            file_system.move(temp_path, f"{path}/{name}")
            yield {
                "archive": [f"{folder}/{name}"],
                "records": [count],
                "max_record_bytes": [limit],
            }

    schema = "archive string, records long, max_record_bytes long"
    return materialize(
        map_batches(_build_captures(pages, min_revisit_bytes), write_partition, schema)
    )


def _open(archive: str) -> BinaryIO:
    file_system, path = _resolve_filesystem(archive)
    return io.BufferedReader(file_system.open_input_file(path), _BUFFER_BYTES)


def _plan_archive_parts(archives: DataFrame, part_bytes: int, limit: int) -> DataFrame:
    """Plan input splits, one row per `path` and `part`. Small archives are neither opened nor repartitioned."""

    def split_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for archive in (
            path for batch in batches for path in batch["path"].to_pylist()
        ):
            with _open(archive) as stream:
                parts = list(split_archive(stream, part_bytes, limit))
            yield {"path": [archive] * len(parts), "part": parts}

    size = col("length")
    whole_file_part = struct(*map(lit, Part())).cast(_PART_TYPE)
    small_files = archives.where(size <= part_bytes)
    large_files = archives.where(size > part_bytes)
    parts = small_files.select("path", whole_file_part.alias("part"))
    if num_partitions := large_files.agg(F.sum(ceil(size / part_bytes))).first()[0]:
        splits = materialize(
            map_batches(
                large_files.select("path"),
                split_archives,
                f"path string, part {_PART_TYPE}",
            )
        )
        parts = parts.unionByName(
            splits.repartitionByRange(num_partitions, "path", "part.start")
        )
    return parts


def _read_part_rows(
    archive: str, part: Part, strict: bool, limit: int
) -> Iterator[tuple]:
    with _open(archive) as stream:
        for offset, record in read_archive(stream, limit, part):
            if isinstance(record, Record):
                yield archive, offset, record.headers, record.http_head.decode(
                    "latin-1"
                ), record.payload, None
            elif strict:
                raise WarcError(f"{archive} at byte {offset}: {record}")
            else:
                yield archive, offset, None, None, None, str(record)


def _batch_rows(rows: Iterable[tuple]) -> Iterator[Columns]:
    batch, batch_bytes = [], 0
    for row in rows:
        *_, payload, _ = row
        batch.append(row)
        batch_bytes += len(payload or b"")
        if batch_bytes >= _BATCH_BYTES or len(batch) == _BATCH_RECORDS:
            yield dict(zip(_RECORD_COLUMNS, zip(*batch)))
            batch, batch_bytes = [], 0
    if batch:
        yield dict(zip(_RECORD_COLUMNS, zip(*batch)))


def read_archives(
    spark: SparkSession,
    folder: str,
    *,
    strict: bool = True,
    max_record_bytes: int = MAX_RECORD_BYTES,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Read all archives under `folder` into rows of `archive`, `offset`, `headers`, `http_head` and `payload`.

    Header names are lowercased. A corrupt record fails the job, or produces a row with `error` set
    if `strict` is false. The same applies to a record or dictionary larger than `max_record_bytes`.
    `part_bytes` only affects partitioning, not the result.
    """
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter=f"*{ENDING}", recursiveFileLookup=True
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        parts = (
            (row["path"], Part(**row["part"]))
            for batch in batches
            for row in batch.to_pylist()
        )
        return _batch_rows(
            row
            for archive, part in parts
            for row in _read_part_rows(archive, part, strict, max_record_bytes)
        )

    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _RECORD_COLUMNS.items()
    )
    archives = reader.load(files.literal_pattern(folder))
    return map_batches(
        _plan_archive_parts(archives, part_bytes, max_record_bytes),
        read_partition,
        schema,
    )


def restore_pages(records: DataFrame) -> DataFrame:
    """Reconstruct pages (`page_id`, `url`, `html`) from WARC response and revisit records.

    A revisit takes its payload from a response with the same digest, or null if there is none. Invalid
    UTF-8 bytes are replaced with U+FFFD. `page_id` is null for archives written by other tools.
    """
    headers = col("headers")
    captures = materialize(
        records.where(headers["warc-type"].isin("response", "revisit")).select(
            headers[PAGE_ID.lower()].try_cast("long").alias("page_id"),
            headers["warc-target-uri"].alias("url"),
            make_valid_utf8(col("payload").cast("string")).alias("html"),
            lower(headers["warc-payload-digest"]).alias("digest"),
            (headers["warc-type"] == "revisit").alias("revisit"),
        )
    )
    responses = captures.where("NOT revisit")
    revisits = captures.where("revisit").drop("html")
    originals = join_aggregated(
        responses, revisits.select("digest").distinct(), ["digest"], "left_semi"
    )
    payloads = originals.groupBy("digest").agg(F.max("html").alias("html"))
    return responses.unionByName(
        join_aggregated(revisits, payloads, ["digest"], "left")
    ).select("page_id", "url", "html")


def page_index(records: DataFrame) -> DataFrame:
    """Return the page ID, full payload size and digest, type and revisit target of each `write_pages` record."""
    headers = col("headers")
    is_revisit = headers["warc-type"] == "revisit"
    declared_bytes = regexp_extract(
        "http_head", r"(?im)^content-length: *(\d+)", 1
    ).try_cast("long")
    declared_digest = substring_index(headers["warc-payload-digest"], ":", -1)
    return records.select(
        headers[PAGE_ID.lower()].cast("long").alias("page_id"),
        when(is_revisit, declared_bytes)
        .otherwise(length("payload"))
        .alias("payload_bytes"),
        when(is_revisit, declared_digest)
        .otherwise(sha2("payload", 256))
        .alias("payload_digest"),
        headers["warc-type"].alias("record_type"),
        headers[ORIGINAL_PAGE_ID.lower()].cast("long").alias("refers_to"),
    )
