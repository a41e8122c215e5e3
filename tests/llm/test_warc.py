"""Tests for reading and writing WARC archives. All pages and records are synthetic."""

from __future__ import annotations

import base64
import hashlib
import io
import random
import struct
from collections import Counter
from datetime import UTC, datetime

import pytest
import zstandard
from pyspark.errors import PythonException

from creatorgauge.llm import reports, reports_sql, warc
from creatorgauge.llm.warc_format import (
    DICTIONARY_MAGIC,
    Record,
    parse_record,
    read_archive,
    split_archive,
    write_archive,
)
from tests.llm.corpus import generate_text, with_clashing_columns
from tests.support import (
    NO_BROADCAST,
    assert_matches_sql,
    assert_rows,
    create_df,
    settings,
)

PAGES_SCHEMA = "page_id long, url string, html string"
NOON = datetime(2024, 5, 6, 12, tzinfo=UTC)


def record(block: bytes = b"hello") -> bytes:
    digest = base64.b32encode(hashlib.sha1(block).digest())
    return (
        b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:x:1>\r\nWARC-Date: 2024-05-06T12:00:00Z\r\n"
        b"WARC-Target-URI: http://example.org/\r\nNote: folded\r\n\tline\r\nWARC-Block-Digest: sha1:%b\r\n"
        b"Content-Length: %d\r\n\r\n%b\r\n\r\n" % (digest, len(block), block)
    )


def make_skippable_frame(magic: int, content: bytes) -> bytes:
    return struct.pack("<II", magic, len(content)) + content


def read_blocks_or_errors(archive: bytes, **limits) -> list[bytes | str]:
    """Return each record's block or error message, asserting that split reads match a full read."""
    entries = list(read_archive(io.BytesIO(archive), **limits))
    for split_bytes in (1, 1_000):
        splits = split_archive(io.BytesIO(archive), split_bytes, **limits)
        split_entries = [
            entry
            for split in splits
            for entry in read_archive(io.BytesIO(archive), part=split, **limits)
        ]
        assert list(map(repr, split_entries)) == list(map(repr, entries))
    return [
        entry.block if isinstance(entry, Record) else str(entry) for _, entry in entries
    ]


@pytest.mark.parametrize(
    "pack_dictionary", [bytes, zstandard.compress], ids=["plain", "compressed"]
)
def test_reads_archive_from_external_writer(pack_dictionary):
    rng = random.Random(1)
    blocks = [generate_text(rng, 50).encode() for _ in range(100)] + [
        b"",
        b"\0" * 400_000,
        rng.randbytes(300_000),
    ]
    dictionary = zstandard.train_dictionary(2_000, list(map(record, blocks[:100])))
    compressor = zstandard.ZstdCompressor(
        dict_data=dictionary, write_content_size=False
    )
    frames = make_skippable_frame(0x184D2A50, b"extension").join(
        compressor.compress(record(block)) for block in blocks
    )
    assert (
        read_blocks_or_errors(
            make_skippable_frame(
                DICTIONARY_MAGIC, pack_dictionary(dictionary.as_bytes())
            )
            + frames
        )
        == blocks
    )
    assert all(isinstance(result, str) for result in read_blocks_or_errors(frames))
    assert parse_record(record()).headers["note"] == "folded line"


def test_records_support_random_access_with_offset_and_dictionary():
    rng, stream = random.Random(2), io.BytesIO()
    records = [record(generate_text(rng, 80).encode()) for _ in range(60)]
    write_archive(stream, records)
    archive = stream.getvalue()
    magic, size = struct.unpack_from("<II", archive)
    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(archive[8 : 8 + size])
    )
    decompressor = zstandard.ZstdDecompressor(dictionary)
    offsets = [offset for offset, _ in read_archive(io.BytesIO(archive))]
    assert (
        magic == DICTIONARY_MAGIC
        and [decompressor.decompress(archive[offset:]) for offset in offsets] == records
    )


# Each case intentionally corrupts a record.
@pytest.mark.parametrize(
    ("old", "new", "error"),
    [
        (b"WARC/1.0", b"WARC/9.9", "unknown version"),
        (b"Length: 5", b"Length: 4", "content-length"),
        (b"Length: 5", b"Length: 6", "content-length"),
        (b"Length: 5", b"Length: -4", "content-length"),
        (b"hello\r\n\r\n", b"hello\r\n\r\n" + record(), "content-length"),
        (b"hello", b"jello", "warc-block-digest"),
        (b"WARC-Record-ID", b"Other", "missing header warc-record-id"),
        (b"WARC-Target-URI", b"Other", "missing header warc-target-uri"),
        (b"2024-05-06T", b"yesterday", "malformed warc-date"),
        (b"Note:", b"Note", "malformed header"),
        (b"Note:", b"WARC-Type:", "repeated header"),
    ],
)
def test_corrupt_record_does_not_affect_other_records(old, new, error):
    archive = b"".join(
        map(zstandard.compress, [record(), record().replace(old, new), record(b"last")])
    )
    first, error_message, last = read_blocks_or_errors(archive)
    assert (first, last) == (b"hello", b"last") and error in error_message


def test_reports_corrupt_frames_and_oversized_records():
    valid_frame = zstandard.compress(record())
    assert read_blocks_or_errors(b"") == []
    assert (
        len(
            read_blocks_or_errors(
                make_skippable_frame(DICTIONARY_MAGIC, valid_frame[:-3])
                + valid_frame
                + valid_frame
            )
        )
        == 1
    )
    assert read_blocks_or_errors(valid_frame + valid_frame[:-3]) == [
        b"hello",
        "the archive ends inside a frame",
    ]
    assert read_blocks_or_errors(valid_frame + b"junk" + valid_frame) == [
        b"hello",
        "not a Zstandard frame",
    ]
    oversized = zstandard.compress(record(b"0" * 5_000)) + valid_frame
    assert read_blocks_or_errors(oversized, limit=1_000) == [
        "a frame decodes to over 1000 bytes",
        b"hello",
    ]


def test_corruption_raises_in_strict_mode_and_is_reported_otherwise(spark, tmp_path):
    valid_frame = zstandard.compress(record())
    (tmp_path / "a.warc.zst").write_bytes(valid_frame + b"junk")
    permissive_df = warc.read_archives(spark, str(tmp_path), strict=False).select(
        "offset", "payload", "error"
    )
    assert_rows(
        permissive_df,
        [(0, b"hello", None), (len(valid_frame), None, "not a Zstandard frame")],
    )
    with pytest.raises(PythonException, match="a.warc.zst at byte"):
        warc.read_archives(spark, str(tmp_path)).collect()


def test_large_archive_is_split_across_tasks(spark, tmp_path):
    rng = random.Random(4)
    # Random bytes are stored uncompressed, so the embedded frames appear verbatim in the archive.
    blocks = [
        rng.randbytes(9_000) + zstandard.compress(record()) + rng.randbytes(1_000)
        for _ in range(61)
    ]
    for name, archive_blocks in (("large", blocks[1:]), ("small", blocks[:1])):
        with open(tmp_path / f"{name}.warc.zst", "wb") as stream:
            write_archive(stream, map(record, archive_blocks))
    records_df = warc.read_archives(spark, str(tmp_path), part_bytes=50_000)
    rows = records_df.selectExpr("payload", "spark_partition_id() AS task").collect()
    assert sorted(row.payload for row in rows) == sorted(blocks)
    assert max(Counter(row.task for row in rows).values()) <= 12


def test_payloads_round_trip_and_revisits_reference_original_response(spark, tmp_path):
    rng = random.Random(3)
    archive_dir = str(tmp_path / "with space & 100% [odd]")
    bodies = [generate_text(rng, 60, "cc") + "\r\n\r\nWARC/1.1\r\n" for _ in range(40)]
    pages_df = create_df(
        spark,
        PAGES_SCHEMA,
        [(n, f"http://example.org/{n}", bodies[n % 40]) for n in range(100)],
    )
    assert (
        sum(
            row.records
            for row in warc.write_pages(pages_df, archive_dir, NOON).collect()
        )
        == 100
    )
    records = warc.read_archives(spark, archive_dir).collect()
    payloads = {row.headers["warc-record-id"]: row.payload.decode() for row in records}
    for row in records:
        response_id = row.headers.get("warc-refers-to", row.headers["warc-record-id"])
        assert payloads[response_id] == bodies[int(row.headers["warc-page-id"]) % 40]
    assert len(payloads) == 100 and sum(map(bool, payloads.values())) == 40
    assert_rows(
        warc.restore_pages(warc.read_archives(spark, archive_dir)), pages_df.collect()
    )
    orphaned_revisits_df = warc.read_archives(spark, archive_dir).where(
        "headers['warc-page-id'] = '99'"
    )
    assert_rows(
        warc.restore_pages(orphaned_revisits_df), [(99, "http://example.org/99", None)]
    )
    with pytest.raises(FileExistsError):
        warc.write_pages(pages_df, archive_dir, NOON)


def test_report_matches_reference_sql(spark, sample_data, tmp_path):
    edge_case_pages = [
        *[
            (page_id, "http://a.example/\r\nWARC-Type: x", "é" * 50)
            for page_id in (3, 1, 1, None)
        ],
        *[(page_id, None, "x" * 99) for page_id in (4, 5)],
        *[
            (6, "", None),
            (7, "http://b.example/é", ""),
            (7, "u", "long " * 500_000),
            (None, None, "y" * 200),
        ],
    ]
    for name, rows in (("odd", edge_case_pages), ("empty", [])):
        with_clashing_columns(create_df(spark, PAGES_SCHEMA, rows)).write.parquet(
            str(tmp_path / name / "pages.parquet")
        )
    for data_dir in (sample_data / "sf0.01", tmp_path / "odd", tmp_path / "empty"):
        assert_matches_sql(
            reports.archived_pages(spark, str(data_dir)),
            data_dir,
            reports_sql.ARCHIVED_PAGES,
        )


@pytest.mark.parametrize("size", [100_000, 257 << 20])
def test_archive_is_readable_with_size_limit_returned_by_writer(size):
    block = random.Random(0).randbytes(100_000).ljust(size)
    stream = io.BytesIO()
    count, limit = write_archive(stream, [record(block)])
    assert count == 1 and read_blocks_or_errors(stream.getvalue(), limit=limit) == [
        block
    ]
    assert "over" in read_blocks_or_errors(stream.getvalue(), limit=limit - 5)[0]


def test_report_matches_python_reference_with_skewed_payloads(spark, tmp_path):
    rng = random.Random(9)
    shared_html = generate_text(rng, 300)
    other_html = [
        None,
        "",
        "é" * 49,
        "é" * 50,
        *(generate_text(rng, 30) for _ in range(9_000)),
    ]
    pages = [
        (i, None, rng.choice(other_html) if i % 3 else shared_html)
        for i in range(30_000)
    ]
    with_clashing_columns(
        create_df(spark, "page_id long, url string, html string", pages)
    ).repartition(4).write.parquet(str(tmp_path / "pages.parquet"))
    first_id_by_payload, expected = {}, []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        first_id = (
            first_id_by_payload.setdefault(payload, page_id)
            if len(payload) >= 100
            else page_id
        )
        type_and_reference = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        expected.append(
            (
                page_id,
                len(payload),
                hashlib.sha256(payload).hexdigest(),
                *type_and_reference,
            )
        )
    with settings(spark, NO_BROADCAST):
        assert_rows(reports.archived_pages(spark, str(tmp_path)), expected)
