"""Read and write WARC records in Zstandard archives (the IIPC `.warc.zst` format).

An archive may start with a skippable frame containing an optionally compressed dictionary. Each
record is stored in its own frame, so it can be decoded given only its offset and the dictionary.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterable, Iterator, Mapping
from contextlib import suppress
from itertools import chain
from typing import BinaryIO, NamedTuple

import zstandard

# Magic numbers for a Zstandard frame, the 16 skippable frame types, and the dictionary frame.
FRAME_MAGIC = 0xFD2FB528
SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
DICTIONARY_MAGIC = 0x184D2A5D

# Default size limit for decoding a record or dictionary, since a small untrusted frame can declare any size.
MAX_RECORD_BYTES = 256 << 20
# The compression dictionary is trained on the first records of each archive.
DICTIONARY_BYTES = 32 << 10
TRAINING_BYTES = 2 << 20

# Headers required on every record, and the record types that also require a target URI.
_REQUIRED_FIELDS = ("warc-record-id", "warc-type", "warc-date", "content-length")
_TYPES_WITH_TARGET = (
    "response",
    "resource",
    "request",
    "revisit",
    "conversion",
    "continuation",
)
_FIELD = re.compile(r"([\w!#$%&'*+.^`|~-]+):(.*)", re.ASCII)
_DATE = re.compile(r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?")
BLANK_LINE = b"\r\n\r\n"


class WarcError(ValueError):
    """Raised when a record or archive is malformed."""


class Record(NamedTuple):
    """A WARC record: headers keyed by lowercase name, and the content block."""

    headers: dict[str, str]
    block: bytes

    @property
    def http_head(self) -> bytes:
        """The HTTP status line and headers, or empty bytes if the block is not an HTTP message."""
        if not self.headers.get("content-type", "").startswith("application/http"):
            return b""
        end = self.block.find(BLANK_LINE)
        return self.block if end < 0 else self.block[: end + len(BLANK_LINE)]

    @property
    def payload(self) -> bytes:
        return self.block[len(self.http_head) :]


class Part(NamedTuple):
    """An input split: the byte range from `start` up to `end` (EOF if None), and the offset of its `dictionary`."""

    start: int = 0
    end: int | None = None
    dictionary: int | None = None


class WriteStats(NamedTuple):
    """The number of `records` written, and the minimum size `limit` needed to read the whole archive."""

    records: int
    limit: int


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC 1.1 record, omitting headers set to None and adding Content-Length."""
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    header_text = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return header_text.encode() + BLANK_LINE + block + BLANK_LINE


def _parse_fields(lines: Iterable[str]) -> dict[str, str]:
    fields: dict[str, str] = {}
    for line in lines:
        if not (match := _FIELD.fullmatch(line)):
            raise WarcError(f"malformed header line {line[:40]!r}")
        name = match[1].lower()
        value = match[2].strip(" \t")
        if name in fields and name in _REQUIRED_FIELDS:
            raise WarcError(f"repeated header {name}")
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields


def _check_digest(headers: Mapping[str, str], name: str, content: bytes) -> None:
    algorithm, _, expected = headers.get(name, "").lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, content).digest()
        if expected != digest.hex() and expected.rstrip("=") != base64.b32encode(
            digest
        ).decode().lower().rstrip("="):
            raise WarcError(f"{name} does not match")


def parse_record(data: bytes) -> Record:
    """Parse exactly one record, validating its version, required headers, length and digests."""
    header_bytes, _, body = data.partition(BLANK_LINE)
    version, *lines = re.sub(
        r"\r\n[ \t]+", " ", header_bytes.decode(errors="replace")
    ).split("\r\n")
    if version not in ("WARC/1.0", "WARC/1.1"):
        raise WarcError(f"unknown version line {version[:40]!r}")
    headers = _parse_fields(lines)
    target_fields = (
        ["warc-target-uri"] if headers.get("warc-type") in _TYPES_WITH_TARGET else []
    )
    if missing := [
        name for name in (*_REQUIRED_FIELDS, *target_fields) if not headers.get(name)
    ]:
        raise WarcError(f"missing header {missing[0]}")
    if not _DATE.fullmatch(headers["warc-date"]):
        raise WarcError("malformed warc-date")
    length = headers["content-length"]
    if not re.fullmatch(r"[0-9]{1,18}", length) or body[int(length) :] != BLANK_LINE:
        raise WarcError("content-length does not match the block")
    record = Record(headers, body[: int(length)])
    _check_digest(headers, "warc-block-digest", record.block)
    is_complete = not headers.keys() & {"warc-truncated", "warc-segment-number"}
    if is_complete and headers["warc-type"] != "revisit":
        _check_digest(headers, "warc-payload-digest", record.payload)
    return record


def write_archive(
    stream: BinaryIO, records: Iterable[bytes], level: int = 3
) -> WriteStats:
    """Write one frame per record, preceded by a dictionary if there are enough records to train one."""
    records = iter(records)
    training_records = []
    training_size = 0
    limit = 0
    while training_size < TRAINING_BYTES and (record := next(records, None)):
        training_records.append(record)
        training_size += len(record)
    try:
        samples = [record[:TRAINING_BYTES] for record in training_records]
        dictionary = zstandard.train_dictionary(
            min(DICTIONARY_BYTES, training_size // 20), samples, k=256, d=8, steps=1
        )
    except zstandard.ZstdError:
        dictionary = None
    else:
        compressed_dict = zstandard.ZstdCompressor(write_checksum=True).compress(
            dictionary.as_bytes()
        )
        stream.write(
            struct.pack("<II", DICTIONARY_MAGIC, len(compressed_dict)) + compressed_dict
        )
        limit = max(len(compressed_dict), len(dictionary))
    compressor = zstandard.ZstdCompressor(level, dictionary, write_checksum=True)
    count = 0
    for record in chain(training_records, records):
        stream.write(frame := compressor.compress(record))
        count = count + 1
        limit = max(limit, len(frame), len(record))
    return WriteStats(count, limit)


def _read_exactly(stream: BinaryIO, size: int) -> bytes:
    if len(data := stream.read(size)) < size:
        raise WarcError("the archive ends inside a frame")
    return data


def _read_frame(stream: BinaryIO, magic_bytes: bytes, limit: int) -> tuple[int, bytes]:
    """Read a frame and return its magic number and bytes. For skippable frames, the bytes exclude the header."""
    magic = int.from_bytes(magic_bytes, "little")
    if magic in SKIPPABLE_MAGICS:
        size = int.from_bytes(_read_exactly(stream, 4), "little")
        if size > limit:
            raise WarcError(f"a frame has over {limit} bytes")
        return magic, _read_exactly(stream, size)
    if magic != FRAME_MAGIC:
        raise WarcError("not a Zstandard frame")
    prefix = magic_bytes + _read_exactly(stream, 1)
    frame = bytearray(
        prefix
        + _read_exactly(stream, zstandard.frame_header_size(prefix) - len(prefix))
    )
    is_last = False
    while not is_last:
        frame += _read_exactly(stream, 3)
        block_header = int.from_bytes(frame[-3:], "little")
        is_last = block_header & 1
        is_rle = block_header >> 1 & 3 == 1
        frame += _read_exactly(stream, 1 if is_rle else block_header >> 3)
        if len(frame) > limit:
            raise WarcError(f"a frame has over {limit} bytes")
    has_checksum = prefix[4] & 4
    return magic, bytes(frame + _read_exactly(stream, 4 if has_checksum else 0))


def _decode(
    decompressor: zstandard.ZstdDecompressor, frame: bytes, limit: int
) -> bytes:
    try:
        if zstandard.frame_content_size(frame) > limit:
            raise WarcError(f"a frame decodes to over {limit} bytes")
        return decompressor.decompress(frame, limit, allow_extra_data=False)
    except zstandard.ZstdError as error:
        raise WarcError(str(error)) from error


def _create_decompressor(dict_bytes: bytes, limit: int) -> zstandard.ZstdDecompressor:
    if int.from_bytes(dict_bytes[:4], "little") == FRAME_MAGIC:
        dict_bytes = _decode(zstandard.ZstdDecompressor(), dict_bytes, limit)
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dict_bytes))


def split_archive(
    stream: BinaryIO, part_bytes: int, limit: int = MAX_RECORD_BYTES
) -> Iterator[Part]:
    """Split an archive at frame boundaries into parts of about `part_bytes`, without decoding any records.

    Scanning for the frame magic number would be faster, but payloads can contain embedded frames.
    Corrupt framing ends up in the last part and is reported when that part is read.
    """
    part, dictionary_offset = Part(), None
    with suppress(WarcError):
        while magic_bytes := stream.read(4):
            offset = stream.tell() - len(magic_bytes)
            if offset - part.start >= part_bytes:
                yield part._replace(end=offset)
                part = Part(offset, None, dictionary_offset)
            magic, frame = _read_frame(stream, magic_bytes, limit)
            if magic == DICTIONARY_MAGIC:
                _create_decompressor(frame, limit)
                dictionary_offset = offset
    yield part


def read_archive(
    stream: BinaryIO, limit: int = MAX_RECORD_BYTES, part: Part = Part()
) -> Iterator[tuple[int, Record | WarcError]]:
    """Yield (frame offset, record or error) pairs, keeping one record in memory at a time.

    Frames are delimited by their block headers, so a corrupt record does not affect the others.
    Corrupt framing yields one final error, because later frames cannot be located.
    """
    decompressor = zstandard.ZstdDecompressor()
    offset = part.start
    try:
        if part.dictionary is not None:
            stream.seek(part.dictionary)
            decompressor = _create_decompressor(
                _read_frame(stream, stream.read(4), limit)[1], limit
            )
        stream.seek(offset)
        while offset != part.end and (magic_bytes := stream.read(4)):
            magic, frame = _read_frame(stream, magic_bytes, limit)
            if magic == DICTIONARY_MAGIC:
                decompressor = _create_decompressor(frame, limit)
            elif magic == FRAME_MAGIC:
                try:
                    yield offset, parse_record(_decode(decompressor, frame, limit))
                except WarcError as error:
                    yield offset, error
            offset += len(frame) if magic == FRAME_MAGIC else 8 + len(frame)
    except WarcError as error:
        yield offset, error
