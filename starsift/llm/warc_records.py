"""Serialize WARC records (ISO 28500) and recover them from corrupt files."""

import base64
import hashlib
import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, replace
from itertools import chain
from typing import BinaryIO

from starsift.llm.gzip_members import CHUNK_BYTES, Member
from starsift.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Larger blocks are validated and streamed in parts, so record size is not limited by memory.
PART_BYTES = 64 << 20

_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_LINES = (b"WARC/1.0\r\n", b"WARC/1.1\r\n")
_RECORD_TERMINATOR = b"\r\n\r\n"
_RECORD_START_PATTERN = re.compile(
    b"|".join(map(re.escape, (_GZIP_MAGIC, *_VERSION_LINES)))
)
_HEADER_FIELD_PATTERN = re.compile(rb"([!-9;-~]+):([^\r\n]*)\r\n")
_INVALID_LINE_PATTERN = re.compile(rb"\x00|\r.")
_REQUIRED_FIELDS = {"warc-type", "warc-record-id", "warc-date", "content-length"}
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


@dataclass(frozen=True)
class WarcRecord:
    """A validated WARC record with lowercase header field names.

    `parts` streams the content block and is only usable while the file is open. `is_rescued` marks
    a record recovered from a corrupt gzip member: its block digest is verified, but the integrity
    of its header fields is not.
    """

    start: int
    end: int
    fields: Mapping[str, str]
    parts: Callable[[], Iterator[bytes]]
    is_rescued: bool = False


@dataclass(frozen=True)
class CorruptRange:
    """A byte range with no valid record, and the first validation error found in it."""

    start: int
    end: int
    damage: str


class _CorruptRecordError(Exception):
    """Raised when a record fails validation."""


def format_sha1_digest(digest: bytes) -> str:
    """Format a SHA-1 digest as a WARC header value."""
    return f"sha1:{base64.b32encode(digest).decode()}"


def parse_digest(labelled_digest: str) -> tuple[str, bytes] | None:
    """Parse a base16 or base32 digest into (algorithm, value), or None for an unknown algorithm."""
    algorithm, _, value = labelled_digest.partition(":")
    algorithm = algorithm.lower().replace("-", "")
    if algorithm not in _DIGEST_ALGORITHMS:
        return None
    try:
        if len(value) == 2 * hashlib.new(algorithm).digest_size and not value.endswith(
            "="
        ):
            return algorithm, bytes.fromhex(value)
        return algorithm, base64.b32decode(
            value + "=" * (-len(value) % 8), casefold=True
        )
    except ValueError:
        return algorithm, b""


def compute_digest(algorithm: str, parts: Iterable[bytes]) -> tuple[bytes, int]:
    """Return the digest and total length of the concatenated parts."""
    hasher, length = hashlib.new(algorithm), 0
    for part in parts:
        hasher.update(part)
        length += len(part)
    return hasher.digest(), length


def format_record(fields: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a WARC 1.1 record, adding the content length and block digest headers."""
    integrity_fields = {
        "WARC-Block-Digest": format_sha1_digest(hashlib.sha1(block).digest()),
        "Content-Length": len(block),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in {**fields, **integrity_fields}.items()
    )
    return b"".join(
        [_VERSION_LINES[-1], header.encode(), b"\r\n", block, _RECORD_TERMINATOR]
    )


def salvage(
    file: BinaryIO,
    size: int,
    start: int = 0,
    stop: int | None = None,
    part_bytes: int = PART_BYTES,
    is_inflated: bool = False,
) -> Iterator[WarcRecord | CorruptRange]:
    """Yield the valid records and corrupt ranges of a seekable plain or gzipped WARC file.

    After a validation error, reading resumes at the next valid gzip member or record. Items read
    from a gzip member report that member's file offsets. A corrupt member yields the records whose
    block digests match, followed by a `CorruptRange`.

    Only items that begin in ``[start, stop)`` are read; the last record may extend past `stop`.
    """
    position = start
    stop = size if stop is None else min(stop, size)
    corrupt_range = None
    while position < stop:
        file.seek(position)
        prefix = file.read(len(_VERSION_LINES[0]))
        try:
            if prefix.startswith(_GZIP_MAGIC) and not is_inflated:
                items, end = _read_gzip_member(file, position, size, part_bytes)
            elif prefix in _VERSION_LINES:
                record = _read_record(file, position, size, part_bytes)
                items, end = [record], record.end
            else:
                raise _CorruptRecordError("no version line")
        except _CorruptRecordError as error:
            next_start = _find_next_record_start(file, position + 1, stop)
            corrupt_range = (
                replace(corrupt_range, end=next_start)
                if corrupt_range
                else CorruptRange(position, next_start, str(error))
            )
            position = next_start
            continue
        if corrupt_range:
            yield corrupt_range
        yield from items
        position, corrupt_range = end, None
    if corrupt_range:
        yield corrupt_range


def find_record_bounds(
    file: BinaryIO, size: int, start: int, stop: int
) -> tuple[int | None, int]:
    """Return the start offset of a byte range's first record (or None) and the end of its last item.

    The first record may be embedded in another record's payload. This is ruled out if no earlier
    range ends after that record's start offset.
    """
    first_start, end = None, start
    for item in salvage(file, size, start, stop):
        if first_start is None and isinstance(item, WarcRecord):
            first_start = item.start
        if (end := item.end) >= stop:
            break
    return first_start, end


def _find_next_record_start(file: BinaryIO, position: int, stop: int) -> int:
    file.seek(position)
    overlap = b""
    while position - len(overlap) < stop and (chunk := file.read(CHUNK_BYTES)):
        if match := _RECORD_START_PATTERN.search(overlap + chunk):
            return min(position - len(overlap) + match.start(), stop)
        position = position + len(chunk)
        overlap = chunk[1 - len(_VERSION_LINES[0]) :]
    return stop


def _read_gzip_member(
    file: BinaryIO, start: int, size: int, part_bytes: int
) -> tuple[Iterator[WarcRecord | CorruptRange], int]:
    """Return the items in a gzip member and the offset at which to resume reading."""
    member = Member.at(file, start)

    def iter_items() -> Iterator[WarcRecord | CorruptRange]:
        return salvage(
            member.content(), member.size, part_bytes=part_bytes, is_inflated=True
        )

    def iter_verified_records() -> Iterator[WarcRecord]:
        records = (item for item in iter_items() if isinstance(item, WarcRecord))
        return (record for record in records if _parse_block_digest(record.fields))

    if not member.damage:
        return (
            replace(item, start=start, end=member.end) for item in iter_items()
        ), member.end
    if not (
        verified_end := max(
            (record.end for record in iter_verified_records()), default=0
        )
    ):
        raise _CorruptRecordError(member.damage)
    # Decompression may have overrun into later members, so search from the last verified record.
    end = _find_next_record_start(file, member.place_of(verified_end - 1), size)
    recovered = (
        replace(record, start=start, end=end, is_rescued=True)
        for record in iter_verified_records()
    )
    return chain(recovered, [CorruptRange(start, end, member.damage)]), end


def _parse_block_digest(fields: Mapping[str, str]) -> tuple[str, bytes] | None:
    return parse_digest(fields.get("warc-block-digest", ""))


def _read_record(file: BinaryIO, start: int, size: int, part_bytes: int) -> WarcRecord:
    """Read and validate a record. The file must be positioned just after its version line."""
    fields = _read_header_fields(file)
    if not _REQUIRED_FIELDS <= fields.keys():
        raise _CorruptRecordError("required field missing")
    if not re.fullmatch("[0-9]{1,18}", fields["content-length"]):
        raise _CorruptRecordError("unreadable length")
    block_start = file.tell()
    block_end = block_start + int(fields["content-length"])
    if block_end + len(_RECORD_TERMINATOR) > size:
        raise _CorruptRecordError("record cut off")

    def read_parts() -> Iterator[bytes]:
        for offset in range(block_start, block_end, part_bytes):
            file.seek(offset)
            yield file.read(min(part_bytes, block_end - offset))

    is_large_block = block_end - block_start > part_bytes
    parts = read_parts if is_large_block else list(read_parts()).__iter__
    file.seek(block_end)
    if file.read(len(_RECORD_TERMINATOR)) != _RECORD_TERMINATOR:
        raise _CorruptRecordError("wrong length")
    if (expected := _parse_block_digest(fields)) and compute_digest(
        expected[0], parts()
    )[0] != expected[1]:
        raise _CorruptRecordError("wrong block digest")
    return WarcRecord(start, block_end + len(_RECORD_TERMINATOR), fields, parts)


def _read_line(file: BinaryIO) -> bytes:
    """Read a line of any length. On binary data, stop early without waiting for a line break."""
    chunks = [file.readline(CHUNK_BYTES)]
    while chunks[-1][-1:] not in b"\n" and not _INVALID_LINE_PATTERN.search(chunks[-1]):
        chunks.append(file.readline(CHUNK_BYTES))
    return b"".join(chunks)


def _read_header_fields(file: BinaryIO) -> dict[str, str]:
    fields, name = {}, None
    while (line := _read_line(file)) != b"\r\n":
        if name and line[:1] in (b" ", b"\t"):
            fields[name] += " " + line.decode(errors="replace").strip()
        elif match := _HEADER_FIELD_PATTERN.fullmatch(line):
            name = match[1].decode().lower()
            # A truncated header merges with the next record's header, duplicating required fields.
            if name in fields and name in _REQUIRED_FIELDS:
                raise _CorruptRecordError("required field repeated")
            fields[name] = match[2].strip().decode(errors="replace")
        else:
            raise _CorruptRecordError("malformed header")
    return fields
