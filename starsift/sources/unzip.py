"""Python worker side of the archive reader: decompress zip members into text chunks."""

import io
import struct
import zipfile
import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import islice
from typing import IO

import pyarrow as pa

from starsift.session import register_pickle_by_value
from starsift.storage.task_paths import resolve_uri

register_pickle_by_value(__name__)

RATINGS_MEMBER = "ratings.dat"
MOVIES_MEMBER = "movies.dat"

CHUNK_BYTES = 16 * 1024
CHUNKS_PER_BATCH = 512
CHUNK_SCHEMA = pa.schema(
    {
        "archive_id": pa.int64(),
        "file_name": pa.string(),
        "status": pa.string(),
        "member": pa.string(),
        "first_line_no": pa.int64(),
        "text": pa.string(),
        "retracts_text": pa.bool_(),
    }
)

# Exceptions that zipfile raises on corrupt data. OSError is deliberately excluded: a storage error
# must fail the task so that Spark retries it, rather than quarantine a valid archive.
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    struct.error,
    EOFError,
    OverflowError,
    RuntimeError,
    ValueError,
)
_SUPPORTED_COMPRESSION_METHODS = (zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED)


def unzip_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Extract ``archive_id, file_name, zip_bytes, uri, is_skipped`` into `CHUNK_SCHEMA` rows."""
    archives = (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    )
    chunks = (
        chunk for archive in archives for chunk in _extract_archive_rows(**archive)
    )
    while rows := list(islice(chunks, CHUNKS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(rows, CHUNK_SCHEMA)


def _extract_archive_rows(
    archive_id: int,
    file_name: str,
    zip_bytes: bytes | None,
    uri: str | None,
    is_skipped: bool = False,
) -> Iterator[dict]:
    """Decompress an archive in a single pass, yielding its chunks and then a final status row.

    A checksum can only be verified at the end of its member. Up to `CHUNKS_PER_BATCH` chunks are
    buffered; if corruption is detected after a flush, the status row retracts the emitted chunks.
    """
    id_fields = {"archive_id": archive_id, "file_name": file_name}
    if is_skipped:
        yield {**id_fields, "status": "skipped"}
        return
    buffer, has_flushed = [], False
    with _open_archive(zip_bytes, uri) as source:
        try:
            archive = zipfile.ZipFile(source)
            status_row = {**id_fields, "status": _get_archive_status(archive)}
            for chunk in _iter_member_chunks(archive):
                buffer.append(status_row | chunk)
                if len(buffer) == CHUNKS_PER_BATCH:
                    yield from buffer
                    buffer, has_flushed = [], True
        except _CORRUPT_ARCHIVE_ERRORS:
            buffer, status_row = [], {
                **id_fields,
                "status": "unreadable",
                "retracts_text": has_flushed,
            }
    yield from (*buffer, status_row)


def _open_archive(zip_bytes: bytes | None, uri: str | None) -> IO[bytes]:
    if uri is None:
        return io.BytesIO(zip_bytes or b"")
    file_system, path = resolve_uri(uri)
    source = file_system.open_input_file(path)
    return source if source.size() else io.BytesIO()


def _iter_member_chunks(archive: zipfile.ZipFile) -> Iterator[dict]:
    """Yield chunks of the rating and movie members. Others are read only to verify checksums."""
    for member in archive.infolist():
        if member.compress_type not in _SUPPORTED_COMPRESSION_METHODS:
            raise zipfile.BadZipFile(
                f"{member.filename} is neither stored nor deflated"
            )
        with archive.open(member) as stream:
            if _get_base_name(member) in (RATINGS_MEMBER, MOVIES_MEMBER):
                yield from (
                    {"member": member.filename, **chunk}
                    for chunk in _iter_line_chunks(stream)
                )
            while stream.read(CHUNK_BYTES):
                pass


def _get_base_name(member: zipfile.ZipInfo) -> str:
    return member.filename.rpartition("/")[2]


def _get_archive_status(archive: zipfile.ZipFile) -> str:
    name_counts = Counter(map(_get_base_name, archive.infolist()))
    member_counts = (name_counts[RATINGS_MEMBER], name_counts[MOVIES_MEMBER])
    if min(member_counts) == 0:
        return "missing_member"
    return "repeated_member" if max(member_counts) > 1 else "ok"


def _iter_line_chunks(stream: IO[bytes]) -> Iterator[dict]:
    """Yield chunks of complete, LF-separated lines, so a member never has to fit in memory."""
    line_no = 1
    while data := stream.read(CHUNK_BYTES):
        data = (data + stream.readline()).replace(b"\r\n", b"\n").removesuffix(b"\n")
        yield {"first_line_no": line_no, "text": data.decode("utf-8", errors="replace")}
        line_no += data.count(b"\n") + 1
