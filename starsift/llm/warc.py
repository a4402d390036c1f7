"""Write web pages as WARC archives, and read archives while tolerating corruption."""

import gzip
import hashlib
import io
import re
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime, timezone
from itertools import chain, count
from string import punctuation
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    lead,
    length,
    lit,
    sha2,
    struct,
    unhex,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starsift.llm.corpus import freeing_shuffles, write_scratch_table, encode_utf8
from starsift.llm.gzip_members import FileSlice
from starsift.llm.sieve import build_bloom_predicate
from starsift.llm.warc_records import (
    PART_BYTES,
    CorruptRange,
    WarcRecord,
    compute_digest,
    format_record,
    format_sha1_digest,
    parse_digest,
    find_record_bounds,
    salvage,
)
from starsift.operators.joins import can_broadcast, lookup_join
from starsift.session import register_pickle_by_value, get_shuffle_partitions
from starsift.storage.files import OwnedDirectory, exists, qualify_path
from starsift.storage.scratch import release
from starsift.storage.sizes import estimate_size_in_bytes
from starsift.storage.task_files import creating, open_file, get_part_file_name
from starsift.storage.versions import Version, publish

register_pickle_by_value(__name__)

MIN_REVISIT_BYTES = 1000
FILE_BYTES = 1 << 30
# Splitting a file requires an extra pass, which isn't worthwhile for standard-size archives.
SPLIT_BYTES = 2 * FILE_BYTES

_COMPRESS_LEVEL = 4
_BATCH_BYTES = 8 << 20
_ROWS_PER_BATCH = 256
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"^content-length:[ \t]*([0-9]{1,18})\s*$", re.IGNORECASE | re.MULTILINE
)
_HTTP_HEADER_END_PATTERN = re.compile(rb"\n\r?\n")
_PAGE_RECORD_ID_PATTERN = re.compile("<urn:page:(-?[0-9]{1,19})>")
_LOCATION_SCHEMA = "file string, start bigint, end bigint"
_CONTENT_SCHEMA = (
    "record_type string, record_id string, page_id bigint, url string, date string,"
    " payload binary, payload_bytes bigint, payload_digest string, refers_to_record string,"
    " refers_to bigint, part int, is_rescued boolean"
)
_MANIFEST_SCHEMA = "file string, n_records bigint, size bigint"


def write_warc(
    pages: DataFrame,
    directory: str,
    fetched_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    file_bytes: int = FILE_BYTES,
) -> None:
    """Write one record per ``page_id, url, html`` row to ``.warc.gz`` files in a new directory.

    The payload is the UTF-8 encoded HTML, or empty if it is null. Identical payloads of at least
    `min_revisit_bytes` are deduplicated: the page with the largest id is written as a response
    record and the others as revisit records that refer to it. Each record is a separate gzip
    member. A Parquet ``_manifest`` listing the files is written last.

    Duplicate rows each get a record. A row with a null id is always a response. Whitespace and other
    characters not allowed in a URI are percent-encoded, and a null URL becomes ``about:blank``.
    """
    spark = pages.sparkSession
    directory = OwnedDirectory(spark, directory).path
    timestamp = (fetched_at or datetime.now(timezone.utc)).astimezone(timezone.utc)
    date = timestamp.strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(
        col("page_id").cast("bigint"),
        coalesce("url", lit("about:blank")).cast("binary").alias("url"),
        encode_utf8("html").alias("payload"),
    )
    # Deduplicate payloads by SHA-256, because SHA-1 is vulnerable to collision attacks.
    rows = rows.withColumn("identity", unhex(sha2("payload", 256)))
    revisits = _find_revisits(rows.where(length("payload") >= min_revisit_bytes))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = (
            gzip.compress(_format_page(page, date), _COMPRESS_LEVEL, mtime=0)
            for batch in batches
            for offset in range(0, len(batch), _ROWS_PER_BATCH)
            for page in batch.slice(offset, _ROWS_PER_BATCH).to_pylist()
        )
        yield from _write_files(directory, members, file_bytes)

    # Sort so that every task attempt writes the same records to the same files.
    records = _join_originals(rows, revisits).sortWithinPartitions(
        "page_id", "identity", "url"
    )
    manifest = records.mapInArrow(write_partition, _MANIFEST_SCHEMA)
    with freeing_shuffles(spark):
        manifest.write.parquet(f"{directory}/_manifest")
    release(revisits)


def scan_warc(
    spark: SparkSession,
    directory: str,
    split_bytes: int = SPLIT_BYTES,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Read a directory's ``.warc`` and ``.warc.gz`` files, with a row per record or corrupt range.

    Every row has ``file``, the ``start`` and ``end`` byte offsets in that file, and ``damage``,
    which is null for a record and holds the error reason for a corrupt range. Files larger than
    `split_bytes` are split across tasks at record boundaries and produce the same rows as a
    single-task read.

    ``payload`` is the HTTP body as stored, or the whole block for non-HTTP records. A block larger
    than `part_bytes` spans multiple rows, numbered from 0 by ``part``. ``payload_bytes`` and the
    hex SHA-1 ``payload_digest`` describe the full payload, even for revisit records, which don't
    store it. ``page_id`` and ``refers_to`` are null unless the record ids use the `write_warc`
    format. ``is_rescued`` marks a record recovered from a corrupt gzip member, for which only the
    block could be verified.

    If the directory has a manifest, missing files and missing or extra bytes are also reported as
    corrupt ranges, as is an unsplit file that appears intact but has the wrong record count.
    """
    if min(split_bytes, part_bytes) < 1:
        raise ValueError("tasks and rows must have room for at least one byte")
    schema = StructType.fromDDL(f"{_LOCATION_SCHEMA}, damage string, {_CONTENT_SCHEMA}")
    arrow_schema = to_arrow_schema(schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for split in chain.from_iterable(batch.to_pylist() for batch in batches):
            for row in _read_split(part_bytes, **split):
                rows.append(row)
                buffered_bytes += 1024 + len(row.get("payload", b""))
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    options = {
        "pathGlobFilter": "*.[wW][aA][rR][cC]{,.[gG][zZ]}",
        "recursiveFileLookup": True,
    }
    files = spark.read.format("binaryFile").options(**options).load(directory)
    is_large = col("length") > split_bytes
    file_sizes = files.select("path", "length")
    small_files = file_sizes.where(~is_large)
    manifest = _read_manifest(spark, directory)
    if manifest is not None:
        expected_counts = manifest.selectExpr("path", "size AS length", "n_records")
        n_partitions = max(
            get_shuffle_partitions(spark), estimate_size_in_bytes(files) // FILE_BYTES
        )
        small_files = small_files.join(
            expected_counts, ["path", "length"], "left"
        ).repartition(n_partitions)
    small_file_splits = small_files.withColumnRenamed("length", "stop").withColumn(
        "start", lit(0)
    )
    large_file_splits = _plan_splits(file_sizes.where(is_large), split_bytes)
    rows = small_file_splits.unionByName(
        large_file_splits, allowMissingColumns=True
    ).mapInArrow(read_partition, schema)
    if manifest is None:
        return rows
    return rows.unionByName(
        _find_size_mismatches(manifest, file_sizes), allowMissingColumns=True
    )


def salvage_warc(
    spark: SparkSession, directory: str, output: str, split_bytes: int = SPLIT_BYTES
) -> Version:
    """Publish the ``records`` recovered by `scan_warc`, with corrupt ranges in ``quarantine``."""
    scanned = write_scratch_table(scan_warc(spark, directory, split_bytes))
    with publish(spark, output) as version:
        version.write("records", scanned.where("damage IS NULL").drop("damage"))
        corrupt_ranges = scanned.where("damage IS NOT NULL")
        version.write(
            "quarantine", corrupt_ranges.select("file", "start", "end", "damage")
        )
    release(scanned)
    return version


def _find_revisits(pages: DataFrame) -> DataFrame:
    """Return a scratch table mapping each duplicate's ``page_id, identity`` to its ``original``."""
    digests = write_scratch_table(
        pages.select("page_id", "url", "identity").where("page_id IS NOT NULL")
    )
    originals = write_scratch_table(
        digests.groupBy("identity")
        .agg(F.max(struct("page_id", "url")).alias("original"), F.count("*").alias("n"))
        .where("n > 1")
    )
    duplicates = lookup_join(digests, originals, "identity", "inner").where(
        "page_id < original.page_id"
    )
    revisits = write_scratch_table(
        duplicates.select("page_id", "identity", "original").distinct()
    )
    release(digests, originals)
    return revisits


def _join_originals(pages: DataFrame, revisits: DataFrame) -> DataFrame:
    """Join pages to their originals, shuffling only possible revisits when unable to broadcast."""
    join_keys = ["page_id", "identity"]
    if can_broadcast(revisits):
        return lookup_join(pages, revisits, join_keys)
    is_candidate = build_bloom_predicate(revisits, "page_id")
    joined = lookup_join(pages.where(is_candidate), revisits, join_keys)
    return joined.unionByName(pages.where(~is_candidate), allowMissingColumns=True)


def _format_page(page: dict, date: str) -> bytes:
    def format_record_id(page_id: int | None) -> str:
        return f"<urn:page:{page['identity'].hex() if page_id is None else page_id}>"

    payload = page["payload"]
    original = page["original"]
    http_header = _HTTP_HEADER_TEMPLATE.format(len(payload)).encode()
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": format_record_id(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"], safe=punctuation),
        "WARC-Payload-Digest": format_sha1_digest(hashlib.sha1(payload).digest()),
        "Content-Type": "application/http;msgtype=response",
    }
    if not original:
        return format_record(fields, http_header + payload)
    revisit_fields = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": format_record_id(original["page_id"]),
        "WARC-Refers-To-Target-URI": quote(original["url"], safe=punctuation),
        "WARC-Refers-To-Date": date,
    }
    return format_record(fields | revisit_fields, http_header)


def _write_files(
    directory: str, members: Iterator[bytes], file_bytes: int
) -> Iterator[pa.RecordBatch]:
    for file_index, first_member in zip(count(), members):
        file_name = get_part_file_name(f"-{file_index:04d}.warc.gz")
        n_records = 0
        size = 0
        with creating(directory, file_name) as file:
            for member in chain([first_member], members):
                n_records, size = n_records + 1, size + file.write(member)
                if size >= file_bytes:
                    break
        yield pa.record_batch(
            {"file": [file_name], "n_records": [n_records], "size": [size]}
        )


def _read_manifest(spark: SparkSession, directory: str) -> DataFrame | None:
    if not exists(spark, f"{directory}/_manifest"):
        return None
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{directory}/_manifest")
    return manifest.withColumn(
        "path", concat(lit(f"{qualify_path(spark, directory)}/"), "file")
    )


def _find_size_mismatches(manifest: DataFrame, file_sizes: DataFrame) -> DataFrame:
    """Compare file sizes to the manifest. Spark omits empty files, so they count as missing."""
    mismatches = (
        manifest.join(file_sizes, "path", "left")
        .fillna({"length": 0})
        .where("length != size")
    )
    reason = (
        when(col("length") == 0, "file missing or empty")
        .when(col("length") < col("size"), "file shorter than listed")
        .otherwise("file longer than listed")
    )
    location_exprs = (
        "path AS file",
        "least(length, size) AS start",
        "greatest(length, size) AS end",
    )
    return mismatches.select(*map(expr, location_exprs), reason.alias("damage"))


def _plan_splits(files: DataFrame, split_bytes: int) -> DataFrame:
    """Return ``path, start, stop`` splits of about `split_bytes`, aligned to record boundaries."""

    def add_split_extents(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            extents = [_find_split_extent(**split) for split in batch.to_pylist()]
            for name, offsets in zip(("first", "end"), zip(*extents)):
                batch = batch.append_column(name, pa.array(offsets, pa.int64()))
            yield batch

    n_partitions = get_shuffle_partitions(files.sparkSession)
    file_window = Window.partitionBy("path").orderBy("start")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    non_overlapping_start = when(
        col("first") >= F.max("end").over(preceding_window), col("first")
    )
    return (
        files.withColumn(
            "start", expr(f"explode(sequence(0L, length - 1, {split_bytes}L))")
        )
        .selectExpr("path", "start", f"least(start + {split_bytes}L, length) AS stop")
        .repartition(n_partitions)
        .mapInArrow(
            add_split_extents,
            "path string, start bigint, stop bigint, first bigint, end bigint",
        )
        .select(
            "path",
            when(col("start") == 0, 0).otherwise(non_overlapping_start).alias("cut"),
            F.max("stop").over(Window.partitionBy("path")).alias("size"),
        )
        .where("cut IS NOT NULL")
        .withColumnRenamed("cut", "start")
        .select(
            "path",
            "start",
            coalesce(lead("start").over(file_window), "size").alias("stop"),
        )
        .repartition(n_partitions)
    )


@contextmanager
def _open_buffered(path: str) -> Iterator[tuple[BinaryIO, int]]:
    with open_file(path) as file:
        yield io.BufferedReader(FileSlice(file, 0, file.size()), 1 << 20), file.size()


def _find_split_extent(path: str, start: int, stop: int) -> tuple[int | None, int]:
    with _open_buffered(path) as (file, size):
        return find_record_bounds(file, size, start, stop)


def _read_split(
    part_bytes: int, path: str, start: int, stop: int, n_records: int | None = None
) -> Iterable[dict]:
    n_read, is_intact = 0, True
    with _open_buffered(path) as (file, size):
        for item in salvage(file, size, start, stop, part_bytes):
            location = {"file": path, "start": item.start, "end": item.end}
            if isinstance(item, CorruptRange):
                is_intact = False
                yield location | {"damage": item.damage}
            else:
                n_read, fields = n_read + 1, _extract_record_fields(item)
                for part_index, payload in enumerate(_split_http_header(item)[1]):
                    yield location | fields | {"part": part_index, "payload": payload}
    if is_intact and n_records not in (None, n_read):
        reason = f"{n_read} records instead of the {n_records} listed"
        yield {"file": path, "start": start, "end": stop, "damage": reason}


def _split_http_header(record: WarcRecord) -> tuple[bytes, Iterator[bytes]]:
    """Split a record's block into its HTTP header, if any, and one or more payload parts."""
    header, parts = bytearray(), record.parts()
    if record.fields.get("content-type", "").lower().startswith("application/http"):
        for part in parts:
            if match := _HTTP_HEADER_END_PATTERN.search(bytes(header[-2:]) + part):
                header_end = match.end() - len(header[-2:])
                return header + part[:header_end], chain([part[header_end:]], parts)
            header += part
    return header, chain([next(parts, b"")], parts)


def _extract_record_fields(record: WarcRecord) -> dict:
    fields, (http_header, payload) = record.fields, _split_http_header(record)
    if fields["warc-type"] == "revisit":
        length_match = _CONTENT_LENGTH_PATTERN.search(http_header)
        digest = parse_digest(fields.get("warc-payload-digest", ""))
        size = int(length_match[1]) if length_match else None
        sha1 = digest[1] if digest and digest[0] == "sha1" else None
    else:
        sha1, size = compute_digest("sha1", payload)
    return {
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "page_id": _parse_page_id(fields["warc-record-id"]),
        "url": fields.get("warc-target-uri"),
        "date": fields["warc-date"],
        "payload_bytes": size,
        "payload_digest": None if sha1 is None else sha1.hex(),
        "refers_to_record": fields.get("warc-refers-to"),
        "refers_to": _parse_page_id(fields.get("warc-refers-to", "")),
        "is_rescued": record.is_rescued,
    }


def _parse_page_id(record_id: str) -> int | None:
    match = _PAGE_RECORD_ID_PATTERN.fullmatch(record_id)
    return int(match[1]) if match and -(1 << 63) <= int(match[1]) < 1 << 63 else None
