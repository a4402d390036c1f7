"""Tests for WARC reading, writing and recovery. All archives and their corruption are synthetic."""

import gzip
import hashlib
import io
import random
import zlib
from collections import defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from starsift.llm import gzip_members, queries
from starsift.llm.warc import salvage_warc, scan_warc, write_warc
from starsift.llm.warc_records import CorruptRange, WarcRecord, format_record, salvage
from tests.llm.support import documents
from tests.support import make_arrow_table, as_tuples, assert_same_rows, write_files

PAGES_SCHEMA = "page_id bigint, url string, html string"
BLOCKS = [f"block {i} ".encode() * 20 for i in range(5)]


def record(block: bytes) -> bytes:
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": "<urn:x>",
        "WARC-Date": "2020-01-01",
    }
    return format_record(fields, block)


def salvage_records(content: bytes) -> list[WarcRecord | CorruptRange]:
    return list(salvage(io.BytesIO(content), len(content)))


def summarize_records(content: bytes) -> list[bytes | str]:
    items = salvage_records(content)
    return [
        item.damage if isinstance(item, CorruptRange) else b"".join(item.parts())
        for item in items
    ]


@given(
    st.booleans(),
    st.integers(0, 4),
    st.integers(0, 130),
    st.integers(0, 300),
    st.binary(),
)
@settings(deadline=None, max_examples=300)
def test_corruption_is_isolated_to_affected_record(
    compressed, index, offset, n_deleted, inserted
):
    parts = [
        gzip.compress(record(block)) if compressed else record(block)
        for block in BLOCKS
    ]
    parts[index] = parts[index][:offset] + inserted + parts[index][offset + n_deleted :]
    items = salvage_records(b"".join(parts))
    blocks = [b"".join(item.parts()) for item in items if isinstance(item, WarcRecord)]
    assert blocks in (BLOCKS, BLOCKS[:index] + BLOCKS[index + 1 :])
    starts, ends = zip(*dict.fromkeys((item.start, item.end) for item in items))
    assert (*starts, sum(map(len, parts))) == (0, *ends)


@pytest.mark.parametrize(
    ("damaged", "reason"),
    [
        (b"\x00" * 16_380, "no version line"),
        (record(b"abc").replace(b"abc", b"abd"), "wrong block digest"),
        (record(b"abc").replace(b"Length: 3", b"Length: 30"), "wrong length"),
        (
            record(b"abc").replace(b"Length: 3", b"Length: 99999999999"),
            "record cut off",
        ),
        (record(b"abc").replace(b"Length: 3", b"Length: -3"), "unreadable length"),
        (record(b"abc").replace(b"WARC-Date", b"Date"), "required field missing"),
        (record(b"abc").replace(b"Type: ", b"Type "), "malformed header"),
        (
            gzip.compress(record(b"abc"), 0).replace(b"abc", b"abd"),
            "corrupt gzip member",
        ),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_validation_failures_report_range_and_reason(damaged, reason):
    before = record(b"before")
    after = gzip.compress(record(b"after"))
    assert summarize_records(before + damaged + after) == [b"before", reason, b"after"]
    assert salvage_records(before + damaged + after)[1] == CorruptRange(
        len(before), len(before + damaged), reason
    )


def test_nested_records_are_treated_as_payload():
    nested = record(b"inner") + gzip.compress(record(b"inner"))
    assert summarize_records(record(nested)) == [nested]


def test_file_compressed_as_single_large_gzip_member(monkeypatch):
    monkeypatch.setattr(gzip_members, "HELD_BYTES", 100)
    monkeypatch.setattr(gzip_members, "_BOOKMARK_BYTES", 64)
    member = gzip.compress(record(BLOCKS[0]) + b"junk" + record(BLOCKS[1]))
    expected = [BLOCKS[0], "no version line", BLOCKS[1]]
    recovered = [*BLOCKS[:2], "gzip member cut off"]
    assert summarize_records(member + member + member[:-3]) == [
        *expected,
        *expected,
        *recovered,
    ]


@pytest.mark.parametrize("level", [0, 6])
@pytest.mark.parametrize("held_bytes", [100, 1 << 24])
def test_corrupt_member_yields_intact_records_exactly_once(
    monkeypatch, level, held_bytes
):
    monkeypatch.setattr(gzip_members, "HELD_BYTES", held_bytes)
    monkeypatch.setattr(gzip_members, "_BOOKMARK_BYTES", 500)
    blocks = [random.Random(seed).randbytes(40).hex().encode() for seed in range(1000)]
    member = gzip.compress(b"".join(map(record, blocks)), level)
    next_member = gzip.compress(record(b"z"))
    assert summarize_records(member[:-3]) == [*blocks, "gzip member cut off"]
    assert summarize_records(member[:-3] + next_member) == [
        *blocks,
        "corrupt gzip member",
        b"z",
    ]
    assert [
        item.is_rescued for item in salvage_records(member[:-3] + next_member)[-3::2]
    ] == [True, False]

    first_half = member[: len(member) // 2]
    n_intact = len(zlib.decompressobj(31).decompress(first_half)) // len(
        record(blocks[0])
    )
    for suffix in (
        next_member,
        b"\xff" * 50 + member[len(first_half) + 50 :] + next_member,
    ):
        recovered = [
            item
            for item in summarize_records(first_half + suffix)
            if isinstance(item, bytes)
        ]
        assert recovered[:n_intact] == blocks[:n_intact]
        assert recovered == [block for block in blocks if block in set(recovered)] + [
            b"z"
        ]


def test_corrupt_member_drops_records_without_digest():
    no_digest = record(b"abc").replace(b"Block-Digest", b"Comment")
    assert summarize_records(gzip.compress(no_digest)) == [b"abc"]
    assert summarize_records(gzip.compress(no_digest * 9)[:-3]) == [
        "gzip member cut off"
    ]


def test_headers_have_no_size_limit():
    padded = record(b"abc").replace(b"<urn:x>", b"<urn:" + b"x" * (17 << 20) + b">")
    assert summarize_records(padded + padded[:60] + bytes(10**6)) == [
        b"abc",
        "malformed header",
    ]


@pytest.mark.parametrize("part_bytes", [3, 4000])
def test_large_payloads_are_split_into_parts(spark, folder, part_bytes):
    pages = [(1, "u", "<p>é</p>" * 900), (2, "u", "<p>é</p>" * 900), (3, "u", "")]
    write_warc(documents(spark, pages, PAGES_SCHEMA), folder)
    parts_by_page = defaultdict(list)
    for row in (
        scan_warc(spark, folder, part_bytes=part_bytes).orderBy("part").collect()
    ):
        assert (
            row.part == len(parts_by_page[row.page_id])
            and len(row.payload) <= part_bytes
        )
        assert (
            row.payload_digest
            == hashlib.sha1(pages[row.page_id - 1][2].encode()).hexdigest()
        )
        parts_by_page[row.page_id].append(row.payload)
    assert [b"".join(parts_by_page[page_id]).decode() for page_id in (1, 2, 3)] == [
        "",
        pages[1][2],
        "",
    ]


def test_manifest_mismatches_are_reported_as_corrupt_ranges(spark, tmp_path):
    folder = tmp_path / "100% odd name"
    pages = documents(spark, [(i, "u", "text") for i in range(30)], PAGES_SCHEMA)
    write_warc(pages, str(folder), file_bytes=900)
    emptied, truncated, extended, replaced, *_ = files = sorted(
        folder.glob("*.warc.gz")
    )
    content = {file: file.read_bytes() for file in files}
    sizes = {file: len(content[file]) for file in files}
    cutoff = salvage_records(content[truncated])[1].start
    emptied.write_bytes(b"")
    truncated.write_bytes(content[truncated][:cutoff])
    extended.write_bytes(content[extended] + record(b""))
    same_size_records = (
        record(bytes(n))
        for n in range(2000)
        if len(record(bytes(n))) == sizes[replaced]
    )
    replaced.write_bytes(next(same_size_records))
    corrupt_ranges = (
        scan_warc(spark, str(folder)).filter("damage IS NOT NULL").collect()
    )
    n_expected = len(salvage_records(content[replaced]))
    assert {folder / Path(row.file).name: row[1:4] for row in corrupt_ranges} == {
        emptied: (0, sizes[emptied], "file missing or empty"),
        truncated: (cutoff, sizes[truncated], "file shorter than listed"),
        extended: (
            sizes[extended],
            sizes[extended] + len(record(b"")),
            "file longer than listed",
        ),
        replaced: (0, sizes[replaced], f"1 records instead of the {n_expected} listed"),
    }


def test_query_matches_python_reference(spark, small_dir, tmp_path):
    pages = as_tuples(pq.read_table(f"{small_dir}/pages.parquet"))
    pages += [
        (sign * (10**6 + i), *pages[i % 7][1:]) for i in range(12) for sign in (1, -1)
    ]
    pq.write_table(make_arrow_table(pages, PAGES_SCHEMA), tmp_path / "pages.parquet")
    expected = []
    max_id_by_html = {html: page_id for page_id, _, html in sorted(pages)}
    for page_id, _, html in pages:
        payload = (html or "").encode()
        is_revisit = len(payload) >= 1000 and page_id != max_id_by_html[html]
        record_fields = (
            ("revisit", max_id_by_html[html]) if is_revisit else ("response", None)
        )
        expected.append(
            (page_id, len(payload), hashlib.sha1(payload).hexdigest(), *record_fields)
        )
    assert_same_rows(queries.warc_archives(spark, str(tmp_path)), expected)


def test_pages_round_trip_with_revisit_records(spark, folder, no_broadcast):
    large = "é" * 500
    small = "x" * 999
    huge = "\r\n\r\nWARC/1.1\r\n<p>" * 150_000
    pages = [(i, f"http://a.example/{i}", large) for i in (3, -1, 9, 9, 4, 4, None)]
    pages += [
        (10, None, small),
        (11, "http://b\r\nX: é", small),
        (12, "", None),
        (13, "u", ""),
    ]
    pages += [(14, "u", huge)]
    write_warc(documents(spark, pages, PAGES_SCHEMA), folder, file_bytes=900)
    expected = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        is_revisit = page_id in (3, -1, 4)
        record_fields = (
            ("revisit", 9, b"") if is_revisit else ("response", None, payload)
        )
        expected.append(
            (
                page_id,
                len(payload),
                hashlib.sha1(payload).hexdigest(),
                *record_fields,
                None,
            )
        )
    columns = "page_id payload_bytes payload_digest record_type refers_to payload damage".split()
    records = scan_warc(spark, folder)
    assert_same_rows(records.select(columns), expected)
    urls = dict(records.select("page_id", "url").collect())
    assert (urls[10], urls[11]) == ("about:blank", "http://b%0D%0AX:%20%C3%A9")
    manifest = spark.read.parquet(f"{folder}/_manifest").collect()
    assert len(manifest) > 2 and sum(row.n_records for row in manifest) == len(pages)
    for row in manifest:
        assert gzip.decompress(Path(folder, row.file).read_bytes()).startswith(
            b"WARC/1.1\r\n"
        )


def test_salvage_publishes_records_and_quarantine_tables(spark, tmp_path, folder):
    first = record(b"one")
    truncated = gzip.compress(record(b"saved") + record(b"lost"))[:-20]
    files = {"a.warc": first + b"junk" + record(b"two"), "b.WARC.GZ": truncated}
    files |= {"c.warc": b"", "d.txt": b"x"}
    version = salvage_warc(spark, write_files(tmp_path / "in put", files), folder)
    records = version.read("records").select("payload", "page_id", "is_rescued")
    expected = [(b"one", None, False), (b"two", None, False), (b"saved", None, True)]
    assert_same_rows(records, expected)
    quarantined = [
        (Path(row.file).name, *row[1:]) for row in version.read("quarantine").collect()
    ]
    junk_range = ("a.warc", len(first), len(first) + 4, "no version line")
    assert_same_rows(
        quarantined,
        [junk_range, ("b.WARC.GZ", 0, len(truncated), "gzip member cut off")],
    )


@pytest.mark.parametrize("split_bytes", [7, 150, 1000])
def test_split_scan_matches_whole_file_scan(spark, tmp_path, split_bytes):
    plain = [record(block) for block in BLOCKS]
    gzipped = [gzip.compress(part) for part in plain]
    nested = record(b"".join(plain + gzipped))
    mixed = [
        b"junk",
        *plain,
        nested,
        gzipped[0][:-9],
        *gzipped,
        bytes(2500),
        plain[1][:90],
    ]
    mixed += [
        gzip.compress(nested, 0),
        gzip.compress(b"no record"),
        plain[2],
        b"WARC/1.1\r",
    ]
    files = {
        "mixed.warc": b"".join(mixed),
        "solid.warc.gz": gzip.compress(b"".join(plain), 0),
    }
    input_dir = write_files(
        tmp_path / "in", files | {"empty.warc": b"", "junk.warc": b"x" * 20}
    )
    split_df = scan_warc(spark, input_dir, split_bytes).withColumn(
        "task", spark_partition_id()
    )
    rows = split_df.collect()
    assert_same_rows([row[:-1] for row in rows], scan_warc(spark, input_dir))
    assert len({row.task for row in rows if row.file.endswith("mixed.warc")}) > 3


def test_empty_table(spark, folder):
    write_warc(documents(spark, [], PAGES_SCHEMA), folder)
    assert scan_warc(spark, folder).collect() == []
