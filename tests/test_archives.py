"""Tests for archive loading. All archives are synthetic, and some are deliberately corrupt."""

import zipfile
from pathlib import Path

import pyarrow as pa
import pytest

from starsift.plans.loading import audit_archives
from starsift.sources import unzip
from starsift.sources.archives import compute_folder_fingerprint, read_archives, unpack
from tests.samples import make_edge_case_archives
from tests.support import assert_same_rows, table, write_files, zip_bytes

EXPECTED_AUDIT_ROWS = [
    (1, "ok", 3, 2, 2, 1),
    (2, "ok", 1, 0, 0, 0),
    (3, "missing_member", None, None, None, None),
    (4, "repeated_member", None, None, None, None),
    *(
        (archive_id, "unreadable", None, None, None, None)
        for archive_id in (5, 6, 7, 8)
    ),
]


@pytest.fixture
def archive_folder(tmp_path) -> str:
    files = {
        f"{archive_id}.zip": data or b""
        for archive_id, data in make_edge_case_archives().items()
    }
    return write_files(
        tmp_path / "new exports 100%", {**files, "notes.txt": "not an archive"}
    )


@pytest.mark.runs(audit_archives, "odd_dir")
def test_audits_stored_archives(result):
    assert_same_rows(result, EXPECTED_AUDIT_ROWS)


@pytest.mark.parametrize(
    "max_bytes_in_memory", [10**6, 0], ids=["in_memory", "streamed"]
)
def test_reads_lines_from_intact_archives_in_folder(
    spark, archive_folder, max_bytes_in_memory
):
    archives = unpack(read_archives(spark, archive_folder, max_bytes_in_memory))
    members = {
        (1, "drop/ratings.dat"): ["1::10::4::100"] * 2
        + ["", "2::11::9::100", "2::12::3.5::x"],
        (1, "drop/movies.dat"): [
            "10::Première (1999)::Saga",
            "10::Second (2000)::Chase",
            "id::name::kinds",
        ],
        (2, "ratings.dat"): ["3::10::5::200"],
        (3, "ratings.dat"): ["4::10::5::200"],
        (4, "a/ratings.dat"): ["a"],
        (4, "b/ratings.dat"): [""],
        (4, "movies.dat"): ["m"],
    }
    expected = [
        (*key, *line) for key, lines in members.items() for line in enumerate(lines, 1)
    ]
    assert_same_rows(archives.lines(), expected)
    assert_same_rows(archives.audit(), EXPECTED_AUDIT_ROWS)


def test_loads_archive_without_extension_and_reports_other_files(spark, tmp_path):
    valid_zip = make_edge_case_archives()[2]
    files = {
        "file3a9c": valid_zip,
        "1.zip.bak": valid_zip,
        "empty.txt": b"",
        "LICENSE": b"made up",
    }
    archives = unpack(read_archives(spark, write_files(tmp_path / "drop.v1", files)))
    statuses = {
        Path(row.file_name).name: row.status for row in archives.statuses().collect()
    }
    assert statuses == dict(zip(files, ["ok", "skipped", "skipped", "unreadable"]))
    assert (archives.rating_lines().count(), archives.rejected().count()) == (1, 1)


def test_archives_with_same_name_get_distinct_ids(spark, tmp_path):
    for month in ("january", "february"):
        write_files(tmp_path / month, {"1.zip": make_edge_case_archives()[2]})
    assert (
        read_archives(spark, str(tmp_path)).select("archive_id").distinct().count() == 2
    )


def test_archive_id_is_independent_of_other_files(spark, tmp_path):
    def get_archive_ids(directory: Path) -> dict[str, int]:
        rows = read_archives(spark, str(directory)).collect()
        return {
            str(Path(row.file_name).relative_to(directory)): row.archive_id
            for row in rows
        }

    files = dict.fromkeys(
        ["1.zip", "2.zip", "drop-000001.zip"], make_edge_case_archives()[2]
    )
    write_files(tmp_path / "before", files)
    write_files(tmp_path / "moved on", files | {"2.ZIP": b"x", "Empty.Zip": b""})
    write_files(tmp_path / "moved on" / "sub", files)
    before = get_archive_ids(tmp_path / "before")
    after = get_archive_ids(tmp_path / "moved on")
    assert before["2.zip"] == 2 and before.items() <= after.items()
    assert len(after) == len(set(after.values())) == 8


def test_corruption_at_end_of_large_archive_discards_all_its_lines(spark):
    lines = ("x" * unzip.CHUNK_BYTES + "\n") * (unzip.CHUNKS_PER_BATCH + 9)
    valid_zip = zip_bytes(
        {"movies.dat": "", "ratings.dat": f"{lines}last"}, zipfile.ZIP_STORED
    )
    rows = [
        (1, "a.zip", valid_zip.replace(b"last", b"lost")),
        (2, "b.zip", make_edge_case_archives()[2]),
    ]
    archives = unpack(table(spark, rows, "rating_archives"))
    assert_same_rows(
        archives.statuses(), [(1, "a.zip", "unreadable"), (2, "b.zip", "ok")]
    )
    assert_same_rows(archives.lines().select("archive_id"), [(2,)])


def test_chunking_preserves_lines_of_large_member(spark):
    lines = ["" if i % 7 == 0 else f"{i}::🎞 {'x' * 90}" for i in range(9000)]
    lines.insert(5000, "y" * 2 * unzip.CHUNK_BYTES)
    data = zip_bytes({"ratings.dat": "\r\n".join(lines) + "\r\n"})
    archives = unpack(table(spark, [(1, "long.zip", data)], "rating_archives"))
    assert archives.chunks.count() > 4
    assert_same_rows(archives.lines().select("line_no", "line"), enumerate(lines, 1))


def test_single_byte_corruption_never_raises_or_alters_text():
    members = {
        "ratings.dat": "1::2::3::4\n" * 9,
        "movies.dat": "2::Title (2000)::Saga\n",
    }
    valid_zip = zip_bytes(members)
    corrupt_zips = [
        valid_zip[:offset] + bytes([valid_zip[offset] ^ mask]) + valid_zip[offset + 1 :]
        for offset in range(len(valid_zip))
        for mask in (1, 4, 128, 255)
    ]
    rows = [
        {"archive_id": 1, "file_name": "", "zip_bytes": data, "uri": None}
        for data in corrupt_zips
    ]
    chunks = pa.Table.from_batches(
        unzip.unzip_batches([pa.RecordBatch.from_pylist(rows)])
    )
    assert set(chunks["text"].to_pylist()) == {
        None,
        *(text[:-1] for text in members.values()),
    }


def test_fingerprint_changes_only_when_folder_changes(spark, tmp_path):
    folder = write_files(tmp_path, {"a.zip": b"one"})
    fingerprints = [
        compute_folder_fingerprint(spark, folder),
        compute_folder_fingerprint(spark, folder),
    ]
    for change in ({"b.zip": b""}, {"a.zip": b"other"}):
        fingerprints.append(
            compute_folder_fingerprint(spark, write_files(tmp_path, change))
        )
    assert fingerprints[0] == fingerprints[1] and len(set(fingerprints)) == 3
