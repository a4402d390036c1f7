"""Tests for archive export. Raw archive contents are checked using only the standard library."""

import zipfile
from pathlib import Path

import pytest

from starsift.jobs import ingest
from starsift.jobs.export import export_archives
from starsift.plans import loading
from starsift.sources.archives import read_archives, unpack
from tests.support import assert_same_rows, with_read_counter, table, write_tables

MOVIES = [
    (1, "Odd:::Tale:\r\n(1999)::", "Saga::Chase\n"),
    (2, None, None),
    (3, ":Λυρ🎞 ", ":"),
    (4, "Unrated (2000)", "Saga"),
]
EXPECTED_EXPORTED_MOVIES = {
    1: ("Odd:Tale:  (1999)", "Saga::Chase "),
    2: ("", ""),
    3: (":Λυρ🎞 ", ":"),
}
RATINGS = [
    *[(-5, 1, 4.0, 100)] * 7,
    (-5, 2, 0.5, None),
    (2**62, 10**18 - 1, 5.0, -1),
    (8, 3, 3.5, 0),
    (9, 1, 1.0, 9_999_999_999),
    (9, 3, 1.0, 5),
    (9, 77, 2.0, 6),
]
EXPECTED_REJECTED_ROWS = [
    (7, -1, 3.0, 1, "bad_movie_id"),
    (8, 10**18, 3.0, 1, "bad_movie_id"),
]
EXPECTED_REJECTED_ROWS += [(8, 1, 3.3, 1, "off_scale"), (8, 1, 3.0, 10**10, "bad_ts")]


def test_export_assigns_sequential_user_ids_and_keeps_each_user_in_one_archive(
    spark, tmp_path, no_broadcast
):
    tables = table(spark, RATINGS + EXPECTED_REJECTED_ROWS, "ratings"), table(
        spark, MOVIES, "movies"
    )
    export = export_archives(
        *tables, str(tmp_path / "pub lic"), str(tmp_path / "private"), 4
    )
    user_assignments = {
        -5: (1, "1.zip"),
        8: (2, "3.zip"),
        9: (3, "3.zip"),
        2**62: (4, "4.zip"),
    }
    expected = [
        (
            *user_assignments[user_id][::-1],
            movie_id,
            *rest,
            *EXPECTED_EXPORTED_MOVIES.get(movie_id, (None, None)),
        )
        for user_id, movie_id, *rest in RATINGS
    ]
    assert_same_rows(export.ratings(), expected)
    users_df = export.private.read("users").select("user_id", "user_no")
    assert_same_rows(
        users_df,
        [(user_id, user_no) for user_id, (user_no, _) in user_assignments.items()],
    )
    assert_same_rows(export.private.read("quarantine"), EXPECTED_REJECTED_ROWS)
    expected_manifest = [(1, "1.zip", 8, 2), (3, "3.zip", 4, 2), (4, "4.zip", 1, 0)]
    assert_same_rows(export.public.read("manifest"), expected_manifest)

    archive_dir = Path(export.public.path, "archives")
    with zipfile.ZipFile(archive_dir / "1.zip") as archive:
        assert archive.read("ratings.dat") == b"1::1::4::100\n" * 7 + b"1::2::0.5::\n"
        assert (
            archive.read("movies.dat") == b"1::Odd:Tale:  (1999)::Saga::Chase \n2::::\n"
        )
    expected_audit = [
        (archive_id, "ok", n_ratings, 0, n_movies, 0)
        for archive_id, _, n_ratings, n_movies in expected_manifest
    ]
    assert_same_rows(
        unpack(read_archives(spark, str(archive_dir))).audit(), expected_audit
    )


def test_export_without_rejects_scans_ratings_twice_and_unpacks_once(
    spark, tmp_path, monkeypatch
):
    ratings_df, rows_read = with_read_counter(table(spark, RATINGS, "ratings"))
    unpack_calls = []

    def unpack_spy(archives_df):
        unpack_calls.append(archives_df)
        return unpack(archives_df)

    monkeypatch.setattr(loading, "read_ratings", lambda *_: ratings_df)
    monkeypatch.setattr(ingest, "unpack", unpack_spy)
    actual_df = loading.export_rating_archives(
        spark, write_tables(tmp_path, {"movies": MOVIES})
    )
    expected = [
        (*row[1:], *EXPECTED_EXPORTED_MOVIES.get(row[1], (None, None)))
        for row in RATINGS
    ]
    assert_same_rows(actual_df.drop("file_name", "user_no"), expected)
    assert (rows_read.value, len(unpack_calls)) == (2 * len(RATINGS), 1)


def test_null_key_ratings_are_quarantined_and_excluded_from_user_mapping(
    spark, tmp_path, folder
):
    null_key_rows = [
        (None, 1, 3.0, 1, "bad_user_id"),
        (2, None, 3.0, 1, "bad_movie_id"),
    ] * 2
    tables = table(spark, [*null_key_rows, (3, 1, 3.0, 1)], "ratings"), table(
        spark, MOVIES, "movies"
    )
    private_version = export_archives(
        *tables, folder, str(tmp_path / "private")
    ).private
    assert_same_rows(private_version.read("quarantine"), null_key_rows)
    assert_same_rows(private_version.read("users"), [(3, 1, 1, 1)])
