"""Tests for the jobs' secondary outputs and their behaviour on reruns and failures.

All input files are synthetic, and the malformed lines are intentional.
"""

import pytest
from pyspark.sql.functions import lit, right

from starsift.jobs import analysis, history
from starsift.jobs.catalogue import load_movie_files, merge_delivery, store_catalogue
from starsift.jobs.ingest import load_archives, load_text_files, quarantine_lines
from starsift.jobs.report import publish_archive_report
from starsift.models.comparison import MODEL_NAMES
from starsift.plans import evaluation_sql, profiling, profiling_sql, splitting_sql
from starsift.sources.tables import read_table
from starsift.storage.versions import get_latest_version
from tests import brute_force, samples
from tests.support import (
    as_tuples,
    assert_matches_sql,
    assert_same_rows,
    table,
    write_files,
    write_tables,
    zip_bytes,
)


def test_each_archive_is_joined_to_its_own_catalogue(spark, tmp_path, folder):
    files = {
        f"{number}.zip": data or b""
        for number, data in samples.make_edge_case_archives().items()
    }
    for _ in range(2):
        load_archives(spark, write_files(tmp_path / "in", files), folder)
    version = get_latest_version(spark, folder)
    entries = [("Première (1999)", "Saga"), ("Second (2000)", "Chase")]
    matched = [(1, 1, 10, 4.0, 100, *entry) for entry in entries]
    unmatched = [(1, 2, 12, 3.5, None, None, None), (2, 3, 10, 5.0, 200, None, None)]
    assert_same_rows(version.read("ratings"), matched * 2 + unmatched)
    assert_same_rows(
        version.read("rejected_archives").select("archive_id", "reason"),
        enumerate(["missing_member", "repeated_member", *["unreadable"] * 4], start=3),
    )
    assert_same_rows(
        version.read("rejected_lines").select("line_no", "reason"),
        [(3, "blank"), (4, "off_scale"), (3, "bad_movie_id")],
    )


def test_text_ingest_reports_data_quality_issues(spark, tmp_path, folder):
    ratings_dir = write_files(
        tmp_path / "r", {"a.dat": "1::10::4::0\n1::11::3::x\n", "b.dat": "junk"}
    )
    movies_dir = write_files(
        tmp_path / "m", {"a.dat": "10::One (1999)::Saga\n10::Two\nten::Three\n"}
    )
    version = load_text_files(spark, ratings_dir, movies_dir, folder)
    assert_same_rows(
        version.read("features"),
        [
            (1, 10, 4.0, "One (1999)", "Saga", 1970, 1, 1999),
            (1, 10, 4.0, "Two", "", 1970, 1, None),
            (1, 11, 3.0, None, None, None, None, None),
        ],
    )
    assert as_tuples(version.read("repeated_movies")) == [(10, 2)]
    assert as_tuples(version.read("unlisted_movies")) == [(11, 1)]
    rejected_df = version.read("rejected_lines").select(
        right("file_name", lit(7)), "reason"
    )
    assert_same_rows(
        rejected_df, [("r/b.dat", "field_count"), ("m/a.dat", "bad_movie_id")]
    )

    movies_only = load_movie_files(spark, movies_dir, f"{folder}-movies")
    assert (
        movies_only.read("movies").count(),
        movies_only.read("rejected_lines").count(),
    ) == (2, 1)


def test_quarantine_counts_per_file_and_reason(spark, folder):
    lines = [(1, "a", ""), (2, "a", " "), (3, "b", "x"), (4, "b", "1::1::1::1")]
    counts_df = quarantine_lines(table(spark, lines, "rating_lines"), folder).read(
        "counts"
    )
    assert_same_rows(counts_df, [("a", "blank", 2), ("b", "field_count", 1)])


def test_catalogue_upsert_is_idempotent(spark, tmp_path, folder):
    movies = [(1, "Old", None), (2, "Same", "x"), (3, None, None)]
    store_catalogue(table(spark, movies, "movies"), folder)
    files = {
        "a.dat": "1::Earlier\n2::Same::x\n4::First\nbad\n4::New",
        "b.dat": "1::Old",
    }
    input_dir = write_files(tmp_path / "in", files)
    merged = [(1, "Old", ""), (2, "Same", "x"), (3, None, None), (4, "New", "")]
    for outcomes in (
        "updated unchanged kept inserted",
        "unchanged unchanged kept unchanged",
    ):
        version = merge_delivery(spark, input_dir, folder)
        expected = [
            (*movie, outcome) for movie, outcome in zip(merged, outcomes.split())
        ]
        assert_same_rows(version.read("movies"), expected)
        assert version.read("rejected_lines").count() == 1


def write_conflicting_archives(tmp_path) -> tuple[str, list[tuple]]:
    """Write two archives with conflicting catalogues; return their directory and joined rows."""
    ratings = samples.make_clustered_ratings(users=40, movies=30)
    files = {}
    joined = []
    for part, genres in enumerate(["Saga", "Chase"]):
        catalogue = {
            movie: (f"Film ({1990 + part + movie % 4})", genres) for movie in range(25)
        }
        members = {
            "ratings.dat": "\n".join(
                "::".join(map(str, row)) for row in ratings[part::2]
            ),
            "movies.dat": "\n".join(
                f"{m}::{t}::{g}" for m, (t, g) in catalogue.items()
            ),
        }
        files[f"drop-00000{part}.zip"] = zip_bytes(members)
        joined += [
            (*row, *catalogue.get(row[1], (None, None))) for row in ratings[part::2]
        ]
    return write_files(tmp_path / "in", files), joined


def test_publishes_full_report_from_archives(spark, tmp_path, folder):
    archive_dir, joined = write_conflicting_archives(tmp_path)
    report = publish_archive_report(
        spark, write_files(tmp_path / "in", {"X.ZIP": "junk"}), folder
    )
    archives_by_path = {row.file_name: row for row in report.read("archives").collect()}
    assert archives_by_path.pop(f"{archive_dir}/X.ZIP").status == "unreadable"
    archive_ids = {row.archive_id for row in report.read("ratings").collect()}
    assert len(archive_ids) == 2 and archive_ids == {
        row.archive_id for row in archives_by_path.values()
    }

    train, validation = brute_force.split(joined)
    errors, _ = brute_force.leaderboard(train, validation)
    ratings_by_genre = [
        [row[2] for row in train if row[5] == name] for name in ("Saga", "Chase", None)
    ]
    sum_of_means = sum(sum(ratings) / len(ratings) for ratings in ratings_by_genre)
    manifest = {name: metrics for name, *metrics in report.read("manifest").collect()}
    assert len(manifest) == 18
    assert manifest["model_leaderboard"] == [6, None, pytest.approx(sum(errors))]
    assert manifest["genre_summary"] == [3, len(train), pytest.approx(sum_of_means)]
    assert manifest["preview_splits"] == [12, None, None]


def test_text_analysis_splits_ratings_and_evaluates_models(spark, tmp_path, folder):
    ratings = samples.make_clustered_ratings(users=40, movies=30)
    movies = [(movie % 25, f"Film ({1990 + movie % 4})", "Saga") for movie in range(28)]
    input_dirs = [
        write_files(
            tmp_path / name,
            {"a.dat": "\n".join("::".join(map(str, row)) for row in rows)},
        )
        for name, rows in {"ratings": [*ratings, ("junk",)], "movies": movies}.items()
    ]
    version = analysis.analyse_text_files(spark, *input_dirs, folder, share=0.2, seed=3)
    joined = [
        (*row, *entry)
        for row in ratings
        for entry in [movie[1:] for movie in movies if movie[0] == row[1]]
        or [(None, None)]
    ]
    splits = brute_force.split(joined, "0.2", seed=3)
    for name, expected in zip(("train", "validation"), splits):
        assert_same_rows([row[:6] for row in version.read(name).collect()], expected)
    errors_df = version.read("leaderboard").select("model_no", "rmse")
    assert_same_rows(errors_df, enumerate(brute_force.leaderboard(*splits)[0], 1))
    assert version.read("rejected_lines").count() == 1


def test_history_merge_deduplicates_incoming_ratings(spark, tmp_path, folder):
    existing = [(1, 10, 4.0, 100), (1, 10, 4.0, 100), (2, 12, 3.5, None)]
    history.init_history(table(spark, existing, "ratings"), folder)
    lines = (
        " 01::10::4.0::100\n1::10::4.5::100\n7::7::1::\n7::7::1::x\n3::10::5::200\njunk"
    )
    text_dir = write_files(tmp_path / "text", {"a.dat": lines})
    files = {
        f"{number}.zip": data or b""
        for number, data in samples.make_edge_case_archives().items()
    }
    files["9.zip"] = zip_bytes(
        {"ratings.dat": "9::9::2::9", "movies.dat": "9::A\n9::B"}
    )
    inserted = [(1, 10, 4.5, 100), (7, 7, 1.0, None), (3, 10, 5.0, 200)]
    expected = [(*row, "stored") for row in existing] + [
        (*row, "text") for row in inserted
    ]
    expected.append((9, 9, 2.0, 9, "archive"))
    for _ in range(2):
        version = history.merge_deliveries(
            spark, text_dir, write_files(tmp_path / "zips", files), folder
        )
        assert_same_rows(history.read_history(spark, folder), expected)
    rejected_tables = (
        "rejected_archives",
        "rejected_archive_lines",
        "rejected_text_lines",
    )
    assert [version.read(name).count() for name in rejected_tables] == [6, 2, 1]


def test_analysis_resumes_after_interruption(spark, tmp_path, folder, monkeypatch):
    archive_dir, joined = write_conflicting_archives(tmp_path)

    def interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(analysis, "rank_models", interrupt)
        analysis.analyse_archives(spark, archive_dir, folder)
    leaderboard_df = analysis.analyse_archives(spark, archive_dir, folder)

    train, validation = brute_force.split(joined)
    errors, lam = brute_force.leaderboard(train, validation)
    expected = [
        (
            model_no,
            MODEL_NAMES[model_no - 1],
            error,
            lam if model_no == 6 else None,
            len(train),
            len(validation),
        )
        for model_no, error in enumerate(errors, 1)
    ]
    assert_same_rows(leaderboard_df, expected)
    stages = ("ingest", "split", "profile", "models")
    assert [
        get_latest_version(spark, f"{folder}/{stage}").number for stage in stages
    ] == [1, 1, 1, 1]

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(analysis, "rank_models", interrupt)
        patch.setattr(analysis, "profile_training", interrupt)
        analysis.analyse_archives(spark, archive_dir, folder, seed=2)
    assert [
        get_latest_version(spark, f"{folder}/{stage}").number for stage in stages
    ] == [1, 2, 1, 1]


def test_report_tables_describe_the_training_set(
    spark, odd_dir, tmp_path, folder, monkeypatch
):
    monkeypatch.setattr(profiling, "scratch_folder", lambda _: folder)
    manifest = profiling.publish_report_tables(spark, odd_dir).collect()
    tables = samples.make_edge_case_tables()
    train, _ = brute_force.split(tables["ratings"])
    train_dir = write_tables(tmp_path / "train", tables | {"ratings": train})
    sql_sources = [
        (splitting_sql, odd_dir),
        (evaluation_sql, odd_dir),
        (profiling_sql, train_dir),
    ]

    report = get_latest_version(spark, folder)
    row_counts_without_sql = []
    assert len(manifest) == 18
    for name, n_rows, total_n in manifest:
        report_df = report.read(name)
        rows = report_df.collect()
        assert n_rows == len(rows)
        assert total_n == (
            sum(row.n for row in rows) if "n" in report_df.columns else None
        )
        for module, data_dir in sql_sources:
            if sql := getattr(module, name.upper(), None):
                assert_matches_sql(report_df, sql, data_dir)
                break
        else:
            row_counts_without_sql.append(n_rows)
    assert row_counts_without_sql == [80, 80, 80]
