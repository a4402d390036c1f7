import csv
from pathlib import Path

import pytest

from starsift.cli import COMMANDS, build_parser, main
from starsift.plans import effects_sql
from starsift.plans.index import discover_queries
from starsift.sources.tables import get_table_path
from starsift.storage.versions import get_latest_version
from tests import brute_force
from tests.support import assert_matches_sql, read_rows


@pytest.mark.parametrize("name", COMMANDS)
def test_every_command_has_help_text(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        build_parser().parse_args([name, "--help"])
    assert COMMANDS[name].__doc__.split()[0] in capsys.readouterr().out


def test_every_named_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    for name, query in discover_queries().items():
        assert f"| `{name}` | {query.__doc__} |" in query_docs


def test_prepare_applies_share_and_seed_options(spark, odd_dir, folder, capsys):
    main(
        [
            "prepare",
            "--data",
            odd_dir,
            "--output",
            folder,
            "--share",
            "0.3",
            "--seed",
            "4",
        ],
        spark,
    )
    _, validation = brute_force.split(read_rows(odd_dir, "ratings"), "0.3", seed=4)
    assert get_latest_version(spark, folder).read("validation").count() == len(
        validation
    )
    assert get_latest_version(spark, folder).path in capsys.readouterr().out


def test_fit_then_score_twice(spark, odd_dir, folder):
    main(["fit", "--data", odd_dir, "--model", f"{folder}-model"], spark)
    for _ in range(2):
        main(
            [
                "score",
                "--data",
                odd_dir,
                "--model",
                f"{folder}-model",
                "--output",
                folder,
            ],
            spark,
        )
    predictions_df = get_latest_version(spark, folder).read("predictions")
    assert_matches_sql(predictions_df, effects_sql.SCORE_REQUESTED_PAIRS, odd_dir)


def test_stream_processes_backlog_and_prints_result(spark, odd_dir, folder, capsys):
    main(
        [
            "stream-movies",
            "--feed",
            get_table_path(odd_dir, "rating_feed"),
            "--output",
            folder,
        ],
        spark,
    )
    assert "b_movie" in capsys.readouterr().out


def test_csv_export_preserves_quotes_whitespace_and_unicode(spark, odd_dir, folder):
    options = ["--data", odd_dir, "--export", folder, "--file-format", "csv"]
    main(["query", "--name", "rating_features", *options], spark)
    lines_per_file = (
        file.read_text(encoding="utf-8").splitlines()
        for file in Path(folder).glob("*.csv")
    )
    titles = {row["title"] for lines in lines_per_file for row in csv.DictReader(lines)}
    assert {'"Quoted" Tale, A (1998)', "Late (1995) ", "Λυρ🎞 (2001)"} <= titles
