from starsift.jobs.duplicates import merge_duplicates, build_merge_report
from starsift.storage.versions import get_latest_version
from tests.support import assert_same_rows, table

MOVIES = [
    (1, "Dovkel (1994)", "Saga"),
    (2, "  DOVKEL (1994) ", "Chase"),
    (3, "dovkel (1994)", None),
    (4, "Émil (2001)", "Saga"),
    (5, "émil (2001)", "Saga"),
    (-(2**63), "Unrated (1980)", "Saga"),
    (6, "Unrated (1980)", "Saga"),
    *enumerate(
        [None, None, "", "", "No year", "No year", "Tab (1990)\t", "Tab (1990)"], 10
    ),
    *enumerate(
        ["Line (1990)\n", "Line (1990)\n", "Digits (١٩٩٠)", "Digits (١٩٩٠)"], 20
    ),
]
RATINGS = [
    (7, 1, 1.0, 0),
    (7, 2, 4.0, 1),
    (7, 2, 4.0, 1),
    (8, 3, 5.0, None),
    (9, 3, 1.0, 2),
]
RATINGS += [(7, 5, 2.0, 3), (7, 99, 3.0, 4)]


def test_deduplicates_movies_and_remaps_ratings_idempotently(
    spark, folder, no_broadcast
):
    movies_df = table(spark, MOVIES, "movies")
    merged = merge_duplicates(table(spark, RATINGS, "ratings"), movies_df, folder)
    expected = [(1, 2, 3, 1, 5, 3.0), (2, 2, 3, 2, 5, 3.0), (3, 2, 3, 2, 5, 3.0)]
    expected += [(movie_id, -(2**63), 2, 0, 0, None) for movie_id in (-(2**63), 6)]
    expected += [(5, 5, 1, 1, 1, 2.0), (4, 4, 1, 0, 0, None)]
    expected += [(movie_id, movie_id, 1, 0, 0, None) for movie_id, *_ in MOVIES[7:]]
    assert_same_rows(build_merge_report(merged), expected)
    remapped_ratings = [
        (user_id, {1: 2, 3: 2}.get(movie_id, movie_id), *rest)
        for user_id, movie_id, *rest in RATINGS
    ]

    remerged = merge_duplicates(merged.read("ratings"), merged.read("movies"), folder)
    assert get_latest_version(spark, folder) == remerged
    for version in (merged, remerged):
        assert_same_rows(version.read("ratings"), remapped_ratings)
        assert_same_rows(
            version.read("movies"), movies_df.filter("movie_id NOT IN (1, 3, 6)")
        )


def test_empty_tables_produce_empty_report(spark, folder):
    merged = merge_duplicates(
        table(spark, [], "ratings"), table(spark, [], "movies"), folder
    )
    assert build_merge_report(merged).isEmpty()
