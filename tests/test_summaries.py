import pytest

from starsift.operators.activity import log_histograms
from starsift.operators.audit import classify_raters
from starsift.operators.summaries import activity_lists, summarize_by_key, overview
from starsift.plans.profiling import genre_summary
from tests.support import as_tuples, assert_same_rows, get_physical_plan, table


def compute_histogram(spark, counts: list[int]) -> list:
    counts_df = table(
        spark, [("user_id", n) for n in counts], "dimension string, n bigint"
    )
    return log_histograms(counts_df).orderBy("bin").collect()


def test_stddev_is_null_for_single_rating_and_zero_for_constant_ratings(spark):
    rows = [(1, 1, 4.0), *[(2, 1, 3.5)] * 49, (3, 1, 1.0), (3, 1, 4.0)]
    summary_df = summarize_by_key(table(spark, rows, "ratings"), "user_id").orderBy(
        "user_id"
    )
    assert as_tuples(summary_df) == [
        (1, 1, 4.0, None),
        (2, 49, 3.5, 0.0),
        (3, 2, 2.5, 4.5**0.5),
    ]


def test_activity_lists_break_ties_by_ascending_key(spark):
    ratings_df = table(
        spark, [(1, movie, 3.0) for movie in range(12, 0, -1)], "ratings"
    )
    rankings_df = activity_lists(summarize_by_key(ratings_df, "movie_id"), "movie_id")
    expected = [
        (name, rank, rank) for name in ("most", "least") for rank in range(1, 11)
    ]
    assert_same_rows(rankings_df.select("ranking", "rank", "movie_id"), expected)


def test_overview_handles_empty_input(spark):
    empty_summaries = (
        summarize_by_key(table(spark, [], "ratings"), key)
        for key in ("user_id", "movie_id")
    )
    assert as_tuples(overview(*empty_summaries)) == [(0, 0, 0, None, None, None)]


def test_histogram_includes_empty_bins(spark):
    bins = compute_histogram(spark, [1, 1, 10, 100, 1000])
    assert [row.bin for row in bins] == list(range(20))
    assert {row.bin: row.n for row in bins if row.n} == {0: 2, 6: 1, 13: 1, 19: 1}


@pytest.mark.parametrize("middle", [3, 10, 17])
def test_histogram_assigns_boundary_value_to_lower_bin(spark, middle):
    edge_bin = compute_histogram(spark, [1, middle, middle**2])[9]
    assert (edge_bin.n, edge_bin.upper_edge) == (1, pytest.approx(middle))


def test_histogram_has_single_bin_for_equal_counts(spark):
    assert as_tuples(compute_histogram(spark, [7, 7])) == [("user_id", 0, 7.0, 7.0, 2)]


def test_classify_raters_assigns_expected_verdicts(spark):
    consensus_rows = [
        (user, movie, 1.0 + movie) for user in (1, 2, 3) for movie in range(4)
    ]
    anomalous_rows = [(4, movie, 4.0 - movie) for movie in range(4)] + [
        (5, movie, 3.5) for movie in range(4)
    ]
    single_movie_rows = [(6, 0, rating) for rating in (1.0, 2.0, 1.5, 1.0)]
    sole_rater_rows = [(7, 100 + movie, 2.0) for movie in range(4)]
    ratings_df = table(
        spark,
        consensus_rows + anomalous_rows + single_movie_rows + sole_rater_rows,
        "ratings",
    )
    verdicts_df = classify_raters(ratings_df, min_ratings=4)
    actual = {
        row.user_id: (row.verdict, row.agreement is None)
        for row in verdicts_df.collect()
    }
    expected = {4: ("contrary", False), 5: ("constant", True), 6: ("ordinary", True)}
    assert actual == dict.fromkeys((1, 2, 3), ("ordinary", False)) | expected


def test_agreement_is_numerically_stable_with_many_duplicates(spark):
    base_df = table(spark, [(1, 2, 5.0), (2, 1, 4.5), (2, 2, 5.0)], "ratings").drop(
        "ts"
    )
    duplicates_df = spark.range(200_000).selectExpr(
        "1L AS user_id", "1L AS movie_id", "4.5D AS rating"
    )
    other_users_df = spark.range(3, 3000).selectExpr(
        "id AS user_id", "2L AS movie_id", "4.5D AS rating"
    )
    verdict_row = classify_raters(
        base_df.union(duplicates_df).union(other_users_df)
    ).first()
    assert verdict_row.agreement == pytest.approx(1, abs=1e-9)


def test_genre_summary_prunes_unused_columns(spark, small_dir):
    plan = get_physical_plan(genre_summary(spark, small_dir))
    assert "ReadSchema: struct<movie_id:bigint,rating:double>" in plan
    assert "ReadSchema: struct<movie_id:bigint,genres:string>" in plan
