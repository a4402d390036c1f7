from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from starsift.operators.sketches import (
    estimate_distinct_users,
    find_heavy_hitter_movies,
)
from starsift.plans import profiling
from starsift.plans.profiling_sql import EXACT_DISTINCT_RATERS
from tests.support import assert_same_rows, read_rows, run_sql, table


@pytest.mark.runs(profiling.approx_distinct_raters, "odd_dir")
def test_distinct_user_estimate_is_exact_at_low_cardinality(result, odd_dir):
    assert_same_rows(result, run_sql(EXACT_DISTINCT_RATERS, odd_dir))


def test_high_cardinality_estimate_is_within_tolerance_and_ignores_duplicates(spark):
    ratings_df = spark.range(150_000).selectExpr(
        "id AS user_id", "id % 2 AS movie_id", "0L AS ts"
    )
    movies_df = table(spark, [(0, "Listed", "Saga")], "movies")
    baseline = estimate_distinct_users(ratings_df, movies_df).collect()
    assert all(abs(row.approx_users / row.n - 1) < 0.03 for row in baseline)
    with_duplicates = estimate_distinct_users(
        ratings_df.union(ratings_df).repartition(5), movies_df
    ).drop("n")
    assert_same_rows(
        with_duplicates, [(*row[:3], row.approx_users) for row in baseline]
    )


@pytest.mark.runs(profiling.approx_summary_quantiles, "odd_dir")
def test_approx_percentiles_are_observed_values_within_rank_tolerance(result, odd_dir):
    rows = read_rows(odd_dir, "ratings")
    measures = {"ts": [row[3] for row in rows if row[3] is not None]}
    for column, entity in enumerate(("user", "movie")):
        groups = defaultdict(list)
        for row in rows:
            groups[row[column]].append(row[2])
        measures[f"{entity}_n"] = [len(values) for values in groups.values()]
        measures[f"{entity}_mean"] = [
            sum(values) / len(values) for values in groups.values()
        ]

    actual = result.collect()
    assert len(actual) == 30
    for measure, pct, n_values, estimate in actual:
        values, tolerance = sorted(measures[measure]), 0.001 * n_values + 1
        assert n_values == len(values) and estimate in values
        min_rank = bisect_left(values, estimate) + 1
        max_rank = bisect_right(values, estimate)
        assert min_rank - tolerance <= n_values * pct / 100 <= max_rank + tolerance


def assert_heavy_hitter_bounds(heavy_hitters: list, counts: Counter) -> None:
    total = counts.total()
    assert {row.movie_id for row in heavy_hitters} >= {
        m for m, n in counts.items() if n >= 0.002 * total
    }
    for movie, estimate, n_total in heavy_hitters:
        assert n_total == total and counts[movie] >= 0.0015 * total
        assert abs(estimate - counts[movie]) <= 0.0005 * total


@pytest.mark.runs(profiling.approx_most_rated_movies, "odd_dir")
def test_finds_heavy_hitters_in_edge_case_tables(result, odd_dir):
    counts = Counter(row[1] for row in read_rows(odd_dir, "ratings"))
    assert_heavy_hitter_bounds(result.collect(), counts)


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    ratings_df = spark.range(300_000).selectExpr(
        "if(id % 2 = 0, -id, bigint(sqrt(id))) AS movie_id"
    )
    ratings_df = ratings_df.union(ratings_df.filter("movie_id > 480"))
    counts = Counter(ratings_df.toArrow()["movie_id"].to_pylist())
    heavy_hitters = find_heavy_hitter_movies(ratings_df).collect()
    assert len(heavy_hitters) > 50
    assert_heavy_hitter_bounds(heavy_hitters, counts)
