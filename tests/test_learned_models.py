"""Tests for models with no exact reference result, using synthetic users with known preferences."""

import numpy as np
import pytest
from starsift.models.clusters import cluster_users
from starsift.operators.features import with_catalogue
from tests import brute_force
from tests.samples import make_clustered_movies, make_clustered_ratings
from tests.support import assert_same_rows, table

RATINGS = make_clustered_ratings()
MOVIES = make_clustered_movies()
CATALOGUE = {movie: entry for movie, *entry in MOVIES}
JOINED_ROWS = [(*row, *CATALOGUE.get(row[1], (None, None))) for row in RATINGS]
TRAIN, VALIDATION = brute_force.split(JOINED_ROWS)


@pytest.mark.parametrize(
    ("movies_rated", "distinct"), [([], 0), ([0, 0], 1), ([0, 1, 1, 2], 3)]
)
def test_cluster_count_is_capped_at_distinct_user_profiles(
    spark, movies_rated, distinct
):
    ratings_df = table(
        spark, [(*pair, 3.0) for pair in enumerate(movies_rated)], "ratings"
    )
    clusters = cluster_users(ratings_df, table(spark, MOVIES, "movies"), min_ratings=1)
    assert clusters.members.count() == len(movies_rated)
    for df in (clusters.members, clusters.centres):
        assert {row.cluster for row in df.collect()} == set(range(distinct))


def test_high_cardinality_genres_get_separate_dimensions(spark):
    movies_df = table(
        spark, [(movie, "Film", f"Genre {movie}") for movie in range(3000)], "movies"
    )
    ratings_df = table(
        spark, [(movie % 2, movie, 3.0) for movie in range(3000)], "ratings"
    )
    clusters = cluster_users(ratings_df, movies_df, k=2)
    cluster_by_user = {row.user_id: row.cluster for row in clusters.members.collect()}
    expected = [
        (cluster_by_user[user], f"Genre {movie}", (movie % 2 == user) / 1500)
        for user in (0, 1)
        for movie in range(3000)
    ]
    assert_same_rows(clusters.centres, expected)
