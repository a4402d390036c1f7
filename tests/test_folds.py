"""Compare batched cross-validation with fitting each fold separately, using synthetic ratings."""

import hashlib
import math

import numpy as np
import pytest

from starsift.models.bias import ENTITY_FACTORS
from starsift.models.fitting import ModelConfig
from starsift.models.folds import build_folds
from starsift.models.scoring import fit_and_score
from starsift.models.tuning import cross_validate
from starsift.operators.split import Split
from tests import brute_force
from tests.support import assert_same_rows, count_jobs, session_settings, table

LAMBDAS = [step / 2 for step in range(8)]
MOVIE_ATTRIBUTES = {
    movie_id: (1990 + movie_id % 3, f"Genre {movie_id % 4}") for movie_id in range(20)
}
# Movie 20 has a null title and genres, and movies 21 and 22 aren't in the catalogue.
MOVIES = [
    *(
        (movie_id, f"Film ({year})", genres)
        for movie_id, (year, genres) in MOVIE_ATTRIBUTES.items()
    ),
    (20,),
]
UNIFORM_RATINGS = [(i % 70, i % 23, 0.5 + i * i % 19 // 2 / 2) for i in range(400)]
# Add a hot user, a hot movie, a hot pair confined to one fold, and ids with a single rating.
SKEWED_RATINGS = [
    *UNIFORM_RATINGS,
    *((0, i % 23, 1.0 + i % 4) for i in range(120)),
    *((i, 0, 5.0 - i % 3) for i in range(120)),
    *[(500, 99, 2.0)] * 90,
    (501, 1, 5.0),
    (1, 98, 1.0),
]


def cross_validate_sequentially(ratings: list[tuple]) -> list[tuple]:
    folds = [[] for _ in range(5)]
    for user_id, movie_id, rating in ratings:
        fold = (
            int(hashlib.md5(f"{user_id}|{movie_id}".encode()).hexdigest()[:8], 16) % 5
        )
        folds[fold].append(
            (rating, movie_id, user_id, *MOVIE_ATTRIBUTES.get(movie_id, (None, None)))
        )

    def evaluate_fold(fold: int, lam: float) -> tuple:
        train = [
            row
            for other_fold, rows in enumerate(folds)
            if other_fold != fold
            for row in rows
        ]
        movie_ids, user_ids = (
            {row[key_index] for row in train} for key_index in (1, 2)
        )
        holdout = [
            row for row in folds[fold] if row[1] in movie_ids and row[2] in user_ids
        ]
        if not holdout:
            return 0, None
        residuals = brute_force.predictions(train, holdout, lam)[-1] - [
            row[0] for row in holdout
        ]
        return len(holdout), math.sqrt(np.mean(residuals**2))

    expected = []
    for lam in LAMBDAS:
        fold_metrics = [evaluate_fold(fold, lam) for fold in range(5)]
        rmses = [rmse for n, rmse in fold_metrics if n]
        mean_rmse = sum(rmses) / len(rmses) if rmses else None
        expected += [
            (fold, lam, *metrics, mean_rmse)
            for fold, metrics in enumerate(fold_metrics)
        ]
    return expected


@pytest.mark.parametrize(
    "ratings, broadcast_limit",
    [
        (SKEWED_RATINGS, "10m"),
        (SKEWED_RATINGS, "8k"),
        (SKEWED_RATINGS, "-1"),
        (UNIFORM_RATINGS[:1] * 3, "-1"),
        ([], "10m"),
    ],
    ids=[
        "all broadcast",
        "movies broadcast",
        "none broadcast",
        "empty folds",
        "no ratings",
    ],
)
def test_cross_validation_matches_sequential_reference(spark, ratings, broadcast_limit):
    tables = table(spark, ratings, "ratings"), table(spark, MOVIES, "movies")
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        errors_df = cross_validate(*tables, lambdas=LAMBDAS)
    assert [dtype for _, dtype in errors_df.dtypes] == [
        "int",
        "double",
        "bigint",
        "double",
        "double",
    ]
    assert_same_rows(errors_df, cross_validate_sequentially(ratings), tolerance=1e-12)


def test_job_count_does_not_scale_with_fold_count(spark, no_broadcast):
    tables = table(spark, UNIFORM_RATINGS, "ratings"), table(spark, MOVIES, "movies")
    two_fold_jobs = count_jobs(spark, lambda: cross_validate(*tables, 2, LAMBDAS))
    four_fold_jobs = count_jobs(spark, lambda: cross_validate(*tables, 4, LAMBDAS))
    assert four_fold_jobs < 1.2 * two_fold_jobs


def test_folds_match_single_split_with_null_keys_and_duplicate_movies(spark):
    rows_with_nulls = [
        *UNIFORM_RATINGS,
        *[(None, 1, 2.0), (3, None, 4.5), (4, 2, None)] * 2,
    ]
    schema = "user_id bigint, movie_id bigint, rating double, fold int"
    ratings_df = table(
        spark, [(*row, i // 3 % 2) for i, row in enumerate(rows_with_nulls)], schema
    )
    movies_df = table(spark, MOVIES + MOVIES[:2], "movies")
    configs = [ModelConfig(0), ModelConfig(3)]
    _, fold_errors_df = fit_and_score(build_folds(ratings_df, movies_df, 2), configs)
    split = Split(ratings_df.filter("fold = 0"), ratings_df.filter("fold = 1"))
    _, split_errors_df = fit_and_score(split, configs, movies=movies_df)
    assert_same_rows(
        fold_errors_df.filter("fold = 1").drop("fold"), split_errors_df, tolerance=1e-12
    )


def test_rmse_is_numerically_stable_when_attribute_explains_all_residuals(
    spark, no_broadcast
):
    schema = "user_id bigint, movie_id bigint, rating double, screen bigint, fold int"
    rows = [
        (user_id, 1, (0.7, 3.1)[screen] + user_id % 2, screen, fold)
        for user_id in range(50)
        for screen in range(2)
        for fold in range(2)
    ]
    folds = build_folds(table(spark, rows, schema), None, 2)
    _, errors_df = fit_and_score(
        folds, [ModelConfig(0)] * 8, [*ENTITY_FACTORS, "screen"], candidates=[(0, 3)]
    )
    assert_same_rows(
        errors_df, [(fold, 0, 100, 100, 0.0) for fold in range(2)], tolerance=1e-13
    )
