"""Check errors aggregated during fitting against errors from scoring the fitted models."""

import pytest

from starsift.models.bias import ALL_FACTORS, ENTITY_FACTORS
from starsift.models.fitting import ModelConfig, fit_bias_grid
from starsift.models.scoring import fit_and_score
from starsift.operators.split import Split
from tests.support import assert_same_rows, session_settings, table

SETTINGS = [
    *(ModelConfig(lam, user_lam=lam / 2) for lam in range(7)),
    ModelConfig(0, chained=False),
]
MOVIES = [
    *(
        (movie, f"Film ({1990 + movie % 3})", f"Genre {movie % 4}")
        for movie in range(20)
    ),
    (20, None, None),
]
# User 0 and movie 0 are hot keys; movies 21 and 22 aren't in the catalogue.
TRAIN = [
    (
        row % 70 if row % 3 else 0,
        row % 23 if row % 4 else 0,
        0.5 + row * row % 19 // 2 / 2,
    )
    for row in range(400)
] + [(100 + row, row, 4.0) for row in range(20)]
KNOWN_USER_RATINGS = [
    (user, user * 5 % 23, 1.0 + user % 5)
    for user in (*range(0, 120, 3), *[0] * 30, 7, 7)
]
# User 500 and movie 99 are hot keys only in the holdout set, which also has one-off cold-start IDs.
COLD_START_RATINGS = [(500, row % 23, 2.0) for row in range(60)] + [
    (row, 99, 3.5) for row in range(60)
]
HOLDOUT_RATINGS = [
    *KNOWN_USER_RATINGS,
    *COLD_START_RATINGS,
    (501, 1, 5.0),
    (502, 98, 1.0),
]


@pytest.mark.parametrize(
    "train, held, factors",
    [
        (TRAIN, HOLDOUT_RATINGS, ALL_FACTORS),
        (TRAIN, HOLDOUT_RATINGS, ENTITY_FACTORS),
        (TRAIN, [], ALL_FACTORS),
        ([], HOLDOUT_RATINGS, ALL_FACTORS),
    ],
    ids=["four factors", "two factors", "nothing held out", "nothing to train on"],
)
def test_errors_aggregated_during_fit_match_separate_scoring(
    spark, train, held, factors
):
    split = Split(table(spark, train, "ratings"), table(spark, held, "ratings"))
    movies_df = table(spark, MOVIES, "movies")
    candidates = [(slot, n) for slot in (3, 7) for n in range(len(factors) + 1)]
    reference_grid = fit_bias_grid(split.train, SETTINGS, factors, movies_df)
    expected = reference_grid.errors(
        split.validation,
        [reference_grid.prediction(*candidate) for candidate in candidates],
    )
    expected, expected_dtypes = expected.collect(), expected.dtypes

    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        fit, errors_df = fit_and_score(split, SETTINGS, factors, movies_df, candidates)
    assert fit.held_sums is not None and errors_df.dtypes == expected_dtypes
    assert_same_rows(errors_df, expected, tolerance=1e-13)
    assert_same_rows(
        fit.grid.model(3).effect_table(), reference_grid.model(3).effect_table()
    )


def test_rmse_is_numerically_stable_when_attribute_explains_all_variance(
    spark, no_broadcast
):
    schema = "user_id bigint, movie_id bigint, rating double, screen bigint"
    rows = [
        (user, 1, (0.7, 3.1, 4.3)[screen], screen)
        for user in range(50)
        for screen in range(3)
    ]
    ratings_df = table(spark, rows, schema)
    _, errors_df = fit_and_score(
        Split(ratings_df, ratings_df), [ModelConfig(0)], [*ENTITY_FACTORS, "screen"]
    )
    assert errors_df.first().rmse < 1e-13
