import numpy as np
import pytest

from starsift.models.bootstrap import rmse_intervals
from starsift.models.comparison import compare_models
from starsift.models.fitting import ModelConfig, fit_bias_grid, fit_bias_model
from starsift.models.tuning import get_best_candidate, flag_best_candidate
from starsift.operators.split import Split
from starsift.plans import evaluation, evaluation_sql
from tests.support import (
    as_tuples,
    assert_matches_sql,
    assert_same_rows,
    count_jobs,
    run_sql,
    table,
)

# The expected values for this small dataset were computed with exact fractions.
MOVIES = [
    (10, "Alpha (1995)", "Comedy|Romance"),
    (20, "Beta (1995)", "Drama"),
    (30, "Gamma (2001)", "Drama"),
    (40, "Delta (1968)", "Comedy|Romance"),
]
TRAIN = [
    *[(1, 10, 5.0), (1, 20, 3.0), (1, 30, 4.0), (2, 10, 4.0), (2, 20, 2.5)],
    *[(3, 10, 4.5), (3, 30, 2.0), (3, 40, 5.0), (4, 20, 0.5), (4, 30, 3.5)],
]
VALIDATION = [(1, 40, 4.5), (2, 30, 3.0), (3, 20, 2.5), (4, 10, 3.5)]


@pytest.fixture(scope="module")
def comparison(spark):
    split = Split(table(spark, TRAIN, "ratings"), table(spark, VALIDATION, "ratings"))
    return compare_models(split, table(spark, MOVIES, "movies"))


def test_rmse_of_all_six_models(comparison):
    rmses = [row.rmse for row in comparison.leaderboard().orderBy("model_no").collect()]
    expected = [0.739932, 0.618017, 0.809974, 0.988158, 0.988158, 0.149499]
    assert rmses == pytest.approx(expected, abs=1e-6)
    assert get_best_candidate(comparison.sweep()).lam == 4.5


def test_unregularized_sixth_model_differs_from_fifth(comparison):
    assert comparison.sweep().where("lam = 0").first().rmse == pytest.approx(
        0.972950, abs=1e-6
    )


def test_predictions_are_not_clipped(comparison):
    actual_df = comparison.predictions().select(
        "user_id", "prediction_5", "prediction_6"
    )
    expected = [(1, 6.166667, 4.519249), (2, 3.231481, 2.983662), (3, 1.513889, 2.6183)]
    assert_same_rows(actual_df, [*expected, (4, 3.819444, 3.773436)], tolerance=1e-6)


def test_grid_model_matches_standalone_fit(spark, comparison):
    expected = {
        "movie_id": {"10": 0.44, "20": -0.56, "30": -0.093333, "40": 0.290909},
        "user_id": {"1": 0.268444, "2": -0.027692, "3": 0.088323, "4": -0.330256},
        "release_year": {"1968": 0.221958, "1995": -0.074245, "2001": -0.059535},
        "genres": {"Comedy|Romance": 0.337938, "Drama": -0.235778},
    }
    expected_rows = [
        (factor, *entry)
        for factor, effects in expected.items()
        for entry in effects.items()
    ]
    train_df = table(spark, TRAIN, "ratings")
    movies_df = table(spark, MOVIES, "movies")
    standalone_model = fit_bias_model(train_df, 4.5, movies=movies_df)
    for model in (
        standalone_model,
        comparison.grid.model(comparison.grid.settings.index(ModelConfig(4.5))),
    ):
        assert model.mean == 3.4
        assert_same_rows(model.effect_table().drop("n"), expected_rows, tolerance=1e-6)


def test_unseen_ids_get_no_prediction_but_unseen_attributes_do(spark, comparison):
    rows = [(1, 99, 1995, "Drama"), (9, 10, 1995, "Drama"), (2, 10, 1900, "New")]
    pairs_df = table(
        spark, rows, "user_id bigint, movie_id bigint, release_year int, genres string"
    )
    scored_df = comparison.grid.model(0).score(pairs_df).select("status", "prediction")
    assert_same_rows(
        scored_df, [("unseen_movie", None), ("unseen_user", None), ("ok", 4.5)]
    )


def test_best_candidate_breaks_rmse_ties_by_lowest_lambda(spark):
    errors_df = table(
        spark, [(1.0, 0.5), (0.5, 0.5 + 1e-14), (0.0, None)], "lam double, rmse double"
    )
    assert get_best_candidate(flag_best_candidate(errors_df, "lam")).lam == 0.5
    assert (
        get_best_candidate(flag_best_candidate(errors_df.where("lam = 0"), "lam"))
        is None
    )


def test_rejects_factors_in_wrong_order(spark):
    with pytest.raises(ValueError, match="start with the movie"):
        fit_bias_grid(
            table(spark, TRAIN, "ratings"), [ModelConfig(0)], ["user_id", "movie_id"]
        )


def test_leaderboard_matches_sql_with_broadcast_disabled(
    spark, small_dir, no_broadcast
):
    leaderboard_df = evaluation.model_leaderboard(spark, small_dir)
    assert_matches_sql(leaderboard_df, evaluation_sql.MODEL_LEADERBOARD, small_dir)


@pytest.mark.runs(evaluation.bootstrap_rmse_intervals, "odd_dir")
def test_bootstrap_matches_numpy_resampling(result, odd_dir):
    scored = (
        run_sql(evaluation_sql.VALIDATION_PREDICTIONS, odd_dir)
        .to_pandas()
        .to_numpy(float)
    )
    squared_errors = (scored[:, 3:] - scored[:, [2]]) ** 2
    sample_indices = np.random.default_rng(1).integers(
        len(squared_errors), size=(10_000, len(squared_errors))
    )
    resampled_rmses = np.sqrt(squared_errors[sample_indices].mean(axis=1))
    rmses = np.sqrt(squared_errors.mean(axis=0))

    rows = result.orderBy("model_no").collect()
    actual = np.array(rows, dtype=float)
    assert rows[0][4:] == (None, None, None)
    for actual_stats, point_estimates, samples in [
        (actual[:, 1:4], rmses, resampled_rmses),
        (actual[1:, 4:], -np.diff(rmses), -np.diff(resampled_rmses)),
    ]:
        ci_bounds = np.quantile(samples, [0.025, 0.975], axis=0).T
        np.testing.assert_allclose(actual_stats[:, 0], point_estimates, atol=1e-9)
        assert np.all(
            np.abs(actual_stats[:, 1:] - ci_bounds) <= 0.2 * np.diff(ci_bounds)
        )


def test_bootstrap_is_deterministic_and_null_for_empty_input(spark):
    rows = [
        (user_id, user_id % 7, 1.0 + user_id % 4, 3.0) for user_id in range(200)
    ] * 2
    scored_df = table(
        spark, rows, "user_id bigint, movie_id bigint, rating double, guess double"
    )
    first_df, second_df = (
        rmse_intervals(df, ["guess"]) for df in (scored_df, scored_df.repartition(5))
    )
    assert_same_rows(first_df, second_df)
    assert as_tuples(rmse_intervals(scored_df.limit(0), ["guess"])) == [
        (1, *[None] * 6)
    ]


def test_lambda_sweep_runs_no_extra_jobs_to_size_tables(spark, small_dir):
    assert (
        0
        < count_jobs(spark, lambda: evaluation.lambda_sweep(spark, small_dir).collect())
        <= 34
    )
