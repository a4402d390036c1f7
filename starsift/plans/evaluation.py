"""Queries that compare, tune and evaluate the additive models on held-out ratings."""

from pyspark.sql import DataFrame, SparkSession

from starsift.jobs.modelling import rank_models, tune_model
from starsift.jobs.prepare import prepare_split
from starsift.models import diagnostics, tuning
from starsift.models.backtest import backtest_by_year
from starsift.models.bias import BiasModel
from starsift.models.bootstrap import rmse_intervals
from starsift.models.comparison import PREDICTION_COLUMNS, compare_models
from starsift.models.fitting import fit_bias_model
from starsift.models.point_in_time import predict_point_in_time
from starsift.operators.split import Split, split_ratings
from starsift.sources.tables import read_movies, read_ratings
from starsift.storage.scratch import scratch_folder


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation RMSE of six additive models of increasing complexity."""
    ratings = read_ratings(spark, data_dir)
    movies = read_movies(spark, data_dir)
    split = prepare_split(ratings, movies, scratch_folder(spark))
    return rank_models(spark, split.folder, scratch_folder(spark)).read("leaderboard")


def validation_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each validation rating with the predictions of all six models."""
    return compare_models(*_load_split_and_movies(spark, data_dir)).predictions()


def bootstrap_rmse_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap 95% intervals for each model's RMSE and its improvement on the previous model."""
    return rmse_intervals(validation_predictions(spark, data_dir), PREDICTION_COLUMNS)


def lambda_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the regularized model's validation RMSE for 41 lambdas, flagging the best one."""
    return tuning.sweep_lambdas(*_load_split_and_movies(spark, data_dir)).errors


def tune_and_publish_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the model with the best lambda and return its parameters, reloaded from storage."""
    published_model = tune_model(
        *_load_split_and_movies(spark, data_dir), scratch_folder(spark)
    )
    return BiasModel.load(published_model).parameter_table()


def nested_lambda_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation RMSE of a lambda tuned within the training set to avoid leakage."""
    return tuning.tune_on_inner_split(*_load_split_and_movies(spark, data_dir))


def cross_validated_lambda(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five-fold cross-validation RMSE for each lambda."""
    return tuning.cross_validate(
        read_ratings(spark, data_dir), read_movies(spark, data_dir)
    )


def separate_lambda_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation RMSE over a grid of separate movie and user lambdas."""
    return tuning.sweep_movie_and_user_lambdas(
        split_ratings(read_ratings(spark, data_dir))
    )


def error_by_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare RMSE with and without regularization, bucketed by user and movie training counts."""
    return diagnostics.compute_errors_by_support(
        *_load_split_and_movies(spark, data_dir)
    )


def prediction_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report prediction calibration and the RMSE effect of clipping to the rating scale."""
    split, movies = _load_split_and_movies(spark, data_dir)
    model = fit_bias_model(split.train, movies=movies)
    return diagnostics.compute_calibration(model.predict(split.validation))


def yearly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's RMSE for a model fitted on all earlier years."""
    return backtest_by_year(read_ratings(spark, data_dir))


def point_in_time_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each timestamped rating with a prediction based only on earlier ratings."""
    return predict_point_in_time(read_ratings(spark, data_dir))


def _load_split_and_movies(
    spark: SparkSession, data_dir: str
) -> tuple[Split, DataFrame]:
    return split_ratings(read_ratings(spark, data_dir)), read_movies(spark, data_dir)
