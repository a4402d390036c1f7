"""Query plans for rating summaries, rankings, histograms and trends."""

from pyspark.sql import DataFrame, SparkSession

from starsift.jobs.prepare import prepare_split
from starsift.jobs.profile import describe_summaries, profile_training, read_summaries
from starsift.jobs.report import publish_report
from starsift.operators import sketches, summaries, trends
from starsift.operators.activity import (
    compute_entity_activity,
    compute_activity_deciles,
    build_density_grid,
    log_histograms,
)
from starsift.sources.tables import read_movies, read_ratings
from starsift.storage.scratch import scratch_folder


def rating_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dataset counts, the mean rating and the mean number of ratings per user and movie."""
    return summaries.overview(
        user_summary(spark, data_dir), movie_summary(spark, data_dir)
    )


def rating_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each rating value."""
    return summaries.count_rating_values(read_ratings(spark, data_dir))


def user_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating count, mean and standard deviation per user."""
    return summaries.summarize_by_key(read_ratings(spark, data_dir), "user_id")


def movie_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating count, mean and standard deviation per movie."""
    return summaries.summarize_by_key(read_ratings(spark, data_dir), "movie_id")


def release_year_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating count, mean and standard deviation as a series by release year."""
    return summaries.build_year_series(
        _summarize_by_attribute(spark, data_dir, "release_year")
    )


def genre_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating count, mean and standard deviation per genre combination."""
    return _summarize_by_attribute(spark, data_dir, "genres")


def single_genre_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rating statistics and distinct movie and user counts per individual genre."""
    return summaries.summarize_by_genre(
        read_ratings(spark, data_dir), read_movies(spark, data_dir)
    )


def movie_age_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize ratings by the movie's age at the time of rating."""
    return summaries.summarize_by_movie_age(
        read_ratings(spark, data_dir), read_movies(spark, data_dir)
    )


def monthly_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating count, mean rating and number of new users per month."""
    return summaries.compute_monthly_trend(read_ratings(spark, data_dir))


def describe_group_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return descriptive statistics for the user, movie, release year and genre summaries."""
    ratings = read_ratings(spark, data_dir)
    movies = read_movies(spark, data_dir)
    movie_summaries = summaries.build_movie_summaries(ratings, movies)
    return describe_summaries(
        {"user_id": user_summary(spark, data_dir), **movie_summaries}
    )


def activity_log_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return histograms of ratings per user and per movie, using 20 log-scale bins."""
    return log_histograms(compute_entity_activity(read_ratings(spark, data_dir)))


def activity_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 2D histograms of users and movies, binned by rating count and mean rating."""
    return build_density_grid(compute_entity_activity(read_ratings(spark, data_dir)))


def popularity_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative share of ratings by user activity and movie popularity decile."""
    return compute_activity_deciles(
        compute_entity_activity(read_ratings(spark, data_dir))
    )


def user_activity_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 and bottom 10 users by rating count."""
    return summaries.activity_lists(user_summary(spark, data_dir), "user_id")


def movie_popularity_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 and bottom 10 movies by rating count."""
    return summaries.activity_lists(movie_summary(spark, data_dir), "movie_id")


def genre_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 and bottom 10 genre combinations by rating count and by mean rating."""
    return summaries.genre_lists(genre_summary(spark, data_dir))


def loess_trend_release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a quadratic LOESS curve of mean rating by release year, with a 95% confidence band."""
    return trends.release_year_trend(
        _summarize_by_attribute(spark, data_dir, "release_year")
    )


def spline_trend_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a penalised spline of mean rating by user activity, with a 95% confidence band."""
    return trends.activity_trend(user_summary(spark, data_dir))


def spline_trend_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a penalised spline of mean rating by movie popularity, with a 95% confidence band."""
    return trends.activity_trend(movie_summary(spark, data_dir))


def approx_distinct_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users per genre combination and rating year, with subtotals."""
    return sketches.estimate_distinct_users(
        read_ratings(spark, data_dir), read_movies(spark, data_dir)
    )


def approx_summary_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of rating timestamps and of the user and movie summaries."""
    return sketches.estimate_percentiles(read_ratings(spark, data_dir))


def approx_most_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return movies with at least 0.2% of all ratings (heavy hitters), with approximate counts."""
    return sketches.find_heavy_hitter_movies(read_ratings(spark, data_dir))


def profile_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return training set summaries by rating, user, movie, release year and genres."""
    ratings = read_ratings(spark, data_dir)
    movies = read_movies(spark, data_dir)
    split = prepare_split(ratings, movies, scratch_folder(spark))
    return read_summaries(profile_training(spark, split.folder, scratch_folder(spark)))


def publish_report_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the report and return its manifest."""
    ratings = read_ratings(spark, data_dir)
    movies = read_movies(spark, data_dir)
    report = publish_report(ratings, movies, scratch_folder(spark))
    return report.read("manifest").select("table_name", "n_rows", "total_n")


def _summarize_by_attribute(spark: SparkSession, data_dir: str, key: str) -> DataFrame:
    ratings = read_ratings(spark, data_dir)
    movies = read_movies(spark, data_dir)
    return summaries.summarize_by_key(ratings, key, movies)
