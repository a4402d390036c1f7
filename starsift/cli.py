"""Command-line interface. Each command is a function whose parameters map to CLI options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from starsift.jobs import (
    analysis,
    catalogue,
    history,
    ingest,
    modelling,
    personalise,
    promotion,
)
from starsift.jobs.duplicates import merge_duplicates
from starsift.jobs.export import RATINGS_PER_ARCHIVE, export_archives
from starsift.jobs.prepare import load_split, prepare_split
from starsift.jobs.profile import profile_training
from starsift.jobs.report import publish_archive_report, publish_report
from starsift.models.bias import DEFAULT_LAMBDA
from starsift.models.factors import FactorSettings
from starsift.models.fitting import fit_bias_model
from starsift.operators.holdout import DEFAULT_SEED, DEFAULT_SHARE
from starsift.operators.split import split_ratings
from starsift.plans.index import discover_queries
from starsift.session import build_session
from starsift.sources.feed import stream_feed
from starsift.sources.tables import read_movies, read_ratings, read_table
from starsift.storage.versions import Version
from starsift.streaming.activity import MovieSummary, RatingSessions, TrendingMovies
from starsift.streaming.base import FeedJob
from starsift.streaming.models import ModelMonitor, OnlineFactors, UserEffects
from starsift.streaming.ratings import CurrentRatings, RatingIngest

OPTIONS = {
    "archives": {"help": "folder of zipped exports"},
    "rating_files": {"help": "folder of user::movie::rating::ts files"},
    "movie_files": {"help": "folder of movie::title::genres files"},
    "data": {
        "help": "folder that holds ratings.parquet, movies.parquet and the other tables"
    },
    "split": {"help": "output folder of the prepare command"},
    "model": {"help": "folder of a stored model"},
    "output": {"help": "folder to publish in"},
    "private": {
        "help": "folder for the tables that hold user ids, apart from the export"
    },
    "per_archive": {
        "type": int,
        "help": "number of ratings after which a new archive begins",
    },
    "share": {"type": float, "help": "share of the ratings to hold out"},
    "seed": {"type": int, "help": "seed of the hold-out"},
    "lam": {"type": float, "help": "shrinkage of the effects"},
    "rank": {"type": int, "help": "number of taste factors"},
    "name": {
        "choices": sorted(discover_queries()),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "export": {"help": "new folder to write the result to instead of showing it"},
    "file_format": {
        "choices": ["parquet", "csv", "json"],
        "help": "format of the export",
    },
}
COMMANDS: dict[str, Callable] = {}


def command(function: Callable) -> Callable:
    """Register a function as a command. It takes a SparkSession, then parameters from `OPTIONS`."""
    COMMANDS[function.__name__.replace("_", "-")] = function
    return function


@command
def analyse(
    spark, archives, output, share=DEFAULT_SHARE, seed=DEFAULT_SEED
) -> DataFrame:
    """Run the pipeline from zip archives to model comparison, resuming if interrupted."""
    return analysis.analyse_archives(spark, archives, output, share, seed).orderBy(
        "model_no"
    )


@command
def analyse_text(
    spark, rating_files, movie_files, output, share=DEFAULT_SHARE, seed=DEFAULT_SEED
) -> Version:
    """Build a train/validation split from rating and movie text files, and compare the models."""
    return analysis.analyse_text_files(
        spark, rating_files, movie_files, output, share, seed
    )


@command
def report_archives(spark, archives, output) -> Version:
    """Build the data for all report tables and charts from zip archives."""
    return publish_archive_report(spark, archives, output)


@command
def merge_ratings(spark, data, rating_files, archives, output) -> Version:
    """Append new ratings to the history, initializing it from the ratings table on first run."""
    history.init_history(read_ratings(spark, data), output)
    return history.merge_deliveries(spark, rating_files, archives, output)


@command
def ingest_archives(spark, archives, output) -> Version:
    """Load zip archives into a single ratings table with titles and genres."""
    return ingest.load_archives(spark, archives, output)


@command
def ingest_text(spark, rating_files, movie_files, output) -> Version:
    """Load rating and movie text files into a feature table."""
    return ingest.load_text_files(spark, rating_files, movie_files, output)


@command
def store_catalogue(spark, data, output) -> Version:
    """Initialize a stored catalogue from the movies table."""
    return catalogue.store_catalogue(read_movies(spark, data), output)


@command
def merge_catalogue(spark, movie_files, output) -> Version:
    """Upsert incoming movie files into a stored catalogue."""
    return catalogue.merge_delivery(spark, movie_files, output)


@command
def merge_movies(spark, data, output) -> Version:
    """Deduplicate movies listed under multiple ids and remap their ratings."""
    return merge_duplicates(read_ratings(spark, data), read_movies(spark, data), output)


@command
def export_ratings(
    spark, data, output, private, per_archive=RATINGS_PER_ARCHIVE
) -> Version:
    """Export the ratings as zip archives, replacing user ids with sequential numbers."""
    ratings = read_ratings(spark, data)
    movies = read_movies(spark, data)
    return export_archives(ratings, movies, output, private, per_archive).public


@command
def prepare(spark, data, output, share=DEFAULT_SHARE, seed=DEFAULT_SEED) -> Version:
    """Split the ratings and store the training and validation sets."""
    return prepare_split(
        read_ratings(spark, data), read_movies(spark, data), output, share, seed
    )


@command
def profile(spark, split, output) -> Version:
    """Compute summary statistics for a stored training set."""
    return profile_training(spark, split, output)


@command
def compare(spark, split, output) -> Version:
    """Compare the six additive models on a stored split."""
    return modelling.rank_models(spark, split, output)


@command
def report(spark, data, output) -> Version:
    """Publish the data for all report tables and charts."""
    return publish_report(read_ratings(spark, data), read_movies(spark, data), output)


@command
def tune(spark, data, split, model) -> Version:
    """Tune the regularization strength on a stored split and save the best model."""
    return modelling.tune_model(
        load_split(spark, split), read_movies(spark, data), model
    )


@command
def fit(spark, data, model, lam=DEFAULT_LAMBDA) -> Version:
    """Fit the additive model on all ratings and save it."""
    bias_model = fit_bias_model(
        read_ratings(spark, data), lam, movies=read_movies(spark, data)
    )
    return modelling.store_model(spark, bias_model, model)


@command
def fit_jointly(spark, data, model) -> Version:
    """Fit movie and user effects jointly until convergence, and save them."""
    return modelling.fit_joint_model(read_ratings(spark, data), model)


@command
def fit_factors(spark, data, model, rank=FactorSettings.rank) -> Version:
    """Fit user and movie latent factors on all ratings and save them."""
    return personalise.train_factor_model(
        read_ratings(spark, data), model, FactorSettings(rank)
    )


@command
def fit_features(spark, split, model) -> Version:
    """Fit a regression on rating statistics, genres and dates from a stored training set."""
    return personalise.train_feature_model(load_split(spark, split).train, model)


@command
def fit_blend(spark, data, model, share=DEFAULT_SHARE, seed=DEFAULT_SEED) -> Version:
    """Blend the additive, neighbour and factor models, and save them with their holdout errors."""
    split = split_ratings(read_ratings(spark, data), share, seed)
    return personalise.train_blend(split, read_movies(spark, data), model)


@command
def score(spark, data, model, output) -> Version:
    """Score every user-movie pair in the score_requests table with a saved additive model."""
    return modelling.score_requests(
        model, read_table(spark, data, "score_requests"), output
    )


@command
def refresh(spark, data, model) -> Version:
    """Update a saved additive model with the rating_feed table."""
    ratings = read_ratings(spark, data)
    feed = read_table(spark, data, "rating_feed")
    return modelling.refresh_model(ratings, feed, model, read_movies(spark, data))


@command
def retrain(spark, data, model, output) -> Version:
    """Retrain with the rating_feed table; promote the new model if it outperforms the saved one."""
    ratings = read_ratings(spark, data)
    feed = read_table(spark, data, "rating_feed")
    return promotion.retrain_and_promote(
        ratings, read_movies(spark, data), feed, model, output
    )


@command
def recommend(spark, data, output) -> Version:
    """Recommend each user's top ten unrated movies by predicted rating."""
    ratings = read_ratings(spark, data)
    movies = read_movies(spark, data)
    return personalise.recommend_by_rating(ratings, movies, output)


@command
def recommend_next(spark, data, output) -> Version:
    """Recommend the ten movies that each user is most likely to rate next."""
    return personalise.recommend_by_audience(read_ratings(spark, data), output)


@command
def segment(spark, data, output) -> Version:
    """Cluster active users by the genres they rate."""
    return personalise.segment_users(
        read_ratings(spark, data), read_movies(spark, data), output
    )


@command
def stream_ratings(spark, data, output) -> FeedJob:
    """Append valid events to a feature table and quarantine invalid ones."""
    return RatingIngest(spark, output, read_movies(spark, data))


@command
def stream_current(spark, data, output) -> FeedJob:
    """Maintain the current rating for each user-movie pair."""
    return CurrentRatings(spark, output, read_ratings(spark, data))


@command
def stream_movies(spark, output) -> FeedJob:
    """Maintain each movie's rating count, mean and standard deviation."""
    return MovieSummary(spark, output)


@command
def stream_trending(spark, output) -> FeedJob:
    """Track the most rated movies in each three-day window."""
    return TrendingMovies(spark, output)


@command
def stream_sessions(spark, output) -> FeedJob:
    """Group each user's events into sessions."""
    return RatingSessions(spark, output)


@command
def stream_monitor(spark, model, output) -> FeedJob:
    """Track a saved additive model's daily coverage, error and bias."""
    return ModelMonitor(spark, output, model)


@command
def stream_users(spark, data, output) -> FeedJob:
    """Update user effects from incoming ratings."""
    return UserEffects(spark, output, read_ratings(spark, data))


@command
def stream_factors(spark, model, output) -> FeedJob:
    """Update a saved factor model online from incoming ratings."""
    return OnlineFactors(spark, output, model)


@command
def query(spark, name, data, export=None, file_format="parquet") -> DataFrame | None:
    """Run one of the named queries."""
    result = discover_queries()[name](spark, data)
    if export is None:
        return result
    csv_options = {
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        "escape": '"',
    }
    options = {"header": True, **csv_options} if file_format == "csv" else {}
    result.write.format(file_format).options(**options).save(export)
    return None


def build_parser(
    program: str = "starsift",
    description: str = "Load, profile and model ratings.",
    commands: Mapping[str, Callable] = COMMANDS,
    option_specs: Mapping[str, dict] = OPTIONS,
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per function, with options defined by `option_specs`."""
    parser = argparse.ArgumentParser(program, description=description)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, function in commands.items():
        subparser = subparsers.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        signature = inspect.signature(function)
        for param in list(signature.parameters.values())[1:]:
            subparser.add_argument(
                f"--{param.name.replace('_', '-')}",
                required=param.default is param.empty,
                default=param.default,
                **option_specs[param.name],
            )
        if signature.return_annotation is FeedJob:
            subparser.add_argument(
                "--feed", required=True, help="folder in which event files arrive"
            )
            subparser.add_argument(
                "--every", help="keep running at an interval such as '1 minute'"
            )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command, then show its result or print the published path."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("starsift").setLevel(logging.INFO)
    name, feed, trigger_interval = (
        options.pop(key, None) for key in ("command", "feed", "every")
    )
    spark = spark or build_session(f"starsift {name}")

    result = COMMANDS[name](spark, **options)
    if isinstance(result, FeedJob) and trigger_interval:
        result.start(stream_feed(spark, feed), trigger_interval).awaitTermination()
    elif isinstance(result, FeedJob):
        result = result.catch_up(stream_feed(spark, feed))
    if isinstance(result, DataFrame):
        result.show(truncate=60)
    elif isinstance(result, Version):
        print(f"published {result.path}")
