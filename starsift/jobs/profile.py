"""Profile a training set by rating value, user, movie, release year and genres."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starsift.operators.activity import log_histograms
from starsift.operators.describe import profile_tables
from starsift.operators.stacking import union_with_label
from starsift.operators.summaries import (
    activity_lists,
    genre_lists,
    summarize_by_key,
    build_movie_summaries,
    overview,
    union_summaries,
    count_rating_values,
    build_year_series,
)
from starsift.storage.scratch import scratch_scope
from starsift.storage.versions import Version, get_latest_version, publish

SUMMARY_TABLES = {
    "user_id": "user_summary",
    "movie_id": "movie_summary",
    "release_year": "release_year_summary",
    "genres": "genre_summary",
}


@scratch_scope()
def profile_training(spark: SparkSession, split_folder: str, output: str) -> Version:
    """Publish summaries of the stored training set and the report tables derived from them."""
    train = get_latest_version(spark, split_folder).read("train")
    with publish(spark, output) as version:
        by_rating = {"rating_summary": summarize_by_key(train, "rating")}
        summary_tables = version.write_all(by_rating | build_summary_tables(train))
        version.write_all(get_summary_report_builders(summary_tables))
    return version


def read_summaries(profile: Version) -> DataFrame:
    """Read the five summaries of a published profile and union them into one DataFrame."""
    table_names = {"rating": "rating_summary", **SUMMARY_TABLES}
    return union_summaries(
        dict(zip(table_names, profile.read_all(table_names.values()).values()))
    )


def build_summary_tables(
    train: DataFrame, movies: DataFrame | None = None
) -> dict[str, DataFrame]:
    """Build the tables that require a ratings scan. Omit `movies` if `train` is a feature table."""
    summaries = {key: summarize_by_key(train, key, movies) for key in SUMMARY_TABLES}
    if movies is not None and not {"release_year", "genres"} & set(train.columns):
        summaries |= build_movie_summaries(train, movies)
    tables = {name: summaries[key] for key, name in SUMMARY_TABLES.items()}
    tables["release_year_summary"] = build_year_series(tables["release_year_summary"])
    return tables | {"rating_frequency": count_rating_values(train)}


def get_summary_report_builders(
    summary_tables: dict[str, DataFrame],
) -> dict[str, Callable[[], DataFrame]]:
    """Return builders for totals, quartiles, rankings and histograms, using only the summaries."""
    summaries = {
        key: summary_tables[name].drop("series_no")
        for key, name in SUMMARY_TABLES.items()
    }
    counts_by_dimension = {
        key: summaries[key].select("n") for key in ("user_id", "movie_id")
    }
    counts = union_with_label("dimension", counts_by_dimension)
    return {
        "rating_overview": partial(
            overview, summaries["user_id"], summaries["movie_id"]
        ),
        "describe_group_summaries": partial(describe_summaries, summaries),
        "activity_log_histograms": partial(log_histograms, counts),
        "user_activity_rankings": partial(
            activity_lists, summaries["user_id"], "user_id"
        ),
        "movie_popularity_rankings": partial(
            activity_lists, summaries["movie_id"], "movie_id"
        ),
        "genre_rankings": partial(genre_lists, summaries["genres"]),
    }


def describe_summaries(summaries: dict[str, DataFrame]) -> DataFrame:
    """Compute descriptive statistics for the key, count, mean and spread of each summary."""
    tables = {SUMMARY_TABLES[key]: summary for key, summary in summaries.items()}
    return profile_tables(tables, "summary_name").drop("kind")
