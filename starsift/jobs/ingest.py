"""Ingest rating files and archives, quarantining unreadable input with a rejection reason."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, isnull

from starsift.operators.features import feature_table, with_release_year
from starsift.operators.joins import left_join_skewed_table
from starsift.sources.archives import read_archives, unpack
from starsift.sources.lines import (
    parse_movies,
    parse_ratings,
    read_lines,
    get_rejected_movies,
    get_rejected_ratings,
)
from starsift.storage.scratch import materialize, scratch_scope
from starsift.storage.versions import Version, publish


@scratch_scope()
def load_archives(spark: SparkSession, archive_folder: str, output: str) -> Version:
    """Load a folder of archives and publish the tables from `build_archive_tables`."""
    tables = build_archive_tables(spark, archive_folder)
    with publish(spark, output) as version:
        version.write_all(tables)
    return version


def build_archive_tables(
    spark: SparkSession, archive_folder: str, with_unjoined: bool = False
) -> dict[str, DataFrame]:
    """Parse all archives into tables, joining ``ratings`` to the movies from the same archive.

    ``archives`` lists the id and status of every file, including those skipped because of their
    name. ``rejected_archives`` and ``rejected_lines`` contain the input that failed to load.
    `with_unjoined` adds the two join inputs, ``bare_ratings`` and ``movies``.
    """
    archives = unpack(read_archives(spark, archive_folder))
    rating_lines = archives.rating_lines()
    movie_lines = archives.movie_lines()
    ratings = parse_ratings(rating_lines, keep=["archive_id"])
    movies = materialize(parse_movies(movie_lines, keep=["archive_id"]))
    tables = {
        "ratings": left_join_skewed_table(ratings, movies, ["archive_id", "movie_id"]),
        "archives": archives.statuses(),
        "rejected_archives": archives.rejected(),
        "rejected_lines": _union_rejected_lines(rating_lines, movie_lines),
    }
    if with_unjoined:
        tables |= {"bare_ratings": ratings, "movies": movies}
    return tables


def build_text_tables(
    spark: SparkSession, rating_folder: str, movie_folder: str
) -> dict[str, DataFrame]:
    """Parse text files into joined ``ratings``, ``rejected_lines`` and ``repeated_movies``."""
    rating_lines, movie_lines = (
        read_lines(spark, folder).drop("line_id")
        for folder in (rating_folder, movie_folder)
    )
    movies = materialize(parse_movies(movie_lines))
    movies_with_year = with_release_year(movies)
    movie_counts = movies.groupBy("movie_id").agg(count("*").alias("n_lines"))
    return {
        "ratings": left_join_skewed_table(
            parse_ratings(rating_lines), movies_with_year, ["movie_id"]
        ),
        "rejected_lines": _union_rejected_lines(rating_lines, movie_lines),
        "repeated_movies": movie_counts.filter("n_lines > 1"),
    }


@scratch_scope()
def load_text_files(
    spark: SparkSession, rating_folder: str, movie_folder: str, output: str
) -> Version:
    """Join rating files to movie files and derive the features.

    Publishes ``features``, ``rejected_lines`` and two data quality tables: ``repeated_movies``,
    whose ratings were duplicated by the join, and ``unlisted_movies``, whose ratings have no title.
    """
    tables = build_text_tables(spark, rating_folder, movie_folder)
    tables["features"] = feature_table(tables.pop("ratings"))
    with publish(spark, output) as version:
        stored_tables = version.write_all(tables)
        unmatched = (
            stored_tables["features"].filter(isnull("title")).groupBy("movie_id")
        )
        version.write("unlisted_movies", unmatched.agg(count("*").alias("n_ratings")))
    return version


def quarantine_lines(rating_lines: DataFrame, output: str) -> Version:
    """Publish invalid rating lines as ``rejected_lines``, with ``counts`` per file and reason."""
    with publish(rating_lines.sparkSession, output) as version:
        rejected = version.write("rejected_lines", get_rejected_ratings(rating_lines))
        counts = rejected.groupBy("file_name", "reason").agg(count("*").alias("n"))
        version.write("counts", counts)
    return version


def _union_rejected_lines(rating_lines: DataFrame, movie_lines: DataFrame) -> DataFrame:
    return get_rejected_ratings(rating_lines).unionByName(
        get_rejected_movies(movie_lines)
    )
