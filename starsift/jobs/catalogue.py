"""Maintain a stored movie catalogue by upserting incoming files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, max_by, struct, when

from starsift.sources.lines import parse_movies, read_lines, get_rejected_movies
from starsift.storage.versions import Version, get_latest_version, publish


def load_movie_files(spark: SparkSession, movie_folder: str, output: str) -> Version:
    """Parse movie files and publish ``movies``, including duplicates, and ``rejected_lines``."""
    lines = read_lines(spark, movie_folder).drop("line_id")
    with publish(spark, output) as version:
        version.write_all(
            {
                "movies": parse_movies(lines),
                "rejected_lines": get_rejected_movies(lines),
            }
        )
    return version


def store_catalogue(movies: DataFrame, catalogue_folder: str) -> Version:
    """Initialize a stored catalogue from a table with one row per movie."""
    with publish(movies.sparkSession, catalogue_folder) as version:
        version.write("movies", movies)
    return version


def merge_delivery(
    spark: SparkSession, movie_folder: str, catalogue_folder: str
) -> Version:
    """Upsert incoming files into the stored ``movies`` table and publish ``rejected_lines``."""
    lines = read_lines(spark, movie_folder)
    existing = get_latest_version(spark, catalogue_folder).read("movies")
    merged = upsert_movies(existing, parse_movies(lines, keep=["line_id"]))
    rejected = get_rejected_movies(lines.drop("line_id"))
    with publish(spark, catalogue_folder) as version:
        version.write_all({"movies": merged, "rejected_lines": rejected})
    return version


def upsert_movies(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert titles and genres into the catalogue, using each movie's last line in `updates`.

    ``outcome`` is ``inserted``, ``updated``, ``unchanged``, or ``kept`` if absent from `updates`.
    """
    attributes = struct("title", "genres")
    old_records = existing.select("movie_id", attributes.alias("old"))
    latest_updates = updates.groupBy("movie_id").agg(
        max_by(attributes, "line_id").alias("new")
    )
    outcome = (
        when(isnull("old"), "inserted")
        .when(isnull("new"), "kept")
        .when(col("old") == col("new"), "unchanged")
        .otherwise("updated")
    )
    return (
        old_records.join(latest_updates, "movie_id", "full")
        .withColumn("current", coalesce("new", "old"))
        .select("movie_id", "current.*", outcome.alias("outcome"))
    )
