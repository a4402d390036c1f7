"""Schemas and readers for the input tables, stored as ``<name>.parquet`` in a data directory."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "ratings": "user_id bigint, movie_id bigint, rating double, ts bigint",
    "movies": "movie_id bigint, title string, genres string",
    "rating_lines": "line_id bigint, file_name string, line string",
    "movie_lines": "line_id bigint, file_name string, line string",
    "rating_archives": "archive_id bigint, file_name string, zip_bytes binary",
    "rating_feed": (
        "event_id bigint, user_id bigint, movie_id bigint, rating double, ts bigint,"
        " received_at timestamp_ntz"
    ),
    "score_requests": "request_id bigint, user_id bigint, movie_id bigint",
}


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return a table's path, which may be a single file or a directory of files."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one of the tables in `SCHEMAS`."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        get_table_path(data_dir, table_name)
    )


def read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the rating history.

    Ids and rating are never null. Rows and (user, movie) pairs may be duplicated.
    """
    return read_table(spark, data_dir, "ratings")


def read_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the movie catalogue, one row per movie. Rated movies may be missing from it."""
    return read_table(spark, data_dir, "movies")
