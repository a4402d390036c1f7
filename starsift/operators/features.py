"""Enrich ratings with movie catalogue attributes and derived features."""

from pyspark.sql import DataFrame

from starsift.functions.catalogue import release_year
from starsift.functions.dates import utc_date, utc_month, utc_year
from starsift.operators.joins import lookup_join

# Feature table columns: the raw timestamp is replaced by its year and month.
FEATURE_COLUMNS = (
    "user_id",
    "movie_id",
    "rating",
    "title",
    "genres",
    "rating_year",
    "rating_month",
    "release_year",
)


def with_catalogue(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Add ``title``, ``genres`` and ``release_year``; null for movies not in the catalogue."""
    catalogue = with_release_year(movies.select("movie_id", "title", "genres"))
    return lookup_join(ratings, catalogue, "movie_id")


def with_release_year(rows: DataFrame) -> DataFrame:
    """Add ``release_year``, parsed from the end of ``title``."""
    return rows.withColumn("release_year", release_year())


def add_date_columns(rows: DataFrame) -> DataFrame:
    """Add ``rating_date``, ``rating_year`` and ``rating_month``, derived from ``ts`` in UTC."""
    return rows.withColumns(
        {
            "rating_date": utc_date(),
            "rating_year": utc_year(),
            "rating_month": utc_month(),
        }
    )


def feature_table(rows: DataFrame, *leading: str) -> DataFrame:
    """Project catalogue-enriched ratings to any `leading` columns, then `FEATURE_COLUMNS`."""
    return add_date_columns(rows).select(*leading, *FEATURE_COLUMNS)


def select_movie_attributes(movies: DataFrame) -> DataFrame:
    """Select the attributes used by summaries and models: ``movie_id, release_year, genres``."""
    return with_release_year(movies).select("movie_id", "release_year", "genres")
