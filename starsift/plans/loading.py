"""Queries that validate, enrich, deduplicate and export raw and stored data."""

from pyspark.sql import DataFrame, SparkSession

from starsift.jobs.duplicates import merge_duplicates, build_merge_report
from starsift.jobs.export import export_archives
from starsift.jobs.ingest import quarantine_lines
from starsift.operators.audit import classify_raters, run_data_quality_checks
from starsift.operators.features import with_catalogue, add_date_columns
from starsift.sources.archives import unpack
from starsift.sources.tables import read_movies, read_ratings, read_table
from starsift.storage.scratch import scratch_folder


def audit_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each downloaded archive can be loaded and how many valid lines it has."""
    return unpack(read_table(spark, data_dir, "rating_archives")).audit()


def quarantine_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rating lines that fail validation, with their source and rejection reason."""
    lines = read_table(spark, data_dir, "rating_lines")
    return quarantine_lines(lines, scratch_folder(spark)).read("rejected_lines")


def rating_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each rating with the movie's title, genres and release year and the UTC rating date."""
    enriched = with_catalogue(
        read_ratings(spark, data_dir), read_movies(spark, data_dir)
    )
    return add_date_columns(enriched).select(
        *("user_id", "movie_id", "rating", "title", "genres"),
        *("rating_date", "rating_year", "rating_month", "release_year"),
    )


def audit_rating_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of eight data quality checks on the stored ratings and catalogue."""
    return run_data_quality_checks(
        read_ratings(spark, data_dir), read_movies(spark, data_dir)
    )


def unusual_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each active user as a constant, contrary (anti-consensus) or ordinary rater."""
    return classify_raters(read_ratings(spark, data_dir))


def merge_duplicate_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each catalogue entry to its canonical movie, with the merged rating statistics."""
    ratings = read_ratings(spark, data_dir)
    movies = read_movies(spark, data_dir)
    return build_merge_report(merge_duplicates(ratings, movies, scratch_folder(spark)))


def export_rating_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export ratings to zip archives with sequential surrogate user IDs, then read them back."""
    ratings = read_ratings(spark, data_dir)
    movies = read_movies(spark, data_dir)
    public_dir = scratch_folder(spark)
    private_dir = scratch_folder(spark)
    return export_archives(
        ratings, movies, public_dir, private_dir, keep_read_back=True
    ).ratings()
