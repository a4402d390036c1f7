"""Deduplicate movies listed under multiple ids, so that models fit a single effect per movie."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    struct,
    translate,
    trim,
    when,
)

from starsift.jobs.checks import fingerprint, require
from starsift.operators.joins import lookup_join
from starsift.session import run_concurrently
from starsift.storage.scratch import materialize, scratch_scope
from starsift.storage.versions import Version, publish


def build_movie_dedup_map(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Map each ``movie_id`` to the canonical id of its duplicate group, ``kept_id``.

    ``n_entries`` is the group size and ``n_before`` is the movie's rating count before merging.

    Movies are duplicates if their titles end in a parenthesized year and match after trimming
    spaces and lowercasing ASCII letters. Titles without a year are ambiguous and never match. The
    canonical movie is the one with the most ratings, with ties broken by smallest id.
    """
    normalized_title = translate(trim("title"), ascii_uppercase, ascii_lowercase)
    rating_counts = ratings.groupBy("movie_id").agg(count("*").alias("n_before"))
    keyed_movies = materialize(
        movies.select(
            "movie_id",
            when(normalized_title.rlike(r"\([0-9]{4}\)\z"), normalized_title).alias(
                "name"
            ),
        )
        .join(rating_counts, "movie_id", "left")
        .fillna({"n_before": 0})
    )
    canonical_id = F.min(struct(-col("n_before"), "movie_id"))["movie_id"]
    duplicate_groups = materialize(
        keyed_movies.filter("name IS NOT NULL")
        .groupBy("name")
        .agg(canonical_id.alias("kept_id"), count("*").alias("n_entries"))
        .filter("n_entries > 1")
    )
    return lookup_join(keyed_movies, duplicate_groups, "name").selectExpr(
        "movie_id",
        "coalesce(kept_id, movie_id) AS kept_id",
        "coalesce(n_entries, 1) AS n_entries",
        "n_before",
    )


@scratch_scope()
def merge_duplicates(ratings: DataFrame, movies: DataFrame, output: str) -> Version:
    """Publish ``movie_map``, the deduplicated ``movies`` and the remapped ``ratings``.

    ``movie_map`` is the output of `build_movie_dedup_map`. No rating is dropped, added or combined,
    and ratings of movies missing from the catalogue are unchanged. The merge is idempotent.
    """
    spark = ratings.sparkSession
    with publish(spark, output) as version:
        dedup_map = version.write("movie_map", build_movie_dedup_map(ratings, movies))
        id_changes = materialize(
            dedup_map.filter("movie_id != kept_id").select("movie_id", "kept_id")
        )
        remapped = lookup_join(ratings, id_changes, "movie_id")
        remapped = remapped.withColumn(
            "movie_id", coalesce("kept_id", "movie_id")
        ).drop("kept_id")
        deduped_movies = lookup_join(movies, id_changes, "movie_id", "left_anti")
        stored_ratings = version.write_all(
            {"ratings": remapped, "movies": deduped_movies}
        )["ratings"]
        fingerprints = run_concurrently(
            spark,
            {
                "before": lambda: fingerprint(ratings.drop("movie_id")),
                "after": lambda: fingerprint(stored_ratings.drop("movie_id")),
            },
        )
        require(
            fingerprints["before"] == fingerprints["after"],
            f"merging changed the ratings: {fingerprints}",
        )
    return version


def build_merge_report(version: Version) -> DataFrame:
    """Return ``movie_map`` with each canonical movie's merged count ``n`` and ``mean_rating``."""
    per_movie = version.read("ratings").groupBy(col("movie_id").alias("kept_id"))
    summary = per_movie.agg(count("*").alias("n"), avg("rating").alias("mean_rating"))
    return lookup_join(
        version.read("movie_map"), materialize(summary), "kept_id"
    ).fillna({"n": 0})
