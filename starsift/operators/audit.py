"""Detect data quality issues that would silently distort summaries and models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    covar_pop,
    isnull,
    lit,
    stddev_pop,
    try_divide,
    when,
)

from starsift.functions.dates import utc_year
from starsift.functions.statistics import rmse
from starsift.operators.features import select_movie_attributes
from starsift.operators.joins import HotKeyDetector, repartition_with_salt, lookup_join
from starsift.operators.stacking import union_all
from starsift.storage.scratch import materialize


def run_data_quality_checks(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return one row per ``check_name``, with ``n`` failing rows out of the table's ``n_total``."""
    distinct_rows = ratings.groupBy("user_id", "movie_id", "rating", "ts").count()
    pair_counts = distinct_rows.groupBy("user_id", "movie_id").agg(
        F.sum("count").alias("rows"),
        F.count("*").alias("distinct_rows"),
    )
    attributes = select_movie_attributes(movies).withColumn("listed", lit(True))
    movie_years = (
        ratings.groupBy("movie_id", utc_year().alias("rating_year"))
        .agg(F.count("*").alias("rows"))
        .join(attributes, "movie_id", "left")
    )
    rated_movies = ratings.select("movie_id").distinct().withColumn("rated", lit(True))
    catalogue = attributes.join(rated_movies, "movie_id", "left").withColumn(
        "rows", lit(1)
    )

    row_count = col("rows")
    rating_year = col("rating_year")
    return union_all(
        [
            _count_violations(
                pair_counts,
                repeated_row=row_count - col("distinct_rows"),
                repeated_pair=row_count - 1,
            ),
            _count_violations(
                movie_years,
                missing_ts=when(rating_year.isNull(), row_count),
                unlisted_movie=when(isnull("listed"), row_count),
                rated_before_release=when(rating_year < col("release_year"), row_count),
            ),
            _count_violations(
                catalogue,
                unrated_movie=when(isnull("rated"), row_count),
                no_release_year=when(isnull("release_year"), row_count),
                no_genres=when(isnull("genres") | (col("genres") == ""), row_count),
            ),
        ]
    )


def _count_violations(df: DataFrame, **violation_counts: Column) -> DataFrame:
    count_exprs = {"n_total": col("rows"), **violation_counts}
    totals = df.agg(
        *(
            coalesce(F.sum(expr), lit(0)).alias(name)
            for name, expr in count_exprs.items()
        )
    )
    checks = totals.unpivot("n_total", list(violation_counts), "check_name", "n")
    return checks.select("check_name", "n", "n_total")


def classify_raters(ratings: DataFrame, min_ratings: int = 20) -> DataFrame:
    """Classify active users against the consensus, a movie's mean rating from all other users.

    ``rms_gap`` is a user's RMS deviation from the consensus and ``agreement`` their correlation
    with it. The ``verdict`` is constant if the user always gives the same rating, contrary if the
    correlation is negative, and ordinary otherwise. Movies with no other rater are excluded.
    """
    stddev_product = stddev_pop("rating") * stddev_pop("consensus")
    correlation = try_divide(covar_pop("rating", "consensus"), stddev_product)
    rating_varies, consensus_varies = (
        F.min(name) < F.max(name) for name in ("rating", "consensus")
    )
    verdict = (
        when(~col("varies"), "constant")
        .when(F.round("agreement", 9) < 0, "contrary")
        .otherwise("ordinary")
    )
    hot_keys = HotKeyDetector(ratings)
    with_consensus = _add_consensus_rating(ratings, hot_keys).select(
        "user_id", "movie_id", "rating", "consensus"
    )
    return (
        repartition_with_salt(with_consensus, "user_id", hot_keys)
        .groupBy("user_id")
        .agg(
            F.count("*").alias("n"),
            rmse(col("consensus")).alias("rms_gap"),
            when(rating_varies & consensus_varies, correlation).alias("agreement"),
            rating_varies.alias("varies"),
        )
        .filter(col("n") >= min_ratings)
        .select("user_id", "n", "rms_gap", "agreement", verdict.alias("verdict"))
    )


def _add_consensus_rating(ratings: DataFrame, hot_keys: HotKeyDetector) -> DataFrame:
    """Add ``consensus``, the movie's mean rating excluding the user's own ratings.

    Per-user totals are joined only for duplicate (user, movie) pairs; for all other pairs, the
    user's contribution is the row itself.
    """

    def aggregate_ratings(prefix: str, *keys: str) -> DataFrame:
        count = F.count("*").alias(f"{prefix}_n")
        total = F.sum("rating").alias(f"{prefix}_total")
        return ratings.groupBy(*keys).agg(count, total)

    pair_keys = ["user_id", "movie_id"]
    df = lookup_join(
        ratings,
        materialize(aggregate_ratings("movie", "movie_id")),
        "movie_id",
        hot=hot_keys,
    )
    df = lookup_join(
        df,
        materialize(aggregate_ratings("own", *pair_keys).filter("own_n > 1")),
        pair_keys,
        hot=hot_keys,
    )
    consensus_expr = "try_divide(movie_total - coalesce(own_total, rating), movie_n - coalesce(own_n, 1))"
    return df.withColumn("consensus", F.expr(consensus_expr)).dropna(subset="consensus")
