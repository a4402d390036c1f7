"""Approximate aggregates from mergeable sketches, for when exact results aren't worth a shuffle."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    col,
    count,
    expr,
    get,
    grouping_id,
    inline,
    lit,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
)

from starsift.functions.dates import utc_year
from starsift.operators.joins import lookup_join
from starsift.operators.stacking import union_all
from starsift.session import MAX_PARTIAL_SKETCHES

# Up to 2^14 users are counted exactly; above that the standard error is 0.8%.
_THETA_LG_NOM_ENTRIES = 14
# The relative rank error of an estimated quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 10_000

PERCENTILES = (1, 25, 50, 75, 90, 99)


def estimate_distinct_users(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Estimate distinct users by genres string and rating year, with subtotals labelled by ``scope``.

    Each rating updates one theta sketch at the finest grain, and subtotals merge those sketches. A
    sketch retains the smallest user hashes, so duplicates and row order do not affect it.
    """
    sketches_df = (
        lookup_join(ratings, movies.select("movie_id", "genres"), "movie_id")
        .coalesce(MAX_PARTIAL_SKETCHES)
        .groupBy("genres", utc_year().alias("rating_year"))
        .agg(
            count("*").alias("n"),
            theta_sketch_agg("user_id", _THETA_LG_NOM_ENTRIES).alias("users"),
        )
    )
    scope = get(
        lit(["genres_year", "genres", "year", "all"]), grouping_id().cast("int")
    )
    approx_users = theta_sketch_estimate(
        theta_union_agg("users", _THETA_LG_NOM_ENTRIES)
    )
    return (
        sketches_df.cube("genres", "rating_year")
        .agg(
            scope.alias("scope"),
            F.sum("n").alias("n"),
            approx_users.alias("approx_users"),
        )
        .select("scope", "genres", "rating_year", "n", "approx_users")
    )


def estimate_percentiles(
    ratings: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of timestamps, and of the rating count and mean per user and per movie."""
    measure_dfs = [ratings.select(col("ts").cast("double"))]
    for entity in ("user", "movie"):
        measure_dfs.append(
            ratings.groupBy(f"{entity}_id")
            .agg(
                count("*").cast("double").alias(f"{entity}_n"),
                avg("rating").alias(f"{entity}_mean"),
            )
            .drop(f"{entity}_id")
        )
    unpivoted_df = union_all(
        df.unpivot([], None, "measure", "value") for df in measure_dfs
    ).dropna()
    probabilities = [percent / 100 for percent in percentiles]
    return (
        unpivoted_df.coalesce(MAX_PARTIAL_SKETCHES)
        .groupBy("measure")
        .agg(
            count("*").alias("n_values"),
            percentile_approx("value", probabilities, _QUANTILE_ACCURACY).alias(
                "estimate"
            ),
        )
        .withColumn("pct", lit(list(percentiles)))
        .select("measure", "n_values", inline(arrays_zip("pct", "estimate")))
        .select("measure", "pct", "n_values", "estimate")
    )


def find_heavy_hitter_movies(
    ratings: DataFrame, share: float = 0.002, tolerance: float = 0.0005
) -> DataFrame:
    """Find movies with at least `share` of all ratings, in one pass without a shuffle by key.

    The count error, as a fraction of all ratings, is under half of `tolerance`, so no movie below
    `share - tolerance` is reported.
    """
    max_reported = math.ceil(1 / (share - tolerance))
    max_tracked = math.ceil(8 / tolerance)
    sketch_df = ratings.coalesce(MAX_PARTIAL_SKETCHES).agg(
        expr(f"approx_top_k(movie_id, {max_reported}, {max_tracked})").alias(
            "heaviest"
        ),
        count("*").alias("n_total"),
    )
    candidates_df = sketch_df.select(
        inline("heaviest").alias("movie_id", "approx_n"), "n_total"
    )
    return candidates_df.filter(
        col("approx_n") >= col("n_total") * (share - tolerance / 2)
    )
