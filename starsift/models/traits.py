"""Estimate mean ratings of rated and unrated movies from release year and genres only."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    concat_ws,
    explode,
    lit,
)

from starsift.functions.catalogue import release_year, split_genres
from starsift.models.bias import DEFAULT_LAMBDA
from starsift.models.fitting import fit_bias_model
from starsift.operators.joins import lookup_join
from starsift.operators.ridge import fit_ridge_effects
from starsift.storage.scratch import materialize


def estimate_ratings_from_attributes(
    ratings: DataFrame, movies: DataFrame, lam: float = DEFAULT_LAMBDA
) -> DataFrame:
    """Return ``movie_id, n, estimate`` for every movie in the catalogue.

    The estimate is the global mean plus the movie's year and genre effects. Rated movies are
    weighted by n / (n + `lam`), and `lam` also regularizes the effects. A missing year is treated
    as its own category. Estimates are null if there are no ratings.
    """
    model = fit_bias_model(ratings, lam=0.0, factors=["movie_id"])
    # Genres never contain a pipe, so a year tag cannot collide with a genre.
    year_tag = concat_ws("", lit("year|"), release_year())
    tags = array_append(
        coalesce(split_genres(), array().cast("array<string>")), year_tag
    )
    catalogue = materialize(
        movies.select("movie_id", tags.alias("tags"))
        .join(model.effects["movie_id"], "movie_id", "left")
        .selectExpr("movie_id", "tags", "coalesce(n, 0) AS n", "effect AS target")
    )
    rated_movies = catalogue.filter("n > 0").withColumn(
        "weight", col("n") / (col("n") + lam)
    )
    movie_tags = catalogue.select("movie_id", "n", explode("tags").alias("tag"))
    estimate = coalesce(F.sum("effect"), lit(0.0)) + lit(model.mean)
    with_effects = lookup_join(movie_tags, fit_ridge_effects(rated_movies, lam), "tag")
    return with_effects.groupBy("movie_id", "n").agg(estimate.alias("estimate"))
