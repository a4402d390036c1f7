"""Recommendations and rankings based on the additive bias model or on popularity."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit

from starsift.functions.catalogue import split_genres
from starsift.functions.statistics import score_sort_key
from starsift.models.bias import BiasModel
from starsift.operators.ranking import top_k_per_group
from starsift.recommend.unseen import DEFAULT_TOP_K, get_top_k_unseen


def recommend_by_prediction(
    model: BiasModel, ratings: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return each user's top `k` unrated movies by predicted rating.

    The output columns are ``user_id, rank, movie_id, prediction``. The user bias is a constant
    offset on all of a user's predictions, so one global ranking applies to every user.
    """
    movie_scores = model.movie_appeal().select("movie_id", col("appeal").alias("score"))
    recommendations = _recommend_from_global_ranking(
        movie_scores, model.effects["user_id"].drop("n"), ratings, k
    )
    prediction = lit(model.mean) + col("score") + col("effect")
    return recommendations.select(
        "user_id", "rank", "movie_id", prediction.alias("prediction")
    )


def recommend_by_popularity(
    model: BiasModel, ratings: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return each user's top `k` unrated movies by rating count, as ``user_id, rank, movie_id``."""
    movie_scores = model.effects["movie_id"].select("movie_id", col("n").alias("score"))
    recommendations = _recommend_from_global_ranking(
        movie_scores, model.effects["user_id"].select("user_id"), ratings, k
    )
    return recommendations.select("user_id", "rank", "movie_id")


def _recommend_from_global_ranking(
    movie_scores: DataFrame, users: DataFrame, ratings: DataFrame, k: int
) -> DataFrame:
    movie_scores, users = (
        df.withColumn("segment", lit(0)) for df in (movie_scores, users)
    )
    return get_top_k_unseen(movie_scores, users, ratings, k)


def rank_movies_by_genre(
    model: BiasModel, movies: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return each genre's top `k` movies by ``score``, the mean rating shrunk to the global mean."""
    movie_scores = (
        model.effects["movie_id"]
        .select("movie_id", "n", (col("effect") + lit(model.mean)).alias("score"))
        .join(movies, "movie_id")
        .select(
            explode(split_genres()).alias("genre"), "movie_id", "title", "n", "score"
        )
    )
    top_movies = top_k_per_group(
        movie_scores, ["genre"], [score_sort_key("score").desc(), "movie_id"], k
    )
    return top_movies.select("genre", "rank", "movie_id", "title", "n", "score")
