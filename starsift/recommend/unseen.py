"""Select each user's top-k unrated movies from their segment's ranking.

A cross join of users and movies is too expensive, and unnecessary: users who share a ranking differ
only in which movies they have already rated. Nearly all users are served from a candidate pool of
the top-ranked movies, with one pre-aggregated shuffle. The few who have rated almost the entire
pool fall back to an exact search of the full ranking.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    asc,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    try_element_at,
)

from starsift.functions.statistics import score_sort_key
from starsift.operators.joins import lookup_join
from starsift.operators.ranking import top_k_per_group, add_cumulative_position
from starsift.storage.scratch import materialize

DEFAULT_TOP_K = 10
CANDIDATE_POOL_SIZE = 250


def _build_ranking_order() -> list[Column]:
    return [score_sort_key("score").desc(), asc("movie_id")]


def get_top_k_unseen(
    movie_scores: DataFrame,
    users: DataFrame,
    ratings: DataFrame,
    k: int = DEFAULT_TOP_K,
    head_length: int = CANDIDATE_POOL_SIZE,
) -> DataFrame:
    """Return the `users` columns plus ``rank, movie_id, score`` for up to `k` unrated movies each.

    `movie_scores` has ``segment, movie_id, score`` for a small number of segments, and `users` maps
    each ``user_id`` to a ``segment``. `head_length` is the candidate pool size per segment. Scores
    are compared to nine decimal places, and ties are broken by ascending movie id.
    """
    candidates = materialize(
        top_k_per_group(movie_scores, ["segment"], _build_ranking_order(), head_length)
    )
    ranked_movie_ids = sort_array(collect_list(struct("rank", "movie_id")))["movie_id"]
    map_entries = candidates.groupBy("segment").agg(
        struct("segment", ranked_movie_ids).alias("entry")
    )
    candidates_by_segment = map_entries.agg(
        map_from_entries(collect_list("entry"))
    ).scalar()
    # Collect only candidate movies, so the set size is bounded even for the most active users.
    seen_movies = (
        lookup_join(ratings, candidates.select("movie_id"), "movie_id", "left_semi")
        .groupBy("user_id")
        .agg(collect_set("movie_id").alias("seen"))
    )
    seen_ids = coalesce("seen", array())
    top_unseen_ids = F.slice(
        array_except(F.slice("head", 1, size(seen_ids) + k), seen_ids), 1, k
    )
    pool_results = materialize(
        users.join(seen_movies, "user_id", "left")
        .withColumn("head", try_element_at(candidates_by_segment, "segment"))
        .withColumn("picks", top_unseen_ids)
        .withColumn("ran_out", (size("picks") < k) & (size("head") == head_length))
        .drop("head", "seen")
    )

    exploded_movies = posexplode("picks").alias("place", "movie_id")
    fast_path_df = pool_results.filter("NOT ran_out").select(
        *users.columns, exploded_movies
    )
    recommendations = lookup_join(
        fast_path_df, candidates.drop("rank"), ["segment", "movie_id"], "inner"
    )
    output_columns = [*users.columns, "rank", "movie_id", "score"]
    recommendations = recommendations.withColumn("rank", col("place") + 1).select(
        output_columns
    )

    fallback_users = pool_results.filter("ran_out").select(users.columns)
    if fallback_users.isEmpty():
        return recommendations
    return recommendations.unionByName(
        _search_full_ranking(movie_scores, fallback_users, ratings, k).select(
            output_columns
        )
    )


def _search_full_ranking(
    movie_scores: DataFrame, users: DataFrame, ratings: DataFrame, k: int
) -> DataFrame:
    """Find each user's top `k` unrated movies in their segment's full ranking.

    Each result is either in the first `k` positions or at most `k` positions after a rated movie,
    so only those positions need to be checked.
    """
    users = materialize(users)
    ranking = add_cumulative_position(movie_scores, ["segment"], _build_ranking_order())
    ranking = materialize(
        ranking.select(*movie_scores.columns, (col("before") + 1).alias("place"))
    )

    rated_pairs = lookup_join(
        ratings.select("user_id", "movie_id"), users, "user_id", "inner"
    ).distinct()
    rated_positions = lookup_join(
        materialize(rated_pairs), ranking, ["segment", "movie_id"], "inner"
    )
    rated_positions = materialize(rated_positions.select(*users.columns, "place"))
    next_positions = explode(sequence(col("place") + 1, col("place") + k))
    unrated_positions = (
        rated_positions.unionByName(users.withColumn("place", lit(0)))
        .withColumn("place", next_positions)
        .distinct()
        .join(
            rated_positions.select("user_id", "place"),
            ["user_id", "place"],
            "left_anti",
        )
    )
    top_positions = materialize(
        top_k_per_group(unrated_positions, ["user_id"], ["place"], k)
    )
    return lookup_join(top_positions, ranking, ["segment", "place"], "inner")
