"""Segment active users by the genres they rate, using k-means."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    from_json,
    lit,
    sort_array,
    struct,
)
from pyspark.sql.types import StructType

from starsift.functions.catalogue import split_genres
from starsift.operators.joins import HotKeyDetector, repartition_with_salt, lookup_join
from starsift.operators.ranking import index_distinct_values
from starsift.storage.scratch import materialize

_MAX_ATTEMPTS = 10


@dataclass(frozen=True)
class TasteClusters:
    """`members` holds ``user_id, n, cluster`` and `centres` holds ``cluster, genre, share``."""

    members: DataFrame
    centres: DataFrame


def cluster_users(
    ratings: DataFrame,
    movies: DataFrame,
    k: int = 6,
    min_ratings: int = 20,
    seed: int = 1,
) -> TasteClusters:
    """Cluster users with at least `min_ratings` ratings by their share of ratings in each genre.

    Each distinct genre is a separate feature, with no limit on the number of genres.
    """
    movie_genres = movies.select("movie_id", explode(split_genres()).alias("genre"))
    genre_index = index_distinct_values(movie_genres, "genre")
    width = genre_index.count()
    movie_genre_indices = materialize(
        lookup_join(movie_genres, genre_index, "genre").drop("genre")
    )
    user_shares = materialize(
        _compute_genre_shares(ratings, movie_genre_indices, min_ratings)
    )
    features_df = user_shares.withColumn(
        "features", _build_sparse_vector("shares", width)
    )

    distinct_vectors = (
        user_shares.select("shares")
        .distinct()
        .select(_build_sparse_vector("shares", width))
        .take(k)
    )
    if len(distinct_vectors) > 1:
        model = _fit_kmeans_with_retries(features_df, len(distinct_vectors), seed)
        assignments = model.transform(features_df)
        centroids = model.clusterCenters()
    else:
        assignments = user_shares.withColumn("cluster", lit(0))
        centroids = [vector.toArray() for (vector,) in distinct_vectors]

    centroid_table = pa.table(
        {
            "cluster": np.repeat(np.arange(len(centroids), dtype=np.int32), width),
            "index": np.tile(np.arange(width), len(centroids)),
            "share": np.array(centroids, dtype=float).ravel(),
        }
    )
    centroids_df = ratings.sparkSession.createDataFrame(centroid_table).join(
        genre_index, "index"
    )
    return TasteClusters(
        members=assignments.select("user_id", "n", "cluster"),
        centres=centroids_df.select("cluster", "genre", "share"),
    )


def _compute_genre_shares(
    ratings: DataFrame, movie_genre_indices: DataFrame, min_ratings: int
) -> DataFrame:
    """Return ``n`` and ``shares`` per active user: a sorted array of genre ``(index, value)`` structs."""
    user_counts = ratings.groupBy("user_id").agg(count("*").alias("n"))
    active_users = materialize(user_counts.filter(col("n") >= min_ratings))
    hot_keys = HotKeyDetector(ratings)
    active_ratings = lookup_join(
        ratings, active_users, "user_id", "inner", hot=hot_keys
    )
    share = struct("index", (col("count") / col("n")).alias("value"))
    shares = (
        repartition_with_salt(
            lookup_join(
                active_ratings, movie_genre_indices, "movie_id", "inner", hot=hot_keys
            ),
            "user_id",
            hot_keys,
        )
        .groupBy("user_id", "n", "index")
        .count()
        .groupBy("user_id")
        .agg(sort_array(collect_list(share)).alias("shares"))
        # The result is much smaller than the ratings, so let Spark coalesce its partitions.
        .repartition("user_id")
    )
    user_shares = active_users.join(shares, "user_id", "left")
    return user_shares.withColumn("shares", coalesce("shares", array()))


def _build_sparse_vector(entries_col: str, width: int) -> Column:
    """Build a sparse vector by parsing its storage struct from JSON, as MLlib has no expression for it."""
    struct_sql = (
        f"named_struct('type', 0, 'size', {width},"
        f" 'indices', {entries_col}.index, 'values', {entries_col}.value)"
    )
    vector_json = expr(f"to_json(named_struct('vector', {struct_sql}))")
    return from_json(vector_json, StructType().add("vector", VectorUDT()))["vector"]


def _fit_kmeans_with_retries(features_df: DataFrame, k: int, seed: int) -> KMeansModel:
    """Fit k-means, retrying with a different initialization if any cluster is empty."""
    estimator = KMeans(k=k, predictionCol="cluster", maxIter=100)
    for attempt in range(_MAX_ATTEMPTS):
        model = (
            estimator.setSeed(seed + attempt).setInitSteps(2 + attempt).fit(features_df)
        )
        if np.count_nonzero(model.summary.clusterSizes) == k:
            return model
    raise RuntimeError(f"k-means didn't fill {k} clusters in {_MAX_ATTEMPTS} attempts")
