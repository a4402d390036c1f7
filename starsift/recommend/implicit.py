"""Implicit-feedback recommendations, learned from user-movie interactions, not rating values.

Users are clustered into a few latent segments, each with its own distribution over movies. This is
the clustering model of Breese, Heckerman and Kadie (1998), fitted by expectation maximisation (EM).
Users in a segment share one ranking, so each user's top k is exact over the whole catalogue without
scoring every user-movie pair.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, array_position, expr, posexplode, rint

from starsift.functions.statistics import score_sort_key
from starsift.functions.vectors import array_of, sql_double
from starsift.operators.blocks import BlockMatrix, Terms
from starsift.recommend.unseen import DEFAULT_TOP_K, get_top_k_unseen
from starsift.session import register_pickle_by_value
from starsift.storage.scratch import materialize, release

register_pickle_by_value(__name__)


@dataclass(frozen=True)
class UserSegmentModel:
    """Fitted segment assignments and per-segment movie scores.

    `users` has columns ``user_id, segment`` and `charts` has ``segment, movie_id, score``. The
    score is the log probability that a rating from a user in the segment is for that movie.
    """

    users: DataFrame
    charts: DataFrame

    def recommend(self, ratings: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
        """Return ``user_id, rank, movie_id, score`` for each user's top `k` unrated movies."""
        return get_top_k_unseen(self.charts, self.users, ratings, k).drop("segment")


def fit_user_segments(
    ratings: DataFrame,
    num_segments: int = 8,
    iterations: int = 5,
    smoothing: float = 5.0,
    seed: int = 1,
) -> UserSegmentModel:
    """Initialize segments by user id hash, then alternately update movie scores and memberships.

    `smoothing` is a pseudo-count of raters added to every movie, split in proportion to segment
    size, so a movie with few ratings is about as likely in each segment as it is overall.
    """
    segment_ids = range(num_segments)
    initial_segment = f"pmod(xxhash64(user_id, {seed}), {num_segments})"
    initial_counts = array_of(
        f"double(count_if({initial_segment} = {i}))" for i in segment_ids
    ).alias("vector")
    interactions = ratings.select("user_id", "movie_id").distinct()
    sum_terms = Terms(num_segments, lambda _, component: map(component, segment_ids))

    with BlockMatrix(interactions) as matrix:
        next_counts, stale_dfs = (
            matrix.cells.groupBy("movie_id").agg(initial_counts),
            [],
        )
        for _ in range(iterations):
            rater_counts = materialize(next_counts)
            release(*stale_dfs)
            totals = rater_counts.agg(
                array_of(f"sum(vector[{i}])" for i in segment_ids)
            ).first()[0]
            sizes = [max(total or 0.0, 1e-9) for total in totals]
            movie_log_probs, stale_dfs = _compute_log_probabilities(
                rater_counts, sizes, smoothing
            ), [rater_counts]
            next_counts = matrix.round_trip(
                movie_log_probs,
                sum_terms,
                partial(_compute_membership_probabilities, sizes=sizes),
                sum_terms,
            )
        log_joint = array_of(
            f"vector[{i}] + ln({sql_double(sizes[i])})" for i in segment_ids
        )
        best_segment = (
            (array_position(log_joint, array_max(log_joint)) - 1)
            .cast("int")
            .alias("segment")
        )
        assignments = materialize(
            matrix.to_users(movie_log_probs, sum_terms).select("user_id", best_segment)
        )
    movie_scores = movie_log_probs.select(
        "movie_id", posexplode("vector").alias("segment", "score")
    )
    return UserSegmentModel(
        assignments, movie_scores.withColumn("score", score_sort_key("score") / 1e9)
    )


def _compute_log_probabilities(
    rater_counts: DataFrame, sizes: list[float], smoothing: float
) -> DataFrame:
    """Return the smoothed log probability of each movie within each segment."""
    log_probs = array_of(
        f"ln((vector[{i}] + {sql_double(smoothing * size / sum(sizes))})"
        f" * weight / (weight + {sql_double(smoothing)}) / {sql_double(size)})"
        for i, size in enumerate(sizes)
    )
    # Each user's membership probabilities sum to one, so this is the movie's number of raters.
    num_raters = rint(expr(" + ".join(f"vector[{i}]" for i in range(len(sizes)))))
    return rater_counts.withColumn("weight", num_raters).select(
        "movie_id", log_probs.alias("vector")
    )


def _compute_membership_probabilities(
    log_chances: np.ndarray, sizes: list[float]
) -> np.ndarray:
    """Return each user's posterior segment probabilities, given the movies they rated (E-step)."""
    log_joint = log_chances + np.log(sizes)
    unnormalized = np.exp(log_joint - log_joint.max(axis=1, keepdims=True))
    return unnormalized / unnormalized.sum(axis=1, keepdims=True)
