"""Ranking metrics for evaluating recommendations against held-out ratings."""

import math
from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    element_at,
    least,
    lit,
    log2,
)

from starsift.operators.split import Split
from starsift.operators.stacking import union_with_label
from starsift.recommend.unseen import DEFAULT_TOP_K
from starsift.storage.scratch import materialize

RELEVANCE_THRESHOLD = 4.0
_PAIR_KEYS = ["user_id", "movie_id"]


def get_relevant_pairs(split: Split) -> DataFrame:
    """Return distinct validation pairs that meet the relevance threshold and aren't in training."""
    positive_pairs = (
        split.validation.filter(col("rating") >= RELEVANCE_THRESHOLD)
        .select(_PAIR_KEYS)
        .distinct()
    )
    return materialize(
        positive_pairs.join(
            split.train.select(_PAIR_KEYS).distinct(), _PAIR_KEYS, "left_anti"
        )
    )


def compute_ranking_metrics(
    recommendations: Mapping[str, DataFrame],
    relevant_pairs: DataFrame,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Return mean precision, recall and NDCG at `k` per method, over users with a relevant movie."""
    ideal_dcg_values = lit(
        list(accumulate(1 / math.log2(rank + 1) for rank in range(1, k + 1)))
    )

    def evaluate(ranked_df: DataFrame) -> DataFrame:
        user_stats = (
            relevant_pairs.join(ranked_df.filter(col("rank") <= k), _PAIR_KEYS, "left")
            .groupBy("user_id")
            .agg(
                count("*").alias("wanted"),
                count("rank").alias("hits"),
                coalesce(F.sum(1 / log2(col("rank") + 1)), lit(0.0)).alias("gain"),
            )
        )
        ideal_dcg = element_at(ideal_dcg_values, least("wanted", lit(k)).cast("int"))
        return user_stats.agg(
            count("*").alias("n_users"),
            avg(col("hits") / k).alias(f"precision_at_{k}"),
            avg(col("hits") / col("wanted")).alias(f"recall_at_{k}"),
            avg(col("gain") / ideal_dcg).alias(f"ndcg_at_{k}"),
        )

    return union_with_label(
        "method", {method: evaluate(df) for method, df in recommendations.items()}
    )
